"""Remove passages that an earlier document has, by a distributed suffix order of 50 bytes.

A suffix array would bring equal passages together by sorting every suffix of the corpus. Here suffixes matter only
to ``LENGTH`` bytes, and those that can be equal are dealt to the same task. Neighbouring windows of 50 bytes whose
smallest 24-gram (by hash) is the same make a *run*, and equal windows lie in runs of the same gram. Documents are cut
into blocks by ranges of their id, and three passes follow:

1. Each block sends two hashes for each distinct run, one of its gram and one of all its bytes. A run that an earlier
   block has too is covered at once.
2. Only where runs share their gram but not all bytes, the bytes themselves are sent. Their suffixes are put into
   buckets of equal first 8 bytes, and the buckets are refined by the identifiers of the buckets 8, 16 and 18 bytes
   further on, each round using those of the last, until suffixes in one bucket agree in 50 bytes. Runs of one gram
   meet in one task; where a gram has very many runs, their windows are dealt by their own bytes instead.
3. Each block marks what is covered and cuts it out.

However often a passage occurs, it is sent once for each block that has it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.frames import staged

LENGTH, GRAM = 50, 24
#: Windows in a run at most, and bytes of such a run.
RUN = LENGTH - GRAM + 1
WIDTH = RUN + LENGTH - 1
#: Text that one task holds at a time.
BLOCK_BYTES = 8 << 20
#: Different runs of one gram that are compared in one task; the windows of more are dealt to all tasks.
GRAM_RUNS = 20_000
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_HALF = np.uint64(32)
_NEVER = np.iinfo(np.int64).max


def _eights(text: bytes) -> np.ndarray:
    """The 8 bytes at each place as one number."""
    b = np.frombuffer(text, np.uint8).astype(np.uint64)
    two = b[:-1] | (b[1:] << np.uint64(8))
    four = two[:-2] | (two[2:] << np.uint64(16))
    return four[:-4] | (four[4:] << _HALF)


def find_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths in windows, keys and grams of a text's runs; none if it is shorter than a window.

    A key is a hash of all bytes of the run in 64 bits, a gram one of its smallest 24-gram in 32 bits.
    """
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    eights = _eights(text)
    n = len(text) - GRAM + 1
    least = (eights[:n] * _A) ^ (eights[8:n + 8] * _B) ^ (eights[16:] * _C)
    least, span = (least ^ (least >> _HALF)) * _A, 1
    while span * 2 <= RUN:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:len(least) - (RUN - span)], least[RUN - span:])
    new = np.concatenate(([True], least[1:] != least[:-1]))
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(least)))
    if lengths.max() > RUN:  # a gram that repeats itself; cut into pieces of the longest length
        pieces = -(-lengths // RUN)
        inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        lengths = np.minimum(np.repeat(lengths, pieces) - inner * RUN, RUN)
        starts = np.repeat(starts, pieces) + inner * RUN
    last = starts + lengths + LENGTH - 9
    whole = lengths.astype(np.uint64)
    for at in range(0, WIDTH, 8):
        whole = (whole ^ eights[np.minimum(starts + at, last)]) * _B
        whole ^= whole >> _HALF
    return starts, lengths, whole, ((least[starts] * _C) >> _HALF).astype(np.uint32)


class Block:
    """The documents of one block in order of their ids, with the first document of each distinct run."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids = table.column("id").to_numpy()
        self.texts = table.column("text").to_pylist()
        runs = [find_runs(t) for t in self.texts]
        self.sizes = np.array([len(r[0]) for r in runs], np.int64)
        self.starts, self.lengths, self.keys, self.grams = (np.concatenate([r[i] for r in runs]) for i in range(4))
        self.docs = np.repeat(np.arange(len(runs)), self.sizes)
        self.distinct, self.first = np.unique(self.keys, return_index=True)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Places of the first runs with these keys, in order of the documents."""
        return np.sort(self.first[np.isin(self.distinct, keys)])

    def run_bytes(self, at: np.ndarray) -> np.ndarray:
        """The bytes of some runs, one row for each, filled up with zeros."""
        strings = np.zeros((len(at), WIDTH), np.uint8)
        for i, (doc, start, length) in enumerate(zip(self.docs[at], self.starts[at], self.lengths[at] + LENGTH - 1)):
            strings[i, :length] = np.frombuffer(self.texts[doc], np.uint8, length, start)
        return strings

    def windows(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The windows of some runs: which of the runs, place in it, bytes and a hash of these."""
        run, place = np.nonzero(np.arange(RUN) < self.lengths[at][:, None])
        strings = np.lib.stride_tricks.sliding_window_view(self.run_bytes(at), LENGTH, axis=1)[run, place]
        hashes = np.zeros(len(run), np.uint64)
        for column in np.pad(strings, ((0, 0), (0, -LENGTH % 8))).view(np.uint64).T:
            hashes = (hashes ^ column) * _B
            hashes ^= hashes >> _HALF
        return run, place, strings, hashes


def _by_part(hashes: np.ndarray, parts: int):
    """Places of the hashes that each part gets; equal hashes go to the same part."""
    part = (hashes.astype(np.uint64) * _A >> np.uint64(40)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    used, at = np.unique(part[order], return_index=True)
    return zip(used.tolist(), np.split(order, at[1:]))


def _u64(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(v, np.uint64) for v in column.to_pylist() if v is not None]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(v for v in column.to_pylist() if v is not None), kind)


def _announce(parts: int):
    """Pass 1 of a block: its distinct runs."""
    def run(table: pa.Table) -> pa.Table:
        block, number = Block(table), table.column("block")[0].as_py()
        grams = block.grams[block.first]
        rows = [(part, number, block.distinct[at].tobytes(), grams[at].tobytes()) for part, at in _by_part(grams, parts)]
        return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([r[1] for r in rows], pa.int32()),
                         "keys": pa.array([r[2] for r in rows], pa.binary()), "grams": pa.array([r[3] for r in rows], pa.binary())})
    return run


def _compare(table: pa.Table) -> pa.Table:
    """Which runs an earlier block has (``covered``), and which must be compared by their bytes.

    The latter are ``unclear``, or ``crowded`` if their gram has more than ``GRAM_RUNS`` different runs.
    """
    lists = _u64(table.column("keys"))
    keys, grams = np.concatenate(lists), _joined(table.column("grams"), np.uint32)
    blocks = np.repeat(table.column("block").to_numpy(), [len(v) for v in lists])
    order = np.lexsort((blocks, keys, grams))
    keys, grams, blocks = keys[order], grams[order], blocks[order]
    other = grams[1:] != grams[:-1]
    first = np.concatenate(([True], other | (keys[1:] != keys[:-1])))
    gram = np.concatenate(([0], np.cumsum(other)))
    runs = np.where(first, np.bincount(gram[first])[gram], 0)  # different runs of the gram, told once for each run
    told = np.flatnonzero(~first | (runs > 1))
    told = told[np.argsort(blocks[told], kind="stable")]
    used, at = np.unique(blocks[told], return_index=True)
    groups = np.split(told, at[1:]) if len(told) else []
    sets = {"covered": ~first, "unclear": (runs > 1) & (runs <= GRAM_RUNS), "crowded": runs > GRAM_RUNS}
    return pa.table({"block": pa.array(used, pa.int32()),
                     **{name: pa.array([keys[g[chosen[g]]].tobytes() for g in groups], pa.binary()) for name, chosen in sets.items()}})


def _send_bytes(parts: int):
    """Pass 2 of a block: the bytes of unclear runs and of the windows of crowded ones, with the first document that has them."""
    def run(table: pa.Table, told: pa.Table) -> pa.Table:
        rows = []
        unclear, crowded = (_joined(told.column(name), np.uint64) for name in ("unclear", "crowded"))
        if table.num_rows and len(unclear) + len(crowded):
            block, number = Block(table), table.column("block")[0].as_py()
            at = block.find(unclear)
            sets = [(False, block.grams[at], block.keys[at], at, block.lengths[at], block.run_bytes(at))]
            if len(crowded):
                at = block.find(crowded)
                own, _, strings, hashes = block.windows(at)
                hashes, new = np.unique(hashes, return_index=True)
                sets.append((True, hashes, hashes, at[own[new]], np.ones(len(new)), strings[new]))
            for single, dealt_by, keys, at, lengths, strings in sets:
                ids = block.ids[block.docs[at]]
                for part, some in _by_part(dealt_by, parts):
                    rows.append((part, number, single, keys[some].tobytes(), ids[some].tobytes(),
                                 lengths[some].astype(np.uint8).tobytes(), strings[some].tobytes()))
        columns = list(zip(*rows)) or [[]] * 7
        kinds = {"part": pa.int32(), "block": pa.int32(), "single": pa.bool_(), "keys": pa.binary(), "ids": pa.binary(),
                 "lengths": pa.binary(), "strings": pa.binary()}
        return pa.table({name: pa.array(v, kind) for (name, kind), v in zip(kinds.items(), columns)})
    return run


def refine(strings: np.ndarray) -> np.ndarray:
    """Bucket identifiers of all suffixes to 50 bytes: equal exactly where 50 bytes are equal.

    ``strings`` has one row of bytes for each run.
    """
    grams = np.lib.stride_tricks.sliding_window_view(strings, 8, axis=1)
    buckets = np.ascontiguousarray(grams).view(np.uint64)[..., 0]
    buckets = np.unique(buckets, return_inverse=True)[1].reshape(buckets.shape).astype(np.uint64)
    for step in (8, 16, LENGTH - 32):
        pairs = (buckets[:, :-step] << _HALF) | buckets[:, step:]
        buckets = np.unique(pairs, return_inverse=True)[1].reshape(pairs.shape).astype(np.uint64)
    return buckets


def _sort_suffixes(table: pa.Table) -> pa.Table:
    """For each window of the unclear runs, or each single window, the smallest id of a document that has it."""
    counts = [len(v) // 8 for v in table.column("keys").to_pylist()]
    ids, lengths = _joined(table.column("ids"), np.int64), _joined(table.column("lengths"), np.uint8)
    width = 1 if table.column("single")[0].as_py() else RUN
    buckets = refine(_joined(table.column("strings"), np.uint8).reshape(-1, width + LENGTH - 1))
    real = np.arange(width) < lengths[:, None]
    least = np.full(int(buckets.max()) + 1, _NEVER)
    np.minimum.at(least, buckets[real], np.repeat(ids, lengths))
    least = np.where(real, least[buckets], _NEVER)
    return pa.table({"block": table.column("block"), "single": table.column("single"), "keys": table.column("keys"),
                     "least": pa.array([v.tobytes() for v in np.split(least, np.cumsum(counts)[:-1])], pa.binary())})


def _least_ids(block: Block, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the runs compared by their bytes, and the smallest id of a document with each of their windows."""
    runs, windows = (told.filter(pc.equal(told.column("single"), single)) for single in (False, True))
    keys, least = _joined(runs.column("keys"), np.uint64), _joined(runs.column("least"), np.int64).reshape(-1, RUN)
    if windows.num_rows:
        at = block.find(_joined(told.column("crowded"), np.uint64))
        run, place, _, hashes = block.windows(at)
        known, ids = _joined(windows.column("keys"), np.uint64), _joined(windows.column("least"), np.int64)
        order = np.argsort(known)
        crowded = np.full((len(at), RUN), _NEVER)
        crowded[run, place] = ids[order[np.searchsorted(known[order], hashes)]]
        keys, least = np.concatenate((keys, block.keys[at])), np.concatenate((least, crowded))
    order = np.argsort(keys)
    return keys[order], least[order]


def _cut(docs: pa.Table, told: pa.Table) -> pa.Table:
    """Pass 3 of a block: its documents without what is covered."""
    if not docs.num_rows:
        return pa.table({n: pa.array([], t) for n, t in _RESULT.items()})
    block = Block(docs)
    covered = np.isin(block.distinct, _joined(told.column("covered"), np.uint64))
    run = np.searchsorted(block.distinct, block.keys)
    whole = covered[run] | (block.ids[block.docs[block.first]][run] < block.ids[block.docs])
    # Runs compared by their bytes: the smallest id of a document that has each of their windows.
    keys, least = _least_ids(block, told)
    compared = np.flatnonzero(np.isin(block.keys, keys) & ~whole)
    least = least[np.searchsorted(keys, block.keys[compared])]
    at, window = np.nonzero(least < block.ids[block.docs[compared]][:, None])
    # All covered stretches, as (document, start, length), in order of the documents.
    docs_of = np.concatenate((block.docs[whole], block.docs[compared[at]]))
    starts = np.concatenate((block.starts[whole], block.starts[compared[at]] + window))
    ends = starts + np.concatenate((block.lengths[whole] + LENGTH - 1, np.full(len(at), LENGTH)))
    order = np.argsort(docs_of, kind="stable")
    bounds = np.searchsorted(docs_of[order], np.arange(len(block.texts) + 1))
    removed, spans, kept = [], [], []
    for doc, text in enumerate(block.texts):
        own = order[bounds[doc]:bounds[doc + 1]]
        if len(own):
            change = np.bincount(starts[own], minlength=len(text) + 1) - np.bincount(ends[own], minlength=len(text) + 1)
            gone = np.cumsum(change[:-1]) > 0
            spans.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        else:
            spans.append(0)
            kept.append(text)
        removed.append(len(text) - len(kept[-1]))
    values = (block.ids, [len(t) for t in block.texts], removed, spans, kept)
    return pa.table({n: pa.array(v, t) for (n, t), v in zip(_RESULT.items(), values)})


_RESULT = {"id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}


def cut_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes that lie in 50 bytes which also start in a document with a smaller id.

    Returns ``id_col``, ``n_bytes`` and ``n_removed`` (UTF-8), ``n_spans`` (stretches removed) and ``kept``, the other
    bytes in order. What counts is the input, not what is left of it. Null texts are empty; texts under 50 bytes stay
    whole. Rows that share an id are one rank: they never remove each other's bytes, only those of larger ids. A null
    id counts as the largest.
    """
    largest = 2**63 - 1
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(largest)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // BLOCK_BYTES))
    cuts = rows.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    rows = (Bucketizer(splits=splits, inputCol="at", outputCol="block").transform(rows.withColumn("at", F.col("id").cast("double")))
            .select("id", "text", F.col("block").cast("int").alias("block")))

    by_block = rows.groupBy("block")
    told = staged(by_block.applyInArrow(_announce(parts), "part int, block int, keys binary, grams binary")
                  .groupBy("part").applyInArrow(_compare, "block int, covered binary, unclear binary, crowded binary"), "shared-runs")
    sent = by_block.cogroup(told.groupBy("block")).applyInArrow(
        _send_bytes(parts), "part int, block int, single boolean, keys binary, ids binary, lengths binary, strings binary")
    compared = sent.groupBy("part", "single").applyInArrow(
        _sort_suffixes, "block int, single boolean, keys binary, least binary")
    told = told.select("block", "covered", "crowded").unionByName(compared, allowMissingColumns=True)
    cut = by_block.cogroup(told.groupBy("block")).applyInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.select(F.when(F.col("id") != largest, F.col("id")).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
