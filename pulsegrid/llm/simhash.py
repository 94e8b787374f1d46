"""Near-duplicates by SimHash: 64-bit fingerprints of word shingles, linked where they differ in few bits.

The search rests on a general pigeonhole principle. The bits are split into parts, and each part i gets a threshold t(i),
-1 for none, such that the sum of all t(i) + 1 is one more than the radius. Fingerprints within the radius then differ by
at most t(i) bits in some part. Correlated bits share a part, and a dynamic programme deals the thresholds where they
cost least, by the number of candidates expected from how all fingerprints are spread. Fingerprints are candidates if
they agree on a part with t(i) of its bits left out; their distance then decides.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.components import components
from pulsegrid.llm.frames import broadcast_if_small, map_arrays, spaced_words, staged

BITS, RADIUS = 64, 2
SHINGLE_WORDS, SEED = 3, 42
#: Candidates that agree on one part are compared with each other up to this number; more are linked by ``_dense_links``.
CROWD = 2_000
#: Comparing two candidates takes about this share of the time that it takes to shuffle a fingerprint.
COMPARE = 0.02


def fingerprint_texts(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text: a bit is set if it is in over half of its shingles' hashes; 0 without words."""
    words, sizes = spaced_words(pc.ascii_lower(pc.fill_null(texts, "")))
    # All words, one space apart, so that each shingle is a stretch of these bytes.
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_buffer().to_pybytes()
    ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    counts = np.where(sizes, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    filled = np.flatnonzero(counts)
    before = (np.cumsum(counts) - counts)[filled]
    first = np.arange(counts.sum()) + np.repeat((np.cumsum(sizes) - sizes)[filled] - before, counts[filled])
    last = first + np.repeat(np.minimum(sizes[filled], SHINGLE_WORDS) - 1, counts[filled])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[first].tolist(), (ends[last] - 1).tolist())),
                         np.uint64, len(first))
    out = np.zeros(len(sizes), np.uint64)
    if len(filled):
        for bit in range(BITS):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), before)
            out[filled] |= (ones * 2 > counts[filled].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out.view(np.int64)


def fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``bits`` in place of the text: the fingerprint as a signed number."""
    return map_arrays(docs, text_col, "bits bigint", lambda: lambda texts: [pa.array(fingerprint_texts(texts))])


def _joint_counts(prints: DataFrame) -> tuple[np.ndarray, int]:
    """How many fingerprints have both of two bits set, for all pairs of bits, and how many there are."""
    def count(frames):
        total = np.zeros((BITS + 1, BITS + 1))
        for frame in frames:
            bits = np.unpackbits(frame["bits"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = np.pad(bits, ((0, 0), (0, 1)), constant_values=1).astype(np.float32)
            total += bits.T @ bits
        at = np.indices(total.shape)
        yield pd.DataFrame({"a": at[0].ravel(), "b": at[1].ravel(), "n": total.ravel().astype(np.int64)})

    counts = np.zeros((BITS + 1, BITS + 1))
    for a, b, n in prints.select("bits").mapInPandas(count, "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n")).collect():
        counts[a, b] = n
    return counts[:BITS, :BITS], int(counts[BITS, BITS])


def _agreements(both: np.ndarray, n: int) -> np.ndarray:
    """The chance that two random fingerprints agree on two bits, for all pairs of bits; on the diagonal for one bit."""
    one = np.diag(both)
    cells = np.stack([both, one[:, None] - both, one[None, :] - both, n - one[:, None] - one[None, :] + both]) / max(n, 1)
    return np.maximum((cells ** 2).sum(axis=0), 1e-9)


def _chain(agree: np.ndarray) -> list[int]:
    """All bits in an order that puts correlated ones side by side."""
    alone = np.diag(agree)
    tie = agree / (alone[:, None] * alone[None, :])
    order, left = [0], set(range(1, BITS))
    while left:
        order.append(max(sorted(left), key=lambda b: tie[order[-1], b]))
        left.remove(order[-1])
    return order


def _cost(part: list[int], threshold: int, agree: np.ndarray, n: int) -> float:
    """Fingerprints to shuffle and candidates to compare, if those with ``threshold`` differing bits in a part are sought."""
    if threshold < 0:
        return 0.0
    ties = [agree[part[0], part[0]]] + [agree[a, b] / agree[a, a] for a, b in zip(part, part[1:])]
    keys = comb(len(part), threshold)
    return keys * (n + COMPARE * n * n / 2 * np.prod(ties) / np.mean(np.diag(agree)[part]) ** threshold)


def allocate(costs: list[list[float]], radius: int) -> tuple[float, list[int]]:
    """Least total cost and thresholds of all parts; ``costs[i][t + 1]`` is that of threshold t in part i.

    Thresholds plus one sum up to ``radius`` + 1, as the pigeonhole principle asks.
    """
    best = {0: (0.0, [])}
    for part in costs:
        best = {total: min((cost + part[total - used], [*chosen, total - used - 1]) for used, (cost, chosen) in best.items()
                           if total - used in range(len(part)))
                for total in range(radius + 2) if any(total - used in range(len(part)) for used in best)}
    return best[radius + 1]


def plan_masks(prints: DataFrame) -> list[int]:
    """The sets of bits, as signed numbers, on one of which any two fingerprints within the radius agree."""
    both, n = _joint_counts(prints)
    agree = _agreements(both, n)
    order, plans = _chain(agree), []
    for parts in range(1, RADIUS + 2):
        split = [part.tolist() for part in np.array_split(order, parts)]
        cost, thresholds = allocate([[_cost(p, t, agree, n) for t in range(-1, RADIUS + 1)] for p in split], RADIUS)
        plans.append((cost, [_mask(set(part) - set(out)) for part, t in zip(split, thresholds) if t >= 0
                             for out in combinations(part, t)]))
    return min(plans)[1]


def _mask(bits) -> int:
    value = sum(1 << int(b) for b in bits)
    return value - (1 << BITS) if value >> BITS - 1 else value


def _masked(prints: DataFrame, masks: list[int]) -> DataFrame:
    return prints.withColumn("mask", F.explode(F.lit(masks))).withColumn("value", F.col("bits").bitwiseAND(F.col("mask")))


def _dense_links(prints: DataFrame) -> DataFrame:
    """Links between all fingerprints within the radius, at a fixed cost for each however many are alike.

    Two of them agree once the bits in which they differ are left out. At most four agree on all other bits.
    """
    masks = [_mask(set(range(BITS)) - set(out)) for out in combinations(range(BITS), RADIUS)]
    alike = _masked(prints, masks).groupBy("mask", "value").agg(F.array_sort(F.collect_list("id")).alias("ids")).where("size(ids) > 1")
    return alike.select(F.col("ids")[0].alias("a"), F.explode(F.slice("ids", 2, 3)).alias("b"))


def link_prints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``id``, ``bits`` within the radius; ``bits`` are distinct."""
    keyed = _masked(prints, plan_masks(prints))
    sizes = keyed.groupBy("mask", "value").agg(F.count("*").alias("size")).where("size > 1")
    met = staged(keyed.join(sizes, ["mask", "value"]), "met-prints")
    few = met.where(F.col("size") <= CROWD)
    close = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= RADIUS
    same = (F.col("a.mask") == F.col("b.mask")) & (F.col("a.value") == F.col("b.value")) & (F.col("a.bits") < F.col("b.bits"))
    links = few.alias("a").join(few.alias("b"), same & close).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    crowd = staged(met.where(F.col("size") > CROWD).select("id", "bits").distinct(), "crowded-prints")
    return links if crowd.isEmpty() else links.unionByName(_dense_links(crowd))


def group_by_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``bits`` and ``component_id`` of every row: the smallest id that can be reached over links.

    Texts are compared by shingles of three words, parted by ASCII white space, without regard to the case of A-Z.
    Fingerprints that differ in two bits or fewer are linked. A shorter text is one shingle; null and blank texts have
    the fingerprint 0 and are linked like others. Rows without an id keep a null id and get their group's smallest.
    """
    marked = staged(fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "fingerprints")
    prints = staged(marked.where("id is not null").groupBy("bits").agg(F.min("id").alias("id"), F.count("*").alias("rows")), "prints")
    found = components(staged(link_prints(prints), "print-links")).withColumnRenamed("node", "id")
    # Only texts in company need a look-up.
    grouped = (prints.join(found, "id", "left").where("component is not null or rows > 1")
               .select("bits", F.coalesce("component", "id").alias("component")))
    return (marked.join(broadcast_if_small(staged(grouped, "print-groups")), "bits", "left")
            .select(F.col("id").alias(id_col), "bits", F.coalesce("component", "id").alias("component_id")))
