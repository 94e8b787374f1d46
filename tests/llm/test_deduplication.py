"""Deduplication and decontamination against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm import decontaminate, exact_dedup, near_dedup, repeated_bytes
from pulsegrid.llm.components import components

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew alder beech".split()


def _text(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choice(WORDS) + str(rnd.randint(0, 99)) for _ in range(n))


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({"id": F.lit("x"), "n": F.lit(None).cast("int"), "block": F.lit(1), "row": F.lit("y")})


def test_exact_groups_keep_the_largest_id(spark):
    rows = [(1, "Same"), (2, "same"), (3, "SAME"), (4, None), (5, ""), (6, "Ä"), (7, "ä"), (8, "x" * 100_000), (9, "x" * 100_000),
            (10, "same "), (11, "x" * 99_999 + "y")]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.copy_groups(_docs(spark, rows)).collect()}
    assert got == {1: (3, 3), 2: (3, 3), 3: (3, 3), 4: (5, 2), 5: (5, 2), 8: (9, 2), 9: (9, 2)}


def test_exact_copies_are_dropped_even_with_repeated_rows(spark):
    docs = _docs(spark, [(1, "a"), (1, "a"), (2, "b"), (3, "A"), (3, "A"), (4, None)])
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]
    assert exact_dedup.drop_exact_copies(docs.limit(0)).count() == 0


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_groups_equal_connected_pairs_of_similar_texts(spark):
    rnd = random.Random(4)
    rows = [(i, _text(rnd, rnd.choice([3, 8, 60, 200, 900]))) for i in range(25)]
    for i in range(25, 90):
        words = rnd.choice(rows)[1].split()
        for _ in range(rnd.choice([0, 1, 1, 3, 12])):
            at = rnd.randrange(len(words))
            words[at:at + rnd.randint(0, 1)] = [_text(rnd, 1)]
        rows.append((i, " ".join(words)))
    rows += [(90, None), (91, ""), (92, "!!"), (93, rows[3][1].upper())]
    sets = {i: _shingles(t.replace("!", "") if t else t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r["doc_id"]: r["group_id"] for r in near_dedup.near_groups(_docs(spark, rows)).collect()}
    assert got == group


def test_near_copies_of_one_text_form_one_group_with_that_text_as_centre(spark):
    rnd = random.Random(8)
    words = _text(rnd, 100).split()
    rows = [(500, " ".join(words))]  # each copy differs from the text by one word, and from other copies by two
    rows += [(i, " ".join(words[:i % 90 + 3] + [f"new{i}"] + words[i % 90 + 4:])) for i in range(300)]
    groups = near_dedup.near_groups(_docs(spark, rows))
    assert groups.select("group_id").distinct().count() == 1
    assert near_dedup.drop_near_copies(_docs(spark, rows)).count() == 1


def test_near_copies_among_form_letters_are_found(spark):
    rnd = random.Random(9)
    form, rows = _text(rnd, 100), []  # letters share the form: 0.76 alike, and 0.83 if they share five more words
    for i in range(1000):
        start = _text(rnd, 5)
        rows += [(2 * i + k, f"{form} {start} {_text(rnd, 10)}") for k in range(2 if i < 100 else 1)]
    got = {r["doc_id"]: r["group_id"] for r in near_dedup.near_groups(_docs(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_a_large_group_of_edited_copies_is_settled_in_a_few_rounds(spark, monkeypatch):
    meetings, rounds = near_dedup._meetings, []

    def count(*args):
        rounds.append(args)
        assert len(rounds) <= 3
        return meetings(*args)

    monkeypatch.setattr(near_dedup, "_meetings", count)
    monkeypatch.setattr(near_dedup, "FEW", 16)
    rnd = random.Random(12)
    words = _text(rnd, 120).split()
    rows = [(0, " ".join(words))]
    for i in range(1, 301):  # up to two edits leave a copy similar to the text, and most copies with more are alone
        copy = list(words)
        for at in rnd.sample(range(120), rnd.randint(1, 5)):
            copy[at] = f"new{rnd.randint(0, 10**9)}"
        rows.append((i, " ".join(copy)))
    sets = [_shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for b in range(len(rows)):
        for a in range(b):
            if group[a] != group[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if v == old else v for v in group]
    assert len(set(group)) > 50
    got = {r["doc_id"]: r["group_id"] for r in near_dedup.near_groups(_docs(spark, rows)).collect()}
    assert got == dict(enumerate(group))


def test_alignment_minds_the_order_of_passages():
    a = np.arange(1, 400)
    assert near_dedup.aligned_similarity(a, a) == 1
    assert near_dedup.aligned_similarity(a, np.concatenate((a[200:], a[:200]))) < 0.6
    assert near_dedup.aligned_similarity(np.zeros(0, int), a) == 0
    assert near_dedup.aligned_similarity(np.full(500, 7), np.full(495, 7)) > 0.98


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 200), (None, 3)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 120)}, 200: 200}


def test_leaks_are_found_whole_edited_and_in_other_case(spark):
    rnd = random.Random(1)
    items = [(1, _text(rnd, 60)), (2, _text(rnd, 15)), (3, _text(rnd, 4)), (4, None), (5, "")]
    edited = items[0][1].split()
    edited[30] = "other"
    docs = [(1, f"{_text(rnd, 50)} {items[0][1]} {_text(rnd, 9)}"), (2, f"{_text(rnd, 7)} {' '.join(edited)}"),
            (3, items[1][1].upper().replace(" ", ", ")), (4, _text(rnd, 3000)), (5, None), (6, items[2][1]),
            (7, items[0][1][:200]), (8, f"{items[1][1]} {items[0][1]} {items[1][1]}")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_leaks(_docs(spark, docs), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start_word"]) for r in got) == [(1, 1, 50), (2, 1, 7), (3, 2, 0), (8, 1, 15), (8, 2, 0)]
    assert all(r["similarity"] == 1 for r in got if r["doc_id"] != 2)
    assert decontaminate.find_leaks(_docs(spark, docs), bench.limit(0)).count() == 0


def test_fingerprint_index_covers_its_radius():
    assert decontaminate.RADIUS < decontaminate.BLOCKS * (decontaminate.BLOCK_FLIPS + 1)


def _without_repeats(rows):
    """The definition, byte by byte."""
    length, least, out = repeated_bytes.LENGTH, {}, {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - length + 1):
            window = text[at:at + length]
            least[window] = min(least.get(window, i), i)
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if least[text[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out[i] = (len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize("block_bytes, gram_runs", [(8 << 20, 20_000), (2_000, 20_000), (2_000, 3)])
def test_repeated_passages_are_cut_as_defined(spark, monkeypatch, block_bytes, gram_runs):
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_bytes, "GRAM_RUNS", gram_runs)
    rnd = random.Random(3)
    base = [" ".join(rnd.choice(["the", "of", "né", "a", "xyz", "longer"]) for _ in range(rnd.randint(1, 90))) for _ in range(20)]
    rows = list(enumerate(base))
    for i in range(20, 80):
        a, b = rnd.choice(base), rnd.choice(base)
        cut = rnd.randint(0, len(a))
        rows.append((i, rnd.choice([a, a[:cut] + "!" + a[cut + 2:], a[cut:] + b, a[cut:cut + 60] + str(i) + b[:55],
                                    "a " * rnd.randint(0, 200), None, "", str(i) * 40])))
    cut = repeated_bytes.cut_repeated(_docs(spark, rows)).collect()
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in cut} == _without_repeats(rows)


def test_keys_of_runs_with_the_same_gram_differ_in_both_halves():
    rnd = np.random.default_rng(6)
    passage = rnd.integers(97, 123, 80, dtype=np.uint8).tobytes()
    runs = {}
    for _ in range(200):
        text = passage + rnd.integers(97, 123, 26, dtype=np.uint8).tobytes()
        for start, length, key, gram in zip(*repeated_bytes.find_runs(text)):
            runs.setdefault(int(gram), {})[text[start:start + length + repeated_bytes.LENGTH - 1]] = int(key)
    most = max(runs.values(), key=len)
    assert len(most) > 100
    assert len({key >> 32 for key in most.values()}) == len({key & 0xFFFFFFFF for key in most.values()}) == len(most)


def test_suffix_buckets_tell_fifty_bytes_apart():
    rnd = np.random.default_rng(2)
    strings = rnd.integers(97, 99, (40, repeated_bytes.WIDTH), dtype=np.uint8)
    strings[20:] = strings[:20]
    strings[30:, 60] ^= 1
    buckets = repeated_bytes.refine(strings)
    windows = [[bytes(row[i:i + 50]) for i in range(buckets.shape[1])] for row in strings]
    pairs = {(w, int(b)) for ws, bs in zip(windows, buckets) for w, b in zip(ws, bs)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({b for _, b in pairs})
