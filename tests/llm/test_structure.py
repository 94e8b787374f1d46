"""Periodic runs, fingerprints and conversation repair against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pulsegrid.llm import conversations, periodic, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _runs(words):
    """The definition, period by period: start, length and period of each run."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(24, 3 * period):
                found.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _collapsed(words):
    gone = {i for start, length, period in _runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _patchwork(rnd):
    words = []
    for _ in range(rnd.randint(0, 6)):
        stretch = [f"w{rnd.randint(0, rnd.choice([1, 3, 60]))}" for _ in range(rnd.randint(1, 30))]
        words += stretch * rnd.choice([1, 1, 3, 4, 9]) + stretch[:rnd.randint(0, len(stretch))]
    return words


def test_runs_and_collapsed_texts_follow_their_definition(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice([" ", "\n\t", "  "]).join(_patchwork(rnd))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, " \x0b\n "), (203, "a " * 5000), (204, "  é " * 30), (205, "b " * 23), (205, "b " * 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit("x"), "start": F.lit(1)})
    found = periodic.collapse_runs(docs)
    assert sorted(found.columns) == ["collapsed", "doc_id", "runs", "start"]
    got = sorted((r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in found.collect())
    assert got == sorted((i, _runs(WORD.findall(t or "")), _collapsed(WORD.findall(t or ""))) for i, t in rows)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def test_extensions_equal_a_plain_comparison():
    rnd = np.random.default_rng(3)
    words = np.append(np.tile(rnd.integers(0, 2, 40), 12)[:470], -1)
    i, j = rnd.integers(0, 470, (2, 500))
    i, j = i[i != j], j[i != j]
    plain = periodic.common_words(np.append(words, np.arange(-500, -1)), i, j, np.full(len(i), 471))
    assert (periodic.Extensions(words)(i, j) == plain).all()


def _print(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _reachable(prints):
    """The smallest id that can be reached from each id over pairs of close fingerprints."""
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


def test_fingerprints_and_their_groups_follow_their_definition(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join(rnd.choice("The of É a Xyz longer".split()) + str(rnd.randint(0, 9)) for _ in range(rnd.choice([1, 2, 5, 300]))))
            for i in range(40)]
    for i in range(40, 160):
        words = rnd.choice(rows[:40])[1].split()
        words[rnd.randrange(len(words))] = "new"
        rows.append((i, rnd.choice([" ", "\n"]).join(words)))
    rows += [(200, None), (201, ""), (202, " \t"), (203, rows[3][1].upper()), (204, "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("x"))
    got = {r["doc_id"]: (r["bits"] % 2**64, r["component_id"]) for r in simhash.group_by_fingerprint(docs).collect()}
    prints = {i: _print(t) for i, t in rows}
    groups = _reachable(prints)
    assert len(set(groups.values())) < len(rows) - 40
    assert got == {i: (prints[i], groups[i]) for i in prints}
    assert simhash.group_by_fingerprint(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [2_000, 2])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rnd = random.Random(5)
    prints = {rnd.getrandbits(64) & rnd.choice([2**64 - 1, 2**40 - 1]) for _ in range(60)}
    for _ in range(240):
        prints.add(rnd.choice(sorted(prints)) ^ 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64) ^ (1 << rnd.randrange(64)) * rnd.randint(0, 1))
    prints = dict(enumerate(sorted(prints)))
    rows = spark.createDataFrame([(i, b - 2**64 if b >> 63 else b) for i, b in prints.items()], "id long, bits long")
    links = [(r["a"], r["b"]) for r in simhash.link_prints(rows).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in links)
    linked = {i: i for i in prints}
    for a, b in links:
        old, new = max(linked[a], linked[b]), min(linked[a], linked[b])
        linked = {k: new if v == old else v for k, v in linked.items()}
    assert linked == _reachable(prints)


def test_thresholds_go_where_they_cost_least():
    assert simhash.allocate([[0, 5, 50, 500], [0, 1, 2, 500]], 2) == (7, [0, 1])
    assert simhash.allocate([[0, 5, 50, 500], [0, 1, 2, 4]], 2) == (4, [-1, 2])


def _cheapest(turns):
    """Least cost, edits and repaired lines among all sequences of edits with up to three insertions in one place."""
    best, seen = None, set()
    faults = []
    for role, text in turns:
        words = WORD.findall(text or "")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1][-1] not in ".!?" else "")
        seen.add((role, text))
    for inserts in product(range(4), repeat=len(turns) + 1):
        if sum(inserts) > len(turns) + 2:
            continue
        for edits in product(*("D" if f in ("blank", "duplicate") else "DKR" for f in faults)):
            audit, lines, cost = "", [], 0
            for i, new in enumerate(inserts):
                for _ in range(new):
                    lines.append(("assistant" if lines and (lines[-1][0] or "")[:1] == "u" else "user", ""))
                audit, cost = audit + "I" * new, cost + 3 * new
                if i < len(turns):
                    audit, cost = audit + edits[i], cost + {"D": 4, "K": 0, "R": 3}[edits[i]]
                    if edits[i] != "D":
                        cost += 3 * (faults[i] == "truncated")
                        new_role = "assistant" if lines and (lines[-1][0] or "")[:1] == "u" else "user"
                        lines.append((turns[i][0] if edits[i] == "K" else new_role, turns[i][1]))
            if re.fullmatch("(s?(ua)+)?", "".join((role or " ")[:1] for role, _ in lines)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(f"{role}:{text}" for role, text in lines)
    return faults, best


def test_repairs_are_the_cheapest_and_first_of_equals(spark):
    # The turns are made up for this test.
    rnd = random.Random(6)
    talks = {i: [(rnd.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]),
                  rnd.choice(["Yes.", "No!", "Why?", "Well", "Then", f"So {i}.", f"{rnd.random()}. ", "", " ", None]))
                 for _ in range(rnd.randint(1, 4))] for i in range(120)}
    rows = [(i, 2 * turn if turn else None, role, text, "x") for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string")
    got = {r["conv_id"]: r for r in conversations.repair_report(turns).collect()}
    assert set(got) == set(talks)
    for i, talk in talks.items():
        faults, (cost, audit, text) = _cheapest(talk)
        row = got[i]
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), (talk, audit, row)
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == max(0, len(talk) - 2)
        initials = [(role or " ")[0] for role, _ in talk]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_conversations_are_repaired_across_batches_and_files(spark, monkeypatch):
    # The turns are made up for this test.
    monkeypatch.setattr(conversations, "NOTES_IN_MEMORY", 1_000)
    rows = [(None, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(25_000) if i != 12_001]
    rows += [(7, 1, "user", "One."), (7, 1, "user", "One."), (8, 1, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = {r["conv_id"]: r for r in conversations.repair_report(turns).collect()}
    assert report[None]["audit"] == "K" * 12_001 + "I" + "K" * 12_998 and report[None]["gaps"] == 1
    assert (report[7]["audit"], report[7]["duplicate"], report[8]["audit"]) == ("KDI", 1, "D")
    repaired = conversations.repair_turns(turns)
    lines = repaired.where("conv_id is null and edit != 'D'").orderBy("place").collect()
    assert [r["role"] for r in lines] == ["user", "assistant"] * 12_500 and lines[12_001]["text"] == ""
    assert conversations.repair_report(turns.limit(0)).count() == 0
