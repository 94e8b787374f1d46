"""Repair of conversations: the cheapest edits that leave complete turns of user and assistant in alternation.

All turns of a conversation go to one task, sorted, and are read as a stream, so no conversation has to fit in memory.
It passes twice. First the turns come last to first, without their texts: a dynamic programme over four states finds the
cheapest repair of all that follows, and notes one byte a turn, the best edit in each state. Then the turns come in order
with their texts, and the notes tell what to do with each. The notes of a very long conversation go to a temporary file
of the task, which is gone when the task ends; a lost task starts anew.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
#: Edits in the order in which equally cheap ones are preferred.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
#: States by what came last: nothing, a system turn, a user turn, an assistant turn. ``NEXT`` holds who may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: Cheapest edits after the last turn, and their cost: an assistant turn is due after a user turn, both after a system turn.
END_COSTS = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
#: Notes of one conversation that stay in memory, in bytes.
NOTES_IN_MEMORY = 16 << 20


def _due(state: int) -> int:
    """The state after an inserted or rerolled turn: the assistant's after the user's, else the user's."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=100_000)
def _step(initial: str, fault: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Least cost from a turn on in each state, and the best edits, two bits for each state; ``after`` are those behind it."""
    extra = TRUNCATED_COST if fault == "truncated" else 0
    options = []
    for state in range(4):
        edits = {DELETE: COSTS[DELETE] + after[state]}
        if fault not in ("blank", "duplicate"):
            edits[REROLE] = COSTS[REROLE] + extra + after[_due(state)]
            if initial in NEXT[state]:
                edits[KEEP] = COSTS[KEEP] + extra + after[NEXT[state][initial]]
        options.append(edits)
    # An insertion leads to another state at the same turn. Two in a row can pay, three come back to the first state.
    plain = [min(edits.values()) for edits in options]
    for _ in range(2):
        for state in range(4):
            options[state][INSERT] = COSTS[INSERT] + min(plain[_due(state)], options[_due(state)].get(INSERT, plain[_due(state)]))
    best = [min((cost, edit) for edit, cost in edits.items()) for edits in options]
    return tuple(cost for cost, _ in best), sum("DIKR".index(edit) << 2 * state for state, (_, edit) in enumerate(best))


def examined(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``turns`` with place, first fault, missing turn numbers before each and whether its role may follow the last one.

    Turns are in order of their number, null first, then of role and text. A fault is ``blank``, ``duplicate`` (role and
    text were there before), ``truncated`` (no full stop, question or exclamation mark at the end) or empty.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]
    in_order = Window.partitionBy("conv").orderBy(*order, "seen")
    rows = turns.select(F.col(id_col).alias("conv"), F.col("turn").cast("long").alias("turn"), "role", "text")
    ending = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    before = F.lag(initial).over(in_order)
    return (rows.withColumn("seen", F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())))
            .withColumns({
                "place": F.row_number().over(in_order),
                "fault": F.when(ending == "", "blank").when(F.col("seen") > 1, "duplicate")
                          .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""),
                "missing": F.coalesce(F.greatest(F.col("turn") - F.lag("turn").over(in_order) - 1, F.lit(0)), F.lit(0)),
                "illegal": F.coalesce(~F.concat(before, initial).isin("su", "ua", "au"), F.lit(False)),
            }).drop("seen"))


class _Notes:
    """Bytes that are written one by one and read back from the last to the first, from a file if there are many."""

    def __init__(self):
        self.file, self.size = SpooledTemporaryFile(max_size=NOTES_IN_MEMORY), 0

    def add(self, value: int) -> None:
        self.file.write(bytes((value,)))
        self.size += 1

    def backwards(self, chunk: int = 1 << 16):
        for end in range(self.size, 0, -chunk):
            start = max(0, end - chunk)
            self.file.seek(start)
            yield from reversed(self.file.read(end - start))
        self.file.close()


def _repaired(rows):
    """Repaired turns of one conversation, given its turns last to first and then once more in order, with texts."""
    notes, costs, state = _Notes(), END_COSTS, START
    edits = None
    for row in rows:
        if row.backward:
            costs, note = _step((row.role or "")[:1], row.fault, costs)
            least = min(costs)  # costs count from the least one, so that few different steps are there to remember
            costs = tuple(c - least for c in costs)
            notes.add(note)
            continue
        edits = edits or notes.backwards()
        note = next(edits)
        while (edit := "DIKR"[note >> 2 * state & 3]) == INSERT:
            state = _due(state)
            yield (row.conv, INSERT, "", 0, False, _role(state), "")
        if edit == DELETE:
            yield (row.conv, edit, row.fault, row.missing, row.illegal, None, None)
            continue
        state = _due(state) if edit == REROLE else NEXT[state][row.role[0]]
        yield (row.conv, edit, row.fault, row.missing, row.illegal, _role(state) if edit == REROLE else row.role, row.text)
    while state in (SYSTEM, USER):
        state = _due(state)
        yield (row.conv, INSERT, "", 0, False, _role(state), "")


def _role(state: int) -> str:
    return "assistant" if state == ASSISTANT else "user"


_TURN = "conv string, edit string, fault string, missing bigint, illegal boolean, role string, text string"
_REPORT = ("conv string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")


def _streams(frames):
    """All rows of some frames in order, as one stream for each conversation."""
    return groupby((row for frame in frames for row in frame.itertuples(index=False)), key=lambda row: row.conv)


def _in_frames(rows, schema: str, size: int = 10_000):
    names, batch = [field.split()[0] for field in schema.split(", ")], []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield pd.DataFrame(batch, columns=names)
            batch = []
    yield pd.DataFrame(batch, columns=names)


def _repairs(turns: DataFrame, id_col: str) -> DataFrame:
    passes = (examined(turns, id_col).withColumn("conv", F.col("conv").cast("string"))
              .withColumn("backward", F.explode(F.array(F.lit(True), F.lit(False)))))
    ordered = (passes.select("conv", "backward", F.when(F.col("backward"), -F.col("place")).otherwise(F.col("place")).alias("at"),
                             F.when(~F.col("backward"), F.col("text")).alias("text"), "role", "fault", "missing", "illegal")
               .repartition("conv").sortWithinPartitions("conv", "at"))
    return ordered.mapInPandas(
        lambda frames: _in_frames((turn for _, rows in _streams(frames) for turn in _repaired(rows)), _TURN), _TURN)


def repair_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Every turn of every conversation after its repair, with the edit that made it; deleted ones have no role and text.

    Turns have ``turn``, ``role`` and ``text``. What is left of a conversation is nothing, or turns of user and assistant in
    alternation behind at most one system turn. Keeping a turn is free, giving it another role costs 3, an empty new turn 3
    and deleting one 4, which blank and repeated turns require. Truncated turns that stay cost 3 more. Of equally cheap
    repairs the one whose edits come first in the alphabet is taken. ``place`` counts the edits of a conversation from 1.
    Roles count by their first letter, so turns without a role are never kept as they are. Null ids are one conversation.
    """
    kind = turns.schema[id_col].dataType
    numbered = _repairs(turns, id_col).mapInPandas(
        lambda frames: _in_frames(((*row[:2], place, *row[2:]) for _, rows in _streams(frames) for place, row in enumerate(rows, 1)),
                                  _TURN.replace("edit string", "edit string, place bigint")),
        _TURN.replace("edit string", "edit string, place bigint"))
    return numbered.select(F.col("conv").cast(kind).alias(id_col), "place", "edit", "fault", "role", "text")


def _summary(conv: str, rows) -> tuple:
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, digest, started = [], hashlib.sha256(), False
    for row in rows:
        counts["gaps"] += row.missing
        counts["illegal"] += row.illegal
        if row.fault:
            counts[row.fault] += 1
        counts["cost"] += COSTS[row.edit] + (TRUNCATED_COST if row.fault == "truncated" and row.edit != DELETE else 0)
        audit.append(row.edit)
        if row.edit != DELETE:
            digest.update(f"{chr(10) if started else ''}{row.role}:{row.text}".encode())
            started = True
    return (conv, *counts.values(), "".join(audit), digest.hexdigest())


def repair_report(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row for each conversation: its faults, the cost of the repair, all edits and a digest of the repaired turns.

    ``gaps`` are turn numbers missing between the first and the last, ``illegal`` neighbours whose roles may not follow each
    other, both before the repair. ``repaired_sha256`` is taken of lines ``role:text``. See ``repair_turns`` for the rules.
    """
    kind = turns.schema[id_col].dataType
    report = _repairs(turns, id_col).mapInPandas(
        lambda frames: _in_frames((_summary(conv, rows) for conv, rows in _streams(frames)), _REPORT), _REPORT)
    return report.select(F.col("conv").cast(kind).alias(id_col), *report.columns[1:])
