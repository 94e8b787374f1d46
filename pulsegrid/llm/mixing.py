"""Mix sources to target weights along a time-varying curriculum.

Each source has a weight schedule over training progress from 0 to 1. The integral of the schedule is the
source's share of the mix; its running integral is the source's token demand up to any moment. Inverting that
demand gives every document the moment at which training reaches it, and the mix is the documents in the order
of these moments. Everything is SQL over sizes; a source of any size is laid out in many small blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Schedule = Sequence[tuple[float, float]]

#: Documents laid out by one task at a time.
BLOCK_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks and ASCII control spaces; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def area(schedule: Schedule) -> float:
    """Integral over [0, 1] of a schedule given as (progress, weight) knots joined by straight lines."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def moment(schedule: Schedule, share: Column) -> Column:
    """Training progress at which ``share`` (0 to 1) of the schedule's area lies behind.

    Inverts the running integral: within a segment it is a quadratic, solved in the form that stays exact for
    level segments.
    """
    total, behind, out = area(schedule), 0.0, F.lit(schedule[-1][0])
    steps = []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        steps.append((t0, t1, w0, w1, behind))
        behind += (t1 - t0) * (w0 + w1) / 2
    for t0, t1, w0, w1, before in reversed(steps):
        rest = F.greatest(share * total - before, F.lit(0.0))
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * (w1 - w0) / (t1 - t0) * rest, F.lit(0.0)))
        here = F.lit(t0) + F.when(rest > 0, 2 * rest / (root + w0)).otherwise(0.0)
        out = F.when(share * total <= before + (t1 - t0) * (w0 + w1) / 2, F.least(here, F.lit(t1))).otherwise(out)
    return out


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], budget: float, max_epochs: float) -> DataFrame:
    """Words to take from each source; ``sizes`` has ``source`` and ``source_size``, one row each.

    Sources take the schedules in code-point order, null last, starting over when they run out. They share
    ``budget`` times all words by area; no target exceeds ``max_epochs`` times its source, and what is above is
    shared again by area. The final level is found directly: in order of size per weight, a source is full if
    all later ones at its level would still fit into the budget.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", "turn").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weights = F.array(*[F.lit(float(area(s))) for s in schedules])
    filled = (
        sizes.withColumn("turn", F.row_number().over(ranked) - 1)
        .withColumn("weight", F.get(weights, F.col("turn") % len(schedules)))
        .withColumn("most", F.col("source_size") * max_epochs)
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * min(budget, max_epochs))
        .withColumn("rest", F.col("wanted") - F.coalesce(F.sum("most").over(by_level), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0)))
        .withColumn("full", F.col("level") * F.col("open") <= F.col("rest"))
        # The first source that isn't full sets the level of all that aren't.
        .withColumn("common", F.min(F.when(~F.col("full"), F.struct("level", "turn", F.expr("rest / open as share"))))
                    .over(everything)["share"])
    )
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("weight") * F.col("common")))
    return filled.select("source", "source_size", "turn", target.alias("target"))


def plan_mix(docs: DataFrame, schedules: Sequence[Schedule], size: Column | str = "size", source_col: str = "source",
             id_col: str = "doc_id", budget: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """What the mix takes of every document, and when.

    ``size`` is a column of words in each document, or an expression for it. Returns each row of ``docs`` as the struct ``row``, with ``size`` (words), ``source_size``, ``target`` (words
    wanted of its source), ``taken`` (words taken, repeats counted) and ``readings``: for each time the document
    is read, the training progress ``at`` and the ``words`` read. A source is read in a seeded random order,
    document by document and from the start again, until its target is reached; the document being read then
    counts only up to the target, all others whole. Documents of size 0 are never read. Null is a source of its
    own. The order depends on id and size alone, so reruns agree; repeated rows are separate documents.
    """
    sized = docs.select(F.struct("*").alias("row"), (F.col(size) if isinstance(size, str) else size).cast("long").alias("size"),
                        F.col(source_col).cast("string").alias("source"),
                        F.xxhash64(F.col(id_col), F.lit(seed)).alias("order"))
    # Blocks are ranges of the order, so their number has no influence on the result.
    blocks = max(1, docs.count() // BLOCK_ROWS)
    sized = sized.withColumn("block", F.floor((F.col("order") / 2.0**64 + 0.5) * blocks))
    per_block = sized.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    targets = source_targets(per_block.groupBy("source").agg(F.sum("block_size").alias("source_size")),
                             schedules, budget, max_epochs)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    layout = (per_block.withColumn("block_start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0))).alias("b")
              .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
              .select(F.col("b.source").alias("of"), F.col("block").alias("part"), "block_start", "source_size",
                      "turn", "target"))

    inside = (Window.partitionBy("source", "block").orderBy("order", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("offset", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(layout, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part"))))
    readings = []
    for epoch in range(math.ceil(max_epochs)):
        start = F.col("source_size") * epoch + F.col("block_start") + F.col("offset")
        read = F.greatest(F.least(F.round("target").cast("long") - start, F.col("size")), F.lit(0))
        at = F.lit(None).cast("double")
        for turn, schedule in enumerate(schedules):
            at = F.when(F.col("turn") % len(schedules) == turn, moment(schedule, F.try_divide(start, F.col("target")))).otherwise(at)
        readings.append(F.struct(at.alias("at"), read.cast("long").alias("words")))
    return (placed.withColumn("readings", F.filter(F.array(*readings), lambda r: r["words"] > 0))
            .withColumn("taken", F.aggregate("readings", F.lit(0).cast("long"), lambda total, r: total + r["words"]))
            .select("row", "size", "source_size", "target", "taken", "readings"))


def in_training_order(plan: DataFrame) -> DataFrame:
    """The mix itself: the rows of a plan once for each reading, range-sorted by training progress.

    Adds ``mix_at`` and ``mix_words`` (words of this reading that count) to the columns of the documents.
    """
    own = ["mix_at", "mix_words"]
    kept = [c for c in plan.schema["row"].dataType.names if c.lower() not in own]
    rows = plan.select("row", F.explode("readings").alias("reading"))
    return (rows.select(*[F.col("row")[c].alias(c) for c in kept], F.col("reading.at").alias("mix_at"),
                        F.col("reading.words").alias("mix_words")).orderBy("mix_at"))
