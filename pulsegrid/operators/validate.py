"""Row validation, quarantine and deduplication of landing batches.

Each landing row is judged against the run of its arrival day ``d``: the
window ``[d - 7 days, d + 1 day)`` and the device catalog of ``d`` (the last
device snapshot on or before ``d``). Because every row carries its own
``batch_date``, one call classifies a single day's batch or a whole history of
batches with the same plan.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import (
    LOOKBACK_DAYS, MIN_STEPS, VALID_RANGES, as_col, event_day, in_window, whole_minutes,
)
from pulsegrid.session import ensure_checkpoint_dir
from pulsegrid.sources.landing import new_columns

# Quarantine rules in the order they are tried; a row gets the first that holds.
RULE_ORDER = ("null_key", "out_of_window", "orphan_device", "out_of_range")

# Tie order among rows sharing a reading key within one batch: the smallest
# heart rate wins, then steps, SpO2, battery and skin temperature, then columns new on landing, NULLs last.
READING_TIE_ORDER = ("heart_rate", "steps", "spo2", "battery", "skin_temp")


def _range_violation(column: str, low: int, high: int) -> Column:
    c = F.col(column)
    return c.isNull() | (c < low) | (c > high)


def quarantine_rules(lookback_days: int = LOOKBACK_DAYS) -> list[tuple[str, Column]]:
    """The ordered (reason, predicate) list; predicates see the ``_orphan`` marker of the catalog test."""
    out_of_range = F.col("steps") < MIN_STEPS
    for column, (low, high) in VALID_RANGES.items():
        out_of_range = _range_violation(column, low, high) | out_of_range
    rules = {
        "null_key": F.col("device_id").isNull() | F.col("ts").isNull(),
        "out_of_window": ~in_window("ts", "batch_date", lookback_days),
        "orphan_device": F.coalesce(F.col("_orphan"), F.lit(False)),
        "out_of_range": F.coalesce(out_of_range, F.lit(False)),
    }
    return [(name, rules[name]) for name in RULE_ORDER]


def reason_column(rules: list[tuple[str, Column]]) -> Column:
    """A ``when`` chain naming the first rule that holds, else NULL."""
    expr = None
    for name, predicate in rules:
        expr = F.when(predicate, F.lit(name)) if expr is None else expr.when(predicate, F.lit(name))
    return expr


def distinct_days(df: DataFrame, column: str) -> list:
    """The distinct non-NULL days of a date column, sorted (a list bounded by the calendar)."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


def day_map(spark, snapshot_days, run_days) -> DataFrame:
    """A small ``(run_date, snapshot_date)`` table: each run day's last snapshot day on or before it."""
    snaps = sorted(snapshot_days)
    rows = []
    for day in sorted(set(run_days)):
        at = bisect.bisect_right(snaps, day)
        rows.append((day, snaps[at - 1] if at else None))
    return spark.createDataFrame(rows, "run_date date, snapshot_date date")


def catalog_days(devices: DataFrame, run_days: DataFrame) -> DataFrame:
    """Map each run day to the catalog day it uses: the last snapshot day on or before it.

    ``run_days`` has one column ``run_date``. Both sides are day lists (one
    value per calendar day), so they are collected and matched on the driver
    and come back as a small local table that later joins broadcast for free.
    Runs before the first snapshot get a NULL catalog day.
    """
    return day_map(devices.sparkSession, distinct_days(devices, "snapshot_date"), distinct_days(run_days, "run_date"))


def catalog_by_run(devices: DataFrame, run_days: DataFrame) -> DataFrame:
    """Device catalog rows of each run: ``run_date`` plus the devices columns of its snapshot."""
    mapping = F.broadcast(catalog_days(devices, run_days))
    return devices.join(mapping, "snapshot_date").drop("snapshot_date")


# Sides of up to this many short rows are broadcast; beyond, the join shuffles.
BROADCAST_ROWS = 2_000_000


def classify_readings(batch: DataFrame, known_devices: DataFrame,
                      lookback_days: int = LOOKBACK_DAYS, day_map: DataFrame | None = None) -> DataFrame:
    """Add ``quarantine_reason`` to every landing row: the first failing rule, else NULL.

    Without ``day_map``, ``known_devices`` lists the catalog of each run as
    ``(run_date, device_id)``. With ``day_map`` (``run_date -> snapshot_date``,
    one row per day, see :func:`catalog_days`), ``known_devices`` is the device
    snapshot table itself and each batch day looks up its catalog day through
    the broadcast day map, so no catalog is copied per run.

    For a batch (not a stream) the catalog test runs at device-day grain: the
    distinct ``(batch_date, device_id)`` pairs (a partial aggregate, about one
    row per device and day) are anti-joined with the catalog and the orphan
    pairs are checkpointed and counted. Up to ``BROADCAST_ROWS`` of them
    are broadcast, so the readings themselves are never shuffled to be
    classified; beyond that the join falls back to a shuffle. A device sending
    a large share of all rows is a single pair. Streams join the catalog row
    by row (a stream-static join).
    """
    if day_map is None:
        known = known_devices.select(F.col("run_date").alias("_day"), "device_id")
        keyed = batch.withColumn("_day", F.col("batch_date"))
    else:
        known = known_devices.select(F.col("snapshot_date").alias("_day"), "device_id")
        days = F.broadcast(day_map.select(F.col("run_date").alias("batch_date"), F.col("snapshot_date").alias("_day")))
        keyed = batch.join(days, "batch_date", "left")
    known = known.where(F.col("device_id").isNotNull()).distinct()
    if batch.isStreaming:
        marked = known.withColumn("_known", F.lit(True))
        joined = keyed.join(marked, ["_day", "device_id"], "left").withColumn(
            "_orphan", F.col("_known").isNull()).drop("_known")
    else:
        pairs = keyed.select("batch_date", "_day", "device_id").where(F.col("device_id").isNotNull()).distinct()
        orphans = (pairs.join(known, ["_day", "device_id"], "left_anti")
                   .select("batch_date", "device_id", F.lit(True).alias("_orphan")))
        joined = keyed.join(bounded_broadcast(orphans), ["batch_date", "device_id"], "left")
    rules = quarantine_rules(lookback_days)
    classified = joined.withColumn("quarantine_reason", reason_column(rules)).drop("_orphan", "_day")
    return classified.select(*batch.columns, "quarantine_reason")


def bounded_broadcast(small: DataFrame) -> DataFrame:
    """Checkpoint a side expected to be small and broadcast it only when its row count is within bounds."""
    ensure_checkpoint_dir(small.sparkSession)
    small = small.checkpoint(eager=True)
    if small.count() <= BROADCAST_ROWS:
        return F.broadcast(small)
    return small


def first_per_key(df: DataFrame, keys, order_by: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order_by`` (a top-1 window)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def reading_tie_order(readings: DataFrame | None = None) -> list[Column]:
    """The tie order, with the new columns of ``readings`` last."""
    extra = [] if readings is None else new_columns(readings)
    return [F.col(c).asc_nulls_last() for c in (*READING_TIE_ORDER, *extra)]


def valid_readings(classified: DataFrame) -> DataFrame:
    """Unflagged rows, deduplicated per ``(device_id, ts, batch_date)`` with the tie order."""
    valid = classified.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    return first_per_key(valid, ["device_id", "ts", "batch_date"], reading_tie_order(valid))


#: Rows of a table that one task should get at most when they are dealt out by key.
TASK_ROWS = 2_000_000


def tasks_for(stored: DataFrame) -> list[int]:
    """The number of tasks to deal a stored table out to if the session's own would get too many rows each, else nothing."""
    tasks = -(-stored.count() // TASK_ROWS)
    return [tasks] if tasks > int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def by_hour(readings: DataFrame) -> DataFrame:
    """``readings`` with their clock ``hour``, dealt out by device and hour, so that steps within an hour share one shuffle."""
    return readings.withColumn("hour", F.date_trunc("hour", "ts")).repartition("device_id", "hour")


def deciding_columns(readings: DataFrame, wanted) -> list[str]:
    """The columns of the tie order up to the last ``wanted`` one; rows alike in these are alike in all wanted ones."""
    order = [*READING_TIE_ORDER, *new_columns(readings)]
    return order[:max((order.index(c) + 1 for c in wanted), default=0)]


def latest_readings(classified: DataFrame, wanted=None) -> DataFrame:
    """Silver after the runs of all batches: of each key ever valid, the tie-order winner of its last valid batch.

    With ``wanted``, a list of measures, the result is the key, its ``hour`` and these alone, dealt out by device and hour.
    Measures that can't change it aren't shuffled.
    """
    valid = classified.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    latest = F.col("batch_date").desc()
    if wanted is None:
        return first_per_key(valid, ["device_id", "ts"], [latest, *reading_tie_order(valid)])
    deciding = deciding_columns(valid, wanted)
    order = [latest, *[F.col(c).asc_nulls_last() for c in deciding]]
    narrow = by_hour(valid.select("device_id", "ts", "batch_date", *deciding))
    return first_per_key(narrow, ["device_id", "hour", "ts"], order).select("device_id", "hour", "ts", *wanted)


def latest_by_day(classified: DataFrame, tasks: Sequence[int] = ()) -> DataFrame:
    """``latest_readings`` with their ``event_date``, sorted by day, device and time in each task.

    The rows are dealt out by ranges of these three, so the shuffle that finds the latest also lays them out for storage.
    ``tasks`` is the outcome of ``tasks_for`` the landing table.
    """
    key = ["event_date", "device_id", "ts"]
    valid = (classified.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
             .withColumn("event_date", event_day("ts")).repartitionByRange(*tasks, *key))
    return first_per_key(valid, key, [F.col("batch_date").desc(), *reading_tie_order(valid)])


def quarantined_readings(classified: DataFrame) -> DataFrame:
    """Flagged rows with their reason, not deduplicated."""
    return classified.where(F.col("quarantine_reason").isNotNull())


def reading_versions(classified: DataFrame) -> DataFrame:
    """Every silver version of each reading key across all runs, with its lifetime.

    One row per ``(device_id, ts, batch_date)`` whose batch held a valid row of
    the key (the tie-order winner of that batch). ``valid_to`` is the next
    batch that replaced it (NULL for the current version). Silver as stored
    after run ``d`` is the versions with ``batch_date <= d < valid_to``; the
    final silver table is ``valid_to IS NULL``.

    One shuffle on ``(device_id, ts)`` serves both windows: the per-batch
    winner is the first row of each batch in ``(batch_date, tie order)`` and
    the lifetime is a ``lead`` over the winners in the same ordering.
    """
    extra = [c for c in classified.columns if c not in ("quarantine_reason",)]
    valid = classified.where(F.col("quarantine_reason").isNull()).select(*extra)
    ordered = Window.partitionBy("device_id", "ts").orderBy(F.col("batch_date"), *reading_tie_order(valid))
    winners = (valid.withColumn("_prev_batch", F.lag("batch_date").over(ordered))
               .where(F.col("_prev_batch").isNull() | (F.col("_prev_batch") != F.col("batch_date")))
               .drop("_prev_batch"))
    by_batch = Window.partitionBy("device_id", "ts").orderBy("batch_date")
    return winners.withColumn("valid_to", F.lead("batch_date").over(by_batch))


def counted_versions(classified: DataFrame) -> DataFrame:
    """``reading_versions`` of a stored table with the ``key_counts`` of all its keys, from a single shuffle.

    One row per ``(device_id, ts, batch_date)``: ``_n`` and ``_n_valid`` count its rows. Where none is valid, the row is
    no version. Rows are dealt out by ranges of day, device and time, so tables stored by day from them have few files.
    They are sorted once: the order that finds the winners of each batch serves the counts and the lifetimes too.
    """
    key = ["_day", "device_id", "ts"]
    keyed = (classified.where(F.col("device_id").isNotNull() & F.col("ts").isNotNull()).withColumn("_day", event_day("ts"))
             .repartitionByRange(*tasks_for(classified), *key))
    batch = Window.partitionBy(*key, "batch_date")
    invalid = F.col("quarantine_reason").isNotNull()
    first = (keyed.withColumn("_rn", F.row_number().over(batch.orderBy(invalid, *reading_tie_order(classified))))
             .withColumns({"_n": F.count(F.lit(1)).over(batch), "_n_valid": F.count_if(~invalid).over(batch)})
             .where("_rn = 1").withColumn("_valid_batch", F.when(F.col("_n_valid") > 0, F.col("batch_date"))))
    next_valid = F.expr(f"lead(_valid_batch) ignore nulls over (partition by {', '.join(key)} order by batch_date)")
    return first.withColumn("valid_to", next_valid).drop("_day", "_rn", "_valid_batch", "quarantine_reason")


def current_silver(versions: DataFrame) -> DataFrame:
    """The silver readings after all runs: the latest version of each key."""
    return versions.where(F.col("valid_to").isNull()).drop("valid_to")


def stamp_batch(df: DataFrame, run_date=None, loaded_at=None) -> DataFrame:
    """Add ``batch_date`` (when given) and ``loaded_at`` (default: the current time)."""
    if run_date is not None:
        df = df.withColumn("batch_date", as_col(run_date).cast("date"))
    return df.withColumn("loaded_at", F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp"))


# ---------------------------------------------------------------- sessions

def session_candidates(batch: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Cleaned session rows of each arrival batch, one per ``(session_id, batch_date)``.

    Rows with a NULL ``session_id`` or a start outside the batch's window are
    dropped without quarantine. Per id and batch the earliest start wins, ties
    broken by the smallest end (NULLs last), then device and type.
    ``duration_min`` is whole minutes from start to end, truncated toward zero.
    """
    kept = batch.where(F.col("session_id").isNotNull() & in_window("start_ts", "batch_date", lookback_days))
    order = [F.col("start_ts").asc(), F.col("end_ts").asc_nulls_last(),
             F.col("device_id").asc_nulls_last(), F.col("session_type").asc_nulls_last()]
    winners = first_per_key(kept, ["session_id", "batch_date"], order)
    return winners.withColumn("duration_min", whole_minutes("start_ts", "end_ts"))


SESSION_COLUMNS = ("session_id", "device_id", "session_type", "start_ts", "end_ts", "duration_min", "batch_date")


def session_versions(candidates: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Replay the daily session upserts of every batch at once, keeping each row's lifetime.

    A run ``d`` replaces the stored rows of a session id whose ``start_ts``
    lies in the window of ``d`` and inserts its row when none matched, so an
    id stored before the window is inserted again. Per session id the batches
    are folded in order with a higher-order ``aggregate`` over the id's
    versions (one per arrival day of that id, bounded by the calendar), all
    inside the JVM. Output: one row per stored row version with ``batch_date``
    (the run that wrote it) and ``valid_to`` (the run that replaced it, NULL
    while current).
    """
    entry = F.struct(*[F.col(c) for c in SESSION_COLUMNS])
    per_id = candidates.groupBy("session_id").agg(F.sort_array(F.collect_list(
        F.struct(F.col("batch_date").alias("k"), entry.alias("row")))).alias("versions"))
    slot_type = ("array<struct<row:struct<session_id:string,device_id:string,session_type:string,"
                 "start_ts:timestamp,end_ts:timestamp,duration_min:bigint,batch_date:date>,valid_to:date>>")
    lb = int(lookback_days)
    fold = F.expr(f"""
        aggregate(
          versions,
          cast(array() as {slot_type}),
          (acc, v) -> (
            case when exists(acc, s -> s.valid_to is null
                                        and s.row.start_ts >= cast(date_sub(v.k, {lb}) as timestamp)
                                        and s.row.start_ts < cast(date_add(v.k, 1) as timestamp))
            then concat(
                   transform(acc, s -> case when s.valid_to is null
                                              and s.row.start_ts >= cast(date_sub(v.k, {lb}) as timestamp)
                                              and s.row.start_ts < cast(date_add(v.k, 1) as timestamp)
                                            then named_struct('row', s.row, 'valid_to', v.k)
                                            else s end),
                   transform(filter(acc, s -> s.valid_to is null
                                              and s.row.start_ts >= cast(date_sub(v.k, {lb}) as timestamp)
                                              and s.row.start_ts < cast(date_add(v.k, 1) as timestamp)),
                             s -> named_struct('row', v.row, 'valid_to', cast(null as date))))
            else concat(acc, array(named_struct('row', v.row, 'valid_to', cast(null as date))))
            end))
    """)
    slots = per_id.select(F.explode(fold).alias("slot"))
    return slots.select("slot.row.*", F.col("slot.valid_to").alias("valid_to"))


def current_sessions(versions: DataFrame) -> DataFrame:
    """Silver sessions after all runs."""
    return versions.where(F.col("valid_to").isNull()).drop("valid_to")


# Earliest start of the window of a full refresh.
FULL_REFRESH_START = "2000-01-01"


def window_filter(df: DataFrame, ts_col: str, run_date, lookback_days: int = LOOKBACK_DAYS,
                  full_refresh: bool = False, day_col: str | None = None) -> DataFrame:
    """Rows of the run's window ``[run_date - lookback, run_date + 1)``; a full refresh starts in 2000.

    When the table has a day partition column, the same bounds are applied to
    it too, so the scan prunes partitions (a filter on the timestamp alone
    prunes none).
    """
    start = F.lit(FULL_REFRESH_START).cast("date") if full_refresh else F.date_sub(as_col(run_date).cast("date"),
                                                                                   lookback_days)
    end = F.date_add(as_col(run_date).cast("date"), 1)
    cond = (F.col(ts_col) >= start.cast("timestamp")) & (F.col(ts_col) < end.cast("timestamp"))
    if day_col:
        cond = cond & (F.col(day_col) >= start) & (F.col(day_col) < end)
    return df.where(cond)


def clean_sessions(batch: DataFrame, run_date=None, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Session rows of a batch with a session id and a start in the window, one per id, with ``duration_min``.

    ``run_date`` stamps the batch when given; otherwise each row keeps its own ``batch_date``.
    """
    if run_date is not None:
        batch = batch.withColumn("batch_date", as_col(run_date).cast("date"))
    return session_candidates(batch, lookback_days)
