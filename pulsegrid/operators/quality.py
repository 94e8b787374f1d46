"""Data-quality checks of readings batches, the publication gate and batch reconciliation.

All checks are computed per arrival day from one classified frame, so a
single daily batch and a whole history of batches use the same plan. Counts
come from two grouped aggregates: one per ``(batch_date, quarantine_reason)``
and one per ``(batch_date, device_id, ts)`` key, both with map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.columns import BLOCKING_THRESHOLD, day_start, event_day, ratio_half_up
from pulsegrid.operators.validate import by_hour

# The eight checks in report order: (name, severity, threshold).
CHECKS = (
    ("duplicate_readings", "blocking", BLOCKING_THRESHOLD),
    ("null_key", "blocking", BLOCKING_THRESHOLD),
    ("schema_change", "warning", 0.0),
    ("out_of_range", "warning", 0.0),
    ("orphan_device", "warning", 0.0),
    ("out_of_window", "warning", 0.0),
    ("late_arrival", "warning", 0.0),
    ("silent_devices", "warning", 0.0),
)

QUALITY_COLUMNS = ("batch_date", "check_name", "severity", "rows_evaluated", "rows_failed",
                   "failure_rate", "threshold", "status", "checked_at")


REASONS = ("null_key", "out_of_range", "orphan_device", "out_of_window")


def key_counts(classified: DataFrame) -> DataFrame:
    """Rows per ``(batch_date, device_id, ts)`` key with both parts set: all rows and valid rows.

    ``classified`` is the output of ``classify_readings`` over one or many
    batches. This is the one aggregate that shuffles at key grain; the reason
    counts and the silent-device check use much smaller aggregates. Few keys
    repeat, so rows are dealt out before they are counted: a task that read
    them would hold a key for nearly each of its rows.
    """
    keyed = (classified.where(F.col("device_id").isNotNull() & F.col("ts").isNotNull())
             .select("batch_date", "device_id", "ts", "quarantine_reason"))
    return by_hour(keyed).groupBy("batch_date", "device_id", "hour", "ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("quarantine_reason").isNull()).alias("n_valid"),
    )


def batch_counts(classified: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Per arrival day: batch rows, rows per reason, duplicates, valid keys, late keys and invalid copies.

    ``keys`` are the ``key_counts`` of ``classified`` if they are known already.

    Duplicates count rows with a full key beyond the first of each key; valid
    and late rows are deduplicated keys; invalid copies are flagged rows whose
    key occurs more than once in the batch.
    """
    reason = F.col("quarantine_reason")
    by_reason = classified.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(reason.isNotNull()).alias("quarantined_rows"),
        *[F.count_if(reason == F.lit(r)).alias(f"n_{r}") for r in REASONS],
    )
    valid = F.col("n_valid") > 0
    by_key = (key_counts(classified) if keys is None else keys).groupBy("batch_date").agg(
        F.sum("n").alias("keyed_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(valid & (F.col("ts") < day_start("batch_date"))).alias("late_rows"),
        F.sum(F.when(F.col("n") > 1, F.col("n") - F.col("n_valid")).otherwise(F.lit(0))).alias("invalid_duplicates"),
    )
    out = by_reason.join(by_key, "batch_date", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "batch_date",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in (
            "batch_rows", "quarantined_rows", "n_null_key", "n_out_of_range", "n_orphan_device", "n_out_of_window",
            "keyed_rows", "distinct_keys", "valid_rows", "late_rows", "invalid_duplicates")],
    ).withColumn("duplicate_rows", F.col("keyed_rows") - F.col("distinct_keys"))


def silent_device_counts(classified: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per run day: activated catalog devices, and those with no valid reading dated that day.

    ``catalog`` holds ``(run_date, device_id, activated_on)`` rows of each
    run's catalog. A reading dated ``d`` can only arrive in batch ``d`` or
    later, so silver as of run ``d`` holds such a reading exactly when batch
    ``d`` has a valid row dated ``d``. The devices heard per day come from a
    partial aggregate at device-day grain.
    """
    active = (catalog.where(F.col("activated_on") <= F.col("run_date"))
              .select(F.col("run_date").alias("batch_date"), "device_id").distinct())
    heard = (classified.where(F.col("quarantine_reason").isNull() & (event_day("ts") == F.col("batch_date")))
             .select("batch_date", "device_id").distinct().withColumn("_heard", F.lit(True)))
    joined = active.join(heard, ["batch_date", "device_id"], "left")
    return joined.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("active_devices"),
        F.count_if(F.col("_heard").isNull()).alias("silent_devices"),
    )


def quality_checks(counts: DataFrame, silent: DataFrame, schema_events: DataFrame | None,
                   run_days: DataFrame) -> DataFrame:
    """The eight check rows per run day, before status: name, severity, evaluated, failed, threshold.

    ``run_days`` (column ``run_date``) lists every run, so a day with an empty
    batch still gets its eight rows, with blocking rates of NULL.
    """
    days = run_days.select(F.col("run_date").alias("batch_date")).distinct()
    if schema_events is not None:
        events = schema_events.groupBy("batch_date").agg(F.count(F.lit(1)).alias("schema_events"))
    else:
        events = days.limit(0).withColumn("schema_events", F.lit(0).cast("long"))
    wide = days.join(counts, "batch_date", "left").join(silent, "batch_date", "left").join(events, "batch_date", "left")

    def z(column):
        return F.coalesce(F.col(column), F.lit(0)).cast("long")

    rows = {
        "duplicate_readings": (z("keyed_rows"), z("duplicate_rows")),
        "null_key": (z("batch_rows"), z("n_null_key")),
        "schema_change": (F.lit(None).cast("long"), z("schema_events")),
        "out_of_range": (z("batch_rows"), z("n_out_of_range")),
        "orphan_device": (z("batch_rows"), z("n_orphan_device")),
        "out_of_window": (z("batch_rows"), z("n_out_of_window")),
        "late_arrival": (z("valid_rows"), z("late_rows")),
        "silent_devices": (z("active_devices"), z("silent_devices")),
    }
    structs = [F.struct(F.lit(name).alias("check_name"), F.lit(sev).alias("severity"),
                        rows[name][0].alias("rows_evaluated"), rows[name][1].alias("rows_failed"),
                        F.lit(float(thr)).alias("threshold"))
               for name, sev, thr in CHECKS]
    return wide.select("batch_date", F.inline(F.array(*structs)))


def data_quality_daily(checks: DataFrame, checked_at=None) -> DataFrame:
    """Add the failure rate (half up, 4 decimals), status and ``checked_at``.

    ``fail`` when a blocking check's unrounded rate exceeds its threshold,
    ``warn`` when a warning has any failure, else ``pass``; a NULL rate passes.
    """
    # The unrounded rate as a correctly rounded double: exactly 5% equals the 0.05 threshold.
    exceeded = (F.col("rows_failed").cast("double") / F.col("rows_evaluated").cast("double")) > F.col("threshold")
    status = (F.when((F.col("severity") == "blocking") & (F.col("rows_evaluated") > 0) & exceeded, F.lit("fail"))
              .when((F.col("severity") == "warning") & (F.col("rows_failed") > 0), F.lit("warn"))
              .otherwise(F.lit("pass")))
    stamp = F.current_timestamp() if checked_at is None else F.lit(checked_at).cast("timestamp")
    return checks.select(
        "batch_date", "check_name", "severity",
        F.col("rows_evaluated").cast("long").alias("rows_evaluated"),
        F.col("rows_failed").cast("long").alias("rows_failed"),
        ratio_half_up("rows_failed", "rows_evaluated", 4).alias("failure_rate"),
        F.col("threshold").cast("double").alias("threshold"),
        status.alias("status"),
        stamp.alias("checked_at"),
    )


def quality_gate(quality: DataFrame) -> DataFrame:
    """Failed blocking checks; any row for a day withholds that day's gold publication."""
    return quality.where((F.col("severity") == "blocking") & (F.col("status") == "fail")).select(
        "batch_date", "check_name", "rows_evaluated", "rows_failed", "failure_rate")


def blocked_days(readings: DataFrame) -> DataFrame:
    """Arrival days (``batch_date``) that fail a blocking check, from landing readings alone.

    Both blocking checks are about reading keys, so neither the catalog nor the other six checks are needed.
    """
    full = F.col("device_id").isNotNull() & F.col("ts").isNotNull()
    # Rows without a full key need no counting by key.
    keys = by_hour(readings.where(full).select("batch_date", "device_id", "ts"))
    per_key = (keys.groupBy("batch_date", "device_id", "hour", "ts").agg(F.count(F.lit(1)).alias("n")).drop("hour")
               .unionByName(readings.where(~full).groupBy("batch_date").agg(F.count(F.lit(1)).alias("n")), allowMissingColumns=True))
    per_day = per_key.groupBy("batch_date").agg(
        F.sum("n").alias("rows"), F.sum(F.when(full, F.col("n"))).alias("keyed"), F.count_if(full).alias("keys"))
    repeated = F.try_divide(F.col("keyed") - F.col("keys"), F.col("keyed"))
    null_key = F.try_divide(F.col("rows") - F.coalesce("keyed", F.lit(0)), F.col("rows"))
    return per_day.where((repeated > BLOCKING_THRESHOLD) | (null_key > BLOCKING_THRESHOLD)).select("batch_date")


def blocked_by_counts(counts: DataFrame) -> DataFrame:
    """``blocked_days`` from the ``batch_counts`` of the same readings."""
    repeated, null_key = F.try_divide("duplicate_rows", "keyed_rows"), F.try_divide("n_null_key", "batch_rows")
    return counts.where((repeated > BLOCKING_THRESHOLD) | (null_key > BLOCKING_THRESHOLD)).select("batch_date")


def reconcile_batches(counts: DataFrame) -> DataFrame:
    """Per arrival day: batch = valid + quarantined + duplicates, with the invalid copies that break it.

    An invalid row sent twice is both quarantined and counted as a duplicate,
    so such a batch does not balance; ``invalid_duplicates`` explains the gap.
    """
    return counts.select(
        "batch_date", "batch_rows", "valid_rows", "quarantined_rows", "duplicate_rows", "invalid_duplicates",
        (F.col("batch_rows") == F.col("valid_rows") + F.col("quarantined_rows") + F.col("duplicate_rows"))
        .alias("balanced"),
    )


def single_check(classified: DataFrame, check_name: str, catalog: DataFrame | None = None,
                 schema_events: DataFrame | None = None, checked_at=None) -> DataFrame:
    """One named check for every arrival day of a classified batch, with rate and status.

    ``catalog`` (``run_date``, ``device_id``, ``activated_on``) is needed for
    ``silent_devices`` only; ``schema_events`` for ``schema_change`` only.
    """
    spark = classified.sparkSession
    days = classified.select(F.col("batch_date").alias("run_date")).distinct()
    if catalog is None:
        catalog = spark.createDataFrame([], "run_date date, device_id string, activated_on date")
    silent = silent_device_counts(classified, catalog)
    checks = quality_checks(batch_counts(classified), silent, schema_events, days)
    return data_quality_daily(checks.where(F.col("check_name") == check_name), checked_at)


def check_duplicate_readings(classified: DataFrame) -> DataFrame:
    """Blocking: rows with a full key beyond the first of each key, over rows with a full key."""
    return single_check(classified, "duplicate_readings")


def check_null_key(classified: DataFrame) -> DataFrame:
    """Blocking: rows with a NULL device or timestamp, over all batch rows."""
    return single_check(classified, "null_key")


def check_out_of_range(classified: DataFrame) -> DataFrame:
    """Warning: rows with a vital sign outside its range, over all batch rows."""
    return single_check(classified, "out_of_range")


def check_orphan_device(classified: DataFrame) -> DataFrame:
    """Warning: rows of devices missing from the run's catalog, over all batch rows."""
    return single_check(classified, "orphan_device")


def check_out_of_window(classified: DataFrame) -> DataFrame:
    """Warning: rows timed outside the run's window, over all batch rows."""
    return single_check(classified, "out_of_window")


def check_schema_change(classified: DataFrame, schema_events: DataFrame) -> DataFrame:
    """Warning: schema events logged for the day; nothing is evaluated."""
    return single_check(classified, "schema_change", schema_events=schema_events)


def check_late_arrival(classified: DataFrame) -> DataFrame:
    """Warning: deduplicated valid rows timed before their arrival day, over deduplicated valid rows."""
    return single_check(classified, "late_arrival")


def check_silent_devices(classified: DataFrame, catalog: DataFrame) -> DataFrame:
    """Warning: activated catalog devices with no valid reading dated the arrival day."""
    return single_check(classified, "silent_devices", catalog=catalog)
