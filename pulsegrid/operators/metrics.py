"""Gold business tables: daily user activity and the device health grid.

Both are two-level aggregations: readings are first reduced per device and
event day (map-side partial aggregation collapses ~288 rows per device-day
before any shuffle), and only those small per-device rows are joined to the
catalog and sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import EXPECTED_READINGS_PER_DAY, LOOKBACK_DAYS, as_col, event_day, ratio_half_up

USER_METRICS_COLUMNS = ("user_id", "metric_date", "steps", "hr_avg", "hr_min", "hr_max",
                        "sleep_minutes", "devices_reporting")
DEVICE_HEALTH_COLUMNS = ("device_id", "metric_date", "user_id", "model", "firmware", "readings_count",
                         "completeness", "battery_avg", "battery_min", "last_reading_at", "has_signal")


def device_day_activity(readings: DataFrame) -> DataFrame:
    """Per device and event day: step sum and heart-rate sum, count, min and max."""
    return readings.groupBy("device_id", event_day("ts").alias("metric_date")).agg(
        F.sum("steps").alias("steps"),
        F.sum("heart_rate").alias("hr_sum"),
        F.count("heart_rate").alias("hr_count"),
        F.min("heart_rate").alias("hr_min"),
        F.max("heart_rate").alias("hr_max"),
    )


def device_day_sleep(sessions: DataFrame) -> DataFrame:
    """Sleep minutes per device and start day (session type exactly ``sleep``)."""
    return (sessions.where(F.col("session_type") == "sleep")
            .groupBy("device_id", F.to_date("start_ts").alias("metric_date"))
            .agg(F.sum("duration_min").alias("sleep_minutes")))


def user_day_rollup(device_days: DataFrame, group: list) -> DataFrame:
    """Roll per-device day rows up to users.

    ``device_days`` carries ``device_id``, ``user_id``, ``metric_date``, the
    activity columns of :func:`device_day_activity` and ``sleep_minutes``.
    Steps and sleep are the maximum over the user's devices, heart rate is
    pooled over all readings and rounded half up to one decimal.
    """
    agg = device_days.groupBy(*group).agg(
        F.max("steps").alias("steps"),
        F.sum("hr_sum").alias("hr_sum"),
        F.sum("hr_count").alias("hr_count"),
        F.min("hr_min").alias("hr_min"),
        F.max("hr_max").alias("hr_max"),
        F.max("sleep_minutes").alias("sleep_minutes"),
        F.count_distinct("device_id").alias("devices_reporting"),
    )
    return agg.select(
        *group,
        F.col("steps").cast("long").alias("steps"),
        ratio_half_up("hr_sum", "hr_count", 1).alias("hr_avg"),
        F.col("hr_min").cast("long").alias("hr_min"),
        F.col("hr_max").cast("long").alias("hr_max"),
        F.coalesce(F.col("sleep_minutes"), F.lit(0)).cast("long").alias("sleep_minutes"),
        F.col("devices_reporting").cast("long").alias("devices_reporting"),
    )


def daily_user_metrics(readings: DataFrame, sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per user and day from silver readings and sessions and one device catalog.

    Devices map to owners through distinct ``(device_id, user_id)`` pairs of the
    catalog (unknown devices drop). Sleep only counts for devices with a
    reading that day, and a user-day without readings has no row.
    """
    owners = catalog.select("device_id", "user_id").distinct()
    activity = device_day_activity(readings)
    sleep = device_day_sleep(sessions)
    device_days = activity.join(owners, "device_id").join(sleep, ["device_id", "metric_date"], "left")
    return user_day_rollup(device_days, ["user_id", "metric_date"]).select(*USER_METRICS_COLUMNS)


def device_day_signal(readings: DataFrame) -> DataFrame:
    """Per device and event day: reading count, battery sum and minimum, last reading time."""
    return readings.groupBy("device_id", event_day("ts").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("readings_count"),
        F.sum("battery").alias("battery_sum"),
        F.count("battery").alias("battery_count"),
        F.min("battery").alias("battery_min"),
        F.max("ts").alias("last_reading_at"),
    )


def device_date_spine(catalog: DataFrame, first_day, last_day) -> DataFrame:
    """One row per catalog row and day from ``max(first_day, activated_on)`` to ``last_day``.

    Bounds may be columns of ``catalog`` or literals. The ``sequence`` is
    guarded so an activation after the last day yields no rows.
    """
    start = F.greatest(as_col(first_day), F.col("activated_on"))
    end = as_col(last_day)
    days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    return catalog.withColumn("metric_date", F.explode(days))


def health_values(expected: int = EXPECTED_READINGS_PER_DAY) -> list[Column]:
    """Output expressions of the health grid over a spine left-joined to per-day signal."""
    count = F.coalesce(F.col("readings_count"), F.lit(0)).cast("long")
    return [
        count.alias("readings_count"),
        ratio_half_up("coalesce(readings_count, 0)", str(int(expected)), 3).alias("completeness"),
        ratio_half_up("battery_sum", "battery_count", 1).alias("battery_avg"),
        F.col("battery_min").cast("long").alias("battery_min"),
        F.col("last_reading_at"),
        (count > 0).alias("has_signal"),
    ]


def device_health(readings: DataFrame, catalog: DataFrame, run_date,
                  expected: int = EXPECTED_READINGS_PER_DAY) -> DataFrame:
    """Gap-filled device-day grid of one run.

    ``readings`` is silver restricted to the run's window. The grid starts at
    the earliest day with data (so an empty window yields no rows), covers each
    catalog row from its activation on, and carries today's owner, model and
    firmware. Completeness is ``readings_count / expected`` and is not capped.
    """
    signal = device_day_signal(readings)
    first_day = signal.agg(F.min("metric_date")).first()[0]
    if first_day is None:
        return _empty_health(readings.sparkSession)
    spine = device_date_spine(catalog.select("device_id", "user_id", "model", "firmware", "activated_on"),
                              F.lit(first_day), as_col(run_date).cast("date"))
    grid = spine.join(signal, ["device_id", "metric_date"], "left")
    return grid.select("device_id", "metric_date", "user_id", "model", "firmware", *health_values(expected))


def _empty_health(spark) -> DataFrame:
    schema = ("device_id string, metric_date date, user_id string, model string, firmware string, "
              "readings_count bigint, completeness double, battery_avg double, battery_min bigint, "
              "last_reading_at timestamp, has_signal boolean")
    return spark.createDataFrame([], schema)


def settling_time(by_run: DataFrame, last_lag: int = LOOKBACK_DAYS) -> DataFrame:
    """How far the stored user metrics had settled 0 to ``last_lag`` days after the day they describe.

    ``by_run`` has one row per user, day and run that wrote it, with its ``run_date``. A row stands until the next run
    that writes the same user and day. ``settled`` counts rows stored with their final values, and ``steps_share`` is the
    share of the final steps that was stored by then. Every lag has a row, also without any metrics.
    """
    of_day = Window.partitionBy("user_id", "metric_date").orderBy("run_date")
    values = F.struct(*USER_METRICS_COLUMNS[2:])
    rows = by_run.select("user_id", "metric_date", "steps", F.datediff("run_date", "metric_date").alias("since"), values.alias("written"),
                         F.datediff(F.lead("run_date").over(of_day), "metric_date").alias("until"),
                         F.last(values).over(of_day.rowsBetween(0, Window.unboundedFollowing)).alias("final"))
    # The last write of a day adds it to the totals, once.
    is_last = F.col("until").isNull()
    stood = rows.where(F.col("since") <= F.coalesce("until", F.lit(last_lag + 1)) - 1).select(
        "steps", F.explode(F.sequence("since", F.coalesce("until", F.lit(last_lag + 1)) - 1)).alias("lag_days"),
        F.col("written").eqNullSafe(F.col("final")).alias("same"))
    by_lag = stood.groupBy("lag_days").agg(F.count("*").alias("stored"), F.count_if("same").alias("settled"), F.sum("steps").alias("steps"))
    totals = rows.where(is_last).agg(F.count("*").alias("user_days"), F.sum("steps").alias("final_steps"))
    lags = by_run.sparkSession.range(last_lag + 1).select(F.col("id").cast("int").alias("lag_days"))
    # The totals are a single row.
    return lags.join(by_lag, "lag_days", "left").join(F.broadcast(totals)).select(
        "lag_days", "user_days", (F.col("user_days") - F.coalesce("stored", F.lit(0))).alias("missing"),
        F.coalesce("settled", F.lit(0)).cast("long").alias("settled"),
        (F.coalesce("steps", F.lit(0)).cast("double") / F.nullif(F.col("final_steps").cast("double"), F.lit(0.0))).alias("steps_share"))
