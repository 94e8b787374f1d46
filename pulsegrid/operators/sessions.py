"""Reports over silver sessions: vital signs within each session, sessions recorded twice, and resting heart rate at night."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = ["device_id", "start_ts", "end_ts"]


def _hours(start: Column, end: Column) -> Column:
    """The clock hours that the half-open span ``[start, end)`` touches; none if it is empty."""
    last = F.date_trunc("hour", end - F.expr("interval 1 microsecond"))
    return F.when(start < end, F.sequence(F.date_trunc("hour", start), last, F.expr("interval 1 hour")))


def session_vitals(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    """Heart rate and steps during each session: one row per session, also without readings.

    A reading counts in every session of its device that holds its time. Readings are reduced to one row per device
    and hour first; a session takes whole hours from there and only looks into the readings of the hour it starts in
    and the hour it ends in. So long and nested sessions add little, and a device that sends a large share of all
    readings is spread over its hours. Sessions without device or end, or that end before they start, have no readings.
    Both inputs are read several times, so give stored tables.
    """
    hour = F.date_trunc("hour", "ts").alias("hour")
    known = readings.agg(F.date_trunc("hour", F.min("ts")), F.max("ts") + F.expr("interval 1 second")).first()
    values = [F.count(F.lit(1)).alias("readings"), F.sum("heart_rate").alias("hr_sum"), F.count("heart_rate").alias("hr_count"),
              F.min("heart_rate").alias("hr_min"), F.max("heart_rate").alias("hr_max"), F.sum("steps").alias("steps")]
    by_hour = readings.groupBy("device_id", hour).agg(*values)

    spans = sessions.select(*SPAN).where("device_id IS NOT NULL AND start_ts < end_ts").distinct()
    # Hours before the first and after the last reading hold nothing.
    hours = spans.withColumn("hour", F.explode(_hours(F.greatest("start_ts", F.lit(known[0])), F.least("end_ts", F.lit(known[1])))))
    whole = (F.col("start_ts") <= F.col("hour")) & (F.col("hour") + F.expr("interval 1 hour") <= F.col("end_ts"))
    inner = hours.where(whole).join(by_hour, ["device_id", "hour"]).drop("hour")
    edges = (hours.where(~whole).join(readings.select("device_id", "ts", "heart_rate", "steps", hour), ["device_id", "hour"])
             .where("start_ts <= ts AND ts < end_ts").groupBy(*SPAN).agg(*values))
    total = inner.unionByName(edges).groupBy(*SPAN).agg(
        F.sum("readings").alias("readings"), (F.sum("hr_sum") / F.sum("hr_count")).alias("hr_avg"),
        F.min("hr_min").cast("long").alias("hr_min"), F.max("hr_max").cast("long").alias("hr_max"),
        F.sum("steps").cast("long").alias("steps"))
    return (sessions.select("session_id", "session_type", *SPAN).join(total, SPAN, "left")
            .select("session_id", "device_id", "session_type", "start_ts", "end_ts",
                    F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), "hr_avg", "hr_min", "hr_max", "steps"))


def session_overlaps(sessions: DataFrame) -> DataFrame:
    """Sessions of one device and type that overlap in time, per device, type and day of the later start.

    Types compare without case and outer blanks; touching ends don't overlap. Each session is looked up in the hours
    that it covers, so only sessions that start in one of them meet it.
    """
    clean = (sessions.where("device_id IS NOT NULL AND session_id IS NOT NULL AND start_ts < end_ts")
             .select("device_id", F.lower(F.trim("session_type")).alias("session_type"), "session_id", "start_ts", "end_ts")
             .distinct())
    last_start = clean.agg(F.max("start_ts") + F.expr("interval 1 second")).first()[0]
    earlier = clean.select("device_id", "session_type", F.col("session_id").alias("first_id"), F.col("start_ts").alias("first_start"),
                           F.col("end_ts").alias("first_end"),
                           F.explode(_hours(F.col("start_ts"), F.least("end_ts", F.lit(last_start)))).alias("hour"))
    later = clean.withColumn("hour", F.date_trunc("hour", "start_ts"))
    pairs = (later.join(earlier, ["device_id", "session_type", "hour"])
             .where("start_ts < first_end AND session_id != first_id")
             .where("first_start < start_ts OR (first_start = start_ts AND first_id < session_id)"))
    shared = F.unix_micros(F.least("end_ts", "first_end")) - F.unix_micros("start_ts")
    found = pairs.select("device_id", F.to_date("start_ts").alias("day"), "session_type",
                         F.array("first_id", "session_id").alias("ids"), shared.alias("shared"))
    return found.groupBy("device_id", "day", "session_type").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("session_ids"),
        F.floor(F.max("shared") / 60_000_000).cast("long").alias("longest_overlap_min"))


def resting_heart_rate(sessions: DataFrame, readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Median heart rate of each user and night of sleep, against the mean of the user's nights in the 28 days before.

    A night is the day on which a sleep session ends. A reading in several sessions of a night counts once. The user is the
    only one whom that day's device catalog names for the device; otherwise the readings drop out. ``baseline`` needs 14
    nights, and ``elevated`` nights lie 5 beats or more above it. Readings shrink to counts by heart rate before they meet
    the catalog, so a device that sends a large share of them ends in no single task.
    """
    known = readings.agg(F.min("ts"), F.max("ts") + F.expr("interval 1 second")).first()
    hours = _hours(F.greatest("start_ts", F.lit(known[0]).cast("timestamp")), F.least("end_ts", F.lit(known[1]).cast("timestamp")))
    asleep = (sessions.where("session_type = 'sleep' AND device_id IS NOT NULL AND start_ts < end_ts")
              .select(*SPAN, F.to_date("end_ts").alias("metric_date"), F.explode(hours).alias("hour"))
              .groupBy("device_id", "hour", "metric_date").agg(F.collect_set(F.struct("start_ts", "end_ts")).alias("spans")))
    counts = (readings.select("device_id", "ts", "heart_rate", F.date_trunc("hour", "ts").alias("hour"))
              .join(asleep, ["device_id", "hour"])
              .where(F.exists("spans", lambda s: (s["start_ts"] <= F.col("ts")) & (F.col("ts") < s["end_ts"])))
              .groupBy("device_id", "metric_date", "heart_rate").agg(F.count("*").alias("n")))
    owners = (devices.groupBy("device_id", F.col("snapshot_date").alias("metric_date"))
              .agg(F.min("user_id").alias("user_id"), F.max("user_id").alias("other")).where("user_id = other").drop("other"))
    nights = (counts.join(owners, ["device_id", "metric_date"]).groupBy("user_id", "metric_date")
              .agg(F.sum("n").alias("readings"), F.percentile("heart_rate", F.lit(0.5), F.col("n")).alias("resting_hr")))
    before = Window.partitionBy("user_id").orderBy(F.unix_date("metric_date")).rangeBetween(-28, -1)
    baseline = F.when(F.count("resting_hr").over(before) >= 14, F.avg("resting_hr").over(before))
    return (nights.withColumn("baseline", baseline)
            .withColumn("elevated", F.col("resting_hr") - F.col("baseline") >= 5))
