"""Analytical reports over silver, quarantine, gold and landing readings.

Reports over readings first reduce to device-day or key grain with partial
aggregation, so a device that sends a large share of all readings never
lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import EXPECTED_READINGS_PER_DAY, LOOKBACK_DAYS, event_day, to_day
from pulsegrid.operators.validate import bounded_broadcast, by_hour
from pulsegrid.sources.landing import filter_days
from pulsegrid.sources.tables import staged


def _scalar(df: DataFrame, expr):
    return df.agg(expr).first()[0]


def last_event_day(readings: DataFrame):
    """Latest event day of a readings table (one scalar reaches the driver)."""
    return _scalar(readings, F.max(event_day("ts")))


def day_range(readings: DataFrame, first=None, last=None, default_days: int | None = None):
    """Resolve an inclusive day range, defaulting to the last ``default_days`` event days."""
    if first is not None and last is not None:
        return to_day(first), to_day(last)
    latest = last_event_day(readings)
    if latest is None:
        return None, None
    last_day = to_day(last) if last is not None else latest
    if first is not None:
        return to_day(first), last_day
    if default_days is None:
        return None, last_day
    return last_day - dt.timedelta(days=default_days - 1), last_day


def month_of(day):
    """First and last day of the calendar month holding ``day``."""
    first = day.replace(day=1)
    next_month = (first + dt.timedelta(days=32)).replace(day=1)
    return first, next_month - dt.timedelta(days=1)


def readings_in_days(readings: DataFrame, first, last) -> DataFrame:
    """Readings whose event day lies in ``[first, last]``; pruned on ``event_date`` when present."""
    day = F.col("event_date") if "event_date" in readings.columns else event_day("ts")
    cond = F.lit(True)
    if first is not None:
        cond = cond & (day >= F.lit(to_day(first)))
    if last is not None:
        cond = cond & (day <= F.lit(to_day(last)))
    return readings.where(cond)


# ---------------------------------------------------------------- device summaries

def device_week_summary(readings: DataFrame, first, last) -> DataFrame:
    """Average heart rate and total steps per device over an inclusive day range."""
    scoped = readings_in_days(readings, first, last)
    return scoped.groupBy("device_id").agg(
        F.avg("heart_rate").alias("hr_avg"), F.sum("steps").cast("long").alias("steps"))


def device_daily_trend(readings: DataFrame, device_id: str, first, last) -> DataFrame:
    """One device's average heart rate per day; the device filter is pushed into the scan."""
    scoped = readings_in_days(readings.where(F.col("device_id") == F.lit(device_id)), first, last)
    return scoped.groupBy(event_day("ts").alias("metric_date")).agg(F.avg("heart_rate").alias("hr_avg"))


def device_month_summary(readings: DataFrame, first, last) -> DataFrame:
    """Per device: mean and maximum heart rate, step total and reading count."""
    scoped = readings_in_days(readings, first, last)
    return scoped.groupBy("device_id").agg(
        F.avg("heart_rate").alias("hr_avg"),
        F.max("heart_rate").cast("long").alias("hr_max"),
        F.sum("steps").cast("long").alias("steps"),
        F.count(F.lit(1)).alias("readings"),
    )


def count_readings(readings: DataFrame, first=None, last=None) -> DataFrame:
    """One row with the number of readings in the range (0 if none)."""
    return readings_in_days(readings, first, last).agg(F.count(F.lit(1)).alias("readings"))


# ---------------------------------------------------------------- city and population

def city_activity(user_metrics: DataFrame, users: DataFrame, first, last) -> DataFrame:
    """Average steps and sleep per city and day from gold user metrics.

    ``users`` is one snapshot; cities are kept as stored and NULL is its own group.
    """
    scoped = filter_days(user_metrics, "metric_date", first, last)
    cities = users.select("user_id", "city").distinct()
    return scoped.join(cities, "user_id").groupBy("city", "metric_date").agg(
        F.avg("steps").alias("avg_steps"),
        F.avg("sleep_minutes").alias("avg_sleep_minutes"),
        F.count(F.lit(1)).alias("users"),
    )


def city_activity_from_silver(readings: DataFrame, sessions: DataFrame, devices: DataFrame, users: DataFrame,
                              first, last) -> DataFrame:
    """The city report recomputed from silver; sleep stays NULL where no device recorded any."""
    scoped = readings_in_days(readings, first, last)
    steps = scoped.groupBy("device_id", event_day("ts").alias("metric_date")).agg(F.sum("steps").alias("steps"))
    sleep = (filter_days(sessions.where(F.col("session_type") == "sleep")
                         .withColumn("metric_date", F.to_date("start_ts")), "metric_date", first, last)
             .groupBy("device_id", "metric_date").agg(F.sum("duration_min").alias("sleep")))
    owners = devices.select("device_id", "user_id").distinct()
    per_user = (steps.join(owners, "device_id").join(sleep, ["device_id", "metric_date"], "left")
                .groupBy("user_id", "metric_date").agg(F.max("steps").alias("steps"), F.max("sleep").alias("sleep")))
    cities = users.select("user_id", "city").distinct()
    return per_user.join(cities, "user_id").groupBy("city", "metric_date").agg(
        F.avg("steps").alias("avg_steps"),
        F.avg("sleep").alias("avg_sleep_minutes"),
        F.count(F.lit(1)).alias("users"),
    )


def population_trends(user_metrics: DataFrame, users: DataFrame) -> DataFrame:
    """Population averages per day and per age band, in one long table."""
    measures = [F.avg("steps").alias("avg_steps"), F.avg("sleep_minutes").alias("avg_sleep_minutes"),
                F.avg("hr_avg").alias("avg_hr"), F.count(F.lit(1)).alias("user_days")]
    by_day = user_metrics.groupBy(F.date_format("metric_date", "yyyy-MM-dd").alias("grp")).agg(*measures)
    bands = users.select("user_id", "age_band").distinct()
    by_band = user_metrics.join(bands, "user_id", "left").groupBy(F.col("age_band").alias("grp")).agg(*measures)
    cols = ["dimension", "grp", "avg_steps", "avg_sleep_minutes", "avg_hr", "user_days"]
    return (by_day.withColumn("dimension", F.lit("day")).select(*cols)
            .unionByName(by_band.withColumn("dimension", F.lit("age_band")).select(*cols)))


def user_activity_rolling_7d(user_metrics: DataFrame, days: int = 7) -> DataFrame:
    """Rolling means of steps and sleep over each user's rows of the last ``days`` days."""
    day_number = F.datediff("metric_date", F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("user_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return user_metrics.withColumn("_day", day_number).select(
        "user_id", "metric_date",
        F.avg("steps").over(w).alias("steps_7d"),
        F.avg("sleep_minutes").over(w).alias("sleep_7d"),
        F.count(F.lit(1)).over(w).alias("days_7d"),
    )


# ---------------------------------------------------------------- fleet and firmware

def fleet_health(health: DataFrame) -> DataFrame:
    """Completeness, battery and silent devices per model, firmware and day."""
    return health.groupBy("model", "firmware", "metric_date").agg(
        F.count(F.lit(1)).alias("devices"),
        F.avg("completeness").alias("avg_completeness"),
        F.avg("battery_avg").alias("avg_battery"),
        F.count_if(~F.col("has_signal")).alias("silent_devices"),
    )


def firmware_rollout_health(readings: DataFrame, devices: DataFrame,
                            expected: int = EXPECTED_READINGS_PER_DAY) -> DataFrame:
    """Daily completeness and signal share per firmware version.

    Each day uses that day's device snapshot (devices activated by then), over
    the days from the first to the last event day of silver.
    """
    counts = staged(readings.groupBy("device_id", event_day("ts").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("n")), "device-day-counts")
    bounds = counts.agg(F.min("metric_date"), F.max("metric_date")).first()
    grid = (devices.where(F.col("activated_on") <= F.col("snapshot_date"))
            .select("device_id", "firmware", F.col("snapshot_date").alias("metric_date")).distinct())
    if bounds[0] is not None:
        grid = grid.where(F.col("metric_date").between(F.lit(bounds[0]), F.lit(bounds[1])))
    else:
        grid = grid.limit(0)
    joined = grid.join(counts, ["device_id", "metric_date"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return joined.groupBy("firmware", "metric_date").agg(
        F.count(F.lit(1)).alias("devices"),
        F.avg(n / F.lit(float(expected))).alias("avg_completeness"),
        F.avg(F.when(n > 0, 1.0).otherwise(0.0)).alias("signal_share"),
    )


def device_silent_spans(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Maximal runs of whole days without a silver reading, per activated device.

    Works at device-day grain: the days each device reported are compared
    with the previous reported day (a per-device window over at most one row
    per day), and the leading and trailing gaps are added.
    """
    days = readings.select("device_id", event_day("ts").alias("day")).distinct()
    bounds = days.agg(F.min("day"), F.max("day")).first()
    catalog = devices.groupBy("device_id").agg(F.min("activated_on").alias("activated_on"))
    if bounds[0] is None:
        return catalog.limit(0).select("device_id", F.lit(None).cast("date").alias("span_start"),
                                       F.lit(None).cast("date").alias("span_end"), F.lit(None).cast("int").alias("days"))
    first_day, last_day = F.lit(bounds[0]), F.lit(bounds[1])
    scope = catalog.select("device_id", F.greatest(F.col("activated_on"), first_day).alias("start"))
    scope = scope.where(F.col("start") <= last_day)
    seen = days.join(scope, "device_id").where(F.col("day") >= F.col("start"))
    w = Window.partitionBy("device_id").orderBy("day")
    inner = (seen.withColumn("prev", F.lag("day").over(w))
             .select("device_id",
                     F.coalesce(F.date_add("prev", 1), F.col("start")).alias("span_start"),
                     F.date_sub("day", 1).alias("span_end")))
    last_seen = seen.groupBy("device_id").agg(F.max("day").alias("last_seen"))
    trailing = (scope.join(last_seen, "device_id", "left")
                .select("device_id",
                        F.coalesce(F.date_add("last_seen", 1), F.col("start")).alias("span_start"),
                        last_day.alias("span_end")))
    spans = inner.unionByName(trailing).where(F.col("span_start") <= F.col("span_end"))
    return spans.withColumn("days", (F.datediff("span_end", "span_start") + 1).cast("int"))


def reading_gaps_daily(readings: DataFrame) -> DataFrame:
    """Largest gap in whole minutes between consecutive readings per device and day.

    The gaps from midnight to the first reading and from the last reading to
    the next midnight count too. Readings are first bucketed per device and
    minute with a partial aggregate (first and last reading, count): a gap
    inside one minute truncates to zero, so only gaps across buckets matter,
    and the per-device-day window then sees at most 1,440 rows even for a
    device that sends a large share of all readings.
    """
    bucketed = readings.groupBy(
        "device_id", event_day("ts").alias("metric_date"),
        F.date_trunc("minute", "ts").alias("minute")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("device_id", "metric_date").orderBy("minute")
    micros = F.unix_micros
    gaps = bucketed.withColumn("prev_last", F.lag("last_ts").over(w)).withColumn(
        "gap_us",
        F.when(F.col("prev_last").isNull(), micros(F.col("first_ts")) - micros(F.col("metric_date").cast("timestamp")))
        .otherwise(micros(F.col("first_ts")) - micros(F.col("prev_last"))))
    per_day = gaps.groupBy("device_id", "metric_date").agg(
        F.sum("n").alias("readings"),
        F.max("gap_us").alias("max_inner_us"),
        F.max("last_ts").alias("last_ts"))
    tail = micros(F.date_add("metric_date", 1).cast("timestamp")) - micros(F.col("last_ts"))
    biggest = F.greatest(F.col("max_inner_us"), tail)
    return per_day.select("device_id", "metric_date", F.col("readings").cast("long").alias("readings"),
                          F.floor(biggest / F.lit(60_000_000)).cast("long").alias("max_gap_minutes"))


# ---------------------------------------------------------------- distributions

def heart_rate_percentiles(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile heart rate per model and day, exact.

    Readings are first counted per device, day and heart rate, of which there are a few hundred, so a device that sends
    a large share of all readings joins its model with few rows. A percentile is the smallest heart rate that at least
    that share of the readings doesn't exceed; readings without a heart rate only count in ``readings``.
    """
    models = devices.select("device_id", "model").distinct()
    day = event_day("ts").alias("metric_date")
    counts = (readings.groupBy("device_id", day, "heart_rate").agg(F.count(F.lit(1)).alias("n")).join(models, "device_id")
              .groupBy("model", "metric_date", "heart_rate").agg(F.sum("n").alias("n")))
    group = Window.partitionBy("model", "metric_date")
    known = F.when(F.col("heart_rate").isNotNull(), F.col("n"))
    ranked = (counts.withColumn("up_to", F.sum(known).over(group.orderBy(F.col("heart_rate").asc_nulls_last())))
              .withColumn("all", F.sum(known).over(group)))
    reaches = lambda percent: F.min(F.when(F.col("up_to") * 100 >= F.col("all") * percent, F.col("heart_rate"))).cast("long")
    return ranked.groupBy("model", "metric_date").agg(
        F.sum("n").alias("readings"), reaches(50).alias("p50"), reaches(90).alias("p90"), reaches(99).alias("p99"))


def approx_active_devices_daily(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct reporting devices and users per event day.

    Readings are first reduced to one row for each device and day, within each task before the shuffle, so the
    counts can be exact at every size.
    """
    owners = devices.select("device_id", "user_id").distinct()
    reporting = readings.select("device_id", event_day("ts").alias("metric_date")).distinct()
    return reporting.join(owners, "device_id", "left").groupBy("metric_date").agg(
        F.count_distinct("device_id").alias("devices"), F.count_distinct("user_id").alias("users"))


def session_duration_stats(sessions: DataFrame) -> DataFrame:
    """Session counts and durations per stored type and start day."""
    d = F.col("duration_min")
    return sessions.groupBy("session_type", F.to_date("start_ts").alias("start_day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(d).alias("avg_minutes"),
        F.max(d).cast("long").alias("max_minutes"),
        F.count_if(d > 1440).alias("over_day"),
        F.count_if(d < 0).alias("negative"),
    )


# ---------------------------------------------------------------- landing profiles

def late_arrival_profile(readings: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows per arrival day and lateness in days (arrival day minus event day)."""
    lateness = F.datediff("batch_date", event_day("ts")).cast("int")
    agg = (readings.where(F.col("ts").isNotNull())
           .groupBy("batch_date", lateness.alias("lateness_days"))
           .agg(F.count(F.lit(1)).alias("rows")))
    return agg.withColumn("within_window", F.col("lateness_days").between(0, lookback_days))


DUPLICATE_MEASURES = ("heart_rate", "steps", "spo2", "battery", "skin_temp")


def duplicate_readings_report(readings: DataFrame) -> DataFrame:
    """Reading keys sent more than once: copies, batches, whether values disagree, first and last batch.

    Disagreement is found with per-column min, max and non-NULL counts, all
    partial aggregates, so no copy list is ever built. Only keys with copies are
    aggregated, in the tasks that the readings were dealt to once.
    """
    key = ["device_id", "hour", "ts"]
    keyed = by_hour(readings.where(F.col("device_id").isNotNull() & F.col("ts").isNotNull())
                    .select("device_id", "ts", "batch_date", *DUPLICATE_MEASURES))
    keyed = keyed.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(*key))).where("copies > 1").drop("copies")
    aggs = [F.count(F.lit(1)).alias("copies"), F.count_distinct("batch_date").alias("batches"),
            F.min("batch_date").alias("first_batch"), F.max("batch_date").alias("last_batch")]
    for c in DUPLICATE_MEASURES:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    per_key = keyed.groupBy(*key).agg(*aggs)
    differs = F.lit(False)
    for c in DUPLICATE_MEASURES:
        differs = differs | (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (
            (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies")))
    return per_key.select("device_id", "ts", "copies", F.col("batches").cast("long").alias("batches"),
                          F.coalesce(differs, F.lit(False)).alias("conflicting"), "first_batch", "last_batch")


def hot_device_load(readings: DataFrame) -> DataFrame:
    """Share and dense rank of each device's rows within its arrival day.

    Rows are counted per ``(batch_date, device_id)`` with partial aggregation first. Ranks are those of the distinct
    row counts of a day, which are few even when the fleet is large.
    """
    per_device = readings.groupBy("batch_date", "device_id").agg(F.count(F.lit(1)).alias("rows"))
    levels = per_device.groupBy("batch_date", "rows").agg((F.count(F.lit(1)) * F.col("rows")).alias("level_rows"))
    day = Window.partitionBy("batch_date")
    levels = (levels.withColumn("day_rows", F.sum("level_rows").over(day))
              .withColumn("rank", F.dense_rank().over(day.orderBy(F.desc("rows"))).cast("int")))
    return per_device.join(levels, ["batch_date", "rows"]).select(
        "batch_date", "device_id", "rows", (F.col("rows") / F.col("day_rows")).alias("share"), "rank")


def quarantine_by_reason(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows and distinct devices per arrival day and reason."""
    return quarantine.groupBy("batch_date", "quarantine_reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("device_id").alias("devices"))


def quarantine_recovered(classified: DataFrame) -> DataFrame:
    """Quarantined reading keys that arrived valid in a later batch, with the delay in days.

    ``classified`` is the output of ``classify_readings`` over many batches. The flagged keys are few beside the
    readings, so they are reduced to one row each before they meet the valid rows.
    """
    key = ["device_id", "ts"]
    flagged = (classified.where("device_id IS NOT NULL AND ts IS NOT NULL AND quarantine_reason IS NOT NULL")
               .groupBy(*key).agg(F.min(F.struct("batch_date", "quarantine_reason")).alias("first")))
    valid = classified.where("quarantine_reason IS NULL").select(*key, F.col("batch_date").alias("valid_on"))
    days = F.datediff("recovered_on", "quarantined_on").alias("delay_days")
    return (valid.join(flagged, key).where("valid_on > first.batch_date")
            .groupBy(*key, "first").agg(F.min("valid_on").alias("recovered_on"))
            .select(*key, "first.quarantine_reason", F.col("first.batch_date").alias("quarantined_on"), "recovered_on")
            .withColumn("delay_days", days))


def quality_trends(quality: DataFrame) -> DataFrame:
    """Per check: days by status, mean and maximum failure rate, and the worst day."""
    rate = F.col("failure_rate")
    worst = F.min(F.when(rate.isNotNull(), F.struct((-rate).alias("r"), F.col("batch_date").alias("d"))))
    return quality.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("status") == "fail").alias("fail_days"),
        F.count_if(F.col("status") == "warn").alias("warn_days"),
        F.count_if(F.col("status") == "pass").alias("pass_days"),
        F.avg(rate).alias("avg_failure_rate"),
        F.max(rate).alias("max_failure_rate"),
        worst.alias("_worst"),
    ).select("check_name", "days", "fail_days", "warn_days", "pass_days", "avg_failure_rate",
             "max_failure_rate", F.col("_worst.d").alias("worst_day"))


def battery_drain_by_model(readings: DataFrame, sessions: DataFrame, devices: DataFrame) -> DataFrame:
    """Typical battery drain per hour by device model and session type.

    Consecutive readings of a device are paired however far apart they are. Within
    an hour ``lag`` pairs them; the first reading of an hour is paired with the last
    one of the device's previous hour that has any, over these two rows of each hour,
    so a device sending a large share of all readings is spread over many tasks. A
    pair whose battery did not rise yields a drain rate in points per hour; a rise
    is a charge and is skipped.
    Each pair is labelled with the type (trimmed, lower case) of a session of
    the device covering its later reading, else ``idle``. Sessions are looked up by
    hour, where the readings are already. Reported per model and session type:
    pairs, median and mean drain per hour. ``readings`` are read several times, so
    give a stored table.
    """
    bounds = readings.agg(F.date_trunc("hour", F.min("ts")), F.max("ts")).first()
    hour = ["device_id", "hour"]
    within = Window.partitionBy(*hour).orderBy("ts")
    dealt = (by_hour(readings.select("device_id", "ts", "battery"))
             .withColumns({"prev_ts": F.lag("ts").over(within), "prev_battery": F.lag("battery").over(within),
                           "next_ts": F.lead("ts").over(within)}))
    earlier = Window.partitionBy("device_id").orderBy("ts")
    across = (dealt.where("prev_ts IS NULL OR next_ts IS NULL").withColumn("is_first", F.col("prev_ts").isNull())
              .withColumns({"prev_ts": F.lag("ts").over(earlier), "prev_battery": F.lag("battery").over(earlier)})
              .where("is_first").drop("is_first"))
    until = F.least("end_ts", F.lit(bounds[1]).cast("timestamp"))
    since = F.greatest("start_ts", F.lit(bounds[0]).cast("timestamp"))
    hours = F.sequence(F.date_trunc("hour", since), F.date_trunc("hour", until), F.expr("interval 1 hour"))
    spans = (sessions.where("end_ts > start_ts").where(since <= until)
             .select("device_id", F.lower(F.trim("session_type")).alias("session_type"), "start_ts", "end_ts",
                     F.explode(hours).alias("hour"))
             .groupBy(*hour).agg(F.collect_set(F.struct("session_type", "start_ts", "end_ts")).alias("spans")))
    covering = F.filter("spans", lambda s: (s["start_ts"] < F.col("ts")) & (F.col("ts") <= s["end_ts"]))
    elapsed = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(3_600_000_000.0)

    def labelled(pairs: DataFrame) -> DataFrame:
        drained = pairs.where("prev_ts < ts AND battery <= prev_battery").join(spans, hour, "left")
        return drained.select("device_id", F.coalesce(F.array_min(covering["session_type"]), F.lit("idle")).alias("session_type"),
                              ((F.col("prev_battery") - F.col("battery")) / elapsed).alias("drain_per_hour"))

    models = bounded_broadcast(devices.select("device_id", "model").distinct())
    return labelled(dealt).unionByName(labelled(across)).join(models, "device_id").groupBy("model", "session_type").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("drain_per_hour", 0.5, 10_000).alias("median_drain_per_hour"),
        F.avg("drain_per_hour").alias("avg_drain_per_hour"))


def user_retention(metrics: DataFrame, users: DataFrame) -> DataFrame:
    """Share of users with metrics in each week after signup, by signup month.

    ``users`` holds daily snapshots; a user's signup day is that of the last one that lists them. Week ``w`` is the seven
    days from ``7 * w`` days after signup on. A user's week counts only if the metrics cover all of it. ``metrics`` is read
    twice, so give a stored table.
    """
    first, last = metrics.agg(F.min("metric_date"), F.max("metric_date")).first()
    signed = (users.where("user_id IS NOT NULL").groupBy("user_id")
              .agg(F.max(F.struct("snapshot_date", "signup_date"))["signup_date"].alias("signup_date")).where("signup_date IS NOT NULL"))
    day = F.lit(first).cast("date"), F.lit(last).cast("date")
    first_week = F.greatest(F.lit(0), F.ceil(F.datediff(day[0], "signup_date") / 7)).cast("int")
    last_week = (F.floor((F.datediff(day[1], "signup_date") + 1) / 7) - 1).cast("int")
    signed = signed.select("user_id", "signup_date", F.trunc("signup_date", "month").alias("cohort_month"),
                           first_week.alias("first_week"), last_week.alias("last_week")).where("first_week <= last_week")
    # Users of one signup day share their weeks, so days are spread over weeks, not users.
    observed = (signed.groupBy("cohort_month", "first_week", "last_week").agg(F.count("*").alias("users"))
                .select("cohort_month", "users", F.explode(F.sequence("first_week", "last_week")).alias("week_no"))
                .groupBy("cohort_month", "week_no").agg(F.sum("users").alias("users")))
    week = F.floor(F.datediff("metric_date", "signup_date") / 7).cast("int")
    worn = (metrics.select("user_id", "metric_date").join(signed, "user_id").withColumn("week_no", week)
            .where("week_no BETWEEN first_week AND last_week").select("cohort_month", "week_no", "user_id").distinct()
            .groupBy("cohort_month", "week_no").agg(F.count("*").alias("active")))
    return (observed.join(worn, ["cohort_month", "week_no"], "left")
            .select("cohort_month", "week_no", "users", F.coalesce("active", F.lit(0)).cast("long").alias("active"))
            .withColumn("retention", F.col("active") / F.col("users")))
