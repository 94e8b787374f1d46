"""Replay of the daily pipeline over every arrival day as one set-based plan.

The daily job runs once per arrival day ``d``: it classifies batch ``d``
against the window ``[d-7, d+1)`` and the catalog of ``d``, upserts silver,
replaces the day's quarantine and quality rows and, when the gate passes,
recomputes and upserts the gold rows of the window. Running that loop for a
year of history means hundreds of small jobs; this module computes the same
end state in a handful of distributed stages instead:

* every landing row carries its own ``batch_date``, so classification of all
  batches is one join against the catalog of each run;
* silver is kept as **versions**: one row per reading key and batch that held
  a valid copy, with ``valid_to`` set to the batch that replaced it. Silver as
  stored after run ``d`` is ``batch_date <= d < valid_to``;
* versions are pre-aggregated per device, event day and lifetime, so the gold
  replay only handles device-day rows (about 1/288 of the readings);
* for each gold key only the **last run that wrote it** matters; the writer is
  found at device-day grain and the values are read from the versions alive in
  that run.

The result equals running the daily job for each arrival day in order, which
the tests check against the incremental pipeline of :mod:`pulsegrid.plans.pipeline`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import EXPECTED_READINGS_PER_DAY, LOOKBACK_DAYS, event_day
from pulsegrid.operators import metrics, quality, schema, validate
from pulsegrid.sources.landing import new_columns, stage_readings, stage_sessions
from pulsegrid.sources.tables import staged

SILVER_READINGS_COLUMNS = ("device_id", "ts", "heart_rate", "steps", "spo2", "battery", "skin_temp",
                           "batch_date", "loaded_at")
QUARANTINE_COLUMNS = ("device_id", "ts", "heart_rate", "steps", "spo2", "battery", "skin_temp",
                      "batch_date", "quarantine_reason", "loaded_at")
SILVER_SESSIONS_COLUMNS = ("session_id", "device_id", "session_type", "start_ts", "end_ts", "duration_min",
                           "batch_date", "loaded_at")


class History:
    """The state of every pipeline table after the daily runs of all arrival days.

    ``readings``, ``sessions`` and ``devices`` are the landing tables (all
    arrival days together). Properties are lazy DataFrames; nothing runs until
    an action is called on one of them.
    """

    def __init__(self, readings: DataFrame, sessions: DataFrame, devices: DataFrame,
                 lookback_days: int = LOOKBACK_DAYS, loaded_at=None,
                 expected_per_day: int = EXPECTED_READINGS_PER_DAY):
        self.landing_readings = readings
        self.landing_sessions = sessions
        self.readings = stage_readings(readings)
        self.sessions = stage_sessions(sessions)
        self.devices = devices
        self.lookback_days = lookback_days
        self.loaded_at = loaded_at
        self.expected_per_day = expected_per_day
        self.stored = False

    def between(self, first, last) -> "History":
        """The history of readings with an event day in ``[first, last]``; either bound may be None.

        A reading's fate depends on its own key alone, so silver readings of a range come out the same, but only
        that range is read from landing.
        """
        rows = self.landing_readings
        if first is not None:
            rows = rows.where(F.col("ts") >= F.lit(first).cast("timestamp"))
        if last is not None:
            rows = rows.where(F.col("ts") < F.date_add(F.lit(last), 1).cast("timestamp"))
        part = History(rows, self.landing_sessions, self.devices, self.lookback_days, self.loaded_at, self.expected_per_day)
        part.run_day_list, part.catalog_days = self.run_day_list, self.catalog_days
        return part

    @cached_property
    def last_event_day(self):
        """The latest event day of silver readings, found without deduplicating them."""
        return self.valid_readings.agg(F.max(event_day("ts"))).first()[0]

    # ------------------------------------------------------------ runs and catalog
    @cached_property
    def run_day_list(self) -> list:
        """Every arrival day of readings or sessions: one value per calendar day, collected once."""
        days = self.readings.select("batch_date").unionByName(self.sessions.select("batch_date"))
        return validate.distinct_days(days, "batch_date")

    @cached_property
    def run_days(self) -> DataFrame:
        """One row per arrival day of readings or sessions (``run_date``), as a small local table."""
        spark = self.readings.sparkSession
        return spark.createDataFrame([(d,) for d in self.run_day_list], "run_date date")

    @cached_property
    def catalog_days(self) -> DataFrame:
        """Each run's catalog day (the last snapshot on or before it); one row per run."""
        return validate.day_map(self.readings.sparkSession, validate.distinct_days(self.devices, "snapshot_date"),
                                self.run_day_list)

    @cached_property
    def catalog(self) -> DataFrame:
        """The device catalog rows of every run, keyed by ``run_date``."""
        cols = ["device_id", "user_id", "model", "firmware", "activated_on", "snapshot_date"]
        mapping = F.broadcast(self.catalog_days)
        return self.devices.select(*cols).join(mapping, "snapshot_date").drop("snapshot_date")

    # ------------------------------------------------------------ silver
    @cached_property
    def classified(self) -> DataFrame:
        return validate.classify_readings(self.readings, self.devices, self.lookback_days,
                                          day_map=self.catalog_days)

    @cached_property
    def versions(self) -> DataFrame:
        return validate.reading_versions(self.classified)

    @cached_property
    def silver_readings(self) -> DataFrame:
        current = validate.current_silver(self.versions) if self.stored else validate.latest_readings(self.classified)
        return validate.stamp_batch(current, loaded_at=self.loaded_at).select(
            *SILVER_READINGS_COLUMNS, *new_columns(self.readings))

    @cached_property
    def valid_readings(self) -> DataFrame:
        """All valid rows with their copies: the same keys as in silver, for reports that only ask which there are."""
        return self.classified.where(F.col("quarantine_reason").isNull())

    @cached_property
    def silver_by_day(self) -> DataFrame:
        """Silver readings with their ``event_date``, laid out to be stored by day."""
        latest = validate.stamp_batch(validate.latest_by_day(self.classified, validate.tasks_for(self.landing_readings)), loaded_at=self.loaded_at)
        return latest.select(*SILVER_READINGS_COLUMNS, *new_columns(self.readings), "event_date")

    def silver_measures(self, *measures: str) -> DataFrame:
        """``device_id``, ``hour``, ``ts`` and some measures of silver readings; far less is shuffled than for whole rows."""
        return validate.latest_readings(self.classified, measures)

    @cached_property
    def quarantine(self) -> DataFrame:
        flagged = validate.quarantined_readings(self.classified)
        return validate.stamp_batch(flagged, loaded_at=self.loaded_at).select(
            *QUARANTINE_COLUMNS, *new_columns(self.readings))

    @cached_property
    def session_versions(self) -> DataFrame:
        candidates = validate.session_candidates(self.sessions, self.lookback_days)
        return validate.session_versions(candidates, self.lookback_days).persist()

    @cached_property
    def silver_sessions(self) -> DataFrame:
        current = validate.current_sessions(self.session_versions)
        return validate.stamp_batch(current, loaded_at=self.loaded_at).select(*SILVER_SESSIONS_COLUMNS)

    # ------------------------------------------------------------ quality
    @cached_property
    def schema_events(self) -> DataFrame:
        return schema.track_schema_changes(
            {"readings": self.landing_readings, "sessions": self.landing_sessions}, detected_at=self.loaded_at)

    @cached_property
    def batch_counts(self) -> DataFrame:
        return quality.batch_counts(self.classified)

    @cached_property
    def quality(self) -> DataFrame:
        silent = quality.silent_device_counts(self.classified, self.catalog)
        checks = quality.quality_checks(self.batch_counts, silent, self.schema_events, self.run_days)
        return quality.data_quality_daily(checks, checked_at=self.loaded_at)

    @cached_property
    def gate(self) -> DataFrame:
        return quality.quality_gate(self.quality)

    @cached_property
    def passing_runs(self) -> DataFrame:
        """Runs whose gate passes, as a small local table.

        The failed days are a day list; they are collected once so the gold
        plans join a literal table instead of re-running the quality checks.
        """
        blocked = quality.blocked_by_counts(self.batch_counts) if self.stored else quality.blocked_days(self.readings)
        failed = set(validate.distinct_days(blocked, "batch_date"))
        spark = self.readings.sparkSession
        return spark.createDataFrame([(d,) for d in self.run_day_list if d not in failed], "run_date date")

    def materialize(self) -> "History":
        """Store the versions of readings and sessions and the counts of each batch as Parquet.

        For jobs that write several tables from one history (a backfill, a
        rebuild), the shared intermediates are written once under the cluster's
        checkpoint directory instead of being recomputed per table; that also
        cuts the lineage, so a lost executor re-reads them instead of
        recomputing from landing.
        """
        counted = staged(validate.counted_versions(self.classified), "versions")
        self.versions = counted.where("_n_valid > 0").drop("_n", "_n_valid")
        keys = counted.select("batch_date", "ts", F.col("_n").alias("n"), F.col("_n_valid").alias("n_valid"))
        self.batch_counts = staged(quality.batch_counts(self.classified, keys), "batch-counts")
        self.session_versions = staged(self.session_versions, "session-versions")
        self.stored = True
        return self

    # ------------------------------------------------------------ gold
    @cached_property
    def version_stats(self) -> DataFrame:
        """Silver versions reduced per device, event day and lifetime ``[batch_date, valid_to)``.

        About one row per device-day, so it is cached: the writer search and
        the value lookup of both gold tables read it.
        """
        return self.versions.groupBy(
            "device_id", event_day("ts").alias("metric_date"), "batch_date", "valid_to").agg(
            F.sum("steps").alias("steps"),
            F.sum("heart_rate").alias("hr_sum"),
            F.count("heart_rate").alias("hr_count"),
            F.min("heart_rate").alias("hr_min"),
            F.max("heart_rate").alias("hr_max"),
            F.count(F.lit(1)).alias("readings_count"),
            F.sum("battery").alias("battery_sum"),
            F.count("battery").alias("battery_count"),
            F.min("battery").alias("battery_min"),
            F.max("ts").alias("last_reading_at"),
        ).persist()

    @cached_property
    def device_day_first_batch(self) -> DataFrame:
        """First run after which a device has silver rows on an event day."""
        return self.version_stats.groupBy("device_id", "metric_date").agg(F.min("batch_date").alias("first_batch"))

    def stats_as_of(self, targets: DataFrame) -> DataFrame:
        """Per ``(run_date, device_id, metric_date)`` target: activity and signal of silver as of that run."""
        alive = (F.col("batch_date") <= F.col("run_date")) & (
            F.col("valid_to").isNull() | (F.col("valid_to") > F.col("run_date")))
        joined = targets.join(self.version_stats, ["device_id", "metric_date"]).where(alive)
        return joined.groupBy("run_date", "device_id", "metric_date").agg(
            F.sum("steps").alias("steps"),
            F.sum("hr_sum").alias("hr_sum"),
            F.sum("hr_count").alias("hr_count"),
            F.min("hr_min").alias("hr_min"),
            F.max("hr_max").alias("hr_max"),
            F.sum("readings_count").alias("readings_count"),
            F.sum("battery_sum").alias("battery_sum"),
            F.sum("battery_count").alias("battery_count"),
            F.min("battery_min").alias("battery_min"),
            F.max("last_reading_at").alias("last_reading_at"),
        )

    def sleep_as_of(self, targets: DataFrame) -> DataFrame:
        """Per target: sleep minutes by start day from silver sessions as of that run."""
        sleep_versions = (self.session_versions.where(F.col("session_type") == "sleep")
                          .groupBy("device_id", F.to_date("start_ts").alias("metric_date"), "batch_date", "valid_to")
                          .agg(F.sum("duration_min").alias("sleep_minutes")))
        alive = (F.col("batch_date") <= F.col("run_date")) & (
            F.col("valid_to").isNull() | (F.col("valid_to") > F.col("run_date")))
        joined = targets.join(sleep_versions, ["device_id", "metric_date"]).where(alive)
        return joined.groupBy("run_date", "device_id", "metric_date").agg(
            F.sum("sleep_minutes").alias("sleep_minutes"))

    @cached_property
    def user_day_writes(self) -> DataFrame:
        """The device-days behind every write of a user's day: ``device_id``, ``metric_date``, ``run_date``, ``user_id``."""
        runs = F.sequence(F.col("first_batch"), F.date_add("metric_date", self.lookback_days))
        candidates = (self.device_day_first_batch.select("device_id", "metric_date", F.explode(runs).alias("run_date"))
                      .join(F.broadcast(self.passing_runs), "run_date"))
        owners = self.catalog.select("run_date", "device_id", "user_id").distinct()
        return candidates.join(owners, ["run_date", "device_id"])

    def user_metrics_of(self, writes: DataFrame, group: list) -> DataFrame:
        """User metrics of some of ``user_day_writes``, each with the values of silver as of its run."""
        targets = writes.select("run_date", "device_id", "metric_date").distinct()
        activity = self.stats_as_of(targets)
        sleep = self.sleep_as_of(targets)
        device_days = (writes.join(activity, ["run_date", "device_id", "metric_date"])
                       .join(sleep, ["run_date", "device_id", "metric_date"], "left"))
        return metrics.user_day_rollup(device_days, group)

    @cached_property
    def user_metrics_by_run(self) -> DataFrame:
        """Daily user metrics as each passing run wrote them, with its ``run_date``; at most one row a run and user-day."""
        return self.user_metrics_of(self.user_day_writes, ["user_id", "metric_date", "run_date"])

    @cached_property
    def user_metrics(self) -> DataFrame:
        """Gold daily user metrics as last written by the passing runs.

        A device-day can be written by each passing run of the next
        ``lookback_days`` days once it has silver rows; the owner comes from
        each run's catalog. Per ``(user_id, metric_date)`` the last such run is
        the writer, and the values are those of silver as of that run.
        """
        last = Window.partitionBy("user_id", "metric_date")
        writers = (self.user_day_writes.withColumn("_writer", F.max("run_date").over(last))
                   .where(F.col("run_date") == F.col("_writer")).drop("_writer"))
        return self.user_metrics_of(writers, ["user_id", "metric_date"]).select(*metrics.USER_METRICS_COLUMNS)

    @cached_property
    def device_health(self) -> DataFrame:
        """Gold device health as last written by the passing runs.

        Run ``d`` writes its catalog rows times the days from the earliest
        window day with silver data up to ``d``, from each device's activation
        on. Per ``(device_id, metric_date, user_id)`` the last such run is the
        writer; owner, model and firmware come from its catalog, the values
        from silver as of that run.
        """
        lb = self.lookback_days
        any_first = self.device_day_first_batch.groupBy("metric_date").agg(F.min("first_batch").alias("any_first"))
        run_first = (self.passing_runs
                     .select("run_date", F.explode(F.sequence(F.date_sub("run_date", lb), F.col("run_date")))
                             .alias("metric_date"))
                     .join(F.broadcast(any_first), "metric_date")
                     .where(F.col("any_first") <= F.col("run_date"))
                     .groupBy("run_date").agg(F.min("metric_date").alias("first_day")))
        grid = self.catalog.join(F.broadcast(run_first), "run_date")
        grid = metrics.device_date_spine(grid, "first_day", "run_date")
        last = grid.groupBy("device_id", "metric_date", "user_id").agg(
            F.max(F.struct("run_date", "model", "firmware")).alias("_w"))
        writers = last.select("device_id", "metric_date", "user_id", "_w.run_date", "_w.model", "_w.firmware")
        targets = writers.select("run_date", "device_id", "metric_date").distinct()
        signal = self.stats_as_of(targets)
        out = writers.join(signal, ["run_date", "device_id", "metric_date"], "left")
        return out.select("device_id", "metric_date", "user_id", "model", "firmware",
                          *metrics.health_values(self.expected_per_day))
