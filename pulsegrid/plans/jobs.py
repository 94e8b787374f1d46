"""Job entry points: each takes a session and the folder of the source tables.

A job reads the flat source tables ``<root>/<name>.parquet`` (landing
readings, sessions, device and user snapshots, the warehouse job log, the
storage inventory and price list, the cold-tier listing and manifest) and
returns a DataFrame. Jobs that maintain tables write them under a fresh
folder of the cluster's checkpoint directory and return the table read back.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.columns import to_day
from pulsegrid.operators import (
    cost, device_days, dimensions, expect, faults, metrics, models, quality, reports, schema, sessions, tiering,
)
from pulsegrid.operators.tiering import ARCHIVE_AFTER_DAYS, CHUNK_DAYS
from pulsegrid.plans import archive, pipeline, retention
from pulsegrid.plans.replay import History
from pulsegrid.session import prepare, scratch_path
from pulsegrid.sources.landing import (
    READINGS_SCHEMA, SESSIONS_SCHEMA, latest_snapshot, new_columns, read_table, stage_readings, table_path,
)
from pulsegrid.streaming import ingest
from pulsegrid.sources.tables import read_or_none, replace_table, replace_tables, staged, write_clustered


class Sources:
    """Lazy readers of the source tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    readings = cached_property(lambda self: self.table("readings"))
    sessions = cached_property(lambda self: self.table("sessions"))
    devices = cached_property(lambda self: self.table("devices"))
    users = cached_property(lambda self: self.table("users"))
    jobs = cached_property(lambda self: self.table("jobs"))
    table_partitions = cached_property(lambda self: self.table("table_partitions"))
    storage_prices = cached_property(lambda self: self.table("storage_prices"))
    cold_objects = cached_property(lambda self: self.table("cold_objects"))
    cold_manifest = cached_property(lambda self: self.table("cold_manifest"))

    @cached_property
    def history(self) -> History:
        return History(self.readings, self.sessions, self.devices)


# ---------------------------------------------------------------- silver and quality

def stage_landing_batch(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    """Landing readings of a range of arrival days with the declared schema."""
    return stage_readings(Sources(spark, root).readings, first_day, last_day)


def load_silver_readings(spark: SparkSession, root: str) -> DataFrame:
    """Silver readings after the daily runs of every arrival day."""
    return Sources(spark, root).history.silver_readings


def quarantine_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected landing reading with its reason, per arrival day."""
    return Sources(spark, root).history.quarantine


def load_silver_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Silver sessions after the daily runs of every arrival day."""
    return Sources(spark, root).history.silver_sessions


def track_schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """The schema event log of the readings and sessions landing batches."""
    return Sources(spark, root).history.schema_events


def build_data_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """The eight quality rows of every arrival day."""
    return Sources(spark, root).history.quality


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Failed blocking checks of every arrival day."""
    return Sources(spark, root).history.gate


def reconcile_readings_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: batch rows against valid, quarantined and duplicate rows."""
    return quality.reconcile_batches(Sources(spark, root).history.batch_counts)


def publish_daily_user_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily user metrics after all gated daily runs."""
    return Sources(spark, root).history.user_metrics


def publish_device_health(spark: SparkSession, root: str) -> DataFrame:
    """Gold device health grid after all gated daily runs."""
    return Sources(spark, root).history.device_health


def publish_device_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary of each device and day after all daily runs, which later runs update by changed days."""
    history = Sources(spark, root).history
    lake = _lake(spark, "device-days")
    summary = device_days.device_day_summary(history.silver_readings, history.silver_sessions)
    write_clustered(summary, lake.path("device_day_summary"), "metric_date", ["device_id"])
    stored = lake.read("device_day_summary")
    return (summary.limit(0) if stored is None else stored).select(*device_days.COLUMNS)


# ---------------------------------------------------------------- reports over silver and gold

def _silver(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).history.silver_readings


def _silver_of_days(src: Sources, first, last, default_days: int) -> tuple:
    """Silver readings of an inclusive range of event days (default: the last ``default_days``), with the range."""
    last = to_day(last or src.history.last_event_day or dt.date(1970, 1, 1))
    first = to_day(first or last - dt.timedelta(days=default_days - 1))
    return src.history.between(first, last).silver_readings, first, last


def device_week_summary(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Average heart rate and total steps per device; default range: the last 7 event days."""
    silver, first, last = _silver_of_days(Sources(spark, root), first, last, default_days=7)
    return reports.device_week_summary(silver, first, last)


def device_daily_trend(spark: SparkSession, root: str, device_id: str = "D000000001",
                       first=None, last=None) -> DataFrame:
    """One device's average heart rate per day; default range: the last 30 event days."""
    silver, first, last = _silver_of_days(Sources(spark, root), first, last, default_days=30)
    return reports.device_daily_trend(silver, device_id, first, last)


def device_month_summary(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Per-device month summary; default range: the calendar month of the latest event day."""
    history = Sources(spark, root).history
    if first is None or last is None:
        month_first, month_last = reports.month_of(history.last_event_day or dt.date(1970, 1, 1))
        first, last = first or month_first, last or month_last
    return reports.device_month_summary(history.between(to_day(first), to_day(last)).silver_readings, first, last)


def count_readings(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Silver readings in an inclusive event-day range (default: all)."""
    history = Sources(spark, root).history.between(first and to_day(first), last and to_day(last))
    return reports.count_readings(history.silver_readings, first, last)


def _latest(df: DataFrame) -> DataFrame:
    return latest_snapshot(df)


def city_activity(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Average steps and sleep per city and day from gold; default: the last 30 metric dates."""
    src = Sources(spark, root)
    metrics = src.history.user_metrics
    if first is None or last is None:
        latest = metrics.agg(F.max("metric_date")).first()[0]
        if latest is not None:
            last = last or latest
            first = first or (to_day(last) - dt.timedelta(days=29))
    return reports.city_activity(metrics, _latest(src.users), first, last)


def city_activity_from_silver(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """The city report recomputed from silver readings and sessions; default: the last 30 event days."""
    src = Sources(spark, root)
    silver, first, last = _silver_of_days(src, first, last, default_days=30)
    return reports.city_activity_from_silver(silver, src.history.silver_sessions, _latest(src.devices),
                                             _latest(src.users), first, last)


def population_trends(spark: SparkSession, root: str) -> DataFrame:
    """Population averages per day and per age band from gold user metrics."""
    src = Sources(spark, root)
    return reports.population_trends(src.history.user_metrics, _latest(src.users))


def user_activity_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling averages of steps and sleep per user from gold user metrics."""
    return reports.user_activity_rolling_7d(Sources(spark, root).history.user_metrics)


def fleet_health(spark: SparkSession, root: str) -> DataFrame:
    """Completeness and battery by model, firmware and day from gold device health."""
    return reports.fleet_health(Sources(spark, root).history.device_health)


def firmware_rollout_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily completeness and signal share per firmware version."""
    src = Sources(spark, root)
    return reports.firmware_rollout_health(src.history.silver_measures(), src.devices)


def device_silent_spans(spark: SparkSession, root: str) -> DataFrame:
    """Spans of whole days in which an activated device sent no valid reading."""
    src = Sources(spark, root)
    return reports.device_silent_spans(src.history.valid_readings, _latest(src.devices))


def reading_gaps_daily(spark: SparkSession, root: str) -> DataFrame:
    """Largest gap between consecutive silver readings per device and day."""
    return reports.reading_gaps_daily(_silver(spark, root))


def heart_rate_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate heart-rate percentiles per model and day."""
    src = Sources(spark, root)
    return reports.heart_rate_percentiles(src.history.silver_readings, _latest(src.devices))


def approx_active_devices_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reporting devices and users per event day."""
    src = Sources(spark, root)
    return reports.approx_active_devices_daily(src.history.valid_readings, _latest(src.devices))


def session_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Session counts and durations per type and start day from silver sessions."""
    return reports.session_duration_stats(Sources(spark, root).history.silver_sessions)


def quarantine_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined readings per arrival day and reason."""
    return reports.quarantine_by_reason(Sources(spark, root).history.quarantine)


def quarantine_recovered(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined reading keys that arrived valid in a later batch, with the delay."""
    return reports.quarantine_recovered(Sources(spark, root).history.classified)


def session_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Heart rate and steps during each silver session."""
    history = Sources(spark, root).history
    readings = staged(history.silver_measures("heart_rate", "steps"), "vitals")
    return sessions.session_vitals(staged(history.silver_sessions, "sessions"), readings)


def session_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Silver sessions of one device and type that overlap in time, per device and day."""
    return sessions.session_overlaps(staged(Sources(spark, root).history.silver_sessions, "sessions"))


def resting_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    """Resting heart rate per user and night against the user's own baseline."""
    src = Sources(spark, root)
    readings = staged(src.history.silver_measures("heart_rate"), "heart-rates")
    return sessions.resting_heart_rate(src.history.silver_sessions, readings, src.devices)


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of users who still wear a device in each week after signup, by signup month."""
    src = Sources(spark, root)
    return reports.user_retention(staged(src.history.user_metrics.select("user_id", "metric_date"), "user-days"), src.users)


def metric_settling_time(spark: SparkSession, root: str) -> DataFrame:
    """How much of a day's user metrics was final 0 to 7 days after it."""
    return metrics.settling_time(staged(Sources(spark, root).history.materialize().user_metrics_by_run, "user-metrics-by-run"))


def quality_trends(spark: SparkSession, root: str) -> DataFrame:
    """Status counts and failure rates of each quality check over time."""
    return reports.quality_trends(Sources(spark, root).history.quality)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows per arrival day and lateness in days."""
    return reports.late_arrival_profile(stage_readings(Sources(spark, root).readings))


def duplicate_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Landing reading keys sent more than once."""
    return reports.duplicate_readings_report(stage_readings(Sources(spark, root).readings))


def hot_device_load(spark: SparkSession, root: str) -> DataFrame:
    """Share of landing rows per device within each arrival day."""
    return reports.hot_device_load(stage_readings(Sources(spark, root).readings))


def battery_drain_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Typical battery drain per hour by model and session type, from silver."""
    src = Sources(spark, root)
    readings = staged(src.history.silver_measures("battery"), "batteries")
    return reports.battery_drain_by_model(readings, src.history.silver_sessions, _latest(src.devices))


# ---------------------------------------------------------------- cost

def _cost(src: "Sources") -> DataFrame:
    return cost.cost_daily(src.jobs, src.table_partitions)


def build_cost_daily(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Daily cost rows of one day, or of every creation day of the job log."""
    src = Sources(spark, root)
    if run_date is None:
        return _cost(src)
    return cost.cost_daily(src.jobs, src.table_partitions, spark.createDataFrame([(to_day(run_date),)], "cost_date date"))


def cost_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Expected daily cost rows that are missing."""
    return cost.cost_coverage(_cost(Sources(spark, root)))


def cost_month_to_date(spark: SparkSession, root: str, budget_usd: float = 10.0) -> DataFrame:
    """Running monthly spend per day against a budget."""
    return cost.cost_month_to_date(_cost(Sources(spark, root)), budget_usd)


def cost_trends(spark: SparkSession, root: str) -> DataFrame:
    """Billed bytes per origin and active bytes per layer per day."""
    return cost.cost_trends(_cost(Sources(spark, root)))


def cost_by_origin(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Month-to-date query cost by day and origin (default as-of: the latest creation day)."""
    src = Sources(spark, root)
    if as_of is None:
        as_of = src.jobs.agg(F.max(F.to_date("creation_time"))).first()[0]
    return cost.cost_by_origin(src.jobs, to_day(as_of))


def top_costly_queries(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most expensive finished queries per month."""
    return cost.top_costly_queries(Sources(spark, root).jobs, k)


def table_query_usage(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Queries, users and billed bytes of each warehouse table in a range of creation days (default: all)."""
    src = Sources(spark, root)
    return cost.table_query_usage(src.jobs, src.table_partitions, first, last)


def failed_jobs_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Failed finished jobs per day, type and reason."""
    return cost.failed_jobs_by_reason(Sources(spark, root).jobs)


def storage_growth_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per table and inventory day with the change since the previous one."""
    return cost.storage_growth_by_table(Sources(spark, root).table_partitions)


def storage_price_scenarios(spark: SparkSession, root: str, inventory_date=None, growth: float = 1.0,
                            monthly_reads: float = 0.0) -> DataFrame:
    """Each table of one inventory day repriced under every storage class."""
    src = Sources(spark, root)
    if inventory_date is None:
        inventory_date = src.table_partitions.agg(F.max("inventory_date")).first()[0]
    return cost.storage_price_scenarios(src.table_partitions, src.storage_prices, to_day(inventory_date),
                                        growth, monthly_reads)


# ---------------------------------------------------------------- retention

def archive_plan(spark: SparkSession, root: str, run_date=None, after_days: int = 90,
                 chunk_days: int = 7) -> DataFrame:
    """Hot event days due for archiving, per project, in chunks (default run date: latest inventory)."""
    src = Sources(spark, root)
    if run_date is None:
        run_date = src.table_partitions.agg(F.max("inventory_date")).first()[0]
    return tiering.archive_plan(src.table_partitions, to_day(run_date), after_days, chunk_days)


def orphan_file_report(spark: SparkSession, root: str, now=None, min_age_seconds: int = 3600,
                       folder: str | None = None) -> DataFrame:
    """Unreferenced cold-tier data files at least an hour old (default now: the latest listing time).

    The files come from the listing ``cold_objects``, or from ``folder`` itself if given.
    """
    src = Sources(spark, root)
    files = src.cold_objects if folder is None else tiering.folder_files(src.spark, folder)
    if now is None:
        now = files.agg(F.max("modified_at")).first()[0]
    return tiering.orphan_files(files, src.cold_manifest, now, min_age_seconds)


# ---------------------------------------------------------------- dimensions and expectations

def device_catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Device attribute changes between consecutive catalog snapshots."""
    return dimensions.device_catalog_changes(Sources(spark, root).devices)


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity history of users from their daily snapshots."""
    return dimensions.user_history(Sources(spark, root).users)


def _window_days(history: History, run_date):
    day = to_day(run_date)
    return day - dt.timedelta(days=history.lookback_days), day


def silver_expectations(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Silver assertions over the run's window (default: the latest arrival day); dimensions whole."""
    src = Sources(spark, root)
    history = src.history
    if run_date is None:
        run_date = src.readings.agg(F.max("batch_date")).first()[0]
    first, last = _window_days(history, run_date)
    readings = history.silver_readings.where(F.to_date("ts").between(F.lit(first), F.lit(last)))
    sessions = history.silver_sessions.where(F.to_date("start_ts").between(F.lit(first), F.lit(last)))
    devices = dimensions.conform_devices(latest_snapshot(src.devices, run_date))
    users = dimensions.conform_users(latest_snapshot(src.users, run_date))
    return expect.silver_expectations(readings, sessions, devices, users)


def gold_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Gold assertions over the gold tables after all daily runs."""
    src = Sources(spark, root)
    history = src.history.materialize()
    users = dimensions.conform_users(latest_snapshot(src.users))
    return expect.gold_expectations(history.user_metrics, history.device_health, history.quality,
                                    cost.cost_daily(src.jobs, src.table_partitions), users)


# ---------------------------------------------------------------- fault injection

def inject_row_faults(spark: SparkSession, root: str, rate: float = 0.02, seed: int = 42) -> DataFrame:
    """Landing readings with four seeded fault kinds injected and marked."""
    return faults.inject_row_faults(stage_readings(Sources(spark, root).readings), rate, seed)


def delay_rows(spark: SparkSession, root: str, rate: float = 0.02, seed: int = 42, days: int = 3) -> DataFrame:
    """Landing readings with the afternoon of some device-days moved to a later batch."""
    return faults.delay_rows(stage_readings(Sources(spark, root).readings), rate, seed, days)


def drop_entity_spans(spark: SparkSession, root: str, rate: float = 0.02, seed: int = 42) -> DataFrame:
    """Landing readings with some devices silenced for two to five days."""
    return faults.drop_entity_spans(stage_readings(Sources(spark, root).readings), rate, seed)


# ---------------------------------------------------------------- jobs that maintain tables

def _landing(src: Sources) -> pipeline.Landing:
    return pipeline.Landing(src.readings, src.sessions, src.devices, src.users, src.jobs, src.table_partitions)


def _lake(spark: SparkSession, name: str) -> pipeline.Lakehouse:
    return pipeline.Lakehouse(spark, scratch_path(spark, name))


def load_dimensions(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Replace silver users and devices with the last snapshot on or before the run date; returns devices."""
    src = Sources(spark, root)
    if run_date is None:
        run_date = src.devices.agg(F.max("snapshot_date")).first()[0]
    lake = _lake(spark, "dimensions")
    devices, _users = pipeline.load_dimensions(lake, _landing(src), run_date)
    return devices


def _seed_lake(spark: SparkSession, src: Sources, lake: pipeline.Lakehouse, before=dt.date.max) -> None:
    """Write the state of every table after the daily runs of all arrival days before ``before``."""
    day = to_day(before)
    readings = src.readings.where(F.col("batch_date") < F.lit(day))
    sessions = src.sessions.where(F.col("batch_date") < F.lit(day))
    history = History(readings, sessions, src.devices).materialize()
    tables = {
        "silver_readings": (history.silver_readings.withColumn("event_date", F.to_date("ts")), "event_date"),
        "silver_readings_quarantine": (history.quarantine, "batch_date"),
        "silver_sessions": (history.silver_sessions.withColumn("start_date", F.to_date("start_ts")), "start_date"),
        "device_day_summary": (device_days.device_day_summary(history.silver_readings, history.silver_sessions), "metric_date"),
        "gold_data_quality_daily": (history.quality, "batch_date"),
        "gold_daily_user_metrics": (history.user_metrics, "metric_date"),
        "gold_device_health": (history.device_health, "metric_date"),
        "gold_cost_daily": (cost.cost_daily(src.jobs, src.table_partitions).where(F.col("cost_date") < F.lit(day)), "cost_date"),
    }
    tables["schema_events"] = (history.schema_events, None)
    replace_tables({lake.path(name): table for name, table in tables.items()})
    present = []
    for table_name, landing in (("readings", readings), ("sessions", sessions)):
        cols = [c for c in landing.columns if c != "batch_date"]
        counts = landing.agg(*[F.count(F.col(c)).alias(c) for c in cols]).first()
        types = {f.name: schema.type_name(f.dataType) for f in landing.schema.fields}
        present += [(table_name, c, types[c], None) for c in cols if counts[c] > 0]
    replace_table(spark.createDataFrame(present, "table_name string, column_name string, column_type string, "
                                                 "first_batch date"), lake.path("landing_columns"))


def run_day(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One daily run for ``run_date`` (default: the latest arrival day) on top of all earlier runs.

    The state after the earlier arrival days is written by the set-based
    replay, then the day runs incrementally; returns its eight quality rows.
    """
    src = Sources(spark, root)
    if run_date is None:
        run_date = src.readings.agg(F.max("batch_date")).first()[0]
    lake = _lake(spark, "run-day")
    _seed_lake(spark, src, lake, run_date)
    try:
        return pipeline.run_day(spark, _landing(src), lake, run_date)
    except pipeline.QualityGateError:
        return lake.read("gold_data_quality_daily").where(F.col("batch_date") == F.lit(to_day(run_date)))


def backfill_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Rebuild every table from a range of arrival days loaded as one batch (default: all of them)."""
    src = Sources(spark, root)
    if start is None or end is None:
        bounds = src.readings.agg(F.min("batch_date"), F.max("batch_date")).first()
        start = start or bounds[0]
        end = end or bounds[1]
    lake = _lake(spark, "backfill")
    try:
        return pipeline.backfill(spark, _landing(src), lake, start, end)
    except pipeline.QualityGateError:
        return lake.read("silver_readings").drop("event_date")


def retract_batch(spark: SparkSession, root: str, batch_date=None) -> DataFrame:
    """Silver readings without one arrival batch's rows (default: the latest batch holding silver rows)."""
    src = Sources(spark, root)
    if batch_date is None:
        # The latest batch with a valid row holds the latest version of that row's key.
        batch_date = src.history.valid_readings.agg(F.max("batch_date")).first()[0]
    lake = _lake(spark, "retract")
    replace_table(src.history.silver_by_day, lake.path("silver_readings"), "event_date")
    return pipeline.retract_batch(spark, lake, batch_date).drop("loaded_at")


def _archived_lake(spark: SparkSession, src: Sources, run_date, **periods):
    lake = _lake(spark, "archive")
    replace_table(src.history.silver_by_day, lake.path("silver_readings"), "event_date")
    archive.run_archive(spark, lake.path("silver_readings"), lake.path("cold_readings"), run_date, **periods)
    return lake


def archive_cold_tier(spark: SparkSession, root: str, run_date=None, after_days: int = ARCHIVE_AFTER_DAYS,
                      chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Archive silver days more than ``after_days`` before the run date (default: the latest arrival day); returns cold."""
    src = Sources(spark, root)
    if run_date is None:
        run_date = src.readings.agg(F.max("batch_date")).first()[0]
    lake = _archived_lake(spark, src, run_date, after_days=after_days, chunk_days=chunk_days)
    cold = read_or_none(spark, lake.path("cold_readings"))
    if cold is None:
        return spark.createDataFrame([], archive.COLD_SCHEMA)
    return cold.select(*[f.name for f in archive.COLD_SCHEMA.fields], *new_columns(cold))


def column_coverage(spark: SparkSession, readings: DataFrame, devices: DataFrame, column: str) -> DataFrame:
    """Where a column of landing readings arrives: all ``rows`` and ``filled`` ones of each table that carries it.

    Runs all daily loads on ``readings``, then the archive as of the latest arrival day, and apart from these a backfill
    of the whole range. The column is also logged as a schema event.
    """
    no_sessions = spark.createDataFrame([], SESSIONS_SCHEMA)
    history = History(readings, no_sessions, devices).materialize()
    lake = _lake(spark, "new-column")
    replace_table(history.schema_events, lake.path("schema_events"))
    replace_table(history.quarantine, lake.path("silver_readings_quarantine"), "batch_date")
    replace_table(history.silver_readings.withColumn("event_date", F.to_date("ts")), lake.path("silver_readings"), "event_date")

    def count(name: str, table: DataFrame | None) -> DataFrame:
        table = spark.range(0) if table is None else table
        filled = F.count(column if column in table.columns else F.lit(None))
        return table.agg(F.count(F.lit(1)).alias("rows"), filled.alias("filled")).select(F.lit(name).alias("table_name"), "rows", "filled")

    found = staged(count("silver", lake.read("silver_readings"))
                   .unionByName(count("quarantine", lake.read("silver_readings_quarantine"))), "coverage")
    first, last = readings.agg(F.min("batch_date"), F.max("batch_date")).first()
    if last is None:
        return found.unionByName(count("cold", None)).unionByName(count("backfill", None))
    archive.run_archive(spark, lake.path("silver_readings"), lake.path("cold_readings"), last)
    cold = lake.read("cold_readings")
    whole = pipeline.as_one_batch(pipeline.Landing(readings, no_sessions, devices, None), first, last)
    return (found.unionByName(count("cold", cold))
            .unionByName(count("backfill", whole.silver_readings)))


def expire_old_days(spark: SparkSession, root: str, as_of=None, expire_days: int = retention.EXPIRE_DAYS) -> DataFrame:
    """Drop days past their retention from all silver and gold tables (default: as of a year after the latest arrival day)."""
    src = Sources(spark, root)
    if as_of is None:
        as_of = (src.readings.agg(F.max("batch_date")).first()[0] or dt.date(1970, 1, 1)) + dt.timedelta(days=365)
    lake = _lake(spark, "expiry")
    _seed_lake(spark, src, lake)
    return retention.expire_old_days(lake, as_of, expire_days)


def erase_user(spark: SparkSession, root: str, user_ids=None) -> DataFrame:
    """Erase users from landing, silver, gold and cold tables (default: the smallest and the largest user id)."""
    src = Sources(spark, root)
    if user_ids is None:
        user_ids = [u for u in src.users.agg(F.min("user_id"), F.max("user_id")).first() if u is not None]
    lake = _lake(spark, "erasure")
    _seed_lake(spark, src, lake)
    latest = src.readings.agg(F.max("batch_date")).first()[0]
    if latest is not None:
        archive.run_archive(spark, lake.path("silver_readings"), lake.path("cold_readings"), latest)
    return retention.erase_users(spark, _landing(src), lake, user_ids, scratch_path(spark, "landing"))


def read_hot_and_cold(spark: SparkSession, root: str, first=None, last=None, columns=None,
                      run_date=None) -> DataFrame:
    """Readings of a day range served from both tiers after an archive run (default: every event day)."""
    src = Sources(spark, root)
    if run_date is None:
        run_date = src.readings.agg(F.max("batch_date")).first()[0]
    if first is None or last is None:
        bounds = src.history.valid_readings.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
        first = first or bounds[0]
        last = last or bounds[1]
    lake = _archived_lake(spark, src, run_date)
    return archive.read_hot_and_cold(spark, lake.path("silver_readings"), lake.path("cold_readings"),
                                     first, last, columns)


# ---------------------------------------------------------------- streaming

def stream_readings_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver readings built by the streaming ingest over every landing file."""
    src = Sources(spark, root)
    landing_dir = table_path(root, "readings")
    work = scratch_path(spark, "stream-silver")
    query = ingest.start_silver_ingest(spark, landing_dir, lambda: src.devices, f"{work}/silver", f"{work}/quarantine",
                                       f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/silver").select(*ingest.SILVER_STREAM_COLUMNS)


def ingest_changing_files(spark: SparkSession, landing_dir: str, devices: DataFrame) -> DataFrame:
    """Silver readings streamed from day folders whose files may gain, lose, reorder or widen columns, new columns last."""
    work = scratch_path(prepare(spark), "stream-changing")
    query = ingest.start_changing_ingest(spark, landing_dir, lambda: devices, f"{work}/silver", f"{work}/quarantine", f"{work}/events",
                                         f"{work}/checkpoint")
    query.awaitTermination()
    silver = read_or_none(spark, f"{work}/silver")
    if silver is None:
        return spark.createDataFrame([], READINGS_SCHEMA)
    return silver.select(*ingest.SILVER_STREAM_COLUMNS, *new_columns(silver))


def stream_device_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per-device latest valid reading from the streaming status query."""
    src = Sources(spark, root)
    landing_dir = table_path(root, "readings")
    work = scratch_path(spark, "stream-last-seen")
    query = ingest.start_last_seen(spark, landing_dir, src.devices, f"{work}/status", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/status")


def stream_hourly_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-device vitals from the streaming ingest, rows up to three days late."""
    src = Sources(spark, root)
    landing_dir = table_path(root, "readings")
    work = scratch_path(spark, "stream-hourly")
    query = ingest.start_hourly_vitals(spark, landing_dir, lambda: src.devices, f"{work}/keyed", f"{work}/hourly",
                                       f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/hourly").drop("event_date")


# ---------------------------------------------------------------- models

def user_activity_segments(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Users clustered into activity segments from their gold daily metrics."""
    return models.user_activity_segments(Sources(spark, root).history.user_metrics, k, seed)


def dropout_risk_model(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Next-day silence risk per device, learned from the gold health grid."""
    return models.dropout_risk_model(Sources(spark, root).history.device_health, seed=seed)


def device_owner_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Hand-over history of devices between owners, from the daily device catalog."""
    return dimensions.device_owner_timeline(Sources(spark, root).devices)
