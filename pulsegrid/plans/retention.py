"""Removing data for good: whole days past their retention, and everything stored about given users."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import to_day
from pulsegrid.operators.validate import bounded_broadcast
from pulsegrid.plans.pipeline import Lakehouse, Landing
from pulsegrid.sources.landing import table_path
from pulsegrid.sources.tables import purge_days, remove_rows, replace_table, staged

EXPIRE_DAYS = 400

#: Tables that expire, with the day that counts. Catalogs and the cold tier are kept.
EXPIRING = {"silver_readings": "event_date", "silver_sessions": "start_date", "silver_readings_quarantine": "batch_date",
            "schema_events": "batch_date", "gold_data_quality_daily": "batch_date", "gold_daily_user_metrics": "metric_date",
            "gold_device_health": "metric_date", "gold_cost_daily": "cost_date"}


def expire_old_days(lake: Lakehouse, as_of, expire_days: int = EXPIRE_DAYS) -> DataFrame:
    """Empty the days of silver and gold tables that are ``expire_days`` or more before ``as_of``.

    Returns one row per table and day that held rows: ``rows`` before the run, and whether the day ``expired``. Only
    lists of days reach the driver. A second run finds nothing more to remove.
    """
    last = to_day(as_of) - dt.timedelta(days=expire_days)
    tables = {name: table for name in EXPIRING if (table := lake.read(name)) is not None}
    days = [table.groupBy(F.col(EXPIRING[name]).alias("partition_day")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "partition_day", "rows") for name, table in tables.items()]
    if not days:
        return lake.spark.createDataFrame([], "table_name string, partition_day date, rows bigint, expired boolean")
    report = staged(reduce(DataFrame.unionByName, days).withColumn("expired", F.col("partition_day") <= F.lit(last)), "expired")
    expired: dict[str, list] = {}
    for row in report.where("expired").select("table_name", "partition_day").collect():
        expired.setdefault(row["table_name"], []).append(row["partition_day"])
    for name, gone in expired.items():
        day, table = EXPIRING[name], tables[name]
        if Lakehouse.TABLES[name]:
            purge_days(lake.spark, lake.path(name), day, gone, table.drop(day).schema)
            if name == "silver_readings" and (summary := lake.read("device_day_summary")) is not None:
                purge_days(lake.spark, lake.path("device_day_summary"), "metric_date", gone, summary.drop("metric_date").schema)
        else:  # the few schema events are not partitioned
            replace_table(staged(table.where(F.col(day) > F.lit(last)), name), lake.path(name))
    return report


def worn_spans(devices: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """When devices belonged to any of the given users: ``worn_device`` with the days ``worn_from`` to ``worn_to``.

    The latest snapshot that lists a device tells its owners on a day, and the first one those of all days before it.
    On the day of a hand-over both owners count. Spans of a device don't overlap.
    """
    w = Window.partitionBy("device_id").orderBy("snapshot_date")
    listed = devices.where("device_id IS NOT NULL").groupBy("device_id", "snapshot_date").agg(
        F.max(F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))).alias("worn"))
    changes = (listed.withColumn("before", F.lag("worn").over(w)).where("before IS NULL OR before != worn")
               .withColumn("next", F.lead("snapshot_date").over(w)))
    return changes.where("worn").select(
        F.col("device_id").alias("worn_device"),
        F.when(F.col("before").isNull(), F.expr("date'0001-01-01'")).otherwise(F.col("snapshot_date")).alias("worn_from"),
        F.coalesce(F.date_sub("next", 1), F.expr("date'9999-12-31'")).alias("worn_to"))


def erase_users(spark: SparkSession, landing: Landing, lake: Lakehouse, user_ids: Sequence[str], target: str) -> DataFrame:
    """Erase users, and the readings and sessions of devices while they wore them.

    The four landing tables are written without the erased rows as ``<target>/<table>.parquet``; the same readings and
    sessions leave silver, quarantine and the cold tier, and the users' rows leave gold. Returns ``rows_before`` and
    ``rows_erased`` of each landing table. Rows without a device, or with one that no catalog lists, stay.
    """
    spans = bounded_broadcast(worn_spans(landing.devices, user_ids))
    is_user = F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))

    def mark_user(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_doomed", is_user)

    def mark_worn(rows: DataFrame, day: Column) -> DataFrame:
        worn = (F.col("device_id") == F.col("worn_device")) & day.between(F.col("worn_from"), F.col("worn_to"))
        return rows.join(spans, worn, "left").withColumn("_doomed", F.col("worn_device").isNotNull())

    mark_reading = partial(mark_worn, day=F.coalesce(F.to_date("ts"), F.col("batch_date")))
    mark_session = partial(mark_worn, day=F.coalesce(F.to_date("start_ts"), F.col("batch_date")))
    counts = []
    for name, mark in (("users", mark_user), ("devices", mark_user), ("readings", mark_reading), ("sessions", mark_session)):
        rows = getattr(landing, name)
        marked = mark(rows)
        replace_table(marked.where(~F.col("_doomed")).select(*rows.columns), table_path(target, name))
        counts.append(marked.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("_doomed").alias("rows_erased"))
                      .select(F.lit(name).alias("table_name"), "rows_before", "rows_erased"))
    report = staged(reduce(DataFrame.unionByName, counts), "erased")

    stored = {"silver_readings": mark_reading, "cold_readings": mark_reading, "silver_readings_quarantine": mark_reading,
              "silver_sessions": mark_session, "device_day_summary": partial(mark_worn, day=F.col("metric_date")),
              "gold_daily_user_metrics": mark_user, "gold_device_health": mark_user}
    for name, mark in stored.items():
        remove_rows(spark, lake.path(name), Lakehouse.TABLES[name], mark)
    for name, mark in (("silver_users", mark_user), ("silver_devices", mark_user),
                       ("staged_readings", mark_reading), ("classified_batch", mark_reading)):
        table = lake.read(name)
        if table is not None:
            replace_table(staged(mark(table).where(~F.col("_doomed")).select(*table.columns), name), lake.path(name))
    return report
