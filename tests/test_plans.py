"""Physical-plan checks: day filters reach the scan, no Python UDF runs in the pipeline, hot windows are split."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import reports
from pulsegrid.plans import jobs
from pulsegrid.sources.tables import replace_table, scan_days


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_silver(spark, small):
    root = tempfile.mkdtemp(prefix="pulsegrid-test-plans-")
    silver = jobs.Sources(spark, small).history.silver_readings.withColumn("event_date", F.to_date("ts"))
    replace_table(silver, f"{root}/silver", "event_date")
    return spark.read.parquet(f"{root}/silver")


def test_day_range_prunes_partitions_and_columns(stored_silver):
    first, last = dt.date(2026, 9, 1), dt.date(2026, 9, 7)
    plan = _plan(reports.device_week_summary(stored_silver, first, last))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "ReadSchema: struct<device_id:string,heart_rate:bigint,steps:bigint>" in plan
    scanned = _plan(scan_days(stored_silver, first, last, ["device_id", "no_such_column"]))
    assert "PartitionFilters" in scanned


def test_device_filter_is_pushed_into_the_scan(stored_silver):
    plan = _plan(reports.device_daily_trend(stored_silver, "D000000001", dt.date(2026, 9, 1), dt.date(2026, 9, 30)))
    assert "PushedFilters: [IsNotNull(device_id), EqualTo(device_id,D000000001)]" in plan


def test_scan_days_requires_bounds(stored_silver):
    with pytest.raises(ValueError):
        scan_days(stored_silver, None, dt.date(2026, 9, 1))


@pytest.mark.parametrize("name", ["silver_readings", "quality", "user_metrics", "device_health", "silver_sessions"])
def test_pipeline_plans_stay_in_the_jvm(spark, small, name):
    history = jobs.Sources(spark, small).history
    plan = _plan(getattr(history, name))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_reading_gaps_window_is_keyed_below_device_day(stored_silver):
    plan = _plan(reports.reading_gaps_daily(stored_silver))
    assert "HashAggregate" in plan and "minute" in plan.lower()
