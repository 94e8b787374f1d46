"""The replayed pipeline tables against plain DuckDB statements of the same results.

The DuckDB statements recompute each gold write run by run and keep the last
one, so they check the set-based replay independently. Both the small scale
table set and the odd one (NULLs, repeated rows and repeated keys) are used.
"""

from __future__ import annotations

import pytest

from pulsegrid.plans import duckdb_sql as sql
from pulsegrid.plans import jobs
from pulsegrid.testing import duckdb_frame, frames_match, spark_frame

PAIRS = [
    (jobs.load_silver_readings, sql.SILVER_READINGS_SQL),
    (jobs.quarantine_readings, sql.QUARANTINE_SQL),
    (jobs.load_silver_sessions, sql.SILVER_SESSIONS_SQL),
    (jobs.track_schema_changes, sql.SCHEMA_EVENTS_SQL),
    (jobs.build_data_quality_daily, sql.DATA_QUALITY_SQL),
    (jobs.quality_gate, sql.QUALITY_GATE_SQL),
    (jobs.reconcile_readings_batch, sql.RECONCILE_SQL),
    (jobs.publish_daily_user_metrics, sql.USER_METRICS_SQL),
    (jobs.publish_device_health, sql.DEVICE_HEALTH_SQL),
    (jobs.late_arrival_profile, sql.LATE_ARRIVAL_PROFILE_SQL),
    (jobs.duplicate_readings_report, sql.DUPLICATE_READINGS_SQL),
    (jobs.hot_device_load, sql.HOT_DEVICE_LOAD_SQL),
    (jobs.failed_jobs_by_reason, sql.FAILED_JOBS_SQL),
    (jobs.orphan_file_report, sql.ORPHAN_FILES_SQL),
    (jobs.storage_growth_by_table, sql.STORAGE_GROWTH_SQL),
    (jobs.cost_by_origin, sql.COST_BY_ORIGIN_SQL),
    (jobs.quarantine_by_reason, sql.QUARANTINE_BY_REASON_SQL),
    (jobs.session_duration_stats, sql.SESSION_DURATION_STATS_SQL),
    (jobs.count_readings, sql.COUNT_READINGS_SQL),
    (jobs.archive_plan, sql.ARCHIVE_PLAN_SQL),
    (jobs.quarantine_recovered, sql.QUARANTINE_RECOVERED_SQL),
    (jobs.session_vitals, sql.SESSION_VITALS_SQL),
    (jobs.session_overlaps, sql.SESSION_OVERLAPS_SQL),
    (jobs.table_query_usage, sql.TABLE_QUERY_USAGE_SQL),
    (jobs.resting_heart_rate, sql.RESTING_HEART_RATE_SQL),
    (jobs.user_retention, sql.USER_RETENTION_SQL),
    (jobs.metric_settling_time, sql.METRIC_SETTLING_SQL),
]


@pytest.mark.parametrize("job,statement", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_job_matches_duckdb(spark, request, tables, job, statement):
    root = request.getfixturevalue(tables)
    actual = spark_frame(job(spark, root))
    expected = duckdb_frame(root, statement)
    assert len(expected) > 0 or job in (jobs.quality_gate, jobs.quarantine_recovered)
    problem = frames_match(actual, expected)
    assert problem is None, problem
