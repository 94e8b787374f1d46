"""Boundary cases of validation, quality, gold and cost, on rows built by hand.

The run day is 2026-10-10, so its window is [2026-10-03, 2026-10-11).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import day, devices_df, reading, readings_df, session, sessions_df, ts
from pulsegrid.functions.columns import ratio_half_up, whole_minutes
from pulsegrid.operators import cost, quality, validate
from pulsegrid.plans.replay import History

RUN = "2026-10-10"
DEVICES = [("D1", "U1", "Kestrel 3", "4.0", "2026-01-01"), ("D2", "U1", "Kestrel 3", "4.0", "2026-01-01"),
           ("D3", "U2", "Loop Band", "1.0", "2026-01-01")]


def history(spark, readings, sessions=(), devices=DEVICES):
    return History(readings_df(spark, list(readings)), sessions_df(spark, list(sessions)),
                   devices_df(spark, devices, "2026-10-01", "2026-10-10"))


def test_rule_order_and_bounds(spark):
    rows = [
        reading(None, "2026-10-05 10:00:00", RUN, hr=999),
        reading("X9", "2026-10-02 23:59:59", RUN, hr=31),
        reading("D1", "2026-10-03 00:00:00", RUN, hr=32),
        reading("D1", "2026-10-11 00:00:00", RUN, hr=33),
        reading("X9", "2026-10-05 10:00:00", RUN, hr=34, spo2=101),
    ]
    got = dict(zip([999, 31, 32, 33, 34], [None] * 5))
    h = history(spark, rows)
    for r in h.classified.collect():
        got[r["heart_rate"]] = r["quarantine_reason"]
    assert got == {999: "null_key", 31: "out_of_window", 32: None, 33: "out_of_window", 34: "orphan_device"}


def test_range_bounds_are_inclusive_and_null_steps_are_valid(spark):
    rows = [reading("D1", f"2026-10-05 10:{i:02d}:00", RUN, hr=hr, steps=steps)
            for i, (hr, steps) in enumerate([(30, 1), (250, 1), (29, 1), (251, 1), (None, 1), (70, None), (70, -1)])]
    h = history(spark, rows)
    got = {(r["heart_rate"], r["steps"]): r["quarantine_reason"] for r in h.classified.collect()}
    assert got == {(30, 1): None, (250, 1): None, (29, 1): "out_of_range", (251, 1): "out_of_range",
                   (None, 1): "out_of_range", (70, None): None, (70, -1): "out_of_range"}


def test_bad_copy_never_displaces_good_one_and_reconciliation_shows_the_gap(spark):
    rows = [reading("D1", "2026-10-05 10:00:00", RUN, hr=70), reading("D1", "2026-10-05 10:00:00", RUN, hr=300)]
    h = history(spark, rows)
    silver = h.silver_readings.collect()
    assert [r["heart_rate"] for r in silver] == [70]
    assert [r["heart_rate"] for r in h.quarantine.collect()] == [300]
    rec = quality.reconcile_batches(h.batch_counts).first()
    assert (rec["batch_rows"], rec["valid_rows"], rec["quarantined_rows"], rec["duplicate_rows"]) == (2, 1, 1, 1)
    assert rec["invalid_duplicates"] == 1 and rec["balanced"] is False


def test_dedupe_keeps_smallest_heart_rate_and_later_batch_wins(spark):
    rows = [reading("D1", "2026-10-05 10:00:00", "2026-10-06", hr=90),
            reading("D1", "2026-10-05 10:00:00", "2026-10-06", hr=80),
            reading("D1", "2026-10-05 10:00:00", "2026-10-07", hr=85, steps=None),
            reading("D1", "2026-10-05 10:00:00", "2026-10-07", hr=85, steps=3)]
    h = history(spark, rows)
    (row,) = h.silver_readings.collect()
    assert (row["heart_rate"], row["steps"], row["batch_date"]) == (85, 3, day("2026-10-07"))


def _duplicate_batch(copies: int):
    rows = [reading("D1", dt.datetime(2026, 10, 10, 0, 0) + dt.timedelta(minutes=5 * i), RUN)
            for i in range(100 - copies)]
    rows += [reading("D1", dt.datetime(2026, 10, 10, 0, 0) + dt.timedelta(minutes=5 * i), RUN) for i in range(copies)]
    return rows


def test_gate_passes_at_exactly_five_percent_and_fails_above(spark):
    for copies, status in ((5, "pass"), (6, "fail")):
        h = history(spark, _duplicate_batch(copies))
        row = h.quality.where(F.col("check_name") == "duplicate_readings").first()
        assert row["rows_evaluated"] == 100 and row["rows_failed"] == copies
        assert row["status"] == status
        assert h.gate.count() == (1 if status == "fail" else 0)


def test_failed_gate_withholds_that_runs_gold(spark):
    h = history(spark, _duplicate_batch(6))
    assert h.user_metrics.count() == 0 and h.device_health.count() == 0
    ok = history(spark, _duplicate_batch(5))
    assert ok.user_metrics.count() == 1


def test_empty_batch_gets_eight_passing_rows(spark):
    sessions = [session("S1", "D1", "day", "2026-10-09 08:00:00", "2026-10-09 18:00:00", RUN)]
    h = history(spark, [], sessions)
    rows = h.quality.collect()
    assert len(rows) == 8
    blocking = [r for r in rows if r["severity"] == "blocking"]
    assert all(r["failure_rate"] is None and r["status"] == "pass" for r in blocking)


def test_user_metrics_pool_heart_rate_and_take_max_steps(spark):
    rows = [reading("D1", "2026-10-10 08:00:00", RUN, hr=60, steps=100),
            reading("D1", "2026-10-10 09:00:00", RUN, hr=80, steps=200),
            reading("D2", "2026-10-10 10:00:00", RUN, hr=100, steps=250)]
    sessions = [session("S1", "D3", "sleep", "2026-10-10 01:00:00", "2026-10-10 07:00:00", RUN),
                session("S2", "D1", "sleep", "2026-10-10 00:30:00", "2026-10-10 06:30:00", RUN)]
    h = history(spark, rows, sessions)
    (row,) = h.user_metrics.collect()
    assert (row["user_id"], row["steps"], row["hr_avg"], row["devices_reporting"]) == ("U1", 300, 80.0, 2)
    assert row["sleep_minutes"] == 360


def test_sleep_of_a_device_without_readings_is_not_counted(spark):
    rows = [reading("D1", "2026-10-10 08:00:00", RUN)]
    sessions = [session("S1", "D2", "sleep", "2026-10-10 01:00:00", "2026-10-10 07:00:00", RUN)]
    (row,) = history(spark, rows, sessions).user_metrics.collect()
    assert row["sleep_minutes"] == 0


def test_health_grid_fills_silent_devices_and_half_days(spark):
    rows = [reading("D1", dt.datetime(2026, 10, 10) + dt.timedelta(minutes=5 * i), RUN, battery=50 + i % 2)
            for i in range(144)]
    h = history(spark, rows)
    got = {(r["device_id"], r["metric_date"]): r for r in h.device_health.collect()}
    d1 = got[("D1", day(RUN))]
    assert d1["readings_count"] == 144 and d1["completeness"] == 0.5 and d1["battery_avg"] == 50.5
    d3 = got[("D3", day(RUN))]
    assert (d3["readings_count"], d3["completeness"], d3["battery_avg"], d3["has_signal"]) == (0, 0.0, None, False)
    assert len(got) == 3


def test_empty_window_gives_no_health_rows(spark):
    h = history(spark, [reading("D1", "2026-10-01 08:00:00", RUN)])
    assert h.device_health.count() == 0


def test_late_reading_corrects_its_event_day_and_counts_as_late(spark):
    rows = [reading("D1", "2026-10-07 08:00:00", "2026-10-07", steps=10),
            reading("D1", "2026-10-07 09:00:00", RUN, steps=5)]
    h = history(spark, rows)
    row = h.user_metrics.where(F.col("metric_date") == day("2026-10-07")).first()
    assert row["steps"] == 15
    late = h.quality.where((F.col("batch_date") == day(RUN)) & (F.col("check_name") == "late_arrival")).first()
    assert (late["rows_evaluated"], late["rows_failed"]) == (1, 1)


def test_sessions_replaced_in_window_and_inserted_again_outside(spark):
    sessions = [
        session("S1", "D1", "sleep", "2026-10-01 23:00:00", "2026-10-02 07:00:00", "2026-10-02"),
        session("S1", "D1", "sleep", "2026-10-01 23:00:00", "2026-10-02 08:00:00", "2026-10-03"),
        session("S2", "D1", "day", "2026-10-01 08:00:00", "2026-10-01 20:00:00", "2026-10-02"),
        session("S2", "D1", "day", "2026-10-03 08:00:00", "2026-10-03 20:00:00", "2026-10-10"),
        session("S3", "D1", "day", "2026-10-02 08:00:00", "2026-10-02 20:00:00", "2026-10-10"),
        session(None, "D1", "day", "2026-10-02 08:00:00", "2026-10-02 20:00:00", "2026-10-10"),
    ]
    h = history(spark, [], sessions)
    got = sorted((r["session_id"], r["duration_min"], str(r["batch_date"])) for r in h.silver_sessions.collect())
    assert got == [("S1", 540, "2026-10-03"), ("S2", 720, "2026-10-02"), ("S2", 720, "2026-10-10")]


def test_half_up_rounding_and_whole_minutes(spark):
    row = spark.createDataFrame([(57, 800, ts("2026-10-10 00:00:50"), ts("2026-10-10 00:01:10"),
                                  ts("2026-10-10 00:10:00"), ts("2026-10-10 00:00:30"))],
                                "n long, d long, a timestamp, b timestamp, c timestamp, e timestamp").select(
        ratio_half_up("n", "d", 4).alias("r"), ratio_half_up("n", "0", 4).alias("z"),
        whole_minutes("a", "b").alias("m"), whole_minutes("c", "e").alias("neg")).first()
    assert (row["r"], row["z"], row["m"], row["neg"]) == (0.0713, None, 0, -9)


def test_cost_prices(spark):
    jobs = spark.createDataFrame(
        [("j1", ts("2026-10-10 05:00:00"), "pipeline-runner@x", "QUERY", "DONE", 10, 1 << 40),
         ("j1", ts("2026-10-10 05:00:00"), "pipeline-runner@x", "QUERY", "DONE", 10, 1 << 40),
         ("j2", ts("2026-10-10 06:00:00"), "Pipeline-Runner@x", "QUERY", "DONE", None, None),
         ("j3", ts("2026-10-10 07:00:00"), None, "QUERY", "RUNNING", None, None)],
        "job_id string, creation_time timestamp, user_email string, job_type string, state string, "
        "total_bytes_processed long, total_bytes_billed long")
    inventory = spark.createDataFrame(
        [(day("2026-10-09"), "silver", "ACTIVE", 1 << 30), (day("2026-10-09"), "silver", "LONG_TERM", 1 << 30)],
        "inventory_date date, table_schema string, storage_tier string, total_logical_bytes long")
    rows = {(r["category"], r["component"], r["metric"]): r["value"] for r in cost.cost_daily(jobs, inventory).collect()}
    assert rows[("query", "pipeline", "estimated_cost")] == 6.25
    assert rows[("query", "pipeline", "queries")] == 1.0
    assert rows[("query", "manual", "bytes_billed")] == 0.0
    assert abs(rows[("storage", "silver", "estimated_monthly_cost")] - 0.039) < 1e-12
    assert rows[("storage", "bronze", "active_logical_bytes")] == 0.0
    assert len(rows) == 8 + 9
    assert cost.cost_coverage(cost.cost_daily(jobs, inventory)).count() == 0


def test_catalog_day_is_last_snapshot_on_or_before_run(spark):
    devices = spark.createDataFrame([("D1", day("2026-10-01")), ("D1", day("2026-10-05"))],
                                    "device_id string, snapshot_date date")
    runs = spark.createDataFrame([(day("2026-09-30"),), (day("2026-10-04"),), (day("2026-10-05"),)], "run_date date")
    got = {r["run_date"]: r["snapshot_date"] for r in validate.catalog_days(devices, runs).collect()}
    assert got == {day("2026-09-30"): None, day("2026-10-04"): day("2026-10-01"), day("2026-10-05"): day("2026-10-05")}


def test_window_filter_bounds_and_full_refresh(spark):
    rows = readings_df(spark, [reading("D1", at, RUN) for at in (
        "2026-10-02 23:59:59", "2026-10-03 00:00:00", "2026-10-10 23:59:59", "2026-10-11 00:00:00",
        "2001-05-05 00:00:00")]).withColumn("event_date", F.to_date("ts"))
    kept = validate.window_filter(rows, "ts", day(RUN), day_col="event_date")
    assert sorted(str(r["ts"]) for r in kept.collect()) == ["2026-10-03 00:00:00", "2026-10-10 23:59:59"]
    full = validate.window_filter(rows, "ts", day(RUN), full_refresh=True, day_col="event_date")
    assert full.count() == 4


def test_named_checks_equal_rows_of_the_daily_table(spark):
    h = history(spark, _duplicate_batch(6))
    row = quality.check_duplicate_readings(h.classified).first()
    assert (row["rows_evaluated"], row["rows_failed"], row["status"]) == (100, 6, "fail")
    silent = quality.check_silent_devices(h.classified, h.catalog).first()
    assert (silent["rows_evaluated"], silent["rows_failed"]) == (3, 2)
