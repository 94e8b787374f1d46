"""Writers leave no stale or lost rows, whatever fails or moves; reports count every reading."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import reading, readings_df
from pyspark.sql import functions as F

from pulsegrid.operators import cost, reports
from pulsegrid.sources import tables
from pulsegrid.sources.tables import merge_upsert, read_or_none


def _sessions(spark, rows):
    return spark.createDataFrame(rows, "id string, day string, v int").withColumn("day", F.to_date("day"))


def test_a_row_that_moves_to_another_day_is_stored_once(spark, tmp_path):
    path = str(tmp_path / "table")
    merge_upsert(spark, path, _sessions(spark, [("a", "2026-09-01", 1), ("b", "2026-09-02", 2)]), ["id"], "day")
    merge_upsert(spark, path, _sessions(spark, [("a", "2026-09-02", 3)]), ["id"], "day")
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("id", "v").collect()) == [("a", 3), ("b", 2)]


def test_an_unreadable_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    assert read_or_none(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception):
        read_or_none(spark, str(tmp_path / "broken"))


def test_battery_drain_counts_far_pairs_and_long_sessions(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    readings = spark.createDataFrame([("D", at("2026-09-01 00:50"), 90), ("D", at("2026-09-01 01:50"), 88), ("D", at("2026-09-01 01:55"), 88),
                                      ("D", at("2026-09-04 01:55"), 16), ("D", at("2026-09-04 02:00"), 99)], "device_id string, ts timestamp, battery int")
    sessions = spark.createDataFrame([("D", " Day", at("2026-09-01 01:52"), at("2026-09-05 00:00"))],
                                     "device_id string, session_type string, start_ts timestamp, end_ts timestamp")
    devices = spark.createDataFrame([("D", "M")], "device_id string, model string")
    got = {r["session_type"]: (r["pairs"], r["avg_drain_per_hour"]) for r in reports.battery_drain_by_model(readings, sessions, devices).collect()}
    assert got == {"idle": (1, 2.0), "day": (2, 0.5)}


def test_every_table_is_priced_under_every_class(spark):
    inventory = spark.createDataFrame([("p", "s", "t", dt.date(2026, 9, 1), 2 << 30, 1 << 30)],
                                      "project_id string, table_schema string, table_name string, inventory_date date, "
                                      "total_logical_bytes long, total_billable_bytes long")
    prices = spark.createDataFrame([("A_LOGICAL", 0.5, 0.0), ("A_PHYSICAL", 3.0, 0.0)],
                                   "storage_class string, usd_per_gib_month double, retrieval_usd_per_gib double")
    got = cost.storage_price_scenarios(inventory, prices, dt.date(2026, 9, 1), growth=2.0)
    assert sorted((r["storage_class"], r["gib"], r["monthly_usd"]) for r in got.collect()) == [("A_LOGICAL", 4.0, 2.0), ("A_PHYSICAL", 2.0, 6.0)]


def test_rows_are_removed_without_dealing_out_the_others(spark, tmp_path, monkeypatch):
    """Readings are made up for the test: one day loses a row, one loses all, one is left alone."""
    path = str(tmp_path / "readings")
    rows = readings_df(spark, [reading(device, f"2026-07-0{day} 08:00:00", f"2026-07-0{day}") for device, day in
                               (("D1", 1), ("D2", 1), ("D1", 2), ("D3", 3))]).withColumn("event_date", F.to_date("ts"))
    tables.write_clustered(rows, path, "event_date", ["device_id", "ts"])
    monkeypatch.setattr(tables, "write_clustered", lambda *args: pytest.fail("rows that stay are dealt out"))
    touched = tables.remove_rows(spark, path, "event_date", lambda table: table.withColumn("_doomed", F.col("device_id") == "D1"))
    assert sorted(str(day) for day in touched) == ["2026-07-01", "2026-07-02"]
    left = spark.read.parquet(path).select("device_id", F.dayofmonth("event_date")).collect()
    assert sorted(map(tuple, left)) == [("D2", 1), ("D3", 3)]
