"""Reports over readings deal them out once at most, and narrow or ready-sorted readings equal the silver ones."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from builders import devices_df, reading, readings_df, session, sessions_df
from pulsegrid.operators import quality, reports, validate
from pulsegrid.plans import jobs
from pulsegrid.plans.replay import History


def shuffles(df) -> list[str]:
    """The keys of every hash or range shuffle in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+", "", keys) for keys in re.findall(r"Exchange (?:hash|range)partitioning\((.*?)\), ", plan)]


@pytest.fixture(scope="module")
def history(spark):
    """Made-up readings: copies that differ in one batch, a key sent again later, and an invalid copy."""
    rows = [
        reading("D1", "2026-01-05 10:00:00", "2026-01-05", hr=70, steps=5, battery=80),
        reading("D1", "2026-01-05 10:00:00", "2026-01-05", hr=70, steps=4, battery=90),
        reading("D1", "2026-01-05 10:00:00", "2026-01-05", hr=70, steps=4, battery=85),
        reading("D1", "2026-01-05 11:00:00", "2026-01-05", hr=60),
        reading("D1", "2026-01-05 11:00:00", "2026-01-06", hr=99, battery=71),
        reading("D2", "2026-01-06 11:00:00", "2026-01-06", hr=300),
        reading("D2", "2026-01-06 12:00:00", "2026-01-06", hr=61, skin=33.5),
        reading("D2", "2026-01-06 12:00:00", "2026-01-06", hr=61, skin=33.1),
    ]
    devices = devices_df(spark, [("D1", "U1", "M1", "1", "2026-01-01"), ("D2", "U2", "M1", "1", "2026-01-01")], "2026-01-05", "2026-01-06")
    return History(readings_df(spark, rows), sessions_df(spark, []), devices)


@pytest.mark.parametrize("measures", [[], ["heart_rate"], ["heart_rate", "steps"], ["battery"], ["skin_temp"]])
def test_measures_alone_equal_those_of_whole_rows(history, measures):
    columns = ["device_id", "ts", *measures]
    narrow = history.silver_measures(*measures)
    assert sorted(narrow.select(*columns).collect()) == sorted(history.silver_readings.select(*columns).collect())
    assert narrow.where(F.col("hour") != F.date_trunc("hour", "ts")).isEmpty()


def test_readings_laid_out_by_day_equal_silver_and_are_dealt_out_once(history):
    columns = [c for c in history.silver_readings.columns if c != "loaded_at"]
    assert set(history.silver_by_day.select(*columns).collect()) == set(history.silver_readings.select(*columns).collect())
    assert history.silver_by_day.where(F.col("event_date") != F.to_date("ts")).isEmpty()
    assert len(shuffles(history.silver_by_day)) == 1


def test_silent_spans_need_no_deduplication(spark, small):
    assert not [keys for keys in shuffles(jobs.device_silent_spans(spark, small)) if re.search(r"\bts\b", keys)]


def test_copies_are_found_with_one_shuffle(history):
    report = reports.duplicate_readings_report(history.readings)
    assert len(shuffles(report)) == 1
    found = {(r["device_id"], r["ts"].hour): (r["copies"], r["batches"], r["conflicting"]) for r in report.collect()}
    assert found == {("D1", 10): (3, 1, True), ("D1", 11): (2, 2, True), ("D2", 12): (2, 1, True)}


def test_battery_drain_pairs_readings_across_hours_and_looks_up_sessions(spark):
    """Made-up levels: three pairs fall, one of them over two empty hours, and one rises."""
    levels = [("10:00", 90), ("10:30", 89), ("11:00", 87), ("14:00", 84), ("14:30", 95)]
    rows = readings_df(spark, [reading("D1", f"2026-01-05 {at}:00", "2026-01-05", battery=level) for at, level in levels])
    sessions = sessions_df(spark, [session("S1", "D1", " Workout", "2026-01-05 10:30:00", "2026-01-05 11:00:00", "2026-01-05"),
                                   session("S2", "D1", "sleep", "2020-01-01 00:00:00", "2026-01-05 10:30:00", "2026-01-05")])
    devices = devices_df(spark, [("D1", "U1", "M1", "1", "2026-01-01")], "2026-01-05", "2026-01-05")
    found = reports.battery_drain_by_model(rows, sessions, devices)
    assert {(r["session_type"], r["pairs"], r["avg_drain_per_hour"]) for r in found.collect()} == {
        ("sleep", 1, 2.0), ("workout", 1, 4.0), ("idle", 1, 1.0)}
    assert len([keys for keys in shuffles(found) if keys.startswith("device_id, ts")]) == 0


def test_stored_history_counts_keys_as_it_finds_their_versions(history):
    stored = History(history.landing_readings, history.landing_sessions, history.devices).materialize()
    columns = [c for c in history.versions.columns if c != "valid_to"] + ["valid_to"]
    assert sorted(map(str, stored.versions.select(*columns).collect())) == sorted(map(str, history.versions.select(*columns).collect()))
    assert sorted(stored.batch_counts.collect()) == sorted(history.batch_counts.collect())
    assert stored.passing_runs.collect() == history.passing_runs.collect()
    assert not [keys for keys in shuffles(stored.quality) if re.search(r"\bts\b", keys)]


def test_keys_are_dealt_out_before_they_are_counted(history):
    """A task that counts keys of the rows it reads would hold nearly all of them."""
    for counts in (history.batch_counts, quality.blocked_days(history.readings)):
        assert [keys for keys in shuffles(counts) if keys.startswith("device_id, hour")]
        assert not [keys for keys in shuffles(counts) if re.search(r"\bts\b", keys)]


def test_versions_and_counts_need_one_sort(history):
    """Each further sort would hold all rows of a task once more."""
    plan = validate.counted_versions(history.classified)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1
