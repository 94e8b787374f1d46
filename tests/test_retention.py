"""Expiry by age, erasure of users and new columns, on tables built row by row (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import DEVICES_DDL, day, devices_df, reading, readings_df
from pulsegrid.operators import quality, validate
from pulsegrid.plans import jobs, retention


@pytest.fixture(scope="module")
def owners(spark):
    """D1 passes from U1 to U2 on the third: both are listed that day."""
    rows = [("D1", user, "M", "1", day("2026-09-01"), day(on)) for user, on in
            [("U1", "2026-09-02"), ("U1", "2026-09-03"), ("U2", "2026-09-03"), ("U2", "2026-09-05")]]
    return spark.createDataFrame(rows + [("D2", "U3", "M", "1", day("2026-09-01"), day("2026-09-02"))], DEVICES_DDL)


def test_worn_spans_follow_the_catalog(owners):
    spans = lambda *users: sorted(tuple(r) for r in retention.worn_spans(owners, users).collect())
    assert spans("U1") == [("D1", dt.date.min, day("2026-09-04"))]
    assert spans("U2") == [("D1", day("2026-09-03"), dt.date.max)]
    assert spans("U1", "U2") == [("D1", dt.date.min, dt.date.max)]
    assert spans("nobody") == []


def test_a_new_column_reaches_every_table(spark):
    devices = devices_df(spark, [("D", "U", "M", "1", "2026-01-01")], "2026-05-01", "2026-09-02")
    rows = readings_df(spark, [reading("D", "2026-05-01 08:00:00", "2026-05-01"), reading("D", "2026-05-02 08:00:00", "2026-05-02"),
                               reading("D", "2026-09-01 08:00:00", "2026-09-01"), reading("D", "2026-09-01 08:00:00", "2026-09-01"),
                               reading("D", "2026-09-01 09:00:00", "2026-09-01", hr=5)])
    rows = rows.withColumn("resp_rate", F.when(F.col("batch_date") > "2026-05-01", F.lit(17)))
    got = {r["table_name"]: (r["rows"], r["filled"]) for r in jobs.column_coverage(spark, rows, devices, "resp_rate").collect()}
    assert got == {"silver": (3, 2), "quarantine": (1, 1), "cold": (2, 1), "backfill": (3, 2)}


def test_new_columns_break_ties_last(spark):
    rows = readings_df(spark, [reading("D", "2026-09-01 08:00:00", "2026-09-01")]).crossJoin(
        spark.createDataFrame([(None,), (9,), (4,)], "resp_rate int")).withColumn("quarantine_reason", F.lit(None).cast("string"))
    for kept in (validate.latest_readings(rows), validate.valid_readings(rows), validate.reading_versions(rows)):
        assert [r["resp_rate"] for r in kept.collect()] == [4]


def test_blocked_days_are_those_of_the_gate(spark):
    good = [reading("D", f"2026-09-01 {h:02}:00:00", "2026-09-01") for h in range(20)]
    rows = (good + good[:1]  # 1 of 21 repeated: below the threshold
            + [reading("D", "2026-09-02 08:00:00", "2026-09-02")] * 2 + [reading(None, "2026-09-03 08:00:00", "2026-09-03")])
    assert sorted(r[0].day for r in quality.blocked_days(readings_df(spark, rows)).collect()) == [2, 3]
