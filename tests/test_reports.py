"""Reports against brute-force pandas versions over the small table set."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import dimensions, reports
from pulsegrid.plans import jobs
from pulsegrid.sources.landing import latest_snapshot, read_table, stage_readings
from pulsegrid.testing import frames_match


@pytest.fixture(scope="module")
def silver(spark, small):
    return jobs.Sources(spark, small).history.silver_readings.drop("loaded_at").cache()


@pytest.fixture(scope="module")
def silver_pd(silver):
    frame = silver.toPandas()
    frame["day"] = frame["ts"].dt.date
    return frame


def test_reading_gaps_match_a_sorted_scan(silver, silver_pd):
    expected = []
    for (device, day), group in silver_pd.groupby(["device_id", "day"]):
        times = sorted(group["ts"])
        start = pd.Timestamp(day)
        points = [start] + times + [start + pd.Timedelta(days=1)]
        gaps = [int((b - a).total_seconds() // 60) for a, b in zip(points, points[1:])]
        expected.append((device, pd.Timestamp(day), len(times), max(gaps)))
    expected = pd.DataFrame(expected, columns=["device_id", "metric_date", "readings", "max_gap_minutes"])
    actual = reports.reading_gaps_daily(silver).toPandas()
    assert frames_match(actual, expected) is None


def test_silent_spans_match_a_day_by_day_walk(spark, small, silver, silver_pd):
    devices = latest_snapshot(read_table(spark, small, "devices"))
    actual = reports.device_silent_spans(silver, devices).toPandas()
    first, last = silver_pd["day"].min(), silver_pd["day"].max()
    seen = set(zip(silver_pd["device_id"], silver_pd["day"]))
    activation = devices.groupBy("device_id").agg(F.min("activated_on").alias("a")).toPandas()
    expected = []
    for device, activated in zip(activation["device_id"], activation["a"]):
        day, run = max(activated, first), None
        while day <= last:
            if (device, day) not in seen:
                run = run or day
            elif run:
                expected.append((device, run, day - dt.timedelta(days=1)))
                run = None
            day += dt.timedelta(days=1)
        if run:
            expected.append((device, run, last))
    expected = pd.DataFrame(expected, columns=["device_id", "span_start", "span_end"])
    expected["days"] = [(b - a).days + 1 for a, b in zip(expected["span_start"], expected["span_end"])]
    assert frames_match(actual, expected) is None


def test_user_history_matches_a_snapshot_walk(spark, odd):
    users = read_table(spark, odd, "users")
    actual = dimensions.user_history(users).toPandas()
    frame = users.toPandas().drop_duplicates()
    days = sorted(frame["snapshot_date"].unique())
    position = {d: i for i, d in enumerate(days)}
    expected = []
    for user, group in frame.groupby("user_id"):
        rows = sorted(group.itertuples(index=False), key=lambda r: r.snapshot_date)
        current = None
        for r in rows:
            attrs = (r.age_band, r.city, r.signup_date)
            if current and current[1] == attrs and position[r.snapshot_date] == position[current[3]] + 1:
                current[3] = r.snapshot_date
            else:
                if current:
                    expected.append(current)
                current = [user, attrs, r.snapshot_date, r.snapshot_date]
        expected.append(current)
    expected = pd.DataFrame(
        [(u, a, b, attrs[0], attrs[1], attrs[2], b == days[-1]) for u, attrs, a, b in expected],
        columns=["user_id", "valid_from", "valid_to", "age_band", "city", "signup_date", "is_current"])
    assert frames_match(actual, expected) is None


def test_duplicate_report_and_hot_device_load_match_pandas(spark, odd):
    landing = stage_readings(read_table(spark, odd, "readings"))
    frame = landing.toPandas()
    keyed = frame.dropna(subset=["device_id", "ts"])
    measures = ["heart_rate", "steps", "spo2", "battery", "skin_temp"]
    expected = []
    for (device, ts), group in keyed.groupby(["device_id", "ts"]):
        if len(group) > 1:
            distinct = group[measures].astype(object).where(group[measures].notna(), None).drop_duplicates()
            expected.append((device, ts, len(group), group["batch_date"].nunique(), len(distinct) > 1,
                             group["batch_date"].min(), group["batch_date"].max()))
    expected = pd.DataFrame(expected, columns=["device_id", "ts", "copies", "batches", "conflicting",
                                               "first_batch", "last_batch"])
    assert frames_match(reports.duplicate_readings_report(landing).toPandas(), expected) is None

    load = reports.hot_device_load(landing).toPandas()
    counts = frame.assign(device_id=frame["device_id"].fillna("<null>")).groupby(
        ["batch_date", "device_id"]).size().rename("rows").reset_index()
    counts["share"] = counts["rows"] / counts.groupby("batch_date")["rows"].transform("sum")
    counts["rank"] = counts.groupby("batch_date")["rows"].rank(method="dense", ascending=False).astype(int)
    counts["device_id"] = counts["device_id"].replace("<null>", None)
    assert frames_match(load, counts) is None


def test_percentiles_stay_within_one_percent_of_rank(spark, small, silver, silver_pd):
    devices = latest_snapshot(read_table(spark, small, "devices"))
    actual = reports.heart_rate_percentiles(silver, devices).toPandas()
    models = devices.select("device_id", "model").distinct().toPandas()
    joined = silver_pd.merge(models, on="device_id")
    for row in actual.itertuples(index=False):
        values = sorted(joined[(joined["model"] == row.model) & (joined["day"] == row.metric_date)]["heart_rate"])
        assert len(values) == row.readings
        n = len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = values[max(0, int((q - 0.01) * n) - 1)]
            high = values[min(n - 1, int((q + 0.01) * n))]
            assert low <= got <= high


def test_active_device_counts_are_exact_when_small(spark, small, silver, silver_pd):
    devices = latest_snapshot(read_table(spark, small, "devices"))
    actual = reports.approx_active_devices_daily(silver, devices).toPandas()
    owners = devices.select("device_id", "user_id").distinct().toPandas()
    joined = silver_pd.merge(owners, on="device_id", how="left")
    expected = joined.groupby("day").agg(devices=("device_id", "nunique"), users=("user_id", "nunique")).reset_index()
    expected = expected.rename(columns={"day": "metric_date"})
    assert frames_match(actual, expected) is None


def test_catalog_changes_match_a_snapshot_diff(spark, odd):
    devices = read_table(spark, odd, "devices")
    actual = dimensions.device_catalog_changes(devices).toPandas()
    frame = devices.toPandas()
    days = sorted(frame["snapshot_date"].unique())

    def state(day):
        part = frame[frame["snapshot_date"] == day]
        out = {}
        for device, group in part.groupby("device_id"):
            out[device] = {a: (",".join(sorted({str(v) for v in group[a] if v is not None and not pd.isna(v)}))
                               or None) for a in ("user_id", "model", "firmware", "activated_on")}
        return out

    expected = []
    for prev, cur in zip(days, days[1:]):
        before, after = state(prev), state(cur)
        for device in set(before) | set(after):
            if device not in before:
                expected.append((device, cur, "added", None, None))
            elif device not in after:
                expected.append((device, cur, "removed", None, None))
            else:
                for attr in ("user_id", "model", "firmware", "activated_on"):
                    if before[device][attr] != after[device][attr]:
                        expected.append((device, cur, attr, before[device][attr], after[device][attr]))
    expected = pd.DataFrame(expected, columns=["device_id", "snapshot_date", "attribute", "old_value", "new_value"])
    assert frames_match(actual, expected) is None


def test_owner_timeline_matches_a_snapshot_walk(spark, odd):
    devices = read_table(spark, odd, "devices")
    actual = dimensions.device_owner_timeline(devices).toPandas()
    frame = devices.toPandas()[["device_id", "user_id", "snapshot_date"]].dropna().drop_duplicates()
    days = sorted(devices.toPandas()["snapshot_date"].unique())
    position = {d: i for i, d in enumerate(days)}
    expected = []
    for (device, user), group in frame.groupby(["device_id", "user_id"]):
        stretch = None
        for d in sorted(group["snapshot_date"]):
            if stretch and position[d] == position[stretch[1]] + 1:
                stretch = [stretch[0], d, stretch[2] + 1]
            else:
                if stretch:
                    expected.append((device, user, *stretch))
                stretch = [d, d, 1]
        expected.append((device, user, *stretch))
    expected = pd.DataFrame(expected, columns=["device_id", "user_id", "owned_from", "owned_to", "days"])
    expected["is_current"] = expected["owned_to"] == days[-1]
    assert frames_match(actual, expected) is None
