"""Small landing tables built row by row for the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

READINGS_DDL = ("device_id string, ts timestamp, heart_rate int, steps int, spo2 int, battery int, "
                "skin_temp double, batch_date date")
SESSIONS_DDL = ("session_id string, device_id string, session_type string, start_ts timestamp, "
                "end_ts timestamp, batch_date date")
DEVICES_DDL = "device_id string, user_id string, model string, firmware string, activated_on date, snapshot_date date"
USERS_DDL = "user_id string, age_band string, city string, signup_date date, snapshot_date date"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def reading(device, at, batch, hr=70, steps=10, spo2=97, battery=80, skin=None):
    return (device, ts(at) if isinstance(at, str) else at, hr, steps, spo2, battery, skin, day(batch))


def session(sid, device, kind, start, end, batch):
    return (sid, device, kind, ts(start) if start else None, ts(end) if end else None, day(batch))


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS_DDL)


def sessions_df(spark, rows):
    return spark.createDataFrame(rows, SESSIONS_DDL)


def devices_df(spark, devices, first: str, last: str):
    """One snapshot per day in ``[first, last]`` holding every ``(device, user, model, firmware, activated)``."""
    start, end = day(first), day(last)
    rows = []
    for i in range((end - start).days + 1):
        snap = start + dt.timedelta(days=i)
        rows += [(d, u, m, f, day(a), snap) for d, u, m, f, a in devices]
    return spark.createDataFrame(rows, DEVICES_DDL)


def users_df(spark, users, first: str, last: str):
    start, end = day(first), day(last)
    rows = []
    for i in range((end - start).days + 1):
        snap = start + dt.timedelta(days=i)
        rows += [(u, band, city, day(signup), snap) for u, band, city, signup in users]
    return spark.createDataFrame(rows, USERS_DDL)
