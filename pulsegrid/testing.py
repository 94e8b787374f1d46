"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import pandas as pd

SOURCE_TABLES = ("users", "devices", "readings", "sessions", "jobs", "table_partitions", "storage_prices",
                 "cold_objects", "cold_manifest")


def duckdb_frame(root: str, sql: str, tables=SOURCE_TABLES) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table of ``root`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for column in out.columns:
        series = out[column]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            out[column] = series.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(series):
            out[column] = series.astype("datetime64[us]")
        elif series.dtype == object:
            out[column] = series.map(_normalize_value)
    return out


def _normalize_value(value):
    import datetime as dt

    if hasattr(value, "__len__") and not isinstance(value, (str, bytes)):
        return str(list(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(value)
    if isinstance(value, dt.date):
        return pd.Timestamp(value)
    return value


def _cell_key(value):
    if value is None or (isinstance(value, float) and math.isnan(value)) or value is pd.NaT:
        return (0, "")
    try:
        if pd.isna(value):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(value, float):
        return (1, f"{value:.6g}")
    return (1, str(value))


def frames_match(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rel_tol: float = 1e-9) -> str | None:
    """``None`` when both frames hold the same multiset of rows, else a short description.

    Timestamps are compared as UTC wall-clock, dates as timestamps, floats with
    a relative tolerance.
    """
    columns = list(columns or expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    if missing:
        return f"missing columns {missing}"
    a = _normalize(actual[columns])
    e = _normalize(expected[columns])
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}"
    a_rows = sorted(a.itertuples(index=False, name=None), key=lambda r: [_cell_key(v) for v in r])
    e_rows = sorted(e.itertuples(index=False, name=None), key=lambda r: [_cell_key(v) for v in r])
    for ra, re_ in zip(a_rows, e_rows):
        for column, va, ve in zip(columns, ra, re_):
            if not _same(va, ve, rel_tol):
                return f"first difference in {column}: {va!r} != {ve!r}\n  actual   {ra}\n  expected {re_}"
    return None


def _same(a, b, rel_tol):
    a_null = a is None or a is pd.NaT or (isinstance(a, float) and math.isnan(a))
    b_null = b is None or b is pd.NaT or (isinstance(b, float) and math.isnan(b))
    try:
        a_null = a_null or bool(pd.isna(a))
        b_null = b_null or bool(pd.isna(b))
    except (TypeError, ValueError):
        pass
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-12)
    return a == b


def spark_frame(df) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas."""
    return df.toPandas()
