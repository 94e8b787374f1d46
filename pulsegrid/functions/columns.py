"""Column expressions and constants shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid inclusive ranges of the vital signs; NULL is invalid for these three.
VALID_RANGES = {"heart_rate": (30, 250), "spo2": (70, 100), "battery": (0, 100)}
# Steps must not be negative; NULL steps are valid.
MIN_STEPS = 0
# Readings a wearable sends per day on its five-minute grid.
EXPECTED_READINGS_PER_DAY = 288
# Days of history each daily run re-reads and recomputes.
LOOKBACK_DAYS = 7
# Threshold of the blocking quality checks.
BLOCKING_THRESHOLD = 0.05
# Query price in USD per TiB billed, storage prices in USD per GiB-month.
USD_PER_TIB_BILLED = 6.25
USD_PER_GIB_ACTIVE = 0.023
USD_PER_GIB_LONG_TERM = 0.016
# E-mail prefix of the pipeline's own service account.
PIPELINE_EMAIL_PREFIX = "pipeline-runner"
# Storage layers of the lakehouse.
LAYERS = ("bronze", "silver", "gold")

GIB = 1 << 30
TIB = 1 << 40


def as_col(value) -> Column:
    """A column from a column, a column name, or a date/timestamp literal."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value)
    return F.col(value)


def to_day(value) -> dt.date:
    """Parse a ``YYYY-MM-DD`` string (or pass a date through)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_start(day) -> Column:
    """Midnight UTC of a date column or literal (the session is pinned to UTC)."""
    return as_col(day).cast("date").cast("timestamp")


def window_start(run_date, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """First instant of the run's window: ``run_date - lookback_days`` at 00:00."""
    return F.date_sub(as_col(run_date), lookback_days).cast("timestamp")


def window_end(run_date) -> Column:
    """First instant after the run's window: the day after ``run_date`` at 00:00."""
    return F.date_add(as_col(run_date), 1).cast("timestamp")


def in_window(ts, run_date, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Half-open test ``window_start <= ts < window_end``."""
    ts = as_col(ts)
    return (ts >= window_start(run_date, lookback_days)) & (ts < window_end(run_date))


def event_day(ts="ts") -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(as_col(ts))


def ratio_half_up(numerator: str, denominator: str, scale: int) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals, exactly.

    Both arguments are SQL expressions (usually column names) of non-negative
    integers. The quotient is ``(2·n·10^k + d) div (2·d)`` in 38-digit decimal
    integer arithmetic, so ties round up and the result never depends on binary
    floating point or on summation order. NULL when the denominator is NULL or 0.
    """
    n = f"CAST(({numerator}) AS DECIMAL(38,0))"
    d = f"CAST(({denominator}) AS DECIMAL(38,0))"
    factor = 10 ** scale
    return F.expr(
        f"CASE WHEN {d} > 0 THEN CAST((2 * {n} * {factor} + {d}) div (2 * {d}) AS DOUBLE) / {float(factor)} END"
    )


def usd_for_billed(bytes_billed) -> Column:
    """Query price of billed bytes: ``bytes / 2^40 * 6.25`` as a double."""
    return as_col(bytes_billed).cast("double") / F.lit(float(TIB)) * F.lit(USD_PER_TIB_BILLED)


def origin_of(email) -> Column:
    """``pipeline`` for the pipeline's account (case-sensitive prefix), else ``manual``.

    A NULL e-mail is ``manual``.
    """
    email = as_col(email)
    return F.when(email.startswith(PIPELINE_EMAIL_PREFIX), F.lit("pipeline")).otherwise(F.lit("manual"))


def whole_minutes(start: str, end: str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero.

    Negative when ``end`` precedes ``start``; NULL when either is NULL. Long
    division in Spark truncates toward zero.
    """
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) div 60000000")


def null_safe_differs(left: Column, right: Column) -> Column:
    """True when two values differ, treating NULL as equal to NULL."""
    return ~left.eqNullSafe(right)
