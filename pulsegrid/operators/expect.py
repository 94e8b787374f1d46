"""Declarative table assertions returning violation counts.

Row rules (not NULL, accepted values, ranges) of one table are evaluated in
a single aggregate of ``count_if`` expressions; key rules (uniqueness,
relationships) need one grouped aggregate or anti join each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPECTATION_COLUMNS = ("table_name", "assertion", "column_name", "failures")


@dataclass(frozen=True)
class NotNull:
    column: str


@dataclass(frozen=True)
class AcceptedValues:
    column: str
    values: tuple


@dataclass(frozen=True)
class AcceptedRange:
    column: str
    low: float | None = None
    high: float | None = None


@dataclass(frozen=True)
class Unique:
    """Repeated keys; failures count every row of a repeated key.

    A single column ignores NULL values; a composite key groups NULLs together.
    """
    columns: tuple


@dataclass(frozen=True)
class Relationship:
    """Non-NULL keys of the child column that the parent does not hold."""
    column: str
    parent: DataFrame
    parent_column: str


def expect_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def expect_values(df: DataFrame, column: str, values) -> DataFrame:
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def expect_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    return df.where(_out_of_range(column, low, high))


def expect_unique(df: DataFrame, columns) -> DataFrame:
    """Rows whose key repeats (single column: NULL values ignored)."""
    columns = list(columns)
    scoped = df.where(F.col(columns[0]).isNotNull()) if len(columns) == 1 else df
    repeated = scoped.groupBy(*columns).count().where(F.col("count") > 1)
    return repeated


def expect_relationship(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    scoped = child.where(F.col(column).isNotNull())
    return scoped.join(keys, scoped[column] == keys["_parent_key"], "left_anti")


def expect_coverage(actual: DataFrame, expected: DataFrame, keys) -> DataFrame:
    """Expected key combinations absent from ``actual``."""
    keys = list(keys)
    return expected.join(actual.select(*keys).distinct(), keys, "left_anti")


def _out_of_range(column: str, low, high):
    c = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return c.isNotNull() & cond


def run_expectations(df: DataFrame, table_name: str, rules) -> DataFrame:
    """Violation counts of ``rules`` on one table: one row per rule."""
    spark = df.sparkSession
    row_rules = [r for r in rules if isinstance(r, (NotNull, AcceptedValues, AcceptedRange))]
    parts = []
    if row_rules:
        exprs = []
        for i, rule in enumerate(row_rules):
            if isinstance(rule, NotNull):
                cond = F.col(rule.column).isNull()
            elif isinstance(rule, AcceptedValues):
                cond = F.col(rule.column).isNotNull() & ~F.col(rule.column).isin(list(rule.values))
            else:
                cond = _out_of_range(rule.column, rule.low, rule.high)
            exprs.append(F.count_if(cond).alias(f"_r{i}"))
        counts = df.agg(*exprs)
        entries = F.array(*[
            F.struct(F.lit(_name(rule)).alias("assertion"), F.lit(_column(rule)).alias("column_name"),
                     F.col(f"_r{i}").alias("failures"))
            for i, rule in enumerate(row_rules)])
        parts.append(counts.select(F.inline(entries)))
    for rule in rules:
        if isinstance(rule, Unique):
            repeated = expect_unique(df, rule.columns)
            failures = repeated.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("failures"))
        elif isinstance(rule, Relationship):
            failures = expect_relationship(df, rule.column, rule.parent, rule.parent_column).agg(
                F.count(F.lit(1)).alias("failures"))
        else:
            continue
        parts.append(failures.select(F.lit(_name(rule)).alias("assertion"), F.lit(_column(rule)).alias("column_name"),
                                     "failures"))
    if not parts:
        return spark.createDataFrame([], "table_name string, assertion string, column_name string, failures bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.lit(table_name).alias("table_name"), "assertion", "column_name",
                      F.col("failures").cast("long").alias("failures"))


def _name(rule) -> str:
    return {NotNull: "not_null", AcceptedValues: "accepted_values", AcceptedRange: "accepted_range",
            Unique: "unique", Relationship: "relationships"}[type(rule)]


def _column(rule) -> str:
    if isinstance(rule, Unique):
        return ",".join(rule.columns)
    return rule.column


SESSION_TYPES = ("sleep", "day", "workout")
AGE_BANDS = ("18-24", "25-34", "35-44", "45-54", "55-64", "65+")


def silver_expectations(readings: DataFrame, sessions: DataFrame, devices: DataFrame, users: DataFrame) -> DataFrame:
    """The silver tables' declared assertions; facts should already be limited to the recent window."""
    parts = [
        run_expectations(readings, "silver_readings", [
            NotNull("device_id"), NotNull("ts"), NotNull("batch_date"),
            AcceptedRange("heart_rate", 30, 250), AcceptedRange("spo2", 70, 100),
            AcceptedRange("battery", 0, 100), AcceptedRange("steps", 0, None),
            Unique(("device_id", "ts")), Relationship("device_id", devices, "device_id")]),
        run_expectations(sessions, "silver_sessions", [
            NotNull("session_id"), NotNull("device_id"), AcceptedValues("session_type", SESSION_TYPES),
            AcceptedRange("duration_min", 0, 1440), Unique(("session_id",)),
            Relationship("device_id", devices, "device_id")]),
        run_expectations(devices, "silver_devices", [
            Unique(("device_id",)), Relationship("user_id", users, "user_id")]),
        run_expectations(users, "silver_users", [
            Unique(("user_id",)), AcceptedValues("age_band", AGE_BANDS)]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def gold_expectations(user_metrics: DataFrame, health: DataFrame, quality: DataFrame, cost: DataFrame,
                      users: DataFrame) -> DataFrame:
    """The gold tables' declared assertions."""
    parts = [
        run_expectations(user_metrics, "gold_daily_user_metrics", [
            NotNull("user_id"), NotNull("metric_date"), AcceptedRange("hr_avg", 30, 250),
            AcceptedRange("sleep_minutes", 0, 1440), Unique(("user_id", "metric_date")),
            Relationship("user_id", users, "user_id")]),
        run_expectations(health, "gold_device_health", [
            NotNull("device_id"), NotNull("metric_date"), AcceptedRange("completeness", 0, None),
            AcceptedRange("readings_count", 0, None), Unique(("device_id", "metric_date"))]),
        run_expectations(quality, "gold_data_quality_daily", [
            NotNull("batch_date"), NotNull("check_name"),
            AcceptedValues("status", ("pass", "warn", "fail")),
            AcceptedValues("severity", ("blocking", "warning")),
            AcceptedRange("failure_rate", 0, 1), Unique(("batch_date", "check_name"))]),
        run_expectations(cost, "gold_cost_daily", [
            NotNull("cost_date"), NotNull("category"), NotNull("component"), NotNull("metric"),
            AcceptedValues("category", ("query", "storage")), AcceptedValues("unit", ("count", "bytes", "usd")),
            AcceptedRange("value", 0, None), Unique(("cost_date", "category", "component", "metric"))]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
