"""Schema evolution: new-column detection, the schema event log and schema alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_EVENT_COLUMNS = ("table_name", "column_name", "batch_date", "column_type", "change", "detected_at")


def type_name(data_type: T.DataType) -> str:
    """Lower-case Spark type name, e.g. ``int``, ``bigint``, ``double``, ``timestamp``."""
    return data_type.simpleString().lower()


def new_columns(batch_schema: T.StructType, target_schema: T.StructType | None) -> list[T.StructField]:
    """Batch columns the target lacks, compared case-insensitively.

    Nothing is reported on a first load (no target); dropped columns and type
    changes are not reported.
    """
    if target_schema is None:
        return []
    existing = {f.name.lower() for f in target_schema.fields}
    return [f for f in batch_schema.fields if f.name.lower() not in existing]


def detect_new_columns(spark, batch_schema: T.StructType, target_schema: T.StructType | None,
                       table_name: str, run_date) -> DataFrame:
    """New columns of a batch as schema event rows (no ``detected_at`` yet)."""
    rows = [(table_name, f.name, run_date, type_name(f.dataType), "added")
            for f in new_columns(batch_schema, target_schema)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, batch_date date, column_type string, change string")


def record_schema_events(log: DataFrame | None, changes: DataFrame, detected_at=None) -> DataFrame:
    """Events to append: changes whose ``(table_name, column_name)`` the log lacks."""
    stamp = F.current_timestamp() if detected_at is None else F.lit(detected_at).cast("timestamp")
    fresh = changes
    if log is not None:
        seen = log.select(F.lower("table_name").alias("_t"), F.lower("column_name").alias("_c")).distinct()
        fresh = changes.join(seen, (F.lower(changes.table_name) == seen._t) & (F.lower(changes.column_name) == seen._c),
                             "left_anti")
    return fresh.dropDuplicates(["table_name", "column_name"]).withColumn("detected_at", stamp).select(
        *SCHEMA_EVENT_COLUMNS)


def first_appearances(landing: DataFrame, table_name: str, batch_column: str = "batch_date") -> DataFrame:
    """Columns that first carry a value after the first batch, with that batch's day.

    A column is present in a batch when at least one row of the batch has a
    non-NULL value. The first batch is the baseline and logs nothing. One
    grouped-free aggregate finds, for every column at once, the first batch
    with a value (partial per partition, merged once).
    """
    columns = [c for c in landing.columns if c != batch_column]
    aggs = [F.min(batch_column).alias("_baseline")] + [
        F.min(F.when(F.col(f"`{c}`").isNotNull(), F.col(batch_column))).alias(f"_first_{i}")
        for i, c in enumerate(columns)]
    firsts = landing.agg(*aggs)
    types = {f.name: type_name(f.dataType) for f in landing.schema.fields}
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_first_{i}").alias("batch_date"),
                 F.lit(types[c]).alias("column_type"))
        for i, c in enumerate(columns)])
    exploded = firsts.select("_baseline", F.inline(entries))
    return (exploded.where(F.col("batch_date") > F.col("_baseline"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "batch_date", "column_type",
                    F.lit("added").alias("change")))


def track_schema_changes(tables: dict[str, DataFrame], detected_at=None) -> DataFrame:
    """Schema events of several landing tables: one ``added`` row per table and new column."""
    stamp = F.current_timestamp() if detected_at is None else F.lit(detected_at).cast("timestamp")
    out = None
    for name, landing in tables.items():
        part = first_appearances(landing, name)
        out = part if out is None else out.unionByName(part)
    return out.withColumn("detected_at", stamp).select(*SCHEMA_EVENT_COLUMNS)


def evolve_schema(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Stack a batch onto a target, carrying new columns; older rows get NULL."""
    return target.unionByName(batch, allowMissingColumns=True)


def align_to_schema(df: DataFrame, schema: T.StructType, **stamps) -> DataFrame:
    """Reorder and cast to ``schema``: missing columns become NULL, extra columns are dropped.

    Keyword arguments give constant values for named columns (for example
    ``archived_at``).
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        if field.name in stamps:
            cols.append(F.lit(stamps[field.name]).cast(field.dataType).alias(field.name))
        elif field.name.lower() in present:
            cols.append(F.col(present[field.name.lower()]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
