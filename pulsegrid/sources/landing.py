"""Landing (bronze) sources: declared schemas, readers and the landing writer.

Landing data arrives as one Parquet folder per entity and arrival day
(``<root>/<entity>/dt=YYYY-MM-DD/``) or as one flat table carrying its arrival
day in ``batch_date`` / ``snapshot_date``. Both layouts are read with a
declared schema, so int32 measures widen to int64 and batches written before
an optional column existed read it as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.functions.columns import as_col, to_day

# Columns of each landing entity as the pipeline declares them (measures widened to long).
READINGS_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("heart_rate", T.LongType()),
    T.StructField("steps", T.LongType()),
    T.StructField("spo2", T.LongType()),
    T.StructField("battery", T.LongType()),
    T.StructField("skin_temp", T.DoubleType()),
    T.StructField("batch_date", T.DateType()),
])

SESSIONS_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("session_type", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("batch_date", T.DateType()),
])

DEVICES_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("activated_on", T.DateType()),
    T.StructField("snapshot_date", T.DateType()),
])

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("age_band", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("snapshot_date", T.DateType()),
])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "sessions": SESSIONS_SCHEMA,
    "devices": DEVICES_SCHEMA,
    "users": USERS_SCHEMA,
}

# Arrival-day column of each landing entity.
ARRIVAL_COLUMN = {"readings": "batch_date", "sessions": "batch_date",
                  "devices": "snapshot_date", "users": "snapshot_date"}

# Columns that the pipeline adds to readings.
STAMPS = ("quarantine_reason", "valid_to", "loaded_at", "archived_at", "event_date")

# Measures stored as int32 on landing and widened on read.
READING_MEASURES = ("heart_rate", "steps", "spo2", "battery")
READING_KEY = ("device_id", "ts")


def table_path(root: str, name: str) -> str:
    """Path of a flat table ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a flat Parquet table ``<root>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(root, name))


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Cast to a declared schema: declared columns first, in order, with their types.

    Declared columns missing from ``df`` become typed NULLs. Columns not in the
    schema are carried after the declared ones when ``keep_extra`` is set, so a
    new landing column reaches the next step instead of being dropped.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    if keep_extra:
        declared = {f.name.lower() for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c.lower() not in declared]
    return df.select(*cols)


def new_columns(readings: DataFrame) -> list[str]:
    """Columns of a readings table that are neither declared nor added by the pipeline: those new on landing."""
    known = {f.name.lower() for f in READINGS_SCHEMA.fields} | set(STAMPS)
    return [c for c in readings.columns if c.lower() not in known]


def stage_readings(readings: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Staged landing readings of an inclusive range of arrival days.

    Measures become ``long``, ``skin_temp`` is NULL where a batch lacks it, and
    any further column is carried as is. Nothing is filtered, cleaned or
    deduplicated besides the arrival-day range.
    """
    staged = conform(readings, READINGS_SCHEMA)
    return filter_days(staged, "batch_date", first_day, last_day)


def stage_sessions(sessions: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Staged landing sessions of an inclusive range of arrival days."""
    return filter_days(conform(sessions, SESSIONS_SCHEMA), "batch_date", first_day, last_day)


def filter_days(df: DataFrame, column: str, first_day=None, last_day=None) -> DataFrame:
    """Keep rows whose date column lies in ``[first_day, last_day]``; either bound optional."""
    cond = None
    if first_day is not None:
        cond = as_col(column) >= F.lit(to_day(first_day))
    if last_day is not None:
        upper = as_col(column) <= F.lit(to_day(last_day))
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.where(cond)


def read_landing(spark: SparkSession, root: str, entity: str, first_day=None, last_day=None) -> DataFrame:
    """Read an entity's day folders ``<root>/<entity>/dt=…`` for a range of arrival days.

    The schema is declared, so files with and without optional columns and
    with int32 or int64 measures read alike. The range filter is on the
    partition column, so only the needed folders are listed into the scan.
    """
    schema = SCHEMAS[entity]
    arrival = ARRIVAL_COLUMN[entity]
    file_schema = T.StructType([f for f in schema.fields if f.name != arrival] + [T.StructField("dt", T.DateType())])
    df = spark.read.schema(file_schema).option("basePath", f"{root.rstrip('/')}/{entity}").parquet(
        f"{root.rstrip('/')}/{entity}")
    df = filter_days(df, "dt", first_day, last_day)
    return df.withColumnRenamed("dt", arrival).select(*[f.name for f in schema.fields])


def read_snapshot(spark: SparkSession, root: str, entity: str, day) -> DataFrame:
    """Read one day's snapshot of a dimension (``users`` or ``devices``), even in a backfill."""
    return read_landing(spark, root, entity, day, day)


def write_landing(df: DataFrame, root: str, entity: str) -> None:
    """Write a landing entity as zstd Parquet day folders keyed by its arrival day.

    Only the arrival days present in ``df`` are replaced (dynamic partition
    overwrite), so a rerun of a day replaces that day and leaves the others.
    Rows are split by day and key, so a large day is written by many tasks.
    """
    arrival = ARRIVAL_COLUMN[entity]
    keys = [f.name for f in SCHEMAS[entity].fields[:2]]
    (df.withColumnRenamed(arrival, "dt")
       .repartitionByRange("dt", *keys)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", "zstd")
       .partitionBy("dt")
       .parquet(f"{root.rstrip('/')}/{entity}"))


def latest_snapshot(df: DataFrame, as_of=None, column: str = "snapshot_date") -> DataFrame:
    """Rows of the latest snapshot day on or before ``as_of`` (default: the latest overall).

    The day is found with a one-row aggregate; only that date reaches the driver.
    """
    scoped = df if as_of is None else df.where(F.col(column) <= F.lit(to_day(as_of)))
    day = scoped.agg(F.max(column)).first()[0]
    if day is None:
        return scoped.limit(0)
    return scoped.where(F.col(column) == F.lit(day))
