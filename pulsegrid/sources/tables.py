"""Day-partitioned Parquet tables and their write patterns.

Silver, gold and cold tables are folders of zstd Parquet partitioned by a day
column. Plain Parquet has no row-level writes, so:

* an **upsert** rewrites only the day partitions it touches: the days of the
  new rows plus the days of the stored rows they replace. The new content of
  those days is staged under the checkpoint directory first (the job reads
  the very partitions it rewrites) and then swapped in with a dynamic
  partition overwrite;
* a **day replacement** overwrites exactly one partition, also with zero rows;
* a **purge** replaces whole day partitions with empty ones.

Only Spark's writers touch files; nothing here deletes paths by hand. One
writer per table is assumed, as for the daily job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pulsegrid.session import scratch_path


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet table folder, or ``None`` when it does not exist yet or holds no file. Other errors are raised."""
    try:
        reader = spark.read.option("mergeSchema", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Truncate and load: the table becomes exactly ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def replace_tables(tables: dict[str, tuple[DataFrame, str | None]]) -> None:
    """Truncate and load several independent tables side by side, given as ``path: (rows, partition column)``."""
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda item: replace_table(item[1][0], item[0], item[1][1]), tables.items()))


def write_clustered(df: DataFrame, path: str, day_col: str, cluster_by: list[str]) -> None:
    """Write day partitions with rows sorted by the cluster keys inside each day.

    Range-partitioning on ``(day, keys)`` gives each task a contiguous slice of
    one day, so files hold narrow min/max ranges of the keys and Parquet
    statistics skip row groups on a key filter. Only the days present in
    ``df`` are replaced.
    """
    replace_days(df.repartitionByRange(day_col, *cluster_by).sortWithinPartitions(day_col, *cluster_by), path, day_col)


def replace_days(df: DataFrame, path: str, day_col: str) -> None:
    """Replace the day partitions present in ``df`` by its rows, as they lie."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path)


def overwrite_partition(spark: SparkSession, df: DataFrame, path: str, day_col: str, day,
                        cluster_by: list[str] | None = None) -> None:
    """Replace one day partition with ``df`` (rows of that day), even when ``df`` is empty."""
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    body = df.drop(day_col)
    if cluster_by:
        body = body.sortWithinPartitions(*cluster_by)
    (body.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path.rstrip('/')}/{day_col}={day.isoformat()}"))


def purge_days(spark: SparkSession, path: str, day_col: str, days, schema) -> None:
    """Empty whole day partitions (the table keeps an empty folder for each), several at a time."""
    # A range without rows needs no Python worker, unlike a DataFrame made from an empty list.
    empty = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda day: overwrite_partition(spark, empty, path, day_col, day), days))


def remove_rows(spark: SparkSession, path: str, day_col: str, mark: Callable[[DataFrame], DataFrame]) -> list:
    """Delete rows from a day-partitioned table; only days that hold such rows are rewritten, and returned.

    ``mark`` adds the boolean column ``_doomed`` to the table. Days that lose all rows are left empty. The other rows
    of a day keep the order in which they lie, so they aren't shuffled.
    """
    table = read_or_none(spark, path)
    if table is None:
        return []
    marked = mark(table)
    touched = [r[0] for r in marked.where("_doomed").select(day_col).distinct().collect()]
    if not touched:
        return []
    kept = staged(marked.where(F.col(day_col).isin(touched) & ~F.col("_doomed")).select(*table.columns), "kept-rows")
    filled = {r[0] for r in kept.select(day_col).distinct().collect()}
    if filled:
        replace_days(kept, path, day_col)
    purge_days(spark, path, day_col, [d for d in touched if d not in filled], table.drop(day_col).schema)
    return touched


def merge_upsert(spark: SparkSession, path: str, source: DataFrame, keys: list[str], day_col: str,
                 scope_first=None, cluster_by: list[str] | None = None) -> list:
    """Upsert ``source`` into a day-partitioned table by ``keys``; never deletes.

    Stored rows with ``day_col >= scope_first`` (the window start) can match;
    matched rows are replaced, other source rows are inserted. A day whose last
    row moves to another day is left empty. Returns the rewritten days. The
    rewrite is staged under the checkpoint directory and then swapped in, so a failure before the swap leaves the table unchanged
    and a rerun with the same source produces the same table.
    """
    target = read_or_none(spark, path)
    if target is None:
        write_clustered(source, path, day_col, cluster_by or keys)
        return [r[0] for r in source.select(day_col).distinct().collect()]
    in_scope = target if scope_first is None else target.where(F.col(day_col) >= F.lit(scope_first))
    source_keys = source.select(*keys).distinct()
    matched_days = in_scope.join(source_keys, keys, "left_semi").select(day_col)
    touched = [r[0] for r in source.select(day_col).union(matched_days).distinct().collect()]
    if not touched:
        return []
    kept = (target.where(F.col(day_col).isin(touched))
            .join(source_keys.withColumn("_match", F.lit(True)), keys, "left")
            .where(F.col("_match").isNull() | (F.col(day_col) < F.lit(scope_first) if scope_first else F.lit(False)))
            .drop("_match"))
    merged = kept.unionByName(source, allowMissingColumns=True)
    merged = staged(merged, "upsert")
    write_clustered(merged, path, day_col, cluster_by or keys)
    filled = {r[0] for r in merged.select(day_col).distinct().collect()}
    purge_days(spark, path, day_col, [d for d in touched if d not in filled], target.drop(day_col).schema)
    return touched


def scan_days(table: DataFrame, first, last, columns: list[str] | None = None, day_col: str = "event_date") -> DataFrame:
    """Read a mandatory inclusive day range of a day-partitioned table and the wanted columns that exist.

    The bounds filter the partition column, so only those day folders are
    scanned; wanted columns missing from the table (an older schema) are
    skipped instead of failing.
    """
    if first is None or last is None:
        raise ValueError("scan_days needs both day bounds")
    first = first if isinstance(first, dt.date) else dt.date.fromisoformat(str(first))
    last = last if isinstance(last, dt.date) else dt.date.fromisoformat(str(last))
    scoped = table.where(F.col(day_col).between(F.lit(first), F.lit(last)))
    if columns is None:
        return scoped
    return scoped.select(*[c for c in columns if c in table.columns])
