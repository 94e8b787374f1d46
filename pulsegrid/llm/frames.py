"""Shared steps of the operators: staged tables, size-checked broadcasts and row removal by id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsegrid.session import scratch_path

#: Rows of one or two numbers that may be sent to every executor: about 100 MB as a hash table.
BROADCAST_ROWS = 2_000_000
#: Text that a Python function gets at once. Its word arrays take about ten times as much.
PIECE_BYTES = 8 << 20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the cluster's shared checkpoint folder and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count proves that it has at most ``rows`` rows, else as it is.

    Give it staged tables, so that the count doesn't repeat the work behind them.
    """
    return F.broadcast(df) if df.count() <= rows else df


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``ids``; columns and their order stay. Null ids stay."""
    return docs.join(broadcast_if_small(ids.select(id_col).distinct()), id_col, "left_anti").select(*docs.columns)


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits of a text, in order; null gives an empty array."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body's own lambdas use it."""
    return F.transform(F.array(value), body)[0]


def map_texts(docs: DataFrame, text_col: str, schema: str, start) -> DataFrame:
    """``map_arrays`` for functions that take the values as a list."""
    def work_on_lists():
        work = start()
        return lambda values: work(values.to_pylist())
    return map_arrays(docs, text_col, schema, work_on_lists)


def map_arrays(docs: DataFrame, col: str, schema: str, start, most_bytes: int = PIECE_BYTES) -> DataFrame:
    """Run a Python function over the column ``col`` and put its results beside the other columns of ``docs``.

    ``start()`` is called once per task and returns a function from an Arrow array to a list of columns, one for each
    field of the DDL ``schema``, each with one entry per value. It gets at most ``most_bytes`` at once, or a single
    value. A result takes the place of a column of the same name.
    """
    fields = StructType.fromDDL(schema)
    kept = [c for c in docs.columns if c != col and c not in fields.names]
    out = StructType([docs.schema[c] for c in kept] + fields.fields)

    def run(batches):
        work, types = start(), to_arrow_schema(fields)
        for whole in batches:
            for batch in _pieces(whole, col, most_bytes):
                made = [v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(work(batch.column(col)), types)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], names=[*kept, *types.names])

    return docs.select(*kept, col).mapInArrow(run, out)


def _pieces(batch: pa.RecordBatch, col: str, most_bytes: int):
    """``batch`` in slices whose values of ``col`` take up to ``most_bytes``, or one row."""
    values = batch.column(col)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 8)
    else:
        sizes = pc.binary_length(values)
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(values):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(at, end - at)
        at = end


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in order, parted by ASCII white space, and the number of words of each; null has none."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    before = np.concatenate(([0], np.cumsum(filled)))
    return words.filter(pa.array(filled)), np.diff(before[split.offsets.to_numpy() - split.offsets[0].as_py()])
