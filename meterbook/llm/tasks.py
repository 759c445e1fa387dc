"""Helpers for running NumPy code inside Spark tasks on size-bounded slices of rows."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterbook.folders import materialize, materialized, scratch_folder, write_bytes
from meterbook.session import session_settings

Batches = Iterator[pa.RecordBatch]

# Keeps working arrays roughly within the CPU cache. Texts are never split, so a longer text
# produces an oversized slice.
SLICE_BYTES = 2 * 1024**2
# About the square root of a million input tasks, so both top-k stages read a similar row count.
_TOP_K_BUCKETS = 1024

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    package_root = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_root.rglob("*.py"):
            archive.write(source, source.relative_to(package_root.parent))
    zip_path = f"{scratch_folder(spark, 'library')}/meterbook-{uuid.uuid4().hex}.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column name to values."""
    _ship_library(df.sparkSession)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema)
        # Python workers are reused across tasks and would otherwise retain their peak Arrow memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def add_text_columns(
    df: DataFrame, text_col: Column, func: Callable[[pa.Array], dict], schema: pa.Schema
) -> DataFrame:
    """Add the columns ``func`` computes from each text, replacing any with the same names."""

    def apply_to_slices(batch: pa.Array) -> Iterator[dict]:
        return (
            func(batch[start:end]) for start, end in _slice_bounds(batch, SLICE_BYTES)
        )

    return add_batch_columns(df, text_col, apply_to_slices, schema)


def add_batch_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Like ``add_text_columns``, but ``func`` takes a whole batch and yields columns in chunks."""
    _ship_library(df.sparkSession)

    @F.arrow_udf(from_arrow_schema(schema))
    def compute_columns(batch: pa.Array) -> pa.Array:
        chunks = func(batch)
        structs = [
            pa.RecordBatch.from_pydict(chunk, schema).to_struct_array()
            for chunk in chunks
        ]
        return pa.concat_arrays(structs or [pa.array([], pa.struct(schema))])

    return df.drop(*schema.names).select(
        "*", F.inline(F.array(compute_columns(input_col)))
    )


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges, each weighing at most ``limit`` plus one item."""
    split_points = np.flatnonzero(np.diff((np.cumsum(weights) - weights) // limit)) + 1
    return pairwise([0, *split_points.tolist(), len(weights)] if len(weights) else [])


def _slice_bounds(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    return split_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def slice_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices holding about ``limit`` bytes of ``column`` each."""
    for batch in batches:
        for start, end in _slice_bounds(batch[column], limit):
            yield batch[start:end]


def batch_by_weight[T](
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total weight reaches ``limit``."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_fn(item)
        if total_weight >= limit:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def iter_records(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict, converting from Arrow in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch[start : start + 64].to_pylist()


def rows_to_columns(rows: list[tuple], schema: pa.Schema) -> dict:
    """Transpose row tuples into a dict of column name to values."""
    return {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which actions delete their shuffle files and use small Arrow batches.

    Also forces skew join optimization, even when it introduces an extra shuffle.
    """
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    }
    return session_settings(spark, settings)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage and clean up its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``store`` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def store_temp(df: DataFrame) -> DataFrame:
            with shuffle_cleanup(spark):
                return stack.enter_context(materialized(spark, df))

        yield store_temp


def task_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return enough shards for at most ``shard_bytes`` of text each, and at least one per task."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(total_bytes // shard_bytes + 1, task_count(docs.sparkSession))


def repartition_and_sort(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions and sort within each.

    The explicit count stops AQE from coalescing by byte size, which is a poor proxy for the work.
    """
    return df.repartition(task_count(df.sparkSession), *keys).sortWithinPartitions(
        *keys
    )


def repartition_by_shard(
    df: DataFrame, num_shards: int, column: str = "shard"
) -> DataFrame:
    """Give each shard ID its own partition. Hash partitioning would collide and leave some empty."""
    return df.repartitionById(num_shards, column).sortWithinPartitions(column)


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by an integer key so that a later join on that key can be skew-optimized.

    Spark splits a skewed partition only if both join sides come directly from a shuffle. Returning
    the key as an aggregate of itself hides the existing partitioning from the optimizer.
    """
    group_col = unused_column_name(df, "group")
    grouped = df.groupBy(F.col(key).alias(group_col))
    return grouped.agg(F.min(key).alias(key), *aggregates).drop(group_col)


def top_k_per_key(df: DataFrame, key: str, order_by: str, k: int) -> DataFrame:
    """Return the first ``k`` rows for each ``key``, sorted by ``order_by``.

    Each input task emits its local top k. These are reduced per bucket and then per key, so the
    input to the final stage is bounded regardless of the number of tasks.
    """
    bucket_col = unused_column_name(df, "heat")
    rank_col = unused_column_name(df, "place")
    df = df.withColumn(bucket_col, F.spark_partition_id() % _TOP_K_BUCKETS)
    for window in (Window.partitionBy(key, bucket_col), Window.partitionBy(key)):
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(window.orderBy(order_by))
        )
        df = ranked_df.where(F.col(rank_col) <= k).drop(rank_col)
    return df.drop(bucket_col)


def row_key() -> Column:
    """Return a 128-bit hash that identifies a document by its ``doc_id`` and ``text``."""
    hash_input = F.expr("concat_ws(':', ifnull(string(doc_id), ''), text)")
    return F.unhex(F.md5(hash_input))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    while name in {column.lower() for column in df.columns}:
        name += "_"
    return name
