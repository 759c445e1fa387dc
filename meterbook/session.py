"""SparkSession builder and session utilities."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterbook.schemas import Columns, ddl

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    # Iterative and streaming jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Each limit corresponds to roughly 500,000 to 800,000 trips, or about 200 MB of task memory.
_ROWS_PER_TASK = 500_000
_SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024**2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 1024**2,
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("meterbook").config(map=_DEFAULT_CONF)
    if master:
        builder = builder.master(master)
    return builder.config(map=conf or {}).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_task_size(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes and scale shuffle partitions to aggregate ``row_count`` rows.

    In a high-cardinality aggregation, each task keeps nearly all of its input in memory. Parquet
    row groups are never split, and session settings that already give smaller tasks are preserved.
    """
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    conf = {
        key: min(to_bytes(spark.conf.get(key)), cap)
        for key, cap in _SMALL_TASK_CONF.items()
    }
    shuffle_key = "spark.sql.shuffle.partitions"
    conf[shuffle_key] = max(
        int(spark.conf.get(shuffle_key)), -(-row_count // _ROWS_PER_TASK)
    )
    return session_settings(spark, {key: str(value) for key, value in conf.items()})


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with size statistics known to Spark."""
    schema = StructType.fromDDL(ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all and raise the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
