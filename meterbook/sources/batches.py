"""Warehouse storage layout. Every write creates a new, immutable batch directory.

Table data is stored under ``<layer>/<table>/batch=<timestamp>-<token>/<partition directories>``.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from threading import Lock
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from meterbook import folders
from meterbook.functions.times import utc_now
from meterbook.schemas import Table
from meterbook.session import session_settings

Partition = tuple[str | None, ...]

# Placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Batch ID for files that were already in the table directory before the warehouse first wrote to it.
_ADOPTED_MARKER = "adopted"
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Four years of monthly partitions. Beyond that, a task sorts its remaining rows and may spill.
_MAX_CONCURRENT_WRITERS = 48
# Per session: the number of active writes, and the ExitStack that restores the config afterwards.
_active_writes: dict[object, tuple[int, ExitStack]] = {}
_active_writes_lock = Lock()


class BatchPartition(NamedTuple):
    """One partition of a batch. ``folder`` is its subpath, e.g. ``file_year=2024/file_month=1``."""

    batch: str
    folder: str

    @property
    def partition(self) -> Partition:
        """The partition values parsed from the directory names."""
        values = (
            segment.partition("=")[2] for segment in self.folder.split("/") if segment
        )
        return tuple(
            None if value == NULL_PARTITION else unquote(value) for value in values
        )


class BatchStore:
    """Writes batches under a root directory and garbage-collects the obsolete ones it wrote."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._own: dict[str, set[str]] = {}
        self._retired: dict[str, tuple[str, datetime]] = {}

    def location(self, table: Table, part: BatchPartition | None = None) -> str:
        """Return the directory of a table, or of one of its batch partitions."""
        batch_id, subpath = part or (_ADOPTED_MARKER, "")
        segments = [
            table.layer,
            table.name,
            "" if batch_id == _ADOPTED_MARKER else f"batch={batch_id}",
            subpath,
        ]
        return "/".join([self.root, *filter(None, segments)])

    def write(self, table: Table, df: DataFrame) -> list[BatchPartition]:
        """Write a DataFrame as a new batch and return its non-empty partitions."""
        batch_id = f"{utc_now():{_TIMESTAMP_FORMAT}}-{uuid.uuid4().hex[:8]}"
        batch_dir = self.location(table, BatchPartition(batch_id, ""))
        with _enable_concurrent_writers(df.sparkSession):
            df.write.parquet(batch_dir, partitionBy=list(table.partition_by))
        parts = self._parts_of(table, batch_id)
        if parts:
            self._own[batch_dir] = {self.location(table, part) for part in parts}
        else:
            folders.remove_owned_directory(self.spark, batch_dir)
        return parts

    def adopt(self, table: Table) -> list[BatchPartition]:
        """Return the non-empty partitions written as plain Parquet to the table directory."""

        def has_rows(path: str) -> bool:
            names = [
                name
                for name in folders.list_directory(self.spark, path)
                if "=" not in name
            ]
            reader = self.spark.read.schema("unread int")
            return (
                bool(names)
                and not reader.parquet(*(f"{path}/{n}" for n in names)).isEmpty()
            )

        return [
            p
            for p in self._parts_of(table, _ADOPTED_MARKER)
            if has_rows(self.location(table, p))
        ]

    def begun_before(self, table: Table, cutoff: datetime) -> list[BatchPartition]:
        """List the stored partitions, in use or not, of batches started before ``cutoff``."""
        names = folders.list_directory(self.spark, self.location(table))
        batch_ids = [
            name.removeprefix("batch=") for name in names if name.startswith("batch=")
        ]
        older_ids = [
            batch_id
            for batch_id in batch_ids
            if batch_id < f"{cutoff:{_TIMESTAMP_FORMAT}}"
        ]
        return [
            part for batch_id in older_ids for part in self._parts_of(table, batch_id)
        ]

    def retire(self, table: Table, parts: Iterable[BatchPartition]) -> None:
        """Mark partitions as obsolete as of now, if this instance wrote them."""
        for part in parts:
            batch_dir = self.location(table, BatchPartition(part.batch, ""))
            if self.location(table, part) in self._own.get(batch_dir, ()):
                self._retired[self.location(table, part)] = batch_dir, utc_now()

    def sweep(self, cutoff: datetime, in_use: Iterable[str]) -> None:
        """Delete partitions this instance wrote and retired by ``cutoff``, unless back in use."""
        expired_dirs = [
            path
            for path, (_, retired_at) in self._retired.items()
            if retired_at <= cutoff
        ]
        active_dirs = set(in_use) if expired_dirs else set()
        for partition_dir in expired_dirs:
            batch_dir, _ = self._retired.pop(partition_dir)
            if partition_dir in active_dirs:
                continue
            self._own[batch_dir].remove(partition_dir)
            if self._own[batch_dir]:
                folders.remove_owned_directory(self.spark, partition_dir)
            else:
                del self._own[batch_dir]
                folders.remove_owned_directory(self.spark, batch_dir)

    def _parts_of(self, table: Table, batch_id: str) -> list[BatchPartition]:
        parts = [BatchPartition(batch_id, "")]
        for column in table.partition_by:
            parts = [
                BatchPartition(batch_id, f"{part.folder}/{name}".lstrip("/"))
                for part in parts
                for name in folders.list_directory(
                    self.spark, self.location(table, part)
                )
                if name.startswith(f"{column}=")
            ]
        return parts


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, unless the session already sets its own limit.

    Without them, each task first sorts its rows by partition, buffering them decoded at ten times
    their on-disk size. Spark reads the setting during both planning and execution, so it stays set
    until the last of the session's overlapping writes finishes.
    """
    jvm_session = spark._jsparkSession
    with _active_writes_lock:
        ref_count, exit_stack = _active_writes.get(jvm_session, (0, ExitStack()))
        if spark.conf.get(_MAX_WRITERS_KEY, None) is None:
            exit_stack.enter_context(
                session_settings(
                    spark, {_MAX_WRITERS_KEY: str(_MAX_CONCURRENT_WRITERS)}
                )
            )
        _active_writes[jvm_session] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _active_writes_lock:
            ref_count, exit_stack = _active_writes.pop(jvm_session)
            if ref_count > 1:
                _active_writes[jvm_session] = ref_count - 1, exit_stack
            else:
                exit_stack.close()
