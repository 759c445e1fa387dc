"""Compact the small files left by appends into fewer, well-sized files.

A file listing identifies the partitions that need compaction. Their files are concatenated and
split into ranges of equal byte size, which preserves row order and therefore compression. The new
files are validated against the size limits and a checksum of the old rows before being swapped in.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.folders import materialized
from meterbook.functions.numbers import cents, from_cents
from meterbook.operators.checksums import checksum
from meterbook.schemas import FILE_MONTH_COLUMNS, RAW_TRIPS, Table
from meterbook.session import create_local_df
from meterbook.sources.batches import BatchPartition, Partition
from meterbook.sources.releases import Scope
from meterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MIB = 1024**2
# File sizes are only known after writing, so each pass uses the sizes from the previous one.
_MAX_COMPACTION_PASSES = 6

PartsByPartition = Mapping[Partition, Sequence[BatchPartition]]


class Files(NamedTuple):
    """Data file statistics: count, total bytes, and the number of undersized and oversized files."""

    count: int = 0
    size_bytes: int = 0
    too_small: int = 0
    too_large: int = 0

    @classmethod
    def total(cls, stats: Iterable["Files"]) -> "Files":
        """Sum the statistics field by field."""
        return cls(*map(sum, zip(*stats, strict=True)))

    @property
    def is_compact(self) -> bool:
        """Whether all files are within the limits, allowing one small file for the remainder."""
        return self.too_small <= 1 and not self.too_large


@dataclass(frozen=True)
class FileSizes:
    """The minimum and maximum size of a data file, in bytes."""

    least: int = 32 * MIB
    most: int = 256 * MIB

    def __post_init__(self) -> None:
        if not 0 < 4 * self.least <= self.most:
            raise ValueError(
                "the largest size must be at least four times the smallest"
            )

    def files_for(self, size_bytes: int) -> int:
        """Return the target file count for ``size_bytes``, leaving room for sizes to vary."""
        return max(-(-2 * size_bytes // self.most), 1)


class Compacted(NamedTuple):
    """A partition's file statistics before and after compaction, and whether it was rewritten."""

    partition: Partition
    before: Files
    after: Files
    rewritten: bool


class CompactionError(RuntimeError):
    """The partitions in ``failures`` failed and were left unchanged. All others are compact."""

    def __init__(self, failures: dict[Partition, str]) -> None:
        super().__init__(
            "; ".join(
                f"{partition}: {reason}" for partition, reason in failures.items()
            )
        )
        self.failures = failures


def collect_file_stats(
    warehouse: Warehouse,
    table: Table,
    parts: Sequence[BatchPartition],
    limits: FileSizes = FileSizes(),
) -> dict[BatchPartition, Files]:
    """Collect file statistics for each part from a file listing, without opening any file."""
    parts_by_path = {warehouse.location(table, part): part for part in parts}
    if not parts_by_path:
        return {}
    reader = warehouse.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    directory = F.regexp_replace("path", "/[^/]*$", "")
    size = F.col("length")
    too_small = F.count_if(size < limits.least)
    too_large = F.count_if(size > limits.most)
    stats_df = (
        reader.load(list(parts_by_path))
        .groupBy(directory)
        .agg(F.count("*"), F.sum(size), too_small, too_large)
    )
    stats_by_path = {path: Files(*values) for path, *values in stats_df.collect()}
    return {
        part: stats_by_path.get(path, Files()) for path, part in parts_by_path.items()
    }


def compact(
    warehouse: Warehouse, table: Table, limits: FileSizes = FileSizes()
) -> list[Compacted]:
    """Compact each partition to files within the size limits, plus at most one smaller file.

    Row contents do not change. Partitions that are already compact are skipped, as are batches
    whose files are all within the limits. Each partition is replaced atomically, and concurrently
    appended rows are preserved. If a partition fails validation, the others are published and
    CompactionError is raised.
    """
    part_stats = collect_file_stats(warehouse, table, warehouse.parts(table), limits)
    before = _file_stats_by_partition(part_stats)
    old_parts = _group_by_partition(
        part
        for part, stats in part_stats.items()
        if (stats.too_small or stats.too_large)
        and not before[part.partition].is_compact
    )
    if not old_parts:
        return [
            Compacted(partition, stats, stats, False)
            for partition, stats in before.items()
        ]

    new_parts, expected_checksums, failures = _compact_parts(
        warehouse, table, old_parts, part_stats, limits
    )
    actual_checksums = _checksums_by_partition(
        _file_checksums(warehouse, table, new_parts), table
    )
    for partition in old_parts:
        if actual_checksums.get(partition) != expected_checksums.get(partition):
            failures[partition] = "the new files do not hold the same rows"
    verified = old_parts.keys() - failures.keys()
    to_remove, to_add = (
        _flatten_parts({p: parts.get(p, ()) for p in verified})
        for parts in (old_parts, new_parts)
    )
    warehouse.exchange(
        table, to_remove, to_add, f"compact {table}", Scope(same_rows=True)
    )
    log.info(
        "Compacted %d of the %d partitions of %s", len(verified), len(before), table
    )
    if failures:
        raise CompactionError(failures)
    after = _file_stats_by_partition(
        collect_file_stats(warehouse, table, warehouse.parts(table), limits)
    )
    return [
        Compacted(p, stats, after.get(p, Files()), p in verified)
        for p, stats in before.items()
    ]


def compact_raw_months(
    warehouse: Warehouse, limits: FileSizes = FileSizes()
) -> DataFrame:
    """Compact the raw table and return each month's file statistics and post-compaction totals."""
    results = [
        (*map(int, month), before.count, after.count, after.size_bytes)
        for month, before, after, _ in compact(warehouse, RAW_TRIPS, limits)
    ]
    columns = dict.fromkeys(["files_before", "files_after", "size_bytes"], "bigint")
    file_stats = create_local_df(
        warehouse.spark, results, dict.fromkeys(FILE_MONTH_COLUMNS, "int") | columns
    )
    row_stats = (
        warehouse.read(RAW_TRIPS)
        .groupBy(*FILE_MONTH_COLUMNS)
        .agg(
            F.count("*").alias("raw_rows"),
            F.sum(cents("nanvl(total_amount, NULL)")).alias("total_sum"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return file_stats.join(row_stats, list(FILE_MONTH_COLUMNS)).withColumn(
        "total_sum", from_cents("total_sum")
    )


def _compact_parts(
    warehouse: Warehouse,
    table: Table,
    old_parts: PartsByPartition,
    part_stats: dict[BatchPartition, Files],
    limits: FileSizes,
) -> tuple[PartsByPartition, dict[Partition, tuple], dict[Partition, str]]:
    """Rewrite parts until they meet the limits; return new parts, old checksums and failures."""
    new_parts, expected_checksums, pending = {}, None, old_parts
    for _ in range(_MAX_COMPACTION_PASSES):
        partition_stats = _file_stats_by_partition(
            {part: part_stats[part] for part in _flatten_parts(pending)}
        )
        file_counts = {
            partition: limits.files_for(stats.size_bytes)
            for partition, stats in partition_stats.items()
        }
        with materialized(
            warehouse.spark, _file_checksums(warehouse, table, pending)
        ) as files_df:
            if expected_checksums is None:
                expected_checksums = _checksums_by_partition(files_df, table)
            repartitioned = _repartition_by_size(
                warehouse.read_parts(table, _flatten_parts(pending)),
                table,
                files_df,
                file_counts,
            )
            written_parts = warehouse.write(table, repartitioned, as_dealt=True)
        new_parts |= _group_by_partition(written_parts)
        part_stats = collect_file_stats(warehouse, table, written_parts, limits)
        pending = {
            p: new_parts[p]
            for p, stats in _file_stats_by_partition(part_stats).items()
            if not stats.is_compact
        }
        if not pending:
            break
    return (
        new_parts,
        expected_checksums,
        dict.fromkeys(pending, "its rows do not fit files of the allowed sizes"),
    )


def _file_checksums(
    warehouse: Warehouse, table: Table, parts: PartsByPartition
) -> DataFrame:
    """Return the partition, size and checksum of each non-empty file."""
    df = warehouse.read_parts(table, _flatten_parts(parts))
    checksum_aggs = (
        agg.alias(name) for name, agg in checksum(list(table.columns)).items()
    )
    by_file = df.groupBy(
        *table.partition_by, "_metadata.file_path", "_metadata.file_size"
    )
    return (
        by_file.agg(*checksum_aggs)
        .withColumn("partition", _partition_key(table))
        .drop(*table.partition_by)
    )


def _checksums_by_partition(
    files_df: DataFrame, table: Table
) -> dict[Partition, tuple]:
    checksums = files_df.groupBy("partition").sum(*checksum(list(table.columns)))
    return {
        tuple(partition): tuple(values) for partition, *values in checksums.collect()
    }


def _repartition_by_size(
    df: DataFrame,
    table: Table,
    files_df: DataFrame,
    file_counts: Mapping[Partition, int],
) -> DataFrame:
    """Split each partition into ``file_counts`` ranges of equal byte size, one per task.

    A row's position is derived from its file and row index, so the assignment is deterministic
    across task retries and duplicate rows do not cause skew.
    """
    task_offsets = list(accumulate(file_counts.values(), initial=0))
    task_plan = create_local_df(
        df.sparkSession,
        [
            (list(p), offset, n)
            for (p, n), offset in zip(
                file_counts.items(), task_offsets[:-1], strict=True
            )
        ],
        {"partition": "array<string>", "first_task": "int", "tasks": "int"},
    )
    # These windows only process one row per file.
    partition_window = Window.partitionBy("partition")
    total_bytes = F.sum("file_size").over(partition_window)
    size_fraction = F.col("file_size") / total_bytes
    end_fraction = (
        F.sum("file_size").over(partition_window.orderBy("file_path")) / total_bytes
    )
    file_ranges = files_df.join(task_plan, "partition").select(
        F.col("file_path").alias("_path"),
        F.struct(
            "first_task",
            "tasks",
            (end_fraction - size_fraction).alias("start"),
            (size_fraction / F.col("row_count")).alias("per_row"),
        ).alias("_file"),
    )
    with_task_id = (
        df.selectExpr(
            "*", "_metadata.file_path AS _path", "_metadata.row_index AS _row"
        )
        .join(file_ranges, "_path")
        .withColumn("_place", F.expr("_file.start + (_row + 0.5D) * _file.per_row"))
        .selectExpr(
            *table.columns,
            "_place",
            "_file.first_task + least(int(_place * _file.tasks), _file.tasks - 1) AS _task",
        )
    )
    repartitioned = with_task_id.repartitionById(task_offsets[-1], "_task")
    return repartitioned.sortWithinPartitions(*table.partition_by, "_place").select(
        *table.columns
    )


def _partition_key(table: Table) -> Column:
    return F.array(*(F.col(c).cast("string") for c in table.partition_by)).cast(
        "array<string>"
    )


def _group_by_partition(
    parts: Iterable[BatchPartition],
) -> dict[Partition, list[BatchPartition]]:
    groups = defaultdict(list)
    for part in parts:
        groups[part.partition].append(part)
    return dict(groups)


def _flatten_parts(parts: PartsByPartition) -> list[BatchPartition]:
    return list(chain.from_iterable(parts.values()))


def _file_stats_by_partition(
    part_stats: Mapping[BatchPartition, Files],
) -> dict[Partition, Files]:
    return {
        p: Files.total(map(part_stats.get, parts))
        for p, parts in _group_by_partition(part_stats).items()
    }
