"""Detect which monthly partitions of the trip tables and marts have changed since the last sync.

A fingerprint stores the batch IDs and row checksum of one month of one table. If the batch IDs
match, the month is known to be unchanged without reading any files. If they differ, the checksum
distinguishes changed data from the same rows rewritten to new files, such as after compaction.

Fingerprints are stored in a regular table, with at most five rows per month. They are published
and rolled back together with the tables they describe.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.periods import Month
from meterbook.operators.checksums import checksum
from meterbook.plans.quality import standard_checks
from meterbook.schemas import (
    DAILY_METRICS,
    QUARANTINED_TRIPS,
    MONTHLY_METRICS,
    RAW_TRIPS,
    STAGED_TRIPS,
    Table,
)
from meterbook.session import create_local_df, run_concurrently
from meterbook.sources.batches import BatchPartition
from meterbook.sources.monthly_files import SPARK_ERRORS, extract_error_message
from meterbook.sources.warehouse import Warehouse

FINGERPRINTED_TABLES = (
    RAW_TRIPS,
    STAGED_TRIPS,
    QUARANTINED_TRIPS,
    DAILY_METRICS,
    MONTHLY_METRICS,
)

_KEY_COLUMNS = {"table_name": "string", "year_month": "string"}
FINGERPRINTS = Table(
    "staging",
    "month_seals",
    _KEY_COLUMNS
    | {
        "batches": "array<string>",
        "checksum": "array<bigint>",
        "faulty_trips": "bigint",
    },
)


class Fingerprint(NamedTuple):
    """The state of one month of a table. ``faulty_trips`` counts staged rows failing a standard check."""

    batches: list[str]
    checksum: list[int]
    faulty_trips: int


Fingerprints = dict[tuple[str, Month], Fingerprint]


def read_fingerprints(warehouse: Warehouse) -> Fingerprints:
    """Return the stored fingerprints, keyed by table name and month."""
    rows = warehouse.read(FINGERPRINTS).collect()
    return {
        (name, Month.of_text(month)): Fingerprint(*fields)
        for name, month, *fields in rows
    }


def write_fingerprints(warehouse: Warehouse, fingerprints: Fingerprints) -> None:
    """Overwrite the stored fingerprints."""
    rows = [
        (name, str(month), *fingerprint)
        for (name, month), fingerprint in sorted(fingerprints.items())
    ]
    warehouse.replace(
        FINGERPRINTS,
        create_local_df(warehouse.spark, rows, FINGERPRINTS.columns).coalesce(1),
    )


def current_fingerprints(warehouse: Warehouse, previous: Fingerprints) -> Fingerprints:
    """Return a fingerprint for each non-empty month, scanning only those whose batches changed."""
    fingerprints, scans = {}, []
    for table in FINGERPRINTED_TABLES:
        unchanged, changed = _split_months_by_change(warehouse, table, previous)
        fingerprints |= {
            (str(table), month): previous[str(table), month] for month in unchanged
        }
        if changed:
            scans.append(partial(_compute_fingerprints, warehouse, table, changed))
    for computed in run_concurrently(warehouse.spark, scans):
        fingerprints |= computed
    return fingerprints


def changed_months(before: Fingerprints, after: Fingerprints) -> set[Month]:
    """Return the months in which any table had rows inserted, deleted or updated."""
    old, new = (
        {(key, *fp.checksum) for key, fp in snapshot.items()}
        for snapshot in (before, after)
    )
    return {month for (_, month), *_ in old ^ new}


def find_corrupted_months(warehouse: Warehouse) -> DataFrame:
    """Scan all fingerprinted batches still in use and return the months that fail verification.

    Returns table_name, year_month and a ``finding`` wherever a file was removed, added, modified or
    made unreadable outside the warehouse API. Months rewritten since they were fingerprinted are
    skipped. Each month runs as a separate job, so one corrupt file cannot mask other findings.
    """
    fingerprints, tasks = read_fingerprints(warehouse), []

    def verify_month(
        table: Table, month: Month, parts: Sequence[BatchPartition]
    ) -> tuple[str, str, str | None]:
        key = str(table), month
        try:
            is_intact = (
                _compute_fingerprints(warehouse, table, {month: parts}).get(key)
                == fingerprints[key]
            )
            finding = None if is_intact else "the rows are not those that were sealed"
        except SPARK_ERRORS as error:
            finding = f"unreadable: {extract_error_message(error)}"
        return str(table), str(month), finding

    for table in FINGERPRINTED_TABLES:
        # Refresh Spark's cached file listing, which could hide added or removed files.
        warehouse.spark.catalog.refreshTable(warehouse.create(table))
        unchanged, _ = _split_months_by_change(warehouse, table, fingerprints)
        tasks += [partial(verify_month, table, *entry) for entry in unchanged.items()]
    findings = [row for row in run_concurrently(warehouse.spark, tasks) if row[-1]]
    return create_local_df(
        warehouse.spark, findings, _KEY_COLUMNS | {"finding": "string"}
    )


def _partition_to_month(partition: Sequence) -> Month:
    """Parse partition values: (year, month) for trip tables, or YYYY-MM for marts."""
    return Month.of_text("-".join(map(str, partition)))


def _batches(parts: Sequence[BatchPartition]) -> list[str]:
    return sorted(part.batch for part in parts)


def _split_months_by_change(
    warehouse: Warehouse, table: Table, fingerprints: Fingerprints
) -> tuple[dict[Month, list[BatchPartition]], dict[Month, list[BatchPartition]]]:
    """Group batch partitions by month and split them into (unchanged, changed) by batch IDs."""
    parts_by_month = defaultdict(list)
    unchanged = {}
    changed = {}
    for part in warehouse.parts(table):
        if None not in part.partition:
            parts_by_month[_partition_to_month(part.partition)].append(part)
    for month, parts in parts_by_month.items():
        fingerprint = fingerprints.get((str(table), month))
        (
            unchanged
            if fingerprint and fingerprint.batches == _batches(parts)
            else changed
        )[month] = parts
    return unchanged, changed


def _compute_fingerprints(
    warehouse: Warehouse, table: Table, months: Mapping[Month, Sequence[BatchPartition]]
) -> Fingerprints:
    """Fingerprint the given months in a single scan. Each task shuffles one row per month."""
    checks = standard_checks()["staged"] if table == STAGED_TRIPS else []
    has_violation = F.lit(True).isin(*(check.violation for check in checks))
    df = warehouse.read_parts(table, chain.from_iterable(months.values()))
    stats = df.groupBy(*table.partition_by).agg(
        F.array(*checksum(list(table.columns)).values()), F.count_if(has_violation)
    )
    rows = (
        (_partition_to_month(partition), digest, violations)
        for *partition, digest, violations in stats.collect()
    )
    return {
        (str(table), month): Fingerprint(_batches(months[month]), *fields)
        for month, *fields in rows
    }
