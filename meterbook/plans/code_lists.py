"""Load and store the lookup tables in the warehouse's default layer."""

import logging
import re
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.folders import materialize
from meterbook.operators.enrichment import Lookups, one_row_per_code
from meterbook.schemas import LOOKUP_TABLES, Table
from meterbook.session import run_concurrently
from meterbook.sources.lookups import parse_headers, parse_lines, read_lines
from meterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BAD_LINES = Table(
    "audit",
    "bad_lines",
    {"file_name": "string", "line_no": "int", "line_text": "string"},
)


class LoadedLists(NamedTuple):
    """The stored lookup entries (lookup, code, label) and the CSV lines that failed to parse."""

    entries: DataFrame
    bad_lines: DataFrame


def store_lookups(warehouse: Warehouse, lookups: Lookups) -> None:
    """Atomically overwrite all three lookup tables."""
    pairs = zip(LOOKUP_TABLES, lookups, strict=True)
    with warehouse.release("store code lists") as draft:
        run_concurrently(
            warehouse.spark, [partial(draft.replace, *pair) for pair in pairs]
        )


def stored_lookups(warehouse: Warehouse) -> Lookups:
    """Read the lookup tables with canonical column names, deduplicated by code for safe joins."""
    lookup_dfs = (warehouse.read(table).toDF(*table.columns) for table in LOOKUP_TABLES)
    return Lookups(*map(one_row_per_code, lookup_dfs))


def load_csv_lists(warehouse: Warehouse, folder: str) -> LoadedLists:
    """Overwrite each lookup table that has a ``<table>.csv`` in the folder with its valid rows.

    Column names come from the header, and blank lines are skipped. Lines that do not parse as a
    code and a label are written to ``audit.bad_lines``, replacing those from the previous load.
    """
    lines = materialize(read_lines(warehouse.spark, folder))
    headers = parse_headers(lines)
    parsed_df = parse_lines(lines)
    valid_df = parsed_df.filter("code IS NOT NULL")

    def load_table(table: Table) -> DataFrame:
        file_name = f"{table.name}.csv"
        if file_name in headers:
            lookup_df = valid_df.filter(F.col("file_name") == file_name).select(
                "code", "label"
            )
            draft.replace(table, lookup_df.toDF(*table.columns))
            draft.rename_columns(table, _parse_header(table, headers[file_name]))
        return (
            draft.read(table)
            .select(F.lit(table.name), "*")
            .toDF("lookup", "code", "label")
        )

    with warehouse.release("load code lists") as draft:
        lookup_dfs = run_concurrently(
            warehouse.spark, [partial(load_table, table) for table in LOOKUP_TABLES]
        )
        malformed_df = parsed_df.filter(
            "code IS NULL AND trim(line_text) <> ''"
        ).select(*lines.columns)
        draft.replace(BAD_LINES, malformed_df)
    malformed_df = warehouse.read(BAD_LINES)
    if count := malformed_df.count():
        log.warning(
            "%d lines are not a code and a label; see %s",
            count,
            warehouse.name(BAD_LINES),
        )
    return LoadedLists(reduce(DataFrame.union, lookup_dfs), malformed_df)


def _parse_header(table: Table, header: tuple[str | None, str | None]) -> list[str]:
    names = [(name or "").strip().lower() for name in header]
    if len(set(names)) < 2 or not all(
        re.fullmatch(r"[a-z_][a-z0-9_]*", name) for name in names
    ):
        log.warning(
            "%s.csv has no usable header; keeping the usual column names", table.name
        )
        return list(table.columns)
    return names
