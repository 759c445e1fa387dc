"""Load monthly source files into the raw table."""

import logging
from collections.abc import Callable, Collection, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.numbers import divide_rounded
from meterbook.functions.periods import Month, is_in_months, landed_name
from meterbook.functions.times import utc_now, timestamp_ntz_literal
from meterbook.operators.deliveries import to_raw_rows
from meterbook.schemas import FILE_MONTH_COLUMNS, RAW_TRIPS, Table
from meterbook.session import create_local_df, run_concurrently
from meterbook.sources.dataset import Dataset
from meterbook.sources.monthly_files import (
    SPARK_ERRORS,
    MonthlyFile,
    extract_error_message,
    read_monthly_files,
    union_valid_files,
)
from meterbook.sources.releases import Scope
from meterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_COUNT_COLUMNS = {
    "total_rows": "bigint",
    "rows_deleted": "bigint",
    "rows_loaded": "bigint",
}
LOADS = Table(
    "audit",
    "loads",
    {
        "loaded_at": "timestamp_ntz",
        "file_name": "string",
        **_COUNT_COLUMNS,
        "pct_loaded": "decimal(4,1)",
    },
)

# Checks incoming rows and their months before a load; returns the months to reject, with reasons.
LoadValidator = Callable[[Warehouse, DataFrame, Collection[Month]], dict[Month, str]]


class RowCountError(RuntimeError):
    """The row count read back differs from the count written, so the load was not published."""


def loaded_months(warehouse: Warehouse) -> list[Month]:
    """List the non-empty months of the raw table from partition metadata, without a table scan."""
    non_null_partitions = (
        partition
        for partition in warehouse.partitions(RAW_TRIPS)
        if None not in partition
    )
    return sorted(Month(*map(int, partition)) for partition in non_null_partitions)


def rows_by_month(rows: DataFrame) -> dict[Month, int]:
    """Count rows per file month. Collects only one row per month."""
    counts = rows.groupBy(*FILE_MONTH_COLUMNS).count().collect()
    return {Month(year, month): count for year, month, count in counts}


def replace_months(
    warehouse: Warehouse,
    source_df: DataFrame,
    months: Collection[Month],
    loaded_at: datetime,
) -> None:
    """Overwrite the given months with the source rows and record the row counts.

    The source is read once and counted during the write. The months and their audit rows are
    published atomically, and only if the row counts of the new files match; on a mismatch or any
    other failure, nothing changes. A month with no source rows is truncated. Different months can
    be loaded concurrently; if two loads overlap on a month, the last to finish raises ConflictError.
    """
    if not months:
        return
    spark = warehouse.spark
    month_filter = is_in_months(months)
    observation = Observation()
    count_exprs = (
        F.count_if(is_in_months([month])).alias(str(month)) for month in months
    )
    new_df = to_raw_rows(source_df.filter(month_filter), loaded_at).observe(
        observation, *count_exprs
    )
    label = f"load {', '.join(map(str, months))}"
    with warehouse.release(label, Scope(by_partition=True)) as txn:
        existing_df = txn.read(RAW_TRIPS).filter(month_filter)
        tasks = partial(rows_by_month, existing_df), partial(
            txn.replace, RAW_TRIPS, new_df, months
        )
        deleted_counts, _ = run_concurrently(spark, tasks)
        source_counts = observation.get
        loaded_counts = rows_by_month(txn.read(RAW_TRIPS).filter(month_filter))
        counts = {
            m: (
                source_counts.get(str(m), 0),
                deleted_counts.get(m, 0),
                loaded_counts.get(m, 0),
            )
            for m in months
        }
        for month, (total, deleted, loaded) in counts.items():
            if loaded != total:
                raise RowCountError(
                    f"{month}: {total} rows were written but {loaded} read back"
                )
            log.info("%s: %d rows replace %d", month, loaded, deleted)
        txn.append(LOADS, _build_audit_rows(spark, counts, loaded_at))


def _build_audit_rows(
    spark: SparkSession, counts: dict[Month, tuple], loaded_at: datetime
) -> DataFrame:
    records = [(*month, *month_counts) for month, month_counts in counts.items()]
    per_mille = divide_rounded("rows_loaded * 1000", "total_rows")
    audit_df = create_local_df(
        spark, records, dict.fromkeys(FILE_MONTH_COLUMNS, "int") | _COUNT_COLUMNS
    ).select(
        timestamp_ntz_literal(loaded_at).alias("loaded_at"),
        landed_name().alias("file_name"),
        *_COUNT_COLUMNS,
        (per_mille / 10).cast("decimal(4,1)").alias("pct_loaded"),
    )
    return audit_df.coalesce(1)


def load_files(
    warehouse: Warehouse,
    paths: Iterable[str],
    loaded_at: datetime | None = None,
    validator: LoadValidator | None = None,
) -> list[MonthlyFile]:
    """Overwrite each landed file's month; return the files, with ``error`` set on failed ones.

    All files are loaded in a single write. Corruption that is not visible in a file's footer fails
    that write before anything changes, and the batch is then bisected to isolate the bad files.
    A file has an error only if its month was left unchanged, which includes months rejected by
    the ``validator``.
    """
    files = read_monthly_files(warehouse.spark, paths)
    readable_files = [file for file in files if not file.error]
    errors = _load_file_batch(
        warehouse, readable_files, loaded_at or utc_now(), validator
    )
    return [file._replace(error=errors.get(file.month, file.error)) for file in files]


def _load_file_batch(
    warehouse: Warehouse,
    files: list[MonthlyFile],
    loaded_at: datetime,
    validator: LoadValidator | None,
) -> dict[Month, str]:
    """Load the files, bisecting the batch on failure, and return the errors by month."""
    if not files:
        return {}
    try:
        source_df = union_valid_files(warehouse.spark, files)
        months = [file.month for file in files]
        rejected = validator(warehouse, source_df, months) if validator else {}
        replace_months(
            warehouse, source_df, [m for m in months if m not in rejected], loaded_at
        )
    except (RowCountError, *SPARK_ERRORS) as exc:
        if len(files) == 1:
            log.error(
                "Could not load %s: %s", files[0].path, extract_error_message(exc)
            )
            return {files[0].month: extract_error_message(exc)}
        mid = (len(files) + 1) // 2
        errors = _load_file_batch(warehouse, files[:mid], loaded_at, validator)
        return errors | _load_file_batch(warehouse, files[mid:], loaded_at, validator)
    return rejected


def reload_and_report(warehouse: Warehouse, paths: Iterable[str]) -> DataFrame:
    """Load the files and return each month's outcome with its row counts before and after."""
    before = rows_by_month(warehouse.read(RAW_TRIPS))
    outcomes = {
        f.month: "failed" if f.error else "replaced"
        for f in load_files(warehouse, paths)
    }
    after = rows_by_month(warehouse.read(RAW_TRIPS))
    return create_local_df(
        warehouse.spark,
        [
            (
                *month,
                outcomes.get(month, "untouched"),
                before.get(month, 0),
                after.get(month, 0),
            )
            for month in sorted({*before, *outcomes})
        ],
        dict.fromkeys(FILE_MONTH_COLUMNS, "int")
        | {"outcome": "string", "rows_before": "bigint", "rows_after": "bigint"},
    )


def append_missing_months(
    warehouse: Warehouse, source_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Append the months missing from the raw table and return the appended rows."""
    new_df = to_raw_rows(
        source_df.filter(~is_in_months(loaded_months(warehouse))), loaded_at
    )
    warehouse.append(RAW_TRIPS, new_df)
    return new_df


def warehouse_with_raw(dataset: Dataset) -> Warehouse:
    """Create a temporary warehouse with a copy of the dataset's raw table."""
    warehouse = Warehouse.temporary(dataset.spark)
    warehouse.replace(RAW_TRIPS, dataset.raw())
    return warehouse


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every available file, including empty ones, and return the load's audit rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse_with_raw(dataset)
    months = sorted({*dataset.offered_months, *dataset.months_named_in("file_columns")})
    replace_months(warehouse, dataset.offered(), months, utc_now())
    return warehouse.read(LOADS).drop("loaded_at")


def append_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the available months that are not yet loaded and return row counts per month."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse_with_raw(dataset)
    appended_df = append_missing_months(warehouse, dataset.offered(), utc_now())
    stored_df = warehouse.read(RAW_TRIPS)
    dfs_by_state = {
        "rows_before": dataset.raw(),
        "rows_appended": appended_df,
        "rows_after": stored_df,
    }
    before_df, new_df, after_df = (
        df.select(*FILE_MONTH_COLUMNS, "trip_distance", F.lit(state).alias("state"))
        for state, df in dfs_by_state.items()
    )
    is_missing_distance = F.expr(
        "state = 'rows_after' AND nanvl(trip_distance, NULL) IS NULL"
    )
    return (
        before_df.union(new_df)
        .union(after_df)
        .groupBy(*FILE_MONTH_COLUMNS)
        .agg(
            *(
                F.count_if(F.col("state") == state).alias(state)
                for state in dfs_by_state
            ),
            F.count_if(is_missing_distance).alias("null_distances"),
        )
    )
