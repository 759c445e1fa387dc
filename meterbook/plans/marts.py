"""Build and incrementally update the daily and monthly marts."""

from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import materialize, materialized
from meterbook.functions.periods import (
    Month,
    is_on_or_after_month,
    is_in_months,
    format_year_month,
)
from meterbook.functions.times import pickup_date, utc_now
from meterbook.operators.deliveries import to_raw_rows, with_months_replaced
from meterbook.operators.enrichment import label
from meterbook.operators.joins import null_safe_join
from meterbook.operators.measures import (
    daily_mart,
    monthly_mart,
    revenue_by,
    total_revenue,
    vendor_day_totals,
)
from meterbook.operators.staging import valid_trips
from meterbook.schemas import DAILY_METRICS, MONTHLY_METRICS, VENDORS, Table
from meterbook.session import run_concurrently
from meterbook.sources.dataset import Dataset
from meterbook.sources.lookups import build_latest_lookups
from meterbook.sources.warehouse import Warehouse


class Mart(NamedTuple):
    """A mart's table, period column, and function to build it from vendor-day totals and vendors."""

    table: Table
    period: str
    rows: Callable[[DataFrame, DataFrame], DataFrame]


DAILY_MART = Mart(DAILY_METRICS, "pickup_date", daily_mart)
MONTHLY_MART = Mart(MONTHLY_METRICS, "year_month", monthly_mart)
MARTS = (DAILY_MART, MONTHLY_MART)

ZONE_DAYS = Table(
    "marts",
    "zone_days",
    {
        "pickup_location_id": "bigint",
        "pickup_date": "date",
        "total_trips": "bigint",
        "total_revenue": "decimal(20,2)",
        "row_origin": "string",
        "year_month": "string",
    },
    partition_by=("year_month",),
    key=("pickup_location_id", "pickup_date"),
)


def rebuild_marts(
    warehouse: Warehouse,
    trips: DataFrame,
    vendors: DataFrame,
    marts: Sequence[Mart] = MARTS,
    months: Collection[Month] | None = None,
) -> None:
    """Recompute the marts in full or for the given months, deleting keys that no longer exist."""
    partitions = None
    if months is not None:
        trips, partitions = trips.filter(is_in_months(months)), [
            (str(month),) for month in months
        ]

    def write_mart(mart: Mart, totals: DataFrame) -> None:
        txn.replace(mart.table, mart.rows(totals, vendors), partitions)

    with warehouse.release("rebuild marts") as txn:
        _write_marts_from_shared_totals(warehouse.spark, trips, marts, write_mart)


def update_marts(
    warehouse: Warehouse,
    trips: DataFrame,
    vendors: DataFrame,
    marts: Sequence[Mart] = MARTS,
) -> None:
    """Recompute each mart from its watermark (latest stored period) onward and upsert the result.

    A missing or empty mart is built in full. Older periods are not recomputed even if they were
    reloaded, and keys with no remaining trips are not deleted; ``rebuild_marts`` handles both cases.
    """
    latest_periods = run_concurrently(
        warehouse.spark, [partial(latest_period, warehouse, m) for m in marts]
    )
    watermarks = {
        mart.period: watermark
        for mart, watermark in zip(marts, latest_periods, strict=True)
    }
    if all(latest_periods):
        # A valid trip is always in the file for its pickup month, so older files can be pruned.
        trips = trips.filter(
            is_on_or_after_month(min(map(Month.of_text, latest_periods)))
        )

    def write_mart(mart: Mart, totals: DataFrame) -> None:
        if watermark := watermarks[mart.period]:
            recent_totals = totals.filter(F.col(mart.period) >= watermark)
            txn.upsert(mart.table, mart.rows(recent_totals, vendors))
        else:
            txn.replace(mart.table, mart.rows(totals, vendors))

    with warehouse.release("update marts") as txn:
        _write_marts_from_shared_totals(warehouse.spark, trips, marts, write_mart)


def latest_period(warehouse: Warehouse, mart: Mart) -> str | None:
    """Return the mart's latest day or month across all vendors, or None if it is empty.

    The month comes from the partition list, and only that partition is read to find the day.
    """
    latest_partition = max(warehouse.partitions(mart.table), default=None)
    if latest_partition is None or mart.table.partition_by == (mart.period,):
        return latest_partition and latest_partition[0]
    df = warehouse.read_partitions(mart.table, [latest_partition])
    return (
        df.orderBy(F.desc(mart.period))
        .select(F.col(mart.period).cast("string"))
        .first()[0]
    )


def _write_marts_from_shared_totals(
    spark: SparkSession,
    trips: DataFrame,
    marts: Sequence[Mart],
    write_mart: Callable[[Mart, DataFrame], None],
) -> None:
    totals = vendor_day_totals(trips)
    with (
        materialized(spark, totals) if len(marts) > 1 else nullcontext(totals)
    ) as shared_totals:
        run_concurrently(
            spark, [partial(write_mart, mart, shared_totals) for mart in marts]
        )


def relabel(warehouse: Warehouse, mart: Mart, vendors: DataFrame) -> DataFrame:
    """Replace the vendor lookup and update a mart's vendor names, leaving its measures unchanged.

    Returns the key and ``old_name`` of the renamed rows. Only months with such rows are rewritten.
    """
    with warehouse.release("relabel vendors") as txn:
        txn.replace(VENDORS, vendors)
        return apply_names(txn, mart, txn.read(VENDORS))


def apply_names(warehouse: Warehouse, mart: Mart, vendors: DataFrame) -> DataFrame:
    """Update a mart's vendor names like ``relabel``, using an already stored vendor lookup."""
    existing = warehouse.read(mart.table).withColumnRenamed("vendor_name", "old_name")
    renamed = materialize(
        label(existing, vendors).filter("NOT vendor_name <=> old_name")
    )
    warehouse.upsert_stored(mart.table, renamed.drop("old_name"))
    return renamed.select(*mart.table.key, "old_name")


def zone_days(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by pickup zone and day."""
    return revenue_by(trips, "pickup_location_id", pickup_date()).select(
        *ZONE_DAYS.key, "total_trips", total_revenue(), format_year_month("pickup_date")
    )


def apply_zone_days(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a batch into the zone mart, marking each row as 'replaced' or 'inserted'."""
    with materialized(warehouse.spark, batch) as batch:
        affected_partitions = batch.select("year_month").distinct().collect()
        existing_keys = warehouse.read_partitions(
            ZONE_DAYS, affected_partitions
        ).selectExpr(*ZONE_DAYS.key, "'replaced' AS row_origin")
        with_origin = null_safe_join(batch, existing_keys, ZONE_DAYS.key, "left")
        warehouse.upsert_stored(ZONE_DAYS, with_origin.fillna("inserted", "row_origin"))


def warehouse_with_marts(dataset: Dataset, *marts: Mart) -> Warehouse:
    """Create a temporary warehouse with marts built from the dataset's loaded trips."""
    warehouse = Warehouse.temporary(dataset.spark)
    rebuild_marts(warehouse, dataset.trips(), dataset.vendors(), marts)
    return warehouse


def trips_after_load(dataset: Dataset) -> tuple[DataFrame, list[Month]]:
    """Return the valid trips after each available file overwrites its month, and those months."""
    months = dataset.offered_months
    raw = with_months_replaced(
        dataset.raw(), to_raw_rows(dataset.offered(), utc_now()), months
    )
    return valid_trips(raw), months


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the daily mart: ten measures per vendor and pickup day."""
    return (
        warehouse_with_marts(Dataset(spark, data_dir), DAILY_MART)
        .read(DAILY_METRICS)
        .drop("year_month")
    )


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the monthly mart: ten measures per vendor and month."""
    return warehouse_with_marts(Dataset(spark, data_dir), MONTHLY_MART).read(
        MONTHLY_METRICS
    )


def _update_mart_after_load(dataset: Dataset, mart: Mart) -> DataFrame:
    warehouse = warehouse_with_marts(dataset, mart)
    trips, _ = trips_after_load(dataset)
    update_marts(warehouse, trips, dataset.vendors(), [mart])
    return warehouse.read(mart.table)


def incremental_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the available files and return the daily mart, updated from its latest day onward."""
    return _update_mart_after_load(Dataset(spark, data_dir), DAILY_MART).drop(
        "year_month"
    )


def incremental_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the available files and return the monthly mart, updated from its latest month onward."""
    return _update_mart_after_load(Dataset(spark, data_dir), MONTHLY_MART)


def backfill_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the available months in both marts, regardless of age, and return the daily mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse_with_marts(dataset, *MARTS)
    trips, months = trips_after_load(dataset)
    rebuild_marts(warehouse, trips, dataset.vendors(), months=months)
    return warehouse.read(DAILY_METRICS).drop("year_month")


def relabel_mart_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest vendor lookup to the monthly mart and return it with old and new names."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse_with_marts(dataset, MONTHLY_MART)
    renamed = relabel(
        warehouse,
        MONTHLY_MART,
        build_latest_lookups(dataset.table("lookup_lines")).vendors,
    )
    changes = renamed.withColumn("changed", F.lit(True))
    return null_safe_join(
        warehouse.read(MONTHLY_METRICS), changes, MONTHLY_METRICS.key, "left"
    ).selectExpr(
        *MONTHLY_METRICS.key,
        "if(changed, old_name, vendor_name) AS old_name",
        "vendor_name",
        "changed IS TRUE AS changed",
        "total_trips",
    )


def upsert_zone_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart from the loaded trips, then upsert the available files' aggregates."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(
        ZONE_DAYS, zone_days(dataset.trips()).withColumn("row_origin", F.lit("kept"))
    )
    apply_zone_days(warehouse, zone_days(valid_trips(dataset.offered())))
    return warehouse.read(ZONE_DAYS).drop("year_month")
