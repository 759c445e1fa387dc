"""Transform raw trips into marts: store lookups, build models, run checks, separately or in order."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.periods import Month, is_in_months
from meterbook.operators.enrichment import Lookups, enrich
from meterbook.operators.staging import stage
from meterbook.plans.code_lists import store_lookups, stored_lookups
from meterbook.plans.marts import rebuild_marts, update_marts
from meterbook.plans.quality import CheckRun, check_tables
from meterbook.schemas import (
    DAILY_METRICS,
    QUARANTINED_TRIPS,
    LOOKUP_TABLES,
    MONTHLY_METRICS,
    RAW_TRIPS,
    STAGED_TRIPS,
)
from meterbook.sources.dataset import Dataset
from meterbook.sources.warehouse import Warehouse

ENRICHED_VIEW = "enriched_trips"
MODELS = {"staged": STAGED_TRIPS, "daily": DAILY_METRICS, "monthly": MONTHLY_METRICS}


def register_enriched_view(
    staged: DataFrame, lookups: Lookups, name: str = ENRICHED_VIEW
) -> DataFrame:
    """Register the enriched trips as a temporary view, without materializing them."""
    enriched = enrich(staged, lookups)
    enriched.createOrReplaceTempView(name)
    return enriched


def build_models(warehouse: Warehouse, full_refresh: bool = False) -> None:
    """Rebuild the staged table from raw, then update both marts, or rebuild them on ``full_refresh``.

    All valid trips are staged. If any were quarantined, the marts are rebuilt to include them.
    """
    with warehouse.release("build models") as txn:
        refresh_marts = (
            rebuild_marts
            if full_refresh or txn.parts(QUARANTINED_TRIPS)
            else update_marts
        )
        txn.replace(STAGED_TRIPS, stage(txn.read(RAW_TRIPS)))
        txn.clear(QUARANTINED_TRIPS)
        refresh_marts(txn, txn.read(STAGED_TRIPS), stored_lookups(txn).vendors)


def backfill_models(warehouse: Warehouse, months: Collection[Month]) -> None:
    """Recompute only the given months, regardless of age, in the staged table and both marts."""
    with warehouse.release("backfill models") as txn:
        txn.replace(
            STAGED_TRIPS,
            stage(txn.read(RAW_TRIPS).filter(is_in_months(months))),
            months,
        )
        txn.clear(QUARANTINED_TRIPS, months)
        rebuild_marts(
            txn, txn.read(STAGED_TRIPS), stored_lookups(txn).vendors, months=months
        )


def check_models(warehouse: Warehouse, *lookup_dfs: DataFrame) -> CheckRun:
    """Run the standard checks on the stored models, plus a referential integrity check per lookup."""
    return check_tables(
        warehouse, *lookup_dfs, **{n: warehouse.read(t) for n, t in MODELS.items()}
    )


def transform(
    warehouse: Warehouse,
    lookups: Lookups | None,
    full_refresh: bool = False,
    months: Collection[Month] | None = None,
    *,
    strict: bool = False,
) -> CheckRun:
    """Store any new lookups, build the models (only ``months``, if given) and check them.

    All tables are published atomically, and none if a step raises. Check violations do not raise:
    they mark the run as failed, and by default the tables are still published for inspection.
    A ``strict`` run also fails on an unknown payment code, and publishes only if all checks pass.
    """
    with warehouse.release("transform") as txn:
        if lookups is not None:
            store_lookups(txn, lookups)
        if months is None:
            build_models(txn, full_refresh)
        else:
            backfill_models(txn, months)
        return check_or_abort(txn) if strict else check_models(txn)


def check_or_abort(txn: Warehouse) -> CheckRun:
    """Run the standard checks and the payment code check; abort the transaction if any fails."""
    checks = check_models(txn, stored_lookups(txn).payments)
    if checks.status == "failed":
        txn.abandon()
    return checks


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid raw rows to staging, with columns renamed and cast, and return the table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(STAGED_TRIPS, stage(Dataset(spark, data_dir).raw()))
    return warehouse.read(STAGED_TRIPS)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with their three lookup labels and register the ``enriched_trips`` view."""
    dataset = Dataset(spark, data_dir)
    return register_enriched_view(stage(dataset.raw()), dataset.lookups())


def transform_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform a dataset's raw table and return each stored table's row count and check results."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.attach(RAW_TRIPS, dataset.path("raw_trips"))
    checks = (
        transform(warehouse, dataset.lookups())
        .results.groupBy("table_name")
        .agg(
            F.count("*").cast("int").alias("checks_run"),
            F.count_if(~F.col("passed")).cast("int").alias("checks_failed"),
        )
    )
    tables = {table.name: table for table in LOOKUP_TABLES} | MODELS
    row_counts = (
        warehouse.read(table).selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for name, table in tables.items()
    )
    return (
        reduce(DataFrame.union, row_counts).join(checks, "table_name", "left").fillna(0)
    )
