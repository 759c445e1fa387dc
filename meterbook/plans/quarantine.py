"""Quarantine trips that would fail the data quality checks, so that published data passes them.

Every valid trip is in exactly one of two tables: ``staging.trips``, which feeds the marts, or
``staging.held_trips``, which also stores the quarantine reasons. Both tables, the marts and the
lookup tables are written and checked in one transaction, then published atomically.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.periods import Month, is_in_months, year_month
from meterbook.functions.times import utc_now
from meterbook.operators.enrichment import Lookups
from meterbook.operators.staging import stage
from meterbook.plans.code_lists import store_lookups, stored_lookups
from meterbook.plans.marts import MARTS, apply_names, rebuild_marts
from meterbook.plans.quality import CheckRun
from meterbook.plans.transform import check_or_abort
from meterbook.schemas import (
    FILE_MONTH_COLUMNS,
    QUARANTINED_TRIPS,
    MONTHLY_METRICS,
    RAW_TRIPS,
    STAGED_TRIPS,
    Table,
)
from meterbook.session import create_local_df, run_concurrently
from meterbook.sources.dataset import Dataset
from meterbook.sources.lookups import build_latest_lookups
from meterbook.sources.warehouse import Warehouse

QUARANTINE_MOVES = Table(
    "audit",
    "quarantine_moves",
    {"judged_at": "timestamp_ntz"}
    | dict.fromkeys(FILE_MONTH_COLUMNS, "int")
    | {"released": "bigint", "recalled": "bigint"},
)

# Maps each stored quarantine reason to the SQL predicate that triggers it.
_QUARANTINE_REASONS = {
    "no_vendor": "vendor_id IS NULL",
    "unlisted_vendor": "vendor_id IS NOT NULL AND listed_vendor IS NULL",
    "unlisted_payment": "payment_type IS NOT NULL AND listed_payment IS NULL",
    "negative_passengers": "passenger_count < 0",
}


def judge(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Add an ``is_held`` quarantine flag to each staged trip, plus all its ``reasons`` if flagged.

    A vendor with a null name counts as unlisted, since the marts require the name. Lookup keys are
    deduplicated so the joins cannot fan out. Spark broadcasts the lookups while they are small.
    """
    vendors = (
        lookups.vendors.dropna().selectExpr("vendor_id AS listed_vendor").distinct()
    )
    payments = lookups.payments.selectExpr("payment_type AS listed_payment").distinct()
    violations = {
        name: F.expr(condition) for name, condition in _QUARANTINE_REASONS.items()
    }
    reasons_csv = F.concat_ws(
        ",", *(F.when(violation, name) for name, violation in violations.items())
    )
    is_quarantined = F.expr(f"({' OR '.join(_QUARANTINE_REASONS.values())}) IS TRUE")
    return (
        trips.join(vendors, F.expr("vendor_id = listed_vendor"), "left")
        .join(payments, F.expr("payment_type = listed_payment"), "left")
        .withColumns(
            {
                "is_held": is_quarantined,
                "reasons": F.when(is_quarantined, F.split(reasons_csv, ",")),
            }
        )
        .drop("listed_vendor", "listed_payment")
    )


def transform_with_quarantine(
    warehouse: Warehouse,
    lookups: Lookups | None,
    months: Collection[Month] | None = None,
) -> CheckRun:
    """Stage the raw table, or only ``months`` of it, quarantining trips that would fail the checks.

    If ``lookups`` is None, the stored lookups are used. Stored trips in other months are
    revalidated. If a check still fails, the result is recorded and the transaction is aborted.
    """
    with warehouse.release("transform with quarantine") as txn:
        if lookups is not None:
            store_lookups(txn, lookups)
        raw = txn.read(RAW_TRIPS)
        _publish_or_quarantine(
            txn,
            stage(raw if months is None else raw.filter(is_in_months(months))),
            months,
        )
        if months is not None:
            _sync_with_lookups(txn)
        return check_or_abort(txn)


def revalidate_trips(warehouse: Warehouse, lookups: Lookups | None) -> CheckRun:
    """Revalidate stored trips against new lookups, moving them into or out of quarantine.

    The raw table is not read, and only months in which a validation result changes are rewritten.
    Move counts go to ``audit.quarantine_moves``. If ``lookups`` is None, the stored ones are used.
    """
    with warehouse.release("judge trips again") as txn:
        if lookups is not None:
            store_lookups(txn, lookups)
        _sync_with_lookups(txn)
        return check_or_abort(txn)


def quarantined_by_reason(warehouse: Warehouse) -> DataFrame:
    """Sum quarantined trips and revenue by month, reasons and code to show the impact of lookup gaps."""
    code_columns = {"unlisted_vendor": "vendor_id", "unlisted_payment": "payment_type"}
    unmatched_codes = (
        F.when(F.array_contains("reasons", r), F.col(c)).alias(r)
        for r, c in code_columns.items()
    )
    grouped = warehouse.read(QUARANTINED_TRIPS).groupBy(
        year_month(), "reasons", *unmatched_codes
    )
    return grouped.agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )


def _publish_or_quarantine(
    txn: Warehouse, trips: DataFrame, months: Collection[Month] | None
) -> None:
    lookups = stored_lookups(txn)
    flagged = judge(trips, lookups)

    def write_staging_and_marts() -> None:
        txn.replace(
            STAGED_TRIPS,
            flagged.filter("NOT is_held").select(*STAGED_TRIPS.columns),
            months,
        )
        rebuild_marts(txn, txn.read(STAGED_TRIPS), lookups.vendors, months=months)

    quarantined = flagged.filter("is_held").select(*QUARANTINED_TRIPS.columns)
    run_concurrently(
        txn.spark,
        [
            write_staging_and_marts,
            partial(txn.replace, QUARANTINED_TRIPS, quarantined, months),
        ],
    )


def _sync_with_lookups(txn: Warehouse) -> None:
    """Update the staged table, the quarantine table and the marts to match the stored lookups."""
    lookups = stored_lookups(txn)
    quarantined = txn.read(QUARANTINED_TRIPS).withColumnRenamed(
        "reasons", "old_reasons"
    )
    trips = txn.read(STAGED_TRIPS).unionByName(quarantined, allowMissingColumns=True)
    # This scans only four columns and collects at most one row per month.
    changes = (
        judge(trips, lookups)
        .filter("NOT reasons <=> old_reasons")
        .groupBy(*FILE_MONTH_COLUMNS)
        .agg(
            F.count_if(F.isnull("reasons")).alias("released"),
            F.count_if(F.isnull("old_reasons")).alias("recalled"),
        )
        .collect()
    )
    if months := [Month(change.file_year, change.file_month) for change in changes]:
        _publish_or_quarantine(txn, trips.filter(is_in_months(months)), months)
    now = utc_now()
    if moves := [
        (now, *change) for change in changes if change.released or change.recalled
    ]:
        txn.append(
            QUARANTINE_MOVES,
            create_local_df(txn.spark, moves, QUARANTINE_MOVES.columns).coalesce(1),
        )
    run_concurrently(
        txn.spark, [partial(apply_names, txn, mart, lookups.vendors) for mart in MARTS]
    )


def _require_success(checks: CheckRun) -> None:
    if checks.status != "succeeded":
        raise RuntimeError("a data check failed, so nothing was published")


def quarantine_release_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine with the current lookups, revalidate with updated ones, and summarize by month."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.attach(RAW_TRIPS, dataset.path("raw_trips"))
    _require_success(transform_with_quarantine(warehouse, dataset.lookups()))
    initially_quarantined = warehouse.read(QUARANTINED_TRIPS)
    new_lookups = build_latest_lookups(
        dataset.table("lookup_lines"), labelled_only=True
    )
    _require_success(
        revalidate_trips(
            warehouse, new_lookups._replace(ratecodes=dataset.lookups().ratecodes)
        )
    )

    metrics = warehouse.read(MONTHLY_METRICS).selectExpr(
        "year_month",
        "total_trips AS published_trips",
        "total_revenue AS published_revenue",
    )
    for counts in (
        initially_quarantined.groupBy(*FILE_MONTH_COLUMNS).agg(
            F.count("*").alias("first_held")
        ),
        warehouse.read(QUARANTINED_TRIPS)
        .groupBy(*FILE_MONTH_COLUMNS)
        .agg(F.count("*").alias("still_held")),
        warehouse.read(QUARANTINE_MOVES),
    ):
        metrics = metrics.unionByName(
            counts.select("*", year_month()), allowMissingColumns=True
        )
    count_columns = [
        "first_held",
        "released",
        "recalled",
        "still_held",
        "published_trips",
    ]
    column_types = dict.fromkeys(count_columns, "bigint") | {
        "published_revenue": "decimal(20,2)"
    }
    return metrics.groupBy("year_month").agg(
        *(
            F.expr(f"cast(ifnull(sum({name}), 0) AS {dtype}) AS {name}")
            for name, dtype in column_types.items()
        )
    )
