"""Validate incoming data against the month it would replace, before anything is written.

The data quality checks are row-level, so they miss a republished file that is truncated,
duplicated, priced in cents or assigned to the wrong month. Such a file would silently overwrite
good data. This validation compares both versions per vendor-day, so that new days cannot mask
missing ones, and rejects any month whose changes exceed the tolerance.
"""

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.numbers import (
    cents,
    from_cents,
    percentage,
    divide_rounded,
    widen_integer,
)
from meterbook.functions.periods import Month, is_in_months, year_month
from meterbook.functions.times import utc_now
from meterbook.operators.staging import is_valid
from meterbook.plans.load import replace_months, warehouse_with_raw
from meterbook.schemas import FILE_MONTH_COLUMNS, RAW_TRIPS, Table
from meterbook.session import create_local_df
from meterbook.sources.dataset import Dataset
from meterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tolerance:
    """Maximum percentages by which incoming data may deviate from the loaded month.

    ``lost``: trip count decreases per vendor-day, relative to all loaded trips.
    ``gained``: trip count increases on loaded vendor-days, relative to all loaded trips. New
    vendor-days are not counted.
    ``repriced``: revenue change from repricing loaded trips at their vendor-day's new mean total,
    relative to loaded revenue. Increases and decreases do not cancel out.
    ``rejected``: share of incoming rows that are invalid. Only this limit applies to a new month.
    """

    lost: float = 5
    gained: float = 25
    repriced: float = 20
    rejected: float = 25

    def __post_init__(self) -> None:
        if not all(limit >= 0 for limit in asdict(self).values()):
            raise ValueError("a tolerance is a percentage of 0 or more")

    def findings(self) -> Column:
        """Return an array column naming the metrics that exceed their limits."""
        limits = asdict(self).items()
        exceeded = (
            F.when(F.col(f"{name}_pct") > limit, name) for name, limit in limits
        )
        return F.array_compact(F.array(*exceeded))


_IMPACT_COLUMNS = (
    {"year_month": "string"}
    | dict.fromkeys(["loaded_trips", "delivered_trips"], "bigint")
    | dict.fromkeys(["loaded_revenue", "delivered_revenue"], "decimal(20,2)")
    | {f"{name}_pct": "decimal(20,2)" for name in asdict(Tolerance())}
    | {"findings": "string"}
)
DELIVERY_VALIDATIONS = Table(
    "audit", "vettings", {"vetted_at": "timestamp_ntz"} | _IMPACT_COLUMNS
)


def delivery_impact(
    raw: DataFrame,
    incoming: DataFrame,
    months: Collection[Month],
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Compute, for each month, the impact of replacing the raw rows with the incoming rows.

    Trips and revenue cover valid rows only. The four ``Tolerance`` percentages are rounded to two
    decimals and are null when the denominator is 0. ``findings`` is a comma-separated list of the
    exceeded limits, or null if the month passes. A month with no incoming rows loses all its trips.

    Each side is scanned once, reading five columns, and aggregated by vendor-day before the shuffle.
    """
    in_both = "old_trips > 0 AND new_trips > 0"
    repriced_cents = divide_rounded(
        f"{widen_integer('new_cents')} * old_trips", "new_trips"
    )
    repricing_delta = F.when(
        F.expr(in_both), F.abs(repriced_cents - F.col("old_cents"))
    )
    month_spine = create_local_df(
        raw.sparkSession, set(months), dict.fromkeys(FILE_MONTH_COLUMNS, "int")
    )
    old = _aggregate_vendor_days(raw, months, "old")
    new = _aggregate_vendor_days(incoming, months, "new")
    sum_columns = ["old_trips", "old_cents", "new_trips", "new_cents", "new_rows"]
    totals = (
        old.unionByName(new, allowMissingColumns=True)
        .unionByName(month_spine, allowMissingColumns=True)
        .groupBy(*FILE_MONTH_COLUMNS, "vendorid", "day")
        .agg(*(F.expr(f"ifnull(sum({name}), 0) AS {name}") for name in sum_columns))
        .groupBy(*FILE_MONTH_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.expr("sum(greatest(old_trips - new_trips, 0)) AS lost"),
            F.expr(
                f"sum(if({in_both}, greatest(new_trips - old_trips, 0), 0)) AS gained"
            ),
            F.sum(repricing_delta.otherwise(0)).alias("repriced"),
        )
    )
    impact = totals.select(
        year_month(),
        F.col("old_trips").alias("loaded_trips"),
        F.col("new_trips").alias("delivered_trips"),
        from_cents("old_cents").alias("loaded_revenue"),
        from_cents("new_cents").alias("delivered_revenue"),
        percentage("lost", "old_trips").alias("lost_pct"),
        percentage("gained", "old_trips").alias("gained_pct"),
        percentage("repriced", "old_cents").alias("repriced_pct"),
        percentage("new_rows - new_trips", "new_rows").alias("rejected_pct"),
    )
    findings_csv = F.array_join(tolerance.findings(), ",")
    return impact.withColumn("findings", F.when(findings_csv != "", findings_csv))


def _aggregate_vendor_days(
    df: DataFrame, months: Collection[Month], prefix: str
) -> DataFrame:
    """Aggregate rows, valid trips and revenue in cents by vendor-day. Invalid rows get a null day."""
    day = F.when(is_valid(), F.expr("date(tpep_pickup_datetime)")).alias("day")
    amount = F.when(is_valid(), F.col("total_amount")).alias("amount")
    metrics = {
        "rows": F.count("*"),
        "trips": F.count("day"),
        "cents": F.sum(cents("amount")),
    }
    return (
        df.filter(is_in_months(months))
        .select(*FILE_MONTH_COLUMNS, "vendorid", day, amount)
        .groupBy(*FILE_MONTH_COLUMNS, "vendorid", "day")
        .agg(*(metric.alias(f"{prefix}_{name}") for name, metric in metrics.items()))
    )


def vet(
    warehouse: Warehouse,
    incoming: DataFrame,
    months: Collection[Month],
    tolerance: Tolerance = Tolerance(),
) -> dict[Month, str]:
    """Return the months that fail validation, with reasons. All results go to ``audit.vettings``."""
    if not months:
        return {}
    impacts = delivery_impact(
        warehouse.read(RAW_TRIPS), incoming, months, tolerance
    ).collect()
    now, rejected_months = utc_now(), {}
    audit_df = create_local_df(
        warehouse.spark, [(now, *row) for row in impacts], DELIVERY_VALIDATIONS.columns
    )
    # Write to the live warehouse so the audit records survive if the caller's transaction aborts.
    warehouse.live.append(DELIVERY_VALIDATIONS, audit_df.coalesce(1))
    for row in filter(lambda row: row.findings, impacts):
        details = ", ".join(
            f"{row[f'{name}_pct']}% {name}" for name in row.findings.split(",")
        )
        log.error("%s is withheld: %s", row.year_month, details)
        rejected_months[Month.of_text(row.year_month)] = f"withheld: {details}"
    return rejected_months


def replace_validated_months(
    warehouse: Warehouse,
    incoming: DataFrame,
    months: Collection[Month],
    loaded_at: datetime,
    tolerance: Tolerance = Tolerance(),
) -> dict[Month, str]:
    """Overwrite only the months that pass validation, and return the rejected ones with reasons."""
    rejected_months = vet(warehouse, incoming, months, tolerance)
    replace_months(
        warehouse, incoming, sorted(set(months) - rejected_months.keys()), loaded_at
    )
    return rejected_months


def latest_validations(warehouse: Warehouse) -> DataFrame:
    """Return the latest validation result for each month."""
    latest = F.max_by(F.struct(*DELIVERY_VALIDATIONS.columns), "vetted_at").alias(
        "latest"
    )
    return (
        warehouse.read(DELIVERY_VALIDATIONS)
        .groupBy("year_month")
        .agg(latest)
        .select("latest.*")
    )


def load_vetted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the months that pass validation; return every month's metrics and final raw row count."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse_with_raw(dataset)
    months = {*dataset.offered_months, *dataset.months_named_in("file_columns")}
    replace_validated_months(warehouse, dataset.offered(), months, utc_now())
    counts = (
        warehouse.read(RAW_TRIPS)
        .filter(is_in_months(months))
        .groupBy(*FILE_MONTH_COLUMNS)
        .count()
    )
    raw_counts = counts.select(year_month(), F.col("count").alias("raw_rows"))
    validations = warehouse.read(DELIVERY_VALIDATIONS).drop("vetted_at")
    return validations.join(raw_counts, "year_month", "left").fillna(0, ["raw_rows"])
