"""Revenue breakdowns by payment type, rate code and charge type, plus a dashboard cube."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.functions.numbers import (
    cents,
    from_cents,
    mean_amount,
    percentage,
    widen_integer,
)
from meterbook.functions.periods import year_month
from meterbook.operators.enrichment import label
from meterbook.operators.measures import (
    TOTAL_MICROS,
    revenue_by,
    tip_percentage,
    total_revenue,
    totals_by,
)
from meterbook.schemas import CHARGES, FILE_MONTH_COLUMNS
from meterbook.sources.dataset import Dataset

_MICROS_PER_HOUR = 3_600_000_000


def aggregate_by_payment_type(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Aggregate monthly trips, revenue and tip percentage by payment type."""
    totals = totals_by(trips, *FILE_MONTH_COLUMNS, "payment_type").withColumn(
        "month_trips",
        F.sum("total_trips").over(Window.partitionBy(*FILE_MONTH_COLUMNS)),
    )
    return label(totals, payment_types).select(
        year_month(),
        *payment_types.columns,
        "total_trips",
        total_revenue(),
        percentage("total_trips", "month_trips", 12).alias("trip_share"),
        tip_percentage(),
    )


def aggregate_by_rate_code(trips: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """Aggregate monthly trips, revenue per mile and average speed by rate code."""
    return label(
        totals_by(trips, *FILE_MONTH_COLUMNS, "ratecode_id"), rate_codes
    ).select(
        year_month(),
        *rate_codes.columns,
        "total_trips",
        from_cents("distance_cents").alias("total_distance"),
        total_revenue(),
        mean_amount(f"{widen_integer('revenue_cents')} * 100", "distance_cents").alias(
            "revenue_per_mile"
        ),
        mean_amount(
            f"{widen_integer('distance_cents')} * {_MICROS_PER_HOUR}", TOTAL_MICROS
        ).alias("miles_per_hour"),
    )


def aggregate_by_charge_type(trips: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by charge type. The amount is null if no trip reports a charge."""
    trips_in_cents = trips.withColumns(
        {name: cents(name) for name in ("total_amount", *CHARGES)}
    )
    charge_structs_sql = ", ".join(
        f"struct('{name}' AS charge, count({name}) AS trips_reported,"
        f" count_if({name} > 0) AS trips_charged, sum({name}) AS charge_cents)"
        for name in CHARGES
    )
    monthly_totals = trips_in_cents.groupBy(*FILE_MONTH_COLUMNS).agg(
        F.sum("total_amount").alias("revenue_cents"),
        F.expr(f"array({charge_structs_sql}) AS charges"),
    )
    return monthly_totals.select(
        year_month(), "revenue_cents", F.inline("charges")
    ).select(
        "year_month",
        "charge",
        "trips_reported",
        "trips_charged",
        from_cents("charge_cents").alias("amount"),
        percentage("charge_cents", "revenue_cents").alias("pct_of_revenue"),
    )


def build_dashboard_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of totals over month, vendor and payment type.

    ``rolled_up`` is the grouping id (bits 4, 2 and 1, respectively), which distinguishes subtotals
    from actual nulls. The cube expands its input eightfold, so trips are pre-aggregated by zone.
    """
    dimensions = ["year_month", "vendor_id", "payment_type"]
    zone_totals = revenue_by(
        trips, *FILE_MONTH_COLUMNS, "vendor_id", "payment_type", "pickup_location_id"
    )
    cube = (
        zone_totals.select("*", year_month())
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("total_trips").alias("total_trips"),
            F.sum("revenue_cents").alias("revenue_cents"),
            F.count_distinct("pickup_location_id").alias("pickup_zones"),
        )
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "total_trips",
        total_revenue(),
        mean_amount("revenue_cents", "total_trips").alias("avg_fare_per_trip"),
        "pickup_zones",
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics by payment type."""
    dataset = Dataset(spark, data_dir)
    return aggregate_by_payment_type(dataset.trips(), dataset.table("payment_info"))


def ratecode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics by rate code."""
    dataset = Dataset(spark, data_dir)
    return aggregate_by_rate_code(dataset.trips(), dataset.table("ratecode_info"))


def charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue broken down into fare, taxes, tolls, tips and fees."""
    return aggregate_by_charge_type(Dataset(spark, data_dir).trips())


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue for every combination of month, vendor and payment type."""
    return build_dashboard_cube(Dataset(spark, data_dir).trips())
