"""Single-scan, low-memory estimates over the full trip history."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.periods import year_month, format_year_month
from meterbook.functions.times import duration_minutes, pickup_date
from meterbook.operators.staging import filter_known_routes
from meterbook.schemas import DAILY_METRICS, FILE_MONTH_COLUMNS, ROUTE_COLUMNS, Table
from meterbook.sources.dataset import Dataset
from meterbook.sources.warehouse import Warehouse

# The rank error of a quantile is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000
# A sketch retains 2**14 routes: counts are exact up to that, with a 0.8% standard error above it.
_SKETCH_LG_NOM_ENTRIES = 14

ROUTE_SKETCHES = Table(
    "marts",
    "route_sketches",
    {
        "vendor_id": "bigint",
        "pickup_date": "date",
        "total_trips": "bigint",
        "sketch": "binary",
        "year_month": "string",
    },
    partition_by=("year_month",),
    key=DAILY_METRICS.key,
)


def estimate_monthly_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate monthly quantiles of total, distance and duration, without interpolation."""
    measures = {
        "total_amount": F.col("total_amount").cast("double"),
        "trip_distance": F.col("trip_distance").cast("double"),
        "duration_minutes": duration_minutes(),
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_quantiles = trips.groupBy(*FILE_MONTH_COLUMNS).agg(
        F.count("*").alias("total_trips"),
        *(
            F.percentile_approx(col, probabilities, _QUANTILE_ACCURACY).alias(name)
            for name, col in measures.items()
        ),
    )
    return (
        monthly_quantiles.unpivot(
            [*FILE_MONTH_COLUMNS, "total_trips"], list(measures), "measure", "estimates"
        )
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .select(
            year_month(),
            "measure",
            F.lit(list(percentiles))[F.col("place")].alias("pct"),
            "total_trips",
            "estimate",
        )
    )


def route_sketches(trips: DataFrame) -> DataFrame:
    """Build a theta sketch of distinct routes per vendor and day."""
    return (
        filter_known_routes(trips)
        .groupBy("vendor_id", pickup_date())
        .agg(
            F.count("*").alias("total_trips"),
            F.theta_sketch_agg(
                F.xxhash64(*ROUTE_COLUMNS), _SKETCH_LG_NOM_ENTRIES
            ).alias("sketch"),
        )
        .withColumn("year_month", format_year_month("pickup_date"))
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate each vendor's distinct routes per day, per month and overall from daily sketches.

    A sketch union retains the smallest hashes, so the estimates do not depend on row order.
    """
    grains_expr = (
        "stack(3, 'day', string(pickup_date), 'month', year_month, 'all', 'all')"
    )
    period_sketches = sketches.selectExpr("*", f"{grains_expr} AS (grain, period)")
    return period_sketches.groupBy("vendor_id", "grain", "period").agg(
        F.sum("total_trips").alias("total_trips"),
        F.theta_sketch_estimate(
            F.theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)
        ).alias("routes"),
    )


def find_frequent_routes(
    trips: DataFrame, min_share: Fraction = Fraction(3, 1000)
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of a month's trips.

    The counts are exact. Routes are pairs of zones, so map-side aggregation already makes the
    shuffle about as small as it would be with a heavy-hitter sketch.
    """
    route_counts = (
        filter_known_routes(trips)
        .groupBy(*FILE_MONTH_COLUMNS, *ROUTE_COLUMNS)
        .agg(F.count("*").alias("estimated_trips"))
    )
    monthly_totals = route_counts.groupBy(*FILE_MONTH_COLUMNS).agg(
        F.sum("estimated_trips").alias("month_trips")
    )
    return (
        route_counts.join(monthly_totals, list(FILE_MONTH_COLUMNS))
        .filter(
            f"estimated_trips * {min_share.denominator} >= month_trips * {min_share.numerator}"
        )
        .select(year_month(), *ROUTE_COLUMNS, "month_trips", "estimated_trips")
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate monthly p10, p50, p90 and p99 of total, distance and duration."""
    return estimate_monthly_quantiles(Dataset(spark, data_dir).trips())


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a route sketch per vendor and day, then estimate route counts from the sketches."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(ROUTE_SKETCHES, route_sketches(Dataset(spark, data_dir).trips()))
    return estimate_distinct_routes(warehouse.read(ROUTE_SKETCHES))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.3% of each month's trips."""
    return find_frequent_routes(Dataset(spark, data_dir).trips())
