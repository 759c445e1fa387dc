"""Trip-level audits of valid trips: billing discrepancies, duration outliers and sampling."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import materialize
from meterbook.functions.numbers import cents, from_cents
from meterbook.functions.periods import year_month
from meterbook.functions.times import duration_seconds
from meterbook.operators.quantiles import exact_quantiles, histogram
from meterbook.operators.sampling import stratified_sample
from meterbook.operators.staging import filter_known_routes
from meterbook.schemas import CHARGES, FILE_MONTH_COLUMNS, ROUTE_COLUMNS
from meterbook.sources.dataset import Dataset

_VENDOR_MONTH_KEYS = ("vendor_id", *FILE_MONTH_COLUMNS)


def compute_billing_discrepancies(trips: DataFrame) -> DataFrame:
    """Summarize the differences between trip totals and summed charges per vendor and month."""
    diff_cents = cents("total_amount") - sum(
        cents(f"coalesce({charge}, 0)") for charge in CHARGES
    )
    summary = (
        histogram(trips, _VENDOR_MONTH_KEYS, diff_cents)
        .groupBy(*_VENDOR_MONTH_KEYS)
        .agg(
            F.sum("frequency").alias("total_trips"),
            F.expr("sum(if(value <> 0, frequency, 0))").alias("mismatched"),
            F.expr("sum(value * frequency)").alias("net_gap"),
            F.expr("max(abs(value))").alias("largest_gap"),
            F.expr(
                "min_by(value, (-frequency, value)) FILTER (WHERE value <> 0) AS common_gap"
            ),
        )
    )
    amounts = [
        from_cents(name).alias(name)
        for name in ("net_gap", "largest_gap", "common_gap")
    ]
    return summary.select(
        "vendor_id", year_month(), "total_trips", "mismatched", *amounts
    )


def find_duration_outliers(trips: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return the trips whose duration exceeds Q3 + ``iqr_multiplier`` * IQR for their route."""
    durations = filter_known_routes(trips).select(
        *ROUTE_COLUMNS,
        "vendor_id",
        "pickup_datetime",
        duration_seconds().alias("duration_seconds"),
    )
    quartiles = exact_quantiles(
        histogram(durations, ROUTE_COLUMNS, F.col("duration_seconds")),
        ROUTE_COLUMNS,
        {"q1_seconds": Fraction(1, 4), "q3_seconds": Fraction(3, 4)},
        F.max("value").alias("longest"),
    )
    threshold = F.expr(f"q3_seconds + {iqr_multiplier:d} * (q3_seconds - q1_seconds)")
    outlier_routes = materialize(
        quartiles.filter(F.col("longest") > threshold).drop("longest")
    )
    return (
        durations.join(outlier_routes, list(ROUTE_COLUMNS))
        .filter(F.col("duration_seconds") > threshold)
        .select(
            *durations.columns,
            "q1_seconds",
            "q3_seconds",
            F.col("size").alias("route_trips"),
        )
    )


def sample_trips_for_audit(
    trips: DataFrame, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample ``size`` trips per vendor and month, with weights that sum to the total trip count."""
    time_cols = ["pickup_datetime", "dropoff_datetime"]
    df = trips.select(
        *_VENDOR_MONTH_KEYS, *time_cols, cents("total_amount").alias("total_cents")
    )
    return stratified_sample(df, _VENDOR_MONTH_KEYS, size, seed).select(
        "vendor_id",
        year_month(),
        *time_cols,
        from_cents("total_cents", 10).alias("total_amount"),
        F.col("stratum_rows").alias("stratum_trips"),
        "weight",
    )


def total_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the trips whose total is not the sum of their charges, by vendor and month."""
    return compute_billing_discrepancies(Dataset(spark, data_dir).trips())


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that are unusually long for their route, e.g. from a meter left running."""
    return find_duration_outliers(Dataset(spark, data_dir).trips())


def audit_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 50 trips per vendor and month for a manual fare audit."""
    return sample_trips_for_audit(Dataset(spark, data_dir).trips())
