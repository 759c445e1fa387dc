"""Standard reports on vendor performance and layer row counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.plans.marts import daily_metrics, monthly_metrics
from meterbook.sources.dataset import Dataset


def monthly_vendors(monthly: DataFrame) -> DataFrame:
    """Return monthly metrics per vendor, ordered by month and then revenue, both descending."""
    return monthly.select(
        "year_month",
        "vendor_name",
        "total_trips",
        "total_passengers",
        "total_revenue",
        "avg_fare_per_trip",
        F.col("tip_percentage").alias("avg_tip_percentage"),
    ).orderBy(F.desc("year_month"), F.desc_nulls_first("total_revenue"))


def top_days(daily: DataFrame, limit: int = 5) -> DataFrame:
    """Return the daily mart's top vendor-days by revenue, breaking ties by earliest date."""
    sort_keys = (
        F.desc_nulls_first("total_revenue"),
        "pickup_date",
        F.asc_nulls_last("vendor_id"),
    )
    return (
        daily.orderBy(*sort_keys)
        .limit(limit)
        .select(
            "pickup_date",
            "vendor_name",
            "total_trips",
            "total_revenue",
            "avg_trip_distance",
            "avg_duration_minutes",
        )
    )


def layer_audit(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the raw and staged row counts, to show how many rows the filters remove."""

    def count_rows(df: DataFrame, layer: str, description: str) -> DataFrame:
        return df.select(
            F.lit(layer).alias("layer_table"),
            F.count("*").alias("record_count"),
            F.lit(description).alias("description"),
        )

    # The descriptions keep the wording that this report's users are familiar with.
    return count_rows(raw, "raw", "Dirty raw source data").union(
        count_rows(staged, "staging", "Cleaned (Non-negative & valid date clock)")
    )


def report_monthly_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset's monthly mart and return the vendor report."""
    return monthly_vendors(monthly_metrics(spark, data_dir))


def report_top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset's daily mart and return the top five vendor-days by revenue."""
    return top_days(daily_metrics(spark, data_dir))


def report_layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's raw and valid row counts."""
    dataset = Dataset(spark, data_dir)
    return layer_audit(dataset.raw(), dataset.trips())
