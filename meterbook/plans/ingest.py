"""Views of the ingestion state before a run: requested, available, landed and loaded months."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.times import utc_now
from meterbook.operators.planning import (
    classify_paths,
    expand_requests,
    available_source_names,
    plan_months,
)
from meterbook.schemas import FILE_MONTH_COLUMNS
from meterbook.session import create_local_df
from meterbook.sources.dataset import TABLE_SCHEMAS, Dataset
from meterbook.sources.landing import Source

DEFAULT_SOURCE = "https://open-trips.example/monthly/"
DEFAULT_RANGE = ("2024-01", "2025-12")


def requested_months(
    spark: SparkSession,
    start_period: str | None,
    end_period: str | None,
    force: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Return the months of a single run. Raises ValueError if a bound is not in YYYY-MM format."""
    request = (0, now or utc_now(), start_period, end_period, force)
    months = expand_requests(
        create_local_df(spark, [request], TABLE_SCHEMAS["run_requests"])
    )
    if not months.filter("status = 'invalid'").isEmpty():
        raise ValueError(
            f"periods must be YYYY-MM, not {start_period!r} to {end_period!r}"
        )
    return months.filter("status = 'ok'")


def period_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested run's months and file names, or a status saying why it has none."""
    months = expand_requests(Dataset(spark, data_dir).table("run_requests"))
    return months.select("run_id", "year_month", "status", "source_name", "landed_name")


def available_periods(
    spark: SparkSession,
    data_dir: str,
    periods: tuple[str, str] = DEFAULT_RANGE,
    source_prefix: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Return the latest HTTP status for each month in a range. Only 200 counts as available."""
    months = Source(spark, source_prefix).with_urls(requested_months(spark, *periods))
    probed = months.join(Dataset(spark, data_dir).table("source_files"), "url", "left")
    return probed.selectExpr(
        "year_month", "url", "http_status", "http_status <=> 200 AS available"
    )


def landed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in the landing directory, with its month if it is a valid landed file."""
    return classify_paths(Dataset(spark, data_dir).table("landed_files"))


def loaded_periods(
    spark: SparkSession, data_dir: str, periods: tuple[str, str] = DEFAULT_RANGE
) -> DataFrame:
    """Return row counts and load times per raw table month, plus months missing from a range."""
    loaded = (
        Dataset(spark, data_dir)
        .raw()
        .groupBy(*FILE_MONTH_COLUMNS)
        .agg(
            F.count("*").alias("raw_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    expected = requested_months(spark, *periods).select(*FILE_MONTH_COLUMNS)
    return loaded.join(expected, list(FILE_MONTH_COLUMNS), "full").selectExpr(
        *FILE_MONTH_COLUMNS,
        "raw_rows IS NOT NULL AS loaded",
        "coalesce(raw_rows, 0) AS raw_rows",
        "first_loaded_at",
        "last_loaded_at",
    )


def ingest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action each requested run would take for each of its months if it started now."""
    dataset = Dataset(spark, data_dir)
    months = expand_requests(dataset.table("run_requests")).filter("status = 'ok'")
    available = available_source_names(dataset.table("source_files"))
    plan = plan_months(months, available, dataset.table("landed_files"), dataset.raw())
    return plan.select(
        "run_id", "year_month", "available", "landed", "loaded", "action"
    )
