"""Streaming vendor marts. The state holds aggregates per key, never individual trips."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterbook.functions.numbers import cents
from meterbook.functions.periods import year_month
from meterbook.operators.deliveries import with_file_month
from meterbook.operators.measures import daily_mart, total_revenue, vendor_day_totals
from meterbook.operators.staging import is_valid, valid_trips
from meterbook.schemas import DAILY_METRICS, FILE_MONTH_COLUMNS, Table
from meterbook.sources.dataset import Dataset
from meterbook.streaming.runner import Runner, await_queries

LATEST_REVISIONS = Table(
    "marts",
    "latest_issues",
    {
        "year_month": "string",
        "vendor_id": "bigint",
        "issue": "int",
        "total_trips": "bigint",
        "total_revenue": "decimal(20,2)",
    },
)


def start_daily_mart(
    runner: Runner, raw_df: DataFrame, vendors_df: DataFrame
) -> StreamingQuery:
    """Upsert the vendor-days changed by each batch into the daily mart.

    Batches contain cumulative totals rather than increments, so the upsert is idempotent.
    """

    def upsert_batch(changed_df: DataFrame) -> None:
        runner.warehouse.upsert_stored(
            DAILY_METRICS, daily_mart(changed_df, vendors_df)
        )

    return runner.maintain(
        DAILY_METRICS, vendor_day_totals(valid_trips(raw_df)), upsert_batch, "update"
    )


def start_latest_issues(runner: Runner, revisions_df: DataFrame) -> StreamingQuery:
    """Maintain monthly vendor totals for the latest revision (``issue``) of each file month.

    A revision supersedes lower ones as soon as it has one row, valid or not, regardless of arrival
    order. The state has one row per month, revision and vendor, so each batch overwrites the mart.
    """
    totals_df = revisions_df.groupBy(
        *FILE_MONTH_COLUMNS, "issue", F.col("vendorid").alias("vendor_id")
    ).agg(
        F.count_if(is_valid()).alias("total_trips"),
        F.sum(F.when(is_valid(), cents("total_amount"))).alias("revenue_cents"),
    )

    def overwrite_mart(state_df: DataFrame) -> None:
        latest_df = (
            state_df.withColumn(
                "latest", F.max("issue").over(Window.partitionBy(*FILE_MONTH_COLUMNS))
            )
            .filter("issue = latest AND total_trips > 0")
            .select(year_month(), "vendor_id", "issue", "total_trips", total_revenue())
        )
        runner.warehouse.replace(LATEST_REVISIONS, latest_df)

    return runner.maintain(LATEST_REVISIONS, totals_df, overwrite_mart, "complete")


def union_revisions(*revision_dfs: DataFrame) -> DataFrame:
    """Union streams of monthly rows, adding a 1-based revision number as ``issue``."""
    numbered_dfs = (
        df.withColumn("issue", F.lit(revision))
        for revision, df in enumerate(revision_dfs, 1)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered_dfs
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows into the daily mart and return the mart."""
    dataset = Dataset(spark, data_dir)
    runner = Runner.temporary(spark)
    await_queries(
        start_daily_mart(runner, dataset.stream("raw_trips"), dataset.vendors())
    )
    return runner.warehouse.read(DAILY_METRICS).drop("year_month")


def stream_month_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows as revision 1 and the source rows as revision 2, and return the mart."""
    dataset = Dataset(spark, data_dir)
    runner = Runner.temporary(spark)
    revisions_df = union_revisions(
        dataset.stream("raw_trips"), with_file_month(dataset.stream("source_trips"))
    )
    await_queries(start_latest_issues(runner, revisions_df))
    return runner.warehouse.read(LATEST_REVISIONS)
