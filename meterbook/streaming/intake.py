"""Streaming ingestion of trips: raw load, data quality metrics, staging and deduplication."""

from dataclasses import replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterbook.functions.periods import landed_name, format_year_month
from meterbook.functions.times import to_utc_ntz
from meterbook.operators.deliveries import with_file_month
from meterbook.operators.enrichment import Lookups, enrich
from meterbook.operators.staging import violates_rule, nan_to_null, rejected_rows, stage
from meterbook.plans.compaction import compact
from meterbook.schemas import (
    FILE_MONTH_COLUMNS,
    LABEL_COLUMNS,
    RAW_TRIPS,
    REJECTED_TRIPS,
    STAGED_TRIPS,
    TRIP_FIELDS,
    Table,
)
from meterbook.sources.dataset import Dataset
from meterbook.sources.warehouse import Warehouse
from meterbook.streaming.runner import Runner, await_queries

STREAMED_RAW = replace(RAW_TRIPS, name="streamed_trips")
STREAMED_REJECTS = replace(REJECTED_TRIPS, name="streamed_rejects")
STREAMED_ENRICHED = Table(
    "staging",
    "streamed_trips",
    STAGED_TRIPS.columns | LABEL_COLUMNS,
    FILE_MONTH_COLUMNS,
)
DISTINCT_TRIPS = Table(
    "raw",
    "distinct_trips",
    TRIP_FIELDS | {"pickup_date": "date", "pickup_month": "string"},
    partition_by=("pickup_month",),
)
_BATCHES_PER_COMPACTION = 100
_COUNT_COLUMNS = (
    "row_count",
    "bad_distance",
    "bad_total",
    "bad_time_order",
    "wrong_month",
    "null_vendor",
    "unlisted_vendor",
    "unlisted_payment",
)
FILE_QUALITY_METRICS = Table(
    "audit",
    "file_faults",
    {"file_name": "string"} | dict.fromkeys(_COUNT_COLUMNS, "bigint"),
)


def start_load(runner: Runner, source_df: DataFrame) -> StreamingQuery:
    """Append rows from monthly files to a raw table, adding the file month and UTC load time."""
    trips_df = nan_to_null(with_file_month(source_df))
    return runner.append(
        STREAMED_RAW,
        trips_df.withColumn("loaded_at", to_utc_ntz("current_timestamp()")),
    )


def start_staging(
    runner: Runner, raw: DataFrame, lookups: Lookups
) -> list[StreamingQuery]:
    """Append each raw row to either the enriched trips table or the quarantine table.

    Each table has its own query, so both get the file sink's exactly-once guarantee.
    """
    return [
        runner.append(STREAMED_ENRICHED, enrich(stage(raw), lookups)),
        runner.append(STREAMED_REJECTS, rejected_rows(raw)),
    ]


def start_fault_counts(
    runner: Runner, source_df: DataFrame, lookups: Lookups
) -> StreamingQuery:
    """Maintain a running count of each type of data quality violation per ``file_name``."""
    pickup_col = "tpep_pickup_datetime"
    expected_file_name = landed_name(f"year({pickup_col})", f"month({pickup_col})")
    conditions = {
        "row_count": F.lit(True),
        "bad_distance": violates_rule("distance"),
        "bad_total": violates_rule("total"),
        "bad_time_order": violates_rule("time_order"),
        "wrong_month": F.col("file_name") != expected_file_name,
        "null_vendor": F.isnull("vendorid"),
        "unlisted_vendor": F.expr("vendorid IS NOT NULL AND listed_vendor IS NULL"),
        "unlisted_payment": F.expr(
            "payment_type IS NOT NULL AND listed_payment IS NULL"
        ),
    }
    vendors_df = lookups.vendors.selectExpr("vendor_id AS listed_vendor")
    payments_df = lookups.payments.selectExpr("payment_type AS listed_payment")
    counts_df = (
        source_df.join(vendors_df, F.expr("vendorid = listed_vendor"), "left")
        .join(payments_df, F.expr("payment_type = listed_payment"), "left")
        .groupBy("file_name")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    # The state has only one row per file, so overwriting the table on every batch is cheap.
    overwrite_metrics = partial(runner.warehouse.replace, FILE_QUALITY_METRICS)
    return runner.maintain(
        FILE_QUALITY_METRICS, counts_df, overwrite_metrics, "complete"
    )


def start_deduplication(runner: Runner, raw: DataFrame) -> StreamingQuery:
    """Deduplicate the stream, appending only the first occurrence of each trip.

    Duplicates can arrive arbitrarily late, so a state store could never evict anything. Instead,
    each batch is compared with the target table's trips for the same pickup dates. This also
    combines duplicates before the shuffle and makes batch replay idempotent. The small files
    created by the appends are compacted periodically.
    """
    warehouse = runner.warehouse
    batch_counter = count(1)

    def append_new_trips(batch_df: DataFrame) -> None:
        flagged_df = batch_df.withColumn("seen", F.lit(False))
        if warehouse.partitions(DISTINCT_TRIPS):
            flagged_df = flagged_df.union(
                _read_stored_trips_for_batch_dates(warehouse, batch_df).select(
                    "*", F.lit(True)
                )
            )
        new_df = (
            flagged_df.groupBy(*TRIP_FIELDS)
            .agg(F.bool_or("seen").alias("seen"))
            .filter("NOT seen")
        )
        warehouse.append(DISTINCT_TRIPS, _with_pickup_period(new_df.drop("seen")))
        if next(batch_counter) % _BATCHES_PER_COMPACTION == 0:
            compact(warehouse, DISTINCT_TRIPS)

    trips_df = nan_to_null(raw.select(*TRIP_FIELDS))
    return runner.for_each_batch(DISTINCT_TRIPS, trips_df, append_new_trips)


def _with_pickup_period(df: DataFrame) -> DataFrame:
    month = F.coalesce(format_year_month("pickup_date"), F.lit("unknown"))
    dated_df = df.withColumn("pickup_date", F.col("tpep_pickup_datetime").cast("date"))
    return dated_df.withColumn("pickup_month", month)


def _read_stored_trips_for_batch_dates(
    warehouse: Warehouse, batch_df: DataFrame
) -> DataFrame:
    """Read stored trips for the batch's dates, pruning partitions by month and files by date."""
    dates_df = batch_df.selectExpr(
        "date(tpep_pickup_datetime) AS tpep_pickup_datetime"
    ).distinct()
    periods = (
        _with_pickup_period(dates_df).select("pickup_month", "pickup_date").collect()
    )
    stored_df = warehouse.read_partitions(
        DISTINCT_TRIPS, {(month,) for month, _ in periods}
    )
    in_batch_dates = F.col("pickup_date").isin([day for _, day in periods if day])
    return stored_df.filter(in_batch_dates | F.isnull("pickup_date")).select(
        *TRIP_FIELDS
    )


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source files into an empty raw table and return that table."""
    runner = Runner.temporary(spark)
    await_queries(start_load(runner, Dataset(spark, data_dir).stream("source_trips")))
    return runner.appended(STREAMED_RAW)


def stream_stage_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows through staging and quarantine, and return the enriched trips."""
    dataset = Dataset(spark, data_dir)
    runner = Runner.temporary(spark)
    await_queries(
        *start_staging(runner, dataset.stream("raw_trips"), dataset.lookups())
    )
    return runner.appended(STREAMED_ENRICHED).select(*STREAMED_ENRICHED.columns)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source rows and return the final data quality counts for each file."""
    dataset = Dataset(spark, data_dir)
    runner = Runner.temporary(spark)
    await_queries(
        start_fault_counts(runner, dataset.stream("source_trips"), dataset.lookups())
    )
    return runner.warehouse.read(FILE_QUALITY_METRICS)


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows and return the deduplicated trips."""
    runner = Runner.temporary(spark)
    await_queries(
        start_deduplication(runner, Dataset(spark, data_dir).stream("raw_trips"))
    )
    return runner.warehouse.read(DISTINCT_TRIPS).select(*TRIP_FIELDS)
