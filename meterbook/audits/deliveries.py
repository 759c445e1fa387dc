"""Audits of delivered files: schema drift, column profiles, reissued files and rejected rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.functions.numbers import percentage
from meterbook.functions.periods import is_in_months
from meterbook.operators.deliveries import distinct_months
from meterbook.operators.staging import nan_to_null, rejected_rows
from meterbook.schemas import (
    FILE_MONTH_COLUMNS,
    DOUBLE_FIELDS,
    REJECTED_TRIPS,
    TRIP_FIELDS,
)
from meterbook.session import create_local_df
from meterbook.sources.dataset import Dataset
from meterbook.sources.warehouse import Warehouse


def validate_headers(headers: DataFrame) -> DataFrame:
    """Report how each file's header differs from the trip schema and whether that blocks loading.

    A field can be flagged as 'missing', 'unknown', 'repeated', 'respelled' or 'retyped'.
    """
    expected_types = create_local_df(
        headers.sparkSession,
        TRIP_FIELDS.items(),
        {"field_name": "string", "expected": "string"},
    )
    expected_fields = headers.select("file_name").distinct()
    expected_fields = expected_fields.withColumn(
        "field_name", F.explode(F.lit(list(TRIP_FIELDS)))
    )
    trimmed_name = F.regexp_replace("column_name", r"(?U)\A\s+|\s+\z", "")
    checks = {
        "missing": "count(column_name) = 0",
        "unknown": "expected IS NULL",
        "repeated": "count(column_name) > 1",
        "respelled": "expected IS NOT NULL AND bool_or(column_name <> field_name)",
        "retyped": "bool_or(column_type <> expected)",
    }
    findings = F.array_compact(
        F.array(
            *(F.when(F.expr(condition), name) for name, condition in checks.items())
        )
    )
    return (
        headers.withColumn("field_name", F.lower(trimmed_name))
        .unionByName(expected_fields, allowMissingColumns=True)
        .join(expected_types, "field_name", "left")
        .groupBy("file_name", "field_name", "expected")
        .agg(findings.alias("findings"))
        .select("file_name", "field_name", F.explode("findings").alias("finding"))
        .withColumn("blocks_load", F.col("finding").isin("unknown", "repeated"))
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute counts, minimum and maximum for each double-typed column per file month.

    Values are counted map-side first, so only distinct values are shuffled rather than every row.
    """
    unpivoted = nan_to_null(raw).select(
        *FILE_MONTH_COLUMNS, F.posexplode(F.array(*DOUBLE_FIELDS))
    )
    value_counts = unpivoted.groupBy(
        *FILE_MONTH_COLUMNS, "pos", F.col("col").alias("value")
    ).count()
    conditions = {"null": "value IS NULL", "zero": "value = 0", "negative": "value < 0"}
    profile = value_counts.groupBy(*FILE_MONTH_COLUMNS, "pos").agg(
        F.sum("count").alias("row_count"),
        *(
            F.expr(f"sum(if({condition}, count, 0)) AS {name}_count")
            for name, condition in conditions.items()
        ),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    with_column_names = profile.withColumn(
        "pos", F.lit(list(DOUBLE_FIELDS))[F.col("pos")]
    )
    return with_column_names.withColumnRenamed("pos", "column_name")


def diff_reissued_rows(raw: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return rows whose count differs between loaded and incoming data, for months in both."""
    incoming_months = distinct_months(incoming)
    in_common_months = is_in_months(
        distinct_months(raw.filter(is_in_months(incoming_months)))
    )
    compare_cols = [*FILE_MONTH_COLUMNS, *TRIP_FIELDS]
    loaded_rows, incoming_rows = (
        nan_to_null(df.filter(in_common_months).select(*compare_cols)).withColumn(
            "is_loaded", F.lit(is_loaded)
        )
        for df, is_loaded in ((raw, True), (incoming, False))
    )
    return (
        loaded_rows.union(incoming_rows)
        .groupBy(*compare_cols)
        .agg(
            F.count_if("is_loaded").alias("loaded_copies"),
            F.count_if(~F.col("is_loaded")).alias("offered_copies"),
        )
        .filter("loaded_copies <> offered_copies")
    )


def quarantine(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Write the rows rejected by staging, each tagged with the first rule it violates.

    Returns row counts by file month and rejection reason, with valid rows counted as 'kept'.
    """
    warehouse.replace(REJECTED_TRIPS, rejected_rows(raw))
    rejected_counts = (
        warehouse.read(REJECTED_TRIPS).groupBy(*FILE_MONTH_COLUMNS, "reason").count()
    )
    total_counts = raw.groupBy(
        *FILE_MONTH_COLUMNS, F.lit("kept").alias("reason")
    ).count()

    def monthly_sum_if(condition: str) -> Column:
        return F.sum(F.expr(f"if({condition}, count, 0)")).over(
            Window.partitionBy(*FILE_MONTH_COLUMNS)
        )

    rejected_adjustment = F.when(
        F.col("reason") == "kept", monthly_sum_if("reason <> 'kept'")
    ).otherwise(0)
    counts = rejected_counts.union(total_counts).withColumns(
        {
            "row_count": F.col("count") - rejected_adjustment,
            "month_rows": monthly_sum_if("reason = 'kept'"),
        }
    )
    pct_of_month = percentage("row_count", "month_rows", 5).alias("pct_of_month")
    return counts.filter("row_count > 0").select(
        *FILE_MONTH_COLUMNS, "reason", "row_count", pct_of_month
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the headers of the incoming files."""
    return validate_headers(Dataset(spark, data_dir).table("file_columns"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table's columns to help detect bad or changed deliveries."""
    return profile_columns(Dataset(spark, data_dir).raw())


def reissued_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a forced reload of the incoming files would change in already loaded months."""
    dataset = Dataset(spark, data_dir)
    return diff_reissued_rows(dataset.raw(), dataset.offered())


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows rejected by staging and count them by month and reason."""
    return quarantine(Warehouse.temporary(spark), Dataset(spark, data_dir).raw())
