"""Determine which months a run covers and the ingestion action for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.periods import (
    base_name,
    is_landing_file_name,
    landed_name,
    to_month_index,
    parse_file_month,
    parse_month_bound,
    source_name,
    year_month,
)
from meterbook.schemas import FILE_MONTH_COLUMNS


def expand_requests(requests: DataFrame) -> DataFrame:
    """Explode run requests into one row per month, with its source and landing file names.

    A request missing either bound defaults to the year of ``requested_at``. A malformed bound
    yields one row with status 'invalid', and a range that ends before it starts yields one with
    status 'empty'. The month is null in both cases.
    """
    has_bounds = F.expr("start_period <> '' AND end_period <> ''")
    january_index = to_month_index("year(requested_at)", "1")
    ranges = requests.withColumns(
        {
            "first": F.when(has_bounds, parse_month_bound("start_period")).otherwise(
                january_index
            ),
            "last": F.when(has_bounds, parse_month_bound("end_period")).otherwise(
                january_index + 11
            ),
        }
    )
    months = ranges.selectExpr(
        *requests.columns,
        "CASE WHEN first <= last THEN 'ok' WHEN first > last THEN 'empty' ELSE 'invalid' END"
        " AS status",
        "explode_outer(if(first <= last, sequence(first, last), NULL)) AS number",
    ).selectExpr(
        "*", "int(number div 12) AS file_year", "number % 12 + 1 AS file_month"
    )
    name_cols = {
        "year_month": year_month(),
        "source_name": source_name(),
        "landed_name": landed_name(),
    }
    return months.drop("number").withColumns(name_cols)


def classify_paths(listing: DataFrame) -> DataFrame:
    """Flag each ``path`` that is a landing file and parse its month, using only the base name."""
    files = listing.select("path", base_name("path").alias("file_name"))
    flagged = files.withColumn("is_landed", is_landing_file_name("file_name"))
    month_cols = parse_file_month("file_name")
    return flagged.withColumns(
        {n: F.when(F.col("is_landed"), c) for n, c in month_cols.items()}
    )


def available_source_names(probes: DataFrame) -> DataFrame:
    """Return the distinct file names (``source_name``) of probed URLs that returned HTTP 200."""
    return _distinct_file_names(
        probes.filter("http_status = 200"), "url", "source_name"
    )


def plan_months(
    months: DataFrame,
    available_months: DataFrame,
    listing: DataFrame,
    raw_df: DataFrame,
) -> DataFrame:
    """Add ``available``, ``landed``, ``loaded`` and the resulting ``action`` to requested months.

    ``available_months`` has one row per available month, keyed by any columns of ``months``.
    ``listing`` has the paths in the landing folder. A month whose landing file is missing is
    fetched again even if already loaded, to keep the landing folder and raw table in sync.
    """
    keys_by_flag = {
        "available": available_months,
        "landed": _distinct_file_names(listing, "path", "landed_name"),
        "loaded": raw_df.select(*FILE_MONTH_COLUMNS).distinct(),
    }
    for flag, keys_df in keys_by_flag.items():
        months = months.join(
            keys_df.withColumn(flag, F.lit(True)), keys_df.columns, "left"
        )
    action = (
        F.when(~F.col("available"), "unavailable")
        .when(F.col("force_reprocess") | ~F.col("landed"), "fetch")
        .when(F.col("loaded"), "skip")
        .otherwise("reuse")
    )
    return months.fillna(False, list(keys_by_flag)).withColumn("action", action)


def _distinct_file_names(df: DataFrame, path_col: str, output_col: str) -> DataFrame:
    return (
        df.filter(F.col(path_col).contains("/"))
        .select(base_name(path_col).alias(output_col))
        .distinct()
    )
