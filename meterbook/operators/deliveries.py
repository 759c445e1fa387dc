"""Transform rows from source files into raw table rows."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from meterbook.functions.periods import (
    Month,
    is_in_months,
    is_landing_file_name,
    parse_file_month,
)
from meterbook.functions.times import timestamp_ntz_literal
from meterbook.operators.staging import nan_to_null
from meterbook.schemas import FILE_MONTH_COLUMNS, RAW_TRIPS


def with_file_month(df: DataFrame) -> DataFrame:
    """Keep rows from monthly landing files and replace ``file_name`` with the parsed file month."""
    monthly_df = df.filter(is_landing_file_name("file_name"))
    return monthly_df.withColumns(parse_file_month("file_name")).drop("file_name")


def to_raw_rows(source_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the load timestamp to source rows and convert NaN to null."""
    raw_df = nan_to_null(source_df).withColumn(
        "loaded_at", timestamp_ntz_literal(loaded_at)
    )
    return raw_df.select(*RAW_TRIPS.columns)


def distinct_months(df: DataFrame) -> list[Month]:
    """Return the distinct file months, sorted. Safe to collect: there is one row per month."""
    return sorted(
        Month(*row) for row in df.select(*FILE_MONTH_COLUMNS).distinct().collect()
    )


def with_months_replaced(
    raw_df: DataFrame, new_df: DataFrame, months: Collection[Month]
) -> DataFrame:
    """Return the raw rows with the given months replaced by ``new_df``, without writing."""
    return raw_df.filter(~is_in_months(months)).unionByName(new_df)
