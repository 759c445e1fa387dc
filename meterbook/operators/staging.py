"""Validate, clean and cast raw trips for the staging layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.numbers import round_to_decimal, whole
from meterbook.schemas import DECIMAL_FIELDS, DOUBLE_FIELDS, STAGED_TRIPS, STAGED_NAMES

# Comparing month start dates decomposes the pickup timestamp once instead of twice, on every scan.
_FIRST_OF_FILE_MONTH = (
    "if(file_month BETWEEN 1 AND 12, make_date(file_year, file_month, 1), NULL)"
)

# Predicates that a valid trip must satisfy, keyed by rejection reason. They apply to unrounded
# values, so -0.001 is negative. Spark treats NaN as greater than any number.
_VALIDATION_RULES = {
    "distance": "trip_distance >= 0 AND NOT isnan(trip_distance)",
    "total": "total_amount >= 0 AND NOT isnan(total_amount)",
    "time_order": "tpep_dropoff_datetime > tpep_pickup_datetime",
    "month": f"trunc(date(tpep_pickup_datetime), 'MONTH') = {_FIRST_OF_FILE_MONTH}",
}


def is_valid() -> Column:
    """Return true for raw rows that pass every validation rule, and false or null otherwise."""
    return F.expr(" AND ".join(_VALIDATION_RULES.values()))


def violates_rule(rule: str) -> Column:
    """Return true for raw rows that fail the rule, including when it evaluates to null."""
    return F.expr(f"({_VALIDATION_RULES[rule]}) IS NOT TRUE")


def rejection_reason() -> Column:
    """Return the first rule that a raw row violates, or null for a valid trip."""
    return F.coalesce(
        *(F.when(violates_rule(rule), rule) for rule in _VALIDATION_RULES)
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Convert NaN to null in the double columns. Some source files use NaN for missing values."""
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if name in DOUBLE_FIELDS else name
            for name in df.columns
        )
    )


def valid_trips(raw_df: DataFrame) -> DataFrame:
    """Return valid rows with staging column names, leaving amounts and distance unrounded.

    Duplicates are kept. Aggregations can use this in place of the staging table to avoid
    the cast to decimal.
    """
    trips = nan_to_null(raw_df.filter(is_valid())).withColumnsRenamed(STAGED_NAMES)
    return trips.withColumns(
        {
            "passenger_count": whole("coalesce(passenger_count, 0)"),
            "ratecode_id": whole("ratecode_id"),
        }
    )


def stage(raw_df: DataFrame) -> DataFrame:
    """Build the staging table rows. A value in a valid row that overflows its type fails the job."""
    decimal_cols = {name: round_to_decimal(name) for name in DECIMAL_FIELDS}
    return valid_trips(raw_df).withColumns(decimal_cols).select(*STAGED_TRIPS.columns)


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with their rejection ``reason``."""
    return raw_df.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Keep trips with non-null pickup and dropoff location IDs."""
    return trips.filter(
        "pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"
    )
