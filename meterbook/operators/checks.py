"""Row-level data quality checks that apply to any table."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Check(NamedTuple):
    """A named check on a column. A row fails the check when ``violation`` is true."""

    name: str
    column: str
    violation: Column


def not_null(column: str) -> Check:
    """Check that the column is not null."""
    return Check("not_null", column, F.col(column).isNull())


def is_positive(column: str) -> Check:
    """Check that the column is non-negative. Zero and null pass."""
    return Check("is_positive", column, F.col(column) < 0)


def time_order(start: str, end: str) -> Check:
    """Check that ``end`` is after ``start``. Rows with a null timestamp pass."""
    return Check("time_order", end, F.col(end) <= F.col(start))


def accepted_values(column: str, values: Iterable) -> Check:
    """Check that the column contains only the given values. Null passes."""
    value = F.col(column)
    return Check(
        "accepted_values", column, value.isNotNull() & ~value.isin(list(values))
    )


def count_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in one scan, returning check_name, column_name, violations and passed."""
    results = [
        _check_struct(check, F.count_if(check.violation).alias("violations"))
        for check in checks
    ]
    counts = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return counts.withColumn("passed", F.col("violations") == 0)


def violating_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each failing row once per failed check, with check_name and column_name prepended."""
    failed_checks = F.array(
        *(F.when(check.violation, _check_struct(check)) for check in checks)
    )
    failed_df = df.filter(
        F.greatest(F.lit(False), *(check.violation for check in checks))
    )
    return failed_df.select(F.inline(F.array_compact(failed_checks)), "*")


def _check_struct(check: Check, *extra_fields: Column) -> Column:
    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.lit(check.column).alias("column_name"),
        *extra_fields
    )
