"""Exact, histogram-based quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the row count (``frequency``) for each group and ``value``."""
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("frequency"))


def exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, Fraction],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each histogram group's ``size`` and, per level, the value at rank ceil(size * level).

    Only a group's distinct values are sorted, never its rows. For cents or seconds, cardinality
    plateaus in the tens of thousands regardless of group size. ``extra_aggs`` are additional
    aggregates over the histogram.
    """
    window = Window.partitionBy(*keys).orderBy("value")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram_df.withColumns(
        {
            "position": F.sum("frequency").over(cumulative_window),
            "size": F.sum("frequency").over(full_window),
        }
    )
    quantiles = [
        F.expr(
            f"min(value) FILTER (WHERE position * {q.denominator} >= size * {q.numerator})"
        ).alias(name)
        for name, q in levels.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.max("size").alias("size"), *quantiles, *extra_aggs
    )
