"""Enrich code columns with labels from lookup tables."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Lookups(NamedTuple):
    """One version of the lookup tables. Each has a unique code column and a label column."""

    vendors: DataFrame
    payments: DataFrame
    ratecodes: DataFrame


def label(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join a lookup's label column. Null or unmatched codes get a null label.

    There is no broadcast hint. Spark broadcasts the lookup based on its size, and falls back
    to a shuffle join with skew handling if the lookup ever exceeds the broadcast threshold.
    """
    code_col, label_col = lookup.columns
    return rows.join(lookup, code_col, "left").select(*rows.columns, label_col)


def enrich(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Append the vendor, payment and rate labels."""
    return reduce(label, lookups, trips)


def one_row_per_code(lookup: DataFrame) -> DataFrame:
    """Deduplicate a lookup by code, so duplicates from manual edits cannot fan out a join."""
    code_col, label_col = lookup.columns
    return lookup.groupBy(code_col).agg(F.max(label_col).alias(label_col))
