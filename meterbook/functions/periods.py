"""Month parsing, formatting, indexing and file naming."""

import re
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing files are named raw_YEAR_MONTH.parquet, without zero-padding the month.
_LANDING_FILE_PATTERN = r"raw_([1-9][0-9]{3})_([1-9]|1[0-2])[.]parquet"
# A run's start and end bounds are YYYY-MM; zero-padding the month is optional.
_MONTH_BOUND_PATTERN = r"(?!0000)[0-9]{4}-(0?[1-9]|1[0-2])"


class Month(NamedTuple):
    """A calendar month, the unit in which trips are delivered and replaced."""

    year: int
    month: int

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def of_text(cls, text: str) -> "Month":
        """Parse the month from a string that starts with YYYY-MM."""
        year, month, *_ = text.split("-")
        return cls(int(year), int(month))

    @classmethod
    def of_file(cls, path: str) -> "Month | None":
        """Parse the month from a landing file's name, or return None if it does not match."""
        match = re.fullmatch(_LANDING_FILE_PATTERN, path.rpartition("/")[2])
        return cls(int(match[1]), int(match[2])) if match else None


def _matches_fully(col_name: str, pattern: str) -> Column:
    return F.col(col_name).rlike(rf"\A{pattern}\z")


def year_month(year: str = "file_year", month: str = "file_month") -> Column:
    """Format a year and month as YYYY-MM, or return null if either is null."""
    padded_parts = f"lpad(string({year}), 4, '0'), '-', lpad(string({month}), 2, '0')"
    return F.expr(f"concat({padded_parts}) AS year_month")


def format_year_month(timestamp: str) -> Column:
    """Format a date or timestamp as YYYY-MM."""
    return year_month(f"year({timestamp})", f"month({timestamp})")


def to_month_index(year: str = "file_year", month: str = "file_month") -> Column:
    """Return the number of months since the start of year 0, for ranges and differences."""
    return F.expr(f"{year} * 12 + {month} - 1")


def parse_month_bound(bound: str) -> Column:
    """Parse a YYYY-MM bound into a month index, or return null if it is malformed."""
    month_index = to_month_index(
        f"int(substring({bound}, 1, 4))", f"int(substring({bound}, 6))"
    )
    return F.when(_matches_fully(bound, _MONTH_BOUND_PATTERN), month_index)


def is_in_months(months: Iterable[Month]) -> Column:
    """Build a predicate for the given file months that allows partition and row group pruning."""
    year_predicates = [
        f"file_year = {year} AND file_month IN ({', '.join(str(month) for _, month in group)})"
        for year, group in groupby(sorted(months), itemgetter(0))
    ]
    return F.expr(" OR ".join(year_predicates) or "false")


def is_on_or_after_month(start_month: Month) -> Column:
    """Build a predicate for file months from ``start_month`` on; prunes like ``is_in_months``."""
    year, month = start_month
    return F.expr(f"file_year > {year} OR file_year = {year} AND file_month >= {month}")


def source_name() -> Column:
    """Return a month's file name at the source."""
    return F.concat(year_month(), F.lit(".parquet"))


def landed_name(year: str = "file_year", month: str = "file_month") -> Column:
    """Return a month's file name in the landing zone."""
    return F.expr(f"concat('raw_', {year}, '_', {month}, '.parquet')")


def base_name(path: str) -> Column:
    """Return the part of a path or URL after the last slash."""
    return F.substring_index(path, "/", -1)


def is_landing_file_name(file_name: str) -> Column:
    """Check whether a file name fully matches the landing file pattern."""
    return _matches_fully(file_name, _LANDING_FILE_PATTERN)


def parse_file_month(file_name: str) -> dict[str, Column]:
    """Extract ``file_year`` and ``file_month`` from a name that passes ``is_landing_file_name``."""
    return {
        "file_year": F.expr(f"int(substring({file_name}, 5, 4))"),
        "file_month": F.expr(
            f"int(substring_index(substring({file_name}, 10), '.', 1))"
        ),
    }
