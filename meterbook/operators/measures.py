"""The measures of the marts.

Trips are first reduced to totals that can be added up again: counts and sums of integers.
Every mean and percentage is derived from those, so it is rounded once, and a month computed
from its days' totals equals the month computed from its trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.numbers import (
    cents,
    from_cents,
    mean_amount,
    percentage,
    divide_rounded,
    widen_integer,
)
from meterbook.functions.periods import format_year_month
from meterbook.functions.times import duration_micros, pickup_date
from meterbook.operators.enrichment import label
from meterbook.schemas import DAILY_METRICS, MONTHLY_METRICS

# The summed duration. It is kept in two parts, since the microseconds of ten billion trips
# no longer fit a bigint.
TOTAL_MICROS = f"({widen_integer('seconds')} * 1000000 + spare_micros)"


def trip_totals() -> dict[str, Column]:
    """Aggregates over trips that can be added up across groups, by name."""
    micros = duration_micros()
    return {
        "total_trips": F.count("*"),
        "total_passengers": F.sum("passenger_count"),
        "distance_cents": F.sum(cents("trip_distance")),
        "revenue_cents": F.sum(cents("total_amount")),
        "fare_cents": F.sum(cents("fare_amount")),
        "tip_cents": F.sum(cents("tip_amount")),
        "tips_reported": F.count("tip_amount"),
        "seconds": F.sum(F.call_function("div", micros, F.lit(1_000_000))),
        "spare_micros": F.sum(micros % 1_000_000),
    }


def totals_by(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """The totals of each group of trips. In a batch, those never used are not computed."""
    return trips.groupBy(*keys).agg(
        *(total.alias(name) for name, total in trip_totals().items())
    )


def revenue_by(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """Only ``total_trips`` and ``revenue_cents`` of each group of trips."""
    return trips.groupBy(*keys).agg(
        F.count("*").alias("total_trips"),
        F.sum(cents("total_amount")).alias("revenue_cents"),
    )


def total_revenue(precision: int = 20) -> Column:
    """A group's revenue in dollars."""
    return from_cents("revenue_cents", precision).alias("total_revenue")


def tip_percentage() -> Column:
    """Tips as a percentage of fares; null if the fares add up to nothing."""
    return percentage("tip_cents", "fare_cents", 12).alias("tip_percentage")


def avg_duration_minutes() -> Column:
    """A group's mean duration in whole minutes."""
    return divide_rounded(
        TOTAL_MICROS, f"{widen_integer('total_trips')} * 60000000"
    ).alias("avg_duration_minutes")


def vendor_day_totals(trips: DataFrame) -> DataFrame:
    """The totals of each vendor and pickup day, from which both marts are made."""
    totals = totals_by(trips, "vendor_id", pickup_date())
    return totals.withColumn("year_month", format_year_month("pickup_date"))


def daily_mart(day_totals: DataFrame, vendors: DataFrame) -> DataFrame:
    """The rows of the daily mart."""
    return label(_with_measures(day_totals), vendors).select(*DAILY_METRICS.columns)


def monthly_mart(day_totals: DataFrame, vendors: DataFrame) -> DataFrame:
    """The rows of the monthly mart."""
    sums = [
        name
        for name in day_totals.columns
        if name not in {*DAILY_METRICS.key, *MONTHLY_METRICS.key}
    ]
    totals = day_totals.groupBy(*MONTHLY_METRICS.key).agg(
        *(F.expr(f"sum({s}) AS {s}") for s in sums)
    )
    return label(_with_measures(totals), vendors).select(*MONTHLY_METRICS.columns)


def _with_measures(totals: DataFrame) -> DataFrame:
    return totals.select(
        "*",
        from_cents("distance_cents", 12).alias("total_distance"),
        total_revenue(12),
        # Despite its name this is the mean of the whole bill, not of the fare alone.
        mean_amount("revenue_cents", "total_trips", 12).alias("avg_fare_per_trip"),
        from_cents("tip_cents").alias("total_tips"),
        mean_amount("tip_cents", "tips_reported", 12).alias("avg_tip_amount"),
        mean_amount("distance_cents", "total_trips", 12).alias("avg_trip_distance"),
        tip_percentage(),
        avg_duration_minutes(),
    )
