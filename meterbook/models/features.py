"""Shared trip features and the time-based train/test split."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.times import duration_minutes, timestamp_ntz_literal
from meterbook.schemas import ROUTE_COLUMNS

# Default training cutoff: models train on trips picked up before this timestamp.
TRAINING_END = datetime(2025, 1, 1)

# Values above these limits are treated as meter errors.
MAX_MILES = 300
MAX_MINUTES = 300
MAX_FARE = 2000


def with_features(trips: DataFrame) -> DataFrame:
    """Add ``minutes`` and ``miles``. ``miles`` is null for distances outside (0, MAX_MILES]."""
    distance = F.col("trip_distance").cast("double")
    is_valid = (distance > 0) & (distance <= MAX_MILES)
    return trips.withColumns(
        {"minutes": duration_minutes(), "miles": F.when(is_valid, distance)}
    )


def picked_up_before(cutoff: datetime) -> Column:
    """Return a predicate that selects the training period: trips picked up before ``cutoff``."""
    return F.col("pickup_datetime") < timestamp_ntz_literal(cutoff)


def route_key(*extra_cols: Column) -> Column:
    """Return a null-safe hash key of the pickup and dropoff zones, plus any extra columns."""
    return F.xxhash64(
        *(F.coalesce(zone, F.lit(-1)) for zone in ROUTE_COLUMNS), *extra_cols
    )
