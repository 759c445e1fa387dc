"""Estimated wait times from a dropoff to the next pickup in the same zone."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import materialize
from meterbook.functions.times import seconds_between
from meterbook.operators.asof import asof_join
from meterbook.operators.quantiles import exact_quantiles
from meterbook.operators.queues import match_fifo, queue_states
from meterbook.sources.dataset import Dataset

# The hour with the lowest demand, used as the boundary between shift dates.
SHIFT_CHANGE_HOUR = 4

_QUEUE_KEYS = ["location_id", "shift_date"]
_ZONE_HOUR_KEYS = ["location_id", "hour_of_day"]
_WAIT_QUANTILES = {
    "median_wait_seconds": Fraction(1, 2),
    "p90_wait_seconds": Fraction(9, 10),
}


def compute_fare_waits(trips: DataFrame) -> DataFrame:
    """Count ``dropoffs`` per zone and timestamp and add ``wait_seconds`` until the next pickup.

    The matched pickup can be from any vendor, can be simultaneous or months later, and can match
    multiple dropoffs. Waits are truncated to whole seconds and are null if no pickup follows.
    """
    dropoffs = (
        trips.filter("dropoff_location_id IS NOT NULL")
        .groupBy(F.col("dropoff_location_id").alias("location_id"), "dropoff_datetime")
        .agg(F.count("*").alias("dropoffs"))
    )
    pickups = trips.selectExpr("pickup_location_id AS location_id", "pickup_datetime")
    with_next_pickup = asof_join(
        dropoffs, pickups, ["location_id"], "dropoff_datetime", "pickup_datetime"
    )
    return with_next_pickup.withColumn(
        "wait_seconds", seconds_between("dropoff_datetime", "pickup_datetime")
    )


def aggregate_waits_by_zone_hour(trips: DataFrame) -> DataFrame:
    """Aggregate dropoffs, unserved dropoffs and exact wait quantiles by zone and hour of day."""
    return _aggregate_by_zone_hour(compute_fare_waits(trips))


def compute_zone_queue_states(
    trips: DataFrame, shift_change_hour: int = SHIFT_CHANGE_HOUR
) -> DataFrame:
    """Model each zone as a FIFO queue in which a dropoff enqueues a cab and a pickup dequeues one.

    The output schema is that of ``queue_states``. Cabs still waiting at the shift change are
    discarded, so each ``shift_date`` starts with an empty queue.
    """
    event_structs = (
        "struct(dropoff_location_id AS location_id, dropoff_datetime AS at, 1 AS joined)",
        "struct(pickup_location_id AS location_id, pickup_datetime AS at, 0 AS joined)",
    )
    events = trips.selectExpr(f"inline(array({', '.join(event_structs)}))")
    shift_date_expr = f"date(at - INTERVAL {shift_change_hour:d} HOURS) AS shift_date"
    return queue_states(
        events.selectExpr("*", "1 - joined AS called", shift_date_expr), _QUEUE_KEYS
    )


def aggregate_queues_by_zone_hour(
    trips: DataFrame, shift_change_hour: int = SHIFT_CHANGE_HOUR
) -> DataFrame:
    """Aggregate waits like ``aggregate_waits_by_zone_hour``, but with one-to-one FIFO matching.

    This accounts for queue length: frequent pickups can still mean a long wait if many cabs are
    ahead. Also returns hourly ``pickups``, ``pickups_without_cab`` (pickups with no queued cab
    available) and ``longest_line`` (the maximum queue length after any event timestamp).
    """
    states = materialize(compute_zone_queue_states(trips, shift_change_hour))
    waits = match_fifo(states, _QUEUE_KEYS).select(
        "location_id",
        F.col("joined_at").alias("dropoff_datetime"),
        F.col("rows").alias("dropoffs"),
        seconds_between("joined_at", "served_at").alias("wait_seconds"),
    )
    demand = states.groupBy("location_id", F.hour("at").alias("hour_of_day")).agg(
        F.sum("called").alias("pickups"),
        F.expr("sum(called - served) AS pickups_without_cab"),
        F.max("waiting").alias("longest_line"),
    )
    waits_with_demand = _aggregate_by_zone_hour(waits).join(
        demand, _ZONE_HOUR_KEYS, "right"
    )
    return waits_with_demand.fillna(0, ["dropoffs", "unserved"])


def _aggregate_by_zone_hour(waits: DataFrame) -> DataFrame:
    wait_histogram = (
        waits.withColumn("hour_of_day", F.hour("dropoff_datetime"))
        .groupBy(*_ZONE_HOUR_KEYS, F.col("wait_seconds").alias("value"))
        .agg(F.sum("dropoffs").alias("dropoffs"))
        .withColumn("frequency", F.expr("if(value IS NULL, 0, dropoffs)"))
    )
    summary = exact_quantiles(
        wait_histogram,
        _ZONE_HOUR_KEYS,
        _WAIT_QUANTILES,
        F.sum("dropoffs").alias("dropoffs"),
    )
    return summary.selectExpr(
        *_ZONE_HOUR_KEYS, "dropoffs", "dropoffs - size AS unserved", *_WAIT_QUANTILES
    )


def next_fare_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait times from a dropoff to the next pickup in its zone, by zone and hour of day."""
    return aggregate_waits_by_zone_hour(Dataset(spark, data_dir).trips())


def cab_rank_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait times, queue lengths and cab shortages by zone and hour, assuming FIFO queues."""
    return aggregate_queues_by_zone_hour(Dataset(spark, data_dir).trips())
