"""FIFO queues computed with window functions instead of event-by-event simulation.

Rows arrive in a queue (``joined``), and each service request (``called``) dequeues the oldest row.
A request on an empty queue is lost. Cumulative lost requests equal the running maximum of the
excess of requests over arrivals (Lindley, 1952), so a queue's full history follows from two running
sums and one running maximum. These are computed within time buckets, then offset by the totals of
all preceding buckets.

Skewed keys are safe: each key is partitioned by time bucket, and rows with the same timestamp are
pre-aggregated before the shuffle.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterbook.functions.times import time_bucket_index

# Arrivals and departures are matched within blocks of this many queue positions.
POSITIONS_PER_BLOCK = 2**16
STATE_COLUMNS = ("at", "joined", "called", "served", "waiting", "joined_so_far")


def queue_states(
    events: DataFrame, keys: Sequence[str], bucket_size: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute the queue state for each key at each event timestamp.

    ``events`` has the keys, a timezone-naive timestamp ``at``, and counts of arrivals (``joined``)
    and service requests (``called``), with null treated as 0. The result adds fulfilled requests
    (``served``), queue length (``waiting``) and cumulative arrivals (``joined_so_far``). A request
    can serve an arrival with the same timestamp. Events with a null key or timestamp are filtered
    out, and other columns are dropped.
    """
    if bucket_size < timedelta(seconds=1) or set(keys) & set(STATE_COLUMNS):
        raise ValueError(
            f"a bucket is a second or more, and no key is among {', '.join(STATE_COLUMNS)}"
        )
    aliases = _key_aliases(keys)
    bucket_window = Window.partitionBy(*aliases, "bucket").orderBy("at")
    event_counts = (
        events.dropna(subset=[*keys, "at"])
        .select(
            *(F.col(key).alias(name) for name, key in aliases.items()),
            "at",
            "joined",
            "called",
        )
        .groupBy(*aliases, "at")
        .agg(
            *(
                F.expr(f"ifnull(sum({name}), 0) AS {name}")
                for name in ("joined", "called")
            )
        )
        .withColumn("bucket", time_bucket_index("at", int(bucket_size.total_seconds())))
        .select(
            "*",
            F.sum("joined").over(_cumulative_window(bucket_window)).alias("joins"),
            F.sum(F.expr("called - joined"))
            .over(_cumulative_window(bucket_window))
            .alias("lead"),
        )
        .withColumn(
            "earlier_lead", F.max("lead").over(_preceding_window(bucket_window))
        )
    )

    # This window processes only one row per bucket.
    preceding_buckets = _preceding_window(
        Window.partitionBy(*aliases).orderBy("bucket")
    )
    bucket_offsets = (
        event_counts.groupBy(*aliases, "bucket")
        .agg(
            F.sum("joined").alias("joins"),
            F.expr("sum(called - joined) AS lead"),
            F.max("lead").alias("peak"),
        )
        .select(
            *aliases,
            "bucket",
            "peak",
            F.ifnull(F.sum("joins").over(preceding_buckets), F.lit(0)).alias(
                "start_joins"
            ),
            F.ifnull(F.sum("lead").over(preceding_buckets), F.lit(0)).alias(
                "start_lead"
            ),
        )
        .withColumn(
            "start_lost", F.max(F.expr("start_lead + peak")).over(preceding_buckets)
        )
    )
    # Queue length if all requests at this timestamp were served; negative means requests are lost.
    net_length = F.expr(
        "greatest(0, start_lost, start_lead + earlier_lead) - start_lead - lead"
    )
    return event_counts.join(bucket_offsets, [*aliases, "bucket"]).select(
        *(F.col(name).alias(key) for name, key in aliases.items()),
        "at",
        "joined",
        "called",
        (F.col("called") + F.least(net_length, F.lit(0))).alias("served"),
        F.greatest(net_length, F.lit(0)).alias("waiting"),
        F.expr("start_joins + joins AS joined_so_far"),
    )


def match_fifo(
    states: DataFrame, keys: Sequence[str], block_size: int = POSITIONS_PER_BLOCK
) -> DataFrame:
    """Match arrivals to departures, counting ``rows`` per key, ``joined_at`` and ``served_at``.

    ``states`` is the output of ``queue_states``. Each arrival is counted exactly once, with a null
    ``served_at`` if it is never served. A timestamp pair may be split across several output rows.

    The n-th arrival is the n-th departure, so the arrivals and the departures at a timestamp each
    cover a range of queue positions. The two lists of ranges are merged in blocks of ``block_size``
    positions. There are about as many pairs as timestamps, however many rows share a timestamp.
    """
    aliases = _key_aliases(keys)
    arrivals = (
        "at AS joined_at, NULL AS served_at, joined AS size, joined_so_far AS stop"
    )
    departures = "NULL AS joined_at, at AS served_at, served AS size, joined_so_far - waiting AS stop"
    blocks = f"explode(sequence((stop - size) DIV {block_size}, (stop - 1) DIV {block_size})) AS block"
    ranges = (
        states.select(
            *(F.col(key).alias(name) for name, key in aliases.items()), *STATE_COLUMNS
        )
        .selectExpr(
            *aliases, f"inline(array(struct({arrivals}), struct({departures})))"
        )
        .filter("size > 0")
        .selectExpr("*", blocks)
        .withColumn("stop", F.expr(f"least(stop - block * {block_size}, {block_size})"))
    )
    # Positions just before ``stop`` belong to each side's earliest range ending at or after it.
    desc_window = Window.partitionBy(*aliases, "block").orderBy(F.desc("stop"))
    segments = ranges.select(
        *(F.col(name).alias(key) for name, key in aliases.items()),
        *(
            F.min(ts_col).over(desc_window).alias(ts_col)
            for ts_col in ("joined_at", "served_at")
        ),
        (F.col("stop") - F.lead("stop", 1, 0).over(desc_window)).alias("rows"),
    )
    return segments.filter(F.col("rows") > 0)


def _key_aliases(keys: Sequence[str]) -> dict[str, str]:
    """Map internal aliases to key columns, avoiding name collisions with intermediate columns."""
    return {f"key_{i}": key for i, key in enumerate(keys)}


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
