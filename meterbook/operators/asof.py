"""As-of joins: match each row to the nearest earlier or later row with the same join keys."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.times import time_bucket_index


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    direction: Literal["forward", "backward"] = "forward",
    bucket: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Left-join each left row to the non-key columns of the nearest right row with equal keys.

    'forward' matches the earliest right row at or after the left timestamp, and 'backward' the
    latest at or before it, with no limit on the gap. Timestamps are timezone-naive. Ties are broken
    by the remaining right columns: the minimum going forward, the maximum going backward. Null keys
    and timestamps never match, and unmatched left rows get nulls.

    To avoid skew, rows are partitioned by key and time ``bucket`` rather than by key alone. Both
    sides are sorted together within each bucket, which is seeded with the nearest right row from
    the buckets beyond it; computing the seeds needs only one row per bucket. Right rows with the
    same key and timestamp are deduplicated before the shuffle. If very many left rows may share a
    timestamp, pre-aggregate them into counts.
    """
    if direction not in ("forward", "backward") or bucket < timedelta(seconds=1):
        raise ValueError(
            "the direction is 'forward' or 'backward', and a bucket a second or more"
        )
    right_cols = [
        right_time,
        *(name for name in right.columns if name not in {*keys, right_time}),
    ]
    if conflicts := set(right_cols) & set(left.columns):
        raise ValueError(f"both sides have the column {', '.join(sorted(conflicts))}")
    nearest, sort_order = (F.min, F.desc) if direction == "forward" else (F.max, F.asc)
    # A plain timestamp allows hash aggregation, whereas a struct forces sort-based aggregation.
    is_time_only = len(right_cols) == 1
    match = F.col(right_time) if is_time_only else F.struct(*right_cols)
    key_names = [f"key_{i}" for i in range(len(keys))]
    key_cols = [
        F.col(key).alias(name) for key, name in zip(keys, key_names, strict=True)
    ]
    bucket_col = time_bucket_index("at", int(bucket.total_seconds())).alias("bucket")

    left_df = left.select(
        *key_cols, F.col(left_time).alias("at"), F.struct("*").alias("row")
    )
    right_df = right.dropna(subset=[*keys, right_time])
    right_df = right_df.select(
        *key_cols, F.col(right_time).alias("at"), match.alias("match")
    )
    deduped_df = right_df.groupBy(*key_names, "at").agg(nearest("match").alias("match"))
    events_df = left_df.unionByName(deduped_df, allowMissingColumns=True).select(
        "*", bucket_col
    )

    # Aggregate each side separately so that map-side partial aggregation keeps the shuffle small.
    left_buckets_df = left_df.groupBy(*key_names, bucket_col).agg(
        F.lit(None).alias("own")
    )
    right_buckets_df = right_df.groupBy(*key_names, bucket_col).agg(
        nearest("match").alias("own")
    )
    bucket_window = Window.partitionBy(*key_names).orderBy(sort_order("bucket"))
    seeds_df = (
        right_buckets_df.union(left_buckets_df.filter("bucket IS NOT NULL"))
        .groupBy(*key_names, "bucket")
        .agg(nearest("own").alias("own"))
        .withColumn(
            "match",
            nearest("own").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("own")
    )
    # Seed rows sort first, and right rows sort before left rows with the same timestamp.
    sort_keys = F.isnotnull("at"), sort_order("at"), F.isnotnull("row")
    running_window = Window.partitionBy(*key_names, "bucket").orderBy(*sort_keys)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        events_df.unionByName(seeds_df, allowMissingColumns=True)
        .select("row", nearest("match").over(running_window).alias("match"))
        .filter("row IS NOT NULL")
        .select(
            "row.*", F.col("match").alias(right_time) if is_time_only else "match.*"
        )
    )
