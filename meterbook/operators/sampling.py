"""Fixed-size stratified sampling that scales to large strata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.folders import materialize
from meterbook.operators.joins import null_safe_join

_BUCKETS = 4096


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum without replacement.

    Adds ``stratum_rows`` and ``weight``. Uses systematic sampling: rows are logically ordered by
    a hash of their values, and evenly spaced positions are selected from a random offset. Every
    row in a stratum, including duplicates, is equally likely to be selected. The sample depends
    only on the data and the seed, not on partitioning.

    No stratum is fully sorted: one scan counts the rows per hash bucket, and a second keeps only
    the buckets that contain a sampled position.
    """
    hashed = df.withColumn("hash", F.xxhash64(F.lit(seed), *df.columns))
    hashed = hashed.withColumn("bucket", F.pmod("hash", F.lit(_BUCKETS)))
    bucket_keys = [*strata, "bucket"]

    stratum_window = Window.partitionBy(*strata).orderBy("bucket")
    full_window = stratum_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = (
        hashed.groupBy(*bucket_keys)
        .count()
        .withColumns(
            {
                "before": F.sum("count").over(stratum_window) - F.col("count"),
                "stratum_rows": F.sum("count").over(full_window),
            }
        )
        .withColumn("drawn", F.least("stratum_rows", F.lit(sample_size)))
        .withColumn("start", F.pmod(F.xxhash64(F.lit(seed), *strata), "stratum_rows"))
    )
    # Number of sampled positions among the ``count`` rows starting at offset ``before``.
    num_sampled = F.expr(
        "((before + count) * drawn + start) div stratum_rows"
        " - (before * drawn + start) div stratum_rows"
    )
    sampled_buckets = materialize(buckets.filter(num_sampled > 0).drop("count"))

    bucket_window = Window.partitionBy(*bucket_keys).orderBy("hash", *df.columns)
    return (
        null_safe_join(hashed, sampled_buckets, bucket_keys)
        .groupBy(*hashed.columns, "before", "stratum_rows", "drawn", "start")
        .count()
        .withColumn(
            "before",
            F.col("before") + F.sum("count").over(bucket_window) - F.col("count"),
        )
        .withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), num_sampled.cast("int")))
        )
        .select(*df.columns, "stratum_rows", F.expr("stratum_rows / drawn AS weight"))
    )
