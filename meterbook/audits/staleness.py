"""Audits of incremental updates, which skip dates before the mart's high watermark."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.folders import materialize
from meterbook.functions.numbers import from_cents
from meterbook.functions.periods import Month, is_in_months
from meterbook.functions.times import pickup_date
from meterbook.operators.deliveries import distinct_months
from meterbook.operators.measures import revenue_by
from meterbook.operators.staging import is_valid, valid_trips
from meterbook.schemas import DAILY_METRICS
from meterbook.sources.dataset import Dataset


def _get_latest_pickup_date(trips: DataFrame, months: Sequence[Month]) -> date | None:
    """Return the latest pickup date, or None if there are no trips.

    The last month almost always contains it, so scan backwards, doubling the batch each time.
    """
    batch_size = 1
    while months:
        months, batch = months[:-batch_size], months[-batch_size:]
        if (
            max_date := trips.filter(is_in_months(batch))
            .agg(F.max(pickup_date()))
            .collect()[0][0]
        ):
            return max_date
        batch_size *= 2
    return None


def find_stale_rows(raw: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the vendor-days left stale by an incremental update after loading ``incoming``.

    Only reloaded months can differ from a full refresh, so only those are aggregated.
    """
    loaded = valid_trips(raw)
    watermark = _get_latest_pickup_date(loaded, distinct_months(raw))
    replaced = loaded.filter(is_in_months(distinct_months(incoming)))
    trips_by_side = {"mart": replaced, "true": valid_trips(incoming)}
    mart_metrics, expected_metrics = (
        revenue_by(trips, "vendor_id", pickup_date()).selectExpr(
            *DAILY_METRICS.key,
            f"total_trips AS {side}_trips",
            f"revenue_cents AS {side}_revenue",
        )
        for side, trips in trips_by_side.items()
    )
    metric_cols = [
        f"{side}_{metric}" for side in trips_by_side for metric in ("trips", "revenue")
    ]
    compared = (
        mart_metrics.unionByName(expected_metrics, allowMissingColumns=True)
        .groupBy(*DAILY_METRICS.key)
        .agg(*(F.max(name).alias(name) for name in metric_cols))
    )
    is_recomputed = (
        F.lit(True) if watermark is None else F.col("pickup_date") >= watermark
    )
    status = (
        F.when(F.isnull("true_trips"), "orphan")
        .when(is_recomputed, None)
        .when(F.isnull("mart_trips"), "missing")
        .when(
            F.expr("mart_trips <> true_trips OR mart_revenue <> true_revenue"),
            "different",
        )
    )
    return (
        compared.select(*DAILY_METRICS.key, status.alias("status"), *metric_cols)
        .filter("status IS NOT NULL")
        .withColumns(
            {name: from_cents(name) for name in ("mart_revenue", "true_revenue")}
        )
    )


def reconstruct_update_history(raw: DataFrame) -> DataFrame:
    """Return, for each load date, what the daily mart's incremental update wrote and missed.

    Runs do not need to be replayed. A run's watermark (``mark``) is the latest pickup date of
    earlier loads and never decreases, so rows are included if their date is at or after the
    watermark on arrival, and are otherwise missed for good. A run rewrites only the existing
    keys whose date equals the watermark.
    """
    # Keep invalid rows under a null day so that a run with no valid rows still appears.
    day = F.when(is_valid(), F.expr("date(tpep_pickup_datetime)")).alias("day")
    run_date = F.expr("date(loaded_at) AS run_date")
    load_counts = materialize(raw.groupBy(run_date, "vendorid", day).count())
    # An unpartitioned window is safe here because there is only one row per load date.
    window = Window.orderBy("run_date")
    runs = (
        load_counts.groupBy("run_date")
        .agg(F.max("day").alias("latest"))
        .select(
            "run_date",
            F.max("latest")
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("mark"),
        )
    )
    first_run = F.min("run_date").over(Window.partitionBy("vendorid", "day"))
    valid_counts = load_counts.filter("day IS NOT NULL").withColumn(
        "first_run", first_run
    )

    is_included = "(mark IS NULL OR day >= mark)"
    added = (
        valid_counts.join(runs, "run_date")
        .groupBy("run_date")
        .agg(
            F.expr(f"count_if({is_included} AND first_run = run_date)").alias(
                "new_rows"
            ),
            F.expr(f"sum(if({is_included}, count, 0))").alias("taken"),
            F.expr(f"sum(if({is_included}, 0, count))").alias("missed"),
        )
    )
    keys = valid_counts.filter("first_run = run_date").selectExpr(
        "day AS mark", "first_run"
    )
    rewritten = (
        runs.join(keys, "mark")
        .filter("first_run < run_date")
        .groupBy("run_date")
        .agg(F.count("*").alias("old_rows"))
    )
    history = (
        runs.join(added, "run_date", "left")
        .join(rewritten, "run_date", "left")
        .fillna(0)
    )
    return history.select(
        "run_date",
        "mark",
        F.expr("new_rows + old_rows AS rows_written"),
        F.sum("new_rows").over(window).alias("mart_rows"),
        F.sum("taken").over(window).alias("mart_trips"),
        F.sum("missed").over(window).alias("missed_trips"),
    )


def stale_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart rows that an incremental run on the incoming files leaves stale."""
    dataset = Dataset(spark, data_dir)
    return find_stale_rows(dataset.raw(), dataset.offered())


def replay_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's load history, with the trips each daily mart update missed."""
    return reconstruct_update_history(Dataset(spark, data_dir).raw())
