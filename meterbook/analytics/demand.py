"""Demand analytics: zone metrics, top routes, hourly flows and peak trip concurrency."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.functions.numbers import cents, from_cents
from meterbook.functions.periods import year_month
from meterbook.functions.times import minute_of_day
from meterbook.operators.measures import avg_duration_minutes, total_revenue, totals_by
from meterbook.operators.quantiles import exact_quantiles
from meterbook.operators.staging import filter_known_routes
from meterbook.schemas import FILE_MONTH_COLUMNS, ROUTE_COLUMNS, Table
from meterbook.sources.dataset import Dataset
from meterbook.sources.warehouse import Warehouse

_DAY_START_EXPR = "cast(date(at) AS timestamp_ntz)"

ZONE_MONTHLY_METRICS = Table(
    "marts",
    "zone_monthly_metrics",
    {
        "pickup_location_id": "bigint",
        "total_trips": "bigint",
        "total_revenue": "decimal(20,2)",
        "median_total": "decimal(10,2)",
        "p95_total": "decimal(10,2)",
        "destinations": "bigint",
        "active_days": "bigint",
        "year_month": "string",
    },
    partition_by=("year_month",),
    key=("pickup_location_id", "year_month"),
)


def compute_zone_monthly_metrics(trips: DataFrame) -> DataFrame:
    """Compute monthly metrics per pickup zone, including exact quantiles of the total amount."""
    group_keys = ["pickup_location_id", *FILE_MONTH_COLUMNS]
    # Grouping sets count trips by total amount and by destination in a single scan. Active days
    # are tracked in a day-of-month bitmask to avoid a separate distinct count.
    detail_cols = ["value", "dropoff_location_id"]
    counts = (
        trips.withColumn("value", cents("total_amount"))
        .groupingSets(
            [[*group_keys, col] for col in detail_cols], *group_keys, *detail_cols
        )
        .agg(
            F.expr("if(value IS NULL, 0, count(*)) AS frequency"),
            F.expr("bit_or(shiftleft(1L, day(pickup_datetime))) AS days"),
        )
    )
    summary = exact_quantiles(
        counts,
        group_keys,
        {"median_total": Fraction(1, 2), "p95_total": Fraction(19, 20)},
        F.expr("sum(value * frequency) AS revenue_cents"),
        F.count("dropoff_location_id").alias("destinations"),
        F.bit_count(F.bit_or("days")).cast("bigint").alias("active_days"),
    )
    return summary.select(
        "pickup_location_id",
        year_month(),
        F.col("size").alias("total_trips"),
        total_revenue(),
        *(from_cents(name, 10).alias(name) for name in ("median_total", "p95_total")),
        "destinations",
        "active_days",
    )


def get_top_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top routes by revenue, breaking ties by ascending zone ids."""
    rank_window = Window.partitionBy(*FILE_MONTH_COLUMNS).orderBy(
        F.desc("revenue_cents"), *ROUTE_COLUMNS
    )
    ranked = totals_by(
        filter_known_routes(trips), *FILE_MONTH_COLUMNS, *ROUTE_COLUMNS
    ).withColumn("route_rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("route_rank") <= top_n).select(
        year_month(),
        "route_rank",
        *ROUTE_COLUMNS,
        "total_trips",
        total_revenue(),
        avg_duration_minutes(),
    )


def compute_hourly_zone_flows(trips: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and net inflow by zone, weekday (1 is Monday) and hour."""
    events = trips.selectExpr(
        "stack(2, pickup_location_id, pickup_datetime, true,"
        " dropoff_location_id, dropoff_datetime, false) AS (location_id, moment, is_pickup)"
    )
    return (
        events.filter("location_id IS NOT NULL")
        .groupBy(
            "location_id",
            (F.weekday("moment") + 1).alias("day_of_week"),
            F.hour("moment").alias("hour_of_day"),
        )
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per pickup date and when it is first reached.

    Concurrency is a global running sum of start and end events. To keep window partitions small,
    it is computed at three levels: timestamps within a minute, minutes within a day, and days.
    This works because the position of an interval's peak is independent of its starting offset.
    """
    deltas = (
        trips.selectExpr(
            "stack(2, pickup_datetime, 1, dropoff_datetime, 0) AS (at, is_start)"
        )
        .groupBy("at")
        .agg(F.sum("is_start").alias("starts"), F.expr("sum(2 * is_start - 1) AS net"))
    )
    timestamp_stats = deltas.withColumns(
        {
            "day": F.col("at").cast("date"),
            "minute": minute_of_day("at"),
            "peak": F.col("net"),
            "ended_at_midnight": F.expr(f"if(at = {_DAY_START_EXPR}, starts - net, 0)"),
        }
    )
    daily_stats = _merge_interval_summaries(
        _merge_interval_summaries(timestamp_stats, ["day", "minute"], "at"),
        ["day"],
        "minute",
    )
    # The unpartitioned window is safe because there is only one row per day.
    opening_count = F.sum("net").over(Window.orderBy("day")) - F.col("net")
    return (
        daily_stats.withColumn("before", opening_count)
        .filter("starts > 0")
        .selectExpr(
            "*",
            "before - ended_at_midnight AS carried_over",
            "before + peak AS highest",
        )
        .selectExpr(
            "day AS pickup_date",
            "greatest(highest, carried_over) AS peak_trips",
            f"if(highest > carried_over, at, {_DAY_START_EXPR}) AS peak_at",
            "carried_over",
        )
    )


def _merge_interval_summaries(
    intervals: DataFrame, group_keys: list[str], order_col: str
) -> DataFrame:
    """Merge consecutive intervals, each summarized by net change and peak relative to its start."""
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    adjusted_peak = F.sum("net").over(running_window) - F.col("net") + F.col("peak")
    return (
        intervals.withColumn("level", adjusted_peak)
        .groupBy(*group_keys)
        .agg(
            F.max("level").alias("peak"),
            F.expr("min_by(at, (-level, at)) AS at"),
            *(
                F.sum(name).alias(name)
                for name in ("net", "starts", "ended_at_midnight")
            ),
        )
    )


def zone_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the mart of metrics by pickup zone and month."""
    warehouse = Warehouse.temporary(spark)
    metrics = compute_zone_monthly_metrics(Dataset(spark, data_dir).trips())
    warehouse.replace(ZONE_MONTHLY_METRICS, metrics)
    return warehouse.read(ZONE_MONTHLY_METRICS).select(*metrics.columns)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue for each month."""
    return get_top_routes(Dataset(spark, data_dir).trips())


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups, dropoffs and net inflow of cabs by zone, weekday and hour."""
    return compute_hourly_zone_flows(Dataset(spark, data_dir).trips())


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of concurrent trips, a proxy for fleet size."""
    return compute_daily_peak_concurrency(Dataset(spark, data_dir).trips())
