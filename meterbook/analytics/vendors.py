"""Vendor time series. Windows run over daily or monthly aggregates, never over individual trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.functions.numbers import from_cents, mean_amount, percentage
from meterbook.functions.periods import to_month_index, year_month
from meterbook.functions.times import pickup_date
from meterbook.operators.enrichment import label
from meterbook.operators.measures import revenue_by, total_revenue
from meterbook.schemas import FILE_MONTH_COLUMNS
from meterbook.sources.dataset import Dataset


def compute_market_share(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute each vendor's daily revenue share and rank, and rank all days by total revenue."""
    vendor_daily_revenue = revenue_by(trips, pickup_date(), "vendor_id")
    # The unpartitioned window is safe because there is only one row per day.
    daily_totals = (
        vendor_daily_revenue.groupBy("pickup_date")
        .agg(F.sum("revenue_cents").alias("day_cents"))
        .withColumn("day_rank", F.rank().over(Window.orderBy(F.desc("day_cents"))))
    )
    vendor_rank_window = Window.partitionBy("pickup_date").orderBy(
        F.desc("revenue_cents")
    )
    return label(
        vendor_daily_revenue.join(daily_totals, "pickup_date", "left"), vendors
    ).select(
        "pickup_date",
        *vendors.columns,
        total_revenue(),
        from_cents("day_cents").alias("day_revenue"),
        percentage("revenue_cents", "day_cents", 5).alias("revenue_share"),
        F.rank().over(vendor_rank_window).alias("vendor_rank"),
        "day_rank",
    )


def compute_revenue_growth(trips: DataFrame) -> DataFrame:
    """Compute each vendor's month-over-month and year-over-year growth by calendar month."""
    monthly_revenue = revenue_by(trips, "vendor_id", *FILE_MONTH_COLUMNS).withColumn(
        "number", to_month_index()
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("number")
    ytd_window = Window.partitionBy("vendor_id", "file_year").orderBy("number")
    revenue_sum = F.sum("revenue_cents")
    with_prior_periods = monthly_revenue.withColumns(
        {
            "month_ago": revenue_sum.over(vendor_window.rangeBetween(-1, -1)),
            "year_ago": revenue_sum.over(vendor_window.rangeBetween(-12, -12)),
            "so_far": revenue_sum.over(ytd_window),
        }
    )
    return with_prior_periods.select(
        "vendor_id",
        year_month(),
        total_revenue(),
        percentage("revenue_cents - month_ago", "month_ago").alias("month_growth"),
        percentage("revenue_cents - year_ago", "year_ago").alias("year_growth"),
        from_cents("so_far").alias("year_to_date"),
    )


def compute_rolling_totals(trips: DataFrame) -> DataFrame:
    """Compute rolling 7-day and 28-day totals for every day from a vendor's first to last trip."""
    vendor_window = Window.partitionBy("vendor_id").orderBy("pickup_date")
    active_days = revenue_by(trips, "vendor_id", pickup_date()).withColumn(
        "until",
        F.coalesce(
            F.date_sub(F.lead("pickup_date").over(vendor_window), 1), "pickup_date"
        ),
    )
    # Fill date gaps: each active day also generates zero-valued rows until the next active day.
    gap_filled_days = active_days.select(
        "*", F.posexplode(F.sequence("pickup_date", "until"))
    ).selectExpr(
        "vendor_id",
        "col AS pickup_date",
        "if(pos = 0, total_trips, 0) AS total_trips",
        "if(pos = 0, revenue_cents, 0) AS revenue_cents",
    )
    rolling_sums = {
        f"{metric}_{window_days}d": F.sum(column).over(
            vendor_window.rowsBetween(1 - window_days, 0)
        )
        for window_days in (7, 28)
        for metric, column in (("trips", "total_trips"), ("revenue", "revenue_cents"))
    }
    return (
        gap_filled_days.withColumns(rolling_sums)
        .drop("revenue_cents")
        .withColumn("avg_fare_28d", mean_amount("revenue_28d", "trips_28d"))
        .withColumns({name: from_cents(name) for name in ("revenue_7d", "revenue_28d")})
    )


def vendor_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's share of daily revenue, with days ranked to show peak travel dates."""
    dataset = Dataset(spark, data_dir)
    return compute_market_share(dataset.trips(), dataset.vendors())


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's month-over-month and year-over-year growth and year-to-date revenue."""
    return compute_revenue_growth(Dataset(spark, data_dir).trips())


def rolling_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's rolling daily metrics, with missing dates filled in."""
    return compute_rolling_totals(Dataset(spark, data_dir).trips())
