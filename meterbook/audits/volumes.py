"""Time series audits: vendor reporting gaps, daily volume anomalies and price drift.

Trips are pre-aggregated by day or by amount, so window functions only process those counts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.folders import materialize
from meterbook.functions.numbers import cents
from meterbook.functions.periods import year_month
from meterbook.functions.times import pickup_date
from meterbook.operators.enrichment import label
from meterbook.operators.joins import null_safe_join
from meterbook.operators.quantiles import histogram
from meterbook.schemas import FILE_MONTH_COLUMNS
from meterbook.sources.dataset import Dataset

_BASELINE_WEEKS = 8
_MIN_BASELINE_DAYS = 4


def find_reporting_gaps(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return each vendor's date ranges with no trips, with the other vendors' trip count in each.

    If the other vendors have no trips either, a load is missing; otherwise it is a vendor outage.
    """
    vendor_trips = trips.filter("vendor_id IS NOT NULL")
    daily_counts = materialize(vendor_trips.groupBy("vendor_id", pickup_date()).count())
    next_date = F.lead("pickup_date").over(
        Window.partitionBy("vendor_id").orderBy("pickup_date")
    )
    gaps = daily_counts.select(
        "vendor_id",
        F.date_add("pickup_date", 1).alias("gap_start"),
        F.date_sub(next_date, 1).alias("gap_end"),
    )
    missing_dates = gaps.filter("gap_start <= gap_end").withColumn(
        "pickup_date", F.explode(F.sequence("gap_start", "gap_end"))
    )
    daily_totals = daily_counts.groupBy("pickup_date").agg(
        F.sum("count").alias("trips")
    )
    return (
        label(missing_dates.join(daily_totals, "pickup_date", "left"), vendors)
        .groupBy("vendor_id", "vendor_name", "gap_start", "gap_end")
        .agg(
            F.count("*").cast("int").alias("gap_days"),
            F.expr("sum(coalesce(trips, 0))").alias("other_trips"),
        )
    )


def detect_volume_anomalies(trips: DataFrame) -> DataFrame:
    """Compare each day's trip count with the same weekday's median over the prior eight weeks."""
    daily_counts = materialize(trips.groupBy(pickup_date()).count())
    span = daily_counts.agg(
        F.min("pickup_date").alias("first"), F.max("pickup_date").alias("last")
    )
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("pickup_date"))
    baseline_window = (
        Window.partitionBy(F.weekday("pickup_date"))
        .orderBy("pickup_date")
        .rowsBetween(-_BASELINE_WEEKS, -1)
    )
    # Average the two middle values of the sorted counts; they coincide if the length is odd.
    median = "(weeks[(size(weeks) - 1) div 2] + weeks[size(weeks) div 2]) / 2"
    baseline = f"if(size(weeks) >= {_MIN_BASELINE_DAYS}, {median}, NULL)"
    return (
        calendar.join(daily_counts, "pickup_date", "left")
        .withColumn(
            "weeks", F.sort_array(F.collect_list("count").over(baseline_window))
        )
        .selectExpr(
            "pickup_date",
            "coalesce(count, 0) AS total_trips",
            f"cast({baseline} AS decimal(20,1)) AS baseline",
        )
        .withColumn(
            "verdict",
            F.when(F.isnull("baseline"), "unknown")
            .when(F.expr("total_trips < 0.5 * baseline"), "low")
            .when(F.expr("total_trips > 1.5 * baseline"), "high")
            .otherwise("normal"),
        )
    )


def compute_price_drift(trips: DataFrame) -> DataFrame:
    """Compute each vendor's exact month-over-month Kolmogorov-Smirnov distance of trip totals."""
    amount_counts = materialize(
        histogram(
            trips, ["vendor_id", *FILE_MONTH_COLUMNS], cents("total_amount")
        ).select("vendor_id", year_month(), "value", "frequency")
    )
    month_window = Window.partitionBy("vendor_id").orderBy("year_month")
    month_pairs = (
        amount_counts.groupBy("vendor_id", "year_month")
        .agg(F.sum("frequency").alias("total_trips"))
        .select(
            "vendor_id",
            "year_month",
            F.lag("year_month").over(month_window).alias("previous_month"),
            "total_trips",
            F.lag("total_trips").over(month_window).alias("previous_trips"),
        )
        .filter("previous_month IS NOT NULL")
    )
    pair_sides = month_pairs.withColumn(
        "side", F.explode(F.array("year_month", "previous_month"))
    )
    paired_counts = null_safe_join(
        amount_counts.withColumnRenamed("year_month", "side"),
        pair_sides,
        ["vendor_id", "side"],
    )
    cdf_window = Window.partitionBy(*month_pairs.columns).orderBy("value")
    current_cdf, previous_cdf = (
        F.sum(F.expr(f"if(side = {month}, frequency, 0)")).over(cdf_window)
        / F.col(total)
        for month, total in (
            ("year_month", "total_trips"),
            ("previous_month", "previous_trips"),
        )
    )
    distances = paired_counts.withColumn("distance", F.abs(current_cdf - previous_cdf))
    return distances.groupBy(*month_pairs.columns).agg(F.max("distance").alias("drift"))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a vendor reported no trips."""
    dataset = Dataset(spark, data_dir)
    return find_reporting_gaps(dataset.trips(), dataset.vendors())


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts, flagging those far from the recent baseline for that weekday."""
    return detect_volume_anomalies(Dataset(spark, data_dir).trips())


def fare_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month drift in each vendor's distribution of trip totals."""
    return compute_price_drift(Dataset(spark, data_dir).trips())
