"""Daily pickup forecasts per zone."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.folders import materialize
from meterbook.functions.times import pickup_date
from meterbook.sources.dataset import Dataset

_ZONE = "pickup_location_id"
_WEEKDAYS = range(7)
# Citywide volume per weekday is the median of this many most recent occurrences with data.
_RECENT_WEEKS = 5
# Half-life of the exponential decay applied to daily counts when computing zone shares.
_HALF_LIFE_DAYS = 90
# Days above this multiple of peak weekday volume (e.g. a resent file) are excluded from shares.
_BURST_FACTOR = 3
# Pseudo-count that shrinks a low-volume zone's weekly seasonality towards the citywide pattern.
_PRIOR_TRIPS = 50


def zone_forecast(trips: DataFrame, start_date: date, days: int = 14) -> DataFrame:
    """Forecast ``days`` days of pickups from trips before ``start_date``, alongside the actuals.

    The forecast is the recent citywide volume for the weekday times the zone's share of it. Most
    zones have few trips per day, so a share over months is far more reliable than the last week.
    Days with no data are treated as missing loads rather than zero demand, and are ignored.
    """
    valid_df = trips.filter(F.col(_ZONE).isNotNull())
    counts_df = materialize(valid_df.groupBy(_ZONE, pickup_date()).count())
    history_df = counts_df.filter(F.col("pickup_date") < start_date)
    weekday = F.weekday("pickup_date")

    volumes = _forecast_city_volumes(history_df)
    zones_df = _weighted_weekday_trips(
        history_df, start_date, _BURST_FACTOR * max(volumes)
    )
    city_totals = zones_df.agg(*(F.sum(F.col("seen")[n]) for n in _WEEKDAYS)).collect()[
        0
    ]
    city_totals = [total or 0.0 for total in city_totals]
    share = F.aggregate("seen", F.lit(0.0), lambda acc, x: acc + x) / (
        sum(city_totals) or 1.0
    )
    seasonality = (F.col("seen")[weekday] + _PRIOR_TRIPS) / (
        share * F.lit(city_totals)[weekday] + _PRIOR_TRIPS
    )

    horizon = F.explode(F.lit([start_date + timedelta(n) for n in range(days)]))
    future_df = zones_df.withColumn("pickup_date", horizon)
    return future_df.join(counts_df, [_ZONE, "pickup_date"], "left").select(
        _ZONE,
        "pickup_date",
        F.coalesce("count", F.lit(0)).alias("actual_trips"),
        (F.lit(volumes)[weekday] * share * seasonality).alias("forecast_trips"),
    )


def _forecast_city_volumes(history_df: DataFrame) -> list[float]:
    """Return the expected citywide trip count for each weekday, starting with Monday."""
    recency_window = Window.partitionBy("weekday").orderBy(F.desc("pickup_date"))
    recent_df = (
        history_df.groupBy(F.weekday("pickup_date").alias("weekday"), "pickup_date")
        .agg(F.sum("count").alias("trips"))
        .withColumn("weeks_ago", F.row_number().over(recency_window))
        .filter(F.col("weeks_ago") <= _RECENT_WEEKS)
    )
    volumes = dict(recent_df.groupBy("weekday").agg(F.median("trips")).collect())
    mean_volume = sum(volumes.values()) / max(len(volumes), 1)
    return [volumes.get(weekday, mean_volume) for weekday in _WEEKDAYS]


def _weighted_weekday_trips(
    history_df: DataFrame, as_of_date: date, max_daily_trips: float
) -> DataFrame:
    """Return each zone's time-decayed trip counts by weekday (``seen``), excluding outlier days."""
    age_days = F.date_diff(F.lit(as_of_date), "pickup_date")
    # Floor the weight so that very old trips still count when there is no newer data.
    weight = F.greatest(F.pow(0.5, age_days / _HALF_LIFE_DAYS), F.lit(1e-12))
    is_normal_day = (
        F.sum("count").over(Window.partitionBy("pickup_date")) <= max_daily_trips
    )
    weighted_df = history_df.withColumn(
        "trips", F.when(is_normal_day, weight * F.col("count")).otherwise(0)
    )
    weekday_sums = [
        F.expr(f"sum(if(weekday(pickup_date) = {n}, trips, 0))") for n in _WEEKDAYS
    ]
    return materialize(
        weighted_df.groupBy(_ZONE).agg(F.array(*weekday_sums).alias("seen"))
    )


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's pickups for the first two weeks of March 2025 from earlier trips."""
    return zone_forecast(Dataset(spark, data_dir).trips(), date(2025, 3, 1))
