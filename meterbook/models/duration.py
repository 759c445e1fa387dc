"""Trip duration prediction from trip distance and features known at pickup."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.models.effects import Effects
from meterbook.models.features import (
    MAX_MINUTES,
    TRAINING_END,
    picked_up_before,
    route_key,
    with_features,
)
from meterbook.schemas import ROUTE_COLUMNS
from meterbook.sources.dataset import Dataset


def fit_duration(features_df: DataFrame) -> Effects:
    """Fit a log-duration model, so distance, traffic and route effects are multiplicative.

    Distance is binned into buckets about 8% wide. Traffic is represented by the hour of day, split
    by weekday and weekend. When the distance is invalid the route must also account for trip
    length, so each route gets a separate effect for that case.
    """
    return Effects.fit(
        features_df.filter(F.col("minutes") <= MAX_MINUTES),
        F.log("minutes"),
        F.expr("coalesce(floor(12 * ln(1 + 2 * miles)), -1)"),
        F.expr("hour(pickup_datetime) + if(weekday(pickup_datetime) < 5, 0, 24)"),
        route_key(F.isnull("miles")),
    )


def predict_durations(
    trips: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on trips before ``training_end`` and predict the duration of later trips in minutes."""
    features_df = with_features(trips)
    is_train = picked_up_before(training_end)
    model = fit_duration(features_df.filter(is_train))
    return model.apply(features_df.filter(~is_train), "log_minutes").selectExpr(
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "trip_distance",
        "minutes AS actual_minutes",
        "exp(log_minutes) AS predicted_minutes",
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict durations for trips from 2025 onward with a model trained on earlier trips."""
    return predict_durations(Dataset(spark, data_dir).trips())
