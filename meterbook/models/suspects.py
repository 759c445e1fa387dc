"""Anomaly scoring for trips, to detect data errors that pass the validation filters."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.numbers import isolate_codegen
from meterbook.models.duration import fit_duration
from meterbook.models.effects import Effects
from meterbook.models.fares import Tariffs
from meterbook.models.features import route_key, with_features
from meterbook.operators.quantiles import exact_quantiles, histogram
from meterbook.schemas import CHARGES, ROUTE_COLUMNS
from meterbook.session import run_concurrently
from meterbook.sources.dataset import Dataset

_TOTAL_CHARGES = " + ".join(f"coalesce({charge}, 0)" for charge in CHARGES)

# Anomaly reason -> (signed signal expression, minimum scale). The minimum keeps signals with
# near-zero variance from turning a difference of a few cents into a high score.
_ANOMALY_SIGNALS = {
    "fare": ("asinh(fare_amount / 2) - asinh(expected_fare / 2)", 0.1),
    "duration": ("ln(minutes) - log_minutes", 0.1),
    "distance": ("ln(trip_distance + 0.05) - log_miles", 0.1),
    "total": (f"asinh(total_amount - ({_TOTAL_CHARGES}))", 0.4),
    "tip": ("asinh(try_divide(tip_amount, abs(fare_amount)))", 0.2),
    "passengers": (
        "double(if(passenger_count < 0, passenger_count - 7, passenger_count))",
        1.5,
    ),
}
_QUARTILES = {"low": Fraction(1, 4), "usual": Fraction(1, 2), "high": Fraction(3, 4)}
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Return each trip's anomaly ``score`` and its ``reason``. Scores above 5 warrant review.

    The fare is compared with its tariff, the duration with the distance and traffic, the
    distance with the route, and the total with its charges. Each signal is converted to a robust
    z-score using its median and IQR, and the largest absolute value is the score. Anomalies are
    rare, so the baselines are fitted on the same trips that are scored.
    """
    signals_df = _with_anomaly_signals(with_features(trips))
    values_df = signals_df.select(F.posexplode(F.array(*_ANOMALY_SIGNALS))).filter(
        "col IS NOT NULL"
    )
    histogram_df = histogram(values_df, ["pos"], F.rint(F.col("col") * 100) / 100)
    quartile_rows = exact_quantiles(histogram_df, ["pos"], _QUARTILES).collect()
    quartiles = {row.pos: (row.low, row.usual, row.high) for row in quartile_rows}

    z_scores = []
    for pos, (reason, (_, min_scale)) in enumerate(_ANOMALY_SIGNALS.items()):
        q1, median, q3 = quartiles.get(pos, (0.0, 0.0, 0.0))
        scale = max((q3 - q1) / _IQR_PER_STDDEV, min_scale)
        z_scores.append(F.abs(F.col(reason) - median) / scale)
    score = F.greatest(*z_scores)
    reasons = (
        F.when(z == score, reason)
        for z, reason in zip(z_scores, _ANOMALY_SIGNALS, strict=True)
    )
    return signals_df.select(
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_COLUMNS,
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
        score.alias("score"),
        F.coalesce(*reasons).alias("reason"),
    )


def _with_anomaly_signals(features_df: DataFrame) -> DataFrame:
    fit_tasks = {
        "expected_fare": lambda: Tariffs.fit(features_df),
        "log_minutes": lambda: fit_duration(features_df),
        "log_miles": lambda: Effects.fit(
            features_df, F.log(F.col("miles") + 0.05), route_key()
        ),
    }
    models = run_concurrently(features_df.sparkSession, fit_tasks.values())
    predictions_df = features_df
    for output_col, model in zip(fit_tasks, models, strict=True):
        predictions_df = model.apply(predictions_df, output_col)
    return predictions_df.withColumns(
        {
            reason: isolate_codegen(expr)
            for reason, (expr, _) in _ANOMALY_SIGNALS.items()
        }
    )


def score_suspect_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every valid trip so that meter faults can be investigated."""
    return score_anomalies(Dataset(spark, data_dir).trips())
