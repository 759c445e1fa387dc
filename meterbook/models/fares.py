"""Tariffs estimated from historical trips: a base fare plus per-mile and per-minute rates."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import materialize, materialized
from meterbook.models.features import (
    MAX_FARE,
    MAX_MINUTES,
    TRAINING_END,
    picked_up_before,
    with_features,
)
from meterbook.sources.dataset import Dataset

# Residual scale in dollars for each refit, which downweights trips far from the previous fit.
_TOLERANCES = (4.0, 1.0)
# Rate codes with fewer trips than this fall back to the common tariff.
_MIN_TRIPS = 10
# Ridge penalty that keeps the slopes finite when distance or duration has zero variance.
_RIDGE = 1e-3

_MILES = "coalesce(miles, 0)"
_MINUTES = f"least(minutes, {MAX_MINUTES})"


class Tariffs(NamedTuple):
    """Per-rate-code (``own``) and pooled (``common``) prices, with and without a valid distance."""

    prices: DataFrame

    @classmethod
    def fit(cls, features_df: DataFrame) -> "Tariffs":
        """Fit by iteratively reweighted least squares, downweighting outliers such as overcharges.

        Trips are scanned once and aggregated into bins of half a mile, two minutes and one dollar.
        """
        valid_df = features_df.filter(
            f"fare_amount > 0 AND fare_amount <= {MAX_FARE} AND minutes <= {MAX_MINUTES}"
        )
        bin_widths = {"miles": 0.5, "minutes": 2, "fare_amount": 1}
        means = [F.avg(F.col(name).cast("double")).alias(name) for name in bin_widths]
        bins = [F.floor(F.col(name) / width) for name, width in bin_widths.items()]
        binned_df = valid_df.groupBy("ratecode_id", *bins).agg(
            F.count("*").alias("trips"), *means
        )
        binned_df = binned_df.select("ratecode_id", "trips", *bin_widths)
        with materialized(features_df.sparkSession, binned_df) as binned_df:
            model = cls(_fit_least_squares(binned_df, "trips"))
            for tolerance in _TOLERANCES:
                weight_expr = (
                    f"trips / (1 + pow((fare_amount - fitted) / {tolerance}, 2))"
                )
                model = cls(
                    _fit_least_squares(model.apply(binned_df, "fitted"), weight_expr)
                )
        return model

    def apply(
        self, features_df: DataFrame, output_col: str, by_ratecode: bool = True
    ) -> DataFrame:
        """Add the expected fare as ``output_col``.

        Uses the common tariff if the rate code has no tariff or ``by_ratecode`` is false.
        """
        joined_df, fare_exprs = features_df, []
        for kind in ("own", "common") if by_ratecode else ("common",):
            prices_df = self.prices.filter(F.col("kind") == kind)
            prices_df = prices_df.toDF(
                *(f"{kind}_{name}" for name in prices_df.columns)
            )
            join_condition = f"{kind}_measured = (miles IS NOT NULL)"
            if kind == "own":
                join_condition += " AND own_ratecode_id <=> ratecode_id"
            joined_df = joined_df.join(prices_df, F.expr(join_condition), "left")
            fare_exprs.append(
                f"{kind}_base + {kind}_mile * {_MILES} + {kind}_minute * {_MINUTES}"
            )
        fare_expr = (
            f"greatest(coalesce({', '.join(fare_exprs)}, 0D), 0D) AS {output_col}"
        )
        return joined_df.selectExpr(*features_df.columns, fare_expr)


def _fit_least_squares(binned_df: DataFrame, weight_expr: str) -> DataFrame:
    """Regress the fare ``y`` on miles ``x`` and minutes ``t``, per rate code and pooled."""
    points_df = binned_df.selectExpr(
        "ratecode_id",
        "miles IS NOT NULL AS measured",
        "trips",
        f"{weight_expr} AS w",
        f"{_MILES} AS x",
        f"{_MINUTES} AS t",
        "fare_amount AS y",
    )
    products = ["xx", "xt", "tt", "xy", "ty"]
    moments_df = (
        points_df.rollup("measured", "ratecode_id")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'own' WHEN 1 THEN 'common' END AS kind"
            ),
            F.sum("trips").alias("trips"),
            *(
                F.expr(f"sum(w * {' * '.join(m)}) / sum(w) AS {m}")
                for m in [*"xty", *products]
            ),
        )
        .filter(f"kind = 'common' OR kind = 'own' AND trips >= {_MIN_TRIPS}")
    )
    covariances = {
        a + b: F.expr(f"{a}{b} - {a} * {b} + {_RIDGE if a == b else 0}")
        for a, b in products
    }
    slopes = {
        "mile": F.expr("(xy * tt - ty * xt) / (xx * tt - xt * xt)"),
        "minute": F.expr("(ty * xx - xy * xt) / (xx * tt - xt * xt)"),
    }
    slopes_df = moments_df.withColumns(covariances).withColumns(slopes)
    intercept = "y - mile * x - minute * t AS base"
    return materialize(
        slopes_df.selectExpr("kind", "measured", "ratecode_id", intercept, *slopes)
    )


def expected_fares(
    trips: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Fit tariffs before ``training_end`` and return each later trip's expected fare and excess."""
    features_df = with_features(trips.filter("fare_amount IS NOT NULL"))
    is_train = picked_up_before(training_end)
    priced_df = Tariffs.fit(features_df.filter(is_train)).apply(
        features_df.filter(~is_train), "expected_fare"
    )
    return priced_df.selectExpr(
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "fare_amount",
        "expected_fare",
        "fare_amount - expected_fare AS excess",
    )


def predict_expected_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for trips from 2025 onward based on earlier trips, to detect overcharging."""
    return expected_fares(Dataset(spark, data_dir).trips())
