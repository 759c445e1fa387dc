"""Test the models on small synthetic datasets against hand-computed results."""

import math

import pytest
from pyspark.sql import functions as F

from meterbook.models import duration, fares, ratecodes, segments, suspects, tipping
from meterbook.models.effects import Effects
from tests.support import as_dict, trip, make_valid_trips_df

# Same weekday (Friday) and hour as the training trips.
HOLDOUT_PICKUP = "2025-01-10 10:00"


def make_metered_and_flat_fare_trips():
    """Yield trips for rate code 1 ($3 + $2.50/mile + $0.50/minute) and rate code 2 (flat $70)."""
    for miles in (1.0, 3.0, 5.0, 7.0):
        for minutes in (4, 12, 20):
            fare = 3 + 2.5 * miles + 0.5 * minutes
            yield trip(minutes=minutes, trip_distance=miles, fare_amount=fare)
            yield trip(
                minutes=minutes, trip_distance=miles, fare_amount=70.0, ratecodeid=2.0
            )


def test_effects_are_additive_and_shrunk_towards_zero(spark):
    schema = "main int, other int, y double"
    train_rows = [(1, 1, 10.0), (1, 1, 10.0), (1, 2, 10.0), (2, 2, 20.0), (2, 1, None)]
    model = Effects.fit(
        spark.createDataFrame(train_rows, schema), *map(F.col, ["y", "main", "other"])
    )
    test_df = spark.createDataFrame(
        [(1, 1), (2, 2), (9, 1), (9, 9)], "main int, other int"
    )
    # The mean is 12.5. Effects are -7.5 / 6 and 7.5 / 4 for `main`, -2.5 / 5 and 4.375 / 5 for `other`.
    assert as_dict(model.apply(test_df, "y"), "main", "other", "y") == pytest.approx(
        {(1, 1): 10.75, (2, 2): 15.25, (9, 1): 12.0, (9, 9): 12.5}
    )


def test_distance_band_durations_shrink_towards_geometric_mean(spark):
    train_rows = [
        trip(minutes=8, trip_distance=2.0),
        trip(minutes=32, trip_distance=10.0),
    ] * 3
    test_rows = [
        trip(HOLDOUT_PICKUP, trip_distance=miles) for miles in (2.0, 10.0, 50.0)
    ]
    predictions_df = duration.predict_durations(
        make_valid_trips_df(spark, train_rows + test_rows)
    )
    # Three trips and a prior weight of three move the estimate halfway from 16 minutes in log space.
    assert as_dict(
        predictions_df, "trip_distance", "predicted_minutes"
    ) == pytest.approx({2: 16 / math.sqrt(2), 10: 16 * math.sqrt(2), 50: 16})


def test_fits_separate_fare_model_per_rate_code(spark):
    test_rows = [
        trip(HOLDOUT_PICKUP, 10, trip_distance=4.0, fare_amount=30.0),
        trip(HOLDOUT_PICKUP, 10, trip_distance=4.0, fare_amount=65.0, ratecodeid=2.0),
    ]
    predictions_df = fares.expected_fares(
        make_valid_trips_df(spark, [*make_metered_and_flat_fare_trips(), *test_rows])
    )
    assert as_dict(predictions_df, "fare_amount", "excess") == pytest.approx(
        {30: 12, 65: -5}, abs=0.01
    )


def test_predicts_rate_code_from_flat_fare(spark):
    test_rows = [
        trip(
            HOLDOUT_PICKUP,
            12,
            trip_distance=3.0,
            fare_amount=70.0,
            ratecodeid=None,
            pulocationid=7,
        ),
        trip(
            HOLDOUT_PICKUP,
            12,
            trip_distance=3.0,
            fare_amount=16.5,
            ratecodeid=None,
            pulocationid=8,
        ),
        trip(HOLDOUT_PICKUP, 12, trip_distance=3.0, fare_amount=70.0, pulocationid=9),
    ]
    predictions_df = ratecodes.predict_ratecodes(
        make_valid_trips_df(spark, [*make_metered_and_flat_fare_trips(), *test_rows])
    )
    assert as_dict(
        predictions_df, "pickup_location_id", "row_kind", "predicted_ratecode"
    ) == {
        (7, "missing"): 2,
        (8, "missing"): 1,
        (9, "test"): 2,
    }


def test_tip_probability_is_regularized_by_prior(spark):
    train_rows = [trip(payment_type=1), trip(payment_type=2, tip_amount=0.0)] * 16
    test_rows = [
        trip(HOLDOUT_PICKUP, payment_type=payment_type) for payment_type in (1, 2, 3)
    ]
    scored_df = tipping.tip_probabilities(
        make_valid_trips_df(spark, train_rows + test_rows)
    )
    # Each payment type has weight sqrt(16) = 4 against a prior of 2. Its log odds w then solve
    # 4 / (1 + exp(w)) = 2 w, so w = 0.6748.
    assert as_dict(scored_df, "payment_type", "probability") == pytest.approx(
        {1: 0.6626, 2: 0.3374, 3: 0.5}, abs=1e-3
    )


def test_equal_sized_clusters_are_one_stddev_from_mean(spark):
    trips_df = make_valid_trips_df(
        spark, [trip(total_amount=total) for total in (1.0, 1.0, 3.0, 3.0)]
    )
    assert [tuple(row) for row in segments.cluster_trips(trips_df, 2).collect()] == [
        pytest.approx((1, 0, 0, -1, 2)),
        pytest.approx((2, 0, 0, 1, 2)),
    ]


def test_anomaly_score_uses_minimum_scale_when_other_trips_are_identical(spark):
    outliers = [
        trip(vendorid=2, passenger_count=10.0),
        trip(vendorid=3, total_amount=14.0),
    ]
    scored_df = suspects.score_anomalies(
        make_valid_trips_df(spark, [*[trip()] * 20, *outliers])
    )
    # Nine extra passengers at a minimum scale of 1.5, and a $2 residual at a minimum scale of 0.4.
    assert as_dict(
        scored_df.filter("score > 0.1"), "vendor_id", "reason", "score"
    ) == pytest.approx({(2, "passengers"): 6, (3, "total"): math.asinh(2) / 0.4})
