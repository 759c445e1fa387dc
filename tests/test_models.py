"""Tests for model accuracy on holdout trips and for handling of outliers and edge cases."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from meterbook.folders import materialize
from meterbook.models import (
    duration,
    fares,
    forecast,
    ratecodes,
    segments,
    suspects,
    tipping,
)
from meterbook.models.features import TRAINING_END
from meterbook.sources.dataset import Dataset
from tests.support import as_dict, to_multiset, trip, make_valid_trips_df

HOLDOUT_PICKUP = "2025-01-10 09:00"
UNSEEN_CATEGORY_TRIPS = [
    trip(
        HOLDOUT_PICKUP,
        vendorid=None,
        pulocationid=None,
        dolocationid=None,
        payment_type=None,
    ),
    trip(
        HOLDOUT_PICKUP, vendorid=99, pulocationid=999, payment_type=99, ratecodeid=77.0
    ),
    trip(HOLDOUT_PICKUP, 3000, trip_distance=0.0, ratecodeid=None, fare_amount=-5.0),
    trip(HOLDOUT_PICKUP, trip_distance=90_000.0, fare_amount=40_000.0),
]


def generate_city_trips(count=3000):
    """Yield synthetic winter 2024/25 trips with rush hours, metered and flat fares, and card tips."""
    rng = random.Random(11)
    for _ in range(count):
        pickup_time = datetime(2024, 11, 1) + timedelta(
            minutes=rng.randrange(90 * 1440)
        )
        origin = rng.randrange(6)
        destination = rng.randrange(6)
        miles = (1 + 2 * abs(origin - destination)) * rng.uniform(0.9, 1.1)
        minutes = (
            miles * (6 if 15 <= pickup_time.hour < 19 else 3) * rng.uniform(0.95, 1.05)
        )
        ratecode = 2 if rng.random() < 0.15 else 1
        fare = 70.0 if ratecode == 2 else round(3 + 2.5 * miles + 0.4 * minutes, 2)
        paid_by_card = rng.random() < 0.6
        tip = 3.0 if paid_by_card and rng.random() < 0.9 else 0.0
        yield trip(
            pickup_time,
            minutes,
            pulocationid=origin,
            dolocationid=destination,
            trip_distance=miles,
            ratecodeid=None if rng.random() < 0.05 else float(ratecode),
            payment_type=1 if paid_by_card else 2,
            fare_amount=fare * (3 if rng.random() < 0.02 else 1),
            tip_amount=tip,
            total_amount=fare + tip,
        )


@pytest.fixture(scope="module")
def city(spark):
    return materialize(
        make_valid_trips_df(spark, [*generate_city_trips(), *UNSEEN_CATEGORY_TRIPS])
    )


@pytest.fixture(scope="module")
def city_and_sample(spark, city, data_root):
    return {
        "made up": city,
        "dataset": Dataset(spark, str(data_root / "sf0.01")).trips(),
    }


@pytest.fixture(params=["made up", "dataset"])
def trips(request, city_and_sample):
    return city_and_sample[request.param]


def split_train_test(trips_df):
    pdf = trips_df.toArrow().to_pandas()
    pdf["minutes"] = (
        pdf.dropoff_datetime - pdf.pickup_datetime
    ).dt.total_seconds() / 60
    is_train = pdf.pickup_datetime < TRAINING_END
    return pdf[is_train], pdf[~is_train]


def test_duration_model_beats_median_baseline(trips):
    train, test = split_train_test(trips)
    result = duration.predict_durations(trips).toArrow().to_pandas()
    assert len(result) == len(test)
    assert (
        np.isfinite(result.predicted_minutes).all()
        and (result.predicted_minutes > 0).all()
    )
    error = (result.predicted_minutes - result.actual_minutes).abs().median()
    assert error < 0.4 * (test.minutes - train.minutes.median()).abs().median()


def test_fare_model_beats_median_baseline_despite_overcharges(trips):
    train, test = split_train_test(trips.where("fare_amount IS NOT NULL"))
    result = fares.expected_fares(trips).toArrow().to_pandas()
    assert len(result) == len(test) and np.isfinite(result.expected_fare).all()
    baseline_error = (test.fare_amount - train.fare_amount.median()).abs().median()
    assert result.excess.abs().median() < 0.1 * baseline_error


def test_tip_model_beats_base_rate_baseline(trips):
    train, test = split_train_test(trips.where("tip_amount IS NOT NULL"))
    result = tipping.tip_probabilities(trips).toArrow().to_pandas()
    assert len(result) == len(test) and result.probability.between(0, 1).all()
    baseline_brier_score = ((result.tipped - (train.tip_amount > 0).mean()) ** 2).mean()
    assert (
        (result.tipped - result.probability) ** 2
    ).mean() < 0.65 * baseline_brier_score


def test_tip_model_works_in_session_with_prior_observation(spark):
    session = spark.newSession()
    observation = Observation()
    session.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    train_rows = [trip(), trip(payment_type=2, tip_amount=0.0)] * 50
    trips_df = make_valid_trips_df(
        session,
        [*train_rows, trip(HOLDOUT_PICKUP), trip(HOLDOUT_PICKUP, payment_type=2)],
    )
    # Materialize so scoring runs in tasks; a local relation would not require serializing the model.
    probabilities = as_dict(
        tipping.tip_probabilities(materialize(trips_df)), "payment_type", "probability"
    )
    assert probabilities[1] > 0.5 > probabilities[2]


def test_tip_model_is_robust_to_duplicate_trips(spark, city):
    duplicates_df = make_valid_trips_df(
        spark, [trip("2024-12-01 09:00", tip_amount=0.0)] * 1500
    )
    card_predictions_df = tipping.tip_probabilities(city.union(duplicates_df)).where(
        "payment_type = 1"
    )
    assert card_predictions_df.agg(F.avg("probability")).first()[0] == pytest.approx(
        0.9, abs=0.07
    )


def test_ratecode_model_beats_majority_class_baseline(trips):
    train, test = split_train_test(trips)
    result = ratecodes.predict_ratecodes(trips).toArrow().to_pandas()
    assert len(result) == len(test) + train.ratecode_id.isna().sum()
    assert set(result.predicted_ratecode) <= set(train.ratecode_id.dropna())
    test_predictions = result[result.row_kind == "test"]
    baseline_errors = (
        test_predictions.ratecode_id != train.ratecode_id.mode()[0]
    ).sum()
    assert (
        test_predictions.ratecode_id != test_predictions.predicted_ratecode
    ).sum() < 0.4 * baseline_errors


def test_holdout_trips_do_not_leak_into_training(city):
    is_holdout = F.col("pickup_datetime") >= F.lit("2025-01-01").cast("timestamp_ntz")
    inflated_df = city.withColumn(
        "fare_amount", F.col("fare_amount") * F.when(is_holdout, 9).otherwise(1)
    )
    original_predictions, inflated_predictions = (
        sorted(row.expected_fare for row in fares.expected_fares(df).collect())
        for df in (city, inflated_df)
    )
    assert original_predictions == pytest.approx(inflated_predictions)


def test_models_without_training_data(spark):
    trips_df = make_valid_trips_df(spark, UNSEEN_CATEGORY_TRIPS)
    assert to_multiset(duration.predict_durations(trips_df), "predicted_minutes") == {
        (1.0,): 4
    }
    assert to_multiset(tipping.tip_probabilities(trips_df), "probability") == {
        (0.5,): 4
    }
    with pytest.raises(ValueError, match="rate code"):
        ratecodes.predict_ratecodes(trips_df)


@pytest.mark.parametrize("codes", [[4.0], [4.0, 4.0, 7.0]])
def test_ratecode_model_predicts_majority_class_for_constant_features(spark, codes):
    trips_df = make_valid_trips_df(
        spark, [*(trip(ratecodeid=code) for code in codes), trip(ratecodeid=None)]
    )
    assert to_multiset(ratecodes.predict_ratecodes(trips_df), "predicted_ratecode") == {
        (4,): 1
    }


def test_forecast_beats_seasonal_naive_baseline(spark, data_root):
    trips_df = Dataset(spark, str(data_root / "sf0.01")).trips()
    counts = as_dict(
        trips_df.groupBy(
            "pickup_location_id", F.expr("date(pickup_datetime) AS day")
        ).count(),
        "pickup_location_id",
        "day",
        "count",
    )
    errors = []
    for zone, day, actual, predicted in forecast.zone_forecast(
        trips_df, date(2025, 3, 1)
    ).collect():
        assert actual == counts.get((zone, day), 0) and predicted >= 0
        baseline = counts.get((zone, day - timedelta(7 if day.day <= 7 else 14)), 0)
        errors.append((actual - predicted, actual - baseline))
    rmse, baseline_rmse = np.sqrt(np.mean(np.square(errors), axis=0))
    assert rmse < 0.8 * baseline_rmse


def test_forecast_ignores_data_gaps_spikes_and_future_trips(spark):
    days = [datetime(2025, 1, 4) + timedelta(n) for n in range(56) if not 42 <= n < 49]
    rows = [trip(day) for day in days for _ in range(6 if day.weekday() == 5 else 2)]
    rows += [trip("2025-03-01 10:00")] * 50 + [trip("2025-03-02 10:00", pulocationid=5)]
    rows += [trip("2025-02-28 10:00", pulocationid=None)]
    rows += [trip("2025-02-11 10:00", pulocationid=9)] * 500
    result = forecast.zone_forecast(
        make_valid_trips_df(spark, rows), date(2025, 3, 1), days=2
    )
    assert sorted(map(tuple, result.drop("pickup_date").collect())) == [
        (1, 0, pytest.approx(2)),
        (1, 50, pytest.approx(6)),
        (9, 0, 0),
        (9, 0, 0),
    ]


def assert_segments_fit(trips_df, expected_count):
    pdf = trips_df.toArrow().to_pandas()
    minutes = (pdf.dropoff_datetime - pdf.pickup_datetime).dt.total_seconds() / 60
    points = np.log1p(np.c_[pdf.trip_distance, minutes, pdf.total_amount])
    has_variance = np.ptp(points, axis=0) > 0
    points = (points - points.mean(axis=0)) / np.where(
        has_variance, points.std(axis=0), np.inf
    )
    clusters = np.array(segments.cluster_trips(trips_df).collect())
    centroids = clusters[:, 1:4]
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert list(clusters[:, 0]) == list(range(1, expected_count + 1))
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert list(clusters[:, 4]) == list(np.bincount(assignments))
    for i, centroid in enumerate(centroids):
        assert math.dist(centroid, points[assignments == i].mean(axis=0)) < 0.05
    assert squared_distances.min(axis=1).sum() <= 0.3 * np.square(points).sum()


def test_clustering_converges_to_compact_segments(trips):
    assert_segments_fit(trips, 6)


@pytest.mark.parametrize(
    ("totals", "count"),
    [
        ([5.0] * 3, 1),
        ([1.0, 1.0, 9.0, 30.0], 3),
        ([500.0, *(5 + n / 1000 for n in range(9))], 6),
    ],
)
def test_segment_count_is_capped_by_distinct_trip_count(spark, totals, count):
    assert_segments_fit(
        make_valid_trips_df(spark, [trip(total_amount=total) for total in totals]),
        count,
    )


def test_injected_anomalies_get_highest_scores(spark):
    normal_fields = {
        "pulocationid": 0,
        "dolocationid": 1,
        "trip_distance": 3.0,
        "tip_amount": 0.0,
    }
    normal_fields |= {"minutes": 9, "fare_amount": 14.1, "total_amount": 14.1}
    anomalies = {
        "fare": {"fare_amount": 900.0, "total_amount": 900.0},
        "duration": {"minutes": 1500},
        "distance": {"trip_distance": 50_000.0},
        "total": {"total_amount": 400.0},
        "tip": {"tip_amount": 300.0, "total_amount": 314.1},
        "passengers": {"passenger_count": 48.0},
    }
    trips_with_ratecode = (row for row in generate_city_trips() if row["ratecodeid"])
    normal_trips = [
        row for row in trips_with_ratecode if row["fare_amount"] <= row["total_amount"]
    ]
    anomalous_trips = [
        trip(vendorid=10 + i, **normal_fields | overrides)
        for i, overrides in enumerate(anomalies.values())
    ]
    trip_with_nulls = trip(vendorid=None, fare_amount=None, tip_amount=None)
    scored = suspects.score_anomalies(
        make_valid_trips_df(spark, [*normal_trips, *anomalous_trips, trip_with_nulls])
    ).collect()
    assert len(scored) == len(normal_trips) + 7 and all(
        math.isfinite(row.score) for row in scored
    )
    flagged = {
        row.vendor_id: row.reason for row in scored if row.score > 5 and row.vendor_id
    }
    assert flagged == dict(enumerate(anomalies, 10))
