"""Tests for staging, mart metrics, data quality checks, and updates to the stored marts."""

from datetime import date
from decimal import Decimal

import pytest
from meterbook.operators import checks
from meterbook.operators.measures import daily_mart, monthly_mart, vendor_day_totals
from meterbook.operators.staging import rejected_rows, stage
from meterbook.plans import reports
from meterbook.plans.transform import register_enriched_view, transform
from meterbook.schemas import STAGED_TRIPS
from meterbook.session import create_local_df
from meterbook.sources.lookups import build_standard_lookups
from tests.support import NAN, as_dict, to_multiset, make_df, trip, make_valid_trips_df


def make_fare_fields(miles, fare, tip, total):
    return {
        "trip_distance": miles,
        "fare_amount": fare,
        "tip_amount": tip,
        "total_amount": total,
    }


VALID_TRIPS = [
    trip("2024-01-05 10:00", 2, **make_fare_fields(1.0, 10.0, 2.0, 13.0)),
    trip(
        "2024-01-05 11:00",
        3,
        passenger_count=None,
        **make_fare_fields(2.01, 20.0, NAN, 21.01)
    ),
    trip(
        "2024-01-31 23:50",
        20,
        vendorid=2,
        passenger_count=2.5,
        **make_fare_fields(0.0, 0.0, 0.0, 0.0)
    ),
    trip(
        "2024-01-06 08:00",
        vendorid=5,
        passenger_count=1.7,
        **make_fare_fields(3.0, 10.0, 1.0, 12.0)
    ),
    trip(
        "2024-01-06 09:00",
        vendorid=None,
        passenger_count=-1.0,
        **make_fare_fields(1.0, -5.0, 1.0, 4.0)
    ),
]
INVALID_TRIPS = [
    ("distance", trip(trip_distance=-0.001, total_amount=-1.0)),
    ("distance", trip(trip_distance=NAN)),
    ("total", trip(total_amount=None, minutes=0)),
    ("time_order", trip(minutes=0, file_month=2)),
    ("time_order", trip(tpep_pickup_datetime=None)),
    ("month", trip("2024-02-01 00:00", file_month=1)),
    ("month", trip("2008-01-07 10:00", file_year=2024)),
    ("month", trip("2025-01-07 10:00", file_year=2024, file_month=13)),
]


@pytest.fixture
def raw(spark):
    return make_df(spark, VALID_TRIPS + [row for _, row in INVALID_TRIPS])


@pytest.fixture
def lookups(spark):
    return build_standard_lookups(spark)


def test_rows_are_staged_or_rejected_with_first_failed_rule(raw):
    assert stage(raw).dtypes == list(STAGED_TRIPS.columns.items())
    assert stage(raw).count() == len(VALID_TRIPS)
    assert [row.reason for row in rejected_rows(raw).collect()] == [
        reason for reason, _ in INVALID_TRIPS
    ]


def test_daily_metrics_match_for_staged_and_unrounded_trips(spark, raw, lookups):
    expected = {
        (1, 5): "2 1 3.01 34.01 17.01 2.00 2.00 1.51 6.67 3",
        (2, 31): "1 2 0.00 0.00 0.00 0.00 0.00 0.00 None 20",
        (5, 6): "1 2 3.00 12.00 12.00 1.00 1.00 3.00 10.00 10",
        (None, 6): "1 -1 1.00 4.00 4.00 1.00 1.00 1.00 -20.00 10",
    }
    for trips_df in (stage(raw), make_valid_trips_df(spark, VALID_TRIPS)):
        rows = daily_mart(vendor_day_totals(trips_df), lookups.vendors).collect()
        actual = {
            (r.vendor_id, r.pickup_date.day): " ".join(map(str, r[3:-1])) for r in rows
        }
        assert actual == expected


def test_monthly_averages_are_weighted_by_trip_count(spark, lookups):
    rows = [trip("2024-01-01 10:00", total_amount=10.0)] * 3 + [trip(total_amount=50.0)]
    monthly_row = monthly_mart(
        vendor_day_totals(make_valid_trips_df(spark, rows)), lookups.vendors
    ).first()
    assert monthly_row.avg_fare_per_trip == Decimal("20.00")


def test_enriched_view_is_queryable_with_sql(spark, lookups):
    register_enriched_view(
        stage(make_df(spark, [trip(payment_type=2)])), lookups, "labelled"
    )
    assert to_multiset(spark.sql("SELECT payment_type_description FROM labelled")) == {
        ("Cash",): 1
    }


def test_checks_apply_to_any_table(spark):
    df = create_local_df(spark, [(0,), (-1,), (-1,), (None,), (7,)], {"n": "int"})
    suite = [
        checks.not_null("n"),
        checks.is_positive("n"),
        checks.accepted_values("n", [0, 7]),
    ]
    assert as_dict(checks.count_violations(df, suite), "check_name", "violations") == {
        "not_null": 1,
        "is_positive": 2,
        "accepted_values": 2,
    }
    assert to_multiset(checks.violating_rows(df, suite), "check_name", "n") == {
        ("not_null", None): 1,
        ("is_positive", -1): 2,
        ("accepted_values", -1): 2,
    }


def test_reports_are_ordered(spark, lookups):
    rows = [trip(vendorid=None), trip(vendorid=2), trip("2024-01-04 10:00", vendorid=7)]
    rows += [
        trip("2024-02-01 10:00", total_amount=1.0),
        trip(vendorid=7, total_amount=99.0),
    ]
    totals_df = vendor_day_totals(make_valid_trips_df(spark, rows))
    top_days = reports.top_days(daily_mart(totals_df, lookups.vendors), 3).collect()
    assert [row.pickup_date.day for row in top_days] == [5, 4, 5]
    assert [row.vendor_name for row in top_days] == [
        "Helix",
        "Helix",
        "Curb Mobility, LLC",
    ]
    monthly_rows = reports.monthly_vendors(
        monthly_mart(totals_df, lookups.vendors)
    ).collect()
    assert [row.total_revenue for row in monthly_rows] == [1, 111, 12, 12]
