"""Test analytics and audit queries on small synthetic datasets against hand-computed results.

Unless overridden, a trip belongs to vendor 1, starts at 10:00 on Friday 5 January 2024, covers
two miles from zone 1 to zone 2 in ten minutes, and has a $10 fare and a $2 tip.
"""

from datetime import datetime, timedelta

import pytest

from meterbook.analytics import demand, estimates, revenue
from meterbook.audits import copies, deliveries, staleness, trips, volumes
from meterbook.plans import ingest, marts, reports
from meterbook.schemas import TRIP_FIELDS
from meterbook.sources.dataset import TABLE_SCHEMAS
from tests.support import NAN, trip, write_parquet_file

FEBRUARY_PICKUP = "2024-02-05 10:00"


@pytest.fixture
def run(spark, tmp_path):
    """Run a query over the given raw trips, source trips and rows of other tables."""

    def run_query(query, raw_rows=(), source_rows=(), **other_tables):
        file_names = (
            "raw_{file_year}_{file_month}.parquet".format(**row) for row in source_rows
        )
        tables = {
            "raw_trips": raw_rows,
            "source_trips": [
                row | {"file_name": n}
                for row, n in zip(source_rows, file_names, strict=True)
            ],
        }
        for name, columns in TABLE_SCHEMAS.items():
            rows = [
                dict(zip(columns, row, strict=True))
                for row in other_tables.get(name, [])
            ]
            write_parquet_file(
                tmp_path / f"{name}.parquet", tables.get(name, rows), columns
            )
        return query(spark, str(tmp_path))

    return run_query


def assert_rows_equal(df, *expected):
    assert sorted(" ".join(map(str, row)) for row in df.collect()) == sorted(expected)


def day(day_of_year, **overrides):
    return trip(datetime(2023, 12, 31, 10) + timedelta(day_of_year), **overrides)


def test_ratecode_metrics(run):
    raw = [
        trip(ratecodeid=2.5, trip_distance=1.005, total_amount=1.0),
        trip(ratecodeid=1.5, trip_distance=6.99, total_amount=0.0, minutes=35),
        trip(ratecodeid=NAN, trip_distance=0.004),
    ]
    assert_rows_equal(
        run(revenue.ratecode_metrics, raw, ratecode_info=[(2, "Airport")]),
        "2024-01 2 Airport 2 8.00 1.00 0.13 10.67",
        "2024-01 None None 1 0.00 12.00 None 0.00",
    )


def test_revenue_cube(run):
    raw = [
        trip(total_amount=1.005),
        trip(vendorid=None, pulocationid=None, total_amount=2.0),
    ]
    combined = "2 3.01 1.51 1"
    known = "1 1.01 1.01 1"
    unknown = "1 2.00 2.00 0"
    assert_rows_equal(
        run(revenue.revenue_cube, raw),
        *(
            f"0 2024-01 1 1 {known}",
            f"0 2024-01 None 1 {unknown}",
            f"2 2024-01 None 1 {combined}",
        ),
        *(f"1 2024-01 1 None {known}", f"1 2024-01 None None {unknown}"),
        f"3 2024-01 None None {combined}",
        *(
            f"4 None 1 1 {known}",
            f"4 None None 1 {unknown}",
            f"6 None None 1 {combined}",
        ),
        *(
            f"5 None 1 None {known}",
            f"5 None None None {unknown}",
            f"7 None None None {combined}",
        ),
    )


def test_charge_breakdown(run):
    raw = [
        trip(total_amount=100.0, extra=0.004, mta_tax=0.005, tip_amount=NAN),
        trip(total_amount=100.0, extra=-0.01),
    ]
    result = run(revenue.charge_breakdown, raw).drop("year_month")
    assert result.filter("amount IS NULL AND pct_of_revenue IS NULL").count() == 5
    assert_rows_equal(
        result.filter("trips_reported > 0"),
        "fare_amount 2 2 20.00 10.00",
        "tip_amount 1 1 2.00 1.00",
        "extra 2 0 -0.01 -0.01",
        "mta_tax 1 1 0.01 0.01",
    )


def test_zone_monthly_metrics(run):
    raw = [
        day(1 + n % 2 * 30, total_amount=n + 0.005, dolocationid=n % 3)
        for n in range(1, 21)
    ]
    assert_rows_equal(
        run(
            demand.zone_monthly_metrics,
            [*raw, trip(pulocationid=None, dolocationid=None)],
        ),
        "1 2024-01 20 210.20 10.01 19.01 3 2",
        "None 2024-01 1 12.00 12.00 12.00 0 1",
    )


def test_top_routes(run):
    raw = [trip(pulocationid=n % 2, dolocationid=n) for n in range(12)]
    raw += [
        trip(minutes=m, pulocationid=7, dolocationid=7, total_amount=6.005)
        for m in (2, 3)
    ]
    raw += [trip(dolocationid=None, total_amount=99.0)]
    tied_routes = ["0 0", "0 2", "0 4", "0 6", "0 8", "0 10", "1 1", "1 3", "1 5"]
    assert_rows_equal(
        run(demand.top_routes, raw),
        "2024-01 1 7 7 2 12.02 3",
        *(
            f"2024-01 {rank} {route} 1 12.00 10"
            for rank, route in enumerate(tied_routes, 2)
        ),
    )


def test_weekday_hour_demand(run):
    # The first pickup is early on a Sunday, in the session time zone's DST gap.
    raw = [
        trip("2024-03-10 02:10", dolocationid=1),
        trip("2024-03-10 23:55", pulocationid=None),
    ]
    assert_rows_equal(
        run(demand.weekday_hour_demand, [*raw, *[trip(dolocationid=None)] * 2]),
        *("1 7 2 1 1 0", "2 1 0 0 1 1", "1 5 10 2 0 -2"),
    )


def test_approx_frequent_routes(run):
    raw = (
        [trip()] * 995
        + [trip(dolocationid=3)] * 4
        + [trip(dolocationid=z) for z in (4, None)]
    )
    result = run(estimates.approx_frequent_routes, raw)
    assert_rows_equal(result, "2024-01 1 2 1000 995", "2024-01 1 3 1000 4")


def test_out_of_month_trips(run):
    raw = [
        trip(vendorid=None, total_amount=NAN),
        trip(vendorid=None, total_amount=None, file_month=3),
        *[trip(total_amount=1.005, file_month=3)] * 2,
        trip(total_amount=None, file_year=2023, file_month=12),
        trip(tpep_pickup_datetime=None),
    ]
    result = run(copies.out_of_month_trips, raw)
    assert_rows_equal(
        result, "2024 3 2024-01 2 3 1 2.02", "2023 12 2024-01 -1 1 0 0.00"
    )


def test_total_amount_mismatches(run):
    raw = [trip(total_amount=total) for total in (12.004, 12.005, 12.01, 9.5, 9.5)]
    assert_rows_equal(
        run(trips.total_amount_mismatches, [*raw, trip(vendorid=None, extra=NAN)]),
        "1 2024-01 5 4 -4.98 2.50 -2.50",
        "None 2024-01 1 0 0.00 0.00 None",
    )


def test_vendor_reporting_gaps(run):
    raw = [day(29), day(30), day(33), day(35), day(34, vendorid=None)]
    raw += [day(31, vendorid=2), day(31, vendorid=2), day(33, vendorid=2)]
    assert_rows_equal(
        run(volumes.vendor_reporting_gaps, raw, vendor_info=[(1, "One")]),
        "1 One 2024-01-31 2024-02-01 2 2",
        "1 One 2024-02-03 2024-02-03 1 0",
        "2 None 2024-02-01 2024-02-01 1 0",
    )


def test_daily_volume_anomalies(run):
    monday_counts = [3, 4, 4, 5, 6, 2, 0, 7, 1, 5]
    raw = [
        day(1 + 7 * week)
        for week, count in enumerate(monday_counts)
        for _ in range(count)
    ]
    result = run(volumes.daily_volume_anomalies, raw)
    assert result.count() == 64
    assert_rows_equal(
        result.filter("verdict <> 'unknown'"),
        *("2024-01-29 6 4.0 normal", "2024-02-05 2 4.0 normal", "2024-02-12 0 4.0 low"),
        *("2024-02-19 7 4.0 high", "2024-02-26 1 4.0 low", "2024-03-04 5 4.0 normal"),
    )


def test_fare_distribution_drift(run):
    raw = [trip(total_amount=total) for total in (1.005, 2.0, 2.0, 9.0)]
    raw += [trip("2024-03-01 10:00", total_amount=total) for total in (1.01, 3.0)]
    raw += [
        trip(vendorid=None),
        *[trip(FEBRUARY_PICKUP, vendorid=None, total_amount=11.995)] * 2,
    ]
    result = run(volumes.fare_distribution_drift, raw)
    assert_rows_equal(
        result, "1 2024-03 2024-01 2 4 0.25", "None 2024-02 2024-01 2 1 0.0"
    )


def test_route_duration_outliers(run):
    # Q1 and Q3 of these twelve durations are 1 and 2 minutes, so the outlier threshold is 5.
    minutes = [1, 1, 1, 2, 2, 2, 2, 2, 2, 5.01, 5.05, 5.05]
    raw = [*(trip(minutes=m) for m in minutes), trip(minutes=999, dolocationid=None)]
    result = run(trips.route_duration_outliers, raw)
    assert_rows_equal(result, *["1 2 1 2024-01-05 10:00:00 303 60 120 12"] * 2)


def test_reissued_file_diff(run):
    raw = [
        trip(),
        trip(),
        trip(extra=NAN, vendorid=2),
        trip(vendorid=3),
        trip(FEBRUARY_PICKUP),
    ]
    source = [trip(), trip(vendorid=2), trip(vendorid=3, store_and_fwd_flag="n")]
    result = run(
        deliveries.reissued_file_diff, raw, [*source, trip("2024-03-01 10:00")]
    )
    columns = "vendorid", "store_and_fwd_flag", "loaded_copies", "offered_copies"
    assert_rows_equal(result.select(*columns), "1 N 2 1", "3 N 1 0", "3 n 0 1")


def test_schema_drift_report(run):
    base_schema = list(TRIP_FIELDS.items())
    drifted_schema = [*base_schema[:-1], (" VendorID", "int"), ("Tag", "string")]
    schemas = {"plain": base_schema[::-1], "drifted": drifted_schema}
    columns = [
        (file, n, *c)
        for file, schema in schemas.items()
        for n, c in enumerate(schema, 1)
    ]
    assert_rows_equal(
        run(deliveries.schema_drift_report, file_columns=columns),
        *("drifted cbd_congestion_fee missing False", "drifted tag unknown True"),
        *("drifted vendorid repeated True", "drifted vendorid respelled False"),
        "drifted vendorid retyped False",
    )


def test_raw_column_profile(run):
    raw = [
        trip(total_amount=total)
        for total in (0.0, -0.0, -0.001, 1.005, 1.005, NAN, None)
    ]
    result = run(deliveries.raw_column_profile, raw)
    assert result.count() == 13
    assert_rows_equal(
        result.filter("column_name IN ('total_amount', 'extra')"),
        "2024 1 total_amount 7 2 2 1 3 -0.001 1.005",
        "2024 1 extra 7 7 0 0 0 None None",
    )


def test_stale_mart_rows(run):
    raw = [day(1), day(2), day(3, vendorid=None), day(9), day(9, vendorid=2)]
    source = [day(1), day(2, total_amount=12.005), day(4), day(9), day(9), day(10)]
    assert_rows_equal(
        run(staleness.stale_mart_rows, raw, source),
        "1 2024-01-02 different 1 12.00 1 12.01",
        "None 2024-01-03 orphan 1 12.00 None None",
        "1 2024-01-04 missing None None 1 12.00",
        "2 2024-01-09 orphan 1 12.00 None None",
    )


def test_replay_incremental_runs(run):
    runs = {
        1: [day(1, minutes=0)],
        2: [day(3), day(5)],
        3: [day(4), day(5, vendorid=None), day(6)],
    }
    raw = [
        row | {"loaded_at": datetime(2024, 2, n)}
        for n, rows in runs.items()
        for row in rows
    ]
    assert_rows_equal(
        run(staleness.replay_incremental_runs, raw),
        *(
            "2024-02-01 None 0 0 0 0",
            "2024-02-02 None 2 2 2 0",
            "2024-02-03 2024-01-05 3 4 4 1",
        ),
    )


def test_revenue_bridge(run):
    raw = [trip()] * 3 + [
        trip(total_amount=1.005, file_month=2),
        trip(file_month=3, minutes=9),
    ]
    raw += [trip(total_amount=total) for total in (5.0, -5.0, -7.0)]
    assert_rows_equal(
        run(copies.revenue_bridge, raw), "1 2024-01 41.00 24.00 1.01 5.00 13.01"
    )


def test_upsert_zone_days(run):
    raw = [day(1), day(2, pulocationid=None), day(2, pulocationid=None)]
    assert_rows_equal(
        run(
            marts.upsert_zone_days,
            raw,
            [day(2, pulocationid=None, total_amount=1.005), day(3)],
        ),
        "1 2024-01-01 1 12.00 kept",
        "None 2024-01-02 1 1.01 replaced",
        "1 2024-01-03 1 12.00 inserted",
    )


def test_loaded_periods(run):
    raw = [
        trip(minutes=0),
        trip(FEBRUARY_PICKUP, file_month=1, loaded_at=datetime(2024, 3, 1)),
    ]
    result = run(ingest.loaded_periods, [*raw, trip(file_year=2019)])
    assert (
        result.filter("NOT loaded AND raw_rows = 0 AND last_loaded_at IS NULL").count()
        == 23
    )
    assert_rows_equal(
        result.filter("loaded"),
        "2024 1 True 2 2024-03-01 00:00:00 2025-01-01 00:00:00",
        "2019 1 True 1 2025-01-01 00:00:00 2025-01-01 00:00:00",
    )


def test_available_periods(run):
    status_codes = {
        "2024-01": 200,
        "2024-02": 204,
        "2024-03": None,
        "2024-4": 200,
        "2026-01": 200,
    }
    probes = [
        (f"{ingest.DEFAULT_SOURCE}{month}.parquet", code)
        for month, code in status_codes.items()
    ]
    result = run(ingest.available_periods, source_files=probes).drop("url")
    assert result.count() == 24
    responses_df = result.filter("available OR http_status > 0")
    assert_rows_equal(responses_df, "2024-01 200 True", "2024-02 204 False")


def test_report_layer_audit(run):
    raw = [
        trip(),
        trip(),
        trip(total_amount=0.0),
        trip(total_amount=-0.001),
        trip(file_month=2),
    ]
    assert_rows_equal(
        run(reports.report_layer_audit, raw).drop("description"), "raw 5", "staging 3"
    )
