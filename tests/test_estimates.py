"""Tests that compare approximate aggregates and samples with exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from meterbook.analytics import estimates
from meterbook.audits.copies import repeats
from meterbook.audits.trips import sample_trips_for_audit
from meterbook.operators.joins import prefilter_join_candidates
from meterbook.operators.sampling import stratified_sample
from meterbook.operators.staging import filter_known_routes
from meterbook.sources.dataset import Dataset
from tests.support import as_dict, to_multiset, make_df, trip, make_valid_trips_df


def generate_trips(spark, count, **column_exprs):
    """Generate ``count`` synthetic January 2024 trips; column expressions may reference ``id``."""
    numbered_df = make_valid_trips_df(spark, [trip()]).selectExpr(
        "*", f"explode(sequence(1, {count})) AS id"
    )
    return numbered_df.repartition(5).withColumns(
        {n: F.expr(e) for n, e in column_exprs.items()}
    )


def assert_quantiles_are_close(trips_df, quantiles_df):
    values = defaultdict(list)
    for row in trips_df.collect():
        month = f"{row.pickup_datetime:%Y-%m}"
        minutes = (row.dropoff_datetime - row.pickup_datetime) / timedelta(minutes=1)
        values[month, "total_amount"].append(row.total_amount)
        values[month, "trip_distance"].append(row.trip_distance)
        values[month, "duration_minutes"].append(minutes)
    rows = quantiles_df.collect()
    assert len(rows) == 4 * len(values)
    for month, measure, pct, size, estimate in rows:
        sorted_values = sorted(values[month, measure])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.002 * size + 1
        assert size == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= size * pct / 100 <= max_rank + tolerance


def test_quantiles_on_edge_case_trips(spark, awkward_data):
    trips_df = Dataset(spark, awkward_data).trips()
    assert_quantiles_are_close(
        trips_df, estimates.approx_trip_quantiles(spark, awkward_data)
    )


def test_quantiles_beyond_sketch_capacity(spark):
    trips_df = generate_trips(
        spark, 40_000, total_amount="sqrt(id)", trip_distance="double(id % 3)"
    )
    assert_quantiles_are_close(trips_df, estimates.estimate_monthly_quantiles(trips_df))


def test_distinct_routes_on_edge_case_trips(spark, awkward_data):
    routes = defaultdict(list)
    for row in filter_known_routes(Dataset(spark, awkward_data).trips()).collect():
        day = f"{row.pickup_datetime:%Y-%m-%d}"
        route = row.pickup_location_id, row.dropoff_location_id
        for grain, period in (("day", day), ("month", day[:7]), ("all", "all")):
            routes[row.vendor_id, grain, period].append(route)
    expected = {
        (*key, len(group_routes), len(set(group_routes))): 1
        for key, group_routes in routes.items()
    }
    assert (
        to_multiset(estimates.approx_distinct_routes(spark, awkward_data)) == expected
    )


def test_route_estimates_beyond_sketch_capacity_ignore_order_and_duplicates(spark):
    trips_df = generate_trips(
        spark,
        90_000,
        pickup_location_id="id div 300",
        dropoff_location_id="id % 300",
        pickup_datetime="pickup_datetime + make_dt_interval(id % 2)",
    )
    baseline, with_duplicates = (
        as_dict(
            estimates.estimate_distinct_routes(estimates.route_sketches(df)),
            "period",
            "routes",
        )
        for df in (trips_df, trips_df.union(trips_df).repartition(3))
    )
    exact_counts = {
        "2024-01-05": 45_000,
        "2024-01-06": 45_000,
        "2024-01": 90_000,
        "all": 90_000,
    }
    assert baseline == with_duplicates == pytest.approx(exact_counts, rel=0.05)


def test_audit_sample_is_weighted_subset_of_each_stratum(spark, awkward_data):
    trips_df = Dataset(spark, awkward_data).trips()
    sample_df = sample_trips_for_audit(trips_df, size=12)
    columns = ["vendor_id", "pickup_datetime", "dropoff_datetime"]
    assert not to_multiset(sample_df, *columns) - to_multiset(trips_df, *columns)
    stratum_sizes = Counter(
        (row.vendor_id, f"{row.pickup_datetime:%Y-%m}") for row in trips_df.collect()
    )
    assert min(stratum_sizes.values()) < 12 < max(stratum_sizes.values())
    assert to_multiset(
        sample_df, "vendor_id", "year_month", "stratum_trips", "weight"
    ) == {
        (*stratum, size, size / min(size, 12)): min(size, 12)
        for stratum, size in stratum_sizes.items()
    }
    assert to_multiset(
        sample_trips_for_audit(trips_df.repartition(7), size=12)
    ) == to_multiset(sample_df)


def test_stratified_sample_is_uniform_with_duplicate_rows(spark):
    # 400 strata of 30 rows; a third of the rows in each are duplicates with the value 0.
    df = spark.range(12_000).selectExpr(
        "id div 30 AS stratum", "greatest(id % 30 - 9, 0) AS n"
    )
    sample_counts = Counter(
        row.n for row in stratified_sample(df, ["stratum"], 6, seed=1).collect()
    )
    assert sample_counts.total() == 2400
    assert sample_counts.pop(0) == pytest.approx(800, abs=40)
    assert list(sample_counts.values()) == pytest.approx([80] * 20, abs=35)


def test_prefilter_keeps_all_rows_when_keys_exceed_broadcast_limit(spark):
    left_df = spark.range(10)
    right_df = spark.range(3)
    assert prefilter_join_candidates(left_df, right_df, "id", limit=3).count() == 3
    assert prefilter_join_candidates(left_df, right_df, "id", limit=2).count() == 10


def test_counts_duplicate_trip_files_beyond_64_months(spark):
    rows = [
        trip(file_year=2018 + n // 12, file_month=n % 12 + 1) for n in range(130)
    ] * 2
    duplicates_df = repeats(make_df(spark, rows))
    assert to_multiset(duplicates_df, "copies", "file_count", "staged_copies") == {
        (260, 130, 2): 1
    }
