"""Tests for physical plan properties that query results on small inputs cannot reveal."""

import re

import pytest

from meterbook.analytics import demand, revenue
from meterbook.audits import copies, trips
from meterbook.models import suspects
from meterbook.operators.enrichment import enrich
from meterbook.operators.measures import daily_mart, vendor_day_totals
from meterbook.operators.staging import stage
from meterbook.plans.transform import enrich_trips
from meterbook.sources.dataset import Dataset
from tests.support import to_multiset, override_conf

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def data(spark, small_data):
    return Dataset(spark, small_data)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        with override_conf(spark, "spark.sql.maxMetadataStringLength", "2000"):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_enrichment_uses_broadcast_joins_without_shuffle(data, plan_of):
    plan = plan_of(enrich(stage(data.raw()), data.lookups()))
    assert plan.count("BroadcastHashJoin") == 3
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan
    assert "GreaterThanOrEqual(trip_distance,0.0)" in plan


def test_lookups_above_broadcast_threshold_are_shuffled(spark, data, plan_of):
    expected = to_multiset(enrich(stage(data.raw()), data.lookups()))
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        enriched_df = enrich(stage(data.raw()), data.lookups())
        assert "Broadcast" not in plan_of(enriched_df)
        assert to_multiset(enriched_df) == expected


def test_mart_prunes_columns_and_partially_aggregates_before_single_shuffle(
    data, plan_of
):
    plan = plan_of(daily_mart(vendor_day_totals(data.trips()), data.vendors()))
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_sum" in plan
    assert "store_and_fwd_flag" not in plan and "tolls_amount" not in plan


@pytest.mark.parametrize(
    "query", [copies.repeated_trips, demand.peak_trips_in_progress, demand.top_routes]
)
def test_trips_are_scanned_once_and_never_joined(spark, small_data, plan_of, query):
    plan = plan_of(query(spark, small_data))
    assert plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [
        enrich_trips,
        trips.total_amount_mismatches,
        revenue.charge_breakdown,
        suspects.score_suspect_trips,
    ],
)
def test_wide_projection_codegen_stays_below_jit_limit(
    spark, small_data, plan_of, query
):
    df = query(spark, small_data)
    with override_conf(spark, "spark.sql.adaptive.enabled", "false"):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(-?\d+)", plan_of(df.select("*"), "codegen")
        )
    assert method_sizes and all(
        0 < int(size) < HUGE_METHOD_LIMIT for size in method_sizes
    )
