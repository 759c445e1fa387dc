"""High-cardinality aggregations scale by adding tasks rather than increasing task size."""

import pytest

from meterbook.audits import copies
from tests.events import get_initial_plans, recorded, get_task_metrics
from tests.support import to_multiset, make_df, trip

TRIP_COUNT = 900_000
SETTINGS = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def many_trips(spark, tmp_path_factory):
    """Write synthetic $12 trips, with only the first duplicated, and return the Parquet path."""
    path = str(tmp_path_factory.mktemp("trips") / "raw_trips.parquet")
    df = spark.range(TRIP_COUNT + 1, numPartitions=12).crossJoin(
        make_df(spark, [trip()])
    )
    df.withColumn("pulocationid", df.id % TRIP_COUNT).drop("id").write.parquet(path)
    return path


@pytest.mark.parametrize(
    ("audit", "expected"),
    [
        (copies.repeats, {"pulocationid": 0, "copies": 2}),
        (copies.net_revenue, {"repeated_amount": 12, "net_revenue": 12 * TRIP_COUNT}),
    ],
    ids=["repeats", "net_revenue"],
)
def test_shuffle_records_per_task_are_bounded(
    spark, many_trips, tmp_path, audit, expected
):
    session = spark.newSession()
    for name, value in SETTINGS.items():
        session.conf.set(name, value)
    raw_df = session.read.parquet(many_trips)
    original_conf = session.conf.getAll
    with recorded(spark, tmp_path) as events:
        assert to_multiset(audit(raw_df), *expected) == {tuple(expected.values()): 1}
    for metrics in get_task_metrics(events):
        assert metrics["Shuffle Write Metrics"]["Shuffle Records Written"] <= 500_000
        assert metrics["Shuffle Read Metrics"]["Total Records Read"] <= 500_000
    (agg_plan,) = (
        plan
        for plan in map("\n".join, get_initial_plans(events))
        if "keys=[vendorid" in plan
    )
    assert agg_plan.count("FileScan") == 1 and "Join" not in agg_plan
    assert session.conf.getAll == original_conf
