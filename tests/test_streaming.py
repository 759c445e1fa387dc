"""Streaming results are independent of arrival order and survive restarts and crashes."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterbook.functions.times import utc_now
from meterbook.operators.deliveries import with_file_month
from meterbook.operators.staging import nan_to_null
from meterbook.schemas import DAILY_METRICS, RAW_TRIPS, TRIP_FIELDS
from meterbook.sources.dataset import Dataset
from meterbook.streaming import intake, marts, zones
from meterbook.streaming.runner import Runner, await_queries
from tests.support import (
    assert_matches_sql,
    to_multiset,
    override_conf,
    trip,
    write_parquet_file,
)


@pytest.fixture
def runner(spark):
    with override_conf(spark, "spark.sql.shuffle.partitions", "2"):
        yield Runner.temporary(spark)


@pytest.fixture
def whole(spark, awkward_data):
    return Dataset(spark, awkward_data)


@pytest.fixture
def arriving(spark, tmp_path):
    for table in ("raw_trips", "source_trips"):
        (tmp_path / f"{table}.parquet").mkdir()
    return Dataset(spark, str(tmp_path))


def delete_last_commit(runner):
    """Simulate a crash between writing a batch's output and committing it to the checkpoint."""
    for commits_dir in Path(runner.warehouse.root.removeprefix("file:")).glob(
        "checkpoints/*/commits"
    ):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()


@pytest.fixture
def feed(runner, whole, arriving):
    """Stream each table in two random halves, stopping after each, then replay the last batch."""

    def feed_tables(tables, start_stream, *inputs):
        def run_to_completion():
            queries = start_stream(runner, *inputs)
            await_queries(*(queries if isinstance(queries, list) else [queries]))

        for name in tables:
            rows = pq.read_table(whole.path(name))
            indices = random.Random(5).sample(range(len(rows)), len(rows))
            for half in range(2):
                pq.write_table(
                    rows.take(indices[half::2]), f"{arriving.path(name)}/{half}.parquet"
                )
                run_to_completion()
        delete_last_commit(runner)
        run_to_completion()

    return feed_tables


def test_load_appends_each_row_exactly_once(runner, whole, arriving, feed):
    started_at = utc_now()
    stream = arriving.stream("source_trips")
    feed(["source_trips"], intake.start_load, stream)
    stored_df = runner.appended(intake.STREAMED_RAW)
    assert stored_df.dtypes == list(RAW_TRIPS.columns.items())
    assert to_multiset(stored_df.drop("loaded_at")) == to_multiset(
        nan_to_null(whole.offered())
    )
    load_times = to_multiset(stored_df, "loaded_at")
    assert len(load_times) == 2 and all(
        started_at < loaded_at < utc_now() for (loaded_at,) in load_times
    )


def test_quality_counts_match_sql(runner, whole, arriving, feed):
    stream = arriving.stream("source_trips")
    lookups = whole.lookups()
    feed(["source_trips"], intake.start_fault_counts, stream, lookups)
    counts_df = runner.warehouse.read(intake.FILE_QUALITY_METRICS)
    assert_matches_sql(counts_df, intake.stream_quality_counts, whole.folder)


def test_deduplication_matches_sql(runner, whole, arriving, feed):
    stream = arriving.stream("raw_trips")
    feed(["raw_trips"], intake.start_deduplication, stream)
    stored_df = runner.warehouse.read(intake.DISTINCT_TRIPS).select(*TRIP_FIELDS)
    assert_matches_sql(stored_df, intake.stream_distinct_trips, whole.folder)


@pytest.mark.parametrize(
    "tables", [["raw_trips", "source_trips"], ["source_trips", "raw_trips"]]
)
def test_keeps_latest_revision_regardless_of_arrival_order(
    runner, whole, arriving, feed, tables
):
    revised_df = with_file_month(arriving.stream("source_trips"))
    revisions_df = marts.union_revisions(arriving.stream("raw_trips"), revised_df)
    feed(tables, marts.start_latest_issues, revisions_df)
    mart_df = runner.warehouse.read(marts.LATEST_REVISIONS)
    assert_matches_sql(mart_df, marts.stream_month_replacement, whole.folder)


@pytest.mark.parametrize(
    ("start", "table", "query"),
    [
        (zones.start_demand, zones.ZONE_DEMAND, zones.stream_zone_demand),
        (zones.start_spells, zones.ZONE_SESSIONS, zones.stream_zone_busy_spells),
    ],
    ids=["demand", "spells"],
)
def test_zone_views_match_sql(runner, whole, arriving, feed, start, table, query):
    stream = arriving.stream("raw_trips")
    feed(["raw_trips"], start, stream)
    assert_matches_sql(
        runner.warehouse.read(table).drop("year_month"), query, whole.folder
    )


def test_late_pickup_merges_sessions_across_month_boundary(runner, arriving):
    initial_pickups = [
        "2024-01-31 23:40",
        "2024-02-01 00:40",
        "2024-02-01 01:10:00.000001",
    ]
    for n, pickups in enumerate([initial_pickups, ["2024-02-01 00:10"]]):
        write_parquet_file(
            Path(arriving.path("raw_trips"), str(n)),
            map(trip, pickups),
            RAW_TRIPS.columns,
        )
        await_queries(zones.start_spells(runner, arriving.stream("raw_trips")))
    assert to_multiset(
        runner.warehouse.read(zones.ZONE_SESSIONS), "spell_start", "total_trips"
    ) == {
        (datetime(2024, 1, 31, 23, 40), 3): 1,
        (datetime(2024, 2, 1, 1, 10, 0, 1), 1): 1,
    }


def test_extends_multi_month_session_without_reading_old_partitions(runner, arriving):
    start = datetime(2023, 11, 30, 23)
    step = timedelta(minutes=30)
    pickups = [start + n * step for n in range(48 * 63)]
    marts_dir = Path(runner.warehouse.root.removeprefix("file:"), "marts")
    for n, batch in enumerate([pickups[:-5], pickups[-5:]]):
        write_parquet_file(
            Path(arriving.path("raw_trips"), str(n)),
            map(trip, batch),
            RAW_TRIPS.columns,
        )
        await_queries(zones.start_spells(runner, arriving.stream("raw_trips")))
        # Corrupt the partitions before February so that any attempt to read them fails.
        partitions = marts_dir.glob("zone_spells_slots/batch=*/year_month=*")
        old_partitions = [
            partition
            for partition in partitions
            if partition.name < "year_month=2024-02"
        ]
        assert len(old_partitions) == 3
        for file in (
            file for partition in old_partitions for file in partition.glob("*.parquet")
        ):
            file.write_bytes(b"broken")
    sessions_df = runner.warehouse.read(zones.ZONE_SESSIONS).drop("pickup_location_id")
    assert to_multiset(sessions_df) == {
        (start, pickups[-1], 3024, 12 * 3024, "2024-02"): 1
    }


def test_sliding_windows_span_month_boundary_in_both_directions(runner, arriving):
    for n, pickup in enumerate(
        ["2024-02-01 00:00", "2024-01-31 23:45", "2024-02-01 00:44:59"]
    ):
        write_parquet_file(
            Path(arriving.path("raw_trips"), str(n)), [trip(pickup)], RAW_TRIPS.columns
        )
        await_queries(zones.start_demand(runner, arriving.stream("raw_trips")))
    windows = runner.warehouse.read(zones.ZONE_DEMAND).orderBy("period_start").collect()
    assert windows[0].period_start == datetime(2024, 1, 31, 23)
    assert [window.total_trips for window in windows] == [1, 2, 2, 3, 2, 1, 1]


def test_stream_with_trigger_interval_keeps_running(runner, whole, arriving):
    interval_runner = Runner(runner.warehouse, interval="100 milliseconds")
    query = marts.start_daily_mart(
        interval_runner, arriving.stream("raw_trips"), whole.vendors()
    )
    try:
        for n in range(2):
            temp_file = Path(
                write_parquet_file(
                    Path(arriving.folder, "draft"), [trip()], RAW_TRIPS.columns
                )
            )
            temp_file.rename(f"{arriving.path('raw_trips')}/{n}.parquet")
            query.processAllAvailable()
            assert to_multiset(runner.warehouse.read(DAILY_METRICS), "total_trips") == {
                (n + 1,): 1
            }
    finally:
        query.stop()
