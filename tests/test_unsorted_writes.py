"""Partitioned writes skip the sort, so task memory does not grow with the row count."""

import pytest

from meterbook.plans import catch_up, load, quarantine, transform, vetting
from meterbook.schemas import Table
from tests.events import assert_trips_written_unsorted, recorded

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
ITEMS = Table("raw", "items", {"id": "int", "part": "int"}, ("part",))
QUERIES = [
    catch_up.catch_up_marts,
    quarantine.quarantine_release_run,
    load.append_new_months,
    load.load_row_counts,
    vetting.load_vetted_months,
    transform.transform_and_test,
    transform.stage_trips,
]


def make_interleaved_df(spark, num_partition_values):
    return spark.range(1000, numPartitions=1).selectExpr(
        "id", f"id % {num_partition_values} AS part"
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_writes_trips_without_sorting(spark, awkward_data, tmp_path, query):
    with recorded(spark, tmp_path) as events:
        query(spark, awkward_data)
    assert_trips_written_unsorted(events)
