"""Test the as-of join and next-fare wait times against brute-force and hand-computed results."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from meterbook.analytics.waits import aggregate_waits_by_zone_hour
from meterbook.operators.asof import asof_join
from meterbook.session import create_local_df
from tests.support import to_multiset, trip, make_valid_trips_df

LEFT_COLUMNS = {"key": "int", "at": "timestamp_ntz", "row": "int"}
RIGHT_COLUMNS = {"key": "int", "seen": "timestamp_ntz", "match": "int"}


def generate_events(seed):
    """Generate key-skewed events with ties, long gaps, and times around bucket edges and the epoch."""
    rng = random.Random(seed)

    def random_timestamp():
        days = rng.choice([0, 0, 0, 200, -9000])
        minutes = rng.randint(-6, 6) * 30
        return datetime(1970, 1, 1) + timedelta(
            days, minutes * 60, rng.choice([0, 0, 1, -1])
        )

    keys = [1] * 12 + [2, 3, seed + 10, None]
    return [
        (
            rng.choice(keys),
            random_timestamp() if rng.random() < 0.95 else None,
            rng.randint(0, 2),
        )
        for _ in range(150)
    ]


@pytest.mark.parametrize(
    "bucket", [timedelta(seconds=1), timedelta(hours=1), timedelta(days=999)]
)
@pytest.mark.parametrize("direction", ["forward", "backward"])
def test_asof_join_matches_brute_force(spark, direction, bucket):
    left_rows = generate_events(0)
    right_rows = generate_events(1)

    def find_nearest(key, ts):
        candidates = [
            row[1:]
            for row in right_rows
            if None not in (key, ts, row[1]) and row[0] == key
        ]
        if direction == "forward":
            return min(
                (candidate for candidate in candidates if candidate[0] >= ts),
                default=(None, None),
            )
        return max(
            (candidate for candidate in candidates if candidate[0] <= ts),
            default=(None, None),
        )

    input_dfs = create_local_df(spark, left_rows, LEFT_COLUMNS), create_local_df(
        spark, right_rows, RIGHT_COLUMNS
    )
    joined_df = asof_join(*input_dfs, ["key"], "at", "seen", direction, bucket)
    assert joined_df.columns == ["key", "at", "row", "seen", "match"]
    assert to_multiset(joined_df) == Counter(
        (*row, *find_nearest(*row[:2])) for row in left_rows
    )


def test_asof_join_handles_empty_inputs_and_rejects_column_collisions(spark):
    rows = generate_events(0)
    left_df = create_local_df(spark, rows, LEFT_COLUMNS)
    empty_df = create_local_df(spark, [], RIGHT_COLUMNS)
    assert to_multiset(asof_join(left_df, empty_df, ["key"], "at", "seen"), "seen") == {
        (None,): len(rows)
    }
    assert asof_join(empty_df, left_df, ["key"], "seen", "at").isEmpty()
    with pytest.raises(ValueError, match="both sides have the column at, row"):
        asof_join(left_df, left_df, ["key"], "at", "at")


def test_aggregates_waits_by_zone_and_hour(spark):
    def make_dropoff(dropoff_time, zone=5):
        pickup_time = datetime.fromisoformat(dropoff_time) - timedelta(minutes=10)
        return trip(pickup_time, pulocationid=None, dolocationid=zone)

    def make_pickup(pickup_time, **overrides):
        return trip(pickup_time, pulocationid=5, dolocationid=None, **overrides)

    rows = [
        # Three waits of 0 s, one of 0.999999 s, one of 1,200 s, and one across a DST transition.
        *[make_dropoff("2024-03-10 01:00"), make_pickup("2024-03-10 01:00")] * 3,
        make_dropoff("2024-03-10 01:29:59.000001"),
        make_dropoff("2024-03-10 01:10"),
        make_pickup("2024-03-10 01:20", total_amount=-1.0),
        make_pickup("2024-03-10 01:30", vendorid=2),
        make_dropoff("2024-03-10 01:45"),
        make_pickup("2024-03-10 03:45"),
        # A 92-day wait, then two dropoffs with no subsequent pickup.
        make_dropoff("2024-03-10 04:00"),
        make_pickup("2024-06-10 04:00"),
        make_dropoff("2024-06-10 04:00:00.000001"),
        make_dropoff("2024-03-10 01:00", zone=6),
    ]
    assert set(
        to_multiset(aggregate_waits_by_zone_hour(make_valid_trips_df(spark, rows)))
    ) == {
        (5, 1, 6, 0, 0, 7200),
        (5, 4, 2, 1, 92 * 86400, 92 * 86400),
        (6, 1, 1, 1, None, None),
    }


def test_only_bucket_summary_window_is_partitioned_by_key_alone(spark, capsys):
    left_df, right_df = (
        create_local_df(spark, generate_events(0), columns)
        for columns in (LEFT_COLUMNS, RIGHT_COLUMNS)
    )
    asof_join(left_df, right_df, ["key"], "at", "seen").explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    row_window, summary_window = (
        part.splitlines() for part in plan.split("+- Window ")[1:]
    )
    assert "Join" not in plan and "], [key_0, bucket], [" in row_window[0]
    assert re.search(r"Aggregate\(keys?=\[key_0, bucket\]", summary_window[3])
