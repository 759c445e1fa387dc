"""Tests for the batch FIFO queue operators against a sequential simulation and hand-computed results."""

import random
import re
from collections import Counter, defaultdict, deque
from datetime import datetime, timedelta

import pytest

from meterbook.analytics.waits import aggregate_queues_by_zone_hour
from meterbook.operators.queues import match_fifo, queue_states
from meterbook.session import create_local_df
from tests.support import as_dict, to_multiset, trip, make_valid_trips_df

# The key column name deliberately collides with an internal column name.
EVENT_COLUMNS = {
    "bucket": "int",
    "at": "timestamp_ntz",
    "joined": "bigint",
    "called": "bigint",
}
KEYS = ["bucket"]


def generate_events(seed):
    """Generate events with key skew, tied timestamps around the epoch, and queues that fill and drain."""
    rng = random.Random(seed)

    def make_event():
        days = rng.choice([0, 0, 90])
        minutes = rng.randint(-40, 40) * 10
        event_time = datetime(1970, 1, 1) + timedelta(
            days, minutes * 60, rng.randint(0, 1)
        )
        high_count = rng.choice([0, 1, 1, 9])
        low_count = rng.choice([None, 0, 1, 2])
        counts = (
            (high_count, low_count) if minutes % 300 < 150 else (low_count, high_count)
        )
        return (
            rng.choice([1] * 12 + [2, 3, None]),
            event_time if rng.random() < 0.97 else None,
            *counts,
        )

    return [make_event() for _ in range(400)]


def simulate_queues(events):
    arrivals = Counter()
    requests = Counter()
    queues = defaultdict(deque)
    states = []
    pairs = Counter()
    for key, event_time, joined, called in events:
        if None not in (key, event_time):
            arrivals[key, event_time] += joined or 0
            requests[key, event_time] += called or 0
    cumulative_arrivals = Counter()
    for (key, event_time), joined in sorted(arrivals.items()):
        queue = queues[key]
        queue.extend([event_time] * joined)
        cumulative_arrivals[key] += joined
        served = min(requests[key, event_time], len(queue))
        pairs.update((key, queue.popleft(), event_time) for _ in range(served))
        states.append(
            (
                key,
                event_time,
                joined,
                requests[key, event_time],
                served,
                len(queue),
                cumulative_arrivals[key],
            )
        )
    pairs.update(
        (key, joined_at, None) for key, queue in queues.items() for joined_at in queue
    )
    return Counter(states), pairs


def sum_rows_by_pair(pairs_df):
    group_columns = ["bucket", "joined_at", "served_at"]
    return as_dict(
        pairs_df.groupBy(*group_columns).sum("rows"), *group_columns, "sum(rows)"
    )


@pytest.mark.parametrize(
    ("bucket", "block"),
    [(timedelta(seconds=1), 1), (timedelta(hours=1), 7), (timedelta(days=999), 2**16)],
)
def test_states_and_pairs_match_sequential_simulation(spark, bucket, block):
    events = generate_events(block)
    expected_states, expected_pairs = simulate_queues(events)
    states_df = queue_states(
        create_local_df(spark, events, EVENT_COLUMNS), KEYS, bucket
    )
    assert to_multiset(states_df) == expected_states
    assert sum_rows_by_pair(match_fifo(states_df, KEYS, block)) == expected_pairs


def test_large_event_counts_are_matched_without_exploding_rows(spark):
    day1, day2, day3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    events = [(1, day1, 3 * 10**9, 0), (1, day2, 5, 10**9), (1, day3, 0, 2 * 10**9 + 1)]
    assert sum_rows_by_pair(
        match_fifo(
            queue_states(create_local_df(spark, events, EVENT_COLUMNS), KEYS), KEYS
        )
    ) == {
        (1, day1, day2): 10**9,
        (1, day1, day3): 2 * 10**9,
        (1, day2, day3): 1,
        (1, day2, None): 4,
    }


def test_handles_empty_input_and_rejects_reserved_key_names(spark):
    empty_df = create_local_df(spark, [], EVENT_COLUMNS)
    assert match_fifo(queue_states(empty_df, KEYS), KEYS).isEmpty()
    with pytest.raises(ValueError):
        queue_states(empty_df, ["joined"])


def test_only_bucket_summary_windows_partition_by_key_alone(spark, capsys):
    states_df = queue_states(
        create_local_df(spark, generate_events(0), EVENT_COLUMNS), KEYS
    )
    match_fifo(states_df, KEYS).explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert set(re.findall(r"Window .*\], \[(.*)\], \[(\w+) .*\]\n", plan)) == {
        ("key_0, bucket", "at"),
        ("key_0", "bucket"),
        ("key_0, block", "stop"),
    }


def test_zone_hour_queue_metrics_match_hand_computed_values(spark):
    def make_dropoff(dropoff_time):
        pickup_time = datetime.fromisoformat(f"2024-03-10 {dropoff_time}") - timedelta(
            minutes=10
        )
        return trip(pickup_time, pulocationid=None, dolocationid=5)

    def make_pickup(pickup_time, **overrides):
        return trip(
            f"2024-03-10 {pickup_time}", pulocationid=5, dolocationid=None, **overrides
        )

    rows = [
        # The first pickup has no queued cab. Of three cabs, one leaves immediately and one after 30 minutes.
        make_pickup("00:59"),
        *[make_dropoff("01:00")] * 3,
        make_pickup("01:00"),
        make_dropoff("01:10"),
        make_pickup("01:20", total_amount=-1.0),
        make_pickup("01:30"),
        # The third cab waits across the DST transition; the fourth is dropped when the queue resets at 04:00.
        make_pickup("03:30"),
        make_pickup("04:00"),
    ]
    assert set(
        to_multiset(aggregate_queues_by_zone_hour(make_valid_trips_df(spark, rows)))
    ) == {
        (5, 0, 0, 0, None, None, 1, 1, 0),
        (5, 1, 4, 1, 1800, 9000, 2, 0, 3),
        (5, 3, 0, 0, None, None, 1, 0, 1),
        (5, 4, 0, 0, None, None, 1, 1, 0),
    }
