"""A delivery that exceeds the change tolerances is not loaded, leaving its month unchanged."""

from datetime import datetime
from decimal import Decimal

import pytest

from meterbook.functions.periods import Month
from meterbook.plans.vetting import (
    Tolerance,
    delivery_impact,
    vet,
)
from tests.support import NAN, make_df, trip

NOW = datetime(2025, 6, 15)
PERCENTAGE_COLUMNS = ["lost_pct", "gained_pct", "repriced_pct", "rejected_pct"]


def day(month, day_of_month, trip_count, amount=10.0, **overrides):
    return [
        trip(datetime(2024, month, day_of_month, 10), total_amount=amount, **overrides)
    ] * trip_count


def test_delivery_impact_flags_each_violation_type(spark):
    """Compare deliveries with a baseline of ten $10 trips on days 1 and 2 of months 1 to 10."""
    loaded_rows = [
        row for month in range(1, 11) for n in (1, 2) for row in day(month, n, 10)
    ]
    loaded_rows += day(1, 1, 3, NAN) + day(1, 1, 3, -float("inf"))
    cases = {
        # Row loss exactly at the tolerance, plus a new day.
        1: (day(1, 1, 9) + day(1, 2, 10) + day(1, 3, 50), (5, 0, 0, 0, None)),
        # Rows for a new day or a different vendor do not offset missing rows.
        2: (day(2, 1, 10) + day(2, 3, 10), (50, 0, 0, 0, "lost")),
        3: (day(3, 1, 10) + day(3, 2, 10, vendorid=None), (50, 0, 0, 0, "lost")),
        4: (day(4, 1, 20) + day(4, 2, 20), (0, 100, 0, 0, "gained")),
        5: (day(5, 1, 10, 1000.0) + day(5, 2, 10, 1000.0), (0, 0, 9900, 0, "repriced")),
        6: (day(6, 1, 10, 15.0) + day(6, 2, 10, 5.0), (0, 0, 50, 0, "repriced")),
        # A file containing another month's rows, and an empty file.
        7: (day(6, 1, 20, file_month=7), (100, 0, 0, 100, "lost,rejected")),
        8: ([], (100, 0, 0, None, "lost")),
        9: (day(9, 1, 10, 10.005) + day(9, 2, 10), (0, 0, Decimal("0.05"), 0, None)),
        11: (
            day(11, 1, 2) + day(11, 1, 1, NAN),
            (None, None, None, Decimal("33.33"), "rejected"),
        ),
        12: ([], (None, None, None, None, None)),
    }
    incoming_df = make_df(
        spark, [row for rows, _ in cases.values() for row in rows] + day(10, 1, 1)
    )
    impact_df = delivery_impact(
        make_df(spark, loaded_rows), incoming_df, [Month(2024, n) for n in cases]
    )
    by_month = {int(row.year_month[5:]): row for row in impact_df.collect()}
    assert {n: row[5:] for n, row in by_month.items()} == {
        n: case[1] for n, case in cases.items()
    }
    assert impact_df.columns[5:9] == PERCENTAGE_COLUMNS and by_month[1][1:5] == (
        20,
        69,
        200,
        690,
    )


@pytest.mark.parametrize("limit", [-1, NAN])
def test_tolerance_rejects_invalid_percentage(limit):
    with pytest.raises(ValueError):
        Tolerance(lost=limit)
