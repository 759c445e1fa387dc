"""Tests for end-to-end pipeline runs from a source directory and for the CLI."""

from datetime import datetime

import pytest
from meterbook.plans.ingest import requested_months
from meterbook.plans.run import run


def get_actions(steps):
    return [step.action for step in steps]


@pytest.mark.parametrize(
    ("bounds", "months"),
    [
        (("2023-11", "2024-1"), ["2023-11", "2023-12", "2024-01"]),
        (("2024-02", "2024-01"), []),
        (("soon", None), [f"2031-{month:02d}" for month in range(1, 13)]),
    ],
)
def test_bounds_expand_to_month_range(spark, bounds, months):
    requested_df = requested_months(spark, *bounds, now=datetime(2031, 12, 31, 23))
    assert [row.year_month for row in requested_df.collect()] == months
