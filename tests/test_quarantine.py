"""Tests for quarantined and published trips against hand-computed results."""

from decimal import Decimal

import pytest
from meterbook.plans import quarantine
from meterbook.plans.quarantine import (
    QUARANTINE_MOVES,
    revalidate_trips,
    transform_with_quarantine,
)
from meterbook.plans.transform import transform
from meterbook.schemas import (
    DAILY_METRICS,
    QUARANTINED_TRIPS,
    MONTHLY_METRICS,
    PAYMENTS,
    RAW_TRIPS,
    STAGED_TRIPS,
    VENDORS,
)
from meterbook.session import create_local_df
from meterbook.sources.dataset import TABLE_SCHEMAS
from meterbook.sources.lookups import build_standard_lookups
from tests.support import to_multiset, trip, write_parquet_file

FEBRUARY = "2024-02-05 10:00"
MARCH = "2024-03-05 10:00"
# Each trip is identified by its total_amount.
TRIPS = [
    trip(total_amount=1.005, passenger_count=-0.5, payment_type=None),
    trip(total_amount=2.0, vendorid=None, passenger_count=-0.51),
    trip(total_amount=-3.0, vendorid=None),
    *[trip(FEBRUARY, total_amount=4.0, vendorid=3)] * 2,
    trip(FEBRUARY, total_amount=5.0, vendorid=2),
    trip(FEBRUARY, total_amount=6.0, vendorid=3, payment_type=9),
    trip(MARCH, total_amount=7.0, payment_type=2),
]
PUBLISHED_TABLES = (
    STAGED_TRIPS,
    QUARANTINED_TRIPS,
    DAILY_METRICS,
    MONTHLY_METRICS,
    VENDORS,
    PAYMENTS,
    QUARANTINE_MOVES,
)


def make_lookups(spark, vendor_rows, payment_codes):
    return build_standard_lookups(spark)._replace(
        vendors=create_local_df(spark, vendor_rows, VENDORS.columns),
        payments=create_local_df(
            spark, [(code, "Label") for code in payment_codes], PAYMENTS.columns
        ),
    )


@pytest.fixture
def second_lists(spark):
    return make_lookups(
        spark, [(1, "Renamed"), (2, None), (3, "Third"), (3, "Third")], [1, 1]
    )


def test_monthly_summary_covers_quarantine_and_release_runs(spark, tmp_path):
    lines_by_file = {
        "vendor_info.csv": ["2,A header", "1,One", '"3","Third, Inc"', "3,", '2,"open'],
        "payment_info.csv": ["code,label", "1,Card", "01,Card again", "2,"],
    }
    tables = {
        "vendor_info": [(1, "One"), (2, "Two")],
        "payment_info": [(1, "Card"), (2, "Cash")],
        "ratecode_info": [],
        "lookup_lines": [
            (file_name, *line)
            for file_name, lines in lines_by_file.items()
            for line in enumerate(lines, 1)
        ],
    }
    write_parquet_file(tmp_path / "raw_trips.parquet", TRIPS, RAW_TRIPS.columns)
    for name, rows in tables.items():
        records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
        write_parquet_file(tmp_path / f"{name}.parquet", records, TABLE_SCHEMAS[name])
    assert set(
        to_multiset(quarantine.quarantine_release_run(spark, str(tmp_path)))
    ) == {
        ("2024-01", 1, 0, 0, 1, 1, Decimal("1.01")),
        ("2024-02", 3, 2, 1, 2, 2, 8),
        ("2024-03", 0, 0, 1, 1, 0, 0),
    }
