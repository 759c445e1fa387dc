"""A small synthetic test dataset consisting mostly of edge cases."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from meterbook.schemas import CHARGES, TRIP_FIELDS
from meterbook.sources.dataset import TABLE_SCHEMAS
from tests.support import NAN, trip, write_parquet_file

SOURCE_URL = "https://open-trips.example/monthly/"

# Rounding ties that doubles cannot represent, floating-point noise, signed zeros and missing values.
_AMOUNTS = [
    0.0,
    -0.0,
    0.004,
    0.005,
    1.005,
    1.0049999999999997,
    2.675,
    0.1 + 0.2,
    7.5,
    7.5,
    30.0,
]
_INVALID_AMOUNTS = [None, NAN, -0.001, -0.005, -7.5]
# Midnight, DST transition hours and time slot boundaries.
_PICKUP_TIMES = [
    "00:00:00",
    "00:30:00",
    "01:00:00.000001",
    "01:45:00",
    "02:15:00",
    "02:45:00",
    "23:50:00",
]
_DURATION_MINUTES = [
    0.5,
    1.5,
    10,
    10,
    10.25,
    12,
    30,
    75,
    1e-6 / 60,
    1440,
    60 * 24 * 40,
    0,
    -5,
]
_RAW_DAYS_BY_MONTH = {
    (2023, 11): [5, 6, 12, 19, 26, 30],
    (2023, 12): [3, 10, 17, 24, 31],
    (2024, 1): [1, 7, 14],
    (2024, 3): [9, 10, 11, 31],
    (2024, 11): [3, 4],
    (2025, 2): [1, 10, 11],
}
_SOURCE_DAYS_BY_MONTH = {
    (2024, 2): [28, 29],
    (2024, 3): [10, 12],
    (2025, 2): [1, 11, 20],
    (2025, 4): [2],
}


def _generate_trips(
    rng: random.Random, year: int, month: int, days: list[int]
) -> list[dict]:
    def sample_amount() -> float | None:
        return rng.choice(_AMOUNTS if rng.random() < 0.9 else _INVALID_AMOUNTS)

    rows = []
    for _ in range(25 * len(days)):
        row = trip(
            f"{year}-{month:02d}-{rng.choice(days):02d} {rng.choice(_PICKUP_TIMES)}",
            rng.choice(_DURATION_MINUTES),
            vendorid=rng.choice([1, 1, 1, 1, 1, 2, 2, 9, None]),
            passenger_count=rng.choice([None, NAN, -1.0, -0.5, 0.5, 1.0, 1.5, 2.5]),
            ratecodeid=rng.choice([None, NAN, 1.0, 1.0, 1.5, 2.5, 90.0]),
            store_and_fwd_flag=rng.choice([None, "", "N", "n", "N ", "Ｙ", "🚕" * 300]),
            pulocationid=rng.choice([None, -3, 1, 1, 1, 2, 3, 2**40]),
            dolocationid=rng.choice([None, 1, 2, 2, 2, 3, 5]),
            payment_type=rng.choice([None, 1, 1, 2, 12]),
            loaded_at=datetime(year, month, 28)
            + timedelta(days=rng.choice([5, 5, 40, 200])),
            **{
                name: sample_amount()
                for name in ("trip_distance", "total_amount", *CHARGES[:-1])
            },
        )
        rows.append(row)
        anomaly_draw = rng.random()
        if anomaly_draw < 0.15:
            rows += [row] * rng.choice([1, 2, 9])
        elif anomaly_draw < 0.3 and row["total_amount"] is not None:
            rows += [row | {"total_amount": -row["total_amount"]}] * rng.choice([1, 2])
        elif anomaly_draw < 0.35:
            rows.append(
                row
                | {rng.choice(["tpep_pickup_datetime", "tpep_dropoff_datetime"]): None}
            )
        elif anomaly_draw < 0.4:
            rows.append(row | {"tpep_pickup_datetime": datetime(2009, 1, 1)})
    return rows


def _build_trip_tables(rng: random.Random) -> dict[str, list[dict]]:
    raw_rows = [
        row
        for month, days in _RAW_DAYS_BY_MONTH.items()
        for row in _generate_trips(rng, *month, days)
    ]
    raw_rows += [
        row | {"file_year": 2024, "file_month": 1} for row in rng.sample(raw_rows, 60)
    ]
    raw_rows += [
        trip("2024-05-01 08:00", trip_distance=-1.0, loaded_at=datetime(2023, 1, 1))
    ]
    raw_rows += [trip("2024-11-03 09:00", file_year=2025, file_month=2)]
    source_rows = [
        row for row in raw_rows if (row["file_year"], row["file_month"]) == (2024, 3)
    ][:50]
    for month, days in _SOURCE_DAYS_BY_MONTH.items():
        source_rows += [
            row for row in _generate_trips(rng, *month, days) if row["vendorid"] != 9
        ]
    source_rows.append(trip("2024-11-20 08:00", total_amount=NAN))
    name_template = "raw_{file_year}_{file_month}.parquet"
    named_rows = [
        row | {"file_name": name_template.format(**row)} for row in source_rows
    ]
    invalid_names = [
        "raw_2024_01.parquet",
        "RAW_2024_1.parquet",
        "raw_2024_1.parquet\n",
        "notes.txt",
    ]
    return {
        "raw_trips": raw_rows,
        "source_trips": named_rows + [trip(file_name=name) for name in invalid_names],
    }


def _build_file_column_rows() -> list[tuple]:
    base_schema = list(TRIP_FIELDS.items())
    type_overrides = {
        "vendorid": "int",
        "passenger_count": "bigint",
        "payment_type": "double",
    }
    file_schemas = {
        "raw_2024_1.parquet": base_schema,
        "raw_2024_2.parquet": [
            (f"\t{name.upper()} ", type_overrides.get(name, dtype))
            for name, dtype in base_schema[-2::-1]
        ],
        "raw_2024_3.parquet": [*base_schema, ("Fleet Tag", "string")],
        "raw_2024_11.parquet": [*base_schema, ("VendorID", "int")],
        "raw_2025_2.parquet": base_schema,
        "raw_2025_4.parquet": [
            (name, "string" if name == "dolocationid" else dtype)
            for name, dtype in base_schema[1:]
        ],
        "notes.txt": [("text", "string"), ("text", "string")],
    }
    return [
        (file, position, *column)
        for file, columns in file_schemas.items()
        for position, column in enumerate(columns, 1)
    ]


def _build_small_tables() -> dict[str, list[tuple]]:
    now = datetime(2024, 12, 31, 23, 59)
    month_ranges = [
        (None, None),
        ("", "soon"),
        ("2023-11", "2024-3"),
        ("2025-2", "2025-04"),
        ("0999-12", "1000-01"),
        ("2024-05", "2024-04"),
        ("2024-13", "2025-01"),
        ("0000-01", "2024-01"),
        ("2024-01\n", "2024-02"),
        ("２０２４-01", "2024-02"),
    ]
    http_statuses = {
        "2024-01": 200,
        "2024-02": 200,
        "2024-03": 200,
        "2024-11": 204,
        "2024-12": None,
    }
    http_statuses |= {
        "2025-01": 200,
        "2025-02": 200,
        "2025-03": 301,
        "2025-04": 200,
        "2025-5": 200,
    }
    landed_stems = [
        "raw_2024_1",
        "raw_2024_2",
        "raw_2025_4",
        "raw_2025_02",
        "Raw_2024_3",
        "raw_0999_12",
    ]
    vendor_lines = [
        "vendor_id,vendor_name",
        "1,Old",
        '"01","New, ""Ltd"""',
        "2,",
        '9,"open',
        "x,y",
    ]
    return {
        "file_columns": _build_file_column_rows(),
        "source_files": [
            (f"{SOURCE_URL}{month}.parquet", status)
            for month, status in http_statuses.items()
        ]
        + [("https://mirror.example/2024-02.parquet", 200), ("2024-12.parquet", 200)],
        "landed_files": [(f"/a_1/raw_2_3/{stem}.parquet", now) for stem in landed_stems]
        + [("raw_2024_3.parquet", now), ("/b/raw_2024_1.parquet", now), ("/b/", now)],
        "run_requests": [
            (n, now, *month_range, n % 4 == 3)
            for n, month_range in enumerate(month_ranges)
        ],
        "lookup_lines": [
            ("vendor_info.csv", n, line) for n, line in enumerate(vendor_lines, 1)
        ]
        + [("payment_info.csv", 1, "1,A header"), ("payment_info.csv", 2, "1, Card\\ ")]
        + [("other.csv", 2, "1,Ignored")],
        "vendor_info": [(1, 'Cabs, "Vans" & Söhne'), (2, "Second"), (3, "Idle")],
        "payment_info": [(1, "Card"), (2, "Cash")],
        "ratecode_info": [(1, "Meter"), (90, "Unknown")],
    }


def write_edge_case_dataset(output_dir: Path) -> None:
    tables = _build_trip_tables(random.Random(7))
    for name, rows in _build_small_tables().items():
        tables[name] = [
            dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows
        ]
    for name, rows in tables.items():
        write_parquet_file(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
