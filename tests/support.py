"""Test helpers for building synthetic trips and comparing DataFrames."""

from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterbook.crosscheck import get_reference_sql
from meterbook.operators.staging import valid_trips
from meterbook.schemas import RAW_TRIPS, TRIP_FIELDS, Columns
from meterbook.session import session_settings

NAN = float("nan")

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def trip(
    pickup: str | datetime = "2024-01-05 10:00", minutes: float = 10, **overrides
) -> dict:
    """Build a valid raw trip whose file month matches its pickup, with optional field overrides."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        **dict.fromkeys(TRIP_FIELDS),
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "loaded_at": datetime(2025, 1, 1),
        "file_year": start.year,
        "file_month": start.month,
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict], columns: Columns) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def write_parquet_file(
    path: Path, rows: Iterable[dict], columns: Columns = TRIP_FIELDS
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), path)
    return str(path)


def make_df(
    spark: SparkSession, rows: Iterable[dict], columns: Columns = RAW_TRIPS.columns
) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return spark.createDataFrame(make_arrow_table(rows, columns), schema)


def make_valid_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return valid_trips(make_df(spark, rows))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def as_dict(df: DataFrame, *columns: str) -> dict:
    """Collect the last column into a dict keyed by the others, which must form a unique key."""
    rows = df.select(*columns).collect()
    result = {row[0] if len(columns) == 2 else row[:-1]: row[-1] for row in rows}
    assert len(result) == len(rows), "repeated key"
    return result


def override_conf(spark: SparkSession, name: str, value: str) -> AbstractContextManager:
    return session_settings(spark, {name: value})


def assert_matches_sql(result_df: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that the schema and rows match the query's reference SQL run in DuckDB."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = pa.table(conn.sql(get_reference_sql(query)))
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert _arrow_to_multiset(actual) == _arrow_to_multiset(expected)


def _arrow_to_multiset(table: pa.Table) -> Counter:
    columns = (
        ["NaN" if v != v else v for v in column.to_pylist()] for column in table.columns
    )
    return Counter(zip(*columns, strict=True))


def corrupt_files(files: Iterable[str]) -> None:
    """Deliberately corrupt data files so that any attempt to read them fails."""
    for file in files:
        Path(file.removeprefix("file:")).write_bytes(b"broken")
