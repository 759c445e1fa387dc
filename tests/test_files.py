"""Tests for fetching monthly files, reading them, and loading them into the raw table."""

import io
import urllib.error
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterbook.plans.fetch import land_available
from meterbook.schemas import TRIP_FIELDS
from meterbook.sources import transfer
from meterbook.sources.landing import FetchError, Landing, FetchRequest, Source
from meterbook.sources.monthly_files import read_monthly_files, union_valid_files
from tests.support import NAN, as_dict, to_multiset, trip, write_parquet_file

NOW = datetime(2025, 6, 15)


def write_columns(path: Path, *columns: tuple[str, pa.Array]) -> str:
    names, arrays = zip(*columns, strict=True)
    pq.write_table(pa.Table.from_arrays(list(arrays), list(names)), path)
    return str(path)


def test_schema_drift_is_normalized_across_files(spark, tmp_path):
    utc_timestamps = pa.array(
        [datetime(2024, 11, 3, 6, 30, tzinfo=UTC)], pa.timestamp("us", "UTC")
    )
    paths = [
        write_columns(
            tmp_path / "raw_2024_1.parquet",
            (" Passenger_Count\t", pa.array([3], pa.int64())),
            ("VendorID", pa.array([2], pa.int32())),
            ("airport_fee", pa.nulls(1)),
            ("tpep_dropoff_datetime", pa.nulls(1)),
            ("tpep_pickup_datetime", utc_timestamps),
        ),
        write_columns(
            tmp_path / "raw_2024_10.parquet",
            ("vendorid", pa.array([1.0, NAN])),
            ("passenger_count", pa.array([NAN, 1.5])),
            ("airport_fee", pa.array(["1.25", None])),
        ),
    ]
    df = union_valid_files(spark, read_monthly_files(spark, paths))
    assert df.dtypes == [
        *TRIP_FIELDS.items(),
        ("file_year", "int"),
        ("file_month", "int"),
    ]
    columns = [
        "file_month",
        "vendorid",
        "passenger_count",
        "airport_fee",
        "tpep_pickup_datetime",
    ]
    assert to_multiset(df, *columns) == {
        (1, 2, 3.0, None, datetime(2024, 11, 3, 6, 30)): 1,
        (10, 1, None, 1.25, None): 1,
        (10, None, 1.5, None, None): 1,
    }


@pytest.mark.parametrize("second", ["Fleet_Tag", "vendorid", "VendorID", "vendorid "])
def test_rejects_file_and_reports_unknown_or_duplicate_column(spark, tmp_path, second):
    values = pa.array([1])
    path = write_columns(
        tmp_path / "raw_2024_1.parquet", ("vendorid", values), (second, values)
    )
    (file,) = read_monthly_files(spark, [path])
    assert second.strip().lower() in file.error.lower()
    assert union_valid_files(spark, [file]).isEmpty()


def test_rejects_invalid_file_names_and_duplicate_months(spark):
    with pytest.raises(ValueError, match="not named"):
        read_monthly_files(spark, ["/raw_2024_1.parquet/notes.txt"])
    with pytest.raises(ValueError, match="two files"):
        read_monthly_files(spark, ["/a/raw_2024_1.parquet", "/b/raw_2024_1.parquet"])


@pytest.fixture(params=[1 << 20, 1500], ids=["whole", "in ranges"])
def landing(request, spark, tmp_path):
    return Landing(
        spark, str(tmp_path / "new folder" / "landing"), range_bytes=request.param
    )


def test_available_months_are_copied_byte_for_byte(spark, landing, tmp_path):
    rows_by_month = {"2023-12": [trip()] * 3, "2024-02": []}
    for month, rows in rows_by_month.items():
        write_parquet_file(tmp_path / "source" / f"cabs_{month}.parquet", rows)
    landing_dir = tmp_path / "new folder" / "landing"
    source = Source(spark, f"{tmp_path}/source/cabs_")
    (landing_dir / "raw_2024_2.parquet").write_text("an older copy")

    landed_df = land_available(source, landing, "2023-11", "2024-03")
    assert as_dict(landed_df, "year_month", "row_count") == {"2023-12": 3, "2024-02": 0}
    for file in landed_df.collect():
        source_bytes = (tmp_path / "source" / file.source_name).read_bytes()
        assert (landing_dir / file.landed_name).read_bytes() == source_bytes
        assert file.size_bytes == len(source_bytes)
    assert len(list(landing_dir.iterdir())) == 2


def test_failed_fetches_raise_and_leave_no_partial_file(landing, tmp_path):
    (tmp_path / "file").write_bytes(b"x" * 4000)
    url = f"file:{tmp_path}/file"
    landing_dir = tmp_path / "new folder" / "landing"
    (landing_dir / "short").write_text("an older copy")
    bad_requests = [
        FetchRequest(url, "short", 6000),
        FetchRequest(url, "long", 3000),
        FetchRequest(f"{url}s", "gone", 4000),
    ]
    with pytest.raises(FetchError) as exc_info:
        landing.fetch([FetchRequest(url, "whole"), *bad_requests])
    assert set(exc_info.value.failures) == {
        landing.path(request.landed_name) for request in bad_requests
    }
    assert sorted(path.name for path in landing_dir.iterdir()) == ["short", "whole"]
    assert (landing_dir / "short").read_text() == "an older copy"


class FakeResponse(io.BytesIO):
    """In-memory stub of an HTTP response."""

    status = 200
    headers = {"Content-Length": "5", "ETag": "first"}


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (FakeResponse(), (200, 5, "first")),
        (urllib.error.HTTPError("", 301, "moved", {}, None), (301, None, None)),
        (urllib.error.URLError("no route"), (None, None, None)),
    ],
)
def test_probe_sends_http_head_request(monkeypatch, outcome, expected):
    def fake_open(_, request, timeout):
        assert request.method == "HEAD" and timeout
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr("urllib.request.OpenerDirector.open", fake_open)
    assert transfer.probe("https://trips.example/2024-01.parquet") == expected


def test_copy_streams_http_response_to_target(monkeypatch, tmp_path):
    monkeypatch.setattr(
        "urllib.request.urlopen", lambda url, timeout: FakeResponse(b"12345")
    )
    assert transfer.copy("https://trips.example/a", f"file:{tmp_path}/a", 5) == 5
    assert (tmp_path / "a").read_bytes() == b"12345"


@pytest.mark.parametrize("knows_ranges", [True, False])
def test_copy_range_writes_bytes_at_correct_offset(monkeypatch, tmp_path, knows_ranges):
    def fake_urlopen(request, timeout):
        if not (knows_ranges and request.has_header("Range")):
            return FakeResponse(b"12345")
        partial_response = FakeResponse(
            b"12345"[int(request.get_header("Range")[6:-1]) :]
        )
        partial_response.status = 206
        return partial_response

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    (tmp_path / "draft").touch()
    for start, end in [(4, 5), (0, 2), (2, 4), (0, 2)]:
        transfer.copy_range(
            "https://trips.example/a", f"file:{tmp_path}/draft", start, end, 5
        )
    assert (tmp_path / "draft").read_bytes() == b"12345"
