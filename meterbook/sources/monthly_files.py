"""Reader for landed monthly files that handles schema drift in column names, order and types."""

import json
import logging
import re
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    NullType,
    NumericType,
    StructField,
    TimestampType,
)

from meterbook import folders
from meterbook.functions.numbers import strict_cast, whole
from meterbook.functions.periods import Month
from meterbook.functions.times import from_epoch_nanos, to_utc_ntz
from meterbook.schemas import FILE_MONTH_COLUMNS, TRIP_FIELDS
from meterbook.session import create_local_df, run_concurrently
from meterbook.sources.transfer import resolve_filesystem

log = logging.getLogger(__name__)

SPARK_ERRORS = (PySparkException, Py4JJavaError)


class MonthlyFile(NamedTuple):
    """A landed file with either its conformed rows or the reason it was rejected."""

    path: str
    month: Month
    rows: DataFrame | None = None
    error: str | None = None


def read_monthly_files(spark: SparkSession, paths: Iterable[str]) -> list[MonthlyFile]:
    """Read each file with its own schema and conform it to the raw table's trip fields.

    Column names are matched after trimming and lowercasing. Missing columns and NaN values become
    null. Timestamps may use any unit; nanoseconds are floored to microseconds.
    A file is rejected if it is unreadable or has an unknown or duplicate column name.
    """
    path_by_month: dict[Month, str] = {}
    for path in paths:
        month = Month.of_file(path)
        if month is None:
            raise ValueError(f"not named raw_YEAR_MONTH.parquet: {path}")
        if path_by_month.setdefault(month, path) != path:
            raise ValueError(
                f"two files for {month}: {path_by_month[month]} and {path}"
            )
    return run_concurrently(
        spark,
        [
            partial(_read_monthly_file, spark, p, m)
            for m, p in sorted(path_by_month.items())
        ],
    )


def union_valid_files(spark: SparkSession, files: Iterable[MonthlyFile]) -> DataFrame:
    """Union the trip fields and file month columns of all files that were not rejected."""
    valid_dfs = [file.rows for file in files if file.error is None]
    if not valid_dfs:
        return create_local_df(
            spark, [], TRIP_FIELDS | dict.fromkeys(FILE_MONTH_COLUMNS, "int")
        )
    return reduce(DataFrame.union, valid_dfs)


def count_rows_by_file(spark: SparkSession, paths: Sequence[str]) -> dict[str, int]:
    """Return row counts by name for non-empty files of any schema, without reading any columns."""
    df = spark.read.schema("unread int").parquet(*paths)
    return dict(df.groupBy("_metadata.file_name").count().collect())


def extract_error_message(exc: Exception) -> str:
    """Extract the line of a Spark exception that describes the error."""
    message = str(exc)
    return (
        re.findall(r"\[[A-Z_.]{5,}\] .*", message)
        or message.splitlines()
        or [repr(exc)]
    )[0]


def _read_monthly_file(spark: SparkSession, path: str, month: Month) -> MonthlyFile:
    try:
        return MonthlyFile(
            path, month, rows=_conform_to_schema(_read_parquet(spark, path), month)
        )
    except (ValueError, OSError, pa.ArrowException, *SPARK_ERRORS) as exc:
        log.error("Rejected %s: %s", path, extract_error_message(exc))
        return MonthlyFile(path, month, error=extract_error_message(exc))


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, converting nanosecond timestamps, which Spark can only read as longs."""
    # A session that ignores corrupt or missing files would overwrite the month with partial data.
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    nanos_columns = _find_nanosecond_columns(folders.qualify_path(spark, path))
    if not nanos_columns:
        return reader.parquet(path)
    # Only schema inference needs this setting, so leave the caller's session unchanged.
    inference_session = spark.newSession()
    inference_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = reader.schema(inference_session.read.parquet(path).schema).parquet(path)
    return df.withColumns(
        {name: from_epoch_nanos(f"`{name}`") for name in nanos_columns}
    )


def _find_nanosecond_columns(uri: str) -> list[str]:
    """Return the columns that the Parquet footer declares as nanosecond timestamps."""
    fs, path = resolve_filesystem(uri)
    schema = pq.read_metadata(path, filesystem=fs).schema
    logical_types = {
        column.path: json.loads(column.logical_type.to_json()) for column in schema
    }
    nanos_type = {"Type": "Timestamp", "timeUnit": "nanoseconds"}
    return [
        name
        for name, dtype in logical_types.items()
        if nanos_type.items() <= dtype.items()
    ]


def _conform_to_schema(df: DataFrame, month: Month) -> DataFrame:
    source_fields: dict[str, StructField] = {}
    for field in df.schema:
        name = field.name.strip().lower()
        if name not in TRIP_FIELDS:
            raise ValueError(f"unknown column {field.name!r}")
        if name in source_fields:
            raise ValueError(f"repeated column {field.name!r}")
        source_fields[name] = field
    return df.select(
        *(
            _coerce_column(source_fields.get(name), dtype).alias(name)
            for name, dtype in TRIP_FIELDS.items()
        ),
        F.lit(month.year).alias("file_year"),
        F.lit(month.month).alias("file_month"),
    )


def _coerce_column(field: StructField | None, target_type: str) -> Column:
    if field is None or isinstance(field.dataType, NullType):
        return F.expr(f"cast(NULL AS {target_type})")
    quoted_name = f"`{field.name}`"
    if isinstance(field.dataType, TimestampType) and target_type == "timestamp_ntz":
        return to_utc_ntz(quoted_name)
    if isinstance(field.dataType, NumericType) and target_type == "timestamp_ntz":
        # An untyped all-null column is read as numeric, which Spark cannot cast to timestamp_ntz.
        error_expr = F.raise_error(f"column {field.name!r} holds numbers, not times")
        return F.when(F.expr(quoted_name).isNotNull(), error_expr).cast(target_type)
    if isinstance(field.dataType, FractionalType) and target_type == "bigint":
        return whole(f"nanvl({quoted_name}, NULL)", target_type)
    value = (
        F.expr(quoted_name)
        if field.dataType.simpleString() == target_type
        else strict_cast(quoted_name, target_type)
    )
    return F.nanvl(value, F.lit(None)) if target_type == "double" else value
