"""Reader for a dataset: a directory with a snapshot of each warehouse input as a Parquet table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterbook.functions.periods import Month, is_landing_file_name, landed_name
from meterbook.operators.enrichment import Lookups
from meterbook.operators.staging import valid_trips
from meterbook.schemas import (
    FILE_MONTH_COLUMNS,
    LOOKUP_TABLES,
    RAW_TRIPS,
    TRIP_FIELDS,
    VENDORS,
    Columns,
    ddl,
)
from meterbook.session import create_local_df

TABLE_SCHEMAS: dict[str, Columns] = {
    # The raw table as loaded by previous runs.
    "raw_trips": RAW_TRIPS.columns,
    # Rows of the files currently available at the source, labeled with their landing file name.
    "source_trips": {"file_name": "string"} | TRIP_FIELDS,
    # The schemas of those files.
    "file_columns": {
        "file_name": "string",
        "column_no": "int",
        "column_name": "string",
        "column_type": "string",
    },
    # The latest probe result for each source URL.
    "source_files": {"url": "string", "http_status": "int"},
    # The file listing of the landing zone.
    "landed_files": {"path": "string", "modified_at": "timestamp_ntz"},
    # The parameters of scheduled and manual runs.
    "run_requests": {
        "run_id": "bigint",
        "requested_at": "timestamp_ntz",
        "start_period": "string",
        "end_period": "string",
        "force_reprocess": "boolean",
    },
    # A new version of the lookup tables, as raw CSV lines.
    "lookup_lines": {"file_name": "string", "line_no": "int", "line_text": "string"},
    **{table.name: table.columns for table in LOOKUP_TABLES},
}

# Caps the micro-batch size, so a stream processes a large backlog in restartable increments.
_BYTES_PER_BATCH = 256 * 1024**3


@dataclass(frozen=True)
class Dataset:
    """Reads tables from ``<folder>/<table>.parquet``, either a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(ddl(TABLE_SCHEMAS[name])).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(ddl(TABLE_SCHEMAS[name]))
        # The file source only accepts a single file through a glob pattern, hence the braces.
        glob_pattern = self.path(f"{{{name}}}")
        return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH).parquet(
            glob_pattern
        )

    def raw(self) -> DataFrame:
        """Read all rows of the raw trips table."""
        return self.table("raw_trips")

    def trips(self) -> DataFrame:
        """Read the valid rows of the raw trips table."""
        return valid_trips(self.raw())

    def offered(self) -> DataFrame:
        """Read the rows of the monthly source files, adding the file month columns."""
        # A join resolves the month once per row; otherwise every filter would re-parse the name.
        months_df = create_local_df(
            self.spark, self.offered_months, dict.fromkeys(FILE_MONTH_COLUMNS, "int")
        )
        files_df = months_df.withColumn("file_name", landed_name())
        return self.table("source_trips").join(files_df, "file_name").drop("file_name")

    @cached_property
    def offered_months(self) -> list[Month]:
        """The months for which a non-empty source file is available."""
        return self.months_named_in("source_trips")

    def months_named_in(self, table_name: str) -> list[Month]:
        """Parse the distinct months from a table's file names; there are few enough to collect."""
        file_names_df = (
            self.table(table_name)
            .select("file_name")
            .filter(is_landing_file_name("file_name"))
            .distinct()
        )
        return sorted(Month.of_file(row.file_name) for row in file_names_df.collect())

    def vendors(self) -> DataFrame:
        """Read the current vendor lookup table."""
        return self.table(VENDORS.name)

    def lookups(self) -> Lookups:
        """Read all three current lookup tables."""
        return Lookups(*(self.table(table.name) for table in LOOKUP_TABLES))
