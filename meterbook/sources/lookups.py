"""Built-in defaults and CSV parsing for the three lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.operators.enrichment import Lookups
from meterbook.schemas import LOOKUP_TABLES
from meterbook.session import create_local_df

# The vendor, payment and rate codes of the public yellow-cab trip records, with their labels.
STANDARD_LABELS = {
    "vendor_info": {
        1: "Creative Mobile Technologies, LLC",
        2: "Curb Mobility, LLC",
        6: "Myle Technologies Inc",
        7: "Helix",
    },
    "payment_info": {
        0: "Flex Fare trip",
        1: "Credit card",
        2: "Cash",
        3: "No charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided trip",
    },
    "ratecode_info": {
        1: "Standard rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "Negotiated fare",
        6: "Group ride",
        99: "Null/unknown",
    },
}

# Spark's CSV parser tolerates unclosed quotes and signed or padded codes, so each line is
# validated first: a digits-only code, a comma, and one unquoted or fully quoted label.
_VALID_LINE_PATTERN = (
    r'\A(?:[0-9]{1,18}|"[0-9]{1,18}"),(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)\z'
)
# Quotes are escaped by doubling them; a backslash is a literal character.
_CSV_OPTIONS = {"escape": '"'}


def build_standard_lookups(spark: SparkSession) -> Lookups:
    """Build the default lookup tables that ship with the library."""
    return Lookups(
        *(
            create_local_df(spark, STANDARD_LABELS[t.name].items(), t.columns)
            for t in LOOKUP_TABLES
        )
    )


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the lookup CSV files in a directory as numbered lines: file_name, line_no, line_text."""
    table_names = ",".join(table.name for table in LOOKUP_TABLES)
    files_df = spark.read.text(
        directory, wholetext=True, pathGlobFilter=f"{{{table_names}}}.csv"
    )
    lines = F.split(F.regexp_replace("value", r"\A\uFEFF|\r?\n\z", ""), r"\r?\n")
    return files_df.select("_metadata.file_name", F.posexplode(lines)).selectExpr(
        "file_name", "pos + 1 AS line_no", "col AS line_text"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-header lines into ``code`` and ``label``; both are null for malformed lines."""
    record = F.when(
        F.col("line_text").rlike(_VALID_LINE_PATTERN),
        F.from_csv("line_text", "code bigint, label string", _CSV_OPTIONS),
    )
    return lines_df.filter("line_no > 1").withColumns(
        {"code": record["code"], "label": F.nullif(record["label"], F.lit(""))}
    )


def parse_headers(lines_df: DataFrame) -> dict[str, tuple[str | None, str | None]]:
    """Return the two column names in each file's header, keyed by file name."""
    header = F.from_csv("line_text", "code string, label string", _CSV_OPTIONS)
    headers_df = lines_df.filter("line_no = 1").select(
        "file_name", header["code"], header["label"]
    )
    return {file_name: (code, label) for file_name, code, label in headers_df.collect()}


def build_latest_lookups(lines_df: DataFrame, labelled_only: bool = False) -> Lookups:
    """Build lookup tables from CSV lines, keeping the last valid line for each code.

    With ``labelled_only``, lines with an empty label are treated as invalid.
    """
    labels_df = (
        parse_lines(lines_df)
        .filter(F.isnotnull("label" if labelled_only else "code"))
        .groupBy("file_name", "code")
        .agg(F.max_by("label", "line_no").alias("label"))
    )
    return Lookups(
        *(
            labels_df.filter(F.col("file_name") == f"{table.name}.csv")
            .select("code", "label")
            .toDF(*table.columns)
            for table in LOOKUP_TABLES
        )
    )
