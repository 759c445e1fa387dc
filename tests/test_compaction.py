"""Tests that compaction rewrites files without changing their rows."""

import pytest

from meterbook.operators.checksums import checksum
from meterbook.plans.compaction import FileSizes
from meterbook.schemas import Table
from meterbook.session import create_local_df

ITEMS = Table(
    "raw", "items", {"id": "bigint", "text": "string", "part": "int"}, ("part",)
)
FILE_SIZES = FileSizes(least=8_000, most=64_000)


def generate_items(
    spark, num_rows, num_files, partition_expr, text_expr="sha2(string(id), 256)"
):
    """Generate ``num_rows`` rows of about 70 bytes each across ``num_files`` Spark partitions."""
    return spark.range(num_rows, numPartitions=num_files).selectExpr(
        "id", f"{text_expr} AS text", f"int({partition_expr}) AS part"
    )


def test_checksum_detects_duplicates_and_null_position_but_ignores_row_order(spark):
    row_a, row_b = (1, None), (None, 1)
    groups = [
        [row_a, row_b],
        [row_b, row_a],
        [row_a, row_a],
        [row_b, row_b],
        [row_a, row_a, row_b, row_b],
    ]
    rows = [(n, *row) for n, group in enumerate(groups) for row in group]
    df = create_local_df(spark, rows, dict.fromkeys("nab", "int"))
    checksums = [
        row[1:]
        for row in sorted(df.groupBy("n").agg(*checksum("ab").values()).collect())
    ]
    assert checksums[0] == checksums[1] and len(set(checksums)) == 4
