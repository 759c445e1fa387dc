"""Publish data to all layers as one atomic release, and inspect published releases."""

from collections.abc import Collection
from datetime import datetime
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.numbers import cents, from_cents
from meterbook.functions.periods import Month, year_month
from meterbook.operators.enrichment import Lookups
from meterbook.plans.load import replace_months
from meterbook.plans.quality import CheckRun
from meterbook.plans.transform import MODELS, transform
from meterbook.schemas import FILE_MONTH_COLUMNS, LOOKUP_TABLES, RAW_TRIPS, Table
from meterbook.session import create_local_df
from meterbook.sources.releases import Scope
from meterbook.sources.warehouse import Warehouse

_RELEASE_COLUMNS = {
    "release": "int",
    "published_at": "timestamp_ntz",
    "label": "string",
    "tables": "array<string>",
    "undoes": "int",
}


def publish_history(
    warehouse: Warehouse, raw: DataFrame, lookups: Lookups, *, strict: bool = False
) -> CheckRun:
    """Overwrite the raw table and fully refresh the staged table and both marts in one release.

    If ``strict``, the release is published only if all checks pass.
    """
    with warehouse.release("build all layers") as txn:
        txn.replace(RAW_TRIPS, raw)
        return transform(txn, lookups, full_refresh=True, strict=strict)


def publish_months(
    warehouse: Warehouse,
    incoming: DataFrame,
    months: Collection[Month],
    loaded_at: datetime,
    *,
    strict: bool = False,
) -> CheckRun:
    """Overwrite ``months`` in raw, staging and both marts from the incoming rows in one release.

    The release is atomic for readers, and a single ``roll_back`` reverts it. Other partitions are
    not touched and can be published concurrently, provided the lookup tables do not change.
    If ``strict``, the release is published only if all checks pass.
    """
    scope = Scope(by_partition=True, relies_on=tuple(map(str, LOOKUP_TABLES)))
    with warehouse.release(f"publish {', '.join(map(str, months))}", scope) as txn:
        replace_months(txn, incoming, months, loaded_at)
        return transform(txn, None, months=months, strict=strict)


def published_metrics(warehouse: Warehouse) -> DataFrame:
    """Return monthly row counts and revenue of the four published tables, as SQL readers see them.

    The result is pinned to the current release, regardless of when it is evaluated.
    """

    def summarize_table(name: str, table: Table) -> DataFrame:
        is_mart = table.partition_by != FILE_MONTH_COLUMNS
        amount = cents("total_revenue" if is_mart else "nanvl(total_amount, NULL)")
        by_month = warehouse.spark.table(warehouse.create(table)).groupBy(
            *table.partition_by
        )
        return by_month.agg(
            F.count("*").alias("row_count"), F.sum(amount).alias("cents")
        ).select(
            F.lit(name).alias("table_name"),
            "year_month" if is_mart else year_month(),
            "row_count",
            from_cents("ifnull(cents, 0)").alias("revenue"),
        )

    return reduce(
        DataFrame.union,
        (summarize_table(*item) for item in ({"raw": RAW_TRIPS} | MODELS).items()),
    )


def recent_releases(warehouse: Warehouse, count: int = 50) -> DataFrame:
    """Return the latest releases, newest first, with the tables that each one changed."""
    rows = (
        (
            release.number,
            release.published_at,
            release.label,
            release.changed,
            release.undoes,
        )
        for release in islice(warehouse.releases(), count)
    )
    return create_local_df(warehouse.spark, rows, _RELEASE_COLUMNS)
