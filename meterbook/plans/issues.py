"""Track the loaded version of each monthly file, to detect new versions without downloading."""

from collections.abc import Mapping

from meterbook.functions.periods import Month
from meterbook.schemas import Table
from meterbook.session import create_local_df
from meterbook.sources.landing import FetchRequest
from meterbook.sources.warehouse import Warehouse

LOADED_VERSIONS = Table(
    "raw",
    "loaded_issues",
    {
        "url": "string",
        "landed_name": "string",
        "size_bytes": "bigint",
        "version": "string",
    },
)


def loaded_issues(warehouse: Warehouse) -> dict[Month, FetchRequest]:
    """Return each month's source metadata as of its fetch. Collects only one row per month."""
    return {
        Month.of_file(row.landed_name): FetchRequest(*row)
        for row in warehouse.read(LOADED_VERSIONS).collect()
    }


def upsert_loaded_versions(
    warehouse: Warehouse, versions: Mapping[Month, FetchRequest]
) -> None:
    """Upsert the given file versions, keyed by month."""
    if versions:
        merged = (loaded_issues(warehouse) | versions).values()
        warehouse.replace(
            LOADED_VERSIONS,
            create_local_df(warehouse.spark, merged, LOADED_VERSIONS.columns).coalesce(
                1
            ),
        )
