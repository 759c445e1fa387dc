"""Incrementally sync staging and both marts with the raw table, recomputing only changed months.

A regular transform restages the full history but still leaves old months out of the marts, and a
backfill needs an explicit list of months. A catch-up detects changed months from the fingerprints
saved by the previous catch-up. Its tables and check results match those of a full refresh.
"""

import logging
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.periods import Month, is_in_months
from meterbook.functions.times import utc_now
from meterbook.operators.enrichment import Lookups
from meterbook.plans.code_lists import store_lookups, stored_lookups
from meterbook.plans.load import replace_months, warehouse_with_raw
from meterbook.plans.marts import MARTS, apply_names
from meterbook.plans.quality import CheckRun, check_tables
from meterbook.plans.quarantine import transform_with_quarantine
from meterbook.plans.seals import (
    Fingerprints,
    changed_months,
    current_fingerprints,
    write_fingerprints,
    read_fingerprints,
)
from meterbook.plans.transform import MODELS, backfill_models, check_or_abort
from meterbook.schemas import QUARANTINED_TRIPS, MONTHLY_METRICS, RAW_TRIPS
from meterbook.session import run_concurrently
from meterbook.sources.dataset import Dataset
from meterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class CatchUpResult(NamedTuple):
    """The months recomputed from the raw table, and the data quality check results."""

    months: list[Month]
    checks: CheckRun


def catch_up_models(
    warehouse: Warehouse,
    lookups: Lookups | None,
    *,
    strict: bool = False,
    quarantine: bool = False
) -> CatchUpResult:
    """Recompute every month that changed in any layer since the last catch-up, regardless of age.

    The first run processes all months. Loads, appends, emptied months and rollbacks count as
    changes; compaction does not. Vendor name updates apply to all months without scanning trips.
    If ``lookups`` is None, the stored lookups are kept. Everything is published as one release.

    Trips in an unchanged month are scanned only if that month has check violations. ``strict`` and
    ``quarantine`` behave as in a regular run, and either one scans the checked columns of all trips.
    """
    if not warehouse.parts(RAW_TRIPS) and not warehouse.read(RAW_TRIPS).isEmpty():
        raise ValueError(
            "an attached raw table can change unnoticed, so it cannot be caught up"
        )
    with warehouse.release("catch up") as draft:
        if lookups is not None:
            store_lookups(draft, lookups)
        previous = read_fingerprints(draft)
        current = current_fingerprints(draft, previous)
        months_to_restore = (
            set()
            if quarantine
            else {month for name, month in current if name == str(QUARANTINED_TRIPS)}
        )
        months = sorted(changed_months(previous, current) | months_to_restore)
        log.info("Months to recompute: %s", ", ".join(map(str, months)) or "none")

        if quarantine:
            checks = transform_with_quarantine(draft, None, months)
            updated = current_fingerprints(draft, current)
        else:
            _recompute_months(draft, months)
            updated = current_fingerprints(draft, current)
            checks = (
                check_or_abort(draft)
                if strict
                else _check_faulty_months(draft, updated)
            )
        if updated != previous:
            write_fingerprints(draft, updated)
    return CatchUpResult(months, checks)


def _recompute_months(draft: Warehouse, months: Collection[Month]) -> None:
    if months:
        backfill_models(draft, months)
    if {
        Month.of_text(year_month) for (year_month,) in draft.partitions(MONTHLY_METRICS)
    } - set(months):
        vendors = stored_lookups(draft).vendors
        run_concurrently(
            draft.spark, [partial(apply_names, draft, mart, vendors) for mart in MARTS]
        )


def _check_faulty_months(draft: Warehouse, fingerprints: Fingerprints) -> CheckRun:
    """Run the standard checks, skipping staged months known to have no violations."""
    faulty_months = [
        month
        for (_, month), fingerprint in fingerprints.items()
        if fingerprint.faulty_trips
    ]
    tables = {name: draft.read(table) for name, table in MODELS.items()}
    return check_tables(
        draft,
        **tables | {"staged": tables["staged"].filter(is_in_months(faulty_months))}
    )


def catch_up_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load available source files, catch up, and return the monthly mart with a recomputed flag."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse_with_raw(dataset)
    catch_up_models(warehouse, dataset.lookups())
    replace_months(warehouse, dataset.offered(), dataset.offered_months, utc_now())
    months, _ = catch_up_models(warehouse, None)
    is_recomputed = F.col("year_month").isin(*map(str, months))
    return warehouse.read(MONTHLY_METRICS).withColumn("recomputed", is_recomputed)
