"""End-to-end pipeline: plan the months, fetch, load, transform and check.

Intended to be scheduled on the 1st and 15th of each month without a date range, or triggered
manually with one. A regular run is stateless: it plans from the landing zone and the raw table
alone, so rerunning after a failure completes the remaining work. Only an interrupted reload
needs ``force``, because the month's old rows make it look complete.

A catch-up run is stateful: it tracks the loaded source file versions and which months are in sync.
It fetches republished files, recomputes changed months, and never needs ``force``.
"""

import logging
from collections.abc import Collection
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.periods import Month, is_in_months, year_month
from meterbook.functions.times import utc_now
from meterbook.operators.enrichment import Lookups
from meterbook.operators.measures import revenue_by, total_revenue
from meterbook.operators.planning import plan_months
from meterbook.plans.catch_up import catch_up_models
from meterbook.plans.fetch import find_available_months
from meterbook.plans.ingest import requested_months
from meterbook.plans.issues import loaded_issues, upsert_loaded_versions
from meterbook.plans.load import LoadValidator, load_files, loaded_months
from meterbook.plans.quarantine import transform_with_quarantine
from meterbook.plans.transform import transform
from meterbook.plans.vetting import Tolerance, vet
from meterbook.schemas import (
    DAILY_METRICS,
    FILE_MONTH_COLUMNS,
    LAYERS,
    MONTHLY_METRICS,
    RAW_TRIPS,
    STAGED_TRIPS,
)
from meterbook.session import create_local_df
from meterbook.sources.landing import FetchError, Landing, FetchRequest, Source
from meterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class MonthPlan(NamedTuple):
    """The planned action for one month: 'fetch', 'reuse', 'skip' or 'unavailable'."""

    month: Month
    action: str
    order: FetchRequest | None


class RunReport(NamedTuple):
    """The run outcome: 'succeeded', 'failed' (a check failed) or 'skipped' (no month available)."""

    status: str
    steps: list[MonthPlan]
    checks: DataFrame | None = None


class IngestError(RuntimeError):
    """Raised when some months fail to fetch or load. The remaining months are still ingested."""

    def __init__(self, failures: dict[Month, str]) -> None:
        super().__init__(
            "; ".join(f"{month}: {cause}" for month, cause in failures.items())
        )
        self.failures = failures


def run(
    warehouse: Warehouse,
    source: Source,
    landing: Landing,
    lookups: Lookups | None,
    start_period: str | None = None,
    end_period: str | None = None,
    force: bool = False,
    *,
    backfill: bool = False,
    catch_up: bool = False,
    strict: bool = False,
    quarantine: bool = False,
    tolerance: Tolerance | None = None,
    now: datetime | None = None,
) -> RunReport:
    """Run the pipeline from ``start_period`` to ``end_period``, defaulting to the current year.

    ``force`` refetches and reloads months that are already present. By default all trips are
    restaged and the marts update incrementally from their latest period, ignoring older months.
    With ``backfill``, exactly the available months in the range are recomputed instead.
    If ``lookups`` is None, the stored lookup tables are kept.

    With ``catch_up``, a month is also fetched unless an earlier catch-up run has loaded the
    source's current file version, and exactly the changed months are recomputed.

    A ``strict`` run publishes staging and marts only if all checks pass, including the payment
    code check. ``quarantine`` is equally strict, but first quarantines trips that would fail.
    With a ``tolerance``, a file fails to load if it would change its month beyond the thresholds.
    """
    if backfill and catch_up:
        raise ValueError(
            "a backfill is given its months and a catch-up finds them; choose one"
        )
    now = now or utc_now()
    requested = requested_months(warehouse.spark, start_period, end_period, force, now)
    for layer in LAYERS:
        warehouse.create_layer(layer)
    steps = plan_run(requested, source, landing, loaded_months(warehouse))
    available = [step.month for step in steps if step.action != "unavailable"]
    if not available:
        log.warning("The source offers none of the requested months; skipping the run")
        return RunReport("skipped", steps)
    validator = partial(vet, tolerance=tolerance) if tolerance else None
    if catch_up:
        steps = ingest_new_versions(warehouse, landing, steps, now, validator)
        _, checks = catch_up_models(
            warehouse, lookups, strict=strict, quarantine=quarantine
        )
        return RunReport(checks.status, steps, checks.results)
    ingest(warehouse, landing, steps, now, validator)
    months = available if backfill else None
    if quarantine:
        checks = transform_with_quarantine(warehouse, lookups, months)
    else:
        checks = transform(warehouse, lookups, months=months, strict=strict)
    return RunReport(checks.status, steps, checks.results)


def plan_run(
    requested: DataFrame, source: Source, landing: Landing, loaded: Collection[Month]
) -> list[MonthPlan]:
    """Choose an action for each requested month based on what is available, landed and loaded."""
    available = find_available_months(requested, source)
    columns = dict.fromkeys(FILE_MONTH_COLUMNS, "int")
    available_df, loaded_df = (
        create_local_df(landing.spark, months, columns)
        for months in (available, loaded)
    )
    plan = plan_months(requested, available_df, landing.listing(), loaded_df)
    actions = {
        Month(row.file_year, row.file_month): row.action for row in plan.collect()
    }
    return [
        MonthPlan(month, action, available.get(month))
        for month, action in sorted(actions.items())
    ]


def ingest(
    warehouse: Warehouse,
    landing: Landing,
    steps: Collection[MonthPlan],
    loaded_at: datetime,
    validator: LoadValidator | None = None,
) -> None:
    """Fetch and load the planned months. Failures are raised after all months are attempted."""
    failures: dict[str, str] = {}
    try:
        landing.fetch([step.order for step in steps if step.action == "fetch"])
    except FetchError as error:
        failures.update(error.failures)
    pending_paths = [
        landing.path(s.order.landed_name)
        for s in steps
        if s.action in ("fetch", "reuse")
    ]
    files = load_files(
        warehouse,
        [path for path in pending_paths if path not in failures],
        loaded_at,
        validator,
    )
    failures.update({file.path: file.error for file in files if file.error})
    if failures:
        raise IngestError(
            {Month.of_file(path): cause for path, cause in failures.items()}
        )


def ingest_new_versions(
    warehouse: Warehouse,
    landing: Landing,
    steps: Collection[MonthPlan],
    loaded_at: datetime,
    validator: LoadValidator | None = None,
) -> list[MonthPlan]:
    """Like ``ingest``, but also fetch files that differ from the recorded version; return the steps.

    Data and version records are committed in one release, so they roll back together. A failed
    month keeps its old rows and version record, and is fetched again on the next run.
    """
    loaded_versions, failures = loaded_issues(warehouse), {}
    steps = [
        (
            step._replace(action="fetch")
            if step.order not in (None, loaded_versions.get(step.month))
            else step
        )
        for step in steps
    ]
    with warehouse.release("load new issues") as txn:
        try:
            ingest(txn, landing, steps, loaded_at, validator)
        except IngestError as error:
            failures = error.failures
        fetched = (
            step
            for step in steps
            if step.action == "fetch" and step.month not in failures
        )
        upsert_loaded_versions(txn, {step.month: step.order for step in fetched})
    if failures:
        raise IngestError(failures)
    return steps


def reconcile(warehouse: Warehouse, steps: Collection[MonthPlan]) -> DataFrame:
    """Return each planned month's action with its current counts and revenue across the layers.

    Months whose mart totals are below the staged totals need a backfill.
    """
    months = [step.month for step in steps]
    raw, staged = (
        warehouse.read(table).filter(is_in_months(months))
        for table in (RAW_TRIPS, STAGED_TRIPS)
    )
    daily, monthly = (
        warehouse.read_partitions(table, [(str(month),) for month in months]).groupBy(
            "year_month"
        )
        for table in (DAILY_METRICS, MONTHLY_METRICS)
    )
    layer_summaries = [
        raw.groupBy(*FILE_MONTH_COLUMNS)
        .count()
        .select(year_month(), F.col("count").alias("raw_rows")),
        revenue_by(staged, *FILE_MONTH_COLUMNS).select(
            year_month(),
            F.col("total_trips").alias("staged_rows"),
            total_revenue().alias("staged_revenue"),
        ),
        daily.agg(F.sum("total_trips").alias("daily_trips")),
        monthly.agg(
            F.sum("total_trips").alias("monthly_trips"),
            F.sum("total_revenue").cast("decimal(20,2)").alias("mart_revenue"),
        ),
    ]
    report = create_local_df(
        warehouse.spark,
        [(str(step.month), step.action) for step in steps],
        {"year_month": "string", "action": "string"},
    )
    for summary in layer_summaries:
        report = report.join(summary, "year_month", "left")
    return report.fillna(0)
