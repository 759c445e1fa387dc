"""SCD Type 2 history of trips and revenue per vendor-day, used to reproduce past reports.

Late-arriving rows and republished files restate days long after they were first reported. A version
is valid from ``from_run`` (inclusive) to ``to_run`` (exclusive), when it was 'restated' or
'withdrawn'. Versions are only inserted and closed; they are never deleted and their metrics never
change.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.folders import materialized
from meterbook.functions.numbers import cents, from_cents
from meterbook.functions.periods import Month, is_in_months, format_year_month
from meterbook.functions.times import pickup_date, utc_now
from meterbook.operators.measures import revenue_by, total_revenue
from meterbook.operators.staging import is_valid, valid_trips
from meterbook.schemas import DAILY_METRICS, Table
from meterbook.session import create_local_df
from meterbook.sources.dataset import Dataset
from meterbook.sources.warehouse import Warehouse

_METRIC_COLUMNS = {"total_trips": "bigint", "total_revenue": "decimal(20,2)"}
REVISIONS = Table(
    "marts",
    "daily_revisions",
    {
        "vendor_id": "bigint",
        "pickup_date": "date",
        "from_run": "int",
        "to_run": "int",
        "ended_by": "string",
        **_METRIC_COLUMNS,
        "year_month": "string",
    },
    partition_by=("year_month",),
    key=(*DAILY_METRICS.key, "from_run"),
)
RUNS = Table("marts", "revision_runs", {"run": "int", "run_date": "date"})


def _is_valid_at(run: int) -> Column:
    return (F.col("from_run") <= run) & (F.isnull("to_run") | (F.col("to_run") > run))


def metrics_as_of(revisions: DataFrame, run: int) -> DataFrame:
    """Return each vendor-day's trips and revenue as of the end of a run."""
    return revisions.filter(_is_valid_at(run)).select(
        *DAILY_METRICS.key, *_METRIC_COLUMNS
    )


def latest_run(warehouse: Warehouse, until: date = date.max) -> int:
    """Return the number of the latest run dated on or before ``until``, or 0 if there is none."""
    return (
        warehouse.read(RUNS)
        .filter(F.col("run_date") <= until)
        .agg(F.max("run"))
        .first()[0]
        or 0
    )


def reconstruct_history(warehouse: Warehouse, raw: DataFrame) -> int:
    """Bootstrap the history from the raw rows' load timestamps and return the number of runs.

    Each distinct load date counts as one run. Runs are not replayed: they only appended rows, so a
    vendor-day's versions are the cumulative sums of its per-run totals.
    """
    if warehouse.parts(RUNS):
        raise ValueError(
            "the history has begun already, and stored versions are never replaced"
        )
    # Keep invalid rows under a null pickup date so that a run with no valid rows is still counted.
    valid_date = F.when(is_valid(), F.expr("date(tpep_pickup_datetime)"))
    valid_cents = F.when(is_valid(), cents("total_amount"))
    run_totals = raw.groupBy(
        F.expr("date(loaded_at) AS run_date"),
        F.col("vendorid").alias("vendor_id"),
        valid_date.alias("pickup_date"),
    ).agg(F.count("*").alias("trips"), F.sum(valid_cents).alias("cents"))
    with (
        materialized(warehouse.spark, run_totals) as run_totals,
        warehouse.release("reconstruct revision history") as txn,
    ):
        # There is at most one run per day, which bounds this collect and the window size below.
        run_dates = sorted(
            row.run_date for row in run_totals.select("run_date").distinct().collect()
        )
        runs = create_local_df(warehouse.spark, enumerate(run_dates, 1), RUNS.columns)
        run_window = Window.partitionBy(*DAILY_METRICS.key).orderBy("run")
        versions = (
            run_totals.filter("pickup_date IS NOT NULL")
            .join(runs, "run_date")
            .select(
                *DAILY_METRICS.key,
                F.col("run").alias("from_run"),
                F.lead("run").over(run_window).alias("to_run"),
                F.sum("trips").over(run_window).alias("total_trips"),
                F.sum("cents").over(run_window).alias("total_revenue"),
                format_year_month("pickup_date"),
            )
            .withColumn("total_revenue", from_cents("total_revenue"))
            .withColumn("ended_by", F.when(F.isnotnull("to_run"), "restated"))
        )
        txn.replace(REVISIONS, versions)
        txn.replace(RUNS, runs.coalesce(1))
    return len(run_dates)


def compute_revisions(current: DataFrame, metrics: DataFrame, run: int) -> DataFrame:
    """Diff ``metrics`` against the ``current`` versions; return the versions to close and open."""
    old = current.select(
        *DAILY_METRICS.key, "from_run", F.struct(*_METRIC_COLUMNS).alias("old")
    )
    new = metrics.select(*DAILY_METRICS.key, F.struct(*_METRIC_COLUMNS).alias("new"))
    changed = (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*DAILY_METRICS.key)
        .agg(*(F.max(name).alias(name) for name in ("from_run", "old", "new")))
        .filter("NOT old <=> new")
    )
    end_reason = "if(new IS NULL, 'withdrawn', 'restated')"
    closed_version = (
        f"struct(from_run, {run} AS to_run, {end_reason} AS ended_by, old AS figures)"
    )
    opened_version = (
        f"struct({run} AS from_run, NULL AS to_run, NULL AS ended_by, new AS figures)"
    )
    return (
        changed.selectExpr(
            *DAILY_METRICS.key, f"inline(array({closed_version}, {opened_version}))"
        )
        .filter("figures IS NOT NULL")
        .select("*", "figures.*", format_year_month("pickup_date"))
        .select(*REVISIONS.columns)
    )


def record_run(
    warehouse: Warehouse,
    run: int,
    trips: DataFrame,
    months: Collection[Month] | None = None,
    run_date: date | None = None,
) -> None:
    """Record the metrics after a run, given all valid ``trips`` or those of its reloaded months.

    Only months with changed metrics are rewritten. Recording the same run again is a no-op.
    Raises ValueError if its metrics differ from the recorded ones, or if a run number is skipped.
    """
    history = warehouse.read(REVISIONS)
    last_run = latest_run(warehouse)
    if not 1 <= run <= last_run + 1:
        raise ValueError(f"the next run is number {last_run + 1}, not {run}")
    if months is not None:
        trips = trips.filter(is_in_months(months))
        history = warehouse.read_partitions(
            REVISIONS, [(str(month),) for month in months]
        )
    metrics = revenue_by(trips, "vendor_id", pickup_date()).select("*", total_revenue())
    changes = compute_revisions(history.filter(_is_valid_at(run)), metrics, run)
    if run <= last_run:
        if not changes.isEmpty():
            raise ValueError(f"run {run} is on record with other figures")
        return
    with warehouse.release(f"record run {run}") as txn:
        txn.upsert(REVISIONS, changes)
        run_record = create_local_df(
            warehouse.spark, [(run, run_date or utc_now().date())], RUNS.columns
        )
        txn.append(RUNS, run_record.coalesce(1))


def mart_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vendor-day versions from past loads plus one new load of the available files."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    num_past_runs = reconstruct_history(warehouse, dataset.raw())
    record_run(
        warehouse,
        num_past_runs + 1,
        valid_trips(dataset.offered()),
        dataset.offered_months,
    )
    return warehouse.read(REVISIONS).drop("year_month")
