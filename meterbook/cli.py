"""The command line. It exits with 1 if data checks fail, and with 0 if a run has nothing to do."""

import argparse
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict
from datetime import date, timedelta

from meterbook.operators.enrichment import Lookups
from meterbook.plans import history, quarantine, reports
from meterbook.plans.catch_up import catch_up_models
from meterbook.plans.code_lists import load_csv_lists, store_lookups, stored_lookups
from meterbook.plans.compaction import MIB, FileSizes, compact
from meterbook.plans.publish import publish_daily_revenue
from meterbook.plans.quality import check_codes
from meterbook.plans.releases import published_metrics, recent_releases
from meterbook.plans.run import reconcile, run
from meterbook.plans.seals import find_corrupted_months
from meterbook.plans.transform import (
    build_models,
    check_models,
    register_enriched_view,
    transform,
)
from meterbook.plans.vetting import Tolerance, latest_validations
from meterbook.schemas import DAILY_METRICS, MONTHLY_METRICS, RAW_TRIPS, STAGED_TRIPS
from meterbook.session import build_session
from meterbook.sources.database import Database
from meterbook.sources.landing import Landing, Source
from meterbook.sources.lookups import build_standard_lookups
from meterbook.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 1000

_REPORTS = {
    "monthly-vendors": lambda wh: reports.monthly_vendors(wh.read(MONTHLY_METRICS)),
    "top-days": lambda wh: reports.top_days(wh.read(DAILY_METRICS)),
    "layer-audit": lambda wh: reports.layer_audit(
        wh.read(RAW_TRIPS), wh.read(STAGED_TRIPS)
    ),
    "published": lambda wh: published_metrics(wh).orderBy("year_month", "table_name"),
    "held": lambda wh: quarantine.quarantined_by_reason(wh).orderBy(
        "year_month", "reasons"
    ),
    "releases": recent_releases,
    "vetted": lambda wh: latest_validations(wh).orderBy("year_month"),
}


def _resolve_lookups(warehouse: Warehouse, args: argparse.Namespace) -> Lookups | None:
    """Return the standard lookups to store, or load the ``--lookups`` CSVs and return None."""
    if not args.lookups:
        return build_standard_lookups(warehouse.spark)
    load_csv_lists(warehouse, args.lookups)
    return None


def _limit(text: str) -> tuple[str, float]:
    """Parse a tolerance limit in NAME=PERCENT form, such as ``lost=2.5``."""
    name, _, percent = text.partition("=")
    if name not in (valid_names := asdict(Tolerance())) or not float(percent) >= 0:
        raise argparse.ArgumentTypeError(
            f"give a percentage for one of {', '.join(valid_names)}"
        )
    return name, float(percent)


def _run(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Fetch and load a range of months, then transform and check."""
    source = Source(warehouse.spark, args.source)
    landing = Landing(warehouse.spark, args.landing)
    flags = "force", "backfill", "catch_up", "strict", "quarantine"
    options = {name: getattr(args, name) for name in flags}
    options["tolerance"] = None if args.vet is None else Tolerance(**dict(args.vet))
    with (
        warehouse.release("run") if args.together else nullcontext(warehouse)
    ) as target:
        lookups = _resolve_lookups(target, args)
        report = run(target, source, landing, lookups, args.start, args.end, **options)
    reconcile(warehouse, report.steps).orderBy("year_month").show(_MAX_DISPLAY_ROWS)
    return report.status


def _seed(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Store the code lists."""
    if lookups := _resolve_lookups(warehouse, args):
        store_lookups(warehouse, lookups)


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build the staged table and update both marts."""
    build_models(warehouse, args.full_refresh)


def _check(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Run the data checks."""
    if args.codes:
        checks, findings = check_codes(
            warehouse, warehouse.read(STAGED_TRIPS), stored_lookups(warehouse)
        )
    else:
        checks = check_models(warehouse)
        findings = checks.results
    findings.show(_MAX_DISPLAY_ROWS, truncate=False)
    return checks.status


def _transform(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Seed, build and check."""
    with warehouse.release("transform") as draft:
        lookups = _resolve_lookups(draft, args)
        if args.quarantine:
            return quarantine.transform_with_quarantine(draft, lookups).status
        return transform(draft, lookups, args.full_refresh, strict=args.strict).status


def _catchup(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Seed, recompute just the months that have changed since the last catch-up, and check."""
    with warehouse.release("catch up") as draft:
        lookups = _resolve_lookups(draft, args)
        result = catch_up_models(
            draft, lookups, strict=args.strict, quarantine=args.quarantine
        )
    print(f"Recomputed: {', '.join(map(str, result.months)) or 'nothing'}")
    return result.checks.status


def _verify(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Read the months that a catch-up has sealed, and list those with lost or altered files."""
    corrupted_months = find_corrupted_months(warehouse)
    corrupted_months.show(_MAX_DISPLAY_ROWS, truncate=False)
    return "succeeded" if corrupted_months.isEmpty() else "failed"


def _rejudge(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Store the code lists, release the held trips that they allow and recall the others."""
    with warehouse.release("judge trips again") as draft:
        return quarantine.revalidate_trips(draft, _resolve_lookups(draft, args)).status


def _rollback(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Undo a release, by default the latest that still stands."""
    reverted = warehouse.roll_back(args.release)
    print(f"Rolled back release {reverted.number}: {reverted.label}")


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rewrite small files into few well-sized ones."""
    tables = {str(table): table for table in (RAW_TRIPS, *warehouse.tables())}
    if unknown := set(args.tables) - tables.keys():
        raise SystemExit(
            f"no table {', '.join(sorted(unknown))}; there are {', '.join(tables)}"
        )
    size_limits = FileSizes(args.least_mib * MIB, args.most_mib * MIB)
    for name in args.tables or tables:
        results = compact(warehouse, tables[name], size_limits)
        before = sum(r.before.count for r in results)
        after = sum(r.after.count for r in results)
        print(f"{name}: {before} files before, {after} after")


def _unused(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the folders that no recent release uses, and that may be deleted."""
    for directory in warehouse.unused_folders(timedelta(days=args.days)):
        print(directory)


def _record(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add the present daily figures to the revision history, as its next run."""
    run_number = history.latest_run(warehouse) + 1
    history.record_run(warehouse, run_number, warehouse.read(STAGED_TRIPS))
    print(f"Recorded run {run_number}")


def _asof(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the daily figures as they stood after a recorded run, or at the end of a day."""
    run_number = (
        args.run if args.day is None else history.latest_run(warehouse, args.day)
    )
    metrics = history.metrics_as_of(warehouse.read(history.REVISIONS), run_number)
    metrics.orderBy("pickup_date", "vendor_id", ascending=False).show(_MAX_DISPLAY_ROWS)


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print a standing report."""
    _REPORTS[args.name](warehouse).show(_MAX_DISPLAY_ROWS, truncate=False)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Query the raw, staging and marts layers and the view enriched_trips."""
    for table in (RAW_TRIPS, DAILY_METRICS, MONTHLY_METRICS, *warehouse.tables()):
        warehouse.create(table)
    register_enriched_view(warehouse.read(STAGED_TRIPS), stored_lookups(warehouse))
    warehouse.spark.sql(args.statement).show(_MAX_DISPLAY_ROWS, truncate=False)


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Upsert the daily mart's trips and revenue into a relational database."""
    publish_daily_revenue(
        Database(warehouse.spark, args.url), warehouse.read(DAILY_METRICS)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterbook", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--prefix", default="", help="goes before the layers' catalog names"
    )
    subparsers = parser.add_subparsers(required=True)
    add_arg = {}
    jobs = (
        _run,
        _seed,
        _build,
        _check,
        _transform,
        _catchup,
        _rejudge,
        _record,
        _publish,
    )
    for handler in (*jobs, _report, _sql, _asof, _rollback, _compact, _verify, _unused):
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        add_arg[handler] = subparser.add_argument

    add_arg[_run](
        "--source",
        required=True,
        help="the address that YYYY-MM.parquet is appended to",
    )
    add_arg[_run]("--landing", required=True, help="the folder for fetched files")
    add_arg[_run](
        "--start", metavar="YYYY-MM", help="without both bounds, this year is run"
    )
    add_arg[_run]("--end", metavar="YYYY-MM")
    add_arg[_run](
        "--force", action="store_true", help="fetch and load months that are there"
    )
    add_mode = subparsers.choices["run"].add_mutually_exclusive_group().add_argument
    add_mode(
        "--backfill",
        action="store_true",
        help="recompute just these months, however old",
    )
    add_mode(
        "--catch-up",
        action="store_true",
        help="fetch reissues and recompute what has changed",
    )
    add_arg[_run](
        "--together",
        action="store_true",
        help="publish loads and models as one release",
    )
    add_arg[_run](
        "--vet",
        nargs="*",
        type=_limit,
        metavar="LIMIT=PERCENT",
        help=f"withhold files that change their month too much; by default {Tolerance()}",
    )
    for handler in (_run, _transform, _catchup):
        add_arg[handler](
            "--strict", action="store_true", help="publish only if all checks pass"
        )
        add_arg[handler](
            "--quarantine", action="store_true", help="hold back trips that would fail"
        )
    for handler in (_run, _seed, _transform, _catchup, _rejudge):
        add_arg[handler](
            "--lookups",
            help="a folder of CSV code lists to use instead of the standard",
        )
    for handler in (_build, _transform):
        add_arg[handler](
            "--full-refresh", action="store_true", help="rebuild the marts in full"
        )
    add_arg[_check](
        "--codes", action="store_true", help="look for undocumented codes instead"
    )
    add_arg[_report]("name", choices=_REPORTS)
    add_arg[_sql]("statement")
    add_arg[_publish]("url", help="the database's JDBC URL")
    add_arg[_rollback](
        "release", type=int, nargs="?", help="its number in the report 'releases'"
    )
    add_arg[_compact](
        "tables", nargs="*", metavar="LAYER.TABLE", help="all tables if none is named"
    )
    add_arg[_compact]("--least-mib", type=int, default=FileSizes.least // MIB)
    add_arg[_compact]("--most-mib", type=int, default=FileSizes.most // MIB)
    add_arg[_unused](
        "--days", type=float, default=7, help="how long releases stay restorable"
    )
    asof_group = subparsers.choices["asof"].add_mutually_exclusive_group(required=True)
    asof_group.add_argument("--run", type=int)
    asof_group.add_argument("--day", type=date.fromisoformat, metavar="YYYY-MM-DD")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterbook").setLevel(logging.INFO)
    status = args.action(Warehouse(build_session(), args.warehouse, args.prefix), args)
    return int(status == "failed")
