"""Streaming materialized views of pickup zone activity.

The queries only pre-aggregate trips by zone and time slot (a tumbling window), and the views are
derived from the stored slots. The slot count grows with time rather than trip volume, and a busy
zone's slots are spread across all partitions, which avoids skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterbook.folders import materialized
from meterbook.functions.numbers import cents
from meterbook.functions.periods import Month, format_year_month
from meterbook.operators.measures import total_revenue
from meterbook.operators.staging import valid_trips
from meterbook.schemas import Columns, Table
from meterbook.sources.dataset import Dataset
from meterbook.streaming.runner import Runner, await_queries

_ZONE_COLUMN = "pickup_location_id"
_PERIOD, _REFRESH = "1 hour", "15 minutes"
_SESSION_GAP = "30 minutes"


def _define_zone_table(name: str, start_col: str, columns: Columns) -> Table:
    columns = {
        _ZONE_COLUMN: "bigint",
        start_col: "timestamp_ntz",
        **columns,
        "year_month": "string",
    }
    return Table(
        "marts",
        name,
        columns,
        partition_by=("year_month",),
        key=(_ZONE_COLUMN, start_col),
    )


_SUM_COLUMNS = {"total_trips": "bigint", "revenue_cents": "bigint"}
_SLOT_COLUMNS = {
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
} | _SUM_COLUMNS
_TOTAL_COLUMNS = {"total_trips": "bigint", "total_revenue": "decimal(20,2)"}

ZONE_DEMAND = _define_zone_table("zone_demand", "period_start", _TOTAL_COLUMNS)
# Sessions are partitioned by the month in which they end.
ZONE_SESSIONS = _define_zone_table(
    "zone_spells", "spell_start", {"spell_end": "timestamp_ntz"} | _TOTAL_COLUMNS
)
# Sessions that are active in the last half hour of a month, with their running totals.
OPEN_SESSIONS = _define_zone_table("zone_spells_open", "slot_start", _SLOT_COLUMNS)


def start_demand(runner: Runner, raw: DataFrame) -> StreamingQuery:
    """Maintain each zone's trips and revenue in one-hour windows that slide every 15 minutes.

    A sliding window over trips would process each one four times, so it runs over 15-minute slots.
    """

    def refresh_demand(slots_df: DataFrame, months: list[str]) -> None:
        hourly_df = aggregate_sliding_hours(
            slots_df.filter(F.col("year_month") >= min(months))
        )
        changed_df = hourly_df.filter(F.col("year_month").isin(months))
        runner.warehouse.replace(
            ZONE_DEMAND, changed_df, [(month,) for month in months]
        )

    return _start_view_stream(
        runner, ZONE_DEMAND, valid_trips(raw), _REFRESH, _PERIOD, refresh_demand
    )


def start_spells(runner: Runner, raw: DataFrame) -> StreamingQuery:
    """Maintain each zone's sessions: sequences of pickups at most 30 minutes apart.

    A session window would sort all of a zone's trips in one task. Pickups in the same 30-minute
    slot always share a session, so merging slots is sufficient. Each batch reads slots from its
    earliest affected month onward; the sessions open at that point carry the earlier totals.
    """
    warehouse = runner.warehouse

    def refresh_sessions(slots_df: DataFrame, months: list[str]) -> None:
        in_refresh_range = F.col("year_month") >= min(months)
        year, month = Month.of_text(min(months))
        previous_month = Month(year - (month == 1), month - 1 or 12)
        open_sessions_df = warehouse.read_partitions(
            OPEN_SESSIONS, [(str(previous_month),)]
        )
        sessionized_df = sessionize_slots(
            slots_df.filter(in_refresh_range).unionByName(open_sessions_df)
        )
        with materialized(warehouse.spark, sessionized_df) as materialized_df:
            for table, df in (
                (OPEN_SESSIONS, get_open_sessions(materialized_df)),
                (ZONE_SESSIONS, get_session_totals(materialized_df)),
            ):
                stale_partitions = [
                    p for p in warehouse.partitions(table) if p[0] >= min(months)
                ]
                warehouse.replace(table, df.filter(in_refresh_range), stale_partitions)

    trips_df = valid_trips(raw).filter(F.col(_ZONE_COLUMN).isNotNull())
    return _start_view_stream(
        runner, ZONE_SESSIONS, trips_df, _SESSION_GAP, _SESSION_GAP, refresh_sessions
    )


def _start_view_stream(
    runner: Runner,
    view: Table,
    trips_df: DataFrame,
    slot_duration: str,
    lookback: str,
    refresh_view: Callable[[DataFrame, list[str]], None],
) -> StreamingQuery:
    """Upsert a view's slot aggregates and call ``refresh_view`` after each batch.

    ``refresh_view`` receives all stored slots and the affected months: those of each changed
    slot's start and of its start minus ``lookback``.
    """
    slots_table = _define_zone_table(f"{view.name}_slots", "slot_start", _SLOT_COLUMNS)
    slots_df = (
        trips_df.groupBy(_ZONE_COLUMN, F.window("pickup_datetime", slot_duration))
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.count("*").alias("total_trips"),
            F.sum(cents("total_amount")).alias("revenue_cents"),
        )
        .select(
            "*",
            F.col("window.start").alias("slot_start"),
            format_year_month("window.start"),
        )
        .drop("window")
    )

    def upsert_and_refresh(changed_df: DataFrame) -> None:
        runner.warehouse.upsert_stored(slots_table, changed_df)
        affected_months = F.array(
            "year_month", format_year_month(f"slot_start - INTERVAL '{lookback}'")
        )
        if (
            month_rows := changed_df.select(F.explode(affected_months))
            .distinct()
            .collect()
        ):
            refresh_view(
                runner.warehouse.read(slots_table), [month for (month,) in month_rows]
            )

    return runner.maintain(
        view, slots_df, upsert_and_refresh, "update", large_state=True
    )


def aggregate_sliding_hours(slots_df: DataFrame) -> DataFrame:
    """Sum each zone's 15-minute slots into the four one-hour windows that each belongs to."""
    grouped = slots_df.groupBy(_ZONE_COLUMN, F.window("slot_start", _PERIOD, _REFRESH))
    return (
        grouped.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .withColumn("period_start", F.col("window.start"))
        .select(
            *ZONE_DEMAND.key,
            "total_trips",
            total_revenue(),
            format_year_month("period_start"),
        )
    )


def sessionize_slots(slots_df: DataFrame) -> DataFrame:
    """Return each slot with its session's first pickup, running totals and an ``ends`` flag.

    A zone's consecutive slots share a session if their pickups are at most ``_SESSION_GAP`` apart.
    ``ends`` marks the last slot of a session.
    """
    zone_window = Window.partitionBy(_ZONE_COLUMN).orderBy("slot_start")
    session_window = Window.partitionBy(_ZONE_COLUMN, "spell").orderBy("slot_start")
    session_expiry = F.col("last_pickup") + F.expr(f"INTERVAL '{_SESSION_GAP}'")
    is_session_end = F.coalesce(
        F.lead("first_pickup").over(zone_window) > session_expiry, F.lit(True)
    )
    running_totals = {name: F.sum(name).over(session_window) for name in _SUM_COLUMNS}
    return (
        slots_df.withColumn("ends", is_session_end)
        .withColumn(
            "spell", F.count_if("ends").over(zone_window) - F.col("ends").cast("int")
        )
        .withColumns(
            running_totals
            | {"first_pickup": F.min("first_pickup").over(session_window)}
        )
        .drop("spell")
    )


def get_session_totals(sessionized_df: DataFrame) -> DataFrame:
    """Return one row per session with its start, end and totals."""
    sessions_df = sessionized_df.filter("ends").withColumnsRenamed(
        {"first_pickup": "spell_start", "last_pickup": "spell_end"}
    )
    return sessions_df.select("*", total_revenue()).select(*ZONE_SESSIONS.columns)


def get_open_sessions(sessionized_df: DataFrame) -> DataFrame:
    """Return the rows for each month's last slot, the only one the next month can extend."""
    slot_end = F.expr(f"slot_start + INTERVAL '{_SESSION_GAP}'")
    return sessionized_df.filter(F.month(slot_end) != F.month("slot_start")).drop(
        "ends"
    )


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows and return each zone's demand per one-hour sliding window."""
    runner = Runner.temporary(spark)
    await_queries(start_demand(runner, Dataset(spark, data_dir).stream("raw_trips")))
    return runner.warehouse.read(ZONE_DEMAND).drop("year_month")


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows and return each zone's pickup sessions."""
    runner = Runner.temporary(spark)
    await_queries(start_spells(runner, Dataset(spark, data_dir).stream("raw_trips")))
    return runner.warehouse.read(ZONE_SESSIONS).drop("year_month")
