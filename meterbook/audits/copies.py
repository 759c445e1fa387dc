"""Audits that match raw rows against each other: duplicates, misfiled trips and refunds.

Trips have no primary key and can have any number of duplicates. To avoid join fan-out, each side
is aggregated to counts per distinct combination of values before matching.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import materialize
from meterbook.functions.numbers import cents, from_cents
from meterbook.functions.periods import to_month_index, year_month
from meterbook.operators.joins import prefilter_join_candidates, null_safe_join
from meterbook.operators.staging import violates_rule, is_valid, nan_to_null
from meterbook.schemas import FILE_MONTH_COLUMNS, TRIP_FIELDS
from meterbook.session import limit_task_size
from meterbook.sources.dataset import Dataset

# The columns that identify a trip regardless of the amount charged.
_TRIP_KEYS = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
)
_PICKUP_MONTH_EXPRS = ("year(tpep_pickup_datetime)", "month(tpep_pickup_datetime)")


def repeats(raw: DataFrame) -> DataFrame:
    """Return each duplicated trip with its counts of copies, source files and staged copies."""
    # A distinct count of months would shuffle the whole table twice. Tracking months in a bitmask
    # of 64-bit words lets a single aggregation count both the copies and their source files.
    row_counts_by_month = dict(raw.groupBy(to_month_index()).count().collect())
    month_indexes = sorted(row_counts_by_month) or [0]
    trips = nan_to_null(raw).select(
        *TRIP_FIELDS,
        is_valid().alias("is_staged"),
        (F.array_position(F.lit(month_indexes), to_month_index()) - 1)
        .cast("int")
        .alias("slot"),
    )
    bit_count_exprs = [
        f"bit_count(bit_or(if(slot div 64 = {word_index}, shiftleft(1L, slot % 64), 0L)))"
        for word_index in range((len(month_indexes) + 63) // 64)
    ]
    duplicates = (
        trips.groupBy(*TRIP_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.expr(" + ".join(bit_count_exprs)).cast("bigint").alias("file_count"),
            F.count_if("is_staged").alias("staged_copies"),
        )
        .filter("copies > 1")
    )
    with limit_task_size(raw.sparkSession, sum(row_counts_by_month.values())):
        return materialize(duplicates)


def misfiled(raw: DataFrame) -> DataFrame:
    """Count rows filed outside their pickup month and sum amounts missing from the correct file."""
    join_keys = [*_TRIP_KEYS, "total_amount"]
    trips = nan_to_null(raw.select(*join_keys, *FILE_MONTH_COLUMNS))
    trips = trips.filter("tpep_pickup_datetime IS NOT NULL")
    misfiled_counts = materialize(
        trips.filter(violates_rule("month"))
        .groupBy(*join_keys, *FILE_MONTH_COLUMNS)
        .count()
    )
    # Misfiled rows cluster at month boundaries, so a date prefilter avoids shuffling most rows.
    pickup_date = F.col("tpep_pickup_datetime").cast("date")
    in_month_candidates = prefilter_join_candidates(
        trips.filter(~violates_rule("month")), misfiled_counts, pickup_date
    )
    in_month_keys = (
        in_month_candidates.select(*join_keys)
        .distinct()
        .withColumn("found", F.lit(True))
    )

    lost_cents = F.when(F.isnull("found"), cents("total_amount") * F.col("count"))
    return (
        null_safe_join(misfiled_counts, in_month_keys, join_keys, "left")
        .groupBy(
            *FILE_MONTH_COLUMNS,
            year_month(*_PICKUP_MONTH_EXPRS).alias("pickup_month"),
            (to_month_index() - to_month_index(*_PICKUP_MONTH_EXPRS)).alias(
                "months_late"
            ),
        )
        .agg(
            F.sum("count").alias("trips"),
            F.expr("sum(if(found, count, 0))").alias("also_in_own_file"),
            F.sum(lost_cents).alias("lost_amount"),
        )
        .withColumn("lost_amount", from_cents("coalesce(lost_amount, 0)"))
    )


def match_refunds_to_charges(raw: DataFrame) -> DataFrame:
    """Count refunds, and those that match a charge, by vendor and pickup month.

    Staging drops a refund but keeps its charge, so revenue is overstated by the matched amount.
    """
    transactions = raw.filter("tpep_pickup_datetime IS NOT NULL").select(
        *_TRIP_KEYS, cents("nanvl(total_amount, NULL)").alias("amount")
    )
    refunds = materialize(transactions.filter("amount < 0"))
    charges = prefilter_join_candidates(
        transactions.filter("amount > 0"), refunds, *_TRIP_KEYS
    )
    refund_counts = (
        refunds.unionByName(charges)
        .groupBy(*_TRIP_KEYS, F.abs("amount").alias("size"))
        .agg(
            F.expr("count_if(amount < 0)").alias("refunds"),
            F.expr("least(count_if(amount < 0), count_if(amount > 0))").alias("pairs"),
        )
        .filter("refunds > 0")
    )
    return (
        refund_counts.groupBy(
            F.col("vendorid").alias("vendor_id"),
            year_month(*_PICKUP_MONTH_EXPRS).alias("pickup_month"),
        )
        .agg(
            F.sum("refunds").alias("refunds"),
            F.sum("pairs").alias("matched_refunds"),
            F.expr("sum(size * pairs)").alias("matched_amount"),
            F.expr("sum(size * (refunds - pairs))").alias("unmatched_amount"),
        )
        .withColumns(
            {name: from_cents(name) for name in ("matched_amount", "unmatched_amount")}
        )
    )


def net_revenue(raw: DataFrame) -> DataFrame:
    """Reconcile mart revenue to net revenue by vendor and month.

    The marts count duplicates, omit trips found only in an adjacent month's file, and include
    charges that were refunded. Net revenue counts each distinct trip or refund once.
    """
    month_offset = to_month_index() - to_month_index(*_PICKUP_MONTH_EXPRS)
    is_refund = F.col("total_amount") < 0
    is_charge = ~violates_rule("total") & ~violates_rule("distance")
    deduplicated = (
        nan_to_null(raw)
        .filter(
            ~violates_rule("time_order")
            & (F.abs(month_offset) <= 1)
            & (is_charge | is_refund)
        )
        .groupBy(*TRIP_FIELDS)
        .agg(F.count_if(month_offset == 0).alias("copies"))
    )
    counts_per_trip = deduplicated.groupBy(
        *_TRIP_KEYS, F.abs(cents("total_amount")).alias("size")
    ).agg(
        F.count_if(is_refund).alias("refunds"),
        F.count_if(~is_refund).alias("charges"),
        F.sum(F.when(~is_refund, F.col("copies"))).alias("staged"),
        F.count_if(~is_refund & (F.col("copies") == 0)).alias("misfiled"),
    )
    count_exprs = {
        "mart_revenue": "staged",
        "repeated_amount": "staged + misfiled - charges",
        "misfiled_amount": "misfiled",
        "refunded_amount": "least(charges, refunds)",
        "net_revenue": "charges - least(charges, refunds)",
    }
    reconciliation = (
        counts_per_trip.filter("charges > 0")
        .groupBy(F.col("vendorid").alias("vendor_id"), year_month(*_PICKUP_MONTH_EXPRS))
        .agg(
            *(
                from_cents(f"sum(size * ({expr}))").alias(name)
                for name, expr in count_exprs.items()
            )
        )
    )
    with limit_task_size(raw.sparkSession, raw.count()):
        return materialize(reconciliation)


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that are duplicated in the raw table, within a file or across files."""
    return repeats(Dataset(spark, data_dir).raw())


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the late, early and incorrectly timestamped rows rejected by the month rule."""
    return misfiled(Dataset(spark, data_dir).raw())


def reversed_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the refunds in the raw table, matched to the charges they reverse."""
    return match_refunds_to_charges(Dataset(spark, data_dir).raw())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart revenue adjusted for duplicate, misfiled and refunded trips."""
    return net_revenue(Dataset(spark, data_dir).raw())
