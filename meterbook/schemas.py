"""Trip file schemas and warehouse table definitions."""

from dataclasses import dataclass

Columns = dict[str, str]


def ddl(columns: Columns) -> str:
    """Format a name-to-type mapping as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    ``partition_by`` lists the partition columns, which come last in the schema and are never null.
    ``key`` identifies a row for upserts and must determine the row's partition.
    """

    layer: str
    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


# The fields of a source trip file, lower-cased and in file order.
TRIP_FIELDS: Columns = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}

# Column renames applied in staging, from raw name to staged name.
STAGED_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

# The charges that normally add up to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

DOUBLE_FIELDS = tuple(name for name, dtype in TRIP_FIELDS.items() if dtype == "double")
INTEGER_FIELDS = ("passenger_count", "ratecodeid")
DECIMAL_FIELDS = ("trip_distance", "total_amount", *CHARGES)

LAYERS = ("raw", "staging", "marts")
FILE_MONTH_COLUMNS = ("file_year", "file_month")
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")
LINEAGE_COLUMNS: Columns = {
    "loaded_at": "timestamp_ntz",
    "file_year": "int",
    "file_month": "int",
}

# The metrics shared by both marts, in column order.
METRIC_COLUMNS: Columns = {
    "total_trips": "bigint",
    "total_passengers": "bigint",
    "total_distance": "decimal(12,2)",
    "total_revenue": "decimal(12,2)",
    "avg_fare_per_trip": "decimal(12,2)",
    "total_tips": "decimal(20,2)",
    "avg_tip_amount": "decimal(12,2)",
    "avg_trip_distance": "decimal(12,2)",
    "tip_percentage": "decimal(12,2)",
    "avg_duration_minutes": "bigint",
}

_STAGED_TYPES = (
    TRIP_FIELDS
    | dict.fromkeys(INTEGER_FIELDS, "int")
    | dict.fromkeys(DECIMAL_FIELDS, "decimal(10,2)")
)
STAGED_FIELDS: Columns = {
    STAGED_NAMES.get(name, name): dtype for name, dtype in _STAGED_TYPES.items()
}

VENDORS = Table(
    "default", "vendor_info", {"vendor_id": "bigint", "vendor_name": "string"}
)
PAYMENTS = Table(
    "default",
    "payment_info",
    {"payment_type": "bigint", "payment_type_description": "string"},
)
RATECODES = Table(
    "default",
    "ratecode_info",
    {"ratecode_id": "bigint", "ratecode_description": "string"},
)
LOOKUP_TABLES = (VENDORS, PAYMENTS, RATECODES)
LABEL_COLUMNS: Columns = {
    label: "string" for _, label in (table.columns for table in LOOKUP_TABLES)
}

RAW_TRIPS = Table(
    "raw", "trips", TRIP_FIELDS | LINEAGE_COLUMNS, partition_by=FILE_MONTH_COLUMNS
)
STAGED_TRIPS = Table(
    "staging", "trips", STAGED_FIELDS | LINEAGE_COLUMNS, partition_by=FILE_MONTH_COLUMNS
)
QUARANTINED_TRIPS = Table(
    "staging",
    "held_trips",
    {"reasons": "array<string>"} | STAGED_TRIPS.columns,
    partition_by=FILE_MONTH_COLUMNS,
)
REJECTED_TRIPS = Table(
    "staging",
    "rejected_trips",
    {"reason": "string"} | TRIP_FIELDS | LINEAGE_COLUMNS,
    partition_by=FILE_MONTH_COLUMNS,
)

DAILY_METRICS = Table(
    "marts",
    "daily_metrics",
    VENDORS.columns
    | {"pickup_date": "date"}
    | METRIC_COLUMNS
    | {"year_month": "string"},
    partition_by=("year_month",),
    key=("vendor_id", "pickup_date"),
)
MONTHLY_METRICS = Table(
    "marts",
    "monthly_metrics",
    VENDORS.columns | METRIC_COLUMNS | {"year_month": "string"},
    partition_by=("year_month",),
    key=("vendor_id", "year_month"),
)
