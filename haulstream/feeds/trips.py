"""Truck trip feed: convert raw export rows to wire records, and wire records to stored trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from haulstream.functions.cells import parse_timestamp
from haulstream.functions.geo import valid_position_or_null
from haulstream.functions.records import message_key
from haulstream.functions.times import hours_between, month_start
from haulstream.operators import cleaning
from haulstream.operators.cleaning import ValidationResult
from haulstream.sources.datasets import read_table

TOPIC = "logistics_data"

# Trip fields, in wire schema order.
FIELDS = (
    "gpsprovider",
    "bookingid",
    "markettype",
    "bookingid_date",
    "vehicle_no",
    "origin_location",
    "destination_location",
    "org_lat_lon",
    "des_lat_lon",
    "data_ping_time",
    "planned_eta",
    "current_location",
    "actual_eta",
    "curr_lat",
    "curr_lon",
    "ontime_flag",
    "delay_flag",
    "originlocation_code",
    "destinationlocation_code",
    "trip_start_date",
    "trip_end_date",
    "transportation_distance_in_km",
    "vehicletype",
    "driver_name",
    "driver_mobileno",
    "customerid",
    "supplierid",
    "material_shipped",
)
DISTANCE = "transportation_distance_in_km"
COORDINATE_COLUMNS = ("curr_lat", "curr_lon")
NUMERIC_COLUMNS = (*COORDINATE_COLUMNS, DISTANCE)
POINT_COLUMNS = ("org_lat_lon", "des_lat_lon")
TIMES = (
    "bookingid_date",
    "data_ping_time",
    "planned_eta",
    "actual_eta",
    "trip_start_date",
    "trip_end_date",
)

# Nullable fields in the wire schema.
OPTIONAL_FIELDS = (
    "actual_eta",
    "ontime_flag",
    "delay_flag",
    "trip_end_date",
    DISTANCE,
    "vehicletype",
    "driver_name",
    "driver_mobileno",
)
REQUIRED_FIELDS = tuple(name for name in FIELDS if name not in OPTIONAL_FIELDS)

# Sentinel for missing strings in required fields. Trips without a start date are rejected instead of filled.
PLACEHOLDER = "Unknown"
_PLACEHOLDER_FIELDS = tuple(
    name
    for name in REQUIRED_FIELDS
    if name not in (*COORDINATE_COLUMNS, "trip_start_date")
)

# Trip store columns. Backfilled trips have no partition or offset.
COLUMNS = (*FIELDS, "gps_valid", "status")
STORE_COLUMNS = ("row_id", "msg_partition", "msg_offset", "doc_id", *COLUMNS)

# CSV headers that differ from their field names.
HEADER_ALIASES = {"Material Shipped": "material_shipped"}

# Flags set by dispatchers, and the trip statuses derived from them.
ON_TIME_FLAG, DELAY_FLAG = "G", "R"
ON_TIME = "On Time"
DELAYED = "Delayed"
NO_STATUS = "Unknown"

ROUTE_COLUMNS = ("origin", "destination")


def fill_coordinates(df: DataFrame) -> DataFrame:
    """Fill null latitudes and longitudes with 0, independently of each other."""
    return df.fillna(0.0, list(COORDINATE_COLUMNS))


def clean_trips(
    raw_df: DataFrame,
    extra_cols: Sequence[str] = (),
    required: Sequence[str] = REQUIRED_FIELDS,
    error: Column | None = None,
) -> ValidationResult:
    """Select ``extra_cols`` and the trip fields, casting numeric fields and converting missing strings to null.

    A row is rejected with its original values if ``error`` gives a rejection reason, or if a required field is
    missing and has no fill value.
    """
    raw_df = cleaning.rename_columns(raw_df.drop("reason"), HEADER_ALIASES)
    fields = list(dict.fromkeys([*FIELDS, *required]))
    missing_cols = [name for name in required if name not in raw_df.columns]
    error = (
        F.lit(f"absent:{missing_cols[0]}")
        if missing_cols
        else F.lit(error).cast("string")
    )

    df = cleaning.project_schema(
        raw_df,
        fields,
        [*extra_cols, F.struct("*").alias("_source"), error.alias("_fault")],
    )
    df = cleaning.replace_tokens_with_null(cleaning.stringify_codes(df, fields), fields)
    df = fill_coordinates(cleaning.coerce_numeric(df, NUMERIC_COLUMNS))

    no_default_cols = [
        name
        for name in required
        if name not in (*_PLACEHOLDER_FIELDS, *COORDINATE_COLUMNS)
    ]
    valid_df, rejected_df = cleaning.split_rejects(
        df, F.coalesce("_fault", cleaning.missing_field_reason(no_default_cols))
    )
    return ValidationResult(
        valid_df.drop("_source", "_fault"), rejected_df.select("_source.*", "reason")
    )


def prepare_trips(
    raw_df: DataFrame,
    extra_cols: Sequence[str] = (),
    required: Sequence[str] = REQUIRED_FIELDS,
    error: Column | None = None,
) -> ValidationResult:
    """Build wire records: apply :func:`clean_trips`, fill placeholders and use ``vehicle_no`` as ``msg_key``."""
    valid_df, rejected_df = clean_trips(raw_df, extra_cols, required, error)
    filled_df = cleaning.fill_required(valid_df, _PLACEHOLDER_FIELDS, PLACEHOLDER)
    return ValidationResult(
        filled_df.withColumn("msg_key", message_key(F.col("vehicle_no"))), rejected_df
    )


def has_no_gps_fix() -> Column:
    """Return whether both coordinates are 0, which indicates a lost GPS signal rather than a real position."""
    return F.col("curr_lat").eqNullSafe(0.0) & F.col("curr_lon").eqNullSafe(0.0)


def validate_gps(df: DataFrame) -> DataFrame:
    """Add ``gps_valid`` and set (0, 0) coordinates to null. Any other position is considered valid."""
    is_valid = ~has_no_gps_fix()
    return df.withColumns(
        {
            "gps_valid": is_valid,
            **{name: F.when(is_valid, F.col(name)) for name in COORDINATE_COLUMNS},
        }
    )


def with_trip_status(df: DataFrame) -> DataFrame:
    """Derive ``status`` from the flags. ``G`` (on time) takes precedence over ``R`` (delayed)."""
    status = F.when(F.col("ontime_flag") == ON_TIME_FLAG, ON_TIME).when(
        F.col("delay_flag") == DELAY_FLAG, DELAYED
    )
    return df.withColumn("status", status.otherwise(NO_STATUS))


def enrich_trips(df: DataFrame) -> DataFrame:
    """Convert wire records to stored trips. Placeholders are nulled first to preserve the ``Unknown`` status."""
    return with_trip_status(
        validate_gps(cleaning.restore_nulls(df, FIELDS, PLACEHOLDER))
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export from ``data_dir`` and return cleaned, enriched trips with ``row_id``."""
    return enrich_trips(
        clean_trips(read_table(spark, data_dir, "trips_raw"), ["row_id"]).accepted
    )


def is_delayed() -> Column:
    """Return whether a stored trip is delayed."""
    return F.col("status") == DELAYED


def with_route(trips: DataFrame) -> DataFrame:
    """Rename the route's location columns to ``origin`` and ``destination``."""
    return trips.withColumnsRenamed(
        {"origin_location": "origin", "destination_location": "destination"}
    )


def group_by_route(trips: DataFrame) -> GroupedData:
    """Group trips by origin and destination, including null keys."""
    return with_route(trips).groupBy(*ROUTE_COLUMNS)


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Apply :func:`with_route` and keep trips with a non-null origin and destination."""
    return with_route(trips).where(F.isnotnull("origin") & F.isnotnull("destination"))


def with_trip_timestamps(trips: DataFrame) -> DataFrame:
    """Parse the trip dates into ``start_time`` and ``end_time``. Unparseable values become null."""
    return trips.withColumns(
        {
            "start_time": parse_timestamp(F.col("trip_start_date")),
            "end_time": parse_timestamp(F.col("trip_end_date")),
        }
    )


def filter_completed_trips(trips: DataFrame) -> DataFrame:
    """Apply :func:`with_trip_timestamps` and keep trips that end after they start."""
    return cleaning.filter_without_pushdown(
        with_trip_timestamps(trips), F.col("end_time") > F.col("start_time")
    )


def transit_hours() -> Column:
    """Return the trip duration in hours, for rows from :func:`filter_completed_trips`."""
    return hours_between(F.col("start_time"), F.col("end_time"))


def start_month() -> Column:
    """Return the first day of the trip's start month, or null if the start date is unparseable."""
    return month_start(parse_timestamp(F.col("trip_start_date"))).alias("start_month")


def filter_valid_positions(trips: DataFrame) -> DataFrame:
    """Keep trips with a valid GPS position, and add that position as ``point``."""
    positions = trips.withColumn(
        "point", valid_position_or_null(F.col("curr_lat"), F.col("curr_lon"))
    )
    return cleaning.filter_without_pushdown(positions, F.isnotnull("point"))
