"""A format-agnostic trip store, and the pipeline that loads it from the trip topic and builds reports from it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from haulstream.feeds import trips
from haulstream.plans.trips.reports import filter_trips, standard_reports
from haulstream.sources.connectors import FILE_FORMATS, ConnectorTable
from haulstream.sources.tables import AppendSink, AppendTable
from haulstream.sources.workspace import Workspace
from haulstream.streaming.consumers import consume_trips
from haulstream.streaming.subscription import Subscription, subscribe

_COLUMN_TYPES = {
    "row_id": "bigint",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "gps_valid": "boolean",
}
_SCHEMA = ", ".join(
    f"{name} {'double' if name in trips.NUMERIC_COLUMNS else _COLUMN_TYPES.get(name, 'string')}"
    for name in trips.STORE_COLUMNS
)
# Preserve line breaks, leading and trailing whitespace, and the distinction between null and empty strings in CSV.
_CSV_OPTIONS = {
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


class TripStore:
    """Trip storage backed by files of a built-in format under ``options["path"]``, or by a connector table."""

    def __init__(
        self, spark: SparkSession, store_format: str, options: Mapping[str, str]
    ):
        self._in_files = store_format in FILE_FORMATS
        if self._in_files:
            file_options = {
                **(_CSV_OPTIONS if store_format == "csv" else {}),
                **options,
            }
            self._table = AppendTable(
                spark, file_options.pop("path"), store_format, _SCHEMA, file_options
            )
        else:
            self._table = ConnectorTable(spark, store_format, options)

    def append(self, df: DataFrame, label: str) -> None:
        """Append trips as batch ``label``."""
        self._table.append(df.select(*trips.STORE_COLUMNS), label)

    def lookup(
        self,
        status: str | None = None,
        vehicle_no: str | None = None,
        gps_only: bool = False,
    ) -> DataFrame:
        """Return the trips matching every filter, or all trips if none is given. Filters are pushed down."""
        filtered = filter_trips(self._table.read(), status, vehicle_no, gps_only)
        # Connector writes are at-least-once: a replayed batch produces duplicates with the same IDs.
        return filtered if self._in_files else filtered.dropDuplicates(["doc_id"])


def consume_and_report(
    subscription: Subscription, store: TripStore, quarantine: AppendSink
) -> DataFrame:
    """Consume the topic into the store, then compute the :func:`standard_reports` from the store alone."""
    consume_trips(subscription, store, quarantine)
    return standard_reports(store.lookup())


def run_trip_flow_reports(
    spark: SparkSession, data_dir: str, store_format: str = "parquet"
) -> DataFrame:
    """Consume the trip topic into a store and build the supplier, route and fleet reports from it."""
    workspace = Workspace.new(spark, "trip-reports")
    store = TripStore(spark, store_format, {"path": workspace.path("trips")})
    return consume_and_report(
        subscribe(workspace, data_dir, trips.TOPIC),
        store,
        workspace.table("dead-letters"),
    )
