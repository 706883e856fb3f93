"""Trip ingestion: reading and validating CSV files, publishing an export, and backfilling the store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds import trips
from haulstream.functions.cells import MISSING_TOKENS
from haulstream.functions.records import document_id
from haulstream.sources import csv_files
from haulstream.sources.datasets import read_subject, read_table
from haulstream.sources.frames import encode_records, value_hex
from haulstream.sources.registry import Subject
from haulstream.sources.tables import AppendSink
from haulstream.sources.topics import Topic
from haulstream.sources.workspace import Workspace
from haulstream.staging import new_path


def scan_trip_files(
    spark: SparkSession,
    paths: str | list[str],
    header_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read trip CSV files into a single DataFrame of trip fields, regardless of column order."""
    return csv_files.scan_csv(
        spark, paths, trips.FIELDS, {**trips.HEADER_ALIASES, **(header_aliases or {})}
    )


def validate_trip_files(files: DataFrame) -> DataFrame:
    """Validate files (``file_id``, ``csv_text``) before publishing, reporting header drift and valid record counts."""
    records = csv_files.split_records(
        files.select("file_id", "csv_text"), ["trip_start_date"], trips.HEADER_ALIASES
    )
    field_count_diff = F.array_size("cells") - F.array_size("header")
    has_start_date = ~csv_files.get_field_value(0).isin(*MISSING_TOKENS)
    counts = records.groupBy("file_id", "header").agg(
        F.count("record_no").alias("record_count"),
        F.count_if(field_count_diff < 0).alias("short_records"),
        F.count_if(field_count_diff > 0).alias("overlong_records"),
        F.count_if((field_count_diff <= 0) & has_start_date).alias("sound_records"),
    )

    def format_difference(names: Column, excluded: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(names, excluded)), ",")

    header = F.col("header")
    missing_required = format_difference(F.lit(list(trips.REQUIRED_FIELDS)), header)
    return counts.select(
        "file_id",
        missing_required.alias("absent_required"),
        format_difference(F.lit(list(trips.OPTIONAL_FIELDS)), header).alias(
            "absent_optional"
        ),
        format_difference(header, F.lit(list(trips.FIELDS))).alias("extra_columns"),
        "record_count",
        "short_records",
        "overlong_records",
        F.when(missing_required == "", F.col("sound_records"))
        .otherwise(0)
        .alias("accepted_records"),
    )


def publish_trips(
    raw: DataFrame,
    topic: Topic,
    subject: Subject,
    quarantine: AppendSink,
    batch_label: str,
    reject_reason: Column | None = None,
    at_most: int | None = None,
) -> None:
    """Publish export rows keyed by vehicle to preserve per-vehicle ordering. Rows must have a ``source_position``.

    Rows that fail validation against the latest schema or have a non-null ``reject_reason`` are quarantined.
    Pass a known upper bound on the number of rows as ``at_most`` to skip a count.
    """
    accepted, rejected = trips.prepare_trips(
        raw, ["source_position"], subject.latest.required, reject_reason
    )
    quarantine.append(rejected, batch_label)
    topic.publish(encode_records(accepted, subject.latest), batch_label, at_most)


def load_trips(
    raw: DataFrame, store: AppendSink, quarantine: AppendSink, batch_label: str
) -> None:
    """Backfill the store from an export using the streaming pipeline's rules. Idempotent per ``batch_label``."""
    accepted, rejected = trips.clean_trips(raw, ["row_id"])
    quarantine.append(rejected, batch_label)
    id_columns = {
        "doc_id": document_id(F.lit(batch_label), F.lit(-1), F.col("row_id")),
        "msg_partition": F.lit(None).cast("int"),
        "msg_offset": F.lit(None).cast("long"),
    }
    store.append(
        trips.enrich_trips(accepted)
        .withColumns(id_columns)
        .select(*trips.STORE_COLUMNS),
        batch_label,
    )


def run_trip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trip CSV files with inconsistent headers into a single DataFrame."""
    csv_dir = new_path(spark, "trip-files")
    csv_files.unpack_files(read_table(spark, data_dir, "trip_files"), csv_dir)
    return scan_trip_files(spark, csv_dir).select(
        "file_id", "record_no", "overlong", *trips.FIELDS
    )


def run_trip_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every trip file's header and records against the schema."""
    return validate_trip_files(read_table(spark, data_dir, "trip_files"))


def run_trips_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip export and return the resulting topic messages."""
    workspace = Workspace.new(spark, "trips-publish")
    topic = workspace.topic(trips.TOPIC)
    raw = read_table(spark, data_dir, "trips_raw").withColumn(
        "source_position", F.array("row_id")
    )
    publish_trips(
        raw,
        topic,
        read_subject(spark, data_dir, trips.TOPIC),
        workspace.table("rejects"),
        "export",
    )
    row_id = F.col("source_position")[0].alias("row_id")
    return topic.read().select(
        row_id, "msg_key", "msg_partition", "msg_offset", value_hex()
    )


def run_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a trip store from the export and read it back."""
    workspace = Workspace.new(spark, "trips-load")
    store = workspace.table("trips")
    load_trips(
        read_table(spark, data_dir, "trips_raw"),
        store,
        workspace.table("rejects"),
        "export",
    )
    return store.read().select("row_id", *trips.COLUMNS)


def run_trip_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected trip rows with their supplier and rejection reason."""
    rejected = trips.clean_trips(read_table(spark, data_dir, "trips_raw")).rejected
    return rejected.select(
        "row_id", "bookingid", "supplierid", "trip_start_date", "reason"
    )
