"""Read the input tables of the three feeds from a data directory, where each is stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulstream.sources.registry import Subject, load_subject
from haulstream.sources.topics import FileTopic

# Maps each topic to the table that stores its messages.
MESSAGE_TABLES = {
    "logistics_data": "trip_messages",
    "ecommerce-orders": "order_messages",
    "product_updates": "product_messages",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def open_topic(spark: SparkSession, data_dir: str, topic: str) -> FileTopic:
    """Open an existing topic in the data directory."""
    file_topic = FileTopic(spark, table_path(data_dir, MESSAGE_TABLES[topic]), topic)
    if not file_topic.folder.exists():
        raise FileNotFoundError(file_topic.folder.path)
    return file_topic


def read_messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read the raw messages of one topic."""
    return open_topic(spark, data_dir, topic).read()


def read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages of all three topics."""
    return spark.read.parquet(
        *[table_path(data_dir, table_name) for table_name in MESSAGE_TABLES.values()]
    )


def read_subject(spark: SparkSession, data_dir: str, topic: str) -> Subject:
    """Load the schema versions registered for a topic."""
    return load_subject(read_table(spark, data_dir, "schema_versions"), topic)
