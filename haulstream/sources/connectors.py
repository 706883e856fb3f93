"""Adapters for external systems, with the same interface as the file-based topics and tables.

Options, including credentials, are passed through to the Spark connector, whose jar must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from haulstream.functions.records import key_partition
from haulstream.operators.keyed import latest_per_key
from haulstream.sources.files import Folder
from haulstream.sources.topics import DEFAULT_PARTITIONS

_POSITION_HEADER = "source_position"

FILE_FORMATS = ("parquet", "orc", "json", "csv")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    id_column: str,
    columns: Sequence[str] = ("*",),
    connections: int = 16,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a JDBC table in parallel, range-partitioned on its numeric id column.

    Filters on the result, such as an incremental extract's predicate, are pushed down to the database.
    """

    def build_reader() -> DataFrameReader:
        return spark.read.format("jdbc").options(
            url=url, preferTimestampNTZ=True, **(options or {})
        )

    bounds_query = (
        f"SELECT MIN({id_column}) AS lowest, MAX({id_column}) AS highest FROM {table}"
    )
    min_id, max_id = build_reader().option("query", bounds_query).load().first()
    partitioning = {
        "partitionColumn": id_column,
        "lowerBound": min_id,
        "upperBound": max_id,
        "numPartitions": connections,
    }
    return (
        build_reader()
        .options(dbtable=table, **({} if min_id is None else partitioning))
        .load()
        .selectExpr(*columns)
    )


class ConnectorTable:
    """A table accessed through a Spark connector, such as ``jdbc``, a document store or a wide-column store.

    Batch labels are not recorded, so replayed batches are rewritten. With ``keys``, the caller must confirm that the
    connector upserts in append mode; Spark's built-in connectors only insert. Across batches, the last write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        connector: str,
        options: Mapping[str, str],
        keys: Sequence[str] = (),
        sequence: str | None = None,
        overwrites_by_key: bool = False,
    ):
        if keys and (
            not overwrites_by_key or connector.lower() in ("jdbc", *FILE_FORMATS)
        ):
            raise ValueError(
                f"The connector {connector!r} is not known to overwrite rows by key."
            )
        self.spark = spark
        self.keys = list(keys)
        self._connector = connector
        self._options = dict(options)
        self._sequence = sequence

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows to the table."""
        df.write.format(self._connector).options(**self._options).mode("append").save()

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert rows, first deduplicating to the latest row per key if a sequence column is configured."""
        if not self.keys:
            raise ValueError("A table without keys cannot overwrite rows by key.")
        if self._sequence:
            df = latest_per_key(df, self.keys, [self._sequence]).drop(self._sequence)
        self.append(df, label)

    def rank_by(self, order: str) -> None:
        """No-op: sequence values are only compared within a batch."""

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.spark.read.format(self._connector).options(**self._options).load()


class KafkaTopic:
    """A Kafka topic. Spark's Kafka sink provides at-least-once delivery, so batch labels are not recorded."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        options: Mapping[str, str],
        partitions: int = DEFAULT_PARTITIONS,
    ):
        self.spark = spark
        self.name = name
        self.partitions = partitions
        self._options = dict(options)

    def publish(
        self, messages: DataFrame, label: str, at_most: int | None = None
    ) -> None:
        """Publish messages, preserving source order within each partition."""
        records = to_kafka_records(messages, self.partitions)
        records.write.format("kafka").options(topic=self.name, **self._options).save()

    def read(self, needed_from: Mapping[str, int] | None = None) -> DataFrame:
        """Read all retained messages as envelopes. ``needed_from`` is ignored."""
        return from_kafka_records(self._load(self.spark.read))

    def noted_ends(self) -> dict[str, int]:
        """Return an empty dict, since end offsets are not tracked outside the brokers."""
        return {}

    def subscribe(self, checkpoint: str, start: str = "earliest") -> DataFrame:
        """Return a stream of envelopes. Starting offsets are checkpointed, so they do not change on restart."""
        stream = self._load(self.spark.readStream.option("startingOffsets", start))
        if start == "latest" and not Folder(self.spark, checkpoint).has("sources"):
            # Run a no-op query, because the source only resolves the latest offsets once a query runs.
            writer = stream.writeStream.format("noop").trigger(availableNow=True)
            writer.option("checkpointLocation", checkpoint).start().awaitTermination()
        return from_kafka_records(stream)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return (
            reader.format("kafka")
            .options(subscribe=self.name, includeHeaders=True, **self._options)
            .load()
        )


def to_kafka_records(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Convert messages to Kafka sink rows. Kafka only keeps order per producer, so one task writes each partition."""
    position_header = F.struct(
        F.lit(_POSITION_HEADER).alias("key"),
        F.to_json("source_position").cast("binary").alias("value"),
    )
    return (
        messages.withColumn(
            "partition", key_partition(F.col("msg_key"), num_partitions)
        )
        .repartitionById(num_partitions, "partition")
        .sortWithinPartitions("source_position")
        .select(
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            "partition",
            F.array(position_header).alias("headers"),
        )
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to message envelopes, with ``msg_time`` in UTC."""
    position_header = F.get(
        F.filter("headers", lambda header: header["key"] == _POSITION_HEADER), 0
    )
    return records.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.expr(
            "TIMESTAMP_NTZ '1970-01-01' + unix_micros(timestamp) * INTERVAL '0.000001' SECOND"
        ).alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.from_json(position_header["value"].cast("string"), "array<bigint>").alias(
            "source_position"
        ),
    )
