"""Redrive dead-lettered trip messages that arrived before their schema was registered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds import trips
from haulstream.sources.datasets import read_table, table_path
from haulstream.sources.files import Folder
from haulstream.sources.frames import decode_to_latest_schema, split_dead_letters
from haulstream.sources.journal import Journal
from haulstream.sources.registry import Subject, load_subject
from haulstream.sources.tables import AppendSink, KeyedTable
from haulstream.sources.topics import FileTopic
from haulstream.sources.workspace import Workspace
from haulstream.streaming.consumers import consume_trips, to_trip_documents
from haulstream.streaming.subscription import Subscription


class RedriveTripStore:
    """A trip store wrapper that tags new rows with the ``pass_no`` of the pass that decoded them."""

    def __init__(self, store: AppendSink, pass_no: int):
        self._store, self._pass_no = store, pass_no

    def append(self, df: DataFrame, label: str) -> None:
        """Append the rows as batch ``label``."""
        self._store.append(df.withColumn("pass_no", F.lit(self._pass_no)), label)


class DeadLetterQueue:
    """A dead-letter queue that retains each message and its raw payload until it can be decoded."""

    def __init__(self, spark: SparkSession, path: str):
        self.open = KeyedTable(
            spark, f"{path}/open", ["msg_offset", "msg_partition", "topic"]
        )
        self._passes = Journal(Folder(spark, f"{path}/passes"), "pass")

    def append(self, df: DataFrame, label: str) -> None:
        """Upsert a consumer's dead letters into the queue."""
        self.open.upsert(df, label)

    def redrive(self, subject: Subject, store: AppendSink, pass_no: int) -> None:
        """Retry decoding the dead letters. Move recovered ones to the store and update the failure reason of the rest.

        Each pass journals its result before applying it, so an interrupted pass completes with its original result
        even if more schemas have been registered since. Repeating a completed ``pass_no`` is a no-op.
        """
        self._apply_last_pass(store)
        if self._passes.find(label := f"redrive-{pass_no}") is None:
            dead_letters = (
                self.open.read()
                .drop("schema_id")
                .withColumnRenamed("reason", "old_reason")
            )
            with self._passes.entry(label) as (staging_dir, metadata):
                decoded = decode_to_latest_schema(dead_letters, subject, trips.FIELDS)
                decoded.where("reason IS DISTINCT FROM old_reason").write.parquet(
                    self._passes.folder.child(staging_dir)
                )
                metadata["pass_no"] = pass_no
            self._apply_last_pass(store)

    def _apply_last_pass(self, store: AppendSink) -> None:
        if metadata := self._passes.last_note():
            changed = self.open.spark.read.parquet(
                self._passes.path(len(self._passes) - 1)
            )
            recovered, unrecovered = split_dead_letters(changed)
            RedriveTripStore(store, metadata["pass_no"]).append(
                to_trip_documents(recovered), metadata["label"]
            )
            self.open.upsert(unrecovered, metadata["label"], deletes=recovered)


def run_dead_letters_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume trips whose schemas may be unregistered, and redrive the dead letters after each late registration."""
    workspace = Workspace.new(spark, "redrive")
    store = workspace.table("trips")
    dlq = DeadLetterQueue(spark, workspace.path("dead-letters"))
    initial_schemas = read_table(spark, data_dir, "schema_versions")
    late_schemas = read_table(spark, data_dir, "late_schemas").where(
        F.col("subject") == f"{trips.TOPIC}-value"
    )

    topic = FileTopic(spark, table_path(data_dir, "rollout_messages"), trips.TOPIC)
    subscription = Subscription(
        topic, load_subject(initial_schemas, trips.TOPIC), workspace.path("checkpoint")
    )
    consume_trips(subscription, RedriveTripStore(store, 0), dlq)
    for pass_no, (version,) in enumerate(
        sorted(late_schemas.select("version_no").collect()), start=1
    ):
        registered_schemas = initial_schemas.unionByName(
            late_schemas.where(F.col("version_no") <= version)
        )
        dlq.redrive(load_subject(registered_schemas, trips.TOPIC), store, pass_no)

    combined = store.read().unionByName(dlq.open.read(), allowMissingColumns=True)
    return combined.select(
        "msg_partition", "msg_offset", "pass_no", "reason", *trips.COLUMNS
    )
