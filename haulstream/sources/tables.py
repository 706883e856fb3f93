"""Append-only and keyed tables stored as plain directories of files.

Each write goes to a new directory, tagged with the caller's ``label`` and committed by an atomic rename. An
interrupted write leaves the table unchanged. Already committed labels are skipped, which makes reruns and replayed
micro-batches idempotent. Committed data is never overwritten or deleted. A table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstream.operators.keyed import keyed_upsert, latest_per_key, filter_by_keys
from haulstream.sources.files import Folder
from haulstream.sources.journal import ENTRY_NUMBER_DIGITS, Journal, validate_label

# Maximum number of delta versions on top of a keyed table's base version before compaction starts.
MAX_CHANGES = 16

# Target bucket size. A keyed table version is bucketed when it is at least four times this size.
BUCKET_SETTING = "spark.haulstream.bucketBytes"
_BUCKET_BYTES = 8 * 1024 * 1024
_MAX_BUCKETS = 65_536

_DEFINITION_FILE = "_table.json"
_ORDER_FILE = "_order.json"


class AppendSink(Protocol):
    """A sink that supports appends: an :class:`AppendTable` or a connector-backed table."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append the rows as batch ``label``."""


class UpsertSink(Protocol):
    """A sink that supports upserts: a :class:`KeyedTable` or a connector-backed table."""

    keys: list[str]

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert or update the rows by key."""

    def rank_by(self, ordering: str) -> None:
        """Declare the ordering that the sequence column represents. A table rejects a conflicting ordering."""


class AppendTable:
    """An append-only table with one directory per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        schema: StructType | str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._format = file_format
        self._schema = schema
        self._options = dict(options or {})

    def has(self, label: str) -> bool:
        """Return whether the batch has been committed."""
        return self.folder.has(f"batch-{validate_label(label)}")

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.folder.has_any("batch-")

    def append(self, df: DataFrame, label: str) -> None:
        """Append the rows as batch ``label``, unless that batch is already committed."""
        self._schema = self._schema or df.schema
        if not self.has(label):
            with self.folder.staged(f"batch-{label}") as staging_name:
                df.write.format(self._format).options(**self._options).save(
                    self.folder.child(staging_name)
                )

    def read(self, label: str | None = None) -> DataFrame:
        """Read the whole table, or only batch ``label``."""
        reader = _reader(self.spark, self._schema).format(self._format)
        path = (
            self.folder.path if label is None else self.folder.child(f"batch-{label}")
        )
        return reader.options(recursiveFileLookup=True, **self._options).load(path)


def json_lines_log(
    spark: SparkSession, path: str, schema: StructType | str
) -> AppendTable:
    """Return an append-only JSON Lines table that writes every field, including nulls."""
    return AppendTable(
        spark, path, "json", schema, {"ignoreNullFields": "false", "mode": "FAILFAST"}
    )


class _Version(NamedTuple):
    """A live entry in a keyed table's journal, not yet compacted into a later version."""

    number: int
    size: int
    buckets: int


class KeyedTable:
    """A merge-on-read table with one row per key and last-write-wins semantics.

    With a ``sequence`` column, the row with the highest value wins, so batches may arrive out of order. Without
    one, the later batch wins, and a batch must not contain duplicate keys.

    An upsert writes only the changed rows, and reads merge these versions. Once there are more than ``MAX_CHANGES``
    versions, an upsert also compacts the most recent ones of similar size. A large table is therefore rewritten only
    when its deltas reach half its size, and never for a few small batches.

    Large versions are bucketed by a hash of the first key column, so key lookups read only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sequence: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.keys = list(keys)
        self._sequence = sequence
        self._precedence = [sequence, "_version"] if sequence else ["_version"]
        self._journal = Journal(self.folder, "version")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return len(self._journal) > 0

    def read(
        self,
        matching: DataFrame | None = None,
        before: str | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch labeled ``before``.

        ``matching`` contains a subset of the key columns and filters the table before its versions are merged. If
        nothing has been written yet and ``like`` is given, an empty DataFrame with its schema is returned.
        """
        live_versions = self._live(before)
        if not live_versions and like is not None:
            return like.limit(0)
        if not live_versions:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        df = self._scan(live_versions, matching)
        if matching is not None:
            df = filter_by_keys(df, matching)
        if len(live_versions) > 1:
            df = latest_per_key(df, self.keys, self._precedence)
        return df.where("NOT _deleted").drop("_deleted", *self._precedence)

    def written(self, label: str) -> DataFrame:
        """Return the rows written by batch ``label``, including any older rows compacted into it."""
        version = self._journal.last_note(before=self._journal.find(label) + 1)["live"][
            -1
        ]
        return (
            self._scan([_Version(*version)])
            .where("NOT _deleted")
            .drop("_deleted", *self._precedence)
        )

    def keys_where(self, condition: Column) -> DataFrame:
        """Return the keys of matching rows, possibly including superseded rows. The filter is pushed down."""
        return self._scan(self._live()).where(condition).select(*self.keys)

    def rank_by(self, ordering: str) -> None:
        """Record the ordering that ``sequence`` represents, or validate it against the stored ordering."""
        self._agree(_ORDER_FILE, f"ranked by {ordering}")

    def upsert(
        self, df: DataFrame, label: str | None = None, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the keys in ``deletes``. A key must not appear in both."""
        changes_df = (
            latest_per_key(df, self.keys, [self._sequence]) if self._sequence else df
        )
        changes_df = changes_df.withColumn("_deleted", F.lit(False))
        live_versions = self._live()
        if live_versions and deletes is not None:
            tombstones_df = deletes.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if len(live_versions) <= MAX_CHANGES:
            self._commit(changes_df, label, live_versions)
            return
        versions_to_compact = self._newest_of_similar_size(live_versions)
        changes_df = changes_df.withColumn(
            "_version", F.lit(live_versions[-1].number + 1)
        )
        merged_df = keyed_upsert(
            self._scan(versions_to_compact), changes_df, self.keys, self._precedence
        ).drop("_version")
        # A tombstone must be retained as long as an older version may contain its key.
        self._commit(
            (
                merged_df.where("NOT _deleted")
                if versions_to_compact == live_versions
                else merged_df
            ),
            label,
            live_versions[: -len(versions_to_compact)],
        )

    def reconcile(
        self, current_df: DataFrame, desired_df: DataFrame, label: str | None = None
    ) -> None:
        """Update a subset of the table from ``current_df`` to ``desired_df``, writing only the differences."""
        deleted_keys_df = current_df.select(*self.keys).subtract(
            desired_df.select(*self.keys)
        )
        self.upsert(
            desired_df.subtract(current_df.select(*desired_df.columns)),
            label,
            deletes=deleted_keys_df,
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``df``, which must have one row per key."""
        self._commit(df.withColumn("_deleted", F.lit(False)), label, [])

    def superseded(self) -> list[str]:
        """List directories whose data is no longer needed for reads or replays. Retention must keep their metadata."""
        num_versions = len(self._journal)
        retained_numbers = {
            num_versions - 1,
            *(
                number
                for number, _, _ in self._journal.last_note(num_versions - 1).get(
                    "live", []
                )
            ),
        }
        return [
            self._journal.path(number)
            for number in range(num_versions)
            if number not in retained_numbers
        ]

    def _live(self, before: str | None = None) -> list[_Version]:
        """Return the live versions, oldest first."""
        metadata = self._journal.last_note(before and self._journal.find(before))
        return [_Version(*version) for version in metadata.get("live", [])]

    def _newest_of_similar_size(self, live_versions: list[_Version]) -> list[_Version]:
        sizes = [version.size for version in live_versions]
        start = len(live_versions) - 1
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return live_versions[start:]

    def _scan(
        self, versions: list[_Version], matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the given versions in a single scan, deriving ``_version`` from each row's file path."""
        schema = StructType.fromJson(self._journal.last_note()["schema"])
        paths = [self.folder.child(name) for name in self._folders(versions, matching)]
        df = (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        version_number = F.substring(
            F.substring_index("_metadata.file_path", "/version-", -1),
            1,
            ENTRY_NUMBER_DIGITS,
        )
        return df.withColumn("_version", version_number.cast("long"))

    def _folders(
        self, versions: list[_Version], matching: DataFrame | None
    ) -> list[str]:
        """List directories that may hold ``matching`` keys. Bucket counts are powers of two, so all divide the largest."""
        max_buckets = max(version.buckets for version in versions)
        if max_buckets == 1 or matching is None or self.keys[0] not in matching.columns:
            return [self._journal.name(version.number) for version in versions]
        bucket_ids = [
            bucket
            for (bucket,) in matching.select(self._bucket(max_buckets))
            .distinct()
            .collect()
        ]
        dir_names = []
        for version in versions:
            version_dir, version_bucket_ids = self._journal.name(version.number), {
                bucket % version.buckets for bucket in bucket_ids
            }
            bucket_dirs = (
                f"{version_dir}/_bucket={bucket}"
                for bucket in sorted(version_bucket_ids)
            )
            dir_names += (
                [version_dir]
                if len(version_bucket_ids) == version.buckets
                else filter(self.folder.has, bucket_dirs)
            )
        return dir_names

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.keys[0]).cast("string")), F.lit(num_buckets)
        )

    def _commit(
        self, df: DataFrame, label: str | None, retained_versions: list[_Version]
    ) -> None:
        if label and self._journal.find(label) is not None:
            return
        self._agree(_DEFINITION_FILE, {"keys": self.keys, "sequence": self._sequence})
        with self._journal.entry(label) as (staging_name, metadata):
            df.write.parquet(self.folder.child(staging_name))
            size_bytes = self.folder.size(staging_name)
            target_buckets = min(
                size_bytes
                // int(self.spark.conf.get(BUCKET_SETTING, str(_BUCKET_BYTES))),
                _MAX_BUCKETS,
            )
            num_buckets = (
                2 ** (target_buckets.bit_length() - 1)
                if self.keys and target_buckets >= 4
                else 1
            )
            if num_buckets > 1:
                with self.folder.rewritten(staging_name) as temp_path:
                    bucketed_df = (
                        _reader(self.spark, df.schema)
                        .parquet(temp_path)
                        .withColumn("_bucket", self._bucket(num_buckets))
                    )
                    bucketed_df.hint("rebalance", "_bucket").write.partitionBy(
                        "_bucket"
                    ).parquet(self.folder.child(staging_name))
            metadata |= {
                "live": [
                    *retained_versions,
                    _Version(len(self._journal), size_bytes, num_buckets),
                ],
                "schema": df.schema.jsonValue(),
            }

    def _agree(self, file_name: str, definition: object) -> None:
        """Persist a definition for later readers and writers, or validate it against the stored definition."""
        if not self.folder.has(file_name):
            self.folder.write_json(file_name, definition)
        elif (stored_definition := self.folder.read_json(file_name)) != definition:
            raise ValueError(
                f"{self.folder.path} is defined as {stored_definition}, not as {definition}"
            )


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the keyed table or append-only Parquet table at ``path``.

    Keyed table columns prefixed with ``_`` hold the writer's intermediate aggregates and are dropped.
    """
    folder = Folder(spark, path)
    if not folder.has(_DEFINITION_FILE):
        return AppendTable(spark, path).read()
    df = KeyedTable(spark, path, **folder.read_json(_DEFINITION_FILE)).read()
    return df.drop(*[name for name in df.columns if name.startswith("_")])


def _reader(spark: SparkSession, schema: StructType | str | None) -> DataFrameReader:
    return spark.read if schema is None else spark.read.schema(schema)
