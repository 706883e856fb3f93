"""An Avro schema registry backed by a table with columns ``subject``, ``version_no`` and ``entry_json``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps Avro primitive types to Spark SQL types.
SPARK_TYPES = {
    "null": "string",
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
}

# Maps feed field names to topic field names where they differ. None means the topic has no such field.
WireNames = Mapping[str, str | None]


@dataclass(frozen=True)
class Field:
    """A field of a flat record: a primitive, or a union of one primitive and null."""

    name: str
    kind: str
    union: tuple[str, ...] = ()

    @classmethod
    def parse(cls, declaration: dict) -> Field:
        avro_type = declaration["type"]
        is_union = isinstance(avro_type, list)
        branches = [
            branch["type"] if isinstance(branch, dict) else branch
            for branch in (avro_type if is_union else [avro_type])
        ]
        value_types = [branch for branch in branches if branch != "null"] or ["null"]
        if len(value_types) > 1 or value_types[0] not in SPARK_TYPES:
            raise ValueError(
                f"Field {declaration['name']!r} is not a primitive or an optional primitive"
            )
        return cls(
            declaration["name"], value_types[0], tuple(branches) if is_union else ()
        )

    @property
    def required(self) -> bool:
        return "null" not in (self.kind, *self.union)

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class RecordSchema:
    """One registered version of a flat record schema."""

    id: int
    fields: tuple[Field, ...]

    @classmethod
    def parse(cls, schema_id: int, schema_json: str) -> RecordSchema:
        """Parse an Avro record schema from JSON."""
        return cls(
            schema_id,
            tuple(Field.parse(field) for field in json.loads(schema_json)["fields"]),
        )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]


@dataclass(frozen=True)
class Subject:
    """The schema versions registered for a topic's messages, oldest first."""

    versions: tuple[RecordSchema, ...]

    @property
    def latest(self) -> RecordSchema:
        return self.versions[-1]

    def with_names(self, wire_names: WireNames) -> Subject:
        """Return a copy that uses the feed's field names. Frames contain no names, so the encoding is unchanged."""
        wire_to_feed = {
            wire_name: feed_name
            for feed_name, wire_name in wire_names.items()
            if wire_name
        }
        self.require(wire_to_feed)
        null_fields = [
            Field(feed_name, "null")
            for feed_name, wire_name in wire_names.items()
            if not wire_name
        ]

        def rename_field(field: Field) -> Field:
            fallback_name = f"_{field.name}" if field.name in wire_names else field.name
            return replace(field, name=wire_to_feed.get(field.name, fallback_name))

        return Subject(
            tuple(
                replace(
                    schema, fields=(*map(rename_field, schema.fields), *null_fields)
                )
                for schema in self.versions
            )
        )

    def require(self, fields: Iterable[str]) -> None:
        """Raise ``ValueError`` if any of the fields is missing from the latest schema."""
        if missing_fields := [name for name in fields if name not in self.latest.names]:
            raise ValueError(
                f"Schema {self.latest.id} has no field {', '.join(missing_fields)}. "
                f"Map each to one of {', '.join(self.latest.names)}, or to nothing if it is meant to be null."
            )


def load_subject(
    schema_versions_df: DataFrame, topic: str, wire_names: WireNames | None = None
) -> Subject:
    """Load all schema versions of the ``<topic>-value`` subject. Jobs call this once at startup."""
    subject_name = f"{topic}-value"
    rows = (
        schema_versions_df.where(F.col("subject") == subject_name)
        .select("version_no", "entry_json")
        .collect()
    )
    if not rows:
        raise LookupError(f"No schema is registered under {subject_name!r}")
    entries = [json.loads(entry_json) for _, entry_json in sorted(rows)]
    subject = Subject(
        tuple(RecordSchema.parse(entry["id"], entry["schema"]) for entry in entries)
    )
    return subject.with_names(wire_names or {})
