"""The ``warc`` Spark data source for reading and writing folders of WARC files.

Columns map to headers of the same name, with ``_`` replaced by ``-``, except for those in :data:`_DERIVED_COLUMNS`.
Header predicates are evaluated before a record's block is read, and HTTP status predicates before its payload is read.
Payloads are only decoded if the schema includes ``payload``.

Read options: ``partitionBytes`` (files are packed into partitions up to this size), ``minPartitions``, and
``skipDamaged`` (keep the records preceding any corruption instead of failing). Write options: ``compression`` (``gzip``
or ``none``) and ``fileBytes``. Files are not splittable, because payload bytes may look like the start of a record.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import responses
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructType

from haulstream.llm.storage import resolve_filesystem
from haulstream.llm.warc_format import (
    CorruptArchiveError,
    RecordStream,
    escape_header_value,
    serialize_record,
)

SCHEMA = (
    "file string, warc_type string, warc_record_id string, warc_date string, warc_target_uri string, "
    "warc_payload_digest string, warc_refers_to string, content_type string, content_length long, "
    "headers map<string,string>, http_status int, http_headers map<string,string>, payload binary"
)

_BLOCK_COLUMNS = {"http_status", "http_headers", "payload"}
_DERIVED_COLUMNS = {"file", "headers", *_BLOCK_COLUMNS}
_FILE_SUFFIXES = tuple(
    f".{extension}{compression_suffix}"
    for extension in ("warc", "wet", "wat")
    for compression_suffix in ("", ".gz")
)
_BATCH_ROWS, _BATCH_BYTES = 4096, 4 << 20

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, options: (
        True if value in options else None if None in options else False
    ),
}


class WarcSource(ds.DataSource):
    """WARC data source. Register it with :func:`haulstream.llm.warc.register`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are only ever appended; use mode 'append'.")
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    """Reader that assigns whole files to partitions and returns records matching the pushed-down predicates."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self.schema = schema
        self.uri = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self.min_partitions = int(options.get("minPartitions", 1))
        self.skip_damaged = options.get("skipDamaged", "false").lower() == "true"
        self.numbers = {
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        }
        self.header_filters: list[ds.Filter] = []
        self.status_filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Push down supported predicates on top-level integer and string columns, and return the rest to Spark."""
        pushable_columns = {
            (f.name,)
            for f in self.schema
            if f.name in self.numbers or f.dataType == StringType()
        }
        for predicate in filters:
            base_predicate = (
                predicate.child if isinstance(predicate, ds.Not) else predicate
            )
            if (
                isinstance(
                    base_predicate,
                    (*_COMPARISONS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe),
                )
                and base_predicate.attribute in pushable_columns
            ):
                (
                    self.status_filters
                    if base_predicate.attribute[0] in _BLOCK_COLUMNS
                    else self.header_filters
                ).append(predicate)
            else:
                yield predicate

    def partitions(self) -> Sequence[ds.InputPartition]:
        """Bin-pack files into partitions, largest first, skipping hidden files and those pruned by ``file`` filters."""
        file_filters = [
            predicate
            for predicate in self.header_filters
            if getattr(predicate, "child", predicate).attribute == ("file",)
        ]
        files = [
            info
            for info in self._list()
            if all(
                _evaluate_predicate(predicate, {"file": info.path})
                for predicate in file_filters
            )
        ]
        target_bytes = min(
            self.partition_bytes, sum(info.size for info in files) / self.min_partitions
        )
        groups, group_bytes = [[]], 0
        for info in sorted(files, key=lambda info: (-info.size, info.path)):
            if groups[-1] and group_bytes + info.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(info.path)
            group_bytes += info.size
        return [ds.InputPartition(group) for group in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_filesystem(self.uri)
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(
            self._file_rows(filesystem, path) for path in partition.value
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _list(self) -> list[fs.FileInfo]:
        filesystem, root = resolve_filesystem(self.uri)
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        return [
            info
            for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            if info.is_file and info.path.endswith(_FILE_SUFFIXES)
            if not any(
                part.startswith(("_", "."))
                for part in info.path.removeprefix(root).split("/")
            )
        ]

    def _file_rows(
        self, filesystem: fs.FileSystem, path: str
    ) -> Iterator[dict[str, Any]]:
        try:
            with filesystem.open_input_file(path) as file:
                yield from self._rows(RecordStream(file), path)
        except CorruptArchiveError as error:
            if not self.skip_damaged:
                raise CorruptArchiveError(f"{path}: {error}") from error

    def _rows(self, stream: RecordStream, path: str) -> Iterator[dict[str, Any]]:
        required_columns = set(self.schema.names)
        column_to_header = {
            name: name.lower().replace("_", "-")
            for name in required_columns - _DERIVED_COLUMNS
        }
        for headers in stream:
            row = {
                name: headers.get(header) for name, header in column_to_header.items()
            } | {"file": path, "headers": headers}
            row |= {
                name: _parse_int(row[name]) for name in self.numbers - _DERIVED_COLUMNS
            }
            if not all(
                _evaluate_predicate(predicate, row) for predicate in self.header_filters
            ):
                continue
            if required_columns & _BLOCK_COLUMNS and headers.get(
                "content-type", ""
            ).lower().startswith("application/http"):
                row["http_status"], row["http_headers"] = stream.http_head()
            if not all(
                _evaluate_predicate(predicate, row) for predicate in self.status_filters
            ):
                continue
            if "payload" in required_columns:
                row["payload"] = stream.payload(row.get("http_headers", {}))
            yield row


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writer that stages hidden files per task attempt and commits only those from attempts that Spark accepts."""

    def __init__(self, options: Mapping[str, str]):
        self.uri = options["path"]
        self.gzipped = {"gzip": True, "none": False}[options.get("compression", "gzip")]
        self.file_bytes = int(options.get("fileBytes", 128 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = resolve_filesystem(self.uri)
        filesystem.create_dir(root)
        batch_slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (
            self._record(row)
            for batch_slice in batch_slices
            for row in batch_slice.to_pylist()
        )
        file_names = []
        for first_record in records:
            file_names.append(f"{uuid.uuid4().hex}.warc{'.gz' * self.gzipped}")
            with filesystem.open_output_stream(
                f"{root}/_{file_names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = resolve_filesystem(self.uri)
        filesystem.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def _record(self, row: dict[str, Any]) -> bytes:
        block = row.get("payload") or b""
        headers = {
            "warc-type": "resource",
            "warc-record-id": f"<{uuid.uuid4().urn}>",
            "warc-date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        }
        if (status := row.get("http_status")) is not None:
            lines = [
                f"{escape_header_value(name)}: {escape_header_value(value or '')}"
                for name, value in row.get("http_headers") or ()
            ]
            lines = [
                line
                for line in lines
                if not line.lower().startswith("transfer-encoding:")
            ]
            block = (
                "\r\n".join(
                    [f"HTTP/1.1 {status} {responses.get(status, '')}", *lines, "", ""]
                ).encode()
                + block
            )
            headers |= {
                "warc-type": "response",
                "content-type": "application/http; msgtype=response",
            }
        header_overrides = chain(
            row.get("headers") or (),
            (
                (k.replace("_", "-"), v)
                for k, v in row.items()
                if k not in _DERIVED_COLUMNS
            ),
        )
        headers |= {
            escape_header_value(name.lower()): str(value)
            for name, value in header_overrides
            if value is not None
        }
        headers.pop("content-length", None)
        return serialize_record(headers, block, self.gzipped)


def _evaluate_predicate(predicate: ds.Filter, row: Mapping[str, Any]) -> bool | None:
    """Evaluate ``predicate`` using SQL three-valued logic, returning None for unknown."""
    if isinstance(predicate, ds.Not):
        return (
            None
            if (child_result := _evaluate_predicate(predicate.child, row)) is None
            else not child_result
        )
    value = row.get(predicate.attribute[0])
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
