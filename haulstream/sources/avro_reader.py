"""Vectorized decoding of flat Avro records from an Arrow batch within a Spark task.

Each step decodes one field for the whole batch, so Python never loops over rows. A layout is a sequence
of ``(name, primitive type, union branches)``. The module imports nothing from the package because it is
serialized with the task and sent to the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RecordLayout = Sequence[tuple[str, str, tuple[str, ...]]]

_FIXED_WIDTH = {"boolean": "u1", "float": "<f4", "double": "<f8"}

# The well-formed UTF-8 byte sequences, as listed in RFC 3629.
_UTF8_PATTERN = (
    r"^(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2})*$"
)


def decode(
    schema_ids: pa.Array,
    bodies: pa.Array,
    writer_layouts: dict[int, RecordLayout],
    reader_schema: pa.StructType,
) -> pa.Array:
    """Decode each body with the writer layout for its schema id. Truncated or invalid records decode to null.

    Fields are matched to ``reader_schema`` by name. Extra fields are validated and dropped; missing fields are null.
    """
    ids = schema_ids.fill_null(-1).to_numpy()
    chunks = [pa.nulls(1, reader_schema)]
    take_indices = np.zeros(len(ids), np.int64)
    for schema_id, layout in writer_layouts.items():
        row_indices = np.flatnonzero(ids == schema_id)
        if row_indices.size:
            cursor = _Cursor(bodies.take(row_indices).cast(pa.large_binary()))
            decoded = {name: cursor.field(kind, union) for name, kind, union in layout}
            columns = [
                decoded.get(field.name, pa.nulls(row_indices.size)).cast(
                    field.type, safe=False
                )
                for field in reader_schema
            ]
            take_indices[row_indices] = np.where(
                cursor.valid, sum(map(len, chunks)) + np.arange(row_indices.size), 0
            )
            chunks.append(
                pa.StructArray.from_arrays(columns, fields=list(reader_schema))
            )
    return pa.concat_arrays(chunks).take(take_indices)


def _slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class _Cursor:
    """Tracks a read offset per record in a batch. Malformed records stop advancing and have ``valid`` set to False."""

    def __init__(self, bodies: pa.Array):
        _, offsets, data = bodies.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(bodies) + 1)
        self._data = np.frombuffer(
            data if data is not None and data.size else b"\0", np.uint8
        )
        self._at, self._end = offsets[:-1], offsets[1:]
        self.valid = np.ones(len(bodies), bool)

    def field(self, kind: str, union: tuple[str, ...]) -> pa.Array:
        present = self.valid.copy()
        if union:
            branch = self._varint(present)
            self.valid &= (branch >= 0) & (branch < len(union))
            present = branch == union.index(kind)
        if kind == "null":
            return pa.nulls(len(present))
        if kind in ("bytes", "string"):
            return self._sized(present, is_text=kind == "string")
        values = (
            self._fixed(present, np.dtype(_FIXED_WIDTH[kind]))
            if kind in _FIXED_WIDTH
            else self._varint(present)
        )
        if kind in ("boolean", "int"):
            downcast = values.astype(bool if kind == "boolean" else np.int32)
            self.valid &= ~present | (downcast == values)
            values = downcast
        return pa.array(values, mask=~present)

    def _advance(self, sizes: np.ndarray) -> np.ndarray:
        start = self._at
        self.valid &= (sizes >= 0) & (sizes <= self._end - start)
        self._at = start + sizes * self.valid
        return start

    def _varint(self, active_mask: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(active_mask), np.uint64)
        for shift in range(0, 64, 7):
            byte = (
                self._data.take(self._advance(active_mask), mode="clip") * active_mask
            )
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            if shift == 63:
                self.valid &= byte <= 1
            active_mask = (byte > 0x7F) & self.valid
            if not active_mask.any():
                break
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def _fixed(self, present: np.ndarray, dtype: np.dtype) -> np.ndarray:
        start = self._advance(present * dtype.itemsize)
        return (
            self._data.take(start[:, None] + np.arange(dtype.itemsize), mode="clip")
            .view(dtype)
            .ravel()
        )

    def _sized(self, present: np.ndarray, is_text: bool) -> pa.Array:
        start = self._advance(self._varint(present))
        values_and_gaps = _slice_bytes(
            self._data, np.column_stack([start, self._at]).ravel()
        )
        values = values_and_gaps.take(
            pa.array(np.arange(0, 2 * len(start), 2), mask=~present)
        )
        if not is_text:
            return values
        try:
            return values.cast(pa.large_string())
        except pa.ArrowInvalid:
            is_valid_utf8 = pc.match_substring_regex(values, _UTF8_PATTERN).fill_null(
                True
            )
            self.valid &= is_valid_utf8.to_numpy(zero_copy_only=False)
            return pc.if_else(is_valid_utf8, values, None).cast(pa.large_string())
