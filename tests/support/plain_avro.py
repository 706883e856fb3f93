"""Reference implementation of Avro binary encoding that follows the specification, one value at a time."""

import io
import json
import struct

_STRUCT_FORMATS = {"float": "<f", "double": "<d"}


def build_schema_json(fields: dict) -> str:
    field_defs = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Record", "fields": field_defs})


def frame(schema_id: int, fields: dict, record: dict) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big") + write_record(fields, record)


def write_record(fields: dict, record: dict) -> bytes:
    return b"".join(
        write(avro_type, record.get(name)) for name, avro_type in fields.items()
    )


def read_record(fields: dict, payload: bytes) -> dict | None:
    stream = io.BytesIO(payload)
    try:
        return {name: read(avro_type, stream) for name, avro_type in fields.items()}
    except ValueError:
        return None


def write(avro_type, value) -> bytes:
    if isinstance(avro_type, list):
        branch_index = next(
            i
            for i, branch_type in enumerate(avro_type)
            if (branch_type == "null") == (value is None)
        )
        return write("long", branch_index) + write(avro_type[branch_index], value)
    if avro_type == "null":
        return b""
    if avro_type == "boolean":
        return bytes([value])
    if avro_type in _STRUCT_FORMATS:
        return struct.pack(_STRUCT_FORMATS[avro_type], value)
    if avro_type in ("bytes", "string"):
        data = value.encode() if avro_type == "string" else value
        return write("long", len(data)) + data
    zigzag = (value << 1) ^ (value >> 63)
    varint_bytes = []
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        varint_bytes.append(low_bits + 128)
    return bytes([*varint_bytes, zigzag])


def read(avro_type, stream: io.BytesIO):
    if isinstance(avro_type, list):
        return read(
            avro_type[_check_range(read("long", stream), 0, len(avro_type))], stream
        )
    if avro_type == "null":
        return None
    if avro_type == "boolean":
        return bool(_check_range(_take(stream, 1)[0], 0, 2))
    if avro_type in _STRUCT_FORMATS:
        return struct.unpack(
            _STRUCT_FORMATS[avro_type],
            _take(stream, struct.calcsize(_STRUCT_FORMATS[avro_type])),
        )[0]
    if avro_type in ("bytes", "string"):
        data = _take(stream, read("long", stream))
        return data.decode() if avro_type == "string" else data
    zigzag = 0
    for byte_index in range(10):
        byte = _take(stream, 1)[0]
        zigzag += (byte % 128) << (7 * byte_index)
        if byte < 128:
            return (
                _check_range(zigzag, 0, 2 ** (32 if avro_type == "int" else 64)) >> 1
            ) ^ -(zigzag & 1)
    raise ValueError("number too long")


def _take(stream: io.BytesIO, size: int) -> bytes:
    return stream.read(
        _check_range(size, 0, len(stream.getbuffer()) - stream.tell() + 1)
    )


def _check_range(value: int, start: int, stop: int) -> int:
    if not start <= value < stop:
        raise ValueError("out of range")
    return value
