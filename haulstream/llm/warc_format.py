"""Low-level WARC (ISO 28500) support: streaming, header-first parsing and record serialization."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header whose "sl" extra field holds the member's compressed and uncompressed sizes, so readers can skip it.
_SKIP_HEADER_FORMAT = "<4s6x6sII"
_SKIP_HEADER_BYTES = struct.calcsize(_SKIP_HEADER_FORMAT)
_SKIP_HEADER_MAGIC = (b"\x1f\x8b\x08\x04", b"\x0c\x00sl\x08\x00")
_RECORD_END = b"\r\n\r\n"
_HEADER_STEP = 1 << 10
_READ_STEP = 1 << 14
_LONGEST_LINE = 1 << 20
_ACRONYMS = {"warc", "id", "uri", "ip"}


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


class RecordStream:
    """Streaming reader for a plain or gzipped WARC file. Content blocks are decompressed and buffered lazily."""

    def __init__(self, file: BinaryIO):
        self._file = io.BufferedReader(file, 1 << 18)
        self._gzipped = self._file.peek(2).startswith(_GZIP_MAGIC)
        self._buffer = bytearray()
        self._inflater = None
        self._member_end = self._member_left = 0
        self._block_left = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        """Yield each record's headers, keyed by lowercase name. Any unread part of its block is skipped."""
        while line := self._line():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise CorruptArchiveError(f"A record starts with {line[:20]!r}.")
            headers = _parse_headers(iter(self._line, b""))
            if not headers.get("content-length", "").isdecimal():
                raise CorruptArchiveError("A record has no length.")
            self._block_left = int(headers["content-length"])
            yield headers
            self._skip_block()

    def http_head(self) -> tuple[int | None, dict[str, str]]:
        """Read the status code (None unless it is a response) and headers from the start of an HTTP block."""
        status_match = re.match(rb"HTTP/\S+ +(\d{3})", self._block_line())
        return status_match and int(status_match[1]), _parse_headers(
            iter(self._block_line, b"")
        )

    def payload(self, http_headers: Mapping[str, str]) -> bytes:
        """Read the rest of the block, decoding chunked transfer encoding if present."""
        body = self._take_from_block(self._block_left)
        return (
            _decode_chunked_body(body)
            if "chunked" in http_headers.get("transfer-encoding", "").lower()
            else body
        )

    def _skip_block(self) -> None:
        ends_member = len(self._buffer) + self._member_left == self._block_left + len(
            _RECORD_END
        )
        if self._inflater and self._member_end and ends_member and self._block_left:
            if self._member_end > self._file.tell():
                self._file.seek(self._member_end - 1)
                if not self._file.read(1):
                    raise CorruptArchiveError("The file ends within a record.")
            self._file.seek(self._member_end)
            self._inflater, self._block_left = None, 0
            self._buffer.clear()
        while self._block_left:
            self._take_from_block(min(self._block_left, _READ_STEP))

    def _block_line(self) -> bytes:
        line = self._line(min(self._block_left, _LONGEST_LINE))
        self._block_left -= len(line)
        return line

    def _take_from_block(self, size: int) -> bytes:
        while len(self._buffer) < size:
            if not self._fill(min(size - len(self._buffer), _LONGEST_LINE)):
                raise CorruptArchiveError("The file ends within a record.")
        self._block_left -= size
        return self._take(size)

    def _line(self, limit: int = _LONGEST_LINE) -> bytes:
        while (end := self._buffer.find(b"\n", 0, limit)) < 0:
            if len(self._buffer) >= limit or not self._fill(_HEADER_STEP):
                return self._take(limit)
        return self._take(end + 1)

    def _take(self, size: int) -> bytes:
        data = bytes(self._buffer[:size])
        del self._buffer[:size]
        return data

    def _fill(self, size: int) -> bool:
        """Append up to ``size`` uncompressed bytes to the buffer. Return False at EOF."""
        if not self._gzipped:
            self._buffer += (chunk := self._file.read(size))
            return bool(chunk)
        if self._inflater is None and not self._open_member():
            return False
        compressed = self._inflater.unconsumed_tail or self._file.read(_READ_STEP)
        try:
            self._buffer += (chunk := self._inflater.decompress(compressed, size))
        except zlib.error as error:
            raise CorruptArchiveError(str(error)) from error
        self._member_left -= len(chunk)
        if self._inflater.eof:
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            self._inflater = None
        elif not compressed and not chunk:
            raise CorruptArchiveError("The file ends within a gzip member.")
        return True

    def _open_member(self) -> bool:
        header = self._file.read(_SKIP_HEADER_BYTES)
        if not header:
            return False
        start = self._file.seek(-len(header), io.SEEK_CUR)
        *magic, compressed_size, uncompressed_size = struct.unpack(
            _SKIP_HEADER_FORMAT, header.ljust(_SKIP_HEADER_BYTES)
        )
        self._member_end, self._member_left = (
            (start + compressed_size, uncompressed_size)
            if tuple(magic) == _SKIP_HEADER_MAGIC
            else (0, 0)
        )
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        return True


def serialize_record(headers: Mapping[str, str], block: bytes, gzipped: bool) -> bytes:
    """Serialize a record, optionally as its own gzip member, percent-encoding control characters in header values."""
    lines = [
        f"{_canonical_header_name(name)}: {escape_header_value(value)}"
        for name, value in headers.items()
    ]
    record = (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + _RECORD_END
    )
    if not gzipped:
        return record
    body = zlib.compress(record, wbits=-zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _SKIP_HEADER_FORMAT,
            *_SKIP_HEADER_MAGIC,
            _SKIP_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


def escape_header_value(value: str) -> str:
    """Percent-encode control characters to prevent header injection."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", value)


def _canonical_header_name(name: str) -> str:
    return "-".join(
        word.upper() if word in _ACRONYMS else word.capitalize()
        for word in name.split("-")
    )


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to the first empty line, unfolding continuation lines and comma-joining repeated fields."""
    headers: dict[str, str] = {}
    name = None
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            headers[name] = f"{headers[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if that fails: some crawlers dechunk but keep the header."""
    chunk_header_pattern = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[^\r\n]*\r\n")
    chunks = []
    position = 0
    while position < len(body) and (
        header := chunk_header_pattern.match(body, position)
    ):
        position = header.end() + int(header[1], 16)
        if position == header.end():
            return b"".join(chunks)
        chunks.append(body[header.end() : position])
    return body
