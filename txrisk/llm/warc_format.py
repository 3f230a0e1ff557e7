"""WARC (ISO 28500) record serialization and a scanner that skips corrupt records."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
RECORD_START_PATTERN = re.compile(GZIP_MAGIC + b"|" + VERSION_LINE.pattern)
START_MARKER_BYTES = 11
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

CHUNK_BYTES = 1 << 12
BUFFER_BYTES = 1 << 20
MAX_HEADER_BYTES = 1 << 24
MAX_RECORD_BYTES = 1 << 30


class Record(NamedTuple):
    """A validated record. If compressed, its offset and length are those of its gzip member."""

    offset: int
    length: int
    fields: Mapping[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error in that range."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


def format_sha1_digest(content: bytes) -> str:
    """Return the ``sha1:<base32>`` digest header value for ``content``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def serialize_record(
    fields: Mapping[str, object], block: bytes, level: int | None
) -> bytes:
    """Serialize a record as a gzip member at compression ``level``, or uncompressed if ``None``."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = header.encode() + BLANK_LINE + block + BLANK_LINE
    return record if level is None else zlib.compress(record, level, GZIP_WBITS)


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon or (name in fields and name in MANDATORY_FIELDS):
            raise _CorruptRecordError("malformed header")
        fields[name] = value.strip()
    if not all(name in fields for name in MANDATORY_FIELDS):
        raise _CorruptRecordError("missing field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong content length")
    return fields


def _check_digest(fields: Mapping[str, str], digest_type: str, content: bytes) -> None:
    algorithm, _, expected = (
        fields.get(f"warc-{digest_type}-digest", "").lower().partition(":")
    )
    if algorithm in DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        )
        if expected.rstrip("=") not in encoded_digests:
            raise _CorruptRecordError(f"{digest_type} digest mismatch")


def _extract_verified_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    _check_digest(fields, "block", block)
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    # Skip the payload digest check for revisit, truncated, segmented and chunked records: their
    # digest may cover bytes that are stored elsewhere or encoded differently.
    is_complete = not fields.keys() & {"warc-truncated", "warc-segment-number"}
    if (
        fields["warc-type"] != "revisit"
        and is_complete
        and b"chunked" not in http_header.lower()
    ):
        _check_digest(fields, "payload", payload)
    return payload


class Scanner:
    """Streaming reader that holds one uncompressed record or gzip member in memory at a time."""

    def __init__(self, file: pa.NativeFile, is_inflated: bool = False):
        self._file = file
        self._size = file.size()
        self._is_inflated = is_inflated
        self._buffer, self._buffer_offset = b"", 0

    def entries(self, start: int, end: int) -> Iterator[Record | Gap]:
        """Yield the records that start in ``[start, end)`` and any gaps that follow them.

        After a validation failure, scanning resumes at the next gzip member or version line that
        passes all checks. Bytes before a split's first record belong to the previous split, if any.
        """
        position = start
        pending_gap = None
        owns_gap = start == 0
        while position < (self._size if owns_gap else end):
            try:
                parsed_entries, length = self._entries_at(position)
            except _CorruptRecordError as error:
                pending_gap = pending_gap or Gap(position, 0, str(error))
                position = self._next_start(
                    position + 1, self._size if owns_gap else end
                )
                continue
            if position >= end:
                break
            if pending_gap and owns_gap:
                yield pending_gap._replace(length=position - pending_gap.offset)
            yield from parsed_entries
            position = position + length
            pending_gap = None
            owns_gap = True
        if pending_gap and owns_gap:
            yield pending_gap._replace(length=position - pending_gap.offset)

    def _read(self, offset: int, count: int) -> bytes:
        count = min(count, self._size - offset)
        if count <= 0:
            return b""
        if not 0 <= offset - self._buffer_offset <= len(self._buffer) - count:
            self._buffer = self._file.read_at(max(count, BUFFER_BYTES), offset)
            self._buffer_offset = offset
        return self._buffer[
            offset - self._buffer_offset : offset - self._buffer_offset + count
        ]

    def _next_start(self, offset: int, end: int) -> int:
        for position in range(offset, end, CHUNK_BYTES):
            if match := RECORD_START_PATTERN.search(
                self._read(position, CHUNK_BYTES + START_MARKER_BYTES)
            ):
                return position + match.start()
        return end

    def _entries_at(self, offset: int) -> tuple[list[Record | Gap], int]:
        if self._is_inflated or self._read(offset, len(GZIP_MAGIC)) != GZIP_MAGIC:
            record = self._record_at(offset)
            return [record], record.length
        content, length = self._member_at(offset)
        entries = list(
            Scanner(pa.BufferReader(content), is_inflated=True).entries(0, len(content))
        )
        if not any(isinstance(entry, Record) for entry in entries):
            raise _CorruptRecordError(
                entries[0].reason if entries else "empty gzip member"
            )
        return [
            entry._replace(offset=offset, length=length) for entry in entries
        ], length

    def _member_at(self, offset: int) -> tuple[bytearray, int]:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            if not (chunk := self._read(position, CHUNK_BYTES)):
                raise _CorruptRecordError("truncated gzip member")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise _CorruptRecordError("corrupt gzip member") from error
            if len(content) > MAX_RECORD_BYTES:
                raise _CorruptRecordError("record too large")
            position += len(chunk)
        return content, position - len(decompressor.unused_data) - offset

    def _record_at(self, offset: int) -> Record:
        if not VERSION_LINE.match(self._read(offset, START_MARKER_BYTES)):
            raise _CorruptRecordError("no version line")
        read_size = CHUNK_BYTES
        while (header_bytes := self._read(offset, read_size).find(BLANK_LINE)) < 0:
            if read_size >= min(MAX_HEADER_BYTES, self._size - offset):
                raise _CorruptRecordError("truncated header")
            read_size *= 4
        fields = _parse_fields(self._read(offset, header_bytes))
        block_start = offset + header_bytes + len(BLANK_LINE)
        block_bytes = int(fields["content-length"])
        if self._read(block_start + block_bytes, len(BLANK_LINE)) != BLANK_LINE:
            raise _CorruptRecordError("wrong content length")
        if block_bytes > MAX_RECORD_BYTES:
            raise _CorruptRecordError("record too large")
        payload = _extract_verified_payload(
            fields, self._read(block_start, block_bytes)
        )
        return Record(
            offset,
            block_start + block_bytes + len(BLANK_LINE) - offset,
            fields,
            payload,
        )
