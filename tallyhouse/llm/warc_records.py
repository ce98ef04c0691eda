"""Serialize WARC 1.1 records (ISO 28500) and recover the valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

MAX_RECORD_BYTES = 1 << 28

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_BLANK_LINE = b"\r\n\r\n"
_HEADER_BYTES = (1 << 12, 1 << 22)
_READ_CHUNK_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 22


class WarcRecord(NamedTuple):
    """A valid record with lowercase header names. For a compressed record, the offsets are those of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP headers if it holds an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """A byte range outside any valid record, with the reason for its first validation failure."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation."""


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    headers: Mapping[str, str], block: bytes, compression: int | None
) -> bytes:
    """Serialize a record with its length and block digest. ``compression`` is a gzip level, or None to disable gzip."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header_text = "WARC/1.1\r\n" + "\r\n".join(
        f"{name}: {value}" for name, value in fields.items()
    )
    record = b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return (
        record
        if compression is None
        else zlib.compress(record, compression, _GZIP_WBITS)
    )


def recover_records(
    file: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield a file's valid records and corrupt ranges in order; together they cover every byte.

    After a validation failure, the reader resynchronizes by scanning from the next byte for a gzip member or version
    line that starts a valid record. Lengths declared by corrupt records are never trusted.
    """
    reader = _BufferedReader(file)
    offset = 0
    corrupt_range = None
    while offset < reader.size:
        try:
            if reader.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                records = _read_gzip_member(reader, offset, max_record_bytes)
            else:
                records = [_read_uncompressed_record(reader, offset, max_record_bytes)]
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(
                offset, reader.size, str(error)
            )
            offset = reader.next_start(offset + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=offset)
        yield from records
        offset, corrupt_range = records[-1].end, None
    if corrupt_range:
        yield corrupt_range


class _BufferedReader:
    """Random-access file reader backed by a single bounded buffer."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._start = 0
        self._bytes = b""

    def read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.size)
        if offset < end and not self._start <= offset <= end <= self._start + len(
            self._bytes
        ):
            read_size = min(max(length, _BUFFER_BYTES), self.size - offset)
            self._start, self._bytes = offset, self._file.read_at(read_size, offset)
        return self._bytes[offset - self._start : end - self._start]

    def next_start(self, offset: int) -> int:
        for chunk_start in range(offset, self.size, _READ_CHUNK_BYTES):
            if match := _RECORD_START.search(
                self.read(chunk_start, _READ_CHUNK_BYTES + len(b"WARC/1.1\r\n"))
            ):
                return chunk_start + match.start()
        return self.size


def _read_gzip_member(
    reader: _BufferedReader, start: int, max_record_bytes: int
) -> list[WarcRecord]:
    decompressor, content, end = zlib.decompressobj(_GZIP_WBITS), bytearray(), start
    while not decompressor.eof:
        if not (compressed_chunk := reader.read(end, _READ_CHUNK_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(compressed_chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_record_bytes:
            raise _CorruptRecordError("oversized record")
        end += len(compressed_chunk) - len(decompressor.unused_data)
    member_reader = _BufferedReader(pa.BufferReader(content))
    records = [_read_uncompressed_record(member_reader, 0, max_record_bytes)]
    while records[-1].end < member_reader.size:
        records.append(
            _read_uncompressed_record(member_reader, records[-1].end, max_record_bytes)
        )
    return [WarcRecord(start, end, record.headers, record.block) for record in records]


def _read_uncompressed_record(
    reader: _BufferedReader, start: int, max_record_bytes: int
) -> WarcRecord:
    headers, block_start = _read_headers(reader, start)
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        raise _CorruptRecordError("no content length")
    length = int(headers["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > reader.size:
        raise _CorruptRecordError("truncated block")
    if length > max_record_bytes:
        raise _CorruptRecordError("oversized record")
    block = reader.read(block_start, length)
    if reader.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    algorithm, _, expected_digest = (
        headers.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if expected_digest.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise _CorruptRecordError("wrong block digest")
    return WarcRecord(start, end, headers, block)


def _read_headers(reader: _BufferedReader, start: int) -> tuple[dict[str, str], int]:
    for read_size in _HEADER_BYTES:
        raw_header, terminator, _ = reader.read(start, read_size).partition(_BLANK_LINE)
        if not _VERSION_LINE.match(raw_header):
            raise _CorruptRecordError("no version line")
        if terminator:
            break
    # Gzip magic bytes or a second WARC-Type field mean the header was truncated and runs into the next record.
    if (
        not terminator
        or _GZIP_MAGIC in raw_header
        or raw_header.lower().count(b"\r\nwarc-type:") > 1
    ):
        raise _CorruptRecordError("unfinished header")
    _, *lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = [line.partition(":") for line in lines]
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if (
        not all(colon for _, colon, _ in fields)
        or not {"warc-type", "warc-record-id"} <= headers.keys()
    ):
        raise _CorruptRecordError("malformed header")
    return headers, start + len(raw_header) + len(_BLANK_LINE)
