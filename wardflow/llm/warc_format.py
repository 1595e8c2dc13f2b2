"""Header-first reading and encoding of plain or gzipped WARC (ISO 28500) records."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterable
from contextlib import suppress

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with the "sl" extra field, which stores a member's compressed and uncompressed sizes.
_SIZED_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR = struct.Struct("<II")
_RECORD_END = b"\r\n\r\n"
_EMPTY_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_CHUNKED = re.compile(r"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")

_BUFFER_BYTES = 1 << 18
_HEADER_STEP = 768
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when a file contains malformed or truncated WARC records."""


def encode_record(fields: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a WARC record, percent-encoding control characters in the header fields."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields)]
    if _CONTROL.search("".join(lines)):
        lines = [
            _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", line) for line in lines
        ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([header.encode(), block, _RECORD_END])


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own size, so readers can skip it."""
    compressor = zlib.compressobj(level, wbits=-15)
    body = compressor.compress(record) + compressor.flush()
    sizes = _UINT32_PAIR.pack(
        len(_SIZED_HEADER) + len(body) + 2 * _UINT32_PAIR.size, len(record)
    )
    trailer = _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    return b"".join([_SIZED_HEADER, sizes, body, trailer])


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into head and body, decoding any chunked transfer encoding."""
    separator = _EMPTY_LINE.search(block)
    head, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    head = head.decode(errors="replace")
    if not _CHUNKED.search(head):
        return head, body
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        position = size_line.end() + int(size_line[1], 16)
        if position == size_line.end():
            return head, b"".join(chunks)
        if position > len(body):
            break
        chunks.append(body[size_line.end() : position])
    # Some crawlers store the decoded body but keep the Transfer-Encoding header.
    return head, body


def find_record(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the offset of the first apparent record at or after ``start``, or ``end`` if none.

    A record nested in another record's payload is a false positive. Reading up to that offset
    truncates the outer record and raises an error, so a false positive is always detected.
    """
    if not start:
        return start
    magic = _GZIP_MAGIC + b"\x08" if file.read_at(2, 0) == _GZIP_MAGIC else b"WARC/1."
    for offset in range(start, end, _BUFFER_BYTES):
        window = file.read_at(min(_BUFFER_BYTES, end - offset) + len(magic) - 1, offset)
        for match in re.finditer(re.escape(magic), window):
            with suppress(CorruptArchiveError, zlib.error):
                if RecordReader(
                    file, offset + match.start(), file.size()
                ).next_header():
                    return offset + match.start()
    return end


class _FileRange:
    """Buffered reader over the byte range ``[start, end)`` of a file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self.position = start
        self._end = end
        self._buffer, self._buffered_from = b"", start

    def peek(self, size: int) -> bytes:
        size = min(size, self._end - self.position)
        if not 0 <= self.position - self._buffered_from <= len(self._buffer) - size:
            read_size = min(max(size, _BUFFER_BYTES), self._end - self.position)
            self._buffer = self._file.read_at(read_size, self.position)
            self._buffered_from = self.position
        offset = self.position - self._buffered_from
        return self._buffer[offset : offset + size]

    def take(self, size: int) -> bytes:
        data = self.peek(size)
        self.position += len(data)
        return data

    def skip(self, size: int) -> None:
        if self.position + size > self._end:
            raise CorruptArchiveError("the last record is cut short")
        self.position += size


class _GzipStream:
    """Stream that lazily decompresses consecutive gzip members."""

    def __init__(self, source: _FileRange) -> None:
        self._source, self._inflater = source, None
        self._member_end: int | None = None
        self._left = 0

    def take(self, size: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._source.peek(min(size + 64, _BUFFER_BYTES))
            data = self._inflater.decompress(compressed, size)
            at_eof = self._inflater.eof
            unconsumed = (
                self._inflater.unused_data if at_eof else self._inflater.unconsumed_tail
            )
            self._source.skip(len(compressed) - len(unconsumed))
            self._left -= len(data)
            if at_eof:
                self._inflater = None
            elif not compressed and not data:
                raise CorruptArchiveError("the last record is cut short")
            if data:
                return data
        return b""

    def skip(self, size: int) -> None:
        """Skip the rest of a record, avoiding decompression if it ends a member of known size."""
        if (
            self._inflater
            and self._member_end
            and 0 <= self._left - size <= len(_RECORD_END)
        ):
            self._source.skip(self._member_end - self._source.position)
            self._inflater = None
            return
        while size:
            bytes_skipped = len(self.take(min(size, _BUFFER_BYTES)))
            if not bytes_skipped:
                raise CorruptArchiveError("the last record is cut short")
            size -= bytes_skipped

    def _open_member(self) -> bool:
        header = self._source.peek(len(_SIZED_HEADER) + _UINT32_PAIR.size)
        sizes, self._member_end = header[len(_SIZED_HEADER) :], None
        if (
            len(sizes) == _UINT32_PAIR.size
            and header[3] & 4
            and header[12:16] == b"sl\x08\x00"
        ):
            member_size, self._left = _UINT32_PAIR.unpack(sizes)
            self._member_end = (
                self._source.position + member_size
                if member_size > len(header)
                else None
            )
        self._inflater = zlib.decompressobj(31) if header else None
        return bool(header)


class RecordReader:
    """Sequential reader for the records in a byte range. Unread content blocks are skipped."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        file_range = _FileRange(file, start, end)
        self._source = (
            _GzipStream(file_range) if file_range.peek(2) == _GZIP_MAGIC else file_range
        )
        self._ahead, self._unread = b"", 0

    def next_header(self) -> dict[str, str] | None:
        """Return the next record's header fields by lowercase name, or ``None`` at end of input."""
        if self._unread > len(self._ahead):
            self._source.skip(self._unread - len(self._ahead))
        buffer = self._ahead[self._unread :].lstrip(b"\r\n")
        while not (separator := _EMPTY_LINE.search(buffer)):
            chunk = self._source.take(max(_HEADER_STEP, len(buffer)))
            if not chunk and not buffer:
                return None
            if not chunk or len(buffer) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("a header does not end")
            buffer = (buffer + chunk).lstrip(b"\r\n")

        version, *lines = _HEADER_CONTINUATION.sub(
            " ", buffer[: separator.start()].decode(errors="replace")
        ).split("\n")
        fields: dict[str, str] = {}
        for line in lines:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"no record starts with {version[:40]!r}")
        self._ahead, self._unread = buffer[separator.end() :], int(
            fields["content-length"]
        )
        return fields

    def read_block(self) -> bytes:
        parts = [self._ahead[: self._unread]]
        remaining = self._unread - len(parts[0])
        self._ahead, self._unread = self._ahead[self._unread :], 0
        while remaining:
            chunk = self._source.take(remaining + len(_RECORD_END))
            if not chunk:
                raise CorruptArchiveError("the last record is cut short")
            parts.append(chunk[:remaining])
            self._ahead, remaining = chunk[remaining:], remaining - len(parts[-1])
        return b"".join(parts)
