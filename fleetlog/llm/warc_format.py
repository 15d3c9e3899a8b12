"""Encode WARC 1.1 records as individual gzip members, and read them from any byte offset."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyarrow import NativeFile

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
# Deflate stores incompressible data verbatim in blocks of at most this size, separated by headers.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_AHEAD, _FEED = 1 << 20, 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when data cannot be decoded as a compressed WARC record."""


class Record(NamedTuple):
    """A WARC record and the byte range of its gzip member. Header names are lowercased."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the format used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, omitting headers whose value is ``None``."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    head = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return zlib.compress(_BLANK_LINE.join([head, block, b""]), level, _GZIP_WBITS)


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into headers and body, skipping the start line."""
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


class ArchiveReader:
    """Reads WARC records from an open file by byte range."""

    def __init__(self, file: NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in ``[start, end)``, even if they extend past ``end``.

        Non-overlapping ranges that cover a file yield each record exactly once. Corruption raises
        ``CorruptArchiveError`` in at least one of them, because each range verifies that the next
        will accept its stopping offset as a record boundary.
        """
        position = self._first_record(start, end) if start else 0
        while position is not None and position < min(end, self._size):
            record = self._record_at(position)
            yield record
            position = record.end
        if position is not None:
            self._check_chain(position)

    def _first_record(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, end, _FEED):
            chunk = self._read(
                chunk_start, min(_FEED, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            magic_offset = -1
            while (magic_offset := chunk.find(_GZIP_MAGIC, magic_offset + 1)) >= 0:
                try:
                    self._check_chain(chunk_start + magic_offset)
                except CorruptArchiveError:
                    continue
                return chunk_start + magic_offset
        return None

    def _check_chain(self, start: int) -> None:
        """Validate consecutive records from ``start`` for more than one stored block, or until EOF.

        This rules out false boundaries: a payload that is itself an archive can expose its gzip
        members verbatim, but only within a single stored block.
        """
        position = start
        while position < min(start + _MAX_STORED_BLOCK_BYTES + 1, self._size):
            position = self._record_at(position).end

    def _record_at(self, start: int) -> Record:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            compressed = self._read(position, _FEED)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error as error:
                raise CorruptArchiveError(f"no gzip member at byte {start}") from error
            if not compressed or not _VERSION.startswith(content[: len(_VERSION)]):
                raise CorruptArchiveError(f"no whole WARC record at byte {start}")
        headers, body = split_message(bytes(content))
        block = body.removesuffix(_BLANK_LINE)
        if "warc-type" not in headers or headers.get("content-length") != str(
            len(block)
        ):
            raise CorruptArchiveError(
                f"the gzip member at byte {start} is not exactly one record"
            )
        return Record(start, position - len(decompressor.unused_data), headers, block)

    def _read(self, position: int, size: int) -> bytes:
        buffer_end = self._buffer_start + len(self._buffer)
        if (
            position < self._buffer_start
            or min(position + size, self._size) > buffer_end
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_AHEAD, position),
                position,
            )
        return self._buffer[
            position - self._buffer_start : position - self._buffer_start + size
        ]
