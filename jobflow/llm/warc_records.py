"""Encode and parse WARC records (ISO 28500), reading content blocks only on demand."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

# A gzip header with the "sl" extra field, where archivers such as wget store a member's compressed and
# uncompressed sizes so that readers can skip it.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04"
_GZIP_HEADER_FORMAT = "<4s6xH2sHII"
_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_SIZES_FIELD = (12, b"sl", 8)
_PEEK_BYTES = 512
_MAX_LINE_BYTES = 2**26
# Maximum size of a deflate stored block. An archive nested in a payload cannot appear verbatim for a longer run.
_STORED_BLOCK_BYTES = 65_535
_SEARCH_BYTES = 2**16


def encode_record(headers: dict[str, str], block: bytes, level: int) -> bytes:
    """Encode a record as a single gzip member with its sizes in the gzip header."""
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    ]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("a WARC header cannot hold a line break")
    uncompressed = (
        "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    )
    body = zlib.compress(uncompressed, level, wbits=-zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(uncompressed), len(uncompressed)
    )
    return (
        struct.pack(
            _GZIP_HEADER_FORMAT,
            _GZIP_HEADER_PREFIX,
            *_SIZES_FIELD,
            _HEADER_BYTES + len(body),
            len(uncompressed),
        )
        + body
    )


class Record:
    """A WARC record with parsed ``headers`` (lowercase names) and a lazily read content block."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a WARC record lacks its Content-Length")
        self.headers = headers
        self.length = int(headers["content-length"])
        self._stream = stream

    def read(self) -> tuple[str | None, bytes]:
        """Return the HTTP head (None for a non-HTTP block) and the raw payload. Call at most once."""
        block = self._stream.read(self.length)
        if len(block) < self.length:
            raise ValueError("a WARC record is cut off")
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, block
        http_head, _, payload = block.partition(b"\r\n\r\n")
        return http_head.decode("latin-1"), payload


def iter_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable uncompressed or gzip file. Each is readable only until the iterator advances.

    Unread blocks are skipped by seeking. This requires decompression only if the gzip header has no size field.
    """
    while True:
        start = file.tell()
        header = file.read(_HEADER_BYTES)
        magic, *extra_field, member_bytes, _ = struct.unpack(
            _GZIP_HEADER_FORMAT, header.ljust(_HEADER_BYTES)
        )
        if (magic, *extra_field) != (
            _GZIP_HEADER_PREFIX,
            *_SIZES_FIELD,
        ) or member_bytes <= len(header):
            file.seek(start)
            yield from _parse_records(
                gzip.GzipFile(fileobj=file)
                if header[:2] == _GZIP_HEADER_PREFIX[:2]
                else file
            )
            return
        file.seek(start + member_bytes - 1)
        if not file.read(1):
            raise ValueError("a WARC record is cut off")
        file.seek(start)
        if record := next(
            _parse_records(io.BufferedReader(_GzipMemberReader(file), _PEEK_BYTES)),
            None,
        ):
            yield record
        file.seek(start + member_bytes)


def iter_records_in_range(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records in a byte range of a gzip file. Adjacent ranges yield each record exactly once.

    Both bounds advance to the next gzip member that starts a record. A single-member file is read entirely by
    its first range.
    """
    file_size = file.seek(0, io.SEEK_END)
    first_offset = _find_next_record_start(file, start, end, file_size) if start else 0
    if first_offset < end:
        range_reader = _BoundedReader(
            file, _find_next_record_start(file, end, file_size, file_size)
        )
        range_reader.seek(first_offset)
        yield from iter_records(range_reader)


def _find_next_record_start(
    file: BinaryIO, start: int, end: int, file_size: int
) -> int:
    """Return the first offset in ``[start, end)`` where a gzip member starts a record, or ``end`` if none does."""
    magic = _GZIP_HEADER_PREFIX[:3]
    for offset in range(start, end, _SEARCH_BYTES):
        file.seek(offset)
        chunk = file.read(min(_SEARCH_BYTES, end - offset) + len(magic) - 1)
        for match in re.finditer(magic, chunk):
            if _is_record_start(file, offset + match.start(), file_size):
                return offset + match.start()
    return end


def _is_record_start(file: BinaryIO, offset: int, file_size: int) -> bool:
    """Check whether a record starts at ``offset``.

    To rule out an archive nested in a payload, valid gzip members must continue past the maximum stored block
    size or to the end of the file.
    """
    try:
        file.seek(offset)
        if io.BufferedReader(_GzipMemberReader(file), _PEEK_BYTES).read(5) != b"WARC/":
            return False
        file.seek(offset)
        while file.tell() < min(offset + _STORED_BLOCK_BYTES + 1, file_size):
            _GzipMemberReader(file).pass_over()
    except (zlib.error, EOFError):
        return False
    return True


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:20]!r}")
        record = Record(_parse_headers(stream), stream)
        end = stream.tell() + record.length
        yield record
        stream.seek(end)


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and joining the values of repeated headers with commas."""
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not compressed:
                break
        buffer[: len(decompressed)] = decompressed
        self._position += len(decompressed)
        return len(decompressed)

    def pass_over(self) -> None:
        """Consume and validate the rest of the member, leaving the file positioned at the member's end."""
        while self.read(_SEARCH_BYTES):
            pass
        if not self._inflater.eof:
            raise EOFError("a gzip member is cut off")
        self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)


class _BoundedReader(io.BufferedIOBase):
    """A file wrapper whose reads stop at offset ``end``."""

    def __init__(self, file: BinaryIO, end: int):
        self._file, self._end = file, end

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._end - self.tell(), 0)
        return self._file.read(remaining if size < 0 else min(size, remaining))
