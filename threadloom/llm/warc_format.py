"""The WARC 1.1 (ISO 28500) format: record serialization and fault-tolerant stream parsing."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
_POSSIBLE_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")

_MAX_HEADER_BYTES = 1 << 24
_READ_BYTES = 1 << 13


class Record(NamedTuple):
    """A validated WARC record. Field names are lowercase."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


class ByteRange(NamedTuple):
    """A byte range of a stream that holds a valid ``record`` or was skipped due to a ``fault``."""

    offset: int
    length: int
    record: Record | None = None
    fault: str | None = None


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The argument names the failed check."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(
    fields: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record, optionally as its own gzip member. Fields set to None are omitted."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {v}\r\n"
        for name, v in {**fields, **computed_fields}.items()
        if v is not None
    )
    record = b"".join(
        [_VERSION_LINES[0], "".join(lines).encode(), b"\r\n", block, _BLANK_LINE]
    )
    return gzip.compress(record, compresslevel=1, mtime=0) if compress else record


def salvage_records(
    stream: BinaryIO, max_bytes: int, in_member: bool = False
) -> Iterator[ByteRange]:
    """Yield byte ranges covering an entire seekable stream of plain or gzipped records.

    When validation fails, parsing resumes at the next gzip header or version line that starts a
    valid record. The skipped bytes are reported as one corrupt range with the first fault.
    ``max_bytes`` limits the content size of a record or gzip member, so that a corrupt length
    cannot exhaust memory.
    """
    size = stream.seek(0, io.SEEK_END)
    offset = 0
    corrupt_range = None
    while offset < size:
        try:
            byte_ranges = _read_at(stream, offset, size, max_bytes, in_member)
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or ByteRange(offset, 0, fault=str(error))
            offset = _next_possible_start(stream, offset + 1, size)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from byte_ranges
        corrupt_range, offset = None, stream.tell()
    if corrupt_range:
        yield corrupt_range._replace(length=size - corrupt_range.offset)


def _read_at(
    stream: BinaryIO, offset: int, size: int, max_bytes: int, in_member: bool
) -> list[ByteRange]:
    """Read a plain record or a whole gzip member. A member's ranges share its offset and length."""
    stream.seek(offset)
    is_member = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC and not in_member
    stream.seek(offset)
    if is_member:
        byte_ranges = list(
            salvage_records(
                io.BytesIO(_inflate(stream, max_bytes)), max_bytes, in_member=True
            )
        )
    else:
        byte_ranges = [ByteRange(0, 0, _read_record(stream, size, max_bytes))]
    return [
        byte_range._replace(offset=offset, length=stream.tell() - offset)
        for byte_range in byte_ranges
    ]


def _next_possible_start(stream: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _READ_BYTES):
        stream.seek(start)
        if match := _POSSIBLE_START.search(
            stream.read(_READ_BYTES + len(_VERSION_LINES[0]))
        ):
            return start + match.start()
    return size


def _inflate(stream: BinaryIO, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise CorruptRecordError("truncated")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("bad_gzip") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("too_large")
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(content)


def _read_record(stream: BinaryIO, size: int, max_bytes: int) -> Record:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise CorruptRecordError("no_version_line")
    header = bytearray()
    while (line := stream.readline(_MAX_HEADER_BYTES - len(header))) != b"\r\n":
        if not line.endswith(b"\r\n"):
            raise CorruptRecordError("bad_header")
        header += line
    fields = _parse_fields(header)
    if (
        not _MANDATORY_FIELDS <= fields.keys()
        or parse_int64(fields["content-length"], -1) < 0
    ):
        raise CorruptRecordError("bad_header")
    # A complete header inside this one means this record was truncated and another one follows.
    next_start = _POSSIBLE_START.search(header)
    if (
        next_start
        and _MANDATORY_FIELDS <= _parse_fields(header[next_start.end() :]).keys()
    ):
        raise CorruptRecordError("truncated")
    length = int(fields["content-length"])
    if stream.tell() + length + len(_BLANK_LINE) > size:
        raise CorruptRecordError("truncated")
    if length > max_bytes:
        raise CorruptRecordError("too_large")
    block = stream.read(length)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("bad_length")

    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    _verify_digest(fields.get("warc-block-digest"), block)
    if fields["warc-type"] != "revisit" and "warc-segment-number" not in fields:
        _verify_digest(fields.get("warc-payload-digest"), payload)
    return Record(fields, _parse_fields(http_header), payload)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.lower(): value.strip(" \t") for name, colon, value in parts if colon}


def _verify_digest(expected: str | None, data: bytes) -> None:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        encodings = base64.b32encode(digest).decode().lower().rstrip("="), digest.hex()
        if value.rstrip("=") not in encodings:
            raise CorruptRecordError("bad_digest")


def parse_int64(field: str | None, default: int | None = None) -> int | None:
    """Parse a field as a 64-bit integer, returning ``default`` if it is missing or invalid."""
    is_int64 = (
        field
        and re.fullmatch(r"-?[0-9]{1,19}", field)
        and -(2**63) <= int(field) < 2**63
    )
    return int(field) if is_int64 else default
