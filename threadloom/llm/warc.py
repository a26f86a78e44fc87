"""Write web pages to WARC archives and read archives back, tolerating corruption.

Each task writes or reads whole files, one record at a time. The reader recovers as many records
as possible: see ``warc_format.salvage_records``.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadloom.filesystem import FileSystem, qualify_paths
from threadloom.llm.warc_format import (
    ByteRange,
    format_record,
    salvage_records,
    sha1_base32,
    parse_int64,
)
from threadloom.operators.skew import lookup_join
from threadloom.runtime import (
    MIB,
    Saved,
    get_shuffle_partitions,
    repartition_small_input,
)
from threadloom.sources.listing import locate

MAX_RECORD_BYTES = 1024 * MIB

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 * MIB

_FILES_SCHEMA = pa.schema(
    {"file": pa.string(), "size_bytes": pa.int64(), "n_records": pa.int64()}
)
_BYTE_RANGES_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fault": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to_page": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, compress: bool = True
) -> DataFrame:
    """Write one record per page (page_id, url, html) to a new folder and return the files written.

    Pages with identical html of at least ``min_revisit_bytes`` are deduplicated: the one with the
    largest page_id is a ``response``, and the others are ``revisit`` records that refer to it and
    omit the payload. A file only becomes visible once complete, and a retried task overwrites it.

    Null html is written as empty and a null url as ``about:blank``; whitespace in urls is
    percent-encoded. A null page_id sorts first. Duplicate rows each get a record of the same type.
    """
    spark = pages.sparkSession
    (folder,) = qualify_paths(spark, [folder])
    if FileSystem(spark, folder).names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = repartition_small_input(
        pages.select("page_id", "url", "html")
    ).select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicate_groups = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
        )
        .where("n > 1")
    )
    originals = Saved(duplicate_groups.drop("n"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = lookup_join(hashed_pages, originals.rows, "content", "left").drop(
        "content"
    )
    write_partition = partial(_write_file, folder, date, compress)
    files = Saved.freeing_shuffles(
        records.mapInArrow(write_partition, from_arrow_schema(_FILES_SCHEMA))
    )
    originals.release()
    return files.rows


def read_archives(
    files: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the plain or gzipped archives listed in ``file``, continuing past corrupt data.

    Each row is a byte range (file, offset, length): either a record with a valid checksum, header,
    length and digests, or a corrupt range whose ``fault`` names the failed check. For a revisit,
    ``payload_bytes`` is the size of the omitted payload. An empty file yields no rows and a
    non-WARC file yields one corrupt range. Null and duplicate paths are skipped.
    """
    paths = files.select("file").dropna().distinct()
    repartitioned = paths.repartition(get_shuffle_partitions(files.sparkSession))
    return repartitioned.mapInArrow(
        partial(_read_files, max_record_bytes), from_arrow_schema(_BYTE_RANGES_SCHEMA)
    )


def salvage_archives(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the valid records and a quarantine log of corrupt ranges in one pass; return both."""
    byte_ranges = read_archives(files)
    kind = F.when(F.col("fault").isNull(), "records").otherwise("quarantine")
    byte_ranges.withColumn("kind", kind).write.parquet(folder, partitionBy="kind")
    reader = files.sparkSession.read.schema(
        f"{byte_ranges.schema.toDDL()}, kind string"
    )
    records, corrupt_ranges = (
        reader.parquet(folder).where(F.col("kind") == name)
        for name in ("records", "quarantine")
    )
    return records.drop("kind", "fault"), corrupt_ranges.select(
        "file", "offset", "length", "fault"
    )


def _write_file(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), 256)
        for page in batch[start : start + 256].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc" + ".gz" * compress
    fs, dir_path = locate(folder)
    fs.create_dir(dir_path)
    temp_path = f"{dir_path}/.{uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None, buffer_size=MIB) as stream:
        for n_records, page in enumerate(chain([first_page], pages), 1):
            stream.write(_format_page(page, date, compress))
        size = stream.tell()
    fs.move(temp_path, f"{dir_path}/{filename}")
    yield pa.record_batch(
        [[f"{folder}/{filename}"], [size], [n_records]], schema=_FILES_SCHEMA
    )


def _format_page(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = f"sha1:{sha1_base32(payload)}"
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)

    def build_id_and_url(capture: dict) -> tuple[str, str]:
        url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), capture["url"])
        name = f"{url} {capture['page_id']} {digest} {date}"
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>", url

    record_id, url = build_id_and_url(page)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        return format_record(fields, http_header + payload, compress)
    record_id, url = build_id_and_url(original)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": url,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return format_record(fields, http_header, compress)


def _read_files(
    max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        fs, path = locate(file)
        with io.BufferedReader(fs.open_input_file(path), MIB) as stream:
            for byte_range in salvage_records(stream, max_bytes):
                buffer.append(_byte_range_to_row(file, byte_range))
                buffered_bytes += byte_range.length + len(
                    buffer[-1].get("payload", b"")
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _BYTE_RANGES_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _BYTE_RANGES_SCHEMA)


def _byte_range_to_row(file: str, byte_range: ByteRange) -> dict:
    location = {"file": file, "offset": byte_range.offset, "length": byte_range.length}
    if byte_range.record is None:
        return location | {"fault": byte_range.fault}
    fields, http_fields, payload = byte_range.record
    content_length = parse_int64(http_fields.get("content-length"))
    return location | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": parse_int64(fields.get("warc-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to_page": parse_int64(fields.get("warc-refers-to-page-id")),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": (
            content_length if fields["warc-type"] == "revisit" else len(payload)
        ),
        "payload": payload,
    }
