"""Tests for WARC I/O and recovery, using synthetic pages and deliberately corrupted archives."""

import gzip
import io
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text, table
from threadloom.llm.warc import read_archives, salvage_archives, write_archives
from threadloom.llm.warc_format import format_record, salvage_records

BLOCKS = [
    f"{generate_text(Random(n), 30)}\r\nWARC/1.1\r\n\r\n".encode() for n in range(4)
]


def records(compress):
    headers = {"WARC-Type": "resource", "WARC-Date": "2020-01-01T00:00:00Z"}
    indexed_blocks = enumerate(BLOCKS)
    return [
        format_record(headers | {"WARC-Record-ID": n}, b, compress)
        for n, b in indexed_blocks
    ]


def read(data, max_bytes=10**6):
    return list(salvage_records(io.BytesIO(data), max_bytes))


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@settings(deadline=None, max_examples=300)
@given(st.booleans(), st.integers(0, 3), st.floats(0.05, 0.95), st.binary(max_size=9))
def test_truncated_record_does_not_affect_other_records(
    compress, corrupt_idx, fraction, junk
):
    parts = records(compress)
    parts[corrupt_idx] = (
        parts[corrupt_idx][: int(fraction * len(parts[corrupt_idx]))] + junk
    )
    entries = read(b"".join(parts))
    intact_blocks = [block for n, block in enumerate(BLOCKS) if n != corrupt_idx]
    assert [entry.record.payload for entry in entries if entry.record] == intact_blocks
    assert [entry.length for entry in entries] == [len(part) for part in parts]
    assert entries[corrupt_idx].fault and entries[corrupt_idx].offset == len(
        b"".join(parts[:corrupt_idx])
    )


def test_reports_fault_code_for_each_validation_failure():
    uncompressed = records(False)[0]
    compressed = records(True)[0]
    corrupt_records = {
        "no_version_line": b"<html>",
        "bad_header": uncompressed.replace(b"WARC-Date", b"WARC-Rate"),
        "bad_length": uncompressed[:-9] + b"longer" + uncompressed[-9:],
        "bad_digest": uncompressed[:-30] + b"?" + uncompressed[-29:],
        "bad_gzip": compressed[:-8] + bytes(8),
    }
    for fault, data in corrupt_records.items():
        assert [entry.fault for entry in read(data + compressed + uncompressed)] == [
            fault,
            None,
            None,
        ]
    assert [entry.fault for entry in read(uncompressed + compressed[:-1])] == [
        None,
        "truncated",
    ]
    assert [entry.fault for entry in read(compressed, max_bytes=10)] == ["too_large"]


def test_reads_multiple_records_from_one_gzip_member():
    entries = read(gzip.compress(b"".join(records(False))))
    assert [entry.record.payload for entry in entries] == BLOCKS


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress, as_if_large):
    long_html = "é\r\n\r\n" * 400_000
    rows = [
        (1, "a b\r\n", "x"),
        (3, None, "x"),
        (3, None, "x"),
        (None, "u", "x"),
        (4, "u", None),
    ]
    rows += [(5, "u/WARC/1.1", ""), (-6, "u", long_html), (None, "u", "y")]
    files_df = write_archives(
        pages(spark, rows), str(tmp_path / "new folder"), compress=compress
    )
    records_df = read_archives(files_df).cache()
    columns = "page_id url record_type refers_to_page payload_bytes payload".split()
    expected = [
        (1, "a%20b%0D%0A", "revisit", 3, 1, b""),
        *[(3, "about:blank", "response", None, 1, b"x")] * 2,
        (None, "u", "revisit", 3, 1, b""),
        (4, "u", "revisit", 5, 0, b""),
        (5, "u/WARC/1.1", "response", None, 0, b""),
        (-6, "u", "response", None, 2_400_000, long_html.encode()),
        (None, "u", "response", None, 1, b"y"),
    ]
    assert_same_rows(records_df.select(columns), expected)
    record_ids, referenced_ids = zip(
        *records_df.select("record_id", "refers_to_record").collect()
    )
    records_df.unpersist()
    assert set(referenced_ids) - {None} <= set(record_ids)
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), str(tmp_path / "new folder"))


def test_salvage_returns_valid_records_and_gaps(spark, tmp_path):
    first, second, *_ = records(True)
    contents = {"damaged": first[:50] + second, "empty": b"", "foreign": b"not found"}
    for name, content in contents.items():
        Path(tmp_path, name).write_bytes(content)
    files_df = table(
        spark,
        [(f"{tmp_path}/{name}",) for name in contents] * 2 + [()],
        file=pa.string(),
    )
    valid_df, gaps_df = salvage_archives(files_df, str(tmp_path / "out"))
    assert_same_rows(valid_df.select("offset", "payload"), [(50, BLOCKS[1])])
    expected_gaps = [(f"{tmp_path}/damaged", 0, 50), (f"{tmp_path}/foreign", 0, 9)]
    assert_same_rows(gaps_df.drop("fault"), expected_gaps)


def test_empty_input_round_trip(spark, tmp_path):
    assert (
        read_archives(write_archives(pages(spark, []), str(tmp_path))).collect() == []
    )
