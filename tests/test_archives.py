"""Tests for archive decompression. The corrupt archives are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import make_df, pack, read_rows, write_dump
from threadloom import ArchiveTable, DumpFiles
from threadloom.sources import archives, dumps, queries

SKIPPABLE_FRAME = b"\x50\x2a\x4d\x18\x02\x00\x00\x00hi"

# name: (payload, expected lines or None if the archive is corrupt)
CASES = {
    "plain": (pack(b"a\nb\n"), [b"a", b"b"]),
    "_long_window": (pack(b"far\n", window_log=31), [b"far"]),
    "unterminated": (pack(b"a\n\nlast"), [b"a", b"", b"last"]),
    "only_a_line_feed": (pack(b"\n"), [b""]),
    "other_breaks": (pack("a\rb\u2028c\r\n".encode()), ["a\rb\u2028c\r".encode()]),
    "cut_character": (pack(b"caf\xc3") + pack(b"\xa9\n"), ["café".encode()]),
    "skippable": (SKIPPABLE_FRAME + pack(b"a\n") + SKIPPABLE_FRAME, [b"a"]),
    "bad_bytes": (
        pack(b"\xff\nok\n\xed\xa0\x80\n\xc0\x80"),
        [b"\xff", b"ok", b"\xed\xa0\x80", b"\xc0\x80"],
    ),
    "no_content": (pack(b""), []),
    "no_bytes": (b"", None),
    "truncated": (pack(b"a\n") + pack(b"b\n" * 50)[:-2], None),
    "trailing_junk": (pack(b"a\n") + b"x", None),
    "wrong_checksum": (pack(b"a\n")[:-4] + b"0000", None),
    "html": (b"<html>busy</html>", None),
}


def expected_lines(lines_by_file):
    return [
        (file, line_no, brute_force.decode(line), len(line))
        for file, lines in lines_by_file.items()
        for line_no, line in enumerate(lines or [])
    ]


def expected_report(file, payload):
    content = brute_force.decompress(payload)
    if content is None:
        return file, len(payload), "damaged", None, None, None, None
    lines = brute_force.split_lines(content)
    n_undecodable = sum(brute_force.decode(line) is None for line in lines)
    is_unterminated = content[-1:] not in (b"", b"\n")
    status = "ok" if content else "empty"
    return (
        file,
        len(payload),
        status,
        len(content),
        len(lines),
        n_undecodable,
        is_unterminated,
    )


@pytest.fixture(params=["files", "table"])
def delivery(request, spark, tmp_path):
    payloads = {
        f"{tmp_path}/{name}_comments.zst": case[0] for name, case in CASES.items()
    }
    if request.param == "table":
        return ArchiveTable(
            make_df(spark, "file string, payload binary", payloads.items())
        )
    for name, (payload, _) in CASES.items():
        write_dump(tmp_path / f"{name}_comments.zst", payload)
    return DumpFiles.find(spark, tmp_path)


def test_reads_lines_and_reports_corrupt_archives(delivery, tmp_path):
    cases = {f"{tmp_path}/{name}_comments.zst": case for name, case in CASES.items()}
    lines_by_file = {file: lines for file, (_, lines) in cases.items()}
    assert_same_rows(delivery.text_lines(), expected_lines(lines_by_file))
    corrupt_df = (
        delivery.lines().where("line_no IS NULL AND fault IS NOT NULL").select("file")
    )
    assert_same_rows(
        corrupt_df, [(file,) for file, lines in lines_by_file.items() if lines is None]
    )
    reports = [expected_report(file, payload) for file, (payload, _) in cases.items()]
    assert_same_rows(delivery.integrity_report(), reports)


def test_large_archive_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dumps, "MIN_TASK_BYTES", 1000)
    monkeypatch.setattr(archives, "_BLOCK_BYTES", 1000)
    large_path = write_dump(
        tmp_path / "large_comments.zst", [f"{n * n:40}" for n in range(20_000)]
    )
    write_dump(tmp_path / "small_comments.zst", ["x"])
    lines_df = (
        DumpFiles.find(spark, tmp_path)
        .lines()
        .selectExpr("*", "spark_partition_id() task")
    )
    rows = [row for row in lines_df.collect() if row.file == str(large_path)]
    assert sorted((row.line_no, row.line) for row in rows) == [
        (n, f"{n * n:40}") for n in range(20_000)
    ]
    assert len({row.task for row in rows}) > 1


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("a\né\r", max_size=30).map(str.encode), min_size=1, max_size=4))
def test_archives_exceeding_task_memory_limit_yield_same_lines(frames):
    payload = b"".join(map(pack, frames))
    with pytest.MonkeyPatch.context() as patch:
        for name, size in {"FEED": 3, "BLOCK": 5, "BATCH": 12, "KEPT": 20}.items():
            patch.setattr(archives, f"_{name}_BYTES", size)
        input_batch = pa.record_batch({"file": ["f"], "payload": [payload]})
        batches = list(
            archives._split_blocks(archives._decompress_batches([input_batch]))
        )
    actual = [
        (row["line_no"], row["line"].encode())
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert actual == list(enumerate(brute_force.split_lines(b"".join(frames))))


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_queries_match_reference_decompression(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    payloads = {
        row["file"]: row["payload"] for row in read_rows(input_dir, "dump_archives")
    }
    lines_by_file = {
        f: brute_force.split_lines(brute_force.decompress(p))
        for f, p in payloads.items()
    }
    assert_same_rows(
        queries.scan_archive_lines(spark, input_dir), expected_lines(lines_by_file)
    )
    reports = [expected_report(*item) for item in payloads.items()]
    assert_same_rows(queries.archive_integrity_report(spark, input_dir), reports)
