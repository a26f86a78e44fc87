"""Tests for the row group skipping report against hand-computed counts and actual file contents."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.samples import make_arrow_table, make_df, read_rows
from threadloom.functions.paths import KINDS
from threadloom.sources.tables import SCHEMAS
from threadloom.store import layout, queries, skipping

FEBRUARY, MARCH = 31 * 86400, 59 * 86400


def read_lookups(input_dir, kind):
    """Yield (access, value, column, target, time_range) for each lookup in the input tables."""
    for request in read_rows(input_dir, "month_requests"):
        subreddit = request["subreddit"]
        year = request["req_year"]
        month = request["req_month"]
        if (
            subreddit is not None
            and year in range(1970, 9999)
            and month in range(1, 13)
        ):
            month_starts = (year, month, 1), (year + month // 12, month % 12 + 1, 1)
            offset = 60 * (request["utc_offset_min"] or 0)
            time_range = [
                datetime(*ymd, tzinfo=UTC).timestamp() - offset for ymd in month_starts
            ]
            yield "month", str(
                request["request_id"]
            ), "subreddit", subreddit, time_range
    for author in {row["author"] for row in read_rows(input_dir, "study_authors")} - {
        None
    }:
        yield "author", author, "author", author, None
    for id in {row["id"] for row in read_rows(input_dir, "wanted_ids")} - {None}:
        for key in ["id", "link_id", "parent_id"] if kind == "comments" else ["id"]:
            yield key, id, key, id, None


def read_row_groups(snapshot, kind):
    paths = [Path(folder.removeprefix("file:")) for folder in snapshot.folders(kind)]
    files = [
        pq.ParquetFile(f) for path in paths for f in [*path.glob("*.parquet")] or [path]
    ]
    return [
        f.read_row_group(n).to_pylist() for f in files for n in range(f.num_row_groups)
    ]


def may_match(rows, column, target, time_range):
    values, times = (
        {row[name] for row in rows} - {None} for name in (column, "created_utc")
    )
    overlaps = (
        not time_range
        or bool(times)
        and min(times) < time_range[1]
        and max(times) > time_range[0]
    )
    return overlaps and bool(values) and min(values) <= target <= max(values)


def test_report_counts_match_row_group_contents(
    spark, odd_dir, as_if_large, monkeypatch
):
    dataset = queries.stored_dataset(spark, odd_dir)
    monkeypatch.setattr(queries, "stored_dataset", lambda *_: dataset)
    monkeypatch.setattr(layout, "file_count_for", lambda rows: 10)
    monkeypatch.setattr(skipping, "_BLOCK_ROWS", 20)
    report = queries.layout_skipping_report(spark, odd_dir).collect()
    expected = []
    for kind in KINDS:
        rows = read_rows(odd_dir, f"forum_{kind}")
        row_groups_by_version = [
            read_row_groups(dataset.snapshot(n), kind) for n in (1, 2)
        ]
        for access, value, *predicate in read_lookups(odd_dir, kind):
            counts = [sum(may_match([row], *predicate) for row in rows)]
            for row_groups in row_groups_by_version:
                counts += len(row_groups), sum(
                    may_match(group, *predicate) for group in row_groups
                )
            expected.append((kind, access, value, *counts))
    assert_same_rows(report, expected)
    month_rows = [row for row in report if row.access == "month"]
    assert 2 * sum(row.read_after for row in month_rows) < sum(
        row.groups_after for row in month_rows
    )


@pytest.mark.parametrize(
    "statistics", [True, False], ids=["statistics", "no statistics"]
)
def test_report_handles_boundaries_nulls_and_missing_stats(
    spark, dataset, tmp_path, statistics
):
    data = [("a", FEBRUARY, "ash"), ("a", FEBRUARY + 1, None), ("a", MARCH, "Ash")]
    data += [("a", None, "ash"), (None, FEBRUARY + 1, "")]
    rows = [dict(zip(("subreddit", "created_utc", "author"), row)) for row in data]
    path = tmp_path / "one by one.parquet"
    table = make_arrow_table("forum_comments", rows)
    pq.write_table(table, path, row_group_size=1, write_statistics=statistics)
    txn = dataset.change()
    txn.declare("comments", SCHEMAS["forum_comments"])
    txn.commit()
    txn.adopt("comments", str(path), SCHEMAS["forum_comments"])
    txn.commit()

    requests_df = make_df(
        spark, "month_requests", [(1, "a", 1970, 2, None), (2, "a", 1970, 13, 0)]
    )
    authors_df = make_df(
        spark, "author string", [("ash",), ("ash",), ("",), (None,), ("elm",)]
    )
    lookups_df = skipping.build_month_lookups(requests_df).union(
        skipping.build_key_lookups("author", authors_df)
    )
    report_df = skipping.compare_versions(
        dataset.snapshot(1), dataset.snapshot(2), lookups_df
    )
    matches = [
        ("month", "1", 1),
        ("author", "ash", 2),
        ("author", "", 1),
        ("author", "elm", 0),
    ]
    expected = [
        ("comments", *row, 0, 0, 5, row[-1] if statistics else 5) for row in matches
    ]
    assert_same_rows(report_df, expected)
    assert dataset.version() == 2


def test_report_is_empty_for_empty_input(spark, empty_dir):
    assert queries.layout_skipping_report(spark, empty_dir).collect() == []
