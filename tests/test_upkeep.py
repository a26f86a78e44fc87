"""Tests for incremental loads and dataset maintenance. All records and corruption are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.conftest import LARGE_TABLE_CONF, session_settings
from tests.measuring import sum_plan_metric
from tests.samples import make_df, pack, read_rows, records, write_dump, write_tables
from threadloom import (
    Dataset,
    build_dataset,
    load_dumps,
    load_in_batches,
    load_raw,
    open_forum,
    optimize_layout,
    run_sql,
    upsert_release,
)
from threadloom.cli import main
from threadloom.functions.paths import KINDS
from threadloom.ingest import queries
from threadloom.ingest.loading import store_lines
from threadloom.ingest.promoting import promote_raw
from threadloom.operators import lookups
from threadloom.profiles import Profile, known_fields
from threadloom.sources import archives, dumps
from threadloom.sources.dumps import DumpFiles
from threadloom.store import extracts, layout
from threadloom.store.directory import build_key_index, lookup_by_key
from threadloom.store.statistics import register_in_catalog
from threadloom.streaming.watching import ingest_new_files


@pytest.fixture
def prepared(dataset, tmp_path, monkeypatch) -> Dataset:
    """Return a dataset with four communities, each clustered into its own folder."""
    for community in ("1984", "b", "c", "d"):
        write_dump(
            tmp_path / "old" / f"{community}_comments.zst", records(community, 50)
        )
    load_dumps(dataset, tmp_path / "old", "comments", "thin")
    with monkeypatch.context() as patch:
        patch.setattr(layout, "file_count_for", lambda rows: 4)
        patch.setattr(layout, "_FILES_PER_FOLDER", 1)
        optimize_layout(dataset)
    return dataset


def folders(dataset):
    return set(dataset.snapshot().table("comments").folders)


def test_incremental_load_skips_loaded_files_and_retries_repaired_archive(
    dataset, tmp_path
):
    input_dir = tmp_path / "inbox"
    write_dump(input_dir / "a_comments.zst", records("a", 3))
    archive_bytes = write_dump(
        input_dir / "b_comments.zst", records("b", 2)
    ).read_bytes()
    write_dump(input_dir / "b_comments.zst", archive_bytes[:-1])
    build_dataset(dataset, input_dir)
    assert load_in_batches(dataset, input_dir, profile="full").n_files_loaded == 0
    assert dataset.version() == 1
    write_dump(input_dir / "b_comments.zst", archive_bytes)
    assert [
        ingest_new_files(input_dir, dataset, "comments", tmp_path / "work")
        for _ in "12"
    ] == [1, 0]
    counts = map(
        dataset.snapshot().count, ("comments", "loaded_files", "damaged_archives")
    )
    assert list(counts) == [5, 2, 1]
    history_df = dataset.read("history").select("run_no", "table_name", "table_rows")
    assert_same_rows(
        history_df, [(1, "submissions", 0), (2, "comments", 3), (3, "comments", 5)]
    )


def test_optimize_layout_is_incremental_unless_cluster_keys_change(
    spark, prepared, tmp_path
):
    folders_before = folders(prepared)
    load_dumps(
        prepared,
        write_dump(tmp_path / "e_comments.zst", records("e", 1)),
        "comments",
        "thin",
    )
    optimize_layout(prepared)
    assert len(folders_before) == 4 and folders_before < folders(prepared)
    register_in_catalog(prepared, "in_parts")
    assert spark.table("in_parts.comments").where("score >= 0").count() == 201
    optimize_layout(prepared, cluster_by=["author"])
    [folder] = prepared.snapshot().folders("comments")
    authors = pq.read_table(folder.removeprefix("file:"))["author"].to_pylist()
    assert len(authors) == 201 and authors == sorted(authors)


def test_incremental_read_returns_appended_rows_and_fails_after_rewrite(
    prepared, tmp_path
):
    load_dumps(
        prepared,
        write_dump(tmp_path / "e_submissions.zst", records("e", 2)),
        "submissions",
    )
    base_snapshot = prepared.snapshot()
    load_dumps(prepared, tmp_path / "old" / "b_comments.zst", "comments", "thin")
    assert [df.count() for df in open_forum(prepared, since=base_snapshot)] == [0, 50]
    assert [df.count() for df in open_forum(prepared)] == [2, 250]
    optimize_layout(prepared, force=True)
    with pytest.raises(ValueError, match="rewritten"):
        open_forum(prepared, since=base_snapshot)


def test_existing_rows_are_scanned_once_per_key_list_not_per_load(spark, tmp_path):
    existing_rows = [
        {"id": f"t1_{n}", "link_id": f"t3_{n}", "parent_id": f"t3_{n}"}
        for n in range(500)
    ]
    tables = {
        "forum_comments": [
            row | {"subreddit": "a", "author": row["id"]} for row in existing_rows
        ],
        "dump_lines": [
            ("dumps/main/a_comments.zst", 0, '{"id":"7"}'),
            ("dumps/late/a_comments.zst", 0, '{"id":"late","link_id":"t3_8"}'),
        ],
        "wanted_ids": [("t1_7",), ("t3_8",)],
        "study_authors": [("t1_9", None)],
    }
    result_df = queries.load_into_prepared_dataset(
        spark, write_tables(tmp_path, tables)
    )
    first_load_matches = [("id", "t1_7")] * 2 + [
        ("link_id", "t1_8"),
        ("parent_id", "t1_8"),
        ("author", "t1_9"),
    ]
    expected = [(load_no, *match) for load_no in (1, 2) for match in first_load_matches]
    expected.append((2, "link_id", "t1_late"))
    assert_same_rows(result_df.select("load_no", "access", "id"), expected)
    assert sum_plan_metric(result_df, "Scan parquet", "numOutputRows") < 3 * len(
        existing_rows
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["short list", "long list"]
)
def test_lookup_returns_row_once_per_matching_key(spark, settings):
    rows = [("a", "a", "ash"), ("a", "a", "ash"), ("b", "", None), ("ash", None, "a")]
    df = make_df(spark, "id string, link_id string, author string", rows)
    ids_df = make_df(spark, "id string", [("a",), ("a",), ("",), (None,)])
    lookup_keys = {
        "id": ids_df,
        "link_id": ids_df,
        "author": make_df(spark, "id string", [("ash",), (None,)]),
    }
    with session_settings(spark, settings):
        expected = [(*rows[0], key) for key in lookup_keys] * 2 + [
            ("b", "", None, "link_id")
        ]
        assert_same_rows(lookups.lookup_by_keys(df, lookup_keys), expected)
        assert_same_rows(lookups.lookup_by_keys(df.limit(0), lookup_keys), [])


def test_upsert_rewrites_one_folder_and_preserves_clustering(prepared, tmp_path):
    folders_before = folders(prepared)
    recrawl_path = write_dump(tmp_path / "c_comments.zst", [{"id": "c25", "score": -1}])
    upsert_release(prepared, recrawl_path, "comments", "thin")
    assert (
        len(folders_before - folders(prepared))
        == len(folders(prepared) - folders_before)
        == 1
    )
    assert prepared.snapshot().table("comments").clustered
    assert_same_rows(
        prepared.read("comments").agg(F.count("*"), F.min("score")), [(200, -1)]
    )
    assert (
        json.loads(prepared.read("history").where("run_no = 2").first().command)[0]
        == "upsert"
    )


def test_lookup_prunes_files_and_includes_unindexed_rows(prepared, tmp_path):
    def count_rows_and_files(comment_id):
        result_df = lookup_by_key(prepared, "comments", "id", comment_id)
        return result_df.count(), len(result_df.inputFiles())

    build_key_index(prepared)
    assert (count_rows_and_files("t1_c7"), count_rows_and_files("unknown")) == (
        (1, 1),
        (0, 0),
    )
    load_dumps(
        prepared,
        write_dump(tmp_path / "e_comments.zst", [{"id": "c7"}]),
        "comments",
        "thin",
    )
    assert count_rows_and_files("t1_c7") == (2, 2)
    build_key_index(prepared)
    assert (count_rows_and_files("t1_c7"), count_rows_and_files("t1_b7")) == (
        (2, 2),
        (1, 1),
    )
    optimize_layout(prepared, force=True)
    assert count_rows_and_files("t1_c7") == (2, 1)


def test_numeric_community_name_is_bound_as_string_parameter(prepared, capsys):
    query = "SELECT 'n=' || count(*) * :k FROM comments WHERE subreddit = :name"
    assert (
        main(["sql", prepared.path, query, "--set", "name=1984", "--set", "k:json=2"])
        == 0
    )
    assert "n=100" in capsys.readouterr().out


def test_strftime_formats_known_directives_and_rejects_unknown(prepared):
    # 2021 began on a Friday, so its first week starts on 4 January.
    query = "SELECT strftime(:p, t) FROM VALUES (1609718399L), (1609718400L), (NULL) AS times(t)"
    expected = [("00 0 003 1609718399 %Y%",), ("01 1 004 1609718400 %Y%",), (None,)]
    assert_same_rows(run_sql(prepared, query, {"p": "%W %w %j %s %%Y%%"}), expected)
    for invalid_pattern in ("%Y-%Q", "50%"):
        with pytest.raises(PySparkException, match="unknown field"):
            run_sql(prepared, query, {"p": invalid_pattern}).collect()


def test_large_archives_get_separate_partitions_and_truncation_is_reported(
    spark, dataset, tmp_path, monkeypatch
):
    monkeypatch.setattr(dumps, "_MAX_HELD_BYTES", 100)
    paths = [
        str(
            write_dump(
                tmp_path / f"{n}_comments.zst", [str(i**3) for i in range(n * 2000)]
            )
        )
        for n in range(1, 7)
    ]
    partitioned_df = DumpFiles.find(spark, *paths).largest_first(6, 6)
    assert_same_rows(
        partitioned_df.select(F.spark_partition_id(), "file"),
        enumerate(reversed(paths)),
    )
    truncated_path = write_dump(
        tmp_path / "6_comments.zst", (tmp_path / "6_comments.zst").read_bytes()[:-9]
    )
    line_counts_df = (
        store_lines(dataset, DumpFiles.find(spark, *paths)).groupBy("file").count()
    )
    assert_same_rows(
        line_counts_df, [(path, n * 2000) for n, path in enumerate(paths[:-1], 1)]
    )
    reason = "the file ends before its last frame does"
    assert_same_rows(dataset.read("damaged_archives"), [(str(truncated_path), reason)])


def test_large_archive_is_opened_once(monkeypatch):
    monkeypatch.setattr(archives, "_KEPT_BYTES", 10)
    streams = [pa.BufferReader(pack(b"line\n" * 100))]
    assert (
        len(list(archives._decompress_archive("file", streams.pop, verify=False))) == 1
    )


@pytest.mark.parametrize("n_communities", [2, 1500])
def test_extract_time_range_is_pushed_down_to_scan(spark, prepared, n_communities):
    extract_requests = [(f"b{n or ''}", 1000, 2000) for n in range(n_communities)]
    scan_filter = extracts.build_scan_filter(
        make_df(spark, "subreddit string, start bigint, end bigint", extract_requests)
    )
    plan = (
        prepared.read("comments").where(scan_filter)._jdf.queryExecution().sparkPlan()
    )
    pushed_filters = plan.collectLeaves().head().metadata().apply("PushedFilters")
    assert (
        "LessThanOrEqual(created_utc,2000)" in pushed_filters
        and "(subreddit," in pushed_filters
    )


def test_promote_raw_is_idempotent(dataset, tmp_path):
    load_raw(
        dataset,
        write_dump(tmp_path / "a_comments.zst", [{"id": "x", "downs": "3"}, {"a": 1}]),
    )
    for _ in range(2):
        promote_raw(dataset, dataset, "thin", known_fields("downs"))
    assert_same_rows(dataset.read("comments").select("id", "downs"), [("t1_x", 3)])
    assert_same_rows(
        dataset.read("raw_quarantine"), [("a_comments.zst", '{"a": 1}', "missing_id")]
    )


def test_promoted_records_match_reference_implementation(spark, odd_dir):
    result_df = queries.promote_raw_records(spark, odd_dir)
    expected = []
    common_columns = "subreddit id author created_utc score subreddit_id retrieved_on"
    for kind, kind_columns in zip(KINDS, ("title selftext", "link_id parent_id body")):
        lines = brute_force.read_archive_lines(
            read_rows(odd_dir, "dump_archives"), kind
        )
        profile = Profile(
            "wanted", kind, known_fields(*common_columns.split(), *kind_columns.split())
        )
        for row in brute_force.parse_typed_rows((line for _, line in lines), profile):
            row |= {"kind": kind, "text": row[kind_columns.split()[-1]]}
            expected.append(tuple(map(row.get, result_df.columns)))
    assert_same_rows(result_df, expected)
