"""Tests for datasets and the jobs that maintain and read them."""

import math
import shutil
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import ParseException

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import OCTOBER_2020, make_df, read_rows
from threadloom import Dataset, analyze_dataset, optimize_layout, run_sql
from threadloom.errors import (
    ConcurrentWriteError,
    TableNotFoundError,
    ReadOnlyViolationError,
    Refused,
)
from threadloom.operators import lookups
from threadloom.sources.tables import read_forum
from threadloom.store import extracts, layout, queries
from threadloom.store.repair import deduplicate_table
from threadloom.store.statistics import register_in_catalog


def store(dataset, **tables):
    txn = dataset.change()
    for name, df in tables.items():
        txn.append(name, df)
    txn.commit()


def count_scanned_rows(df):
    """Run the query and return the number of rows output by the Parquet scan, before filtering."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def thin_comments(spark):
    return spark.range(80_000).selectExpr(
        "concat('c', id % 10) AS subreddit",
        "concat('u', hex(hash(id))) AS author",
        "concat('t1_', hex(xxhash64(id))) AS id",
        f"{OCTOBER_2020} + id * 300 AS created_utc",
    )


def test_commit_is_atomic_and_rejects_concurrent_write(spark, dataset):
    first_txn = dataset.change()
    second_txn = dataset.change()
    for txn in (first_txn, second_txn):
        txn.append("a", spark.range(2))
        txn.append("b", spark.range(3))
    assert dataset.snapshot().tables == {}
    first_txn.commit()
    with pytest.raises(ConcurrentWriteError):
        second_txn.commit()
    assert (dataset.read("a").count(), dataset.read("b").count()) == (2, 3)
    assert len(dataset.unused_folders()) == 2


def test_dataset_resolves_latest_version_and_can_be_copied(spark, dataset, tmp_path):
    store(dataset, a=spark.range(2))
    for version in range(2, 20):
        txn = dataset.change()
        txn.marks["n"] = version
        txn.commit()
        assert dataset.version() == version
    copy = Dataset(spark, shutil.copytree(tmp_path / "my dataset", tmp_path / "copy"))
    assert all("/copy/" in path for path in copy.read("a").inputFiles())


def test_optimize_layout_preserves_rows_and_enables_skipping(
    dataset, thin_comments, monkeypatch
):
    monkeypatch.setitem(layout._PARQUET_OPTIONS, "parquet.block.row.count.limit", 5_000)
    store(dataset, comments=thin_comments, history=thin_comments.limit(1))
    row = thin_comments.first()

    def measure_lookup_scans():
        df = dataset.read("comments")
        month_df = lookups.filter_by_month(df, "c3", 2020, 11)
        lookup_dfs = [
            month_df,
            lookups.filter_by_ids(df, [row.id]),
            lookups.filter_by_ids(df, [row.author], "author"),
        ]
        return [count_scanned_rows(lookup_df) for lookup_df in lookup_dfs]

    baseline = measure_lookup_scans()
    optimize_layout(dataset)
    assert all(
        after <= 5_000 < before
        for after, before in zip(measure_lookup_scans(), baseline)
    )
    assert dataset.read("comments").exceptAll(thin_comments).count() == 0
    assert (dataset.read("comments").count(), dataset.read("history").count()) == (
        80_000,
        1,
    )

    [folder] = dataset.snapshot().folders("comments")
    bloom_filter_columns = duckdb.sql(
        f"""SELECT DISTINCT path_in_schema FROM parquet_metadata('{folder[5:]}/*.parquet')
            WHERE bloom_filter_offset IS NOT NULL"""
    )
    assert_same_rows(bloom_filter_columns.fetchall(), [("author",), ("id",)])
    optimize_layout(dataset)
    assert dataset.version() == 2
    store(dataset, comments=thin_comments.limit(1))
    assert not dataset.snapshot().table("comments").clustered


def test_optimize_layout_compacts_loaded_files_table(spark, dataset, monkeypatch):
    monkeypatch.setattr(layout, "_MAX_LOG_FILES", 2)
    for _ in range(3):
        store(dataset, loaded_files=spark.range(2))
    optimize_layout(dataset)
    assert len(dataset.read("loaded_files").inputFiles()) == 1
    assert_same_rows(dataset.read("loaded_files"), [(0,), (1,)] * 3)


def test_optimize_layout_requires_existing_dataset(dataset):
    with pytest.raises(TableNotFoundError):
        optimize_layout(dataset)


@pytest.mark.parametrize("exact", [True, False])
def test_min_max_statistics_use_column_type_ordering(spark, dataset, exact):
    df = spark.sql(
        "VALUES (9, 9.5D, '', true), (10, 10.5D, NULL, NULL) AS t(n, x, s, b)"
    )
    store(dataset, comments=df)
    analyze_dataset(dataset, exact)
    assert_same_rows(
        dataset.read("statistics")
        .where(f"is_exact = {exact}")
        .drop("kind", "is_exact"),
        [
            ("n", 2, 0, 2, "9", "10"),
            ("x", 2, 0, 2, "9.5", "10.5"),
            ("s", 2, 1, 1, "", ""),
            ("b", 2, 1, 1, "true", "true"),
        ],
    )


def test_sql_binds_parameters_and_is_read_only(spark, dataset, tmp_path):
    store(dataset, comments=make_df(spark, "author string", [("ash",), ("' OR ''='",)]))
    query = "SELECT * FROM comments WHERE author = :name;"
    assert_same_rows(run_sql(dataset, query, {"name": "' OR ''='"}), [("' OR ''='",)])
    for statement in [
        "DROP VIEW comments",
        "INSERT INTO comments VALUES ('x')",
        "/* SELECT */ INSERT OVERWRITE comments SELECT 'x'",
        "WITH a AS (SELECT 'x') INSERT INTO comments SELECT * FROM a",
        "FROM comments INSERT INTO comments SELECT author",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/elsewhere' USING parquet SELECT 1",
        "EXECUTE IMMEDIATE 'DROP VIEW comments'",
        "SELECT (SELECT reflect('java.lang.System', 'lineSeparator'))",
        "SELECT TRANSFORM(author) USING 'true' FROM comments",
    ]:
        with pytest.raises(ReadOnlyViolationError):
            run_sql(dataset, statement)
    with pytest.raises(ParseException):
        run_sql(dataset, "SELECT 1; DROP VIEW comments")
    assert dataset.read("comments").count() == 2 and not spark.catalog.tableExists(
        "comments"
    )


def test_sql_formats_epoch_seconds_in_utc(spark, dataset):
    rows = [("a", 1640995199), ("a", 1640995200), ("a", None)]
    store(
        dataset,
        submissions=make_df(spark, "subreddit string, created_utc bigint", rows),
    )
    yearly_sql = """select strftime('%Y', created_utc, 'unixepoch') as year, count(*) from submissions
               group by year order by year"""
    assert_same_rows(
        run_sql(dataset, yearly_sql),
        [(None, 1), ("2021", 1), ("2022", 1)],
        ordered=True,
    )
    min_time_sql = (
        "select min(strftime('%Y-%m-%d %H:%M:%S', created_utc)) from submissions"
    )
    assert_same_rows(run_sql(dataset, min_time_sql), [("2021-12-31 23:59:59",)])


def test_catalog_registration_requires_optimized_layout(spark, dataset, thin_comments):
    store(dataset, comments=thin_comments.limit(7))
    with pytest.raises(Refused):
        register_in_catalog(dataset, "forum")
    optimize_layout(dataset)
    register_in_catalog(dataset, "forum")
    assert spark.table("forum.comments").count() == 7
    column_stats = dict(spark.sql("DESCRIBE EXTENDED forum.comments id").collect())
    assert column_stats["distinct_count"] == "7"


def test_deduplication_preserves_schema_and_is_idempotent(spark, dataset):
    rows = [("a", None), ("a", None), ("a", "x"), ("a", "X"), ("b", "x")]
    store(dataset, comments=make_df(spark, "id string, body string", rows))
    report_df = deduplicate_table(dataset, "comments")
    assert_same_rows(
        report_df,
        [("a", None, 2, 3), ("a", "x", 1, 3), ("a", "X", 1, 3), ("b", "x", 1, 1)],
    )
    assert {
        row.n_copies for row in deduplicate_table(dataset, "comments").collect()
    } == {1}
    assert_same_rows(dataset.read("comments"), rows[1:])


def test_export_writes_one_folder_per_extract_and_overwrites_on_rerun(
    spark, dataset, odd_dir
):
    submissions_df, comments_df = read_forum(spark, odd_dir)
    for request_id, month in [(1, 10), (2, 11)]:
        requests_df = make_df(
            spark, "month_requests", [(request_id, "harbor_talk", 2020, month, None)]
        )
        extracts.export_months(dataset, requests_df, submissions_df, comments_df)
    expected = {
        "comments": lookups.comments_in_month(comments_df, "harbor_talk", 2020, 11),
        "submissions": lookups.submissions_in_month(
            submissions_df, "harbor_talk", 2020, 11
        ),
    }
    for kind, df in expected.items():
        assert_same_rows(
            spark.read.parquet(extracts.get_extract_folder(dataset, 2, kind)), df
        )
        assert not Path(
            extracts.get_extract_folder(dataset, 1, kind).removeprefix("file:")
        ).exists()


def test_sample_is_stratified_and_keeps_complete_threads(
    spark, dataset, odd_dir, as_if_large
):
    posts = read_rows(odd_dir, "forum_submissions")
    comments = read_rows(odd_dir, "forum_comments")
    sample = extracts.sample_threads(
        dataset, *read_forum(spark, odd_dir), share=0.3
    ).collect()
    thread_counts = Counter(
        post["subreddit"] for post in brute_force.merge(posts).values()
    )
    assert Counter(row.subreddit for row in sample) == {
        community: (3 * n + 9) // 10 for community, n in thread_counts.items()
    }
    comment_counts = Counter(comment["link_id"] for comment in comments)
    assert all(row.n_comment_rows == comment_counts[row.id] for row in sample)
    ids = {row.id for row in sample}
    for kind, rows, key in [
        ("submissions", posts, "id"),
        ("comments", comments, "link_id"),
    ]:
        assert_same_rows(
            dataset.read(kind), [row.values() for row in rows if row[key] in ids]
        )


def test_sampling_is_deterministic_per_seed_and_uniform(spark, data_dir):
    threads_df = spark.range(5000).selectExpr("string(id) AS id", "'c' AS subreddit")

    def sample_ids(df, seed):
        return {
            int(row.id)
            for row in extracts.select_thread_sample(df, 0.1, seed).collect()
        }

    ids = sample_ids(threads_df, 1)
    assert (
        ids
        == sample_ids(threads_df.repartition(3).orderBy("id"), 1)
        != sample_ids(threads_df, 2)
    )
    assert len(ids) == 500
    assert all(70 < n < 130 for n in Counter(id // 1000 for id in ids).values())

    posts = brute_force.merge(read_rows(data_dir, "forum_submissions"))
    thread_counts = Counter(post["subreddit"] for post in posts.values())
    sample_counts = Counter(
        row.subreddit for row in queries.sample_threads(spark, data_dir).collect()
    )
    assert sample_counts == {
        community: math.ceil(n / 10) for community, n in thread_counts.items()
    }
