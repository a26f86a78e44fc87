"""Tests for streaming queries with late data, duplicate delivery, restarts and crashes."""

import json
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows
from tests.conftest import session_settings
from tests.samples import make_arrow_table, pack, records, write_dump
from threadloom import run_sql
from threadloom.errors import JobCancelledError
from threadloom.sources.tables import SCHEMAS
from threadloom.store.dataset import Transaction
from threadloom.streaming import batches, counts, replies, sessions, versions
from threadloom.streaming.watching import ingest_new_files


class StreamSource:
    """File-based streaming source for one input table, which tests write to one batch at a time."""

    def __init__(self, spark, folder, table, **options):
        self.folder, self.table = folder / table, table
        self.folder.mkdir()
        reader = spark.readStream.schema(SCHEMAS[table]).options(**options)
        self.stream = reader.parquet(str(self.folder))

    def deliver(self, *rows):
        index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{index}.parquet"
        )


def make_comment(id, ts, author="ash", link_id="t3_a"):
    return {
        "id": id,
        "created_utc": ts,
        "author": author,
        "link_id": link_id,
        "subreddit": "c",
    }


def crash_at_next_commit(monkeypatch, after: bool):
    original_commit = Transaction.commit

    def crash(txn):
        monkeypatch.setattr(Transaction, "commit", original_commit)
        if after:
            original_commit(txn)
        raise JobCancelledError

    monkeypatch.setattr(Transaction, "commit", crash)


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the commit", "after the commit"]
)
def test_crash_recovery_does_not_double_count(
    spark, dataset, tmp_path, monkeypatch, after
):
    source = StreamSource(spark, tmp_path, "forum_comments")

    def run():
        counts.track_daily_activity(
            source.stream, dataset, tmp_path / "progress"
        ).awaitTermination()

    source.deliver(make_comment("1", 0), make_comment("1", 0))
    run()
    source.deliver(make_comment("1", 5), make_comment("2", 86399, link_id="t3_b"))
    crash_at_next_commit(monkeypatch, after)
    with pytest.raises(StreamingQueryException):
        run()
    source.deliver(make_comment("2", 9, link_id=None))
    run()
    assert_same_rows(counts.DAILY_ACTIVITY.read(dataset).drop("day"), [("c", 5, 2, 2)])
    query_id = json.loads((tmp_path / "progress" / "metadata").read_text())["id"]
    assert dataset.snapshot().marks == {f"last batch of stream {query_id}": 2}


def test_late_comment_merges_two_stored_sessions(spark, dataset, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "_MAX_PENDING_BATCHES", 1)
    source = StreamSource(spark, tmp_path, "forum_comments")

    def run():
        query = sessions.track_author_sessions(
            source.stream, dataset, tmp_path / "progress"
        )
        query.awaitTermination()
        return run_sql(dataset, "SELECT * FROM author_sessions")

    source.deliver(
        make_comment("1", 0),
        make_comment("2", 3600),
        make_comment("3", 5401),
        make_comment("4", 1, "[deleted]"),
    )
    assert_same_rows(
        run(), [("ash", 0, 0, 1), ("ash", 3600, 3600, 1), ("ash", 5401, 5401, 1)]
    )
    source.deliver(make_comment("5", 1800), make_comment("1", 0))
    assert_same_rows(run(), [("ash", 0, 3600, 3), ("ash", 5401, 5401, 1)])


def test_small_upserts_do_not_rewrite_large_table(spark, dataset, monkeypatch):
    monkeypatch.setattr(batches, "_MAX_PENDING_BATCHES", 2)
    totals = batches.IncrementalTable(
        "totals",
        "id bigint, n bigint",
        lambda df: df.groupBy("id").sum("n").toDF("id", "n"),
    )
    txn, table_states = dataset.change(), []
    for size in (20, 20, 1, 2):
        totals.upsert(txn, spark.range(size).selectExpr("id", "1L AS n"))
        table_states.append(txn.tables.get("totals"))
    assert table_states[1] == table_states[3] and txn.count(totals.updates) == 2
    assert_same_rows(
        totals.read(txn), [(0, 4), (1, 3), *((id, 2) for id in range(2, 20))]
    )


def test_counts_comments_arriving_long_before_submission(spark, dataset, tmp_path):
    posts, comments = (
        StreamSource(spark, tmp_path, f"forum_{kind}")
        for kind in ("submissions", "comments")
    )

    def run():
        checkpoint = tmp_path / "progress"
        query = replies.track_first_hour_replies(
            posts.stream, comments.stream, dataset, checkpoint
        )
        query.awaitTermination()
        return replies.FIRST_HOUR_REPLIES.read(dataset)

    comments.deliver(
        make_comment("1", 3700), make_comment("early", 99), make_comment("late", 3701)
    )
    assert run().count() == 0
    comments.deliver(make_comment("far away", 10**6))
    assert run().count() == 0
    posts.deliver({"id": "t3_a", "created_utc": 100})
    assert_same_rows(run(), [("t3_a", 100, 1, 3600)])
    comments.deliver(make_comment("1", 100), make_comment("2", 100))
    assert_same_rows(run(), [("t3_a", 100, 2, 0)])


def run_reply_stream(spark, dataset, folder, post_rows, comment_rows):
    posts, comments = (
        StreamSource(spark, folder, f"forum_{kind}")
        for kind in ("submissions", "comments")
    )
    posts.deliver(*({"id": id, "created_utc": ts} for id, ts in post_rows))
    comments.deliver(*comment_rows)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        checkpoint = folder / "progress"
        query = replies.track_first_hour_replies(
            posts.stream, comments.stream, dataset, checkpoint
        )
        query.awaitTermination()
    return query


def test_reply_stream_keeps_state_small_and_writes_no_changelog(
    spark, dataset, tmp_path
):
    posts = [(f"t3_{hour}", 3600 * hour + 5) for hour in range(48)]
    query = run_reply_stream(spark, dataset, tmp_path, posts, [])
    state_operators = {op.operatorName: op for op in query.lastProgress.stateOperators}
    assert 0 < state_operators["symmetricHashJoin"].numRowsUpdated < 5 * len(posts)
    assert not list((tmp_path / "progress").rglob("*.changelog"))


def test_first_hour_window_handles_boundaries_nulls_and_duplicates(
    spark, dataset, tmp_path
):
    times = [3600 * hour + second for hour in range(-13, 14) for second in (-1, 0, 1)]
    times += [-(2**63), 2**63 - 2, 2**63 - 1]
    posts = [("t3_a", ts) for ts in (*times, None)] + [(None, 0)]
    # Each comment id appears with two different timestamps.
    events = [(str(n // 2), ts) for n, ts in enumerate(times)]
    comments = [
        make_comment(*event) for event in (*events, ("untimed", None), (None, 0))
    ]
    comments.append(make_comment("no thread", 0, link_id=None))
    run_reply_stream(spark, dataset, tmp_path, posts * 2, comments * 2)
    expected = [
        (
            "t3_a",
            ts,
            len({id for id, reply_ts in events if 0 <= reply_ts - ts <= 3600}),
            0,
        )
        for ts in times
    ]
    assert_same_rows(replies.FIRST_HOUR_REPLIES.read(dataset), expected)


def test_reply_state_reads_per_batch_do_not_grow_with_history(spark, dataset, tmp_path):
    posts, comments = (
        StreamSource(spark, tmp_path, f"forum_{kind}", maxFilesPerTrigger=1)
        for kind in ("submissions", "comments")
    )
    # Every batch spans the full time range, so earlier batches cannot be pruned by event time.
    rng, expected = Random(0), []
    for batch in range(20):
        threads = {f"t3_{batch}_{n}": rng.randrange(10**9) for n in range(30)}
        posts.deliver(*({"id": id, "created_utc": ts} for id, ts in threads.items()))
        comments.deliver(
            *(
                make_comment(f"re {id}", ts + 9, link_id=id)
                for id, ts in threads.items()
            )
        )
        expected += ((id, ts, 1, 9) for id, ts in threads.items())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        checkpoint = tmp_path / "progress"
        query = replies.track_first_hour_replies(
            posts.stream, comments.stream, dataset, checkpoint
        )
        query.awaitTermination()

    assert_same_rows(replies.FIRST_HOUR_REPLIES.read(dataset), expected)
    for metric in "rocksdbGetCount", "rocksdbTotalBytesReadThroughIterator":
        reads = [
            sum(op.customMetrics[metric] for op in batch.stateOperators)
            for batch in query.recentProgress
        ]
        assert len(reads) == 20 and max(reads[-5:]) <= 1.5 * max(reads[:5])


def test_older_crawl_does_not_overwrite_newer_version(spark, dataset, tmp_path):
    source = StreamSource(spark, tmp_path, "dump_lines")
    query = versions.track_latest_versions(
        source.stream, dataset, tmp_path / "progress", "0 seconds"
    )
    lines = [
        '{"id":"a","retrieved_on":2}',
        '{"id":"a","retrieved_on":1,"score":5}',
        "{cut off",
    ]
    try:
        for line_no, line in enumerate(lines):
            source.deliver(("a_submissions.zst", line_no, line))
            query.processAllAvailable()
    finally:
        query.stop()
    latest_df = versions.LATEST_SUBMISSIONS.read(dataset).select(
        "id", "score", "n_records"
    )
    assert_same_rows(latest_df, [("t3_a", None, 2)])
    assert_same_rows(
        dataset.read("quarantine"), [("a_submissions.zst", 2, "{cut off", "malformed")]
    )


def test_invalid_lines_are_quarantined_and_excluded_from_yearly_counts(
    spark, dataset, tmp_path
):
    source = StreamSource(spark, tmp_path, "dump_lines")
    source.deliver(
        ("a_submissions.zst", 0, '{"author":"ash"}'),
        ("a_submissions.zst", 1, '{"id":1}'),
    )
    counts.track_yearly_activity(
        source.stream, dataset, tmp_path / "progress"
    ).awaitTermination()
    assert_same_rows(counts.YEARLY_ACTIVITY.read(dataset), [(None, None, 1, 0)])
    assert_same_rows(
        dataset.read("quarantine").select("line_no", "reason"), [(0, "missing_id")]
    )


def test_new_files_are_ingested_exactly_once(dataset, tmp_path, monkeypatch):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()

    def run():
        unnormalized_path = f"{input_dir}/../{input_dir.name}//"
        return ingest_new_files(
            unnormalized_path, dataset, "comments", tmp_path / "progress", "thin", 2
        )

    assert run() == 0
    for name in ("a", "b 100%", "_hidden"):
        write_dump(input_dir / "vol1" / f"{name}_comments.zst", records(name, 2))
    write_dump(input_dir / "vol1" / "a_submissions.zst", records("other kind", 1))
    assert run() == 3

    # Synthetic corruption: a non-JSON line, an empty file and a truncated file.
    write_dump(input_dir / "vol2" / "c_comments.zst", [*records("c", 2), "oops"])
    write_dump(input_dir / "vol2" / "empty_comments.zst", b"")
    write_dump(input_dir / "vol2" / "cut_comments.zst", pack(b'{"id":"x"}\n')[:-1])
    crash_at_next_commit(monkeypatch, after=True)
    with pytest.raises(JobCancelledError):
        run()
    run()

    counts_df = dataset.read("comments").groupBy("subreddit").count()
    assert_same_rows(counts_df, [(name, 2) for name in ("a", "b 100%", "_hidden", "c")])
    assert (
        dataset.read("quarantine").count(),
        dataset.read("damaged_archives").count(),
    ) == (1, 2)
    version = dataset.version()
    assert run() == 0 and dataset.version() == version


def test_state_store_defaults_to_rocksdb(spark, dataset, tmp_path):
    source = StreamSource(spark, tmp_path, "forum_comments")
    source.deliver(make_comment("1", 5))
    query = counts.track_daily_activity(source.stream, dataset, tmp_path / "progress")
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
