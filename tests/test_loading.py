"""Test loading real zstd files into datasets, with synthetic bad lines and corrupt files."""

import json
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import make_df, pack, read_rows, records, write_dump
from threadloom import (
    ArchiveTable,
    Dataset,
    Field,
    LineTable,
    Profile,
    build_dataset,
    build_study_dataset,
    load_communities,
    load_dumps,
    load_in_batches,
    load_raw,
    open_forum,
    upsert_release,
)
from threadloom.errors import (
    MissingDump,
    ProfileMismatchError,
    JobCancelledError,
    UnexpectedDumpError,
)
from threadloom.functions.paths import KINDS
from threadloom.graph.trees import reply_edges
from threadloom.ingest import queries
from threadloom.ingest.loading import quarantine_bad_lines
from threadloom.operators.threads import thread_comments
from threadloom.profiles import get_profile

NAMES = ["_under", "007", "kites", "tea_club", "x_comments"]


@pytest.fixture
def release(tmp_path) -> Path:
    """Write a release with two submissions and three comments for each of five communities."""
    release_dir = tmp_path / "release"
    for name in NAMES:
        write_dump(
            release_dir / "vol1" / f"{name}_submissions.zst",
            records(name, 2, title="Hello"),
        )
        write_dump(
            release_dir / "vol2" / f"{name}_comments.zst",
            records(name, 3, link_id=f"t3_{name}0"),
        )
    return release_dir


def column(df, name):
    return sorted(row[0] for row in df.select(name).collect())


def stop(_):
    raise JobCancelledError


def test_load_writes_records_quarantine_and_history(dataset, tmp_path):
    readable = write_dump(
        tmp_path / "a_comments.zst", ["{oops", *records("b", 2), "", '{"score":1}']
    )
    bad_encoding = write_dump(
        tmp_path / "b_comments.zst", pack(b'{"id":"\xff"}\n{"id":"z"}')
    )
    truncated = write_dump(
        tmp_path / "c_comments.zst", pack(b'{"id":"lost"}\n') + b"\x28\xb5"
    )
    pattern = f"{tmp_path}/*_comments.zst"

    result = load_dumps(dataset, pattern, "comments")

    assert (result.n_rows, result.n_bad_lines, result.n_damaged_archives) == (3, 4, 1)
    stored = dataset.read("comments").select("id", "subreddit")
    assert_same_rows(stored, [("t1_b0", "b"), ("t1_b1", "b"), ("t1_z", None)])
    assert_same_rows(
        dataset.read("quarantine"),
        [
            (str(readable), 0, "{oops", "malformed"),
            (str(readable), 3, "", "blank"),
            (str(readable), 4, '{"score":1}', "missing_id"),
            (str(bad_encoding), 0, '{"id":"�"}', "bad_encoding"),
        ],
    )
    assert column(dataset.read("damaged_archives"), "file") == [str(truncated)]

    load_dumps(dataset, pattern, "comments")
    first, second = dataset.read("history").orderBy("run_no").collect()
    assert json.loads(second.command) == [pattern, "--comments"]
    assert (first.table_rows, second.table_rows, dataset.read("comments").count()) == (
        3,
        6,
        6,
    )
    assert first.time <= second.time


def test_rejected_loads_write_nothing(dataset, release, tmp_path):
    write_dump(release / "notes.zst", ["{}"])
    with pytest.raises(MissingDump):
        load_dumps(
            dataset, [release / "vol2", release / "gone_comments.zst"], "comments"
        )
    with pytest.raises(UnexpectedDumpError, match="007_submissions.zst"):
        load_dumps(dataset, release, "comments")
    with pytest.raises(UnexpectedDumpError, match="notes.zst"):
        load_in_batches(dataset, release / "**")
    with pytest.raises(MissingDump, match="Kites"):
        load_communities(dataset, release, "kites Kites", "comments", part=":1")
    assert not (tmp_path / "my dataset").exists()


def test_rejected_and_failed_loads_leave_dataset_unchanged(dataset, release):
    load_dumps(dataset, release / "vol2", "comments", "thin")
    with pytest.raises(ProfileMismatchError):
        load_dumps(dataset, release / "vol2", "comments", "full")
    failing_profile = Profile(
        "failing", "submissions", [Field("id", expression="string(raise_error(file))")]
    )
    with pytest.raises(PySparkException):
        load_dumps(dataset, release / "vol1", "submissions", failing_profile)
    assert dataset.version() == 1
    assert column(dataset.read("history"), "table_rows") == [15]


def test_shards_load_each_community_exactly_once(dataset, release):
    names = [*NAMES[:3], NAMES[0]]
    loads = [
        load_communities(dataset, release, names, "comments", part=f"{n}::2")
        for n in (0, 1)
    ]
    assert [load.n_rows for load in loads] == [6, 3]
    assert column(dataset.read("comments"), "subreddit") == sorted(NAMES[:3] * 3)
    assert dataset.read("history").count() == 2


def test_raw_tables_preserve_lines_across_sessions(spark, dataset, tmp_path):
    lines = [' {"author": 5,  "created_utc": "12.0"}\r', "{}"]
    write_dump(tmp_path / "a_b_comments.zst", [*lines, "[]"])
    load_raw(dataset, tmp_path)
    reopened = Dataset(spark.newSession(), dataset.path)
    expected = [("a_b", 12, "5", lines[0]), ("a_b", None, None, "{}")]
    assert_same_rows(reopened.read("raw_comments"), expected)
    assert reopened.read("raw_submissions").count() == 0


def test_cancelled_load_resumes_without_rereading_committed_files(
    spark, dataset, release
):
    seen_batches = []

    def cancel_on_third_batch(batch):
        seen_batches.append((batch.kind, batch.n_rows))
        if len(seen_batches) == 3:
            raise JobCancelledError

    with pytest.raises(JobCancelledError):
        load_in_batches(
            dataset, release, batch_size=3, before_commit=cancel_on_third_batch
        )
    assert seen_batches == [("comments", 9), ("comments", 6), ("submissions", 6)]
    assert dataset.read("submissions").count() == 0
    # Rows and loaded_files entries for both submission batches were written but not committed.
    assert len(dataset.unused_folders()) == 4

    for path in (release / "vol2").iterdir():
        path.write_bytes(b"would be reported as damaged if it were read again")
    resumed = load_in_batches(Dataset(spark, dataset.path), release, batch_size=3)

    assert (resumed.n_files_loaded, resumed.n_files_skipped) == (5, 5)
    assert column(dataset.read("submissions"), "id") == sorted(
        f"{c}{n}" for c in NAMES for n in (0, 1)
    )
    assert (
        dataset.read("comments").count(),
        dataset.read("damaged_archives").count(),
    ) == (15, 0)
    assert column(dataset.read("loaded_files"), "file") == sorted(
        map(str, release.rglob("*.zst"))
    )
    version = dataset.version()
    assert load_in_batches(dataset, release).n_files_skipped == 10
    assert dataset.version() == version


@pytest.mark.parametrize("batch_size, sizes", [(1, [1, 1, 1, 1, 0]), (3, [3, 1])])
@pytest.mark.parametrize("form", [ArchiveTable, LineTable])
def test_archive_and_line_tables_load_in_batches(
    spark, dataset, form, batch_size, sizes
):
    texts = {f"{name}_comments.zst": json.dumps({"id": name}) for name in "abcd"}
    files = [*texts, "empty_comments.zst"]
    if form is ArchiveTable:
        payloads = [(file, 0, pack(texts.get(file, "").encode())) for file in files]
        dumps = ArchiveTable(make_df(spark, "dump_archives", payloads))
    else:
        lines = make_df(
            spark, "dump_lines", [(file, 0, text) for file, text in texts.items()]
        )
        dumps = LineTable(
            lines, make_df(spark, "dump_files", [(file, 1, 0) for file in files])
        )
    assert [
        batch.n_rows for batch in load_in_batches(dataset, dumps, batch_size).batches
    ] == sizes
    assert column(dataset.read("comments"), "id") == list("abcd")
    assert column(dataset.read("loaded_files"), "file") == files


def test_only_successful_builds_are_published(dataset, release):
    assert build_study_dataset(dataset, release, "kites\tgone kites", "thin") == [
        ("gone", "submissions"),
        ("gone", "comments"),
    ]
    assert dataset.unused_folders() == []
    with pytest.raises(JobCancelledError):
        build_dataset(dataset, release, audit=stop)
    with pytest.raises(MissingDump):
        build_dataset(dataset, release / "mistyped*")
    published = dataset.snapshot()
    assert column(published.read("comments"), "subreddit") == ["kites"] * 3
    assert (
        published.table("comments").clustered
        and published.read("statistics").count() == 14
    )

    with pytest.raises(PySparkException, match="parent_id"):
        reply_edges(published.read("comments"))

    build_dataset(dataset, release / "*" / "007_*", "wide")
    assert dataset.version() == 2
    assert dataset.read("loaded_files").count() == 2
    joined = thread_comments(*open_forum(dataset)).select("id", "post_title")
    assert_same_rows(joined, [(f"t1_007{n}", "Hello") for n in range(3)])
    assert published.read("comments").count() == 3


def test_upsert_release_updates_and_inserts_idempotently(dataset, tmp_path):
    old_dump = write_dump(tmp_path / "old" / "a_comments.zst", records("a", 2) * 2)
    updates = [
        {"id": "a0", "score": 9, "retrieved_on": 2},
        {"id": "a0", "score": 8, "retrieved_on": 1},
        {"id": "new", "score": 1},
        {"id": "new", "score": 2},
        "{oops",
    ]
    new_dump = write_dump(tmp_path / "new" / "a_comments.zst", updates)
    other_dump = write_dump(tmp_path / "old" / "b_comments.zst", records("b", 1))
    [untouched_file] = (
        load_dumps(dataset, other_dump, "comments").records.read().inputFiles()
    )
    load_dumps(dataset, old_dump, "comments")
    expected = [("t1_a0", 9, None), ("t1_new", 2, None), *[("t1_a1", 1, "author1")] * 2]
    for _ in range(2):
        upsert_release(dataset, new_dump, "comments")
        merged = dataset.read("comments").select("id", "score", "author")
        assert_same_rows(merged, [*expected, ("t1_b0", 0, "author0")])
        assert (
            untouched_file in merged.inputFiles()
            and dataset.read("quarantine").count() == 1
        )
    assert (
        dataset.snapshot(2).count("comments"),
        dataset.snapshot().count("comments"),
    ) == (5, 5)
    active_files = [unquote(file).replace(":///", ":/") for file in merged.inputFiles()]
    unused_dirs = dataset.unused_folders()
    assert unused_dirs and not any(
        file.startswith(tuple(unused_dirs)) for file in active_files
    )


def test_quarantine_stores_bad_lines_and_returns_valid_lines(spark, dataset):
    lines = [("f", 0, "nope"), ("f", 1, '{"id":1}')]
    assert_same_rows(
        quarantine_bad_lines(dataset, make_df(spark, "dump_lines", lines)), lines[1:]
    )
    assert_same_rows(dataset.read("quarantine"), [("f", 0, "nope", "malformed")])


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_archive_queries_match_reference_reader(spark, request, tables):
    table_dir = request.getfixturevalue(tables)
    archives = read_rows(table_dir, "dump_archives")
    raw_rows = []
    typed_rows = []
    for kind in KINDS:
        lines = brute_force.read_archive_lines(archives, kind)
        for file, line in lines:
            if (record := brute_force.parse_object(line)) is not None:
                time = brute_force.coerce_value(record.get("created_utc"), "bigint")
                raw_rows.append(
                    (
                        kind,
                        Path(file).name.rpartition("_")[0],
                        time,
                        record.get("author"),
                        line,
                    )
                )
        for row in brute_force.parse_typed_rows(
            (line for _, line in lines), get_profile("full", kind)
        ):
            typed_rows.append(
                {**row, "kind": kind, "text": row.get("body", row.get("selftext"))}
            )
    assert_same_rows(queries.load_raw_records(spark, table_dir), raw_rows)
    result = queries.build_full_dataset(spark, table_dir)
    assert_same_rows(
        result, [tuple(map(row.get, result.columns)) for row in typed_rows]
    )


def test_load_history_records_table_row_count_after_each_load(spark, odd_dir):
    listed_files = {row["file"] for row in read_rows(odd_dir, "dump_files")}

    def count_records(subdir, kind):
        lines = [
            row["line"]
            for row in read_rows(odd_dir, "dump_lines")
            if row["file"] in listed_files
            and Path(row["file"]).match(f"dumps/{subdir}/*/*_{kind}.zst")
        ]
        return len(brute_force.parse_typed_rows(lines, get_profile("full", kind)))

    extra_command = '["dumps/extra/*/*_comments.zst","--comments"]'
    assert_same_rows(
        queries.record_load_history(spark, odd_dir).drop("time"),
        [
            (1, '["dumps/*/*/*_submissions.zst"]', count_records("*", "submissions")),
            (2, extra_command, count_records("extra", "comments")),
            (3, extra_command, 2 * count_records("extra", "comments")),
        ],
    )
