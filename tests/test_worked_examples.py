"""Query tests with hand-computed results for ties, nulls and boundaries. All rows are synthetic."""

import json
from datetime import date

import pytest

from tests.comparing import assert_same_rows, discover_queries
from tests.samples import write_tables

QUERIES = discover_queries("ingest", "store", "operators", "graph")
DAY, YEAR_1971 = 86_400, 365 * 86_400


def rows(columns, *values):
    return [
        {"id": f"row{n}", **dict(zip(columns.split(), row))}
        for n, row in enumerate(values)
    ]


def lines(file, *records):
    return [
        (file, line_no, json.dumps(record)) for line_no, record in enumerate(records)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, posts=(), comments=(), dump_lines=()):
        tables = {
            "forum_submissions": posts,
            "forum_comments": comments,
            "dump_lines": dump_lines,
        }
        return QUERIES[name](spark, write_tables(tmp_path, tables))

    return run_query


def test_author_scores(run):
    scores = [
        ("a", "x", 1),
        ("a", "x", 2),
        ("a", "x", None),
        ("a", "X", None),
        ("a", None, 9),
    ]
    result_df = run(
        "author_scores",
        comments=rows("subreddit author score", *scores, (None, "x", 20)),
    )
    expected = [
        ("a", None, 1, 9.0),
        ("a", "x", 3, 1.5),
        ("a", "X", 1, None),
        (None, "x", 1, 20.0),
    ]
    assert_same_rows(result_df, expected, ordered=True)


def test_activity_span(run):
    posts = rows(
        "subreddit created_utc", ("a", -1), ("a", DAY - 1), ("b", None), (None, DAY)
    )
    expected = [("1970-01-02", "1970-01-02", None), ("1969-12-31", "1970-01-01", "a")]
    assert_same_rows(
        run("activity_span", posts), [*expected, (None, None, "b")], ordered=True
    )


def test_resolve_parents(run):
    posts = rows("id author created_utc", ("p", "a", 9), ("p", "b", 1))
    comments = rows(
        "id parent_id author created_utc", ("p", None, "z", 99), *[("c", "p")] * 2
    )
    comments += rows("id parent_id author", ("self", "self", "s"), ("lost", "P"))
    result_df = run("resolve_parents", posts, comments).drop(
        "parent_id", "subreddit", "author", "created_utc"
    )
    expected = [("c", "submissions", "b", 9)] * 2 + [("self", "comments", "s", None)]
    assert_same_rows(
        result_df, [*expected, ("p", None, None, None), ("lost", None, None, None)]
    )


def test_thread_summary(run):
    posts = rows("id subreddit created_utc", ("p", "a", 100), ("quiet", "a", 5))
    comments = rows(
        "id link_id parent_id author created_utc score",
        ("c2", "p", "p", "x", 90, 7),
        ("c1", "p", "c2", "x", 130, 1),
        ("c1", "p", None, None, None, 7),
        ("c0", "p", "p", "[deleted]", None, None),
    )
    expected = [
        ("p", "a", 3, 2, 1, -10, 30, "c1"),
        ("quiet", "a", 0, 0, 0, None, None, None),
    ]
    assert_same_rows(run("thread_summary", posts, comments), expected)


def test_reply_latency(run):
    replies = [("a", "p", timestamp) for timestamp in (99, 100, 110, 120, 170, None)]
    comments = rows(
        "subreddit parent_id created_utc",
        *replies,
        (None, "p", 500),
        ("a", "row1", 103),
    )
    result_df = run("reply_latency", rows("id created_utc", ("p", 100)), comments)
    assert_same_rows(
        result_df,
        [("a", "submissions", 4, 25.0, 10, 70), ("a", "comments", 1, 3.0, 3, 3)],
    )


def test_coverage_gaps(run):
    # Four empty days are below the gap threshold. The 28-day lookback from day 31 starts on day 3.
    events = [("a", day * DAY) for day in (2, 3, 3, 8, 13, 18, 23, 28, 30, 36)]
    result_df = run(
        "coverage_gaps",
        comments=rows("subreddit created_utc", *events, (None, 33 * DAY)),
    )
    assert_same_rows(
        result_df, [("comments", "a", date(1970, 2, 1), date(1970, 2, 5), 5, 8)]
    )


def test_activity_bursts(run):
    # 112 rows 28 days earlier give a baseline of 4, so 20 rows exactly meet the 5x threshold.
    row_counts = {
        ("a", 0, None): 112,
        ("a", 28 * DAY, "u"): 10,
        ("a", 28 * DAY, "t"): 10,
    }
    row_counts |= {("b", 0, "t"): 19, ("c", 0, "t"): 113, ("c", 28 * DAY, "t"): 20}
    comments = rows(
        "subreddit created_utc link_id",
        *(k for k, n in row_counts.items() for _ in range(n)),
    )
    expected = [
        ("a", date(1970, 1, 1), 112, 0.0, None),
        ("a", date(1970, 1, 29), 20, 4.0, "t"),
        ("c", date(1970, 1, 1), 113, 0.0, "t"),
    ]
    assert_same_rows(run("activity_bursts", comments=comments), expected)


def test_author_migration(run):
    tied_rows = [
        ("tied", "b", 0),
        ("tied", "a", YEAR_1971 - 1),
        ("tied", "b", YEAR_1971),
    ]
    non_migrating_rows = [
        ("stays", "a", 0),
        ("stays", "a", YEAR_1971),
        ("pause", "a", 0),
        ("pause", "b", 2 * YEAR_1971),
    ]
    deleted_author_rows = [("[deleted]", "a", 0), ("[deleted]", "b", YEAR_1971)]
    comments = rows(
        "author subreddit created_utc",
        *tied_rows,
        *non_migrating_rows,
        *deleted_author_rows,
    )
    assert_same_rows(
        run("author_migration", comments=comments), [("1971", "a", "b", 1, 1 / 3)]
    )


def test_participation_inequality(run):
    skewed_rows = [("a", author) for author in ("x", "x", "x", "y", "[deleted]", None)]
    comments = rows(
        "subreddit author", *skewed_rows, *(("b", str(n)) for n in range(101))
    )
    expected = [("a", 2, 4, 0.25, 0.75), ("b", 101, 101, 0.0, 2 / 101)]
    assert_same_rows(run("participation_inequality", comments=comments), expected)


def test_author_triangles(run):
    replies = [
        ("1", "p", "b"),
        ("2", "1", "c"),
        ("3", "2", "a"),
        ("4", "3", "c"),
        ("5", "p", "d"),
    ]
    comments = rows(
        "id parent_id author", *replies, ("6", "5", "d"), ("7", "5", "[deleted]")
    )
    expected = [
        ("a", 3, 1, 1 / 3),
        ("b", 2, 1, 1.0),
        ("c", 2, 1, 1.0),
        ("d", 1, 0, 0.0),
    ]
    assert_same_rows(
        run("author_triangles", rows("id author", ("p", "a")), comments), expected
    )


def test_release_diff(run):
    posts = rows(
        "id score title",
        ("t3_same", 1),
        ("t3_same", 5),
        ("t3_edit", 1, ""),
        ("t3_old", 1),
    )
    first_dump = [
        {"id": "same", "score": "1", "retrieved_on": 0},
        {"id": "new", "score": 1},
    ]
    second_dump = [
        {"id": "same", "score": 2},
        {"id": "new", "score": 2.0},
        {"id": "edit", "score": 1},
    ]
    release = lines("a_submissions.zst", *first_dump) + lines(
        "b_submissions.zst", *second_dump
    )
    expected = [
        ("t3_same", "unchanged", 5, 1),
        ("t3_edit", "changed", 1, 1),
        ("t3_new", "added", None, 2),
    ]
    assert_same_rows(
        run("release_diff", posts, dump_lines=release).drop("subreddit"), expected
    )


def test_misfiled_records(run):
    records = [{"id": "1", "subreddit": name} for name in ("a_b", None, "A_b", "A_b")]
    result_df = run(
        "misfiled_records",
        dump_lines=lines("x/a_b_comments.zst", *records, {"subreddit": "c"}),
    )
    assert_same_rows(result_df, [("x/a_b_comments.zst", "a_b", "A_b", 2, 2)])


def test_export_thread_transcripts(run):
    replies = [
        ("b", "p", 5),
        ("a", "p", 5),
        ("late", "p", None),
        ("under", "a", 9),
        ("p", "b", 0),
    ]
    comments = rows(
        "id parent_id created_utc",
        *replies,
        ("loop", "loop"),
        ("x", "loop"),
        ("o", "?"),
    )
    result_df = run("export_thread_transcripts", rows("id", ("p",)), comments)
    thread = [("p", 0), ("a", 1), ("under", 2), ("b", 1), ("p", 2), ("late", 1)]
    expected = [
        (item_id, "p", position, depth)
        for position, (item_id, depth) in enumerate(thread)
    ]
    assert_same_rows(
        result_df.select("id", "root_id", "position", "depth"),
        [*expected, ("o", "o", 0, 0)],
    )


def test_coordinated_authors(run):
    threads = {
        "busy": [
            ("x", 0),
            ("x", 1),
            ("y", 301),
            ("z", 302),
            ("[deleted]", 0),
            ("w", 9000),
        ],
        "early": [("x", -299), ("y", -599), ("z", 299), ("[deleted]", -299)],
        "apart": [("x", 0), ("y", 301), ("z", 301), (None, 0)],
        "untimed": [("x", None), ("y", 0)],
        None: [("x", 0), ("y", 0)],
    }
    comments = [
        (link_id, *comment) for link_id, thread in threads.items() for comment in thread
    ]
    result_df = run(
        "coordinated_authors",
        comments=rows("link_id author created_utc", *comments) * 2,
    )
    assert_same_rows(result_df, [("x", "y", 2, 3, 2 / 3), ("y", "z", 2, 3, 2 / 3)])
