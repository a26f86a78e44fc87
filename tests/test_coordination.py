"""Tests for detecting author pairs that repeatedly co-occur. Names and comments are synthetic."""

from collections import defaultdict
from itertools import permutations
from random import Random

import pytest

from tests.comparing import assert_same_rows
from tests.measuring import sum_plan_metric
from tests.samples import make_df
from threadloom import runtime
from threadloom.operators.coordination import coordinated_authors

COLUMNS = "id string, link_id string, author string, created_utc bigint"


def brute_force_pairs(comments, within_seconds, min_threads):
    versions_by_id = defaultdict(list)
    comments_by_thread = defaultdict(list)
    for id, *values in comments:
        versions_by_id[id].append(values)
    for versions in versions_by_id.values():
        thread, author, time = (
            max(set(column) - {None}, default=None) for column in zip(*versions)
        )
        if None not in (thread, author, time) and author != "[deleted]":
            comments_by_thread[thread].append((author, time))
    matched_threads = defaultdict(set)
    shared_threads = defaultdict(set)
    for thread, thread_comments in comments_by_thread.items():
        for (a, a_time), (b, b_time) in permutations(thread_comments, 2):
            shared_threads[a, b].add(thread)
            if a < b and abs(a_time - b_time) <= within_seconds:
                matched_threads[a, b].add(thread)
    counts = (
        (*pair, len(threads), len(shared_threads[pair]))
        for pair, threads in matched_threads.items()
    )
    return [
        (a, b, n, total, n / total) for a, b, n, total in counts if n >= min_threads
    ]


@pytest.mark.parametrize(
    ("within_seconds", "min_threads"), [(300, 2), (300, 3), (0, 1)]
)
def test_pairs_match_brute_force_on_skewed_threads(
    spark, as_if_large, within_seconds, min_threads
):
    rng = Random(0)
    authors = [None, "[deleted]", "", *(f"user {n}" for n in range(150))]
    weights = [1 / (5 + n) for n in range(len(authors))]
    thread_sizes = {
        "t3_big": 700,
        "1 t3_big": 450,
        "t3_twin": 400,
        "": 40,
        " ": 40,
        None: 40,
    }
    events = [
        (thread, *rng.choices(authors, weights), 100 * rng.randrange(-90, 90) + n % 2)
        for thread, size in (thread_sizes | {f"t3_{n}": 30 for n in range(20)}).items()
        for n in range(size)
    ]
    events += [("t3_twin2", *rest) for thread, *rest in events if thread == "t3_twin"]
    comments = [(str(n), *event) for n, event in enumerate(events)]
    comments += comments[::7] + [(str(n), None, "zed", None) for n in range(0, 700, 9)]
    comments.append(("untimed", "t3_0", "user 1", None))

    result_df = coordinated_authors(
        make_df(spark, COLUMNS, comments), within_seconds, min_threads
    )
    expected = brute_force_pairs(comments, within_seconds, min_threads)
    assert len(expected) > 100
    assert_same_rows(result_df, expected)


def test_bot_activity_is_not_shuffled_per_author_pair(spark, as_if_large, monkeypatch):
    users = [f"{initial}{n}" for initial in "az" for n in range(25)]
    events = [("t3_live", "bot", 300 * n) for n in range(1000)]
    for n, user in enumerate(users):
        events += [
            ("t3_live", user, 3000 * n),
            (f"t3_{n}", user, 0),
            (f"t3_{n}", "bot", 1),
        ]
    comments_df = make_df(
        spark, COLUMNS, [(str(n), *event) for n, event in enumerate(events)]
    )
    shuffle_counts = []
    original_write = runtime.write_parquet

    def measure_shuffle(df):
        shuffle_counts.append(sum_plan_metric(df, "Exchange", "shuffleRecordsWritten"))
        return df

    monkeypatch.setattr(
        runtime,
        "write_parquet",
        lambda df, *args: original_write(measure_shuffle(df), *args),
    )
    result_df = measure_shuffle(coordinated_authors(comments_df))
    assert_same_rows(result_df, [(*sorted([user, "bot"]), 2, 2, 1.0) for user in users])
    assert sum(shuffle_counts) < 12 * len(events)
