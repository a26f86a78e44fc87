"""Test lookups, approximate aggregations and skew-handling operators."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, connect, collect_rows
from tests.conftest import session_settings
from tests.samples import make_df, read_rows
from threadloom.operators import audiences, lookups, queries, sketches
from threadloom.operators.ranking import running_totals, top_per_group
from threadloom.operators.skew import find_hot_keys, lookup_join
from threadloom.operators.vocabulary import keyword_trends
from threadloom.sources.tables import read_comments


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_uses_exclusive_bounds_in_given_timezone(spark):
    start, end = 1606780800 - 7200, 1609459200 - 7200
    times = [start, start + 1, end - 1, end, None]
    df = make_df(
        spark, "subreddit string, created_utc bigint", [("a", time) for time in times]
    )
    december = lookups.filter_by_month(df, "a", 2020, 12, "Europe/Helsinki")
    assert_same_rows(december, [("a", start + 1), ("a", end - 1)])


def test_lookup_filters_are_pushed_down(spark, data_dir):
    comments = read_comments(spark, data_dir)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        month_plan = get_executed_plan(
            lookups.comments_in_month(comments, "a", 2020, 10)
        )
        assert "EqualTo(subreddit,a), GreaterThan(created_utc,1601510400)" in month_plan
        assert "gilded" not in month_plan
        assert "LessThan(created_utc,2)" in get_executed_plan(
            lookups.filter_by_time_range(comments, 1, 2)
        )
        assert "EqualTo(author,ash)" in get_executed_plan(
            lookups.filter_by_author(comments, "ash")
        )
        assert "In(link_id, [a,b])" in get_executed_plan(
            lookups.filter_by_ids(comments, ["a", "b"], "link_id")
        )


def test_filter_by_author_sorts_by_timestamp(spark):
    rows = [
        ("a", "ash", "1", None),
        ("a", "ash", "2", 5),
        ("b", "ash", "3", 1),
        ("a", "Ash", "4", 0),
    ]
    df = make_df(
        spark, "subreddit string, author string, id string, created_utc bigint", rows
    )
    assert [row.id for row in lookups.filter_by_author(df, "ash").collect()] == [
        "3",
        "2",
        "1",
    ]
    assert [row.id for row in lookups.filter_by_author(df, "ash", "a").collect()] == [
        "2",
        "1",
    ]


def test_preview_returns_ten_source_rows(spark, odd_dir):
    preview = queries.preview_submissions(spark, odd_dir)
    source_counts = Counter(
        tuple(map(row.get, preview.columns))
        for row in read_rows(odd_dir, "forum_submissions")
    )
    preview_counts = Counter(collect_rows(preview))
    assert preview_counts.total() == 10 and preview_counts <= source_counts


def test_keywords_match_whole_words_case_insensitively(spark):
    bodies = ["ΟΔΟΣ.Α", "οδοσ", "x" * 20_000 + " Οδος", "οδος2"]
    comments = make_df(
        spark,
        "subreddit string, created_utc bigint, body string",
        [("a", 0, b) for b in bodies],
    )
    assert_same_rows(
        keyword_trends(comments, ["Οδος"]), [("a", "1970-01", "οδος", 2, 4, 0.5)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 50) END AS key", "id"
    )
    lookup = make_df(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("4", 3), (None, 4)]
    )
    assert set(find_hot_keys(df, "key")) == {"hot", None}
    assert_same_rows(lookup_join(df, lookup, "key", how), df.join(lookup, "key", how))


def test_salting_distributes_identical_rows_across_partitions(spark, as_if_large):
    df = spark.range(0, 4000, 1, 16).selectExpr("IF(id >= 0, 'hot', NULL) AS key")
    joined = lookup_join(
        df, make_df(spark, "key string, value int", [("hot", 1)]), "key"
    )
    partition_sizes = Counter(collect_rows(joined.select(F.spark_partition_id())))
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) <= 2500


def test_salted_join_preserves_column_pruning(spark, odd_dir, as_if_large):
    plan = get_executed_plan(
        queries.thread_comments(spark, odd_dir).select("id", "post_title")
    )
    assert "_salt" in plan and "body" not in plan


def test_running_totals_span_partitions_and_handle_null_groups(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), n, rng.randrange(9)) for n in range(400)
    ]
    df = make_df(spark, "g string, n int, x int", rows)
    expected = []
    for group in ("hot", "a", None):
        group_rows = [row for row in rows if row[0] == group]
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]
    result = running_totals(df, ["g"], ["n"], {"sum": F.col("x")})
    row_partitions = collect_rows(result.select("g", "sum", F.spark_partition_id()))
    assert (
        len(
            {
                partition_id
                for group, _, partition_id in row_partitions
                if group == "hot"
            }
        )
        > 1
    )
    assert_same_rows(result.select("g", "n", "x", "sum", "sum_total"), expected)


@pytest.mark.parametrize("k", [3, 1200])
def test_top_per_group(spark, k):
    top = top_per_group(
        spark.range(4000).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], k
    )
    assert_same_rows(top, [(n % 2, n, n // 2 + 1) for n in range(2 * k)])


@pytest.mark.parametrize(
    "name", ["top_authors_per_community", "link_domain_ranking", "link_spread"]
)
def test_rankings_apply_group_limit_before_shuffle(spark, data_dir, name):
    plan = get_executed_plan(getattr(queries, name)(spark, data_dir))
    assert "Partial" in plan and "WindowGroupLimit" in plan
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("min_shared", [1, 3])
def test_overlap_is_exact_with_skewed_authors_and_small_tiles(spark, min_shared):
    rng = random.Random(2)
    members = {
        f"c{n}": {"bot1", "bot2", *(f"u{rng.randrange(40)}" for _ in range(n % 9))}
        for n in range(30)
    }
    rows = [
        (community, author)
        for community, authors in members.items()
        for author in authors
    ]
    expected = [
        (
            a,
            b,
            len(shared_authors),
            len(members[a]),
            len(members[b]),
            len(shared_authors) / len(members[a] | members[b]),
        )
        for a, b in combinations(sorted(members), 2)
        if len(shared_authors := members[a] & members[b]) >= min_shared
    ]
    comments = make_df(spark, "subreddit string, author string", rows)
    assert_same_rows(
        audiences.community_overlap(comments, min_shared, tile_size=2), expected
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_author_counts_are_within_tolerance_at_every_level(
    spark, request, tables
):
    table_dir = request.getfixturevalue(tables)
    exact = connect(table_dir).sql(
        """SELECT subreddit, year, count(*), count(DISTINCT author)
           FROM (SELECT *, strftime(make_timestamp(created_utc * 1000000), '%Y') AS year
                 FROM forum_comments)
           WHERE subreddit IS NOT NULL AND year IS NOT NULL AND author IS NOT NULL
           GROUP BY CUBE (subreddit, year)"""
    )
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    rows = queries.approx_yearly_authors(spark, table_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        n_comments, n_authors = expected[row.subreddit, row.year]
        group_cols = [name for name in ("subreddit", "year") if row[name] is not None]
        assert (
            row.level == ("_".join(group_cols) or "all")
            and row.n_comments == n_comments
        )
        assert abs(row.approx_authors - n_authors) <= max(2, 0.05 * n_authors)


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    comments = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 7)) AS subreddit",
        "0L AS created_utc",
        """CASE WHEN id % 2 = 0 THEN repeat('x', int(log(1.3, id + 1)) - 20)
                WHEN id % 10 = 1 THEN string(int(sqrt(id / 10))) ELSE 'u' || id END AS author""",
        "bigint(pow(pmod(hash(id), 1000), 1.5)) AS score",
    )
    rows = comments.toArrow().to_pylist()
    counts = Counter(row["author"] for row in rows)
    scores = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["score"]):
        scores[row["subreddit"]].append(row["score"])

    overall = sketches.estimate_authors(sketches.author_sketches(comments)).where(
        "level = 'all'"
    )
    assert overall.first().approx_authors == pytest.approx(len(counts), rel=0.03)

    frequent = dict(sketches.frequent_authors(comments).collect())
    assert {author for author, n in counts.items() if n >= 600} <= set(frequent)
    assert all(
        counts[author] >= 300 and abs(counts[author] - n) <= 150
        for author, n in frequent.items()
    )

    quantiles = sketches.score_quantiles(comments).collect()
    assert {row.subreddit: row.n_scores for row in quantiles} == {
        c: len(s) for c, s in scores.items()
    }
    for row in quantiles:
        sorted_scores = scores[row.subreddit]
        tolerance = 0.005 * row.n_scores + 1
        for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(sorted_scores, value) + 1
            max_rank = bisect_right(sorted_scores, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * row.n_scores <= max_rank + tolerance
            )
