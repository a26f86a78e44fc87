"""Test each built-in query against its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, discover_queries, get_reference_sql
from tests.conftest import LARGE_TABLE_CONF
from threadloom.runtime import clone_session

QUERIES = discover_queries(
    "plans", "ingest", "store", "operators", "graph", "streaming"
)
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
ORDERED_QUERIES = {"yearly_activity", "activity_span", "author_scores", "top_authors"}

# Queries that write, iterate or compute intermediate statistics, and so could fail on empty input.
MULTI_STEP_QUERIES = (
    """analyze_tables author_timelines author_triangles build_study_dataset
    build_wide_dataset community_overlap coordinated_authors distinctive_terms export_month_extracts
    ingest_report load_incremental load_plan reply_depths reply_subtree_sizes stream_daily_activity
    stream_first_hour_replies upsert_new_release""".split()
)

# Edge-case rows use the large-table config, so both small- and large-table plans are covered.
CASES = [
    *((name, "archive") for name in QUERIES_WITH_SQL),
    *((name, "odd rows") for name in QUERIES_WITH_SQL),
    *((name, "no rows") for name in MULTI_STEP_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since no single case saturates the CPU cores."""
    scenarios = {
        "archive": (spark, data_dir),
        "odd rows": (clone_session(spark, LARGE_TABLE_CONF), odd_dir),
        "no rows": (spark, empty_dir),
    }

    def compare(name, scenario):
        query, (session, table_dir) = QUERIES[name], scenarios[scenario]
        assert_matches_sql(
            query(session, table_dir),
            get_reference_sql(query),
            table_dir,
            ordered=name in ORDERED_QUERIES,
        )

    tests = (item for item in request.session.items if item.module is request.module)
    selected_cases = [test.callspec.params["case"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(compare, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=" on ".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
