"""DuckDB reference SQL that the tests use to verify this package's queries."""

from threadloom.ingest.queries_sql import NEWEST_FIRST, RECORDS_CTE, key, keys, year_of
from threadloom.operators.queries_sql import (
    DAY,
    HAS_NAMED_AUTHOR,
    HAS_COMMUNITY_AND_TIME,
)

STREAM_YEARLY_ACTIVITY = f"""
WITH {RECORDS_CTE}
SELECT {year_of(key("created_utc"))} AS year, {keys("subreddit")},
       count(*) AS n_posts, count(DISTINCT {key("author")}) AS n_authors
FROM records WHERE kind = 'submissions' GROUP BY ALL"""

STREAM_LATEST_VERSIONS = f"""
WITH {RECORDS_CTE}
SELECT {keys("id subreddit author title score num_comments retrieved_on", "t3_")},
       count(*) OVER (PARTITION BY {key("id")}) AS n_records
FROM records WHERE kind = 'submissions'
QUALIFY row_number() OVER (PARTITION BY {key("id")} ORDER BY {NEWEST_FIRST}) = 1"""

STREAM_DAILY_ACTIVITY = f"""
SELECT subreddit, {DAY} AS day, count(*) AS n_rows, count(DISTINCT id) AS n_comments,
       count(DISTINCT link_id) AS n_threads
FROM forum_comments WHERE {HAS_COMMUNITY_AND_TIME} GROUP BY ALL"""

STREAM_AUTHOR_SESSIONS = f"""
WITH moments AS (
    SELECT author, created_utc, count(DISTINCT id) AS n,
           created_utc - lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc) AS pause
    FROM forum_comments WHERE {HAS_NAMED_AUTHOR} AND created_utc IS NOT NULL GROUP BY author, created_utc),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY author ORDER BY created_utc) AS nth
    FROM moments)
SELECT author, min(created_utc) AS start_utc, max(created_utc) AS end_utc,
       sum(n)::BIGINT AS n_comments
FROM numbered GROUP BY author, nth"""

STREAM_FIRST_HOUR_REPLIES = """
SELECT s.id, s.created_utc, count(DISTINCT c.id) AS n_replies,
       min(c.created_utc - s.created_utc) AS first_reply_s
FROM forum_submissions s JOIN forum_comments c
    ON c.link_id = s.id AND c.created_utc - s.created_utc BETWEEN 0 AND 3600
GROUP BY ALL"""
