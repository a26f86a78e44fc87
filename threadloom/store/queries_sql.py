"""DuckDB reference SQL that the tests use to verify this package's queries."""

from threadloom.functions.paths import KINDS
from threadloom.profiles import get_profile

OPTIMIZE_LAYOUT = """
SELECT 'submissions' AS kind, subreddit, id, author, created_utc, score,
       NULL AS link_id, NULL AS parent_id, title, selftext AS text
FROM forum_submissions UNION ALL
SELECT 'comments', subreddit, id, author, created_utc, score, link_id, parent_id, NULL, body
FROM forum_comments"""

ANALYZE_TABLES = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_nulls, count(DISTINCT {column}) AS n_distinct,
               min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value
        FROM forum_{kind}"""
    for kind in KINDS
    for column in get_profile("full", kind).columns
)

RUN_SQL = """
SELECT author, count(*) FILTER (posted) AS n_posts, count(*) FILTER (NOT posted) AS n_comments
FROM (SELECT author, subreddit, true AS posted FROM forum_submissions
      UNION ALL SELECT author, subreddit, false FROM forum_comments)
WHERE subreddit = 'harbor_talk' AND author IS NOT NULL
GROUP BY author HAVING n_posts > 0 AND n_comments > 0"""

REPAIR_DOUBLE_LOADS = """
SELECT *, count(*) OVER (PARTITION BY id) AS n_versions
FROM (SELECT *, count(*) AS n_copies FROM forum_comments GROUP BY ALL)"""

EXPORT_MONTH_EXTRACTS = """
WITH months AS (
    SELECT *, 60 * coalesce(utc_offset_min, 0)::BIGINT AS ahead,
           CASE WHEN subreddit IS NOT NULL AND req_year BETWEEN 1970 AND 9998
                     AND req_month BETWEEN 1 AND 12
                THEN make_date(req_year, req_month, 1) END AS first_day
    FROM month_requests),
bounds AS (
    SELECT *, epoch(first_day) - ahead AS low, epoch(first_day + INTERVAL 1 MONTH) - ahead AS high
    FROM months),
activity AS (SELECT subreddit, created_utc, true AS posted FROM forum_submissions
             UNION ALL SELECT subreddit, created_utc, false FROM forum_comments)
SELECT request_id, CASE WHEN low IS NULL THEN 'rejected' ELSE 'written' END AS status,
       CASE WHEN low IS NOT NULL THEN count(*) FILTER (posted) END AS n_submissions,
       CASE WHEN low IS NOT NULL THEN count(*) FILTER (NOT posted) END AS n_comments
FROM bounds b LEFT JOIN activity a
    ON a.subreddit = b.subreddit AND created_utc > low AND created_utc < high
GROUP BY request_id, low"""

SQL_CALENDAR_ACTIVITY = " UNION ALL ".join(
    f"""SELECT '{pattern}' AS pattern,
               strftime(make_timestamp(created_utc * 1000000), '{pattern}') AS bucket, subreddit,
               count(*) AS n_posts, count(DISTINCT author) AS n_authors,
               min(created_utc)::VARCHAR AS first_epoch
        FROM forum_submissions GROUP BY bucket, subreddit"""
    for pattern in ("%Y-%W", "%w-%H", "%j")
)

BUILD_KEY_DIRECTORY = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, '{key}' AS key_name, {key} AS key_value, subreddit,
               count(*) AS n_rows, count(*) - count(created_utc) AS n_untimed,
               min(created_utc) AS first_utc, max(created_utc) AS last_utc
        FROM forum_{kind} WHERE {key} IS NOT NULL GROUP BY {key}, subreddit"""
    for kind, keys in zip(KINDS, ("author id", "author id link_id parent_id"))
    for key in keys.split()
)

EXPORT_THREAD_TRANSCRIPTS = """
WITH RECURSIVE merged AS (
    SELECT 'submissions' AS kind, id, max(author) AS author, max(title) AS text,
           max(created_utc) AS sent, NULL::VARCHAR AS parent_id
    FROM forum_submissions GROUP BY id UNION ALL
    SELECT 'comments', id, max(author), max(body), max(created_utc), max(parent_id)
    FROM forum_comments GROUP BY id),
items AS (
    SELECT *, (SELECT max(kind) FROM merged p WHERE p.id = m.parent_id) AS parent_kind,
           row_number() OVER (ORDER BY sent NULLS LAST, id, kind) AS turn
    FROM merged m),
walks AS (
    SELECT kind, id, id AS root_id, [turn] AS path FROM items WHERE parent_kind IS NULL UNION ALL
    SELECT i.kind, i.id, root_id, list_append(path, turn)
    FROM walks w JOIN items i ON i.parent_id = w.id AND i.parent_kind = w.kind)
SELECT kind, id, root_id, row_number() OVER (PARTITION BY path[1] ORDER BY path) - 1 AS position,
       len(path) - 1 AS depth, author, text
FROM walks JOIN items USING (kind, id)"""
