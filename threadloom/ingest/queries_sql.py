"""Reference DuckDB SQL for this package's queries, used by the tests to compute expected results."""

from threadloom.plans.queries_sql import BASE_NAME, DUMPS_CTE, KIND, NAMES

_BIGINT_FIELDS = (
    "created_utc score num_comments controversiality gilded downs retrieved_on".split()
)
_BOOLEAN_FIELDS = "is_self hidden over_18 score_hidden stickied".split()


def as_bigint(expr: str) -> str:
    return rf"""CASE WHEN {expr} = 'true' THEN 1 WHEN {expr} = 'false' THEN 0
        WHEN regexp_full_match({expr}, '-?[0-9]+(\.0+)?')
        THEN try_cast(split_part({expr}, '.', 1) AS BIGINT) END"""


def as_boolean(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('true', '1', 'false', '0') THEN {expr} IN ('true', '1') END"


def year_of(epoch_seconds: str) -> str:
    return f"strftime(make_timestamp(({epoch_seconds}) * 1000000), '%Y')"


def key(name: str) -> str:
    """Return SQL that extracts a key from the JSON ``record`` and casts it to its expected type."""
    expr = f"(record ->> '$.{name}')"
    return (
        as_bigint(expr)
        if name in _BIGINT_FIELDS
        else as_boolean(expr) if name in _BOOLEAN_FIELDS else expr
    )


def keys(names: str, id_prefix: str = "") -> str:
    exprs = {name: key(name) for name in names.split()} | {
        "id": f"'{id_prefix}' || {key('id')}"
    }
    return ", ".join(f"{exprs[name]} AS {name}" for name in names.split())


# lines: all input lines; objects: lines that parse as one JSON object; records: objects with an id.
RECORDS_CTE = f"""
lines AS MATERIALIZED (
    SELECT *, {KIND} AS kind,
           CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END
               AS record
    FROM dump_lines),
objects AS (SELECT * FROM lines WHERE record IS NOT NULL),
records AS (SELECT * FROM lines WHERE {key("id")} IS NOT NULL)"""

NEWEST_FIRST = f"{key('retrieved_on')} DESC NULLS LAST, file DESC, line_no DESC"

_LISTED_FILES_FILTER = "file IN (SELECT file FROM dump_files)"
_THIN_SUBMISSIONS = "subreddit id created_utc author is_self title score num_comments"
_THIN_COMMENTS = "subreddit author id link_id created_utc score"
_FULL_COMMENTS = f"{_THIN_COMMENTS} parent_id controversiality distinguished gilded body author_flair_text"


def _build_load_sql(
    source_cte: str, kind: str, columns: str, id_prefix: str = ""
) -> str:
    select_list = keys(columns, id_prefix)
    return f"WITH {RECORDS_CTE} SELECT {select_list} FROM {source_cte} WHERE kind = '{kind}' AND {_LISTED_FILES_FILTER}"


LOAD_SUBMISSIONS_THIN = _build_load_sql(
    "records", "submissions", _THIN_SUBMISSIONS, "t3_"
)

LOAD_SUBMISSIONS_FULL = _build_load_sql(
    "records",
    "submissions",
    f"{_THIN_SUBMISSIONS} hidden over_18 url selftext author_flair_text",
    "t3_",
)

LOAD_COMMENTS_THIN = _build_load_sql("records", "comments", _THIN_COMMENTS, "t1_")

LOAD_COMMENTS_FULL = _build_load_sql("records", "comments", _FULL_COMMENTS, "t1_")

LOAD_SUBMISSIONS_WIDE = _build_load_sql(
    "objects",
    "submissions",
    """subreddit id created_utc author hidden is_self domain num_comments over_18 score
       subreddit_id title url selftext""",
)

LOAD_COMMENTS_WIDE = _build_load_sql(
    "objects",
    "comments",
    """subreddit author id link_id parent_id controversiality created_utc distinguished downs
       gilded score score_hidden subreddit_id name body moderator""",
)

LOAD_CUSTOM_PROFILE = f"""
WITH {RECORDS_CTE}
SELECT {keys("id subreddit retrieved_on stickied", "t1_")},
       CASE WHEN {as_bigint(key("edited"))} > 1 THEN {as_bigint(key("edited"))} END AS edited_utc,
       {as_bigint(key("gildings.gid_1"))} AS gid_1,
       coalesce(json_array_length(record, '$.all_awardings'), 0)::BIGINT AS n_awards
FROM records WHERE kind = 'comments'"""

LOAD_LIST_IN_SHARDS = f"""
WITH {RECORDS_CTE}, {NAMES},
shards AS (
    SELECT file, (dense_rank() OVER (ORDER BY position) - 1) % 3 AS shard
    FROM names JOIN dump_files ON {BASE_NAME} = name || '_comments.zst'
    WHERE list_name = 'broad')
SELECT shard, {keys("subreddit")}, count(*) AS n_rows, sum({key("score")})::BIGINT AS score_sum
FROM records JOIN shards USING (file) GROUP BY ALL"""

LOAD_INCREMENTAL = f"""
WITH {RECORDS_CTE}, {DUMPS_CTE}
SELECT file, kind, CASE WHEN entries IS NULL THEN 'loaded' ELSE 'skipped' END AS status,
       CASE WHEN entries IS NULL THEN coalesce(n, 0) ELSE 0 END AS n_rows,
       coalesce(entries, 1) AS n_ledger
FROM dumps
LEFT JOIN (SELECT file, count(*) AS entries FROM loaded_files GROUP BY file) USING (file)
LEFT JOIN (SELECT file, count(*) AS n FROM objects GROUP BY file) USING (file)"""

LOAD_RESUME_AFTER_STOP = f"""
WITH {RECORDS_CTE}
SELECT kind, {keys("subreddit id author created_utc score")} FROM objects
WHERE kind IS NOT NULL AND {_LISTED_FILES_FILTER}"""

BUILD_STUDY_DATASET = f"""
WITH {RECORDS_CTE}, {NAMES}
SELECT kind, {year_of(key("created_utc"))} AS year, {keys("subreddit")},
       count(*) AS n_rows, count(DISTINCT {key("author")}) AS n_authors
FROM records JOIN names ON {BASE_NAME} = name || '_' || kind || '.zst'
WHERE list_name = 'study' AND {_LISTED_FILES_FILTER} GROUP BY ALL"""

BUILD_THIN_DATASET = f"""
WITH {RECORDS_CTE}
SELECT kind, subreddit, count(*) AS n_rows, min(created_utc) AS first_utc,
       max(created_utc) AS last_utc, sum(score)::BIGINT AS score_sum
FROM (SELECT kind, {keys("subreddit created_utc score")} FROM records
      WHERE kind IS NOT NULL AND {_LISTED_FILES_FILTER})
GROUP BY ALL"""

BUILD_WIDE_DATASET = f"""
WITH {RECORDS_CTE},
stored AS (SELECT kind, {keys("subreddit id subreddit_id domain link_id")} FROM objects
           WHERE {_LISTED_FILES_FILTER}),
sizes AS (SELECT link_id AS thread, count(*) AS n FROM stored WHERE kind = 'comments' GROUP BY 1)
SELECT subreddit, id, subreddit_id, domain, coalesce(n, 0) AS n_comment_rows
FROM stored LEFT JOIN sizes ON thread = 't3_' || id WHERE kind = 'submissions'"""

UPSERT_NEW_RELEASE = f"""
WITH {RECORDS_CTE},
newest AS (
    SELECT {keys(_FULL_COMMENTS, "t1_")} FROM records WHERE kind = 'comments'
    QUALIFY row_number() OVER (PARTITION BY {key("id")} ORDER BY {NEWEST_FIRST}) = 1)
SELECT * FROM newest UNION ALL SELECT * FROM forum_comments WHERE id NOT IN (SELECT id FROM newest)
"""

RELEASE_DIFF = f"""
WITH {RECORDS_CTE},
newest AS (
    SELECT {keys("id subreddit author score title selftext", "t3_")} FROM records
    WHERE kind = 'submissions'
    QUALIFY row_number() OVER (PARTITION BY {key("id")} ORDER BY {NEWEST_FIRST}) = 1)
SELECT n.id, n.subreddit,
       CASE WHEN count(s.id) = 0 THEN 'added'
            WHEN bool_or((s.author, s.score, s.title, s.selftext)
                         IS NOT DISTINCT FROM (n.author, n.score, n.title, n.selftext))
            THEN 'unchanged' ELSE 'changed' END AS status,
       max(s.score) AS old_score, n.score AS new_score
FROM newest n LEFT JOIN forum_submissions s ON s.id = n.id GROUP BY n.id, n.subreddit, n.score"""

QUARANTINE_BAD_LINES = rf"""
WITH {RECORDS_CTE}
SELECT file, line_no, line,
       CASE WHEN regexp_full_match(line, '[ \t\r]*') THEN 'blank'
            WHEN record IS NULL THEN 'malformed' ELSE 'missing_id' END AS reason
FROM lines WHERE {key("id")} IS NULL"""

INGEST_REPORT = f"""
WITH {RECORDS_CTE}, {DUMPS_CTE},
files AS (
    SELECT file, size_bytes, count(line) AS n_lines, count(line) - count({key("id")}) AS n_bad
    FROM dumps LEFT JOIN lines USING (file) GROUP BY ALL)
SELECT * FROM files UNION ALL
SELECT '(total)', coalesce(sum(size_bytes), 0)::BIGINT, coalesce(sum(n_lines), 0)::BIGINT,
       coalesce(sum(n_bad), 0)::BIGINT FROM files"""

MISFILED_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT file, {BASE_NAME}[:-length(kind) - 6] AS file_subreddit, {keys("subreddit")},
       count(*) AS n_records, min(line_no) AS first_line_no
FROM records WHERE subreddit != file_subreddit GROUP BY ALL"""

FIELD_COERCION_REPORT = f"""
WITH {RECORDS_CTE},
fields AS (
    SELECT kind, record, unnest(CASE kind
        WHEN 'submissions'
        THEN ['created_utc', 'score', 'num_comments', 'is_self', 'hidden', 'over_18']
        WHEN 'comments' THEN ['created_utc', 'score', 'controversiality', 'gilded', 'score_hidden']
        END) AS field
    FROM records),
texts AS (SELECT kind, field, record ->> field AS text FROM fields),
converted AS (
    SELECT *, CASE WHEN list_contains({_BOOLEAN_FIELDS}, field) THEN ({as_boolean("text")})::BIGINT
                   ELSE {as_bigint("text")} END AS value
    FROM texts)
SELECT kind, field, count(*) - count(text) AS n_missing, count(value) AS n_converted,
       count(text) - count(value) AS n_lost, min(value) AS min_value, max(value) AS max_value
FROM converted GROUP BY ALL"""

DUMP_KEY_CENSUS = f"""
WITH {RECORDS_CTE},
dated AS (SELECT kind, {year_of(key("created_utc"))} AS year, record FROM records
          WHERE kind IS NOT NULL),
fields AS (SELECT *, unnest(list_distinct(json_keys(record))) AS field
           FROM (SELECT *, count(*) OVER (PARTITION BY kind, year) AS n_all FROM dated))
SELECT kind, year, field,
       CASE json_type(record, '/' || field) WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS n_records, count(*) / max(n_all) AS share
FROM fields GROUP BY ALL"""

_LOOKUP_COLUMNS = "subreddit, id, author, created_utc, score"
_LOOKUP_PREDICATES = {
    "month": "subreddit = 'harbor_talk' AND created_utc > 1601510400 AND created_utc < 1604188800",
    "author": "author IN (SELECT author FROM study_authors)",
    **{
        name: f"{name} IN (SELECT id FROM wanted_ids)"
        for name in ("id", "link_id", "parent_id")
    },
}

LOAD_INTO_PREPARED_DATASET = f"""
WITH {RECORDS_CTE},
loaded AS (SELECT *, IF(starts_with(file, 'dumps/main/'), 1, 2) AS since FROM records),
kept AS MATERIALIZED (
    SELECT 0 AS since, 'comments' AS kind, {_LOOKUP_COLUMNS}, link_id, parent_id FROM forum_comments
    UNION ALL SELECT 0, 'submissions', {_LOOKUP_COLUMNS}, NULL, NULL FROM forum_submissions
    UNION ALL SELECT since, kind, {keys(_LOOKUP_COLUMNS.replace(",", ""), "t3_")}, NULL, NULL
    FROM loaded WHERE kind = 'submissions'
    UNION ALL SELECT since, kind, {keys(_LOOKUP_COLUMNS.replace(",", "") + " link_id parent_id", "t1_")}
    FROM loaded WHERE kind = 'comments')
""" + " UNION ALL ".join(
    f"""SELECT {load_no}::BIGINT AS load_no, '{access_pattern}' AS access, kind, {_LOOKUP_COLUMNS}
        FROM kept WHERE since <= {load_no} AND {predicate}"""
    for load_no in (1, 2)
    for access_pattern, predicate in _LOOKUP_PREDICATES.items()
)
