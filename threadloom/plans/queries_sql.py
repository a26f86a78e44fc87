"""DuckDB reference SQL that produces the expected results for this package's query tests."""

KIND = """CASE WHEN ends_with(file, '_submissions.zst') THEN 'submissions'
               WHEN ends_with(file, '_comments.zst') THEN 'comments' END"""

DUMPS_CTE = (
    f"dumps AS (SELECT *, {KIND} AS kind FROM dump_files WHERE kind IS NOT NULL)"
)

NAMES = r"""names AS (
    SELECT list_name, name, min(place) - 1 AS position
    FROM (SELECT list_name, unnest(pieces) AS name, generate_subscripts(pieces, 1) AS place
          FROM (SELECT *, regexp_extract_all(list_text, '\S+') AS pieces FROM community_lists))
    GROUP BY ALL)"""

BASE_NAME = "regexp_extract(file, '[^/]*$')"

DISCOVER_DUMPS = r"""
SELECT file, size_bytes FROM dump_files
WHERE NOT contains(file, '/.') AND (
    regexp_full_match(file, 'dumps/main/[^/]*/[^/]*_submissions\.zst')
    OR regexp_full_match(file, 'dumps/[^/]*/vol[^/][^/]/harbor_talk_[^/]*')
    OR regexp_full_match(file, 'dumps/extra/[^/]*/[a-m][^/]*_comments\.zst')
    OR regexp_full_match(file, 'dumps/[^/]*\.zst'))"""

CLASSIFY_DUMPS = f"""
SELECT file, {BASE_NAME}[:-length(kind) - 6] AS subreddit, kind, kind IS NOT NULL AS accepted
FROM (SELECT file, {KIND} AS kind FROM dump_files)"""

SELECT_COMMUNITIES = f"""
WITH {NAMES}, wanted AS (SELECT *, unnest(['submissions', 'comments']) AS kind FROM names)
SELECT list_name, name, kind, file, position, size_bytes,
       list_contains(range(10, 40, 3), position) AS in_slice
FROM wanted LEFT JOIN dump_files ON {BASE_NAME} = name || '_' || kind || '.zst'"""

LOAD_PLAN = f"""
WITH {DUMPS_CTE},
sized AS (SELECT *, unnest([10000, 20])::BIGINT AS batch_size FROM dumps),
batched AS (
    SELECT *, (row_number() OVER (PARTITION BY batch_size, kind ORDER BY file) - 1)
              // batch_size + 1 AS batch
    FROM sized),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_size, kind, batch
                                 ORDER BY size_bytes DESC, file DESC) AS rank
    FROM batched)
SELECT batch_size, file, kind, batch, rank, size_bytes,
       (sum(size_bytes) OVER so_far)::BIGINT AS cum_bytes,
       100 * sum(size_bytes) OVER so_far
           / nullif(sum(size_bytes) OVER (PARTITION BY batch_size), 0) AS pct_done
FROM ranked
WINDOW so_far AS (PARTITION BY batch_size ORDER BY kind, batch, rank)"""

RECONCILE_LEDGER = f"""
SELECT file,
       CASE WHEN size_bytes IS NULL THEN 'gone' WHEN modified_utc > last_load_time THEN 'changed'
            WHEN n > 0 THEN 'current' WHEN {KIND} IS NOT NULL THEN 'pending' ELSE 'stray'
       END AS status,
       coalesce(n, 0) AS n_entries, last_load_time, size_bytes, modified_utc
FROM dump_files FULL JOIN (
    SELECT file, count(*) AS n, max(load_time) AS last_load_time FROM loaded_files GROUP BY file
) USING (file)"""
