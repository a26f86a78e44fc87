"""DuckDB SQL reference implementations of this package's queries, used to verify them in tests."""

_TIME = "make_timestamp(created_utc * 1000000)"
YEAR = f"strftime({_TIME}, '%Y')"
MONTH = f"strftime({_TIME}, '%Y-%m')"
DAY = f"{_TIME}::DATE"

HAS_NAMED_AUTHOR = "author != '[deleted]'"
HAS_COMMUNITY_AND_TIME = "subreddit IS NOT NULL AND created_utc IS NOT NULL"
_HAS_TEXT = "body NOT IN ('[deleted]', '[removed]')"
_WORDS = r"[lower(word) FOR word IN regexp_extract_all(body, '[\p{L}\p{N}]+')]"
_IS_WEB_LINK = "NOT is_self AND regexp_matches(url, '^[hH][tT][tT][pP][sS]?://')"

_ACTIVITY_CTE = """activity AS (
    SELECT 'submissions' AS kind, subreddit, id, author, created_utc, score, title AS text
    FROM forum_submissions UNION ALL
    SELECT 'comments', subreddit, id, author, created_utc, score, body FROM forum_comments)"""

# posts and comments are deduplicated by id; parents unions both, with submissions taking priority.
MERGED_CTES = """
posts AS (SELECT id, max(COLUMNS(* EXCLUDE id)) FROM forum_submissions GROUP BY id),
comments AS (SELECT id, max(COLUMNS(* EXCLUDE id)) FROM forum_comments GROUP BY id),
parents AS (
    SELECT id AS parent_id, 'submissions' AS parent_kind, author AS parent_author,
           created_utc AS parent_created_utc
    FROM posts UNION ALL
    SELECT id, 'comments', author, created_utc FROM comments ANTI JOIN posts USING (id))"""

_OCTOBER_2020 = """subreddit = 'harbor_talk'
    AND created_utc > 1601510400 AND created_utc < 1604188800"""

COMMENTS_IN_MONTH = f"""
SELECT subreddit, author, created_utc, score, body, id, parent_id, link_id FROM forum_comments
WHERE {_OCTOBER_2020}"""

SUBMISSIONS_IN_MONTH = f"""
SELECT subreddit, author, created_utc, score, title, selftext, id FROM forum_submissions
WHERE {_OCTOBER_2020}"""

ACTIVITY_IN_TIME_RANGE = f"""
WITH {_ACTIVITY_CTE}
SELECT * EXCLUDE (text) FROM activity
WHERE created_utc >= 1601510400 AND created_utc < 1609459200"""

AUTHOR_TIMELINES = f"""
WITH {_ACTIVITY_CTE}
SELECT author,
       row_number() OVER (PARTITION BY author ORDER BY created_utc NULLS LAST, id, kind,
                          subreddit NULLS LAST, score NULLS LAST) AS seq,
       kind, subreddit, id, created_utc, score
FROM activity a
WHERE EXISTS (SELECT 1 FROM study_authors s
              WHERE s.author = a.author AND (s.subreddit IS NULL OR s.subreddit = a.subreddit))"""

FETCH_BY_IDS = f"""
WITH {_ACTIVITY_CTE}
SELECT kind, id, subreddit, author, created_utc, score, text FROM activity
WHERE id IN (SELECT id FROM wanted_ids)"""

YEARLY_ACTIVITY = f"""
SELECT {YEAR} AS year, subreddit, count(*) AS n_posts, count(DISTINCT author) AS n_authors
FROM forum_submissions GROUP BY ALL ORDER BY year NULLS FIRST, subreddit NULLS FIRST"""

ACTIVITY_SPAN = f"""
SELECT min({DAY})::VARCHAR AS first_post, max({DAY})::VARCHAR AS latest_post, subreddit
FROM forum_submissions GROUP BY ALL ORDER BY subreddit NULLS FIRST"""

MONTHLY_COMMUNITY_ACTIVITY = f"""
WITH {_ACTIVITY_CTE},
months AS (
    SELECT *, {MONTH} AS month, min({MONTH}) OVER (PARTITION BY subreddit, author) AS first_month
    FROM activity WHERE {HAS_COMMUNITY_AND_TIME})
SELECT subreddit, month, count(*) FILTER (kind = 'submissions') AS n_posts,
       count(*) FILTER (kind = 'comments') AS n_comments,
       count(DISTINCT author) FILTER ({HAS_NAMED_AUTHOR}) AS n_authors,
       count(DISTINCT author) FILTER ({HAS_NAMED_AUTHOR} AND month = first_month) AS n_new_authors
FROM months GROUP BY ALL"""

MODERATION_SUMMARY = f"""
SELECT subreddit, {YEAR} AS year, count(*) AS n_comments,
       count(*) FILTER (body = '[removed]') AS n_removed,
       count(*) FILTER (body = '[deleted]') AS n_deleted,
       count(*) FILTER (distinguished = 'moderator') AS n_moderator,
       count(*) FILTER (controversiality = 1) AS n_controversial,
       n_removed / n_comments AS removed_share
FROM forum_comments WHERE {HAS_COMMUNITY_AND_TIME} GROUP BY subreddit, year"""

COVERAGE_GAPS = f"""
WITH {_ACTIVITY_CTE},
days AS (SELECT kind, subreddit, {DAY} AS day, count(*) AS n FROM activity WHERE {HAS_COMMUNITY_AND_TIME}
         GROUP BY ALL),
gaps AS (SELECT kind, subreddit, day + 1 AS first_day,
                lead(day) OVER (PARTITION BY kind, subreddit ORDER BY day) - 1 AS last_day
         FROM days)
SELECT *, last_day - first_day + 1 AS n_days,
       (SELECT sum(n)::BIGINT FROM days d WHERE d.kind = g.kind AND d.subreddit = g.subreddit
        AND d.day BETWEEN first_day - 28 AND first_day - 1) AS rows_before
FROM gaps g WHERE n_days >= 5"""

ACTIVITY_BURSTS = f"""
WITH threads AS (SELECT subreddit, {DAY} AS day, link_id, count(*) AS n FROM forum_comments
                 WHERE {HAS_COMMUNITY_AND_TIME} GROUP BY ALL),
days AS (
    SELECT subreddit, day, sum(n)::BIGINT AS n_comments,
           first(link_id ORDER BY n DESC, link_id) FILTER (link_id IS NOT NULL) AS top_link_id
    FROM threads GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(b.n_comments), 0) FROM days b WHERE b.subreddit = d.subreddit
               AND b.day BETWEEN d.day - 28 AND d.day - 1) AS recent
    FROM days d WHERE n_comments >= 20)
SELECT subreddit, day, n_comments, recent / 28 AS baseline, top_link_id FROM compared
WHERE 28 * n_comments >= 5 * recent"""

AUTHOR_SCORES = """
SELECT subreddit, author, count(*) AS count, avg(score) AS avgscore FROM forum_comments
GROUP BY ALL ORDER BY subreddit NULLS LAST, avgscore DESC NULLS LAST, author NULLS FIRST"""

TOP_AUTHORS = """
SELECT author, count(*) AS cnt FROM forum_comments WHERE subreddit = 'harbor_talk'
GROUP BY author ORDER BY cnt DESC, author NULLS LAST LIMIT 10"""

TOP_AUTHORS_PER_COMMUNITY = f"""
SELECT subreddit,
       row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC, author) AS rank,
       author, count(*) AS n_comments, avg(score) AS avgscore,
       count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS share
FROM forum_comments WHERE subreddit IS NOT NULL AND {HAS_NAMED_AUTHOR}
GROUP BY subreddit, author QUALIFY rank <= 10"""

AUTHOR_PROFILES = f"""
WITH {_ACTIVITY_CTE},
homes AS (
    SELECT author, first(subreddit ORDER BY n DESC, subreddit) AS main_subreddit
    FROM (SELECT author, subreddit, count(*) AS n FROM activity WHERE subreddit IS NOT NULL
          GROUP BY ALL)
    GROUP BY author)
SELECT author, count(*) FILTER (kind = 'submissions') AS n_posts,
       count(*) FILTER (kind = 'comments') AS n_comments,
       count(DISTINCT subreddit) AS n_subreddits, count(DISTINCT {DAY}) AS n_active_days,
       sum(score)::BIGINT AS score_sum, min(created_utc) AS first_utc,
       max(created_utc) AS last_utc, main_subreddit
FROM activity LEFT JOIN homes USING (author) WHERE {HAS_NAMED_AUTHOR} GROUP BY ALL"""

AUTHOR_RETENTION = f"""
WITH {_ACTIVITY_CTE},
years AS (
    SELECT *, {YEAR} AS year, min({YEAR}) OVER (PARTITION BY subreddit, author) AS cohort
    FROM activity WHERE {HAS_COMMUNITY_AND_TIME} AND {HAS_NAMED_AUTHOR}),
sizes AS (SELECT subreddit, cohort, count(DISTINCT author) AS cohort_size FROM years GROUP BY ALL)
SELECT subreddit, cohort, year::BIGINT - cohort::BIGINT AS years_after,
       count(DISTINCT author) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM years JOIN sizes USING (subreddit, cohort)
GROUP BY subreddit, cohort, years_after, cohort_size"""

AUTHOR_MIGRATION = f"""
WITH homes AS (
    SELECT author, year, first(subreddit ORDER BY n DESC, subreddit) AS home
    FROM (SELECT author, {YEAR} AS year, subreddit, count(*) AS n FROM forum_comments
          WHERE {HAS_COMMUNITY_AND_TIME} AND {HAS_NAMED_AUTHOR} GROUP BY ALL)
    GROUP BY ALL),
sized AS (SELECT *, count(*) OVER (PARTITION BY year, home) AS residents FROM homes)
SELECT b.year, a.home AS from_subreddit, b.home AS to_subreddit, count(*) AS n_authors,
       count(*) / max(a.residents) AS share
FROM sized a JOIN homes b ON a.author = b.author AND a.year::INT + 1 = b.year::INT
WHERE a.home != b.home GROUP BY ALL"""

PARTICIPATION_INEQUALITY = f"""
WITH counts AS (
    SELECT subreddit, count(*) AS x, count(*) OVER (PARTITION BY subreddit) AS n,
           row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC) AS place
    FROM forum_comments WHERE subreddit IS NOT NULL AND {HAS_NAMED_AUTHOR} GROUP BY subreddit, author)
SELECT subreddit, n AS n_authors, sum(x)::BIGINT AS n_comments,
       sum(x * (n + 1 - 2 * place)) / (n * sum(x)) AS gini,
       sum(x) FILTER (place <= ceil(n / 100)) / sum(x) AS top_share
FROM counts GROUP BY subreddit, n"""

_SHARED_MEMBERS = f"""
WITH members AS (
    SELECT subreddit, author, count(*) OVER (PARTITION BY subreddit) AS n FROM forum_comments
    WHERE subreddit IS NOT NULL AND {HAS_NAMED_AUTHOR} GROUP BY subreddit, author)
SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS n_shared,
       a.n AS n_a, b.n AS n_b, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.author = b.author AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit, a.n, b.n"""

COMMUNITY_OVERLAP = f"{_SHARED_MEMBERS} HAVING count(*) >= 3"

SIMILAR_AUDIENCES = f"{_SHARED_MEMBERS} HAVING 10 * count(*) >= a.n + b.n - count(*)"

THREAD_COMMENTS = f"""
WITH {MERGED_CTES}
SELECT c.id, link_id, c.subreddit, c.author, c.created_utc, c.score, body,
       p.title AS post_title, p.author AS post_author, p.created_utc AS post_created_utc
FROM forum_comments c JOIN posts p ON link_id = p.id"""

RESOLVE_PARENTS = f"""
WITH {MERGED_CTES}
SELECT id, parent_id, subreddit, author, created_utc, parent_kind, parent_author, parent_created_utc
FROM forum_comments LEFT JOIN parents USING (parent_id)"""

THREAD_SUMMARY = f"""
WITH {MERGED_CTES}
SELECT p.id, p.subreddit, count(c.id) AS n_comments,
       count(*) FILTER (c.parent_id = p.id) AS n_top_level,
       count(DISTINCT c.author) FILTER (c.{HAS_NAMED_AUTHOR}) AS n_authors,
       min(c.created_utc - p.created_utc) AS first_reply_s,
       max(c.created_utc - p.created_utc) AS last_reply_s,
       first(c.id ORDER BY c.score DESC, c.id) FILTER (c.score IS NOT NULL) AS best_comment_id
FROM posts p LEFT JOIN comments c ON c.link_id = p.id GROUP BY p.id, p.subreddit"""

REPLY_LATENCY = f"""
WITH {MERGED_CTES},
delays AS (SELECT subreddit, parent_kind, created_utc - parent_created_utc AS delay
           FROM comments JOIN parents USING (parent_id))
SELECT subreddit, parent_kind, count(*) AS n_replies, avg(delay) AS mean_s,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_s,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_s
FROM delays WHERE subreddit IS NOT NULL AND delay >= 0 GROUP BY subreddit, parent_kind"""

FLAIR_INTERACTIONS = f"""
WITH {MERGED_CTES},
flaired AS (SELECT *, lower(trim(author_flair_text, ' ')) AS flair FROM comments WHERE flair != '')
SELECT c.subreddit, c.flair, p.flair AS parent_flair, count(*) AS n_replies,
       count(*) FILTER (c.controversiality = 1) AS n_controversial, avg(c.score) AS avgscore
FROM flaired c JOIN flaired p ON c.parent_id = p.id AND c.id != p.id
WHERE c.subreddit IS NOT NULL GROUP BY ALL"""

LINK_INTEGRITY_AUDIT = f"""
WITH {MERGED_CTES}
SELECT c.subreddit, count(*) AS n_comments, count(*) - count(p.id) AS n_no_thread,
       count(*) - count(parent_kind) AS n_no_parent,
       count(*) FILTER (c.created_utc < parent_created_utc) AS n_before_parent,
       count(*) FILTER (c.parent_id = c.id) AS n_own_parent
FROM comments c LEFT JOIN parents USING (parent_id) LEFT JOIN posts p ON c.link_id = p.id
GROUP BY ALL"""

COMMENT_COUNT_RECONCILIATION = f"""
WITH {MERGED_CTES},
threads AS (SELECT *, (SELECT count(*) FROM comments WHERE link_id = p.id) AS found FROM posts p)
SELECT subreddit, {YEAR} AS year, count(*) AS n_threads, sum(num_comments)::BIGINT AS n_declared,
       sum(found)::BIGINT AS n_found, count(*) FILTER (found < num_comments) AS n_short,
       count(*) FILTER (found > num_comments) AS n_over,
       n_found / nullif(n_declared, 0) AS coverage
FROM threads WHERE {HAS_COMMUNITY_AND_TIME} AND num_comments IS NOT NULL GROUP BY subreddit, year"""

LINK_DOMAIN_RANKING = rf"""
WITH links AS (
    SELECT *, regexp_replace(lower(regexp_extract(url, '://([^/?#:]*)', 1)), '^www\.', '') AS domain
    FROM forum_submissions WHERE {_IS_WEB_LINK} AND subreddit IS NOT NULL)
SELECT subreddit,
       row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC, domain) AS rank,
       domain, count(*) AS n_posts, avg(score) AS avgscore
FROM links WHERE domain != '' GROUP BY subreddit, domain QUALIFY rank <= 10"""

LINK_SPREAD = f"""
WITH {MERGED_CTES},
links AS (
    SELECT *, first(subreddit) OVER (PARTITION BY url ORDER BY created_utc, subreddit) AS origin
    FROM posts WHERE {_IS_WEB_LINK} AND {HAS_COMMUNITY_AND_TIME})
SELECT url, count(*) AS n_posts, count(DISTINCT subreddit) AS n_subreddits,
       origin AS first_subreddit, min(created_utc) AS first_utc,
       min(created_utc) FILTER (subreddit != origin) - min(created_utc) AS spread_s
FROM links GROUP BY url, origin HAVING n_subreddits >= 2"""

KEYWORD_TRENDS = f"""
WITH texts AS (SELECT subreddit, {MONTH} AS month, {_WORDS} AS words FROM forum_comments
               WHERE {HAS_COMMUNITY_AND_TIME} AND {_HAS_TEXT})
SELECT subreddit, month, keyword, count(*) FILTER (list_contains(words, keyword)) AS n_matching,
       count(*) AS n_comments, n_matching / n_comments AS share
FROM (SELECT *, unnest(['ballot', 'harvest', 'café']) AS keyword FROM texts)
GROUP BY subreddit, month, keyword HAVING n_matching > 0"""

DISTINCTIVE_TERMS = f"""
WITH uses AS (
    SELECT subreddit, term, count(*) AS n_uses,
           (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS n_uses_all,
           sum(count(*)) OVER (PARTITION BY subreddit) AS n_here, sum(count(*)) OVER () AS n_all
    FROM (SELECT subreddit, unnest({_WORDS}) AS term FROM forum_comments
          WHERE subreddit IS NOT NULL AND {_HAS_TEXT})
    GROUP BY subreddit, term)
SELECT subreddit,
       row_number() OVER (PARTITION BY subreddit
                          ORDER BY n_uses / n_uses_all DESC, n_uses DESC, term) AS rank,
       term, n_uses, n_uses_all, (n_uses / n_here) / (n_uses_all / n_all) AS lift
FROM uses WHERE n_uses >= 5 QUALIFY rank <= 10"""

COORDINATED_AUTHORS = f"""
WITH {MERGED_CTES},
timed AS (SELECT * FROM comments WHERE {HAS_NAMED_AUTHOR} AND created_utc IS NOT NULL),
shared AS (
    SELECT a.author AS author_a, b.author AS author_b,
           min(abs(a.created_utc::HUGEINT - b.created_utc)) <= 300 AS met
    FROM timed a JOIN timed b ON a.link_id = b.link_id AND a.author < b.author
    GROUP BY a.author, b.author, a.link_id)
SELECT author_a, author_b, count(*) FILTER (met) AS n_met, count(*) AS n_shared,
       n_met / n_shared AS share
FROM shared GROUP BY author_a, author_b HAVING n_met >= 2"""
