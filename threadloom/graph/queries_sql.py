"""DuckDB SQL reference implementations of this package's queries, for comparison in tests."""

from threadloom.operators.queries_sql import MERGED_CTES, HAS_NAMED_AUTHOR

_NETWORK_CTE = f"""{MERGED_CTES},
network AS (
    SELECT author AS src_author, parent_author AS dst_author, count(*) AS n_replies,
           min(created_utc) AS first_utc, max(created_utc) AS last_utc
    FROM comments JOIN parents USING (parent_id)
    WHERE {HAS_NAMED_AUTHOR} AND parent_{HAS_NAMED_AUTHOR} AND author != parent_author GROUP BY ALL)"""

# walks: traverses from the top of each reply chain to all descendants. Cycles are never entered.
_WALKS_CTE = """
links AS (SELECT id, max(parent_id) AS parent_id FROM forum_comments GROUP BY id),
walks AS (
    SELECT id, coalesce(parent_id, id) AS root_id, (parent_id IS NOT NULL)::BIGINT AS depth
    FROM links l WHERE NOT EXISTS (SELECT 1 FROM links p WHERE p.id = l.parent_id)
    UNION ALL
    SELECT l.id, root_id, depth + 1 FROM walks w JOIN links l ON l.parent_id = w.id)"""

REPLY_EDGES = """
SELECT DISTINCT parent_id AS src, id AS dst FROM forum_comments WHERE parent_id IS NOT NULL"""

REPLY_DEPTHS = f"""
WITH RECURSIVE {_WALKS_CTE}
SELECT id, root_id, depth,
       CASE WHEN root_id IS NULL THEN 'cycle'
            WHEN root_id IN (SELECT id FROM forum_submissions) THEN 'rooted' ELSE 'broken'
       END AS status
FROM links LEFT JOIN walks USING (id)"""

REPLY_SUBTREE_SIZES = f"""
WITH RECURSIVE {_WALKS_CTE},
below AS (
    SELECT id AS top, id, 0::BIGINT AS steps FROM walks
    UNION ALL
    SELECT top, l.id, steps + 1 FROM below b JOIN links l ON l.parent_id = b.id)
SELECT top AS id, count(*) FILTER (steps = 1) AS n_children, count(*) - 1 AS n_descendants,
       max(steps) AS height
FROM below GROUP BY top"""

AUTHOR_REPLY_NETWORK = f"""
WITH {_NETWORK_CTE}
SELECT n.*, coalesce(b.n_replies, 0) AS n_back
FROM network n LEFT JOIN network b ON b.src_author = n.dst_author AND b.dst_author = n.src_author"""

AUTHOR_TRIANGLES = f"""
WITH {_NETWORK_CTE},
arcs AS (SELECT src_author AS a, dst_author AS b FROM network
         UNION SELECT dst_author, src_author FROM network),
closed AS (
    SELECT x.a, count(*) AS n FROM arcs x JOIN arcs y ON y.a = x.b AND x.b < y.b
    JOIN arcs z ON z.a = y.b AND z.b = x.a GROUP BY x.a)
SELECT a AS author, degree, coalesce(n, 0) AS n_triangles,
       coalesce(n / (degree * (degree - 1) / 2), 0) AS clustering
FROM (SELECT a, count(*) AS degree FROM arcs GROUP BY a) LEFT JOIN closed USING (a)"""
