"""SQL reference queries for the export jobs."""

from edgeloom.plans.dataset_sql import VALID_EDGES_CTE

_CLUBS_CTE = "clubs AS (SELECT id, coalesce(min(club), '') AS club FROM nodes_user WHERE id IS NOT NULL GROUP BY id)"


def _word(expr: str) -> str:
    little_endian_bytes = ", ".join(
        f"({expr} >> {shift}) & 255" for shift in (0, 8, 16, 24)
    )
    return f"printf('%02x%02x%02x%02x', {little_endian_bytes})"


EXPORT_CSV_FILES = f"""
WITH {VALID_EDGES_CTE}, {_CLUBS_CTE}
SELECT 'nodes' AS file_kind,
       id || ',' || if(regexp_matches(club, '[,"\\r\\n]'), '"' || replace(club, '"', '""') || '"', club) AS record
FROM clubs UNION ALL SELECT 'edges', source || ',' || target FROM known
"""

EXPORT_SNAP_TEXT = f"""
WITH {VALID_EDGES_CTE}
SELECT 1 AS header_no, '# social graph' AS line
UNION ALL SELECT 2, '# Nodes: ' || (SELECT count(*) FROM ids) || ' Edges: ' || count(*) FROM known
UNION ALL SELECT NULL, source || ' ' || target FROM known
"""

EXPORT_SNAP_BINARY = f"""
WITH nodes AS (SELECT DISTINCT id FROM nodes_user WHERE id BETWEEN 0 AND 4294967295),
edges AS (SELECT * FROM edges_follows WHERE source IN (FROM nodes) AND target IN (FROM nodes)),
counts AS (SELECT (SELECT count(*) FROM nodes) AS n, count(*) AS e FROM edges)
SELECT CAST(0 AS BIGINT) AS byte_offset, 'header' AS section,
       '534e415001000000' || {_word("n")} || {_word("e")} || '01000000' AS hex
FROM counts
UNION ALL SELECT 16 + 4 * row_number() OVER (ORDER BY id), 'node', {_word("id")} FROM nodes
UNION ALL
SELECT 12 + 4 * (SELECT n FROM counts) + 8 * row_number() OVER (ORDER BY source, target), 'edge',
       {_word("source")} || {_word("target")}
FROM edges
"""

EXPORT_GRAPH_TABLES = f"""
WITH {VALID_EDGES_CTE}, {_CLUBS_CTE}
SELECT club, count(*) AS n_nodes,
       (SELECT count(*) FROM known JOIN clubs o ON o.id = source WHERE o.club = c.club) AS n_out_edges,
       (SELECT count(*) FROM known JOIN clubs o ON o.id = target WHERE o.club = c.club) AS n_in_edges
FROM clubs c GROUP BY club
"""

EXPORT_GRAPHDB_IMPORT = f"""
WITH {VALID_EDGES_CTE}
SELECT table_name, status, count(*) AS n_rows FROM (
    SELECT 'nodes' AS table_name,
           CASE WHEN id IS NULL THEN 'null_key' WHEN row_number() OVER (PARTITION BY id) = 1 THEN 'loaded'
                ELSE 'duplicate_key' END AS status
    FROM nodes_user
    UNION ALL
    SELECT 'edges', CASE WHEN source IS NULL OR target IS NULL THEN 'null_endpoint'
                         WHEN source NOT IN (FROM ids) THEN 'unknown_source'
                         WHEN target NOT IN (FROM ids) THEN 'unknown_target' ELSE 'loaded' END
    FROM edges_follows)
GROUP BY ALL
"""

WIDEN_NODE_ATTRIBUTES = """
WITH names AS (
    SELECT name, CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS column_no
    FROM (SELECT DISTINCT entry.name FROM (SELECT unnest(attrs) AS entry FROM nodes_user)) WHERE name IS NOT NULL)
SELECT id, column_no, n.name, coalesce(list_filter(attrs, lambda a: a.name = n.name)[-1].value, '0') AS value
FROM nodes_user, names n
"""
