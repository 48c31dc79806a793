"""Reference SQL queries for the expected results of the text dump jobs."""

from edgeloom.plans.dataset_sql import slices


def _id(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def _unquote(field: str) -> str:
    return f"""if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), {field})"""


_SNAP_CTE = f"""snap AS (
    SELECT *, {_id("fields[1]")} AS a, {_id("fields[2]")} AS b
    FROM (SELECT *, regexp_extract_all(line, '[^ \\t\\r]+') AS fields FROM dump_lines WHERE file_kind = 'snap')),
edges AS (SELECT graph_id, line_no, a AS source, b AS target FROM snap WHERE a IS NOT NULL AND b IS NOT NULL)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_CSV_CTE = f"""texts AS (
    SELECT *, regexp_replace(line, '\\r$', '') AS text FROM dump_lines WHERE file_kind IN ('nodes_csv', 'edges_csv')),
patterned AS (
    SELECT t.*, t.file_kind = 'edges_csv' AS is_edge,
           if(t.file_kind = 'edges_csv' OR h.text = 'id,club', '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', '^{_CSV_FIELD_PATTERN}()$') AS pattern
    FROM texts t LEFT JOIN texts h ON h.graph_id = t.graph_id AND h.file_kind = t.file_kind AND h.line_no = 1
    WHERE t.line_no > 1 AND t.text <> ''),
fields AS (
    SELECT *, {_unquote("regexp_extract(text, pattern, 1)")} AS one,
              {_unquote("regexp_extract(text, pattern, 2)")} AS two
    FROM patterned),
classified AS (
    SELECT *, CASE WHEN NOT regexp_matches(text, pattern) THEN 'bad_shape'
                   WHEN {_id("one")} IS NULL OR (is_edge AND {_id("two")} IS NULL) THEN 'bad_id'
                   ELSE 'ok' END AS status
    FROM fields),
records AS MATERIALIZED (
    SELECT graph_id, file_kind, line_no, status, if(status = 'ok', {_id("one")}, NULL) AS first_id,
           if(status = 'ok' AND is_edge, {_id("two")}, NULL) AS target,
           if(status = 'ok' AND NOT is_edge, nullif(two, ''), NULL) AS club
    FROM classified)"""

# Materialize the first join so the optimizer can't join the two mappings to each other on graph_id alone.
_ENTRIES_CTE = """sourced AS MATERIALIZED (
    SELECT e.graph_id, a.csr_index AS csr_source, source, target
    FROM (SELECT graph_id, source, target FROM edges UNION ALL SELECT graph_id, target, source FROM edges) e
    JOIN mapping a ON a.graph_id = e.graph_id AND a.original_node_id = source WHERE source <> target),
entries AS MATERIALIZED (
    SELECT e.graph_id, csr_source, b.csr_index AS csr_target, source, target
    FROM sourced e JOIN mapping b ON b.graph_id = e.graph_id AND b.original_node_id = target)"""

_MAPPING_CTE = """mapping AS MATERIALIZED (
    SELECT graph_id, row_number() OVER (PARTITION BY graph_id ORDER BY id) - 1 AS csr_index, id AS original_node_id
    FROM nodes)"""

IMPORT_SNAP_TEXT = f"""
WITH {_SNAP_CTE}
SELECT graph_id, line_no,
       CASE WHEN source IS NOT NULL THEN 'ok' WHEN len(fields) = 1 THEN 'too_few_fields' ELSE 'bad_id' END AS status,
       source, target
FROM snap LEFT JOIN edges USING (graph_id, line_no) WHERE fields[1] NOT LIKE '#%'
"""

CHECK_SNAP_HEADERS = f"""
WITH {_SNAP_CTE},
headers AS (
    SELECT graph_id, CAST(arg_min(fields[3], line_no) AS BIGINT) AS declared_nodes,
           CAST(arg_min(fields[5], line_no) AS BIGINT) AS declared_edges
    FROM snap WHERE regexp_full_match(line, '# Nodes: [0-9]{{1,18}} Edges: [0-9]{{1,18}}\\r?') GROUP BY ALL),
content AS (
    SELECT graph_id, count(DISTINCT id) AS n_endpoints, count(id) // 2 AS n_edges
    FROM (SELECT DISTINCT graph_id FROM snap)
    LEFT JOIN (SELECT graph_id, unnest([source, target]) AS id FROM edges) USING (graph_id) GROUP BY ALL)
SELECT graph_id, declared_nodes, declared_edges, n_endpoints, n_edges,
       CASE WHEN declared_nodes IS NULL THEN 'no_header' WHEN n_edges <> declared_edges THEN 'edge_mismatch'
            WHEN n_endpoints > declared_nodes THEN 'too_many_nodes' ELSE 'ok' END AS status
FROM content LEFT JOIN headers USING (graph_id)
"""

IMPORT_CSV_GRAPHS = f"WITH {_CSV_CTE} SELECT * FROM records"

CONVERT_SNAP_DUMPS = f"""
WITH {_SNAP_CTE}, nodes AS (SELECT DISTINCT graph_id, unnest([source, target]) AS id FROM edges),
{_MAPPING_CTE}, {_ENTRIES_CTE}, {slices("mapping", "entries", "graph_id")}
SELECT * FROM slices
"""

CONVERT_CSV_DUMPS = f"""
WITH {_CSV_CTE},
nodes AS (SELECT graph_id, first_id AS id FROM records WHERE status = 'ok' AND file_kind = 'nodes_csv'),
edges AS (SELECT graph_id, first_id AS source, target FROM records WHERE status = 'ok' AND file_kind = 'edges_csv'),
{_MAPPING_CTE}, {_ENTRIES_CTE}
SELECT graph_id, row_number() OVER (PARTITION BY graph_id ORDER BY csr_source, csr_target) - 1 AS pos,
       csr_source, csr_target, source, target
FROM entries
"""
