"""SQL reference queries for the exact profiling jobs."""

from edgeloom.plans.dataset_sql import ARCS_CTE, TYPED_ENTRIES_CTE

_STRING_KEYS_CTE = """node_keys AS (
    SELECT 'user' AS node_type, CAST(id AS VARCHAR) AS key FROM nodes_user
    UNION ALL SELECT 'city', CAST(id AS VARCHAR) FROM nodes_city UNION ALL SELECT 'topic', slug FROM nodes_topic),
copies AS (SELECT node_type, key, count(*) AS n FROM node_keys GROUP BY ALL),
edge_rows AS (
    SELECT 'follows' AS edge_type, 'user' AS to_type, CAST(source AS VARCHAR) AS s, CAST(target AS VARCHAR) AS t
    FROM edges_follows
    UNION ALL SELECT 'livesin', 'city', CAST(source AS VARCHAR), CAST(target AS VARCHAR) FROM edges_livesin
    UNION ALL SELECT 'likes', 'topic', CAST(source AS VARCHAR), target FROM edges_likes),
ends AS (
    SELECT 'user' AS node_type, s AS key, true AS is_source FROM edge_rows
    UNION ALL SELECT to_type, t, false FROM edge_rows)"""

EDGE_LOSS_REPORT = f"""
WITH {_STRING_KEYS_CTE}
SELECT edge_type, outcome, count(*) AS n_rows, CAST(sum(if(outcome = 'kept', pairs, 0)) AS BIGINT) AS n_entries
FROM (SELECT edge_type, a.n * b.n AS pairs,
             CASE WHEN s IS NULL OR t IS NULL THEN 'null_endpoint' WHEN s = t AND edge_type <> 'likes' THEN 'equal_ids'
                  WHEN a.n IS NULL THEN 'unknown_source' WHEN b.n IS NULL THEN 'unknown_target'
                  ELSE 'kept' END AS outcome
      FROM edge_rows LEFT JOIN copies a ON a.node_type = 'user' AND a.key = s
                     LEFT JOIN copies b ON b.node_type = to_type AND b.key = t)
GROUP BY ALL
"""

NODE_KEY_AUDIT = f"""
WITH {_STRING_KEYS_CTE}
SELECT node_type, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (key IS NULL), 0) AS BIGINT) AS n_null_keys, count(key) AS n_keys,
       count(key) FILTER (n > 1) AS n_repeated_keys, coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_repeats,
       count(key) FILTER (used IS NULL) AS n_unused_keys
FROM (SELECT unnest(['user', 'city', 'topic']) AS node_type) LEFT JOIN copies USING (node_type)
LEFT JOIN (SELECT DISTINCT node_type, key, true AS used FROM ends) USING (node_type, key) GROUP BY ALL
"""

MISSING_ENDPOINT_KEYS = f"""
WITH {_STRING_KEYS_CTE}
SELECT node_type, key AS missing_key, count(*) FILTER (is_source) AS n_as_source,
       count(*) FILTER (NOT is_source) AS n_as_target
FROM ends ANTI JOIN copies USING (node_type, key) WHERE key IS NOT NULL GROUP BY ALL
"""

EDGE_DIRECTION_PROFILE = """
WITH arcs AS (SELECT source, target, count(*) AS n FROM edges_follows WHERE source <> target GROUP BY ALL)
SELECT CAST(coalesce(sum(a.n), 0) AS BIGINT) AS n_rows, count(*) AS n_arcs,
       count(*) FILTER (a.n > 1) AS n_parallel_arcs, coalesce(max(a.n), 0) AS max_parallel,
       count(b.n) // 2 AS n_mutual_pairs, count(*) - count(b.n) AS n_one_way_pairs,
       count(b.n) / nullif(count(*), 0) AS reciprocity
FROM arcs a LEFT JOIN arcs b ON a.source = b.target AND a.target = b.source
"""

DEGREE_HISTOGRAM = f"""
WITH {TYPED_ENTRIES_CTE},
sides AS (
    SELECT edge_type, 'out' AS direction, 'user' AS node_type FROM edge_types
    UNION ALL SELECT edge_type, 'in', to_type FROM edge_types),
ends AS (
    SELECT edge_type, 'out' AS direction, csr_source AS csr_index, 1 AS one FROM entries
    UNION ALL SELECT edge_type, 'in', csr_target, 1 FROM entries)
SELECT edge_type, direction, degree, count(*) AS n_nodes
FROM (SELECT edge_type, direction, csr_index, count(one) AS degree
      FROM sides JOIN mappings USING (node_type) LEFT JOIN ends USING (edge_type, direction, csr_index) GROUP BY ALL)
GROUP BY ALL
"""

TOP_HUBS = f"""
WITH {ARCS_CTE},
degrees AS (
    SELECT id, (SELECT count(*) FROM arcs WHERE target = id) AS in_degree,
           (SELECT count(*) FROM arcs WHERE source = id) AS out_degree
    FROM ids)
SELECT CAST(row_number() OVER (ORDER BY in_degree + out_degree DESC, id) AS INTEGER) AS rank, *,
       (in_degree + out_degree) / nullif(2 * (SELECT count(*) FROM arcs), 0) AS share
FROM degrees QUALIFY rank <= 100
"""
