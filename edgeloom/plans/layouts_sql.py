"""SQL reference queries for the layout jobs."""

from edgeloom.plans.dataset_sql import (
    ARCS_CTE,
    COMPONENTS_CTE,
    FOLLOW_ENTRIES_CTE,
    VALID_EDGES_CTE,
    LINK_ENTRIES_CTE,
    LINKS_CTE,
    UNDIRECTED_ENTRIES_CTE,
    slices,
    exclusive_prefix_sum,
)

CONVERT_SIMPLE_GRAPH = f"""
WITH {VALID_EDGES_CTE}, ranked AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS i FROM ids)
SELECT row_number() OVER (ORDER BY a.i, b.i) - 1 AS pos, a.i AS csr_source, b.i AS csr_target, count(*) AS n_rows,
       min(since) AS since, max(weight) FILTER (isfinite(weight)) AS weight
FROM (SELECT unnest([source, target]) AS u, unnest([target, source]) AS v, since, weight FROM known)
JOIN ranked a ON a.id = u JOIN ranked b ON b.id = v WHERE u <> v GROUP BY a.i, b.i
"""

CONVERT_LARGEST_COMPONENT = f"""
WITH RECURSIVE {COMPONENTS_CTE},
ranked AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY id) - 1 AS csr_index, id FROM components
    WHERE component = (SELECT component FROM components GROUP BY component ORDER BY count(*) DESC, component LIMIT 1)),
{LINK_ENTRIES_CTE}, {slices("ranked", "link_entries")}
SELECT csr_index, id AS original_node_id, degree, ptr_start, target_sum FROM slices
"""

CONVERT_CLUB_SUBGRAPHS = f"""
WITH {LINKS_CTE},
members AS (
    SELECT club, row_number() OVER (PARTITION BY club ORDER BY id) - 1 AS csr_index, id
    FROM (SELECT id, min(club) AS club FROM nodes_user WHERE id IS NOT NULL AND club <> '' GROUP BY id)),
inside AS (
    SELECT a.club, a.csr_index AS csr_source, b.csr_index AS csr_target
    FROM links JOIN members a ON a.id = source JOIN members b ON b.id = target WHERE a.club = b.club),
{slices("members", "inside", "club")}
SELECT * FROM slices
"""

CONVERT_QUARTERLY_SNAPSHOTS = f"""
WITH {FOLLOW_ENTRIES_CTE},
dated AS (
    SELECT csr_source, CAST(date_trunc('quarter', created_at) AS DATE) AS made_in FROM follows
    WHERE created_at IS NOT NULL)
SELECT *, {exclusive_prefix_sum("degree", "PARTITION BY quarter_start ORDER BY csr_index")} AS ptr_start
FROM (SELECT quarter_start, csr_index, count(csr_source) AS degree
      FROM (SELECT unnest((SELECT list(DISTINCT made_in) FROM dated)) AS quarter_start, csr_index FROM map_user)
      LEFT JOIN dated ON csr_source = csr_index AND made_in <= quarter_start GROUP BY ALL)
"""

BUILD_REVERSE_ADJACENCY = f"""
WITH {FOLLOW_ENTRIES_CTE}
SELECT row_number() OVER (ORDER BY csr_target, forward_pos) - 1 AS pos, csr_target, csr_source, forward_pos,
       rank() OVER (ORDER BY csr_target) - 1 AS ptr_start
FROM (SELECT *, row_number() OVER (ORDER BY csr_source, csr_target) - 1 AS forward_pos FROM follows)
"""

REORDER_NODES_BY_DEGREE = f"""
WITH {LINKS_CTE},
ranked AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS old_index,
           row_number() OVER (ORDER BY count(target) DESC, id) - 1 AS csr_index
    FROM ids LEFT JOIN links ON source = id GROUP BY id),
{LINK_ENTRIES_CTE}, {slices("ranked", "link_entries")}
SELECT id, degree, old_index, csr_index AS new_index, ptr_start, target_sum FROM slices
"""

COMPARE_NODE_ORDERS = f"""
WITH {LINKS_CTE}, orders AS (SELECT unnest(['id', 'degree']) AS node_order),
ranked AS (
    SELECT node_order, id,
           row_number() OVER (PARTITION BY node_order ORDER BY if(node_order = 'id', 0, -count(target)), id) AS i
    FROM (SELECT unnest(['id', 'degree']) AS node_order, id FROM ids) LEFT JOIN links ON source = id
    GROUP BY node_order, id),
gaps AS (
    SELECT a.node_order,
           coalesce(b.i - lag(b.i) OVER (PARTITION BY a.node_order, a.i ORDER BY b.i), 2 * abs(b.i - a.i)) AS gap
    FROM links JOIN ranked a ON a.id = source JOIN ranked b ON b.id = target AND b.node_order = a.node_order)
SELECT node_order, count(gap) AS n_entries, avg(length(bin(gap))) AS mean_gap_bits,
       CAST(sum(ceil(length(bin(gap)) / 7)) AS BIGINT) AS n_bytes
FROM orders LEFT JOIN gaps USING (node_order) GROUP BY node_order
"""

SHARD_BUNDLE_BY_ENTRIES = f"""
WITH {UNDIRECTED_ENTRIES_CTE},
sharded AS MATERIALIZED (
    SELECT *, CAST(64 * pos // count(*) OVER () AS INTEGER) AS shard
    FROM (SELECT *, row_number() OVER (ORDER BY csr_source, csr_target) - 1 AS pos FROM both_ways)),
extents AS (
    SELECT shard, min(pos) AS first_pos, count(*) AS n_entries, min(csr_source) AS first_source,
           max(csr_source) AS last_source
    FROM sharded GROUP BY shard)
SELECT e.*, count(DISTINCT csr_target) FILTER (csr_target NOT BETWEEN first_source AND last_source) AS n_remote_targets
FROM extents e JOIN sharded USING (shard) GROUP BY ALL
"""

CONTRACT_TO_CITY_GRAPH = f"""
WITH {ARCS_CTE},
homes AS (
    SELECT source AS id, min(target) AS city FROM edges_livesin WHERE target IN (SELECT id FROM nodes_city)
    GROUP BY ALL)
SELECT a.city AS from_city, b.city AS to_city, count(*) AS n_arcs, count(DISTINCT source) AS n_followers,
       count(*) / sum(count(*)) OVER (PARTITION BY a.city) AS share
FROM arcs JOIN homes a ON a.id = source JOIN homes b ON b.id = target GROUP BY a.city, b.city
"""

PROJECT_BIPARTITE_GRAPH = """
WITH held AS (
    SELECT DISTINCT l_orderkey, i
    FROM lineitem JOIN (SELECT p_partkey, row_number() OVER (ORDER BY p_partkey) - 1 AS i FROM part)
    ON l_partkey = p_partkey)
SELECT row_number() OVER (ORDER BY a.i, b.i) - 1 AS pos, a.i AS csr_source, b.i AS csr_target, count(*) AS n_orders
FROM held a JOIN held b USING (l_orderkey) WHERE a.i <> b.i GROUP BY a.i, b.i
"""
