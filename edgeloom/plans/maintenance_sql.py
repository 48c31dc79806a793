"""SQL reference queries for the maintenance jobs."""

from edgeloom.plans.dataset_sql import ARCS_CTE, winners

_LATEST_CHANGES_CTE = f"{winners('node_winners', 'node', 'source')}, {winners('edge_winners', 'edge', 'source, target')}"

_NEW_EDGES_CTE = """new_edges AS (
    SELECT *, 'kept' AS origin FROM edges_follows ANTI JOIN edge_winners USING (source, target)
    UNION ALL
    SELECT source, target, since, weight, changed_at,
           if(EXISTS (FROM edges_follows e WHERE e.source = w.source AND e.target = w.target), 'updated', 'inserted')
    FROM edge_winners w WHERE live)"""

_NEW_NODES_CTE = """new_nodes AS (
    SELECT id FROM nodes_user ANTI JOIN node_winners ON id = source
    UNION ALL SELECT source FROM node_winners WHERE live)"""

MERGE_EDGE_CHANGES = (
    f"WITH {_LATEST_CHANGES_CTE}, {_NEW_EDGES_CTE} SELECT * FROM new_edges"
)

UPSERT_USER_NODES = f"""
WITH {_LATEST_CHANGES_CTE},
users AS (
    SELECT id, name, age, club FROM nodes_user WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name, age, club) = 1)
SELECT *, 'kept' AS origin FROM users ANTI JOIN node_winners ON id = source
UNION ALL
SELECT source, name, age, club, if(source IN (SELECT id FROM users), 'updated', 'inserted') FROM node_winners WHERE live
"""

REFRESH_BUNDLE = f"""
WITH {_LATEST_CHANGES_CTE}, {_NEW_EDGES_CTE}, {_NEW_NODES_CTE},
mapping AS MATERIALIZED (SELECT id, row_number() OVER (ORDER BY id) - 1 AS i FROM new_nodes)
SELECT row_number() OVER (ORDER BY a.i, b.i, since, weight) - 1 AS pos, a.i AS csr_source, b.i AS csr_target,
       source, target, since, weight
FROM new_edges JOIN mapping a ON a.id = source JOIN mapping b ON b.id = target WHERE source <> target
"""

EXTEND_NODE_MAPPING = """
WITH earlier AS (SELECT DISTINCT id FROM nodes_user WHERE id IS NOT NULL)
SELECT id, row_number() OVER (ORDER BY is_new, arrival) - 1 AS csr_index, is_new,
       row_number() OVER (ORDER BY id) - 1 AS rebuilt_index
FROM (SELECT id, false AS is_new, id AS arrival FROM earlier
      UNION ALL
      SELECT source, true, min(change_id) FROM graph_changes
      WHERE op = 'put_node' AND source IS NOT NULL AND source NOT IN (FROM earlier) GROUP BY source)
"""

DIFF_BUNDLE_VERSIONS = f"""
WITH {ARCS_CTE}, {_LATEST_CHANGES_CTE}, {_NEW_EDGES_CTE}, {_NEW_NODES_CTE},
mapping AS (
    SELECT *, row_number() OVER (PARTITION BY change ORDER BY id) - 1 AS i
    FROM (SELECT id, 'removed' AS change FROM ids UNION SELECT id, 'added' FROM new_nodes WHERE id IS NOT NULL)),
pairs AS (SELECT source, target, 'removed' AS change FROM arcs UNION SELECT source, target, 'added' FROM new_edges)
SELECT source, target, p.change, a.i AS csr_source, b.i AS csr_target
FROM pairs p JOIN mapping a ON a.id = source AND a.change = p.change
             JOIN mapping b ON b.id = target AND b.change = p.change
WHERE source <> target QUALIFY count(*) OVER (PARTITION BY source, target) = 1
"""
