"""Batch SQL queries that compute the same final results as the streaming jobs."""

from edgeloom.plans.dataset_sql import (
    FOLLOW_ENTRIES_CTE,
    UNDIRECTED_ENTRIES_CTE,
    winners,
)

STREAM_ENCODE_EDGES = f"WITH {FOLLOW_ENTRIES_CTE} SELECT csr_source, csr_target, since, weight, created_at FROM follows"

STREAM_NODE_DEGREES = """
SELECT id, count(*) FILTER (id = source) AS out_degree, count(*) FILTER (id = target) AS in_degree,
       max(created_at) AS last_edge_at
FROM (SELECT unnest([source, target]) AS id, * FROM edges_follows WHERE source <> target) GROUP BY id
"""

STREAM_APPLY_CHANGES = f"""
WITH {winners("edge_winners", "edge", "source, target")}
SELECT source, target, live, change_id, changed_at, if(live, since, NULL) AS since, if(live, weight, NULL) AS weight
FROM edge_winners
"""

STREAM_DAILY_NEW_EDGES = """
SELECT day, count(*) AS n_rows, count(*) FILTER (sighting = 1) AS n_new_pairs
FROM (SELECT CAST(created_at AS DATE) AS day,
             row_number() OVER (PARTITION BY source, target ORDER BY created_at) AS sighting
      FROM edges_follows WHERE source <> target AND created_at IS NOT NULL)
GROUP BY day
"""

STREAM_SEGMENTS_TO_BUNDLE = f"""
WITH {UNDIRECTED_ENTRIES_CTE}
SELECT row_number() OVER (ORDER BY csr_source, csr_target, since) - 1 AS pos, csr_source, csr_target, since
FROM both_ways
"""
