"""SQL reference queries for the deterministic graph generators."""

GENERATE_COMPLETE_GRAPH = """
WITH nodes AS (SELECT unnest(range(CAST(floor(sqrt(2 * count(*))) AS BIGINT))) AS id FROM edges_follows)
SELECT a.id AS source, b.id AS target FROM nodes a JOIN nodes b ON a.id < b.id
"""

GENERATE_PATH_GRAPH = """
SELECT id AS source, id + 1 AS target FROM (SELECT unnest(range(count(*) - 1)) AS id FROM edges_follows)
"""

GENERATE_CYCLE_GRAPH = f"""
{GENERATE_PATH_GRAPH} UNION ALL SELECT 0, count(*) - 1 FROM edges_follows HAVING count(*) NOT IN (0, 2)
"""
