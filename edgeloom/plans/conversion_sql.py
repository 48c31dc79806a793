"""Reference SQL queries for the expected results of the conversion jobs."""

from edgeloom.plans.dataset_sql import (
    FOLLOW_ENTRIES_CTE,
    TYPED_ENTRIES_CTE,
    UNDIRECTED_ENTRIES_CTE,
    slices,
)

CONVERT_TYPED_GRAPH = f"""
WITH {TYPED_ENTRIES_CTE},
places AS (SELECT csr_index AS pos FROM map_user UNION ALL SELECT count(*) FROM map_user),
steps AS (
    SELECT t.edge_type, pos, count(e.csr_source) AS step
    FROM (SELECT unnest(['follows', 'livesin', 'likes']) AS edge_type, pos FROM places) t
    LEFT JOIN entries e ON e.edge_type = t.edge_type AND e.csr_source + 1 = pos GROUP BY ALL)
SELECT 'mapping_' || node_type AS array_name, csr_index AS pos, id AS value FROM mappings
UNION ALL
SELECT 'indptr_' || edge_type, pos, CAST(sum(step) OVER (PARTITION BY edge_type ORDER BY pos) AS VARCHAR) FROM steps
UNION ALL
SELECT 'indices_' || edge_type, row_number() OVER (PARTITION BY edge_type ORDER BY csr_source, csr_target) - 1,
       CAST(csr_target AS VARCHAR)
FROM entries
UNION ALL SELECT 'metadata', 0, CAST(count(*) AS VARCHAR) FROM mappings
UNION ALL SELECT 'metadata', 1, CAST(count(*) AS VARCHAR) FROM entries
UNION ALL SELECT 'metadata', 2, 'true'
"""

CONVERT_DATABASE_TO_FILES = f"""
WITH arrays AS ({CONVERT_TYPED_GRAPH})
SELECT 'csr_graph_' || array_name || '.parquet' AS file_name, pos, value
FROM (FROM arrays WHERE array_name <> 'metadata'
      UNION ALL SELECT replace(array_name, 'mapping', 'nodes'), pos, value FROM arrays WHERE array_name LIKE 'mapping%'
      UNION ALL SELECT array_name, 0, value FROM arrays WHERE array_name = 'metadata' AND pos = 1)
"""

CONVERT_UNDIRECTED_GRAPH = f"""
WITH {UNDIRECTED_ENTRIES_CTE}
SELECT row_number() OVER (ORDER BY csr_source, csr_target, since, weight, created_at) - 1 AS pos, * FROM both_ways
"""

CONVERT_WITH_EDGE_LIMIT = f"""
WITH {TYPED_ENTRIES_CTE}
SELECT edge_type, row_number() OVER (PARTITION BY edge_type ORDER BY csr_source, csr_target) - 1 AS pos,
       csr_source, csr_target
FROM entries QUALIFY pos < 50000 // 3
"""

CONVERT_FALLBACK_ENDPOINTS = f"""
WITH {FOLLOW_ENTRIES_CTE}, pointers AS (SELECT count(*) + 1 AS n FROM nodes_user)
SELECT 'follows' AS edge_type, 'user' AS from_type, 'user' AS to_type, false AS fell_back,
       (SELECT n FROM pointers) AS n_pointers, count(*) AS n_entries
FROM follows
UNION ALL
SELECT 'livesin', 'user', 'user', true, (SELECT n FROM pointers), count(*)
FROM edges_livesin JOIN nodes_user a ON source = a.id JOIN nodes_user b ON target = b.id WHERE source <> target
"""

CONVERT_TEXT_KEYED_EDGES = f"""
WITH {TYPED_ENTRIES_CTE}
SELECT row_number() OVER (ORDER BY csr_source, csr_target, liked_on, stars, note) - 1 AS pos,
       csr_source, csr_target, target AS slug, liked_on, stars, note
FROM likes
"""

CONVERT_TO_CATALOG_TABLES = f"""
WITH {TYPED_ENTRIES_CTE}
SELECT 'csr_graph_' || unnest(['nodes_', 'mapping_']) || to_type AS table_name,
       (SELECT count(*) FROM mappings WHERE node_type = to_type) AS n_rows
FROM edge_types
UNION ALL SELECT 'csr_graph_indptr_' || edge_type, (SELECT count(*) + 1 FROM nodes_user) FROM edge_types
UNION ALL
SELECT 'csr_graph_indices_' || edge_type, count(csr_source) FROM edge_types LEFT JOIN entries USING (edge_type)
GROUP BY edge_type
UNION ALL SELECT 'csr_graph_metadata', 1
"""

CONVERT_RESUME_AFTER_STOP = f"""
WITH {FOLLOW_ENTRIES_CTE}, {slices("map_user", "follows")}
SELECT csr_index, id AS original_node_id, ptr_start, degree, target_sum FROM slices
"""

PUBLISH_BUNDLE_MANIFEST = """
SELECT type_name, 'CREATE ' || kind || ' TABLE ' || type_name || '(' || body
       || ') WITH (storage = ''./social_csr/social'');' AS statement
FROM (VALUES
    ('NODE', 'user', 'id INT64, name STRING, age INT64, club STRING, attrs STRING, PRIMARY KEY(id)'),
    ('NODE', 'city', 'id INT64, name STRING, population INT64, PRIMARY KEY(id)'),
    ('NODE', 'topic', 'slug STRING, title STRING, tier INT16, score FLOAT, is_open BOOL, opened_on DATE, '
        || 'fee STRING, icon BLOB, aliases STRING, place STRING, PRIMARY KEY(slug)'),
    ('REL', 'follows', 'FROM user TO user, since INT32, weight DOUBLE, created_at TIMESTAMP'),
    ('REL', 'livesin', 'FROM user TO city'),
    ('REL', 'likes', 'FROM user TO topic, liked_on DATE, stars INT8, note STRING')) t(kind, type_name, body)
"""

CONVERT_RELATIONAL_GRAPH = """
WITH suppliers AS (SELECT s_suppkey, row_number() OVER (ORDER BY s_suppkey) - 1 AS csr_source FROM supplier),
parts AS (SELECT p_partkey, row_number() OVER (ORDER BY p_partkey) - 1 AS csr_target FROM part)
SELECT row_number() OVER (ORDER BY csr_source, csr_target, l_quantity) - 1 AS pos,
       csr_source, csr_target, l_quantity AS quantity
FROM lineitem JOIN suppliers ON l_suppkey = s_suppkey JOIN parts ON l_partkey = p_partkey
WHERE l_suppkey <> l_partkey
"""

CONVERT_WITHOUT_LOSS = """
SELECT 'nodes_user' AS table_name, count(id) AS n_rows
FROM (SELECT id FROM nodes_user UNION SELECT unnest([source, target]) FROM edges_follows
      UNION SELECT source FROM edges_livesin UNION SELECT source FROM edges_likes)
UNION ALL SELECT 'nodes_city', count(id) FROM (SELECT id FROM nodes_city UNION SELECT target FROM edges_livesin)
UNION ALL SELECT 'nodes_topic', count(slug) FROM (SELECT slug FROM nodes_topic UNION SELECT target FROM edges_likes)
UNION ALL SELECT 'indices_follows', count(source) FROM edges_follows WHERE target IS NOT NULL
UNION ALL SELECT 'indices_livesin', count(source) FROM edges_livesin WHERE target IS NOT NULL
UNION ALL SELECT 'indices_likes', count(source) FROM edges_likes WHERE target IS NOT NULL
"""

SCAN_BUNDLE_EDGES = f"""
WITH {TYPED_ENTRIES_CTE}
SELECT edge_type, source, target, since, weight, created_at, liked_on, stars, note
FROM (SELECT 'follows' AS edge_type, * REPLACE (CAST(target AS VARCHAR) AS target) FROM follows
      UNION ALL BY NAME SELECT 'livesin' AS edge_type, * REPLACE (CAST(target AS VARCHAR) AS target) FROM livesin
      UNION ALL BY NAME SELECT 'likes' AS edge_type, * FROM likes)
"""

SCAN_BUNDLE_NODES = """
SELECT row_number() OVER (ORDER BY id, name, age, club) - 1 AS pos, id, name, age, club, id AS mapped_id
FROM nodes_user
"""

ASSIGN_DENSE_IDS = f"WITH {TYPED_ENTRIES_CTE} SELECT node_type, csr_index, id AS original_node_id FROM mappings"

ENCODE_TYPED_EDGES = f"WITH {TYPED_ENTRIES_CTE} SELECT * FROM entries"

SYMMETRIZE_EDGE_LIST = """
SELECT unnest([source, target]) AS source, unnest([target, source]) AS target, since, weight, created_at
FROM (SELECT * FROM edges_follows WHERE source <> target)
"""

BUILD_ROW_POINTERS = f"""
WITH {UNDIRECTED_ENTRIES_CTE}, {slices("map_user", "both_ways")}
SELECT csr_index, id AS original_node_id, degree, ptr_start, ptr_start + degree AS ptr_end FROM slices
"""

SORT_EDGE_LIST = """
SELECT row_number() OVER (ORDER BY source, target, since, weight, created_at) - 1 AS pos, * FROM edges_follows
"""
