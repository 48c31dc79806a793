"""Reference SQL queries for the expected results of the archive jobs."""

from edgeloom.plans.dataset_sql import exclusive_prefix_sum

_NORMALIZED_MANIFEST = (
    r"regexp_replace(replace(lower(manifest), '`', ''), '\s+', ' ', 'g')"
)
_REL_TABLE_PATTERN = "create rel table ([^ (]+) ?[(] ?from ([^ ]+) to ([^ ,;)]+)"

_ENDPOINTS_CTE = f"""heads AS (
    SELECT bundle_id, regexp_extract_all({_NORMALIZED_MANIFEST}, '{_REL_TABLE_PATTERN}') AS found FROM stored_bundles),
endpoints AS (
    SELECT bundle_id, head.edge_type, head.from_type, head.to_type
    FROM (SELECT bundle_id, generate_subscripts(found, 1) AS place,
                 regexp_extract(unnest(found), '{_REL_TABLE_PATTERN}', ['edge_type', 'from_type', 'to_type']) AS head
          FROM heads)
    QUALIFY place = max(place) OVER (PARTITION BY bundle_id, head.edge_type)),
mapping AS (SELECT * FROM stored_keys WHERE file_kind = 'mapping'),
sizes AS (SELECT bundle_id, node_type, count(*) AS size FROM mapping GROUP BY ALL),
sized AS (
    SELECT e.*, a.size AS n_sources, b.size AS n_targets
    FROM endpoints e LEFT JOIN sizes a ON a.bundle_id = e.bundle_id AND a.node_type = from_type
                     LEFT JOIN sizes b ON b.bundle_id = e.bundle_id AND b.node_type = to_type)"""

_EXPANDED_ENTRIES_CTE = """owned AS (
    SELECT x.bundle_id, x.edge_type, a.pos AS csr_source, x.pos, x.pos - a.ptr AS slot, target AS csr_target, weight
    FROM (SELECT *, unnest(range(ptr, next_ptr)) AS place
          FROM (SELECT *, lead(ptr) OVER (PARTITION BY bundle_id, edge_type ORDER BY pos) AS next_ptr
                FROM stored_indptr)) a
    JOIN stored_indices x ON x.bundle_id = a.bundle_id AND x.edge_type = a.edge_type AND x.pos = a.place)"""

_POINTERS_CTE = """pointers AS (
    SELECT bundle_id, edge_type, count(*) AS n_pointers, arg_min(ptr, pos) AS first_ptr, arg_max(ptr, pos) AS last_ptr,
           count(*) FILTER (ptr < previous) AS n_falls
    FROM (SELECT *, lag(ptr) OVER (PARTITION BY bundle_id, edge_type ORDER BY pos) AS previous FROM stored_indptr)
    GROUP BY ALL)"""

_VIOLATIONS_CTE = """lengths AS (
    SELECT bundle_id, node_type, count(*) FILTER (file_kind = 'nodes') AS n_rows,
           count(*) FILTER (file_kind = 'mapping') AS n_mapped
    FROM stored_keys GROUP BY ALL),
violations AS (
    SELECT bundle_id, node_type, pos, n.node_id AS stored_id, m.node_id AS mapped_id
    FROM stored_keys n JOIN stored_keys m USING (bundle_id, node_type, pos) JOIN lengths USING (bundle_id, node_type)
    WHERE n.file_kind = 'nodes' AND m.file_kind = 'mapping' AND n_rows = n_mapped
      AND n.node_id IS DISTINCT FROM m.node_id)"""

DECODE_STORED_BUNDLES = f"""
WITH {_ENDPOINTS_CTE}, {_EXPANDED_ENTRIES_CTE}
SELECT o.bundle_id, o.edge_type, csr_source, o.pos, a.node_id AS source, b.node_id AS target, weight
FROM owned o JOIN endpoints USING (bundle_id, edge_type)
JOIN mapping a ON a.bundle_id = o.bundle_id AND a.node_type = from_type AND a.pos = csr_source
JOIN mapping b ON b.bundle_id = o.bundle_id AND b.node_type = to_type AND b.pos = csr_target
WHERE o.bundle_id IN (SELECT bundle_id FROM stored_bundles WHERE n_nodes IS NOT NULL)
"""

LIST_SKIPPED_EDGE_TYPES = f"""
WITH {_ENDPOINTS_CTE}
SELECT bundle_id, edge_type, from_type, to_type,
       CASE WHEN n_nodes IS NULL THEN 'no_metadata' WHEN filled IS NULL THEN 'no_indices'
            WHEN from_type IS NULL THEN 'no_endpoints' WHEN n_sources IS NULL THEN 'no_source_mapping'
            WHEN n_targets IS NULL THEN 'no_target_mapping' ELSE 'ok' END AS status
FROM (SELECT DISTINCT bundle_id, edge_type FROM stored_indptr)
LEFT JOIN (SELECT DISTINCT bundle_id, edge_type, true AS filled FROM stored_indices) USING (bundle_id, edge_type)
LEFT JOIN sized USING (bundle_id, edge_type) LEFT JOIN stored_bundles USING (bundle_id)
"""

VERIFY_NODE_OFFSETS = f"""
WITH {_VIOLATIONS_CTE}
SELECT bundle_id, node_type,
       CASE WHEN n_mapped = 0 THEN 'no_mapping' WHEN n_mapped <> n_rows THEN 'length_mismatch'
            WHEN count(pos) > 0 THEN 'violated' ELSE 'ok' END AS status,
       n_rows, n_mapped, CASE WHEN n_mapped = n_rows THEN count(pos) END AS n_violations
FROM lengths LEFT JOIN violations USING (bundle_id, node_type) WHERE n_rows > 0
GROUP BY bundle_id, node_type, n_rows, n_mapped
"""

FIRST_OFFSET_VIOLATIONS = f"""
WITH {_VIOLATIONS_CTE}
SELECT *, count(*) OVER (PARTITION BY bundle_id, node_type) > 5 AS has_more FROM violations
QUALIFY row_number() OVER (PARTITION BY bundle_id, node_type ORDER BY pos) <= 5
"""

VERIFY_CSR_ARRAYS = f"""
WITH {_ENDPOINTS_CTE}, {_POINTERS_CTE},
entries AS (
    SELECT bundle_id, edge_type, count(*) AS stored, count(*) FILTER (target < previous AND opens IS NULL) AS unsorted,
           count(*) FILTER (target < 0 OR target >= n_targets) AS outside
    FROM (SELECT *, lag(target) OVER (PARTITION BY bundle_id, edge_type ORDER BY pos) AS previous FROM stored_indices)
    LEFT JOIN (SELECT DISTINCT bundle_id, edge_type, ptr AS pos, true AS opens FROM stored_indptr)
        USING (bundle_id, edge_type, pos)
    LEFT JOIN sized USING (bundle_id, edge_type) GROUP BY ALL)
SELECT bundle_id, edge_type, n_pointers, coalesce(stored, 0) AS n_entries, first_ptr = 0 AS starts_at_zero,
       last_ptr = coalesce(stored, 0) AS ends_at_entries, n_falls, coalesce(unsorted, 0) AS n_unsorted,
       n_pointers = n_sources + 1 AS length_ok, CASE WHEN n_targets > 0 THEN coalesce(outside, 0) END AS n_outside
FROM pointers LEFT JOIN entries USING (bundle_id, edge_type) LEFT JOIN sized USING (bundle_id, edge_type)
"""

VERIFY_BUNDLE_METADATA = """
SELECT bundle_id, n_nodes, n_edges, directed, counted_nodes, counted_edges,
       CASE WHEN n_nodes IS NULL OR n_edges IS NULL THEN 'no_metadata'
            WHEN n_nodes = counted_nodes AND n_edges = counted_edges THEN 'ok' ELSE 'mismatch' END AS status
FROM (SELECT *,
        (SELECT count(*) FROM stored_keys k WHERE k.bundle_id = b.bundle_id AND file_kind = 'nodes') AS counted_nodes,
        (SELECT count(*) FROM stored_indices x WHERE x.bundle_id = b.bundle_id) AS counted_edges
      FROM stored_bundles b)
"""

VERIFY_UNDIRECTED_SYMMETRY = f"""
WITH {_EXPANDED_ENTRIES_CTE},
arcs AS (SELECT bundle_id, edge_type, csr_source AS x, csr_target AS y, count(*) AS n FROM owned GROUP BY ALL),
turned AS (SELECT bundle_id, edge_type, y AS x, x AS y, n AS back FROM arcs)
SELECT bundle_id, edge_type, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_arcs,
       CAST(coalesce(sum(n) FILTER (x = y), 0) AS BIGINT) AS n_loops,
       CAST(coalesce(sum(greatest(n - coalesce(back, 0), 0)), 0) AS BIGINT) AS n_unmatched
FROM (SELECT DISTINCT bundle_id, edge_type FROM stored_indptr JOIN stored_bundles USING (bundle_id) WHERE NOT directed)
LEFT JOIN arcs USING (bundle_id, edge_type) LEFT JOIN turned USING (bundle_id, edge_type, x, y) GROUP BY ALL
"""

EXPAND_STORED_POINTERS = f"WITH {_EXPANDED_ENTRIES_CTE} SELECT * FROM owned"

CONCAT_STORED_BUNDLES = f"""
WITH {_EXPANDED_ENTRIES_CTE}, {_POINTERS_CTE},
usable AS (
    SELECT bundle_id, {exclusive_prefix_sum("n", "ORDER BY bundle_id")} AS first_node,
           {exclusive_prefix_sum("last_ptr", "ORDER BY bundle_id")} AS first_entry
    FROM (SELECT bundle_id, count(*) AS n FROM stored_keys WHERE node_type = 'nodes' AND file_kind = 'mapping'
          GROUP BY ALL)
    JOIN (SELECT * FROM pointers WHERE edge_type = 'edges') USING (bundle_id)
    LEFT JOIN (SELECT bundle_id, count(*) AS e, min(target) AS low, max(target) AS high FROM stored_indices
               WHERE edge_type = 'edges' GROUP BY ALL) USING (bundle_id)
    WHERE n_pointers = n + 1 AND first_ptr = 0 AND n_falls = 0 AND last_ptr = coalesce(e, 0)
      AND coalesce(low >= 0 AND high < n, true))
SELECT pos + first_entry AS pos, bundle_id, csr_source + first_node AS csr_source,
       csr_target + first_node AS csr_target, weight
FROM owned JOIN usable USING (bundle_id) WHERE edge_type = 'edges'
"""

REPAIR_STORED_BUNDLES = f"""
WITH {_ENDPOINTS_CTE},
keys AS (
    SELECT *, count(*) OVER (PARTITION BY bundle_id, node_type, file_kind) AS n_keys FROM stored_keys
    QUALIFY 2 * n_keys + (file_kind = 'mapping')::INT > count(*) OVER (PARTITION BY bundle_id, node_type)),
key_counts AS (SELECT DISTINCT bundle_id, node_type AS from_type, n_keys FROM keys),
types AS (FROM endpoints JOIN key_counts USING (bundle_id, from_type)),
stored AS (
    SELECT *, count(*) OVER (PARTITION BY bundle_id, edge_type) = n_keys AS lacks_zero
    FROM stored_indptr JOIN types USING (bundle_id, edge_type)),
pointers AS (
    SELECT *, lead(ptr) OVER (PARTITION BY bundle_id, edge_type ORDER BY node) AS next_ptr
    FROM (SELECT bundle_id, edge_type, n_keys, pos + lacks_zero::INT AS node, ptr FROM stored
          UNION ALL SELECT DISTINCT bundle_id, edge_type, n_keys, 0, 0 FROM stored WHERE lacks_zero)),
entries AS (
    SELECT x.*, k.node_id, k.pos IS NOT NULL AS is_known
    FROM stored_indices x JOIN types t USING (bundle_id, edge_type)
    LEFT JOIN keys k ON k.bundle_id = x.bundle_id AND k.node_type = t.to_type AND k.pos = x.target),
usable AS (
    SELECT bundle_id, edge_type, max(ptr) FROM pointers GROUP BY bundle_id, edge_type, n_keys
    HAVING count(*) = n_keys + 1 AND min(ptr) = 0 AND bool_and(next_ptr >= ptr)
    INTERSECT SELECT bundle_id, edge_type, count(*) FROM entries GROUP BY ALL HAVING bool_and(is_known)),
owners AS (
    SELECT bundle_id, edge_type, node, unnest(range(ptr, next_ptr)) AS pos
    FROM pointers SEMI JOIN usable USING (bundle_id, edge_type))
SELECT e.bundle_id, e.edge_type,
       row_number() OVER (PARTITION BY e.bundle_id, e.edge_type ORDER BY node, e.target, e.pos) - 1 AS pos,
       node AS csr_source, e.target AS csr_target, k.node_id AS source, e.node_id AS target, weight
FROM entries e JOIN owners USING (bundle_id, edge_type, pos) JOIN types t USING (bundle_id, edge_type)
JOIN keys k ON k.bundle_id = e.bundle_id AND k.node_type = t.from_type AND k.pos = node
"""
