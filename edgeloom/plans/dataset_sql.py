"""Common table expressions (CTEs) shared by the reference SQL queries of several jobs."""


def _mapping(node_type: str, key: str) -> str:
    index_expr = f"row_number() OVER (ORDER BY {key} NULLS LAST) - 1"
    return f"map_{node_type} AS MATERIALIZED (SELECT {index_expr} AS csr_index, {key} AS id FROM nodes_{node_type})"


def _entries(
    edge_type: str, to_type: str, condition: str = "e.source <> e.target"
) -> str:
    return f"""{edge_type} AS MATERIALIZED (
    SELECT a.csr_index AS csr_source, b.csr_index AS csr_target, e.*
    FROM edges_{edge_type} e JOIN map_user a ON e.source = a.id JOIN map_{to_type} b ON e.target = b.id
    WHERE {condition})"""


def exclusive_prefix_sum(value: str, window: str) -> str:
    return f"CAST(sum({value}) OVER ({window}) - {value} AS BIGINT)"


def slices(mapping: str, entries: str, group: str = "") -> str:
    """Build the ``slices`` CTE: the node mapping plus each node's degree, start offset and sum of target indices."""
    group_condition, partition = (
        (f"AND e.{group} = m.{group}", f"PARTITION BY {group}") if group else ("", "")
    )
    return f"""slices AS (
    SELECT * EXCLUDE (target_sum), {exclusive_prefix_sum("degree", f"{partition} ORDER BY csr_index")} AS ptr_start, target_sum
    FROM (SELECT m.*, count(e.csr_target) AS degree, CAST(coalesce(sum(e.csr_target), 0) AS BIGINT) AS target_sum
          FROM {mapping} m LEFT JOIN {entries} e ON e.csr_source = m.csr_index {group_condition} GROUP BY ALL))"""


def winners(cte_name: str, entity: str, key_columns: str) -> str:
    """Build a CTE that selects the latest change (put or drop) for each node or edge key."""
    not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in [*key_columns.split(", "), "changed_at"]
    )
    return f"""{cte_name} AS (
    SELECT *, op = 'put_{entity}' AS live FROM graph_changes WHERE op IN ('put_{entity}', 'drop_{entity}') AND {not_null}
    QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY changed_at DESC, change_id DESC) = 1)"""


FOLLOW_ENTRIES_CTE = f"{_mapping('user', 'id')}, {_entries('follows', 'user')}"

UNDIRECTED_ENTRIES_CTE = f"""{FOLLOW_ENTRIES_CTE}, both_ways AS (
    SELECT csr_source, csr_target, since, weight, created_at FROM follows
    UNION ALL SELECT csr_target, csr_source, since, weight, created_at FROM follows)"""

TYPED_ENTRIES_CTE = f"""{FOLLOW_ENTRIES_CTE}, {_mapping("city", "id")}, {_mapping("topic", "slug")},
{_entries("livesin", "city")}, {_entries("likes", "topic", "true")},
entries AS (
    SELECT 'follows' AS edge_type, csr_source, csr_target FROM follows
    UNION ALL SELECT 'livesin', csr_source, csr_target FROM livesin
    UNION ALL SELECT 'likes', csr_source, csr_target FROM likes),
mappings AS (
    SELECT 'user' AS node_type, csr_index, CAST(id AS VARCHAR) AS id FROM map_user
    UNION ALL SELECT 'city', csr_index, CAST(id AS VARCHAR) FROM map_city
    UNION ALL SELECT 'topic', csr_index, id FROM map_topic),
edge_types(edge_type, to_type) AS (VALUES ('follows', 'user'), ('livesin', 'city'), ('likes', 'topic'))"""

VALID_EDGES_CTE = """ids AS (SELECT DISTINCT id FROM nodes_user WHERE id IS NOT NULL),
known AS (SELECT * FROM edges_follows WHERE source IN (SELECT id FROM ids) AND target IN (SELECT id FROM ids))"""

ARCS_CTE = f"{VALID_EDGES_CTE}, arcs AS MATERIALIZED (SELECT DISTINCT source, target FROM known WHERE source <> target)"

LINKS_CTE = f"{ARCS_CTE}, links AS MATERIALIZED (SELECT DISTINCT * FROM (FROM arcs UNION ALL SELECT target, source FROM arcs))"

COMPONENTS_CTE = f"""{LINKS_CTE}, components(id, component) USING KEY (id) AS (
    SELECT id, id FROM ids
    UNION ALL
    SELECT l.target, min(c.component)
    FROM components c JOIN links l ON l.source = c.id JOIN recurring.components t ON t.id = l.target
    WHERE c.component < t.component GROUP BY l.target)"""

LINK_ENTRIES_CTE = """link_entries AS (
    SELECT a.csr_index AS csr_source, b.csr_index AS csr_target
    FROM links JOIN ranked a ON source = a.id JOIN ranked b ON target = b.id)"""
