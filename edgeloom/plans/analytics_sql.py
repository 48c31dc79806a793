"""Reference SQL queries for the exact analytics jobs."""

from edgeloom.plans.dataset_sql import (
    ARCS_CTE,
    COMPONENTS_CTE,
    VALID_EDGES_CTE,
    LINKS_CTE,
)

_EDGE_LENGTHS = "SELECT source, target, min(weight) AS length FROM known WHERE weight > 0 AND isfinite(weight) GROUP BY ALL"


def _distance_ctes(lengths_query: str) -> str:
    return f"""lengths AS MATERIALIZED ({lengths_query}),
root AS (SELECT id FROM ids LEFT JOIN arcs ON target = id GROUP BY id ORDER BY count(source) DESC, id LIMIT 1),
distances(id, distance) USING KEY (id) AS (
    SELECT id, CAST(0 AS DOUBLE) FROM root
    UNION ALL
    SELECT target, min(d.distance + length)
    FROM distances d JOIN lengths ON source = d.id LEFT JOIN recurring.distances t ON t.id = target
    WHERE t.id IS NULL OR d.distance + length < t.distance GROUP BY target)"""


def _label_propagation_cte(step: int) -> str:
    return f"""labels_{step} AS (
    SELECT source AS id, label FROM links JOIN labels_{step - 1} ON id = target GROUP BY source, label
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, label) = 1)"""


BFS_LEVELS = f"""
WITH RECURSIVE {ARCS_CTE}, {_distance_ctes("SELECT *, 1 AS length FROM arcs")},
parents AS (
    SELECT target AS id, min(source) AS parent
    FROM arcs JOIN distances a ON a.id = source JOIN distances b ON b.id = target
    WHERE b.distance - a.distance = 1 GROUP BY target)
SELECT id, CAST(distance AS INTEGER) AS hops, parent
FROM ids LEFT JOIN distances USING (id) LEFT JOIN parents USING (id)
"""

WEIGHTED_SHORTEST_PATHS = f"""
WITH RECURSIVE {ARCS_CTE}, {_distance_ctes(_EDGE_LENGTHS)}
SELECT id, distance FROM ids LEFT JOIN distances USING (id)
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {COMPONENTS_CTE}
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM components
"""

LABEL_PROPAGATION = f"""
WITH {LINKS_CTE}, labels_0 AS (SELECT id, id AS label FROM ids), {", ".join(map(_label_propagation_cte, range(1, 11)))}
SELECT *, count(*) OVER (PARTITION BY label) AS size
FROM (SELECT id, coalesce(label, id) AS label FROM ids LEFT JOIN labels_10 USING (id))
"""

COUNT_TRIANGLES = f"""
WITH {LINKS_CTE}, rising AS (SELECT * FROM links WHERE source < target),
corners AS (
    SELECT unnest([a.source, a.target, b.target]) AS id
    FROM rising a JOIN rising b ON b.source = a.target JOIN rising c ON c.source = a.source AND c.target = b.target)
SELECT *, if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering
FROM (SELECT id, (SELECT count(*) FROM links WHERE source = id) AS degree,
             (SELECT count(*) FROM corners c WHERE c.id = ids.id) AS triangles
      FROM ids)
"""

APPROX_SIMILAR_NODES = f"""
WITH {LINKS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY source) AS degree FROM links QUALIFY degree >= 5)
SELECT a.source AS id_a, b.source AS id_b, count(*) / (a.degree + b.degree - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.target = b.target AND a.source < b.source
GROUP BY a.source, b.source, a.degree, b.degree HAVING jaccard >= 0.5
"""

AVERAGE_NEIGHBOUR_ATTRIBUTE = f"""
WITH {VALID_EDGES_CTE},
counting AS (
    SELECT source, weight, age
    FROM known JOIN (SELECT id, min(age) AS age FROM nodes_user WHERE age BETWEEN 0 AND 150 GROUP BY id) ON id = target
    WHERE source <> target AND weight > 0 AND isfinite(weight))
SELECT id, count(source) AS n_edges, coalesce(sum(weight), 0) AS total_weight,
       sum(weight * age) / sum(weight) AS mean_age
FROM ids LEFT JOIN counting ON source = id GROUP BY id
"""

SUGGEST_TWO_HOP_LINKS = f"""
WITH {ARCS_CTE},
paths AS (
    SELECT a.source, b.target, count(*) AS n_paths FROM arcs a JOIN arcs b ON b.source = a.target
    WHERE a.source <> b.target GROUP BY ALL)
SELECT source AS id, CAST(row_number() OVER (PARTITION BY source ORDER BY n_paths DESC, target) AS INTEGER) AS rank,
       target AS candidate, n_paths
FROM paths ANTI JOIN arcs USING (source, target) QUALIFY rank <= 5
"""

TOP_TOPICS_BY_CITY = """
WITH fans AS (
    SELECT h.target AS city_id, l.target AS slug, count(DISTINCT source) AS n_users
    FROM edges_livesin h JOIN edges_likes l USING (source)
    WHERE source IN (SELECT id FROM nodes_user) AND h.target IN (SELECT id FROM nodes_city)
      AND l.target IN (SELECT slug FROM nodes_topic)
    GROUP BY ALL)
SELECT city_id, CAST(row_number() OVER (PARTITION BY city_id ORDER BY n_users DESC, slug) AS INTEGER) AS rank,
       slug, n_users
FROM fans QUALIFY rank <= 5
"""
