"""DuckDB SQL equivalents of the :mod:`cohortkit.plans.clustering` jobs that need no random initialisation."""

from collections.abc import Sequence

from cohortkit.plans.entities_sql import (
    CAREER_MEASURES,
    standardised_careers,
    squared_distances_to,
    format_each,
)

_STAGE_DISTANCES = squared_distances_to(
    {"age": 11, "job_satisfaction": 2.3, "salary": 35000},
    [(2.4571, 2.8113, 1.2379), (3.6319, 1.5407, 2.0931), (4.9973, 3.2461, 3.4787)],
)

CAREER_STAGE_LABELS = f"""
SELECT row_id, age, job_satisfaction, salary, (list_position(d, list_min(d)) - 1)::INTEGER AS cluster,
    sqrt(list_min(d)) AS distance
FROM (SELECT *, {_STAGE_DISTANCES} AS d FROM careers)
"""

_POINT = f"[{format_each('z_{c}', CAREER_MEASURES)}]"


def _lloyd(ks: Sequence[int], n_iterations: int = 20) -> str:
    """Unroll Lloyd's algorithm into CTEs; the ``labels`` CTE holds the final assignment for each k."""
    mean_exprs = ", ".join(
        f"avg(point[{axis}])" for axis in range(1, len(CAREER_MEASURES) + 1)
    )

    def assign_clusters(iteration: int) -> str:
        return f"""(SELECT k, row_id, point, cluster, list_distance(point, centre) AS distance
            FROM points, centres{iteration}
            QUALIFY row_number() OVER (PARTITION BY k, row_id ORDER BY distance, cluster) = 1)"""

    iteration_ctes = "".join(f"""centres{i + 1} AS MATERIALIZED (
            SELECT k, cluster, coalesce(mean, centre) AS centre FROM centres{i}
            LEFT JOIN (SELECT k, cluster, [{mean_exprs}] AS mean FROM {assign_clusters(i)} GROUP BY k, cluster) USING (k, cluster)
        ),""" for i in range(n_iterations))
    return f"""WITH points AS MATERIALIZED (SELECT row_id, {_POINT} AS point FROM {standardised_careers()}),
        ks AS (SELECT unnest({list(ks)}) AS k),
        firsts AS (
            SELECT point AS centre, row_number() OVER (ORDER BY min(row_id)) - 1 AS cluster FROM points GROUP BY point
        ),
        centres0 AS MATERIALIZED (SELECT k, cluster, centre FROM ks JOIN firsts ON cluster < k),
        {iteration_ctes}
        labels AS {assign_clusters(n_iterations)}"""


REPRODUCIBLE_CAREER_CLUSTERS = (
    f"{_lloyd([3])} SELECT row_id, cluster::INTEGER AS cluster, distance FROM labels"
)

CAREER_ELBOW_CURVE = f"""
{_lloyd(range(2, 8))}
SELECT k, coalesce(sum(distance * distance), 0) AS wssse FROM ks LEFT JOIN labels USING (k) GROUP BY k
"""

# Brute-force silhouette scores from all pairwise distances in points(id, label, point).
_PAIRWISE_SCORES = """
to_clusters AS (
    SELECT p.id, p.label, q.label AS other, avg(pow(list_distance(p.point, q.point), 2)) FILTER (p.id <> q.id) AS gap
    FROM points AS p, points AS q GROUP BY ALL
),
nearest AS (
    SELECT id, label, min(gap) FILTER (other = label) AS a, min(gap) FILTER (other <> label) AS b,
        first(other ORDER BY gap, other) FILTER (other <> label) AS neighbor_label
    FROM to_clusters GROUP BY id, label
),
scores AS (
    SELECT *, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END
        AS silhouette
    FROM nearest
)"""

SILHOUETTE_BY_OCCUPATION = f"""
WITH points AS (
    SELECT row_id AS id, occupation AS label, {_POINT} AS point FROM {standardised_careers("occupation IS NOT NULL")}
), {_PAIRWISE_SCORES}
SELECT label AS occupation, count(*) AS n_points, avg(silhouette) AS mean_silhouette,
    (SELECT avg(silhouette) FROM scores) AS overall_silhouette
FROM scores GROUP BY label
"""

SILHOUETTE_BY_EMBEDDING = f"""
WITH points AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS point FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), {_PAIRWISE_SCORES}
SELECT id AS vec_id, label, silhouette, neighbor_label FROM scores
"""
