"""DuckDB reference query for the final result of cluster assignment in :mod:`cohortkit.streaming.job_seekers`."""

from cohortkit.plans.entities_sql import squared_distances_to, utc_day

_SEGMENT_DISTANCES = squared_distances_to(
    {"city_development_index": 0.14, "training_hours": 57},
    [(6.3817, 0.7391), (4.2563, 0.9127), (5.9241, 3.0719)],
)

DAILY_CLUSTERS = f"""
SELECT {utc_day("enrolled_at")} AS enrol_day, coalesce(list_position(d, list_min(d)) - 1, -1)::INTEGER AS cluster,
    count(*) AS n_rows, avg(list_min(d)) AS mean_squared_distance
FROM (SELECT *, {_SEGMENT_DISTANCES} AS d FROM job_seekers) GROUP BY enrol_day, cluster
"""
