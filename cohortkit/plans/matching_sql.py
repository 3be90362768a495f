"""DuckDB SQL equivalents of the exact similarity searches in :mod:`cohortkit.plans.matching`."""

from cohortkit.plans.entities_sql import vocabulary, weights


def _rank(partition_key: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_key} ORDER BY round(similarity, 9) DESC, researcher_id))::INTEGER"


BEST_RESEARCHERS_FOR_NEW_STARTUPS = f"""
WITH vocabulary AS {vocabulary()},
scores AS (
    SELECT s.id AS new_startup_id, r.id AS researcher_id, sum(s.weight * r.weight) AS similarity
    FROM {weights("new_startups", "new_startup_id")} AS s
    JOIN {weights("researchers", "researcher_id")} AS r USING (term)
    GROUP BY ALL
)
SELECT new_startup_id, {_rank("new_startup_id")} AS match_rank, researcher_id, similarity
FROM scores QUALIFY match_rank <= 10
"""

BEST_RESEARCHERS_AT_HOST_INSTITUTION = f"""
WITH vocabulary AS {vocabulary()},
s AS (SELECT * FROM startups JOIN {weights("startups", "startup_id")} ON id = startup_id),
r AS (SELECT * FROM researchers JOIN {weights("researchers", "researcher_id")} ON id = researcher_id),
scores AS (
    SELECT startup_id, researcher_id, institution_id, sum(s.weight * r.weight) AS similarity
    FROM s JOIN r USING (institution_id, term) GROUP BY ALL
)
SELECT startup_id, {_rank("startup_id")} AS match_rank, researcher_id, institution_id, similarity
FROM scores QUALIFY match_rank <= 3
"""
