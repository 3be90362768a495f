"""DuckDB reference queries for the final results of :mod:`cohortkit.streaming.researchers`."""

from cohortkit.plans.entities_sql import term_counts, vocabulary, weights

RESEARCHER_TERM_STATISTICS = f"""
SELECT term, count(*) AS doc_freq, sum(term_count)::BIGINT AS term_count,
    ln((1 + (SELECT count(*) FROM researchers)) / (1 + count(*))) + 1 AS idf, min(listed_at) AS first_listed_at
FROM researchers JOIN {term_counts("researchers", "researcher_id")} ON id = researcher_id
GROUP BY term
"""

SUGGESTED_STARTUPS = f"""
WITH vocabulary AS {vocabulary()},
scores AS (
    SELECT r.id AS researcher_id, s.id AS new_startup_id, sum(s.weight * r.weight) AS similarity
    FROM {weights("new_startups", "new_startup_id")} AS s
    JOIN {weights("researchers", "researcher_id", "research_area")} AS r USING (term)
    GROUP BY ALL
)
SELECT researcher_id, new_startup_id, similarity FROM researchers LEFT JOIN scores USING (researcher_id)
QUALIFY row_number() OVER (PARTITION BY researcher_id ORDER BY round(similarity, 9) DESC, new_startup_id) = 1
"""
