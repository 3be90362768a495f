"""DuckDB SQL equivalents of the jobs in :mod:`cohortkit.plans.text`."""

from cohortkit.plans.entities_sql import (
    PROFILE_TEXT,
    WHITESPACE,
    clean_text,
    format_each,
    records,
    term_counts,
    union,
    vocabulary,
    weights,
)

_SIDES = ("startup", "researcher")
_STOP_LIST = "(SELECT coalesce(list(word), []) FROM stop_words)"

CLEAN_DESCRIPTIONS = union(
    f"SELECT '{side}' AS side, {side}_id AS entity_id, {clean_text('description')} AS clean_text FROM {side}s"
    for side in _SIDES
)

RESEARCHER_WORDS = rf"""
SELECT researcher_id, len(words)::INTEGER AS n_words,
    list_filter(words, lambda w: NOT list_contains(stop_list, w)) AS tokens
FROM (
    SELECT researcher_id, regexp_extract_all(lower(coalesce(description, '')), '[\pL\pN_][\pL\pN_]+') AS words,
        {_STOP_LIST} AS stop_list
    FROM researchers
)
"""

PROFILE_TOKENS = f"""
WITH cut AS (
    SELECT row_id, {PROFILE_TEXT} AS profile, {_STOP_LIST} AS stop_list,
        regexp_split_to_array(lower(profile), '[{WHITESPACE}]') AS pieces,
        coalesce(list_max(list_transform(pieces, lambda piece, n: CASE WHEN piece <> '' THEN n END)), 0) AS last_filled
    FROM faculty
)
SELECT row_id, CASE WHEN profile = '' THEN [''] ELSE pieces[1:last_filled] END AS tokens,
    list_filter(tokens, lambda token: NOT list_contains(stop_list, token)) AS kept_tokens
FROM cut
"""

STARTUP_VOCABULARY = f"SELECT * FROM {vocabulary()}"

STARTUP_WEIGHTS = f"""
WITH vocabulary AS {vocabulary()}
SELECT id AS startup_id, term, term_count, weight FROM {weights("startups", "startup_id")}
"""

RESEARCHER_WEIGHTS = f"""
WITH vocabulary AS {vocabulary()}
SELECT id AS researcher_id, term, term_count, weight FROM {weights("researchers", "researcher_id")}
"""


def _vector_rows(side: str) -> str:
    return f"""SELECT '{side}' AS side, {side}_id AS entity_id,
        coalesce(list(term_index ORDER BY term) FILTER (term IS NOT NULL), []) AS term_indices,
        coalesce(list(weight ORDER BY term) FILTER (term IS NOT NULL), []) AS weights
        FROM {side}s LEFT JOIN {weights(f"{side}s", f"{side}_id")} ON id = {side}_id GROUP BY {side}_id"""


TERM_VECTORS = f"WITH vocabulary AS {vocabulary()} {union(map(_vector_rows, _SIDES))}"


def _matrix_rows(side: str) -> str:
    terms = [
        "battery",
        "clinical",
        "energy",
        "fieldwork",
        "genome",
        "health",
        "robot",
        "software",
    ]
    return f"""SELECT '{side}' AS side, {side}_id AS entity_id,
        {format_each("coalesce(max(weight) FILTER (term = '{c}'), 0) AS {c}", terms)}
        FROM {side}s LEFT JOIN {weights(f"{side}s", f"{side}_id")} ON id = {side}_id GROUP BY {side}_id"""


TERM_MATRIX = f"WITH vocabulary AS {vocabulary()} {union(map(_matrix_rows, _SIDES))}"

RESEARCHER_COVERAGE = f"""
SELECT researcher_id, coalesce(sum(term_count), 0)::BIGINT AS n_terms,
    coalesce(sum(term_count) FILTER (idf IS NOT NULL), 0)::BIGINT AS n_known,
    n_known / nullif(n_terms, 0) AS coverage,
    first(term ORDER BY term_count DESC, term) FILTER (idf IS NULL) AS top_unknown
FROM researchers
LEFT JOIN {term_counts("researchers", "researcher_id")} ON id = researcher_id
LEFT JOIN {vocabulary()} USING (term)
GROUP BY researcher_id
"""

DELIVERED_WEIGHTS = f"""
WITH pitches AS {records("startups", ["startup_name", "description"])},
summaries AS {records("researchers", ["full_name", "research_area", "description"])},
vocabulary AS {vocabulary("pitches", "line_id")}
SELECT id AS line_id, 'startups' AS side, term, term_index, weight FROM {weights("pitches", "line_id")}
UNION ALL
SELECT id, 'researchers', term, term_index, weight FROM {weights("summaries", "line_id")}
"""

PROFILE_TOKEN_WEIGHTS = f"""
WITH counts AS (
    SELECT row_id, token, count(*) AS token_count
    FROM (SELECT row_id, unnest(regexp_split_to_array(lower({PROFILE_TEXT}), '[{WHITESPACE}]')) AS token FROM faculty)
    WHERE token <> '' AND token NOT IN (SELECT word FROM stop_words) GROUP BY ALL
),
rated AS (
    SELECT *, ln((1 + (SELECT count(*) FROM faculty)) / (1 + count(*) OVER (PARTITION BY token))) AS idf FROM counts
)
SELECT *, token_count * idf AS weight FROM rated
"""
