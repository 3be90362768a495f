"""DuckDB reference queries that reproduce the results of corpus jobs, where expressible in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY n_points DESC, doc_id NULLS LAST)
"""

# Applies the default URL rules. Only covers pages without aliases (redirects or canonical links).
PAGE_VERDICTS_SQL = r"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), located AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict,
       NULL::VARCHAR AS blocked_alias
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(domain || prefix) DESC) = 1
"""
