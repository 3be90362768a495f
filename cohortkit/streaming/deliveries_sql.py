"""DuckDB reference query for the final result of :mod:`cohortkit.streaming.deliveries`."""

from cohortkit.plans.entities_sql import SPLIT_LINES

INGESTED_LINE_COUNTS = f"""
SELECT dataset, count(*) FILTER (len(f) = width) AS n_accepted, count(*) - n_accepted AS n_rejected,
    coalesce(sum(width - list_count(f)) FILTER (len(f) = width), 0)::BIGINT AS n_empty_fields
FROM {SPLIT_LINES} WHERE line_no <> 0 GROUP BY dataset
"""
