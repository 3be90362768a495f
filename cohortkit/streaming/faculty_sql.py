"""DuckDB reference queries for the final results of :mod:`cohortkit.streaming.faculty`."""

from cohortkit.plans.cleaning_sql import cleaned_faculty
from cohortkit.plans.entities_sql import (
    FACULTY_TEXTS,
    PROFILE_TEXT,
    format_each,
    is_blank,
    utc_day,
)

_MONITORED_COLUMNS = ["department", "expertise", "start_year", "years_of_experience"]

DAILY_BLANKS = f"""
SELECT {utc_day("scraped_at")} AS scrape_day, count(*) AS n_rows,
    {format_each("count(*) FILTER (" + is_blank("{c}") + ") AS blank_{c}", _MONITORED_COLUMNS)}
FROM faculty GROUP BY scrape_day
"""

CLEANED_WITH_FIRST_WEEK_VALUES = f"""
SELECT row_id, faculty_id, {format_each("{c}", FACULTY_TEXTS)}, start_year, years_of_experience
FROM {cleaned_faculty("faculty", "epoch_us(scraped_at) < epoch_us(TIMESTAMP '2025-01-08')")}
"""

CURRENT_PROFILES = f"""
SELECT faculty_id, row_id, scraped_at, full_name AS entity_name, {PROFILE_TEXT} AS text_features,
    count(*) OVER (PARTITION BY faculty_id) AS n_scrapes
FROM faculty WHERE faculty_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY faculty_id ORDER BY scraped_at DESC NULLS LAST, row_id DESC) = 1
"""
