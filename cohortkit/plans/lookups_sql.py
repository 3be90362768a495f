"""DuckDB SQL equivalents of the jobs in :mod:`cohortkit.plans.lookups`."""

from cohortkit.plans.entities_sql import CAREER_MEASURES, format_each, is_blank, is_nan

FACULTY_ROWS_BY_ID = "SELECT * FROM faculty WHERE faculty_id IN (56586, 556358)"

ROWS_WITHOUT_EXPERTISE = f"""
SELECT row_id, faculty_id, expertise,
    expertise IS NULL AS by_null,
    by_null OR expertise = ' ' AS by_space,
    by_space OR {is_nan("expertise")} AS by_nan_space,
    by_null OR expertise = '' OR {is_nan("expertise")} AS by_nan_empty
FROM faculty WHERE {is_blank("expertise")}
"""

COMPLETE_CAREER_NUMBERS = f"""
SELECT row_id, company_id, {format_each("{c}", CAREER_MEASURES)}
FROM careers WHERE company_id IS NOT NULL AND {format_each("NOT isnan({c}::DOUBLE)", CAREER_MEASURES, " AND ")}
"""

FIRST_COMPANIES = "SELECT * FROM companies ORDER BY row_id LIMIT 20"

FIRST_BLANK_HEAD_COUNT = (
    "SELECT * FROM companies WHERE workers = ' ' ORDER BY row_id LIMIT 1"
)
