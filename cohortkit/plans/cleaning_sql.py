"""DuckDB reference queries for :mod:`cohortkit.plans.cleaning`."""

from cohortkit.plans.entities_sql import (
    COLUMNS,
    COMPANY_FIELDS,
    FACULTY_FIELDS,
    FACULTY_TEXTS,
    NUMBER,
    PROFILE_TEXT,
    cast_if_matches,
    format_each,
    is_blank,
    is_text,
    fill_unknown,
    records,
    union,
    parse_integer,
)

_YEAR_COLUMNS = ["start_year", "years_of_experience"]


def cleaned_faculty(table: str, fit_predicate: str = "true") -> str:
    """Build a subquery that casts the faculty year columns and imputes missing values."""
    return f"""(
        WITH cast_years AS (SELECT * REPLACE ({format_each(parse_integer("{c}") + " AS {c}", _YEAR_COLUMNS)}) FROM {table}),
        started AS (
            SELECT * REPLACE (coalesce(start_year, max(start_year) FILTER ({fit_predicate}) OVER ()) AS start_year)
            FROM cast_years
        )
        SELECT * REPLACE (
            coalesce(years_of_experience, 2025 - start_year) AS years_of_experience,
            {format_each(fill_unknown("{c}") + " AS {c}", FACULTY_TEXTS)}
        ) FROM started
    )"""


CLEANED_FACULTY_RECORDS = f"""
SELECT * REPLACE ({format_each(parse_integer("{c}", "BIGINT") + " AS {c}", ["faculty_id", "institution_id"])})
FROM {cleaned_faculty(records("faculty", FACULTY_FIELDS))}
"""

CLEANED_COMPANY_RECORDS = f"""
WITH typed AS (
    SELECT * REPLACE (
        {parse_integer("list_rank", "BIGINT")} AS list_rank,
        {cast_if_matches("growth_pct", NUMBER + "|NaN", "DOUBLE")} AS growth_pct,
        {format_each(parse_integer("{c}") + " AS {c}", ["workers", "previous_workers", "founded", "years_on_list"])}
    ) FROM {records("companies", COMPANY_FIELDS)}
)
SELECT * REPLACE (coalesce(workers, max(workers) OVER ()) AS workers, {fill_unknown("metro")} AS metro) FROM typed
"""


def _audit_row(table: str, column: str, raw_type: str) -> str:
    clean_type = "int" if table == "faculty" and column in _YEAR_COLUMNS else raw_type
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{clean_type}' AS data_type,
        count(*) FILTER ({column} IS NULL OR {is_text(column, " ", raw_type)}) AS missing_before,
        count(*) FILTER ({is_blank(column, raw_type)}) AS blank_before,
        (SELECT count(*) FROM clean_{table} WHERE {is_blank(column, clean_type)}) AS blank_after
        FROM {table}"""


CLEANING_AUDIT = f"""
WITH clean_faculty AS MATERIALIZED {cleaned_faculty("faculty")},
clean_companies AS (SELECT * REPLACE ({format_each(fill_unknown("{c}") + " AS {c}", ["metro", "workers"])}) FROM companies)
{union(_audit_row(table, *column) for table in ("faculty", "companies") for column in COLUMNS[table].items())}
"""

FACULTY_PROFILES = f"""
SELECT row_id, faculty_id, full_name AS entity_name, {PROFILE_TEXT} AS text_features, 'researcher' AS type FROM faculty
"""
