"""DuckDB SQL equivalents of the jobs in :mod:`cohortkit.plans.profiling`."""

from cohortkit.plans.entities_sql import (
    COLUMNS,
    FACULTY_TEXTS,
    format_each,
    is_blank,
    is_nan,
    is_text,
    union,
    parse_integer,
)

_PROFILE_FIELDS = [*FACULTY_TEXTS, "start_year", "years_of_experience"]

ROW_COUNTS = union(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in [*COLUMNS, "startups", "researchers"]
)


def _policy_counts(table: str, column: str, data_type: str) -> str:
    null_check = f"{column} IS NULL"
    nan_check = is_nan(column, data_type)
    space_check = is_text(column, " ", data_type)
    empty_check = is_text(column, "", data_type)
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({null_check}) AS n_null,
        count(*) FILTER ({null_check} OR {space_check}) AS n_space,
        count(*) FILTER ({null_check} OR {nan_check} OR {space_check}) AS n_nan_space,
        count(*) FILTER ({null_check} OR {nan_check} OR {empty_check}) AS n_nan_empty,
        count(*) FILTER ({is_blank(column, data_type)}) AS n_blank
        FROM {table}"""


MISSING_BY_POLICY = union(
    _policy_counts(table, *column)
    for table in COLUMNS
    for column in COLUMNS[table].items()
)

NUMERIC_SUMMARY = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_values,
        max({column})::DOUBLE AS max_value, avg({column}::DOUBLE) AS mean_value
        FROM {table} WHERE NOT isnan({column}::DOUBLE)"""
    for table in ("companies", "careers", "job_seekers")
    for column, data_type in COLUMNS[table].items()
    if data_type in ("int", "bigint", "double")
)

COMPANY_BLANKS = f"""
SELECT count(*) AS n_rows,
    {", ".join(f"count(*) FILTER ({is_blank(name, data_type)}) AS {name}" for name, data_type in COLUMNS["companies"].items())}
FROM companies
"""

BLANKS_BY_INSTITUTION = f"""
SELECT institution_id, count(*) AS n_rows, {format_each("count(*) FILTER (" + is_blank("{c}") + ") AS {c}", _PROFILE_FIELDS)}
FROM faculty GROUP BY institution_id
"""

MISSING_PATTERNS = f"""
SELECT pattern, length(replace(pattern, '0', ''))::INTEGER AS n_blank_columns, count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM faculty) AS share
FROM (SELECT concat({format_each(is_blank("{c}") + "::INTEGER", _PROFILE_FIELDS)}) AS pattern FROM faculty)
GROUP BY pattern
"""

CAST_OUTCOMES = f"""
WITH cells AS (
    SELECT 'start_year' AS column_name, start_year AS raw_text FROM faculty
    UNION ALL SELECT 'years_of_experience', years_of_experience FROM faculty
    UNION ALL SELECT 'workers', workers FROM companies
),
spellings AS (SELECT column_name, raw_text, count(*) AS n_rows FROM cells WHERE raw_text IS NOT NULL GROUP BY ALL)
SELECT column_name, raw_text, {parse_integer("raw_text")} AS int_value,
    CASE WHEN int_value IS NOT NULL AND trim(split_part(raw_text, '.', 2), '0 ') = '' THEN 'exact'
         WHEN int_value IS NOT NULL THEN 'truncated'
         WHEN {is_blank("raw_text")} THEN 'blank'
         ELSE 'lost' END AS outcome,
    n_rows
FROM spellings
"""
