"""DuckDB SQL equivalents of the :mod:`cohortkit.plans.imputation` jobs."""

from cohortkit.plans.cleaning_sql import cleaned_faculty
from cohortkit.plans.entities_sql import (
    COMPANY_FIELDS,
    COMPANY_MEASURES,
    format_each,
    fill_unknown,
    records,
    union,
    parse_integer,
)

_FILL_WITH_MAX_TEMPLATE = """CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}
    ELSE coalesce(max({c}) FILTER (NOT isnan({c}::DOUBLE)) OVER (), {c}) END AS {c}"""

FILLED_WITH_MAXIMUM = f"SELECT row_id, {format_each(_FILL_WITH_MAX_TEMPLATE, COMPANY_MEASURES)} FROM companies"

FILLED_WITH_MEAN = f"""
SELECT row_id, {format_each("coalesce({c}, avg({c}) FILTER (NOT isnan({c}::DOUBLE)) OVER ()) AS {c}", COMPANY_MEASURES)}
FROM companies
"""

FILLED_WITH_ROW_COUNT = """
SELECT row_id, coalesce(nullif(workers, ' '), (count(*) OVER ())::VARCHAR) AS workers,
    coalesce(previous_workers, count(*) OVER ()) AS previous_workers
FROM companies
"""

FILLED_WITH_CONSTANTS = """
SELECT row_id, coalesce(job_satisfaction, 5) AS job_satisfaction, coalesce(work_life_balance, 5) AS work_life_balance,
    coalesce(job_opportunities, 0) AS job_opportunities, CASE WHEN NOT isnan(salary) THEN salary ELSE 0 END AS salary
FROM careers
"""

FILLED_BY_TYPE = f"""
SELECT * REPLACE (
    {format_each(_FILL_WITH_MAX_TEMPLATE, ["previous_workers", "growth_pct"])},
    {format_each(fill_unknown("{c}") + " AS {c}", ["workers", "metro", "industry"])}
) FROM companies
"""

FILLED_WITH_EMPTY_TEXT = f"""
SELECT * REPLACE ({format_each("coalesce({c}, '') AS {c}", ["full_name", "research_area", "description"])}) FROM researchers
"""

FILLED_YEARS = f"""
SELECT row_id, cleaned.start_year, cleaned.years_of_experience,
    {parse_integer("faculty.start_year")} IS NULL AS start_missing,
    {parse_integer("faculty.years_of_experience")} IS NULL AS years_missing
FROM faculty JOIN {cleaned_faculty("faculty")} AS cleaned USING (row_id)
"""

_INTEGER_COLUMNS = ["previous_workers", "founded", "years_on_list"]

DELIVERY_FILLED_FROM_STORED_MAXIMA = f"""
WITH delivery AS (
    SELECT line_id, {format_each(parse_integer("{c}") + " AS {c}", _INTEGER_COLUMNS)},
        {format_each("(SELECT max(companies.{c}) FROM companies) AS max_{c}", _INTEGER_COLUMNS)}
    FROM {records("companies", COMPANY_FIELDS)}
)
SELECT line_id, {format_each("coalesce({c}, max_{c}) AS {c}", _INTEGER_COLUMNS)},
    {format_each("(delivery.{c} IS NULL AND max_{c} IS NOT NULL)::INTEGER", _INTEGER_COLUMNS, " + ")} AS n_filled
FROM delivery
"""

_FILL_STRATEGIES = {
    "drop": "max(NULL)",
    "max": "max(x)",
    "mean": "avg(x)",
    "zero": "0 * count(*)",
    "row_count": "count(*)",
}

FILL_EFFECTS = union(
    f"""(WITH cells AS (SELECT CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END AS x FROM companies),
        fill AS (SELECT ({fill_expr})::DOUBLE FROM cells)
        SELECT '{column}' AS column_name, '{method}' AS method, (FROM fill) AS fill_value,
            count(y) AS n_values, avg(y) AS mean_value, stddev_pop(y) AS stddev_value
        FROM (SELECT coalesce(x, (FROM fill)) AS y FROM cells))"""
    for column in COMPANY_MEASURES
    for method, fill_expr in _FILL_STRATEGIES.items()
)
