"""DuckDB SQL equivalents of the :mod:`cohortkit.plans.features` jobs."""

from cohortkit.plans.entities_sql import (
    CAREER_MEASURES,
    standardised_careers,
    format_each,
    union,
)

ASSEMBLED_CAREERS = f"""
SELECT row_id, CASE WHEN first_missing IS NULL THEN [{format_each("{c}::DOUBLE", CAREER_MEASURES)}] END AS features,
    first_missing
FROM (
    SELECT *, CASE {format_each("WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN '{c}'", CAREER_MEASURES, " ")} END
        AS first_missing
    FROM careers
)
"""

_SCALE_BY_STDDEV = "CASE WHEN min({0}) OVER () < max({0}) OVER () THEN {0} / stddev_samp({0}) OVER () ELSE 0 END"

SCALED_JOB_SEEKERS = f"""
SELECT enrollee_id, city_development_index, {_SCALE_BY_STDDEV.format("enrollee_id")} AS scaled_enrollee,
    {_SCALE_BY_STDDEV.format("city_development_index")} AS scaled_index
FROM job_seekers WHERE enrollee_id IS NOT NULL AND isfinite(city_development_index)
"""

STANDARDISED_CAREERS = f"SELECT row_id, {format_each('z_{c}', CAREER_MEASURES)} FROM {standardised_careers()}"

CATEGORY_INDICES = union(
    f"""SELECT '{column}' AS column_name, {column} AS label, count(*) AS n_rows,
        (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::INTEGER AS label_index
        FROM job_seekers WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in (
        "city",
        "education_level",
        "major_discipline",
        "experience",
        "company_size",
        "company_type",
    )
)
