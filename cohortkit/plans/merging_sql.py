"""DuckDB SQL equivalents of the jobs in :mod:`cohortkit.plans.merging`."""

FACULTY_POSITIONS = "SELECT row_id, faculty_id, row_number() OVER (ORDER BY row_id) - 1 AS row_pos FROM faculty"

CAREERS_JOINED_BY_POSITION = """
WITH x AS (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_pos,
        * RENAME (row_id AS row_id_x, company_id AS company_id_x, industry AS industry_x)
    FROM careers
),
y AS (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_pos,
        * RENAME (row_id AS row_id_y, company_id AS company_id_y, industry AS industry_y)
    FROM companies
)
SELECT * FROM x FULL JOIN y USING (row_pos)
"""

CAREERS_WITH_EMPLOYERS = """
SELECT careers.company_id,
    careers.* EXCLUDE (company_id) RENAME (row_id AS row_id_x, industry AS industry_x),
    companies.* EXCLUDE (company_id) RENAME (row_id AS row_id_y, industry AS industry_y)
FROM careers JOIN companies ON careers.company_id IS NOT DISTINCT FROM companies.company_id
"""

PAIRS_BY_INSTITUTION = """
SELECT startup_id, researcher_id, institution_id,
    coalesce(startup_name, '') AS startup_name, coalesce(full_name, '') AS researcher_name
FROM startups JOIN researchers USING (institution_id)
"""
