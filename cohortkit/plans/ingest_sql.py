"""DuckDB SQL equivalents of the :mod:`cohortkit.plans.ingest` jobs."""

from cohortkit.plans.entities_sql import (
    CAREER_MEASURES,
    COLUMNS,
    COMPANY_FIELDS,
    FACULTY_FIELDS,
    NUMBER,
    SPLIT_LINES,
    cast_if_matches,
    format_each,
    fields,
    is_text,
    alias_fields,
    records,
)

_INTEGER_PATTERN = "[+-]?[0-9]+"

INFERRED_FIELD_TYPES = f"""
WITH lines AS {SPLIT_LINES},
headers AS (
    SELECT dataset, f FROM lines WHERE line_no = 0 QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY line_id) = 1
),
names AS (SELECT dataset, generate_subscripts(f, 1) AS field_no, unnest(f) AS field_name FROM headers),
cells AS (
    SELECT dataset, generate_subscripts(lines.f, 1) AS field_no, unnest(lines.f) AS cell
    FROM lines JOIN headers USING (dataset) WHERE line_no > 0 AND len(lines.f) = len(headers.f)
)
SELECT dataset, field_no::INTEGER AS field_no, coalesce(field_name, '') AS field_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count({cast_if_matches("cell", _INTEGER_PATTERN, "INTEGER")}) THEN 'int'
        WHEN count({cast_if_matches("cell", _INTEGER_PATTERN, "BIGINT")}) THEN 'bigint'
        WHEN count(*) FILTER ({is_text("cell", NUMBER + "|NaN|-?Inf")}) THEN 'double'
        WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS n_values
FROM names LEFT JOIN cells USING (dataset, field_no)
GROUP BY dataset, field_no, names.field_name
"""

COMPANY_TEXT_RECORDS = f"SELECT * FROM {records('companies', COMPANY_FIELDS)}"

RESEARCHER_RECORDS = f"SELECT * FROM {records('researchers', ['full_name', 'research_area', 'description'])}"

VALIDATED_JOB_SEEKER_LINES = f"""
WITH split AS (
    SELECT line_id, line_text, CASE WHEN len(f) = width THEN f END AS f
    FROM {SPLIT_LINES} WHERE dataset = 'job_seekers' AND line_no > 0 AND line_text <> ''
),
typed AS (
    SELECT * REPLACE (
        {cast_if_matches("enrollee_id", _INTEGER_PATTERN, "BIGINT")} AS enrollee_id,
        {cast_if_matches("city_development_index", NUMBER + "|NaN", "DOUBLE")} AS city_development_index,
        {cast_if_matches("training_hours", _INTEGER_PATTERN, "INTEGER")} AS training_hours
    ) FROM (SELECT *, {alias_fields(list(COLUMNS["job_seekers"])[:-1])} FROM split)
)
SELECT * EXCLUDE (line_text, f),
    CASE WHEN f IS NULL THEN 'malformed'
         WHEN (f[1] IS NOT NULL AND enrollee_id IS NULL) OR (f[3] IS NOT NULL AND city_development_index IS NULL)
           OR (f[9] IS NOT NULL AND training_hours IS NULL) THEN 'bad_value'
         ELSE 'ok' END AS status,
    CASE WHEN status <> 'ok' THEN line_text END AS corrupt_line
FROM typed
"""

_NULL_IF_NA_MARKER = """CASE WHEN {c} NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN {c} END AS {c}"""

TYPED_CAREER_RECORDS = f"""
SELECT line_id, {format_each(_NULL_IF_NA_MARKER, ["field_of_study", "occupation", "industry"])},
    {format_each(cast_if_matches("trim({c}, ' ')", NUMBER + "|[+-]?(?i:inf)", "DOUBLE") + " AS {c}", CAREER_MEASURES)},
    CASE lower(has_mentor) WHEN 'true' THEN true WHEN 'false' THEN false END AS has_mentor
FROM {records("careers", list(COLUMNS["careers"])[2:])}
"""

MULTILINE_FACULTY_RECORDS = f"""
WITH counted AS (
    SELECT *, sum(len(regexp_extract_all(line_text, '"'))) OVER (PARTITION BY file_name ORDER BY line_no, line_id)
        % 2 = 0 AS ends_record
    FROM csv_lines WHERE dataset = 'faculty' AND line_no > 0
),
numbered AS (
    SELECT *, sum(ends_record::INTEGER) OVER (PARTITION BY file_name ORDER BY line_no, line_id)
        - ends_record::INTEGER AS record_no
    FROM counted
),
joined AS (
    SELECT first(line_id ORDER BY line_no, line_id) AS first_line, count(*)::INTEGER AS n_lines,
        string_agg(line_text, chr(10) ORDER BY line_no, line_id) AS whole
    FROM numbered GROUP BY file_name, record_no HAVING bool_or(ends_record)
)
SELECT first_line AS line_id, n_lines, {alias_fields(FACULTY_FIELDS)}
FROM (SELECT *, {fields("whole", ",")} AS f FROM joined) WHERE len(f) = 13
"""

FILE_REPORT = f"""
WITH lines AS (SELECT * FROM {SPLIT_LINES} WHERE width IS NOT NULL),
headers AS (SELECT dataset, arg_min(line_text, line_id) AS expected FROM lines WHERE line_no = 0 GROUP BY dataset)
SELECT dataset, file_name,
    coalesce(arg_min(lower(line_text) = lower(expected), line_id) FILTER (line_no = 0), false) AS header_ok,
    count(*) FILTER (line_no > 0) AS n_lines,
    count(*) FILTER (line_no > 0 AND line_text = '') AS n_empty,
    count(*) FILTER (line_no > 0 AND f IS NULL) AS n_bad_quotes,
    count(*) FILTER (line_no > 0 AND line_text <> '' AND len(f) <> width) AS n_wrong_width,
    count(*) FILTER (line_no > 0 AND len(f) = width) AS n_good
FROM lines LEFT JOIN headers USING (dataset) GROUP BY dataset, file_name
"""

EXPORTED_STARTUPS = """
SELECT * REPLACE (nullif(startup_name, '') AS startup_name, nullif(description, '') AS description) FROM startups
"""

MERGED_DIRECTORY = f"""
WITH stored AS (
    SELECT faculty_id, row_id AS source_id, full_name, job_position, department, expertise
    FROM faculty WHERE faculty_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY faculty_id ORDER BY scraped_at DESC NULLS LAST, row_id DESC) = 1
),
identified AS (
    SELECT {cast_if_matches("faculty_id", "[0-9]+", "BIGINT")} AS faculty_id, line_id AS source_id,
        full_name, job_position, department, expertise
    FROM {records("faculty", FACULTY_FIELDS)}
),
delivered AS (
    SELECT * FROM identified WHERE faculty_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY faculty_id ORDER BY source_id DESC) = 1
)
SELECT faculty_id, 'kept' AS outcome, * EXCLUDE (faculty_id) FROM stored ANTI JOIN delivered USING (faculty_id)
UNION ALL
SELECT faculty_id, 'inserted', * EXCLUDE (faculty_id) FROM delivered ANTI JOIN stored USING (faculty_id)
UNION ALL
SELECT faculty_id, 'updated', * EXCLUDE (faculty_id) FROM delivered SEMI JOIN stored USING (faculty_id)
"""
