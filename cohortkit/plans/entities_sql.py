"""Pieces of DuckDB SQL that the ``*_sql`` modules share.

They spell out columns, patterns and constants anew instead of importing those of the jobs, so that
a mistake on either side shows as a difference.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence


def _parse_schema(declaration: str) -> dict[str, str]:
    return dict(column.split() for column in declaration.split(","))


COLUMNS = {
    "faculty": _parse_schema(
        """row_id bigint, faculty_id bigint, full_name string, job_position string, department string,
        institution_id bigint, work_location string, expertise string, experience string, qualification string,
        highest_qualification string, honours_and_awards string, start_year string, years_of_experience string,
        scraped_at timestamp"""
    ),
    "companies": _parse_schema(
        """row_id bigint, company_id bigint, list_rank bigint, company_name string, website string,
        state_code string, revenue string, growth_pct double, industry string, workers string,
        previous_workers int, founded int, years_on_list int, metro string, city string"""
    ),
    "careers": _parse_schema(
        """row_id bigint, company_id bigint, field_of_study string, occupation string, industry string, age int,
        years_of_experience int, job_satisfaction int, work_life_balance int, job_opportunities int,
        salary double, has_mentor boolean"""
    ),
    "job_seekers": _parse_schema(
        """enrollee_id bigint, city string, city_development_index double, education_level string,
        major_discipline string, experience string, company_size string, company_type string,
        training_hours int, enrolled_at timestamp"""
    ),
}
FACULTY_FIELDS = list(COLUMNS["faculty"])[1:-1]
COMPANY_FIELDS = list(COLUMNS["companies"])[2:]
FACULTY_TEXTS = [
    "department",
    "work_location",
    "expertise",
    "experience",
    "qualification",
    "honours_and_awards",
]
COMPANY_MEASURES = ["growth_pct", "previous_workers", "founded", "years_on_list"]
CAREER_MEASURES = list(COLUMNS["careers"])[5:11]

PROFILE_TEXT = (
    "concat_ws(' | ', job_position, department, expertise, highest_qualification)"
)
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
WHITESPACE = r" \t\n\x0B\f\r"


def format_each(template: str, names: Iterable[str], glue: str = ", ") -> str:
    """The template once for every name, which takes the place of ``{c}``."""
    return glue.join(template.replace("{c}", name) for name in names)


def union(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(selects)


def is_nan(column: str, data_type: str = "string") -> str:
    tests = {
        "string": f"lower(trim({column}, ' ')) = 'nan'",
        "double": f"isnan({column})",
    }
    return tests.get(data_type, "false")


def is_text(column: str, pattern: str, data_type: str = "string") -> str:
    return (
        f"regexp_full_match({column}, '{pattern}')"
        if data_type == "string"
        else "false"
    )


def is_blank(column: str, data_type: str = "string") -> str:
    return f"({column} IS NULL OR {is_nan(column, data_type)} OR {is_text(column, ' *', data_type)})"


def fill_unknown(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR {column} = '' OR {is_nan(column)} THEN 'Unknown' ELSE {column} END"


def utc_day(instant: str) -> str:
    return f"coalesce(strftime(make_timestamp(epoch_us({instant})), '%Y-%m-%d'), 'Unknown')"


def cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return (
        f"CASE WHEN {is_text(text, pattern)} THEN TRY_CAST({text} AS {data_type}) END"
    )


def parse_integer(text: str, data_type: str = "INTEGER") -> str:
    is_plain = is_text(text, r" *[+-]?[0-9]+(\.[0-9]*)? *")
    return f"CASE WHEN {is_plain} THEN TRY_CAST(split_part(trim({text}, ' '), '.', 1) AS {data_type}) END"


def fields(text: str, separator: str) -> str:
    """The list of a line's unquoted fields, empty ones as null; null if its quoting is broken."""
    field = f'("(?:[^"]|"")*"|[^"{separator}]*)'
    return f"""CASE WHEN regexp_full_match({text}, '{field}({separator}{field})*') THEN list_transform(
        regexp_extract_all({text} || '{separator}', '{field}{separator}', 1),
        lambda v: nullif(CASE WHEN starts_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END, '')
    ) END"""


def alias_fields(names: Sequence[str]) -> str:
    return ", ".join(f"f[{number}] AS {name}" for number, name in enumerate(names, 1))


SPLIT_LINES = f"""(
    SELECT *,
        CASE WHEN dataset IN ('startups', 'researchers') THEN {fields("line_text", ";")}
             ELSE {fields("line_text", ",")} END AS f,
        CASE dataset WHEN 'faculty' THEN 13 WHEN 'companies' THEN 13 WHEN 'careers' THEN 10
             WHEN 'job_seekers' THEN 9 WHEN 'startups' THEN 2 WHEN 'researchers' THEN 3 END AS width
    FROM csv_lines
)"""


def records(dataset: str, names: Sequence[str]) -> str:
    return f"""(SELECT line_id, {alias_fields(names)} FROM {SPLIT_LINES}
        WHERE dataset = '{dataset}' AND line_no > 0 AND len(f) = width)"""


def clean_text(text: str) -> str:
    return f"regexp_replace(lower(coalesce({text}, '')), '[^a-z{WHITESPACE}]', '', 'g')"


def term_counts(table: str, id_column: str, text: str = "description") -> str:
    """Rows of ``id``, ``term`` and ``term_count``."""
    return f"""(
        SELECT id, term, count(*) AS term_count
        FROM (SELECT {id_column} AS id, unnest(regexp_split_to_array({clean_text(text)}, '[{WHITESPACE}]')) AS term
              FROM {table})
        WHERE length(term) > 1 AND term NOT IN (SELECT word FROM stop_words)
        GROUP BY id, term
    )"""


def vocabulary(table: str = "startups", id_column: str = "startup_id") -> str:
    return f"""(
        SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS doc_freq,
            ln((1 + (SELECT count(*) FROM {table})) / (1 + count(*))) + 1 AS idf
        FROM {term_counts(table, id_column)} GROUP BY term
    )"""


def weights(table: str, id_column: str, text: str = "description") -> str:
    """Rows of unit-length weights, in a statement that defines ``vocabulary``."""
    return f"""(
        SELECT id, term, term_index, term_count,
            term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY id)) AS weight
        FROM {term_counts(table, id_column, text)} JOIN vocabulary USING (term)
    )"""


def standardised_careers(condition: str = "true") -> str:
    """The complete career rows with their standardised measures as ``z_<name>``."""
    z_score = """CASE WHEN min({c}) OVER () = max({c}) OVER () THEN 0
        ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z_{c}"""
    is_complete = format_each("isfinite({c}::DOUBLE)", CAREER_MEASURES, " AND ")
    return f"(SELECT *, {format_each(z_score, CAREER_MEASURES)} FROM careers WHERE {is_complete} AND {condition})"


def squared_distances_to(
    divisors: Mapping[str, float], centres: Sequence[Sequence[float]]
) -> str:
    """The list of a row's squared distances to the centres; null unless all its features are finite."""

    def distance(centre: Sequence[float]) -> str:
        axes = zip(divisors.items(), centre)
        return " + ".join(
            f"pow({name}::DOUBLE / {divisor} - {value}, 2)"
            for (name, divisor), value in axes
        )

    is_complete = format_each("isfinite({c}::DOUBLE)", divisors, " AND ")
    return f"CASE WHEN {is_complete} THEN [{', '.join(map(distance, centres))}] END"
