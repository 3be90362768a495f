"""Small input tables of edge-case values. All names and malformed lines are synthetic."""

import random
from datetime import datetime, timezone

from cohortkit.plans.entities_sql import COLUMNS
from cohortkit.sources.layouts import ALL_LAYOUTS
from tests.support import INF, LINES_SCHEMA, NAN, DataFolder, make_line_rows

SCHEMAS = {
    **COLUMNS,
    "startups": {
        "startup_id": "bigint",
        "startup_name": "string",
        "description": "string",
        "institution_id": "bigint",
    },
    "researchers": {
        "researcher_id": "bigint",
        "full_name": "string",
        "research_area": "string",
        "description": "string",
        "institution_id": "bigint",
        "listed_at": "timestamp",
    },
    "new_startups": {
        "new_startup_id": "bigint",
        "startup_name": "string",
        "description": "string",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}
STOP_WORDS = ["the", "and", "of", "a"]

MISSING_VALUE_VARIANTS = [
    None,
    "",
    " ",
    "  ",
    "NaN",
    " nAn ",
    "nana",
    "\t",
    "\xa0",
    "N/A",
]
LABELS = [
    "Law",
    "law",
    " Law",
    "Zoë",
    "Ａ",
    "🚀",
    'say "hi", twice',
    "back\\",
    "two\nlines ",
    " The  end\x0b",
    "a;b",
]
NUMBER_TEXTS = [
    "2005.0",
    " 2008.0 ",
    "7.9",
    "-1.5",
    "+12",
    "007",
    "10+",
    "1e2",
    "1,200",
    "2147483647",
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "1d",
    "inf",
    "-Inf",
    "TRUE",
    "NA",
    "na",
    "5\n",
]
WORDS = "solar solar wind grid gene cell robot battery the and a x AI-based R&D café 3D 研究 don't ENERGY".split()
TIMESTAMPS = [
    datetime(2025, 1, 7, 23, 59, 59, 999_999, timezone.utc),
    datetime(2025, 1, 8, tzinfo=timezone.utc),
    datetime(2025, 3, 1, 12, tzinfo=timezone.utc),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),
    None,
]


def _random_value(rng: random.Random, name: str, data_type: str):
    if name in ("description", "research_area"):
        words = [
            rng.choice(WORDS) + rng.choice(" " * 8 + "\t\n\x0b\xa0,")
            for _ in range(rng.randint(1, 6))
        ]
        return rng.choice(
            ["".join(words)] * 5
            + [
                "Solar grid.",
                "Solar grid.",
                rng.choice(MISSING_VALUE_VARIANTS),
                "The and of",
            ]
        )
    if (
        name in ("start_year", "years_of_experience", "workers")
        and data_type == "string"
    ):
        return rng.choice(NUMBER_TEXTS + MISSING_VALUE_VARIANTS)
    if name == "embedding":
        vector = [rng.gauss(0, 1) for _ in range(64)]
        return rng.choice(
            [vector] * 8
            + [[0.1] * 64, None, vector[1:], [None, *vector[1:]], [NAN, *vector[1:]]]
        )
    choices = {
        "string": MISSING_VALUE_VARIANTS + LABELS * 2,
        "bigint": [None, 1, 1, 1, 2, 4, 7, 56586],
        "int": [None, -3, *range(10)],
        "double": [None, NAN, INF, 0.0, *(rng.uniform(-50, 900) for _ in range(16))],
        "boolean": [None, True, False],
        "timestamp": TIMESTAMPS,
    }
    return rng.choice(choices[data_type])


def _random_record(rng: random.Random, layout) -> str:
    def generate_field(name: str, data_type: str) -> str:
        if data_type == "string":
            text = _random_value(rng, name, data_type) or ""
        else:
            text = rng.choice(
                [str(rng.randint(0, 9))] * 8
                + [rng.choice(NUMBER_TEXTS + MISSING_VALUE_VARIANTS) or ""]
            )
        needs_quotes = any(char in text for char in ('"', "\n", layout.separator))
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else text
        )

    valid = layout.separator.join(
        generate_field(*field) for field in layout.fields.items()
    )
    malformed = [
        "",
        valid + layout.separator,
        "short",
        valid + '"',
        'x"y"' + valid,
        '"x"y' + valid,
    ]
    return rng.choice([valid] * 40 + malformed)


def _random_delivery(rng: random.Random, n_records: int) -> list[tuple]:
    files = {
        "unheard_of/a.csv": ["x,,flag", "1,2.5,true", "3000000000,Inf,False"],
        "garbled/a.csv": ['"x', "1"],
    }
    for layout in ALL_LAYOUTS:
        header = layout.separator.join(layout.fields)
        for name, first_line in (
            ("a", header),
            ("b", header.upper()),
            ("c", header + "_renamed"),
        ):
            body = "\n".join(_random_record(rng, layout) for _ in range(n_records // 3))
            files[f"{layout.dataset}/{name}.csv"] = [first_line, *body.split("\n")]
        files[f"{layout.dataset}/only_header.csv"] = [header]
    return [line for line in make_line_rows(files) if line[2:4] != ("careers/b.csv", 0)]


def _write_tables(
    folder: DataFolder, tables: dict[str, list], lines: list[tuple]
) -> str:
    for name, columns in SCHEMAS.items():
        folder.add_rows(name, ", ".join(map(" ".join, columns.items())), tables[name])
    folder.add_rows("csv_lines", LINES_SCHEMA, lines)
    folder.add_rows("stop_words", "word string", [(word,) for word in STOP_WORDS])
    return folder.path


def write_edge_case_tables(folder: DataFolder, seed: int = 7, n_rows: int = 90) -> str:
    """Write randomly ordered tables with all missing-value variants, duplicate keys and rows, and malformed lines."""
    rng = random.Random(seed)
    tables = {}
    for name, columns in SCHEMAS.items():
        row_count = n_rows // 6 if name == "new_startups" else n_rows - len(name)
        records = [
            [_random_value(rng, *column) for column in columns.items()]
            for _ in range(row_count)
        ]
        records += records[:5]
        if name != "job_seekers":
            records = [
                [row_id, *row[1:]]
                for row_id, row in zip(
                    rng.sample(range(5 * n_rows), len(records)), records
                )
            ]
        tables[name] = records
    lines = _random_delivery(rng, n_rows)
    return _write_tables(folder, tables, rng.sample(lines, len(lines)))


def write_uniform_tables(folder: DataFolder, filled: bool, n_rows: int = 5) -> str:
    """Write tables where only the first column varies. The rest are constant if ``filled`` and null otherwise."""
    defaults = {
        "string": "solar wind",
        "bigint": 1,
        "int": 3,
        "double": 0.1,
        "boolean": True,
        "array<float>": [0.1] * 64,
    }

    def make_row(data_types) -> list:
        return [
            defaults.get(data_type, TIMESTAMPS[0]) if filled else None
            for data_type in data_types
        ]

    tables = {
        name: [[row_id, *make_row(columns.values())[1:]] for row_id in range(n_rows)]
        for name, columns in SCHEMAS.items()
    }
    files = {}
    for layout in ALL_LAYOUTS if n_rows else ():
        record = layout.separator.join(
            str(value or "") for value in make_row(layout.fields.values())
        )
        files[f"{layout.dataset}/a.csv"] = [
            layout.separator.join(layout.fields),
            *[record] * n_rows,
        ]
    return _write_tables(folder, tables, make_line_rows(files))
