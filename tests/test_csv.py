"""Tests for CSV reads, exports and multiline record parsing."""

import random
from pathlib import Path

import pytest

from cohortkit.plans import cleaning, end_to_end, ingest
from cohortkit.runtime import local_table
from cohortkit.sources.csv_files import export_csv, read_csv, read_export, read_lines
from cohortkit.sources.csv_multiline import parse_multiline_records
from cohortkit.sources.layouts import STARTUPS
from cohortkit.sources.workspace import Workspace
from tests.brute_force import read_table_rows
from tests.support import LINES_SCHEMA, NAN, assert_same_rows, make_line_rows, rows


def write_files(
    directory: Path, files: dict[str, list[str]], line_ending: str = "\n"
) -> None:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )


def test_read_csv_infers_schema_with_optional_na_markers(spark, tmp_path):
    lines = [
        "id,head count,year.of,note,score",
        "1,10,2005.0,NA,1.5",
        '2, ,,"a ""b"", c",NaN',
        "3,,NA,z,",
    ]
    write_files(tmp_path, {"a.csv": lines})
    no_markers_df, markers_df = (
        read_csv(spark, str(tmp_path), na_markers=enabled) for enabled in (False, True)
    )
    assert [dtype for _, dtype in no_markers_df.dtypes] == [
        "int",
        "string",
        "string",
        "string",
        "double",
    ]
    expected = [
        (1, "10", "2005.0", "NA", 1.5),
        (2, " ", None, 'a "b", c', NAN),
        (3, None, "NA", "z", None),
    ]
    assert_same_rows(no_markers_df, expected)
    assert rows(markers_df) == [
        (1, "10", 2005.0, None, 1.5),
        (2, " ", None, 'a "b", c', None),
        (3, None, None, "z", None),
    ]
    assert {
        dtype for _, dtype in read_csv(spark, str(tmp_path), infer_types=False).dtypes
    } == {"string"}


def test_inferred_scan_matches_reported_schema(spark, sample_dir):
    reported_fields = sorted(
        ingest.csv_infer_schema(spark, sample_dir)
        .filter("dataset = 'companies'")
        .collect()
    )
    typed_df = ingest.csv_scan_infer(spark, sample_dir)
    assert [dtype for _, dtype in typed_df.dtypes[1:]] == [
        field.inferred_type for field in reported_fields
    ]
    converters = [
        {"double": float, "string": str}.get(dtype, int) for _, dtype in typed_df.dtypes
    ]
    raw_rows = rows(ingest.csv_scan_strings(spark, sample_dir))
    assert_same_rows(
        typed_df,
        [
            [text and convert(text) for convert, text in zip(converters, row)]
            for row in raw_rows
        ],
    )


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    files = {
        "a/big file+1.csv": list(map(str, range(6_000))),
        "a/c.csv": ["x", "", "é"],
        "b/märz/d.csv": ["y"],
    }
    input_dir = tmp_path / "new délivery"
    write_files(input_dir, files, "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = rows(read_lines(spark, str(input_dir)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [line[1:] for line in lines] == [line[1:] for line in make_line_rows(files)]
    assert len({line[0] for line in lines}) == len(lines)


def test_raw_files_and_lines_table_produce_same_rows(spark, sample_dir, tmp_path):
    files = {}
    for line in read_table_rows(sample_dir, "csv_lines"):
        files.setdefault(line["file_name"], []).append(line["line_text"])
    write_files(tmp_path / "csv", files)
    from_files = rows(cleaning.load_and_clean_faculty(spark, str(tmp_path)))
    from_table = rows(cleaning.load_and_clean_faculty(spark, sample_dir))
    assert [row[1:] for row in from_files] == [row[1:] for row in from_table]


def test_matching_requires_only_raw_files(spark, tmp_path):
    # Synthetic faculty and startup records.
    faculty = ["1,Ann,,,,,Solar cells,,,,,,", "2,Bo,,,,,The law,,,,,,"]
    files = {
        "faculty/a.csv": ["header", *faculty],
        "startups/a.csv": ["header", "Sun;The solar grid", "Gene;The cell"],
    }
    write_files(tmp_path / "csv", files)
    matches_df = end_to_end.match_from_raw_files(spark, str(tmp_path))
    assert rows(matches_df.select("startup_name", "researcher_name")) == [
        ("Sun", "Ann")
    ]


def test_export_round_trips_arbitrary_text(spark, output_dir):
    rng = random.Random(0)
    alphabet = 'a ,""\\\n\r\t#\0🚀'
    texts = [
        None,
        "NaN",
        "null",
        *("".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(800)),
    ]
    values = [(text, number, rng.choice(texts)) for number, text in enumerate(texts)]
    df = local_table(spark, values, "first string, number bigint, last string")
    export_csv(df, output_dir)
    expected = [(first or None, number, last or None) for first, number, last in values]
    assert rows(read_export(spark, output_dir, df.schema)) == rows(expected)


def test_export_overwrites_only_previous_exports(spark, awkward_dir, output_dir):
    Path(output_dir, "startups_csv").mkdir(
        parents=True
    )  # A failed export leaves only an empty directory.
    first_result = rows(ingest.csv_export_round_trip(spark, awkward_dir, output_dir))
    assert (
        rows(ingest.csv_export_round_trip(spark, awkward_dir, output_dir))
        == first_result
    )
    assert len(list(Path(output_dir).glob("startups_csv.replaced-*"))) == 1

    unrelated_file = Path(output_dir, "startups_csv", "notes.txt")
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        ingest.csv_export_round_trip(spark, awkward_dir, output_dir)
    assert unrelated_file.exists()


@pytest.mark.parametrize("lines_per_block", [1, 3, 1_000])
def test_multiline_records_span_blocks_but_not_files(spark, lines_per_block):
    # The stray and unclosed quotes are intentional.
    multiline_input = ['c;"d', "", "e;f", 'g""h"', '"i', 'j";"k', 'l"']
    files = {
        "startups/a.csv": [
            "h",
            "a;b",
            *multiline_input,
            'too;"wide',
            '";x',
            'm;"open',
            "n;o",
        ],
        "startups/b.csv": ["h", 'p"q', 'r";s', "t;"],
    }
    parsed_df = parse_multiline_records(
        local_table(spark, make_line_rows(files), LINES_SCHEMA),
        STARTUPS,
        lines_per_block,
    )
    expected = [
        (1, "a", "b"),
        (4, "c", 'd\n\ne;f\ng"h'),
        (3, "i\nj", "k\nl"),
        (1, "t", None),
    ]
    assert [record[1:] for record in rows(parsed_df)] == expected


def test_malformed_lines_are_quarantined_with_location_and_reason(
    spark, data, output_dir
):
    # Synthetic input with intentionally malformed lines.
    data.add_rows(
        "csv_lines",
        LINES_SCHEMA,
        make_line_rows({"startups/a.csv": ["n;d", "a;b", "", 'a;"b', "a;b;c"]}),
    )
    report_df = ingest.csv_validate_files(spark, data.path, output_dir)
    assert rows(report_df) == [("startups", "startups/a.csv", True, 4, 1, 1, 1, 1)]
    quarantine_df = Workspace.open(spark, output_dir).table("quarantine")
    assert rows(quarantine_df.select("file_name", "line_no", "reason")) == [
        ("startups/a.csv", 2, "empty"),
        ("startups/a.csv", 3, "bad_quotes"),
        ("startups/a.csv", 4, "wrong_width"),
    ]
