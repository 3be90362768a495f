"""Tests for cleaning and clustering CSV datasets with unknown schemas, checked against a single-machine reference."""

import math

import numpy as np

from cohortkit.plans.any_csv import clean_and_cluster_any_csv, get_dataset_workspace
from cohortkit.sources.workspace import Workspace
from tests import brute_force as brute
from tests.support import LINES_SCHEMA, make_line_rows, rows


def filled_column(values: list[str]) -> list:
    numbers = [
        brute.number(value) if " " not in value else math.nan
        for value in values
        if value not in ("", "NaN")
    ]
    if numbers and np.isfinite(numbers).all():
        return [
            float(value) if value not in ("", "NaN") else max(numbers)
            for value in values
        ]
    return [
        value if value and value.strip(" ").lower() != "nan" else "Unknown"
        for value in values
    ]


def test_imputes_and_clusters_every_dataset(spark, data_dir):
    result = {
        row.line_id: row for row in clean_and_cluster_any_csv(spark, data_dir).collect()
    }
    lines = brute.read_table_rows(data_dir, "csv_lines")
    headers = {
        line["dataset"]: line["line_text"]
        for line in reversed(lines)
        if line["line_no"] == 0
    }
    for dataset, header in headers.items():
        separator = ";" if ";" in header else ","
        fields = brute.parse_fields(header, separator)
        records = (
            brute.read_delivered_records(data_dir, dataset, len(fields), separator)
            if fields
            else {}
        )
        points, labels = [], []
        for (line_id, raw), imputed in zip(
            records.items(), zip(*map(filled_column, zip(*records.values())))
        ):
            row = result.pop(line_id)
            assert row.dataset == dataset and row.texts == [
                value for value in imputed if isinstance(value, str)
            ]
            assert row.numbers == [
                value for value in imputed if isinstance(value, float)
            ]
            has_missing = any(
                isinstance(value, float) and text in ("", "NaN")
                for text, value in zip(raw, imputed)
            )
            assert (row.cluster is None) == (has_missing or not row.numbers)
            if row.cluster is not None:
                points.append(row.numbers)
                labels.append(row.cluster)
        brute.assert_is_kmeans(brute.scaled(np.array(points), centred=True), labels, 3)
    assert not result


def test_handles_edge_case_headers_and_publishes_tables(spark, data, output_dir):
    files = {
        "a b:c/1": [
            'x.y;;X.Y;cluster;"q""`"',
            "1;1e999;NaN;a;2",
            ';2; 3;"b;c";-.5e1',
            "NaN;3;4; nan ;2",
            "short",
            '"',
        ],
        "a b:c/2": ["another,header", "5;4;5;;2"],
        "one/1": ["word", "", "text"],
        "broken/1": ['no"good', "1"],
        "bare/1": ["a,b"],
    }
    data.add_rows("csv_lines", LINES_SCHEMA, make_line_rows(files))
    result = clean_and_cluster_any_csv(spark, data.path, output_dir)
    assert rows(
        result.selectExpr("line_id", "numbers", "texts", "cluster IS NOT NULL")
    ) == [
        (4, [1.0, 2.0], ["1e999", "Unknown", "a"], True),
        (7, [5.0, -5.0], ["2", " 3", "b;c"], False),
        (10, [5.0, 2.0], ["3", "4", "Unknown"], False),
        (22, [5.0, 2.0], ["4", "5", "Unknown"], True),
        (28, [], ["Unknown"], False),
        (31, [], ["text"], False),
    ]
    workspace = Workspace.open(spark, output_dir)
    dataset_workspace = get_dataset_workspace(workspace, "a b:c")
    assert dataset_workspace.table("labelled").columns == [
        "line_id",
        "x.y",
        "field2",
        "X.Y_3",
        "cluster_4",
        'q"`',
        "cluster",
    ]
    assert rows(dataset_workspace.table("profile"))[:2] == [
        (1, "x.y", "double", 4, 2),
        (2, "field2", "string", 4, 0),
    ]
    assert rows(
        dataset_workspace.table("centres")
        .filter("feature = 'x.y'")
        .select("scaled_value")
    ) == [(-1.0,), (1.0,)]
    assert rows(dataset_workspace.table("rejected_lines").select("reason")) == [
        ("bad_quotes",),
        ("wrong_width",),
    ]
    assert rows(workspace.table("unreadable_lines").select("line_text")) == [
        ("1",),
        ('no"good',),
    ]
