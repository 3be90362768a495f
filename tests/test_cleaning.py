"""Tests for missing-value imputation and the auxiliary tables published by the cleaning jobs."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from cohortkit.functions.missing import MissingPolicy
from cohortkit.operators import impute, profile, selection
from cohortkit.plans import cleaning, entities, imputation
from cohortkit.runtime import local_table
from cohortkit.sources.workspace import Workspace
from tests.brute_force import read_delivered_records, read_table_rows
from tests.support import INF, NAN, rows


@pytest.fixture
def awkward_names(spark):
    values = [
        (2005, NAN, Decimal("1.50"), " ", True),
        (None, 2.5, None, None, None),
        (2010, INF, None, "nan", False),
    ]
    schema = "`Start Year` int, `growth_%` double, `yrs.on.list` decimal(4,2), `a-b` string, flag boolean"
    return local_table(spark, values, schema)


def test_fill_by_type_preserves_types_with_special_column_names(awkward_names):
    columns = ["start year", "GROWTH_%", "yrs.on.list", "a-b"]
    imputed_df = impute.fill_by_type(awkward_names, columns)
    assert imputed_df.dtypes == awkward_names.dtypes
    expected = [
        (2005, INF, 1.5, " "),
        (2010, 2.5, 1.5, "Unknown"),
        (2010, INF, 1.5, "Unknown"),
    ]
    assert rows(imputed_df.drop("flag")) == expected
    assert rows(impute.fill_by_type(imputed_df, columns)) == rows(imputed_df)
    assert rows(impute.fill_by_type(awkward_names, columns, -2.7, "?"))[0] == (
        -2,
        2.5,
        Decimal("-2.70"),
        "?",
        None,
    )


def test_unsupported_types_require_explicit_fill_value(awkward_names):
    with pytest.raises(TypeError, match="flag"):
        impute.fill_by_type(awkward_names, ["flag"])
    assert rows(impute.fill_missing(awkward_names, {"flag": False}).select("flag")) == [
        (False,),
        (False,),
        (True,),
    ]


def test_profiles_and_filters_support_special_column_names(awkward_names):
    counts = profile.missing_counts(awkward_names)
    assert counts.drop("n_rows").collect() == list(
        zip(awkward_names.columns, [1, 0, 2, 2, 1])
    )
    assert rows(profile.count_missing_wide(awkward_names)) == [(3, 1, 1, 2, 3, 1)]
    assert rows(
        profile.count_missing_wide(awkward_names, policy=MissingPolicy.NULL)
    ) == [(3, 1, 0, 2, 1, 1)]
    assert rows(profile.numeric_summary(awkward_names))[0] == (
        "Start Year",
        2,
        2010.0,
        2007.5,
    )
    cast_audit_df = profile.audit_integer_casts(awkward_names, ["yrs.on.list"])
    assert rows(cast_audit_df) == [("yrs.on.list", "1.50", 1, "truncated", 1)]
    assert selection.select_numeric(awkward_names).columns == awkward_names.columns[:3]
    assert (
        selection.drop_incomplete_rows(
            awkward_names, ["Start Year", "yrs.on.list"]
        ).count()
        == 1
    )
    assert (
        selection.find_first_single_space_row(
            awkward_names, "a-b", ["Start Year"]
        ).count()
        == 1
    )
    assert (
        selection.find_first_single_space_row(
            awkward_names, "Start Year", ["Start Year"]
        ).count()
        == 0
    )


def test_derives_experience_after_imputing_start_year(spark):
    years = [("2005.0", "3.0"), ("2010.0", " "), (None, "7.9"), (None, None)]
    faculty = local_table(spark, years, "start_year string, years_of_experience string")
    faculty = faculty.withColumns(dict.fromkeys(entities.FACULTY_TEXTS, lit("")))
    cleaned_df = entities.clean_faculty(faculty, 2030)
    assert [row[:2] for row in cleaned_df.collect()] == [
        (2005, 3),
        (2010, 20),
        (2010, 7),
        (2010, 20),
    ]
    assert rows(entities.clean_faculty(cleaned_df, 2031)) == rows(cleaned_df)
    experience_to_date = (
        entities.clean_faculty(faculty, None).collect()[-1].years_of_experience
    )
    assert abs(experience_to_date - (date.today().year - 2010)) <= 1


def test_imputes_with_saved_statistics(spark, awkward_dir, output_dir):
    fill_values = {"previous_workers": -7, "founded": None, "years_on_list": -9}
    Workspace.open(spark, output_dir).save_model("fill_values", fill_values)
    result = imputation.impute_with_saved_statistics(
        spark, awkward_dir, output_dir
    ).collect()
    assert all(
        row.n_filled == (row.previous_workers == -7) + (row.years_on_list == -9)
        for row in result
    )
    assert any(row.n_filled for row in result) and any(
        row.founded is None for row in result
    )


@pytest.mark.parametrize(
    "job, dataset",
    [
        (cleaning.load_and_clean_faculty, "faculty"),
        (cleaning.load_and_clean_companies, "companies"),
    ],
)
def test_load_accounts_for_every_line_and_profiles_raw_data(
    spark, sample_dir, output_dir, job, dataset
):
    job(spark, sample_dir, output_dir)
    workspace = Workspace.open(spark, output_dir)
    line_ids = (
        workspace.table("cleaned")
        .select("line_id")
        .union(workspace.table("rejected_lines").select("line_id"))
    )
    lines = [
        line
        for line in read_table_rows(sample_dir, "csv_lines")
        if line["dataset"] == dataset and line["line_no"]
    ]
    assert rows(line_ids) == [(line["line_id"],) for line in lines]

    records = read_delivered_records(sample_dir, dataset, 13)
    missing_counts = [
        sum(text in ("", " ") for text in column) for column in zip(*records.values())
    ]
    assert [
        row.n_missing for row in workspace.table("missing_counts").collect()
    ] == missing_counts
    if dataset == "companies":
        blank_workers_rows = [
            (line_id,) for line_id, record in records.items() if record[7] == " "
        ]
        assert (
            rows(workspace.table("first_blank_workers").select("line_id"))
            == blank_workers_rows[:1]
        )


def test_audit_publishes_cleaned_tables_and_spot_checks(spark, sample_dir, output_dir):
    cleaning.clean_and_audit(spark, sample_dir, output_dir)
    workspace = Workspace.open(spark, output_dir)
    faculty = read_table_rows(sample_dir, "faculty")
    companies = read_table_rows(sample_dir, "companies")
    expected = {
        "faculty": faculty,
        "companies": companies,
        "faculty_preview": faculty[:5],
        "companies_preview": companies[:5],
        "faculty_spot_check": [
            row for row in faculty if row["faculty_id"] in (56586, 556358)
        ],
        "companies_spot_check": [row for row in companies if row["list_rank"] == 4],
        "first_blank_workers": [row for row in companies if row["workers"] == " "][:1],
    }
    for name, expected_rows in expected.items():
        assert expected_rows and rows(workspace.table(name).select("row_id")) == [
            (row["row_id"],) for row in expected_rows
        ]
    assert (
        workspace.table("companies")
        .filter("metro IS NULL OR workers IS NULL")
        .isEmpty()
    )
