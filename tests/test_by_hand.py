"""Tests that check reports against hand-computed values on small tables."""

import math

from cohortkit.plans import clustering, imputation, profiling
from cohortkit.plans.entities import FACULTY_TEXTS, FACULTY_YEARS
from tests.brute_force import CAREER_MEASURES
from tests.support import INF, NAN, assert_same_rows


def test_compare_fill_methods(spark, data):
    companies = [(growth, None, 2000, 1) for growth in (1.0, 3.0, NAN, INF)]
    data.add_rows(
        "companies",
        "growth_pct double, previous_workers int, founded int, years_on_list int",
        companies,
    )
    result = imputation.compare_fill_methods(spark, data.path)
    assert_same_rows(
        result.filter("column_name = 'growth_pct'").drop("column_name"),
        [
            ("drop", None, 2, 2.0, 1.0),
            ("max", 3.0, 4, 2.5, math.sqrt(3 / 4)),
            ("mean", 2.0, 4, 2.0, math.sqrt(2 / 4)),
            ("row_count", 4.0, 4, 3.0, math.sqrt(6 / 4)),
            ("zero", 0.0, 4, 1.0, math.sqrt(6 / 4)),
        ],
    )
    all_missing_df = result.filter(
        "column_name = 'previous_workers' AND method IN ('max', 'zero')"
    ).drop("column_name")
    assert_same_rows(
        all_missing_df, [("max", None, 0, None, None), ("zero", 0.0, 4, 0.0, 0.0)]
    )


def test_profile_missing_patterns(spark, data):
    columns = [*FACULTY_TEXTS, *FACULTY_YEARS]
    incomplete_row = (None, "", "  ", " NaN ", "\t", "N/A", "x", None)
    faculty = [incomplete_row, incomplete_row, ("x",) * 8, ("nan", *"x" * 7)]
    data.add_rows("faculty", ", ".join(f"{name} string" for name in columns), faculty)
    expected = [
        ("00000000", 0, 1, 0.25),
        ("10000000", 1, 1, 0.25),
        ("11110001", 5, 2, 0.5),
    ]
    assert_same_rows(profiling.profile_missing_patterns(spark, data.path), expected)


def test_elbow_curve(spark, data):
    careers = [
        (row_id, age, *[1.0] * 5)
        for row_id, age in enumerate([0.0, 2.0, 10.0, 12.0, None])
    ]
    data.add_rows(
        "careers",
        ", ".join(["row_id bigint", *(f"{name} double" for name in CAREER_MEASURES)]),
        careers,
    )
    # The ages have a variance of 26. With k=2, all four are at distance 1 from their centroid; with k=3, only two are.
    expected = [(2, 4 / 26), (3, 2 / 26), *((k, 0.0) for k in range(4, 8))]
    assert_same_rows(clustering.elbow_curve(spark, data.path), expected)
