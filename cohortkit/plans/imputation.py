"""Imputation jobs: one per strategy, plus one that compares the strategies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from cohortkit.operators import impute
from cohortkit.plans.entities import (
    COMPANY_MEASURES,
    FACULTY_YEARS,
    REPORTING_YEAR,
    clean_faculty,
    with_integer_years,
)
from cohortkit.sources.csv_records import parse_text_records, with_declared_types
from cohortkit.sources.layouts import COMPANIES
from cohortkit.sources.tables import read_delivery, read_table
from cohortkit.sources.workspace import Workspace

# The midpoint for the two 1-to-10 scales, and zero for the amounts.
CAREER_FILL_VALUES = {
    "job_satisfaction": 5.5,
    "work_life_balance": 5.5,
    "job_opportunities": 0,
    "salary": 0,
}


def impute_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the numeric company columns with each column's maximum."""
    companies = read_table(spark, data_dir, "companies").select(
        "row_id", *COMPANY_MEASURES
    )
    return impute.fill_missing(
        companies, impute.compute_fill_values(companies, COMPANY_MEASURES)
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the numeric company columns with each column's mean. NaN values are left unchanged."""
    companies = read_table(spark, data_dir, "companies").select(
        "row_id", *COMPANY_MEASURES
    )
    return impute.fill_with_mean(companies, COMPANY_MEASURES)


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the long-tailed company columns with an approximate median and flag the imputed values."""
    flag_columns = {
        "growth_pct": "growth_missing",
        "previous_workers": "workers_missing",
    }
    companies = read_table(spark, data_dir, "companies").select("row_id", *flag_columns)
    medians = impute.compute_fill_values(
        companies, list(flag_columns), impute.FillStatistic.MEDIAN
    )
    return impute.fill_missing(impute.flag_missing(companies, flag_columns), medians)


def impute_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing head counts with the row count of the company table."""
    columns = ["workers", "previous_workers"]
    return impute.fill_with_row_count(
        read_table(spark, data_dir, "companies").select("row_id", *columns), columns
    )


def impute_constant(
    spark: SparkSession,
    data_dir: str,
    constants: Mapping[str, float] = CAREER_FILL_VALUES,
) -> DataFrame:
    """Impute numeric career columns with the given constants, preserving the column types."""
    return impute.fill_missing(
        read_table(spark, data_dir, "careers").select("row_id", *constants), constants
    )


def impute_by_type(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (
        "workers",
        "metro",
        "industry",
        "previous_workers",
        "growth_pct",
    ),
) -> DataFrame:
    """Impute company columns by data type: numeric columns with the maximum, strings with a placeholder."""
    return impute.fill_by_type(read_table(spark, data_dir, "companies"), columns)


def impute_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null strings in the researcher table with empty strings, for tools that reject null text."""
    return impute.fill_null_strings(read_table(spark, data_dir, "researchers"))


def impute_experience_years(
    spark: SparkSession, data_dir: str, current_year: int = REPORTING_YEAR
) -> DataFrame:
    """Cast the two year columns, derive missing experience from the start year and flag the imputed values."""
    flag_columns = {
        "start_year": "start_missing",
        "years_of_experience": "years_missing",
    }
    flagged = impute.flag_missing(
        with_integer_years(read_table(spark, data_dir, "faculty")), flag_columns
    )
    return clean_faculty(flagged, current_year).select(
        "row_id", *FACULTY_YEARS, *flag_columns.values()
    )


def impute_with_saved_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute delivered companies with the stored table's column maxima, so that both are cleaned consistently.

    Saves the model ``fill_values``; later deliveries to the same ``output_dir`` reuse it.
    """
    columns = ["previous_workers", "founded", "years_on_list"]
    fill_values = Workspace.open(spark, output_dir).frozen_model(
        "fill_values",
        lambda: impute.compute_fill_values(
            read_table(spark, data_dir, "companies"), columns
        ),
    )
    delivery = with_declared_types(
        parse_text_records(read_delivery(spark, data_dir, COMPANIES), COMPANIES),
        COMPANIES,
    )
    n_filled = sum(
        (isnull(name).cast("int") for name in columns if fill_values[name] is not None),
        lit(0),
    )
    return impute.fill_missing(
        delivery.select("line_id", *columns, n_filled.alias("n_filled")), fill_values
    )


def compare_fill_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how each missing-value strategy affects the mean and standard deviation of the company columns."""
    return impute.compare_imputation_strategies(
        read_table(spark, data_dir, "companies"), COMPANY_MEASURES
    )
