"""Jobs that profile row counts, missing values and column statistics of the input tables before cleaning."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.missing import MissingPolicy
from cohortkit.operators import profile
from cohortkit.plans.entities import FACULTY_TEXTS, FACULTY_YEARS
from cohortkit.sources.tables import read_table


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return profile.union_table_reports(
        {name: build_report(read_table(spark, data_dir, name)) for name in tables}
    )


def row_counts(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (
        "faculty",
        "companies",
        "careers",
        "job_seekers",
        "startups",
        "researchers",
    ),
) -> DataFrame:
    """Count the rows in each entity table as a sanity check after a load."""
    return _profile_tables(spark, data_dir, tables, profile.row_count)


def profile_missing_policies(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("faculty", "companies", "careers", "job_seekers"),
) -> DataFrame:
    """Count missing values per column under each of the five missing-value policies."""
    policies = {f"n_{policy.value}": policy for policy in MissingPolicy}
    return _profile_tables(
        spark, data_dir, tables, partial(profile.missing_counts, **policies)
    )


def column_statistics(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("companies", "careers", "job_seekers"),
) -> DataFrame:
    """Report the maximum and mean that imputation would use for each numeric column."""
    return _profile_tables(spark, data_dir, tables, profile.numeric_summary)


def profile_blank(
    spark: SparkSession, data_dir: str, table: str = "companies"
) -> DataFrame:
    """Return a single row of blank-value counts, each named after its source column."""
    return profile.count_missing_wide(read_table(spark, data_dir, table))


def profile_blank_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank profile fields per institution to identify sources of incomplete profiles."""
    faculty = read_table(spark, data_dir, "faculty")
    return profile.count_missing_wide(
        faculty, FACULTY_TEXTS + FACULTY_YEARS, by=["institution_id"]
    )


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which profile fields are missing together, to help choose between imputing and dropping rows."""
    return profile.count_missing_patterns(
        read_table(spark, data_dir, "faculty"), FACULTY_TEXTS + FACULTY_YEARS
    )


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, table: str = "faculty"
) -> DataFrame:
    """Estimate each column's cardinality to distinguish keys, categorical columns and free text."""
    return profile.estimate_distinct_counts(read_table(spark, data_dir, table))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the integer cast outcome for each distinct raw year and headcount value, before imputation."""
    years_report = profile.audit_integer_casts(
        read_table(spark, data_dir, "faculty"), FACULTY_YEARS
    )
    return years_report.unionByName(
        profile.audit_integer_casts(
            read_table(spark, data_dir, "companies"), ["workers"]
        )
    )
