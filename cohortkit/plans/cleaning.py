"""Jobs that clean raw faculty and company data and publish data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.ordering import get_first_rows
from cohortkit.operators.profile import (
    audit_cleaning,
    missing_counts,
    union_table_reports,
)
from cohortkit.operators.selection import (
    to_entity_profiles,
    find_first_single_space_row,
    rows_with_keys,
)
from cohortkit.plans import entities
from cohortkit.runtime import run_concurrently
from cohortkit.sources.csv_records import (
    rejected_lines,
    parse_text_records,
    with_declared_types,
)
from cohortkit.sources.layouts import COMPANIES, FACULTY, Layout
from cohortkit.sources.tables import read_delivery, read_table
from cohortkit.sources.workspace import Workspace

PREVIEW_ROWS = 5


def load_records(workspace: Workspace, lines: DataFrame, layout: Layout) -> DataFrame:
    """Publish a dataset's ``raw`` records and ``rejected_lines`` so downstream steps avoid reparsing the text."""
    return workspace.publish_all(
        raw=parse_text_records(lines, layout),
        rejected_lines=rejected_lines(lines, layout),
    )["raw"]


def load_and_clean_faculty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    current_year: int = entities.REPORTING_YEAR,
) -> DataFrame:
    """Load the faculty input files, cast the year columns and impute missing values in eight columns.

    Publishes ``raw``, ``rejected_lines``, ``missing_counts`` (computed on the raw text) and ``cleaned``.
    """
    workspace = Workspace.open(spark, output_dir)
    raw = load_records(workspace, read_delivery(spark, data_dir, FACULTY), FACULTY)
    cleaned = entities.clean_faculty(with_declared_types(raw, FACULTY), current_year)
    return workspace.publish_all(
        missing_counts=missing_counts(raw.drop("line_id")), cleaned=cleaned
    )["cleaned"]


def load_and_clean_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the company input files and impute missing employee counts and metro areas.

    Publishes ``raw``, ``rejected_lines``, ``missing_counts`` (computed on the raw text),
    ``first_blank_workers`` and ``cleaned``.
    """
    workspace = Workspace.open(spark, output_dir)
    raw = load_records(workspace, read_delivery(spark, data_dir, COMPANIES), COMPANIES)
    return workspace.publish_all(
        missing_counts=missing_counts(raw.drop("line_id")),
        first_blank_workers=find_first_single_space_row(raw, "workers", ["line_id"]),
        cleaned=entities.clean_companies(with_declared_types(raw, COMPANIES)),
    )["cleaned"]


def clean_and_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    current_year: int = entities.REPORTING_YEAR,
) -> DataFrame:
    """Clean the faculty and company tables and report missing values per column before and after.

    Publishes the cleaned ``faculty`` and ``companies``, a preview and a spot check of each,
    ``first_blank_workers`` and the ``audit`` report.
    """
    workspace = Workspace.open(spark, output_dir)
    raw_faculty, raw_companies = (
        read_table(spark, data_dir, name) for name in ("faculty", "companies")
    )
    faculty, companies = run_concurrently(
        spark,
        lambda: workspace.publish(
            "faculty", entities.clean_faculty(raw_faculty, current_year)
        ),
        lambda: workspace.publish("companies", entities.clean_companies(raw_companies)),
    )
    audits = {
        "faculty": audit_cleaning(raw_faculty, faculty),
        "companies": audit_cleaning(raw_companies, companies),
    }
    return workspace.publish_all(
        audit=union_table_reports(audits),
        first_blank_workers=find_first_single_space_row(
            raw_companies, "workers", ["row_id"]
        ),
        faculty_preview=get_first_rows(faculty, ["row_id"], PREVIEW_ROWS),
        companies_preview=get_first_rows(companies, ["row_id"], PREVIEW_ROWS),
        faculty_spot_check=rows_with_keys(
            faculty, "faculty_id", entities.SPOT_CHECK_FACULTY_IDS
        ),
        companies_spot_check=rows_with_keys(
            companies, "list_rank", entities.SPOT_CHECK_COMPANY_RANKS
        ),
    )["audit"]


def entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each faculty row to its ids, name, concatenated profile text and entity type."""
    faculty = read_table(spark, data_dir, "faculty")
    return to_entity_profiles(
        faculty,
        ["row_id", "faculty_id"],
        "full_name",
        entities.FACULTY_PROFILE,
        "researcher",
    )
