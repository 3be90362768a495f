"""Jobs that look up and filter rows in the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.missing import MissingPolicy, is_missing
from cohortkit.operators import selection
from cohortkit.operators.ordering import get_first_rows
from cohortkit.plans.entities import SPOT_CHECK_FACULTY_IDS
from cohortkit.sources.tables import read_table


def filter_by_keys(
    spark: SparkSession,
    data_dir: str,
    faculty_ids: Sequence[int] = SPOT_CHECK_FACULTY_IDS,
) -> DataFrame:
    """Return all stored rows for the given faculty IDs."""
    return selection.rows_with_keys(
        read_table(spark, data_dir, "faculty"), "faculty_id", faculty_ids
    )


def filter_missing(
    spark: SparkSession, data_dir: str, column: str = "expertise"
) -> DataFrame:
    """Return the faculty rows where ``column`` is blank, with a flag for each narrower missing-value policy."""
    faculty = read_table(spark, data_dir, "faculty")
    narrower_policies = [
        policy for policy in MissingPolicy if policy is not MissingPolicy.BLANK
    ]
    flags = [
        is_missing(faculty.schema[column], policy).alias(f"by_{policy.value}")
        for policy in narrower_policies
    ]
    return selection.filter_missing_rows(faculty, column).select(
        "row_id", "faculty_id", column, *flags
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric career columns and drop rows with a missing value in any of them."""
    return selection.drop_incomplete_rows(
        selection.select_numeric(read_table(spark, data_dir, "careers"))
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` companies in source order."""
    return get_first_rows(read_table(spark, data_dir, "companies"), ["row_id"], n)


def first_blank_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first company, in source order, whose ``workers`` value is a single space."""
    return selection.find_first_single_space_row(
        read_table(spark, data_dir, "companies"), "workers", ["row_id"]
    )
