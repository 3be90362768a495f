"""Feature engineering jobs for numeric and categorical columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.features import (
    Scaler,
    assemble,
    encode_categories,
    build_category_index,
)
from cohortkit.plans.entities import CAREER_MEASURES, JOB_SEEKER_CATEGORIES
from cohortkit.sources.tables import read_table
from cohortkit.sources.workspace import Workspace


def assemble_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Assemble the numeric career columns into a feature array per row, or report the first with a missing value.

    With ``strict``, a missing value fails the job.
    """
    careers = read_table(spark, data_dir, "careers")
    return assemble(careers, CAREER_MEASURES, strict=strict).select(
        "row_id", "features", "first_missing"
    )


def scale_unit_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale two job-seeker features to unit standard deviation without centring them."""
    job_seekers = read_table(spark, data_dir, "job_seekers").select(
        "enrollee_id", "city_development_index"
    )
    return Scaler.unit_deviation(job_seekers, job_seekers.columns).transform(
        job_seekers, ["scaled_enrollee", "scaled_index"]
    )


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the measures of the complete career rows to mean 0 and variance 1."""
    careers = read_table(spark, data_dir, "careers")
    output_columns = [f"z_{name}" for name in CAREER_MEASURES]
    return (
        Scaler.z_score(careers, CAREER_MEASURES)
        .transform(careers, output_columns)
        .select("row_id", *output_columns)
    )


def index_strings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the categorical job-seeker columns by descending label frequency.

    Publishes the label-to-index mapping as ``categories`` and the encoded job seekers as ``encoded``.
    """
    workspace = Workspace.open(spark, output_dir)
    job_seekers = read_table(spark, data_dir, "job_seekers")
    categories = workspace.publish(
        "categories", build_category_index(job_seekers, JOB_SEEKER_CATEGORIES)
    )
    output_columns = {name: f"{name}_index" for name in JOB_SEEKER_CATEGORIES}
    workspace.publish(
        "encoded", encode_categories(job_seekers, categories, output_columns)
    )
    return categories
