"""Jobs that join tables by row position, key or shared attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.impute import fill_null_strings
from cohortkit.operators.joins import merge_on_key, zip_by_position
from cohortkit.operators.matching import pairs_sharing
from cohortkit.operators.ordering import with_row_position
from cohortkit.sources.csv_files import export_csv
from cohortkit.sources.tables import read_table
from cohortkit.sources.workspace import Workspace


def add_row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive, zero-based index to the faculty rows in source order."""
    return with_row_position(
        read_table(spark, data_dir, "faculty").select("row_id", "faculty_id"),
        ["row_id"],
    )


def positional_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join careers to companies by row position.

    Publishes ``merged`` and exports it to ``merged_csv``, replacing any previous export.
    """
    workspace = Workspace.open(spark, output_dir)
    careers, companies = (
        read_table(spark, data_dir, name) for name in ("careers", "companies")
    )
    merged = workspace.publish(
        "merged", zip_by_position(careers, companies, ["row_id"])
    )
    export_csv(merged, workspace.path("merged_csv"), replace=True)
    return merged


def inner_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join careers to companies on ``company_id``. The join is null-safe, so null keys match."""
    careers, companies = (
        read_table(spark, data_dir, name) for name in ("careers", "companies")
    )
    return merge_on_key(careers, companies, ["company_id"])


def join_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all startup-researcher pairs that share an institution."""
    startups = read_table(spark, data_dir, "startups").select(
        "startup_id", "institution_id", "startup_name"
    )
    researchers = read_table(spark, data_dir, "researchers").withColumnRenamed(
        "full_name", "researcher_name"
    )
    researchers = researchers.select(
        "researcher_id", "institution_id", "researcher_name"
    )
    pairs = pairs_sharing(
        fill_null_strings(startups), fill_null_strings(researchers), "institution_id"
    )
    return pairs.select(
        "startup_id",
        "researcher_id",
        "institution_id",
        "startup_name",
        "researcher_name",
    )
