"""Streaming jobs for scraped faculty profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_timestamp

from cohortkit.functions.columns import format_utc_date
from cohortkit.functions.missing import UNKNOWN
from cohortkit.operators.ordering import get_latest_per_key
from cohortkit.operators.profile import count_missing_wide
from cohortkit.operators.selection import to_entity_profiles
from cohortkit.plans import entities
from cohortkit.sources.tables import read_table, stream_table
from cohortkit.sources.workspace import Workspace
from cohortkit.streaming import sinks

MONITORED_COLUMNS = ("department", "expertise", "start_year", "years_of_experience")
TRAINING_CUTOFF = "2025-01-08T00:00:00Z"


def stream_missing_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count missing values by UTC scrape date and publish the totals to ``daily_blanks``."""
    faculty_df = stream_table(spark, data_dir, "faculty", files_per_batch)
    dated_df = faculty_df.withColumn(
        "scrape_day", coalesce(format_utc_date(col("scraped_at")), lit(UNKNOWN))
    )
    missing_counts = count_missing_wide(dated_df, MONITORED_COLUMNS, by=["scrape_day"])
    missing_counts = missing_counts.withColumnsRenamed(
        {name: f"blank_{name}" for name in MONITORED_COLUMNS}
    )
    return sinks.publish_totals(
        missing_counts, Workspace.open(spark, output_dir), "daily_blanks"
    )


def stream_clean_faculty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    current_year: int = entities.REPORTING_YEAR,
    training_cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Clean incoming profiles and append them to ``cleaned``.

    Imputation values are fitted once, on the profiles scraped before ``training_cutoff``, and saved
    as ``fill_values`` before the stream starts, so a row's result never depends on its arrival time.
    """
    workspace = Workspace.open(spark, output_dir)
    train_df = read_table(spark, data_dir, "faculty").filter(
        col("scraped_at") < to_timestamp(lit(training_cutoff))
    )
    fill_values = workspace.frozen_model(
        "fill_values", lambda: entities.fit_faculty_fill_values(train_df)
    )
    cleaned = entities.clean_faculty(
        stream_table(spark, data_dir, "faculty", files_per_batch),
        current_year,
        fill_values,
    )
    cleaned = cleaned.select(
        "row_id", "faculty_id", *entities.FACULTY_TEXTS, *entities.FACULTY_YEARS
    )
    return sinks.append(cleaned, workspace, "cleaned")


def _get_latest_profiles(profiles: DataFrame) -> DataFrame:
    return get_latest_per_key(
        profiles, "faculty_id", ["scraped_at", "row_id"], n_scrapes=F.sum("n_scrapes")
    )


def stream_upsert_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each faculty member's latest entity profile into ``profiles``.

    A late-arriving older scrape only increments ``n_scrapes``.
    """
    scrapes = stream_table(spark, data_dir, "faculty", files_per_batch).filter(
        col("faculty_id").isNotNull()
    )
    keep_cols = ["faculty_id", "row_id", "scraped_at"]
    profiles = to_entity_profiles(
        scrapes, keep_cols, "full_name", entities.FACULTY_PROFILE, "researcher"
    ).drop("type")
    updates_df = profiles.withColumn("n_scrapes", lit(1).cast("long"))
    return sinks.upsert(
        updates_df,
        Workspace.open(spark, output_dir),
        "profiles",
        "faculty_id",
        _get_latest_profiles,
    )
