"""Jobs that validate, read, export and upsert CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cohortkit.functions.casts import parse_id, lenient_integer
from cohortkit.operators.ordering import get_latest_per_key
from cohortkit.operators.profile import compute_fingerprint
from cohortkit.plans.entities import CAREER_MEASURES
from cohortkit.runtime import run_concurrently
from cohortkit.sources import csv_records
from cohortkit.sources.csv_files import export_csv, read_export
from cohortkit.sources.csv_multiline import parse_multiline_records
from cohortkit.sources.csv_schema import infer_schemas, with_inferred_types
from cohortkit.sources.layouts import (
    ALL_LAYOUTS,
    CAREERS,
    COMPANIES,
    FACULTY,
    JOB_SEEKERS,
    RESEARCHERS,
)
from cohortkit.sources.tables import read_delivery, read_table
from cohortkit.sources.workspace import KeyedTable, Workspace


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered dataset from its first header and all its values."""
    return infer_schemas(read_delivery(spark, data_dir), ALL_LAYOUTS)


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the company files, casting each column to the narrowest type that fits all its values."""
    return with_inferred_types(csv_scan_strings(spark, data_dir))


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the company files with every field as a string, to preserve the raw values."""
    return csv_records.parse_text_records(
        read_delivery(spark, data_dir, COMPANIES), COMPANIES
    )


def csv_scan_semicolon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the semicolon-delimited researcher files into name and raw text columns."""
    return csv_records.parse_text_records(
        read_delivery(spark, data_dir, RESEARCHERS), RESEARCHERS
    )


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the job-seeker files with their declared schema, keeping and flagging invalid lines."""
    return csv_records.validate_records(
        read_delivery(spark, data_dir, JOB_SEEKERS), JOB_SEEKERS
    )


def csv_scan_na_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the career files into typed columns, treating tokens such as ``NA`` as null."""
    return csv_records.parse_numeric_records(
        read_delivery(spark, data_dir, CAREERS), CAREERS, CAREER_MEASURES
    )


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the faculty files, reassembling records that have line breaks inside quoted fields."""
    return parse_multiline_records(read_delivery(spark, data_dir, FACULTY), FACULTY)


def csv_validate_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report header drift and malformed lines for every delivered file.

    Publishes ``quarantine``: the malformed lines with their file, line number and rejection reason.
    """
    lines = read_delivery(spark, data_dir)
    rejected = csv_records.rejected_lines(lines, *ALL_LAYOUTS)
    quarantine = Workspace.open(spark, output_dir).publish("quarantine", rejected)
    return csv_records.build_file_report(lines, quarantine, ALL_LAYOUTS)


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the startups to ``startups_csv``, overwriting any earlier export, and read the files back."""
    startups = read_table(spark, data_dir, "startups")
    path = Workspace.open(spark, output_dir).path("startups_csv")
    export_csv(startups, path, replace=True)
    return read_export(spark, path, startups.schema)


def get_faculty_directory(workspace: Workspace) -> KeyedTable:
    """Return the directory table: the latest row per ``faculty_id``, with its first and last merge versions."""

    def deduplicate(df: DataFrame) -> DataFrame:
        order_columns = ["last_merge", "scraped_at", "source_id"]
        return get_latest_per_key(
            df, "faculty_id", order_columns, first_merge=F.min("first_merge")
        )

    return KeyedTable(workspace.folder / "directory", "faculty_id", deduplicate)


def upsert_faculty_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered faculty files into the directory and report each row as kept, inserted or updated.

    The directory is initialised from the latest scrape per ``faculty_id``. The last delivered record
    for an ID replaces the entire stored row. The last delivery is identified by its content
    fingerprint, so rerunning it after an interruption or a success is idempotent. Publishes
    ``directory``, ``rejected_lines`` and ``rows_without_id``.
    """
    workspace = Workspace.open(spark, output_dir)
    directory = get_faculty_directory(workspace)
    scrapes = read_table(spark, data_dir, "faculty")
    lines = csv_records.filter_data_lines(
        read_delivery(spark, data_dir, FACULTY), FACULTY
    )
    records = csv_records.parse_text_records(
        lines, FACULTY, keep=lines.columns
    ).withColumns(
        {
            "faculty_id": parse_id(col("faculty_id")),
            "institution_id": lenient_integer(col("institution_id"), "bigint"),
            "scraped_at": lit(None).cast(scrapes.schema["scraped_at"].dataType),
        }
    )
    has_id = col("faculty_id").isNotNull()
    invalid_id_lines = records.filter(~has_id).select(
        *lines.columns, lit("bad_id").alias("reason")
    )
    rejected = csv_records.rejected_lines(lines, FACULTY).unionByName(invalid_id_lines)

    def upsert(df: DataFrame, source_id_column: str, version: int) -> None:
        updates = df.filter(has_id).select(
            *FACULTY.fields, "scraped_at", col(source_id_column).alias("source_id")
        )
        directory.upsert(
            updates.withColumns(
                {"first_merge": lit(version), "last_merge": lit(version)}
            ),
            version,
        )

    fingerprint, *_ = run_concurrently(
        spark,
        lambda: compute_fingerprint(lines),
        lambda: upsert(scrapes, "row_id", 0),
        lambda: workspace.publish_all(
            rejected_lines=rejected, rows_without_id=scrapes.filter(~has_id)
        ),
    )
    delivery_state = workspace.load_model("last_delivery")
    if delivery_state is None or delivery_state["content"] != fingerprint:
        delivery_state = {"content": fingerprint, "merge": directory.version() + 1}
        workspace.save_model("last_delivery", delivery_state)
    upsert(records, "line_id", delivery_state["merge"])

    outcome = (
        when(col("first_merge") == delivery_state["merge"], "inserted")
        .when(col("last_merge") == delivery_state["merge"], "updated")
        .otherwise("kept")
    )
    return directory.read().select(
        "faculty_id",
        outcome.alias("outcome"),
        "source_id",
        "full_name",
        "job_position",
        "department",
        "expertise",
    )
