"""Streaming ingestion of CSV lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from cohortkit.sources.csv_records import field_at, rejection_reason, parse_line_fields
from cohortkit.sources.layouts import ALL_LAYOUTS, Layout
from cohortkit.sources.tables import stream_table
from cohortkit.sources.workspace import Workspace
from cohortkit.streaming import sinks

QUARANTINE_TABLE = "quarantine"

_LINEAGE_COLUMNS = ("line_id", "dataset", "file_name", "line_no")


def route_lines(lines: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Assign each non-header line a target ``table``: its dataset if valid, otherwise the quarantine table.

    Valid lines are parsed into one column per field. Rejected lines have ``reason`` and
    ``line_text`` populated instead.
    """
    is_valid = col("reason").isNull()
    parsed_df = (
        lines.filter(col("line_no") != 0)
        .withColumn("reason", rejection_reason(layouts))
        .withColumn("fields", when(is_valid, parse_line_fields(layouts)))
    )
    cases_by_field: dict[str, list[str]] = {}
    for layout in layouts:
        for position, name in enumerate(layout.fields):
            cases_by_field.setdefault(name, []).append(
                f"WHEN '{layout.dataset}' THEN {field_at(position)}"
            )
    return parsed_df.select(
        *_LINEAGE_COLUMNS,
        *(
            expr(f"CASE dataset {' '.join(cases)} END AS `{name}`")
            for name, cases in cases_by_field.items()
        ),
        (array_size("fields") - array_size(array_remove("fields", ""))).alias(
            "n_empty_fields"
        ),
        "reason",
        when(~is_valid, col("line_text")).alias("line_text"),
        when(is_valid, col("dataset")).otherwise(QUARANTINE_TABLE).alias("table"),
    )


def _read_ingested_table(workspace: Workspace, table: str) -> DataFrame:
    return workspace.folder.spark.read.parquet(workspace.path("tables")).filter(
        col("table") == table
    )


def read_ingested_records(workspace: Workspace, layout: Layout) -> DataFrame:
    """Read one dataset's accepted records, with every field as a string."""
    return _read_ingested_table(workspace, layout.dataset).select(
        "line_id", *layout.fields
    )


def read_quarantined_lines(workspace: Workspace) -> DataFrame:
    """Read the rejected lines from the quarantine table."""
    return _read_ingested_table(workspace, QUARANTINE_TABLE).select(
        *_LINEAGE_COLUMNS, "line_text", "reason"
    )


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming CSV records to one table per dataset and quarantine invalid lines.

    The tables are the partitions ``tables/table=<dataset>`` and ``tables/table=quarantine``. One sink
    writes them all, so each micro-batch is parsed once and committed atomically across tables. Returns
    per-dataset counts of everything written so far.
    """
    routed_df = route_lines(
        stream_table(spark, data_dir, "csv_lines", files_per_batch, spread=True),
        ALL_LAYOUTS,
    )
    ingested_df = sinks.append(
        routed_df, Workspace.open(spark, output_dir), "tables", partition_by=["table"]
    )
    return ingested_df.groupBy("dataset").agg(
        count_if(col("reason").isNull()).alias("n_accepted"),
        count("reason").alias("n_rejected"),
        coalesce(F.sum("n_empty_fields"), lit(0)).alias("n_empty_fields"),
    )
