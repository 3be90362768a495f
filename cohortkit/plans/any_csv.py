"""Clean and cluster arbitrary CSV datasets with no predefined dataset names or schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from cohortkit.functions import casts
from cohortkit.functions.missing import UNKNOWN, MissingPolicy, is_missing
from cohortkit.operators.features import Scaler
from cohortkit.operators.impute import fill_missing
from cohortkit.operators.kmeans import numeric
from cohortkit.plans.clustering import SEED
from cohortkit.runtime import ScratchTables, run_concurrently, local_table
from cohortkit.sources.csv_headers import Header, read_headers
from cohortkit.sources.tables import read_delivery
from cohortkit.sources.workspace import Workspace

RESULT_SCHEMA = "line_id bigint, dataset string, numbers array<double>, texts array<string>, cluster int"
PROFILE_SCHEMA = "field_no int, column_name string, inferred_type string, n_rows bigint, n_missing bigint"


def clean_and_cluster_any_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Infer each input dataset's schema, impute missing values and cluster on all numeric columns.

    A column is numeric if it has non-missing values and all of them are finite numbers. Numeric columns
    are imputed with their maximum and other columns with ``Unknown``. Records with no imputed numeric
    values are standardised and clustered; the rest get a null cluster. Returns every record's
    ``numbers`` and ``texts``.

    Each dataset gets a ``dataset=<name>`` workspace containing ``labelled`` (the cleaned table, with
    column names from the header), ``profile``, ``centres`` and ``rejected_lines``. Lines from datasets
    without a usable header are published as ``unreadable_lines``.
    """
    workspace = Workspace.open(spark, output_dir)
    lines = read_delivery(spark, data_dir)
    headers = read_headers(lines)
    unreadable_lines = lines.filter(
        ~col("dataset").isin([header.dataset for header in headers])
    )
    _, *results = run_concurrently(
        spark,
        partial(workspace.publish, "unreadable_lines", unreadable_lines),
        *(
            partial(_clean_and_cluster, lines, header, workspace, k, seed)
            for header in headers
        ),
    )
    return reduce(DataFrame.union, results, local_table(spark, [], RESULT_SCHEMA))


def get_dataset_workspace(workspace: Workspace, dataset: str) -> Workspace:
    """Return a dataset's workspace, URL-encoding its name so that it is safe to use in a path."""
    return Workspace(workspace.folder / f"dataset={quote(dataset, safe='')}")


@dataclass(frozen=True)
class _ColumnProfile:
    """Column statistics collected in a single pass. ``maximum`` is set only for numeric columns."""

    n_rows: int = 0
    n_missing: int = 0
    maximum: float | None = None

    @property
    def data_type(self) -> str:
        return "string" if self.maximum is None else "double"


def _profile_columns(
    records: DataFrame, columns: list[str]
) -> dict[str, _ColumnProfile]:
    cells = records.select(posexplode(array(*columns)).alias("at", "text"))
    parsed_value = casts.strict_double(col("text"))
    finite_value = when(F.abs(parsed_value) < float("inf"), parsed_value)
    is_finite_or_missing = (
        col("text").isNull() | (col("text") == "NaN") | col("finite").isNotNull()
    )
    count_exprs = count("*"), count_if(
        is_missing(cells.schema["text"], MissingPolicy.NAN_EMPTY)
    )
    stats = (
        cells.withColumn("finite", finite_value)
        .groupBy("at")
        .agg(*count_exprs, when(bool_and(is_finite_or_missing), F.max("finite")))
    )
    return dict.fromkeys(columns, _ColumnProfile()) | {
        columns[idx]: _ColumnProfile(*values) for idx, *values in stats.collect()
    }


def _clean_and_cluster(
    lines: DataFrame, header: Header, workspace: Workspace, k: int, seed: int
) -> DataFrame:
    spark = lines.sparkSession
    columns = header.positional_names
    name_mapping = dict(zip(columns, header.column_names(taken=["line_id", "cluster"])))
    with ScratchTables() as scratch:
        records = scratch.store(header.records(lines))
        column_stats = _profile_columns(records, columns)
        numeric_columns = [
            column for column in columns if column_stats[column].data_type == "double"
        ]
        text_columns = [column for column in columns if column not in numeric_columns]
        typed = records.withColumns(
            {column: col(column).cast("double") for column in numeric_columns}
        )
        fit = (
            numeric.fit(
                typed, Scaler.z_score(typed, numeric_columns), "line_id", k, seed
            )
            if numeric_columns
            else numeric.EMPTY_FIT
        )

        fill_values = {
            column: column_stats[column].maximum for column in numeric_columns
        } | dict.fromkeys(text_columns, UNKNOWN)
        cleaned = fill_missing(fit.model.assign(typed), fill_values).select(
            "line_id", *columns, "cluster"
        )
        profile_rows = [
            (
                field_no,
                name_mapping[column],
                stats.data_type,
                stats.n_rows,
                stats.n_missing,
            )
            for field_no, (column, stats) in enumerate(column_stats.items(), 1)
        ]
        labelled = get_dataset_workspace(workspace, header.dataset).publish_all(
            labelled=cleaned.toDF("line_id", *name_mapping.values(), "cluster"),
            profile=local_table(spark, profile_rows, PROFILE_SCHEMA),
            centres=fit.centre_table(spark).replace(name_mapping, subset="feature"),
            rejected_lines=header.rejected_lines(lines),
        )["labelled"]
    return labelled.toDF(*cleaned.columns).select(
        "line_id",
        lit(header.dataset),
        array(*numeric_columns),
        array(*text_columns),
        "cluster",
    )
