"""Read and write CSV files with a header and RFC 4180 quoting."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    parse_url,
    substr,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StructType

from cohortkit.functions.columns import named
from cohortkit.functions.delimited import null_if_na
from cohortkit.operators.joins import LookupTable
from cohortkit.operators.ordering import with_row_position
from cohortkit.runtime import materialize
from cohortkit.sources.csv_schema import with_inferred_types
from cohortkit.sources.folder import Folder

# Multiline CSV files are not splittable (one task reads each), so exports cap the rows per file.
ROWS_PER_EXPORTED_FILE = 1_000_000

# Quotes are escaped by doubling. If unset, charToEscapeQuoteEscaping is NUL, so the reader drops NUL characters.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_LINE_IDS_PER_SPLIT = 1 << 33
_EXPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    separator: str = ",",
    infer_types: bool = True,
    na_markers: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read trusted CSV files into a DataFrame, taking column names from the header.

    Without a ``schema``, types are inferred from all values, or left as strings if ``infer_types`` is false.
    With ``na_markers``, values such as ``NA`` become null and are ignored by type inference. To quarantine
    malformed lines, use :func:`read_lines` and :mod:`cohortkit.sources.csv_records` instead.
    """
    df = spark.read.csv(path, schema, sep=separator, multiLine=multiline, **_DIALECT)
    if na_markers:
        string_columns = [
            name for name, data_type in df.dtypes if data_type == "string"
        ]
        df = df.withColumns({name: null_if_na(named(name)) for name in string_columns})
    return with_inferred_types(df) if infer_types and schema is None else df


def read_lines(
    spark: SparkSession, delivery_dir: str, datasets: Sequence[str] = ()
) -> DataFrame:
    """Read the files in ``<delivery_dir>/<dataset>/`` as one row per physical line. Defaults to all datasets.

    ``line_no`` starts at 0 (the header) within each ``file_name``. ``line_id`` is unique and
    monotonically increasing in file and line order, but not consecutive. Large files are read in
    parallel splits, whose line offsets are computed from the per-split line counts alone.
    """
    folders = [f"{delivery_dir}/{dataset}" for dataset in datasets] or [delivery_dir]
    raw_lines = materialize(
        spark.read.text(folders, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("scan_id"),
            col("value").alias("line_text"),
        )
    )
    split_key = ["file", "split_start"]
    splits = raw_lines.groupBy(split_key).agg(
        count("*").alias("n"), F.min("scan_id").alias("first_id")
    )
    lines_before = F.sum("n").over(
        Window.partitionBy("file").orderBy("split_start")
    ) - col("n")
    root = Folder(spark, delivery_dir).uri_path()
    relative_path = substr(parse_url("file", lit("PATH")), lit(len(root) + 2))
    file_name = url_decode(F.replace(relative_path, lit("+"), lit("%2B")))
    splits = materialize(
        splits.withColumns({"lines_before": lines_before, "file_name": file_name})
    )
    splits = materialize(
        with_row_position(splits, ["file_name", "split_start"], "split_no")
    )

    offset_in_split = col("scan_id") - col("first_id")
    lines_with_splits = LookupTable.of(splits, split_key).attach(raw_lines)
    return lines_with_splits.select(
        (col("split_no") * _LINE_IDS_PER_SPLIT + offset_in_split).alias("line_id"),
        substring_index("file_name", "/", 1).alias("dataset"),
        "file_name",
        (col("lines_before") + offset_in_split).alias("line_no"),
        "line_text",
    )


def export_csv(
    df: DataFrame, path: str, *, replace: bool = False, separator: str = ","
) -> None:
    """Export ``df`` as a folder of UTF-8 CSV files with a header.

    All values round-trip except empty strings, which are written the same way as nulls. With ``replace``,
    the new export replaces the previous one once fully written, and the previous one is archived as
    ``<path>.replaced-<id>``. Raises ``FileExistsError`` if the folder contains anything other than an
    export to replace.
    """
    target = Folder(df.sparkSession, path.rstrip("/"))
    existing_files = target.names()
    if not existing_files:
        _write_files(df, target.path, separator)
        return
    if conflicts := [
        name
        for name in existing_files
        if not (replace and _EXPORT_FILE_PATTERN.fullmatch(name))
    ]:
        raise FileExistsError(f"cannot export to {path}: it holds {conflicts[0]}")
    attempt_id = uuid.uuid4().hex[:8]
    staging, archive = (
        Folder(df.sparkSession, f"{target.path}.{suffix}-{attempt_id}")
        for suffix in ("draft", "replaced")
    )
    _write_files(df, staging.path, separator)
    target.move_to(archive)
    staging.move_to(target)


def _write_files(df: DataFrame, path: str, separator: str) -> None:
    """Write CSV files to ``path``, which must be empty or not yet exist."""
    df.write.option("maxRecordsPerFile", ROWS_PER_EXPORTED_FILE).csv(
        path,
        mode="append",
        sep=separator,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_DIALECT,
    )


def read_export(
    spark: SparkSession, path: str, schema: StructType | str, *, separator: str = ","
) -> DataFrame:
    """Read the output of :func:`export_csv`, preserving line feeds and carriage returns inside values."""
    return spark.read.csv(
        path,
        schema,
        sep=separator,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
        **_DIALECT,
    )
