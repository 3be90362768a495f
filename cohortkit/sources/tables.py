"""Readers for the input tables in a data directory. Each is a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortkit.runtime import is_underpartitioned
from cohortkit.sources.csv_files import read_lines
from cohortkit.sources.folder import Folder
from cohortkit.sources.layouts import Layout

MAX_STOP_WORDS = 50_000
BYTES_PER_CORE_AND_BATCH = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    *,
    spread: bool = False,
) -> DataFrame:
    """Stream a table's files, oldest first. By default, the micro-batch size scales with the core count.

    With ``spread``, an underpartitioned table is repartitioned across all cores for expensive transformations.
    """
    static_df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(static_df.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", num_cores * BYTES_PER_CORE_AND_BATCH
        )
    # The file stream source requires a directory or a glob; a glob can also match a single file.
    stream_df = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return (
        stream_df.repartition(num_cores)
        if spread and is_underpartitioned(static_df)
        else stream_df
    )


def read_delivery(spark: SparkSession, data_dir: str, *layouts: Layout) -> DataFrame:
    """Read raw CSV lines, including headers, for the given layouts' datasets, or all if none are given.

    Reads the ``csv_lines`` table if it exists, and otherwise falls back to the raw files in
    ``csv/<dataset>/``.
    """
    datasets = [layout.dataset for layout in layouts]
    if not Folder(spark, str(data_dir)).holds("csv_lines.parquet"):
        return read_lines(spark, f"{data_dir}/csv", datasets)
    lines = read_table(spark, data_dir, "csv_lines")
    return lines.filter(col("dataset").isin(datasets)) if datasets else lines


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the words in the ``stop_words`` table, or Spark's English stop words if it does not exist.

    The list is embedded in the query plan, so more than ``MAX_STOP_WORDS`` words raises ``ValueError``.
    """
    if not Folder(spark, str(data_dir)).holds("stop_words.parquet"):
        return StopWordsRemover.loadDefaultStopWords("english")
    rows = (
        spark.read.schema("word string")
        .parquet(f"{data_dir}/stop_words.parquet")
        .dropna()
        .take(MAX_STOP_WORDS + 1)
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list may have at most {MAX_STOP_WORDS} words")
    return sorted(row.word for row in rows)
