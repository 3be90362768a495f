"""Document table helpers shared by the corpus operators.

Crawled tables have no constraints: ids may be null or duplicated, and arbitrary columns may be present.
Operators therefore work on internal column names and join results back to the original rows on a
composite key of id and text.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    struct,
    xxhash64,
)

from cohortkit.functions.columns import named, quote_identifier
from cohortkit.operators.joins import LookupTable
from cohortkit.runtime import materialize


def null_to_empty(text: Column) -> Column:
    """Cast the column to string and replace null with the empty string."""
    return coalesce(text.cast("string"), lit(""))


def to_keyed_documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Project the documents to ``key``, ``text`` and ``row`` columns.

    ``key`` is a struct of the ``id`` and a hash of the text. It is never null, and rows share a key only
    if both fields match. ``text`` is also never null. ``row`` is a struct of the original columns.
    """
    text = null_to_empty(named(text_column))
    key = struct(named(id_column).alias("id"), xxhash64(text).alias("text_hash"))
    return docs.select(key.alias("key"), text.alias("text"), struct("*").alias("row"))


def join_results(rows: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join keyed rows with ``results``, which must have at most one row per ``key``.

    The results are materialized and sized first. If they are small enough to broadcast, the texts
    are not shuffled.
    """
    return LookupTable.of(materialize(results), ["key"]).attach_unique(rows, how)


def unpack_rows(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and append the result columns, replacing any columns of the same name."""
    row = col("row")
    for name, result in results.items():
        row = row.withField(quote_identifier(name), result)
    return rows.select(row.alias("row")).select("row.*")


def id_sort_key(doc_id: Column) -> Column:
    """Return a struct that sorts by its ``id`` field, with nulls last."""
    return struct(doc_id.isNull().alias("unknown"), doc_id.alias("id"))


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence[str]], column_names: Sequence[str]
) -> DataFrame:
    """Create a small table of strings, such as rules or templates, embedded in the query plan as a literal."""
    values = from_json(lit(json.dumps(rows)), "array<array<string>>")
    exploded = spark.range(0, 1, numPartitions=1).select(
        explode(values).alias("values")
    )
    return exploded.select(
        *(col("values")[index].alias(name) for index, name in enumerate(column_names))
    )
