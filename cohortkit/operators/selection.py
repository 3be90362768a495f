"""Row filters and column projections. All predicates are native expressions, allowing pushdown to the scan."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortkit.functions.columns import (
    get_field,
    named,
    get_numeric_columns,
    quote_identifier,
)
from cohortkit.functions.missing import MissingPolicy, is_missing
from cohortkit.functions.text import concat_text_columns
from cohortkit.operators.ordering import get_first_rows


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the columns with a numeric data type."""
    return df.select(*map(named, get_numeric_columns(df)))


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns`` (default: all). Infinite values are kept."""
    return df.dropna(subset=[quote_identifier(name) for name in columns or df.columns])


def rows_with_keys(df: DataFrame, column: str, keys: Collection[Any]) -> DataFrame:
    """Return the rows where ``column`` is in ``keys``."""
    return df.filter(named(column).isin(*keys))


def filter_missing_rows(
    df: DataFrame, column: str, policy: MissingPolicy = MissingPolicy.BLANK
) -> DataFrame:
    """Return the rows where ``column`` is missing according to ``policy``."""
    return df.filter(is_missing(get_field(df, column), policy))


def find_first_single_space_row(
    df: DataFrame, column: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row, if any, where ``column`` is a single space.

    Such a value causes a numeric column to be inferred as a string.
    """
    return get_first_rows(df.filter(named(column).cast("string") == " "), order_by, 1)


def to_entity_profiles(
    df: DataFrame,
    keep_columns: Sequence[str],
    name_column: str,
    text_columns: Sequence[str],
    entity_type: str,
) -> DataFrame:
    """Project rows to ``keep_columns``, ``entity_name``, concatenated ``text_features`` and a ``type`` tag."""
    return df.select(
        *map(named, keep_columns),
        named(name_column).alias("entity_name"),
        concat_text_columns(text_columns).alias("text_features"),
        lit(entity_type).alias("type"),
    )
