"""Detect missing values.

Exports represent missing values in several ways, and profiling, imputation and auditing do not all
recognise the same ones. Each :class:`MissingPolicy` defines one set of representations.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from cohortkit.functions.columns import quote_identifier

UNKNOWN = "Unknown"


class MissingPolicy(Enum):
    """Defines which values count as missing. Null always does; tabs and ``N/A`` never do.

    NaN covers both floating-point NaN and the string ``nan``, ignoring case and surrounding spaces.
    """

    NULL = "null"
    """Nothing but null."""
    SPACE = "space"
    """Also text of exactly one space."""
    NAN_SPACE = "nan_space"
    """Also NaN and text of exactly one space."""
    NAN_EMPTY = "nan_empty"
    """Also NaN and empty text."""
    BLANK = "blank"
    """Also NaN, empty text and text of any number of spaces."""


# Check the byte length first to avoid decoding long strings.
_NAN_TEXT_SQL = "(octet_length(trim({0})) = 3 AND {0} RLIKE '(?i)nan')"
_TEXT_PREDICATES = {
    MissingPolicy.NULL: "false",
    MissingPolicy.SPACE: "{0} = ' '",
    MissingPolicy.NAN_SPACE: "{0} = ' ' OR " + _NAN_TEXT_SQL,
    MissingPolicy.NAN_EMPTY: "{0} = '' OR " + _NAN_TEXT_SQL,
    MissingPolicy.BLANK: "trim({0}) = '' OR " + _NAN_TEXT_SQL,
}
_NAN_POLICIES = {MissingPolicy.NAN_SPACE, MissingPolicy.NAN_EMPTY, MissingPolicy.BLANK}


def missing_condition(field: StructField, policy: MissingPolicy) -> str:
    """Build a SQL predicate for missing values, using only the checks that apply to the column's type."""
    quoted_name = quote_identifier(field.name)
    if isinstance(field.dataType, StringType):
        return (
            f"({quoted_name} IS NULL OR {_TEXT_PREDICATES[policy].format(quoted_name)})"
        )
    if isinstance(field.dataType, (FloatType, DoubleType)) and policy in _NAN_POLICIES:
        return f"({quoted_name} IS NULL OR isnan({quoted_name}))"
    return f"({quoted_name} IS NULL)"


def is_missing(field: StructField, policy: MissingPolicy) -> Column:
    """Check whether the column's value is missing under the policy. Never returns null."""
    return expr(missing_condition(field, policy))


def null_if_missing(
    field: StructField, policy: MissingPolicy = MissingPolicy.BLANK
) -> Column:
    """Replace missing values with null so that aggregates skip them."""
    return expr(
        f"if({missing_condition(field, policy)}, NULL, {quote_identifier(field.name)})"
    )


def all_finite(column_names: Sequence[str]) -> Column:
    """Check that none of the given numeric columns is null, NaN or infinite. Never returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    predicate = " AND ".join(
        f"abs(double({quote_identifier(name)})) < double('inf')"
        for name in column_names
    )
    return expr(f"({predicate}) IS TRUE")
