"""Expression helpers, including references to columns whose names contain spaces, dots or hyphens."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    floor,
    lit,
    shiftrightunsigned,
    transform,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

SECONDS_PER_DAY = 86_400


def quote_identifier(name: str) -> str:
    """Quote a name as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name. Unlike ``F.col``, a dot does not select a nested field."""
    return col(quote_identifier(name))


def get_field(df: DataFrame, name: str) -> StructField:
    """Return a column's schema field, resolving the name case-insensitively as Spark does."""
    if name in df.schema.names:
        return df.schema[name]
    for field in df.schema:
        if field.name.lower() == name.lower():
            return field
    raise KeyError(f"no column {name!r} among {df.columns}")


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns with a numeric data type, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a lambda."""
    return transform(array(value), body)[0]


def format_utc_date(timestamp: Column) -> Column:
    """Format a timestamp's UTC date as ``YYYY-MM-DD``, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    return date_from_unix_date(epoch_days).cast("string")


def deterministic_uniform(row_key: Column, salt: str) -> Column:
    """Hash a row key to a uniform value in [0, 1), so sampling is reproducible across retries and reruns."""
    return shiftrightunsigned(xxhash64(lit(salt), row_key), 11) / float(1 << 53)
