"""Validate and split delimited text using RFC 4180 quoting rules.

``from_csv`` silently repairs invalid quoting, so it cannot detect the malformed lines that these
expressions can. The patterns use possessive quantifiers, so matching takes linear time and constant
stack space regardless of field length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Missing-value markers written by spreadsheets and DataFrame libraries.
NA_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def has_valid_quoting(
    text: Column, separator: str, num_fields: int | None = None
) -> Column:
    """Check that every field has valid quoting and that the field count equals ``num_fields``, if given."""
    escaped_sep = re.escape(separator)
    field_pattern = f'(?>"{_QUOTED_CONTENT_PATTERN}"|[^"{escaped_sep}]*+)'
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}+"
    return text.rlike(
        rf"\A{field_pattern}(?:{escaped_sep}{field_pattern}){quantifier}\z"
    )


def split_fields(text: Column, separator: str) -> Column:
    """Split validly quoted text and strip enclosing quotes. Unescape each field with :func:`unescape_field_sql`."""
    escaped_sep = re.escape(separator)
    field_pattern = (
        rf'\G"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^"{escaped_sep}]*+)"?+{escaped_sep}'
    )
    extracted_fields = regexp_extract_all(
        concat(text, lit(separator)), lit(field_pattern), 1
    )
    return when(text.contains('"'), extracted_fields).otherwise(
        split(text, escaped_sep)
    )


def unescape_field_sql(field_sql: str) -> str:
    """Build SQL that unescapes doubled quotes in a split field and converts an empty field to null.

    Applying this per column rather than to the array preserves codegen and skips unused fields.
    """
    return f"""nullif(replace({field_sql}, '""', '"'), '')"""


def try_split_fields(text: Column, separator: str) -> Column:
    """Split like :func:`split_fields`, but return null if the quoting is invalid."""
    return when(
        ~text.contains('"') | has_valid_quoting(text, separator),
        split_fields(text, separator),
    )


def has_odd_quotes(text: Column) -> Column:
    """Check for an odd number of quotes, which means a quoted field starts or ends outside this text."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def null_if_na(field: Column) -> Column:
    """Replace values that exactly match one of :data:`NA_MARKERS` with null."""
    return when(~field.isin(*NA_MARKERS), field)
