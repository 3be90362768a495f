"""Cast strings to typed values. Invalid input returns null, with ANSI mode on or off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, trim, when

INTEGER_TYPES = ("int", "bigint")

_PLAIN_DECIMAL_PATTERN = r"\A *+([+-]?[0-9]++)(?:\.[0-9]*+)? *+\z"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(_matches(text, pattern), text.try_cast(data_type))


def is_number(text: Column, special_values: Sequence[str]) -> Column:
    """Check whether the text is a decimal number with an optional exponent, or one of ``special_values``."""
    return _matches(text, "|".join([_NUMBER_PATTERN, *special_values]))


def lenient_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a plain decimal such as ``' 2005.0 '`` or ``'7.9'`` as an integer, truncating toward zero.

    Stripping the fraction from the string avoids a cast to double, which would lose precision on long IDs.
    """
    return regexp_extract(text, _PLAIN_DECIMAL_PATTERN, 1).try_cast(data_type)


def parse_strict_integer(text: Column, data_type: str = "int") -> Column:
    """Parse digits with an optional sign as an integer; return null on overflow."""
    return _cast_if_matches(text, "[+-]?[0-9]++", data_type)


def parse_id(text: Column) -> Column:
    """Parse a digits-only string as a ``bigint``; return null on overflow."""
    return _cast_if_matches(text, "[0-9]++", "bigint")


def strict_double(text: Column) -> Column:
    """Parse a decimal number with an optional exponent, or ``NaN``, as a double."""
    return when(is_number(text, ["NaN"]), text.try_cast("double"))


def lenient_double(text: Column) -> Column:
    """Trim spaces and parse a number or an optionally signed, case-insensitive ``inf``. Never returns NaN."""
    return _cast_if_matches(trim(text), f"{_NUMBER_PATTERN}|[+-]?(?i:inf)", "double")


def boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return _cast_if_matches(text, "(?i:true|false)", "boolean")


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast the text to ``data_type``, returning null unless it is a valid literal of that type."""
    if data_type in INTEGER_TYPES:
        return parse_strict_integer(text, data_type)
    if data_type == "double":
        return strict_double(text)
    if data_type == "boolean":
        return boolean(text)
    return text.try_cast(data_type)


def lenient_cast(text: Column, data_type: str) -> Column:
    """Cast like :func:`strict_cast`, but also accept plain decimals for integer types."""
    if data_type in INTEGER_TYPES:
        return lenient_integer(text, data_type)
    return strict_cast(text, data_type)
