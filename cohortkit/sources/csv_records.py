"""Parse raw CSV lines into records.

All functions take a DataFrame of physical lines with the columns ``line_id``, ``dataset``,
``file_name``, ``line_no`` and ``line_text``. Each line is parsed independently, so an unclosed quote
invalidates only one line, and parsing needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    lower,
    min_by,
    when,
)

from cohortkit.functions import casts
from cohortkit.functions.columns import quote_identifier
from cohortkit.functions.delimited import (
    unescape_field_sql,
    has_valid_quoting,
    split_fields,
    try_split_fields,
    null_if_na,
)
from cohortkit.sources.layouts import Layout

REJECTION_REASONS = ("empty", "bad_quotes", "wrong_width")


def filter_data_lines(lines: DataFrame, *layouts: Layout) -> DataFrame:
    """Return the non-header lines of the given layouts' datasets."""
    datasets = [layout.dataset for layout in layouts]
    return lines.filter(col("dataset").isin(datasets) & (col("line_no") > 0))


def field_at(position: int) -> str:
    """Return a SQL expression for the unescaped value at a zero-based position in the ``fields`` array."""
    return unescape_field_sql(f"get(fields, {position})")


def field_columns(layout: Layout) -> list[str]:
    """Return SQL expressions that alias each element of the ``fields`` array to its name in the layout."""
    return [
        f"{field_at(position)} AS {quote_identifier(name)}"
        for position, name in enumerate(layout.fields)
    ]


def parse_line_fields(layouts: Sequence[Layout]) -> Column:
    """Split a line on its dataset's separator (comma by default). Returns null if the quoting is invalid."""
    text = col("line_text")
    fields = try_split_fields(text, ",")
    for separator in sorted({layout.separator for layout in layouts} - {","}):
        datasets = [
            layout.dataset for layout in layouts if layout.separator == separator
        ]
        fields = when(
            col("dataset").isin(datasets), try_split_fields(text, separator)
        ).otherwise(fields)
    return fields


def rejection_reason(layouts: Sequence[Layout]) -> Column:
    """Return one of :data:`REJECTION_REASONS` or ``unknown_dataset`` for an invalid line, or null for a valid one."""
    text = col("line_text")
    reason = when(text == "", "empty")
    for layout in layouts:
        parse_error = when(
            has_valid_quoting(text, layout.separator), "wrong_width"
        ).otherwise("bad_quotes")
        is_valid = has_valid_quoting(text, layout.separator, layout.width)
        reason = reason.when(
            col("dataset") == layout.dataset, when(~is_valid, parse_error)
        )
    return reason.otherwise("unknown_dataset")


def parse_text_records(
    lines: DataFrame, layout: Layout, keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse the dataset's valid lines into string columns, preceded by the input columns in ``keep``."""
    text = col("line_text")
    is_valid = (text != "") & has_valid_quoting(text, layout.separator, layout.width)
    # A generator, unlike a projection, is not inlined into downstream filters, so each line is split once.
    fields = explode(when(is_valid, array(split_fields(text, layout.separator))))
    return (
        filter_data_lines(lines, layout)
        .select(*keep, fields.alias("fields"))
        .selectExpr(*keep, *field_columns(layout))
    )


def rejected_lines(lines: DataFrame, *layouts: Layout) -> DataFrame:
    """Return the invalid non-header lines of the given datasets, each with its rejection ``reason``."""
    return (
        filter_data_lines(lines, *layouts)
        .withColumn("reason", rejection_reason(layouts))
        .filter("reason IS NOT NULL")
    )


def with_declared_types(records: DataFrame, layout: Layout) -> DataFrame:
    """Cast string columns to the layout's types. ``'25.0'`` is a valid integer; unparseable values become null."""
    return records.withColumns(
        {
            name: casts.lenient_cast(col(name), data_type)
            for name, data_type in layout.fields.items()
            if data_type != "string"
        }
    )


def validate_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Strictly validate every non-empty data line against the layout and add a ``status`` column.

    All fields of a ``malformed`` line are null. In a ``bad_value`` line, only the fields that fail to
    cast are set to null. Both keep their raw text in ``corrupt_line``; all other lines are ``ok``.
    """
    text = col("line_text")
    fields = when(
        has_valid_quoting(text, layout.separator, layout.width),
        split_fields(text, layout.separator),
    )
    parsed_df = (
        filter_data_lines(lines, layout).filter(text != "").withColumn("fields", fields)
    )
    raw = {
        name: F.expr(field_at(position)) for position, name in enumerate(layout.fields)
    }
    typed_df = parsed_df.withColumns(
        {
            name: casts.strict_cast(raw[name], dtype)
            for name, dtype in layout.fields.items()
        }
    )

    status = when(col("fields").isNull(), "malformed")
    for name, data_type in layout.fields.items():
        if data_type != "string":
            status = status.when(
                raw[name].isNotNull() & col(name).isNull(), "bad_value"
            )
    return typed_df.withColumn("status", status.otherwise("ok")).select(
        "line_id",
        *layout.fields,
        "status",
        when(col("status") != "ok", text).alias("corrupt_line"),
    )


def parse_numeric_records(
    lines: DataFrame, layout: Layout, numeric_columns: Collection[str]
) -> DataFrame:
    """Parse records for numeric analysis, casting ``numeric_columns`` to double and markers such as ``NA`` to null."""

    def convert_column(name: str) -> Column:
        if name in numeric_columns:
            return casts.lenient_double(col(name))
        if layout.fields[name] == "boolean":
            return casts.boolean(col(name))
        return null_if_na(col(name))

    return parse_text_records(lines, layout).withColumns(
        {name: convert_column(name) for name in layout.fields}
    )


def get_first_headers(lines: DataFrame, *keys: str) -> DataFrame:
    """Return the header line with the lowest ``line_id`` in each group."""
    headers = lines.filter(col("line_no") == 0)
    return headers.groupBy(*keys).agg(min_by("line_text", "line_id").alias("line_text"))


def build_file_report(
    lines: DataFrame, rejected_df: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Report each file's line counts by rejection reason and whether its header matches the dataset's first.

    Headers are compared case-insensitively. ``rejected_df`` is the result of :func:`rejected_lines`,
    passed in to avoid parsing the lines again.
    """
    file_keys = ["dataset", "file_name"]
    lines = lines.filter(col("dataset").isin([layout.dataset for layout in layouts]))
    expected_headers = get_first_headers(lines, "dataset").withColumnRenamed(
        "line_text", "expected"
    )
    header_checks = (
        get_first_headers(lines, *file_keys)
        .join(
            broadcast(expected_headers), "dataset"
        )  # Safe to broadcast: one row per layout.
        .select(
            *file_keys, (lower("line_text") == lower("expected")).alias("header_ok")
        )
    )
    count_exprs = {
        f"n_{reason}": count_if(col("reason") == reason) for reason in REJECTION_REASONS
    }
    rejection_counts = rejected_df.groupBy(file_keys).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    line_counts = lines.groupBy(file_keys).agg(
        count_if(col("line_no") > 0).alias("n_lines")
    )
    return (
        line_counts.join(header_checks, file_keys, "left")
        .join(rejection_counts, file_keys, "left")
        .fillna({"header_ok": False, **dict.fromkeys(count_exprs, 0)})
        .select(*file_keys, "header_ok", "n_lines", *count_exprs)
        .withColumn("n_good", col("n_lines") - sum(map(col, count_exprs)))
    )
