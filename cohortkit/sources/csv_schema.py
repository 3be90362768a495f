"""Schema inference for delimited text, using all values rather than a sample.

Each value is mapped to a bitmask of its compatible types. The bitwise AND over a column gives the
types compatible with all its values, so one pass with partial aggregation infers every column's type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    bit_and,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from cohortkit.functions import casts
from cohortkit.functions.columns import named
from cohortkit.functions.delimited import unescape_field_sql
from cohortkit.functions.text import null_to_empty
from cohortkit.sources.csv_records import get_first_headers, parse_line_fields
from cohortkit.sources.layouts import Layout

_INT, _BIGINT, _DOUBLE, _BOOLEAN = 1, 2, 4, 8
_TYPE_INFERENCE_ORDER = {
    "int": _INT,
    "bigint": _BIGINT,
    "double": _DOUBLE,
    "boolean": _BOOLEAN,
}


def inferred_type(text: Column) -> Column:
    """Return an aggregate expression for the narrowest type that fits every non-null value, or ``string``.

    Values are not trimmed, so one whitespace-only value causes a numeric column to be inferred as string.
    """
    numeric_mask = (
        when(
            casts.parse_strict_integer(text, "int").isNotNull(),
            _INT | _BIGINT | _DOUBLE,
        )
        .when(casts.parse_strict_integer(text, "bigint").isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    type_mask = (
        when(casts.is_number(text, ("NaN", "Inf", "-Inf")), numeric_mask)
        .when(casts.boolean(text).isNotNull(), _BOOLEAN)
        .when(text.isNotNull(), 0)
    )
    common_mask = bit_and(type_mask)
    candidate_types = [
        when(common_mask.bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_INFERENCE_ORDER.items()
    ]
    return coalesce(*candidate_types, lit("string"))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the type inferred from all its values."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    if not string_cols:
        return df
    values_df = df.select(
        posexplode(array(*map(named, string_cols))).alias("at", "text")
    )
    column_types = values_df.groupBy("at").agg(inferred_type(col("text"))).collect()
    return df.withColumns(
        {
            string_cols[i]: named(string_cols[i]).cast(data_type)
            for i, data_type in column_types
        }
    )


def infer_schemas(lines: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return one row per field in each dataset's first header, with the field's inferred type.

    ``layouts`` supplies separators only. Lines with invalid quoting or a different field count than the
    header are ignored. Values are aggregated by field count before the join with the header, which
    avoids joining individual lines.
    """
    field_keys = ["dataset", "width", "at"]
    fields = parse_line_fields(layouts)
    # A nullable join key would make the optimiser add a filter that splits every line a second time.
    width = coalesce(array_size("fields"), lit(0))

    def explode_fields(df: DataFrame) -> DataFrame:
        parsed_df = df.select("dataset", fields.alias("fields")).withColumn(
            "width", width
        )
        exploded_df = parsed_df.select(
            "dataset", "width", posexplode_outer("fields").alias("at", "text")
        )
        return exploded_df.withColumn("text", expr(unescape_field_sql("text")))

    field_stats = (
        explode_fields(lines.filter(col("line_no") > 0))
        .groupBy(field_keys)
        .agg(
            inferred_type(col("text")).alias("inferred_type"),
            count("text").alias("n_values"),
        )
    )
    return (
        explode_fields(get_first_headers(lines, "dataset"))
        .filter(col("at").isNotNull())
        .join(field_stats, field_keys, "left")
        .fillna({"inferred_type": "string", "n_values": 0})
        .select(
            "dataset",
            (col("at") + 1).alias("field_no"),
            null_to_empty(col("text")).alias("field_name"),
            "inferred_type",
            "n_values",
        )
    )
