"""Data profiling: missing values and column statistics. Each profile covers all its columns in one scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline_outer,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from cohortkit.functions.casts import lenient_integer
from cohortkit.functions.columns import get_field, named, get_numeric_columns
from cohortkit.functions.missing import (
    MissingPolicy,
    is_missing,
    missing_condition,
    null_if_missing,
)
from cohortkit.runtime import coalesce_partitions

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15


def profile_columns(
    df: DataFrame,
    build_metrics: Callable[[StructField], Sequence[Column]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per column (all by default) with its ``column_name`` and the ``build_metrics`` aggregates."""
    fields = (
        df.schema.fields
        if columns is None
        else [get_field(df, name) for name in columns]
    )
    if not fields:
        raise ValueError("there is no column to profile")
    rows = [
        struct(lit(field.name).alias("column_name"), *build_metrics(field))
        for field in fields
    ]
    return df.agg(array(*rows).alias("profile")).select(inline_outer("profile"))


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports with the same schema, tagging each with its ``table_name``."""
    tagged = [
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_column: str
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null value, with ``column_name`` and a string ``value_column``."""
    strings_df = df.select(
        *(named(name).cast("string").alias(name) for name in columns)
    )
    return strings_df.unpivot([], None, "column_name", value_column).filter(
        col(value_column).isNotNull()
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``n_rows``."""
    return df.agg(count("*").alias("n_rows"))


def compute_fingerprint(df: DataFrame) -> str:
    """Return a short digest of a table's rows that is independent of row order and partitioning."""
    values = [named(name) for name in df.columns]
    row_hash = xxhash64(*values, *(value.isNull() for value in values))
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first()
    return f"{n_rows}-{int(hash_sum or 0) % (1 << 64):016x}"


def _count_missing(field: StructField, policy: MissingPolicy) -> Column:
    return expr(f"count_if({missing_condition(field, policy)})")


def missing_counts(df: DataFrame, **policies: MissingPolicy) -> DataFrame:
    """Return one row per column with ``n_rows`` and a missing-value count for each named policy.

    If no policies are given, nulls and single spaces are counted in ``n_missing``.
    """
    policies = policies or {"n_missing": MissingPolicy.SPACE}
    n_rows = count("*").alias("n_rows")
    return profile_columns(
        df,
        lambda field: [
            n_rows,
            *(
                _count_missing(field, policy).alias(name)
                for name, policy in policies.items()
            ),
        ],
    )


def count_missing_wide(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    policy: MissingPolicy = MissingPolicy.BLANK,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_rows`` and each column's missing count under its own name, per group or for the whole table."""
    columns = columns or [name for name in df.columns if name not in by]
    counts = [
        _count_missing(get_field(df, name), policy).alias(name) for name in columns
    ]
    return df.groupBy(*map(named, by)).agg(count("*").alias("n_rows"), *counts)


def count_missing_patterns(
    df: DataFrame, columns: Sequence[str], policy: MissingPolicy = MissingPolicy.BLANK
) -> DataFrame:
    """Count the rows with each combination of missing values. ``pattern`` has a 1 for each missing column."""
    flags = [
        when(is_missing(get_field(df, name), policy), "1").otherwise("0")
        for name in columns
    ]
    patterns = df.groupBy(concat(*flags).alias("pattern")).agg(
        count("*").alias("n_rows")
    )
    return patterns.select(
        "pattern",
        regexp_count("pattern", lit("1")).alias("n_blank_columns"),
        "n_rows",
        (col("n_rows") / row_count(df).scalar()).alias("share"),
    )


def numeric_summary(df: DataFrame) -> DataFrame:
    """Return the count, maximum and mean of each numeric column, ignoring nulls and NaN."""

    def build_metrics(field: StructField) -> list[Column]:
        value = null_if_missing(field).cast("double")
        return [
            count(value).alias("n_values"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        ]

    return profile_columns(df, build_metrics, get_numeric_columns(df))


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact count and approximate distinct count of non-blank values in each column."""

    def build_metrics(field: StructField) -> list[Column]:
        is_present = ~is_missing(field, MissingPolicy.BLANK)
        sketch = hll_sketch_agg(
            when(is_present, xxhash64(named(field.name))), DISTINCT_SKETCH_BITS
        )
        return [
            count_if(is_present).alias("n_present"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        ]

    return profile_columns(coalesce_partitions(df), build_metrics)


def audit_integer_casts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Classify the lenient integer cast of each distinct value as ``exact``, ``truncated``, ``blank`` or ``lost``."""
    value_counts = (
        unpivot_columns(df, columns, "raw_text")
        .groupBy("column_name", "raw_text")
        .agg(count("*").alias("n_rows"))
    )
    raw_text = col("raw_text")
    cast_succeeded = col("int_value").isNotNull()
    outcome = (
        when(cast_succeeded & raw_text.rlike(r"\.0*+[1-9]"), "truncated")
        .when(cast_succeeded, "exact")
        .when(is_missing(value_counts.schema["raw_text"], MissingPolicy.BLANK), "blank")
        .otherwise("lost")
    )
    return value_counts.withColumn("int_value", lenient_integer(raw_text)).select(
        "column_name", "raw_text", "int_value", outcome.alias("outcome"), "n_rows"
    )


def audit_cleaning(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Report each column's cleaned data type and its missing-value counts before and after cleaning.

    ``missing_before`` counts nulls and single spaces. The two blank counts use the broadest policy,
    so they also include missing values that the fill step does not replace.
    """
    before = missing_counts(
        raw, missing_before=MissingPolicy.SPACE, blank_before=MissingPolicy.BLANK
    )
    after = profile_columns(
        cleaned,
        lambda field: [
            lit(field.dataType.simpleString()).alias("data_type"),
            _count_missing(field, MissingPolicy.BLANK).alias("blank_after"),
        ],
    )
    return before.join(after, "column_name").select(
        "column_name", "data_type", "missing_before", "blank_before", "blank_after"
    )
