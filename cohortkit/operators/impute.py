"""Missing value imputation.

Computing fill values and applying them are separate steps. Computing is one aggregation over all the
columns, and applying is a projection, so it also works on streams and on later batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    current_date,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    try_subtract,
    var_pop,
    when,
    year,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from cohortkit.functions.columns import get_field, named
from cohortkit.functions.missing import (
    UNKNOWN,
    MissingPolicy,
    all_finite,
    is_missing,
    null_if_missing,
)
from cohortkit.operators.profile import profile_columns
from cohortkit.runtime import coalesce_partitions

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1_000


class FillStatistic(Enum):
    """A statistic computed from the data and used as a fill value."""

    MAX = "max"
    MEAN = "mean"
    MEDIAN = "median"
    """Approximate, and always one of the column's values."""
    ROW_COUNT = "row_count"
    """The table's total row count, not the mode."""

    def of(self, column: Column) -> Column:
        if self is FillStatistic.MAX:
            return F.max(column)
        if self is FillStatistic.MEAN:
            return avg(column)
        if self is FillStatistic.MEDIAN:
            return percentile_approx(column, 0.5, MEDIAN_ACCURACY)
        return count("*")


def compute_fill_values(
    df: DataFrame, columns: Sequence[str], statistic: FillStatistic = FillStatistic.MAX
) -> dict[str, Any]:
    """Compute the statistic for each column, ignoring null and NaN. It is None where undefined."""
    if not columns:
        return {}
    df = coalesce_partitions(df) if statistic is FillStatistic.MEDIAN else df
    values = df.agg(
        *(statistic.of(null_if_missing(get_field(df, name))) for name in columns)
    ).first()
    return dict(zip(columns, values))


def fill_missing(
    df: DataFrame,
    fill_values: Mapping[str, Any],
    policy: MissingPolicy = MissingPolicy.NAN_EMPTY,
) -> DataFrame:
    """Replace missing values in each given column with its fill value, a constant or an expression.

    Columns keep their type, so 5.5 fills an integer column as 5. A fill value of None leaves its column
    unchanged.
    """

    def fill_column(field: StructField, value: Any) -> Column:
        return when(
            is_missing(field, policy), lit(value).cast(field.dataType)
        ).otherwise(named(field.name))

    field_values = [
        (get_field(df, name), value)
        for name, value in fill_values.items()
        if value is not None
    ]
    return df.withColumns(
        {field.name: fill_column(field, value) for field, value in field_values}
    )


def fill_with_mean(
    df: DataFrame, columns: Sequence[str], policy: MissingPolicy = MissingPolicy.SPACE
) -> DataFrame:
    """Impute numeric columns with their mean, casting them to double to avoid truncation."""
    widened = df.withColumns(
        {get_field(df, name).name: named(name).cast("double") for name in columns}
    )
    return fill_missing(
        widened, compute_fill_values(widened, columns, FillStatistic.MEAN), policy
    )


def fill_with_row_count(
    df: DataFrame, columns: Sequence[str], policy: MissingPolicy = MissingPolicy.SPACE
) -> DataFrame:
    """Impute columns with the table's row count, casting integer columns to long to avoid overflow."""
    fields = [get_field(df, name) for name in columns]
    integer_columns = [
        field.name for field in fields if isinstance(field.dataType, IntegralType)
    ]
    widened = df.withColumns(
        {name: named(name).cast("long") for name in integer_columns}
    )
    return fill_missing(
        widened, compute_fill_values(widened, columns, FillStatistic.ROW_COUNT), policy
    )


def compute_fill_values_by_type(
    df: DataFrame,
    columns: Sequence[str],
    numeric_fill: FillStatistic | float = FillStatistic.MAX,
    text_fill: str = UNKNOWN,
) -> dict[str, Any]:
    """Compute fill values by data type: a statistic or constant for numeric columns, a placeholder for strings."""
    types = {name: get_field(df, name).dataType for name in columns}
    numeric_columns = [name for name in columns if isinstance(types[name], NumericType)]
    string_columns = [name for name in columns if isinstance(types[name], StringType)]
    if unsupported := [
        name
        for name in columns
        if name not in numeric_columns and name not in string_columns
    ]:
        raise TypeError(
            f"{unsupported} hold neither numbers nor text; give fill() a value for them"
        )
    if isinstance(numeric_fill, FillStatistic):
        return compute_fill_values(df, numeric_columns, numeric_fill) | dict.fromkeys(
            string_columns, text_fill
        )
    return dict.fromkeys(numeric_columns, numeric_fill) | dict.fromkeys(
        string_columns, text_fill
    )


def fill_by_type(
    df: DataFrame,
    columns: Sequence[str],
    numeric_fill: FillStatistic | float = FillStatistic.MAX,
    text_fill: str = UNKNOWN,
) -> DataFrame:
    """Impute columns with the values from :func:`compute_fill_values_by_type`. This is idempotent."""
    return fill_missing(
        df, compute_fill_values_by_type(df, columns, numeric_fill, text_fill)
    )


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace nulls with the empty string in every string column."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return fill_missing(df, dict.fromkeys(string_columns, ""), MissingPolicy.NULL)


def fill_years_since(
    df: DataFrame,
    years_column: str,
    start_year_column: str,
    current_year: int | None = None,
) -> DataFrame:
    """Impute ``years_column`` with ``current_year`` minus the start year. Defaults to the current date's year."""
    end_year = year(current_date()) if current_year is None else lit(current_year)
    return fill_missing(
        df,
        {years_column: try_subtract(end_year, named(start_year_column))},
        MissingPolicy.NAN_SPACE,
    )


def flag_missing(
    df: DataFrame,
    flag_columns: Mapping[str, str],
    policy: MissingPolicy = MissingPolicy.NAN_EMPTY,
) -> DataFrame:
    """Add a boolean missing-value indicator for each column, named ``flag_columns[column]``."""
    return df.withColumns(
        {
            flag: is_missing(get_field(df, name), policy)
            for name, flag in flag_columns.items()
        }
    )


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values in numeric columns with null."""
    return df.withColumns(
        {
            get_field(df, name).name: when(all_finite([name]), named(name))
            for name in columns
        }
    )


def compare_imputation_strategies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean and population standard deviation that each imputation strategy would produce.

    Null, NaN and infinite values count as missing. Each strategy drops them or fills in a constant, so
    all results are derived from the moments of a single scan, without building an imputed copy.
    """

    def build_aggregates(field: StructField) -> list[Column]:
        value = named(field.name).cast("double")
        return [
            count("*").alias("n_rows"),
            count(value).alias("n_present"),
            F.max(value).alias("max"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
        ]

    stack_args = "'drop', double(NULL), 'max', max, 'mean', mean, 'zero', 0D, 'row_count', double(n_rows)"
    strategies = profile_columns(
        nullify_non_finite(df, columns), build_aggregates, columns
    ).selectExpr("*", f"stack(5, {stack_args}) AS (method, fill_value)")
    fill_value = col("fill_value")
    mean = col("mean")
    n_values = when(fill_value.isNull(), col("n_present")).otherwise(col("n_rows"))
    imputed_fraction = try_divide(n_values - col("n_present"), n_values)
    delta = coalesce(fill_value - mean, lit(0.0))
    variance = (1 - imputed_fraction) * (
        coalesce("variance", lit(0.0)) + imputed_fraction * delta * delta
    )
    return strategies.select(
        "column_name",
        "method",
        "fill_value",
        n_values.alias("n_values"),
        (coalesce(mean, fill_value) + imputed_fraction * delta).alias("mean_value"),
        sqrt(variance).alias("stddev_value"),
    )
