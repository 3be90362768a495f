"""Feature assembly, scaling and categorical encoding."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    stddev_pop,
    stddev_samp,
    when,
)

from cohortkit.functions.columns import get_field, named
from cohortkit.functions.missing import MissingPolicy, all_finite, is_missing
from cohortkit.operators.joins import LookupTable
from cohortkit.operators.ordering import with_row_position
from cohortkit.operators.profile import unpivot_columns
from cohortkit.runtime import materialize


def assemble(
    df: DataFrame, columns: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Assemble numeric columns into a ``features`` array, which ``array_to_vector`` can convert for MLlib.

    For a row with a null or NaN, ``features`` is null and ``first_missing`` names the first missing column.
    With ``strict``, such a row fails the query instead.
    """
    missing_names = [
        when(is_missing(get_field(df, name), MissingPolicy.BLANK), name)
        for name in columns
    ]
    features = when(
        col("first_missing").isNull(),
        array(*(named(name).cast("double") for name in columns)),
    )
    if strict:
        features = features.otherwise(
            raise_error(concat(lit("missing feature: "), "first_missing"))
        )
    return df.withColumn("first_missing", coalesce(*missing_names)).withColumn(
        "features", features
    )


@dataclass(frozen=True)
class Scaler:
    """Maps each feature to ``(value - offset) / deviation``, or to 0 where the deviation is 0.

    Both fitting methods use only the rows in which every feature is finite.
    """

    features: Sequence[str]
    offsets: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def z_score(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit a scaler that standardises to mean 0 and population standard deviation 1."""
        return cls(
            list(features), *_compute_means_and_deviations(df, features, stddev_pop)
        )

    @classmethod
    def unit_deviation(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit a scaler that scales to sample standard deviation 1, without centring."""
        _, stddevs = _compute_means_and_deviations(df, features, stddev_samp)
        return cls.dividing_by(dict(zip(features, stddevs)))

    @classmethod
    def dividing_by(cls, divisors: Mapping[str, float]) -> Scaler:
        """Create a scaler that divides each feature by a fixed divisor."""
        return cls(list(divisors), [0.0] * len(divisors), list(divisors.values()))

    def accepts(self) -> Column:
        """Return a predicate that is true for rows in which every feature is finite."""
        return all_finite(self.features)

    def scaled(self) -> list[Column]:
        """Return the scaled column expressions, in feature order."""
        return [
            (named(name).cast("double") - offset) / deviation if deviation else lit(0.0)
            for name, offset, deviation in zip(
                self.features, self.offsets, self.deviations
            )
        ]

    def transform(self, df: DataFrame, output_columns: Sequence[str]) -> DataFrame:
        """Filter to rows whose features are all finite and add the scaled features as ``output_columns``."""
        return df.filter(self.accepts()).withColumns(
            dict(zip(output_columns, self.scaled(), strict=True))
        )

    def points(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose features are all finite and add the scaled features as the array ``point``."""
        return df.filter(self.accepts()).withColumn("point", array(*self.scaled()))

    def unscale(self, point: Sequence[float]) -> list[float]:
        """Convert a scaled point back to the original feature units."""
        return [
            value * deviation + offset
            for value, offset, deviation in zip(point, self.offsets, self.deviations)
        ]


def _compute_means_and_deviations(
    df: DataFrame, features: Sequence[str], stddev_fn: Callable[[Column], Column]
) -> tuple[list[float], list[float]]:
    values = [named(name).cast("double") for name in features]
    # Merging partial moments can give a constant column a tiny non-zero deviation, so check min < max first.
    stddevs = [when(F.min(value) < F.max(value), stddev_fn(value)) for value in values]
    row = (
        df.filter(all_finite(features))
        .agg(array(*map(avg, values)), array(*stddevs))
        .first()
    )
    return [mean or 0.0 for mean in row[0]], [stddev or 0.0 for stddev in row[1]]


def build_category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null labels from 0, by descending frequency and then by code point.

    The result has one row per ``column_name`` and ``label``. It is never collected to the driver, so
    high-cardinality columns are supported.
    """
    counts = (
        unpivot_columns(df, columns, "label")
        .groupBy("column_name", "label")
        .agg(count("*").alias("n_rows"))
    )
    counts = materialize(counts).withColumn("rarity", -col("n_rows"))
    ranked = with_row_position(counts, ["column_name", "rarity", "label"])
    offsets = ranked.groupBy("column_name").agg(F.min("row_pos").alias("first_pos"))
    return ranked.join(
        broadcast(offsets), "column_name"
    ).select(  # Safe to broadcast: one row per column.
        "column_name",
        "label",
        "n_rows",
        (col("row_pos") - col("first_pos")).cast("int").alias("label_index"),
    )


def encode_categories(
    df: DataFrame, category_index: DataFrame, output_columns: Mapping[str, str]
) -> DataFrame:
    """Add each column's label index as ``output_columns[column]``. Null and unseen labels encode as null."""
    full_lookup = LookupTable.of(category_index, ["_label"])
    encoded = df
    for name, output_column in output_columns.items():
        labels = category_index.filter(col("column_name") == name)
        labels = labels.select(
            col("label").alias("_label"), col("label_index").alias(output_column)
        )
        # A subset of a broadcastable table is also broadcastable, so skip estimating its size.
        lookup = (
            replace(full_lookup, table=labels)
            if full_lookup.is_small
            else LookupTable.of(labels, ["_label"])
        )
        labelled = encoded.withColumn("_label", named(name).cast("string"))
        encoded = lookup.attach(labelled, "left", costly=True).drop("_label")
    return encoded
