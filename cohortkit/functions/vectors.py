"""Sparse vectors as plain arrays of ``struct(term_index, weight)``, ordered by index.

Unlike MLlib's vector type, these can be exploded, joined and aggregated by built-in functions, and
their indices are not limited to 32 bits.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    from_json,
    lit,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructField, StructType

from cohortkit.functions.columns import let

MAX_ML_VECTOR_SIZE = (1 << 31) - 1


def make_sparse_entry(term_index: Column, weight: Column) -> Column:
    """One element of a sparse vector."""
    return struct(
        term_index.cast("long").alias("term_index"),
        weight.cast("double").alias("weight"),
    )


def squared_norm(vector: Column) -> Column:
    """The sum of the squared weights."""
    return aggregate(
        vector["weight"], lit(0.0), lambda total, weight: total + weight * weight
    )


def unit_length(vector: Column) -> Column:
    """The vector scaled to length 1. The empty vector stays empty."""
    return let(
        sqrt(squared_norm(vector)),
        lambda norm: transform(
            vector,
            lambda item: make_sparse_entry(item["term_index"], item["weight"] / norm),
        ),
    )


def to_ml_vector(vector: Column, size: int) -> Column:
    """The vector as an MLlib ``SparseVector`` of that size, for use in ``pyspark.ml`` stages."""
    if size > MAX_ML_VECTOR_SIZE:
        raise ValueError(f"MLlib vectors cannot have {size} dimensions")
    stored_form = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        vector["term_index"].alias("indices"),
        vector["weight"].alias("values"),
    )
    # No cast leads to the vector type; the JSON reader is the one built-in that produces it.
    holder = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(stored_form.alias("vector"))), holder)["vector"]
