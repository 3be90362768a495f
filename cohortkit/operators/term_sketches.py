"""Term counting without a vocabulary: feature hashing and heavy hitters.

See :mod:`cohortkit.operators.tfidf` for the definitions of documents and analyzers.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    element_at,
    explode,
    expr,
    inline,
    inline_outer,
    unwrap_udt,
)

from cohortkit.functions.text import term_counts
from cohortkit.runtime import coalesce_partitions, repartition_if_needed

N_BUCKETS = 1 << 18

# A frequent-items sketch tracking m items has a count error below (this factor / m) * stream length.
_SKETCH_ERROR_FACTOR = 3.5


def hash_term_frequencies(
    docs: DataFrame, analyzer: Column, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Return each document with its ``terms`` and ``features``, an MLlib vector of counts per hash bucket."""
    tokenised = repartition_if_needed(docs).withColumn("terms", analyzer).drop("text")
    return HashingTF(
        numFeatures=n_buckets, inputCol="terms", outputCol="features"
    ).transform(tokenised)


def map_terms_to_buckets(
    hashed_docs: DataFrame, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Map the terms in the output of :func:`hash_term_frequencies` to their buckets to show hash collisions.

    Returns one row per document and ``term``, with its ``term_count``, its ``bucket`` and that
    bucket's value, ``bucket_count``.
    """
    vector = unwrap_udt("features")
    unpacked = hashed_docs.withColumns(
        {"buckets": vector["indices"], "values": vector["values"]}
    )
    terms = unpacked.select("*", inline(term_counts(col("terms")))).withColumn(
        "alone", array("term")
    )
    bucket = unwrap_udt("own_vector")["indices"][0]
    bucket_count = element_at(
        "values", array_position("buckets", col("bucket")).cast("int")
    )
    return (
        HashingTF(numFeatures=n_buckets, inputCol="alone", outputCol="own_vector")
        .transform(terms)
        .withColumn("bucket", bucket)
        .withColumn("bucket_count", bucket_count.cast("long"))
        .drop("terms", "features", "buckets", "values", "alone", "own_vector")
    )


def find_frequent_terms(
    docs: DataFrame, analyzer: Column, min_share: float, error_share: float
) -> DataFrame:
    """Find the terms that make up at least ``min_share`` of ``total_terms``, each with an ``approx_count``.

    There are no false negatives, no term below ``min_share - error_share`` is reported, and the count error
    is less than ``error_share`` of the total. The text is scanned once, and only sketches are shuffled.
    """
    if not 0 < error_share < min_share:
        raise ValueError("the error must be positive and below the share to be found")
    margin = error_share / 2
    n_tracked = math.ceil(_SKETCH_ERROR_FACTOR / margin)
    terms = repartition_if_needed(docs.select("text")).select(
        explode(analyzer).alias("term")
    )
    top_terms = coalesce_partitions(terms).agg(
        expr(f"approx_top_k(term, {n_tracked}, {n_tracked})").alias("top"),
        count("*").alias("total_terms"),
    )
    return top_terms.select(
        inline_outer("top").alias("term", "approx_count"), "total_terms"
    ).filter(col("approx_count") >= (min_share - margin) * col("total_terms"))
