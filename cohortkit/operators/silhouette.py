"""Silhouette scores for labelled points, using squared Euclidean distance.

A point's mean squared distance to a cluster's members is its squared distance to their mean plus
their variance. Scores are therefore computed from cluster moments, avoiding pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from cohortkit.functions.columns import get_field, named
from cohortkit.operators.blocks import TIE_TOLERANCE, DenseBlock
from cohortkit.runtime import ScratchTables, materialize

# Maximum number of centroid coordinates per page (8 MB of doubles).
MAX_PAGE_VALUES = 1 << 20

# Squared distances below this fraction of a centroid's squared norm are rounding error from averaging.
_ROUNDING_TOLERANCE = 1e-24


def silhouette(to_own: Column, own_size: Column, to_other: Column) -> Column:
    """Compute ``(b - a) / max(a, b)`` from mean squared distances; ``to_own`` includes the point itself."""
    intra_distance = try_divide(to_own * own_size, own_size - 1)
    score = try_divide(to_other - intra_distance, greatest(intra_distance, to_other))
    return when(to_other.isNotNull(), coalesce(score, lit(0.0)))


def with_silhouettes(points: DataFrame, label: str, n_features: int) -> DataFrame:
    """Add ``silhouette`` and ``neighbor_label`` (the nearest other cluster; ties go to the lowest label).

    Rows need a non-null label and a ``point`` of ``n_features`` finite doubles. Singleton clusters
    score 0; if there is only one cluster, both columns are null. Cluster moments are sent to tasks
    in pages of bounded size, so any number of labels is supported. Each additional page costs a pass
    over the points, and only the latest intermediate result is retained.
    """
    label_type = get_field(points, label).dataType.simpleString()
    result_type = f"to_own double, own_size bigint, to_other double, other {label_type}"
    scored = points.withColumn("_best", lit(None).cast(f"struct<{result_type}>"))
    with ScratchTables() as scratch:
        stored_tables = []
        for page_index, page in enumerate(
            _iter_moment_pages(
                _compute_cluster_moments(points, label),
                max(1, MAX_PAGE_VALUES // n_features),
                scratch,
            )
        ):
            if page_index:
                scored = scratch.store(scored)
                scratch.release(*stored_tables)
                stored_tables = [scored]
            scored = scored.withColumn(
                "_new", _compute_page_distances(page, named(label), result_type)
            )
            scored = scored.withColumn(
                "_best", _merge_page_distances(col("_best"), col("_new"))
            ).drop("_new")
        for table in stored_tables:
            scratch.keep(table)
    best = col("_best")
    return scored.withColumns(
        {
            "silhouette": silhouette(
                best["to_own"], best["own_size"], best["to_other"]
            ),
            "neighbor_label": best["other"],
        }
    ).drop("_best")


def silhouette_by_label(points: DataFrame, label: str, n_features: int) -> DataFrame:
    """Return ``n_points`` and ``mean_silhouette`` per label, along with the ``overall_silhouette``."""
    by_label = materialize(
        with_silhouettes(points, label, n_features)
        .groupBy(named(label))
        .agg(count("*").alias("n_points"), avg("silhouette").alias("mean_silhouette"))
    )
    overall = by_label.agg(
        F.sum(col("n_points") * col("mean_silhouette")) / F.sum("n_points")
    )
    return by_label.withColumn("overall_silhouette", overall.scalar())


def _compute_cluster_moments(points: DataFrame, label: str) -> DataFrame:
    by_feature = (
        points.select(
            named(label).alias("label"), posexplode("point").alias("feature", "value")
        )
        .groupBy("label", "feature")
        .agg(
            count("*").alias("size"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
    )
    return by_feature.groupBy("label").agg(
        F.max("size").alias("size"),
        sort_array(collect_list(struct("feature", "mean")))["mean"].alias("mean"),
        F.sum("variance").alias("variance"),
    )


def _iter_moment_pages(
    moments: DataFrame, labels_per_page: int, scratch: ScratchTables
) -> Iterator[pa.Table]:
    head = moments.limit(labels_per_page + 1).toArrow()
    if head.num_rows <= labels_per_page:
        yield head
        return
    moments = scratch.store(moments)
    n_pages = math.ceil(moments.count() / labels_per_page)
    for page_index in range(n_pages):
        yield moments.filter(
            pmod(xxhash64("label"), lit(n_pages)) == page_index
        ).toArrow()


def _compute_page_distances(page: pa.Table, label: Column, result_type: str) -> Column:
    """Compute each point's distance to its own cluster and to the nearest other cluster within ``page``."""
    page = page.sort_by("label")
    labels = page["label"].combine_chunks()
    sizes = page["size"].combine_chunks()
    means = np.array(page["mean"].to_pylist())
    variances = page["variance"].to_numpy()

    @arrow_udf(result_type)
    def compute_distances(points: pa.Array, own_labels: pa.Array) -> pa.Array:
        block = DenseBlock.from_arrow(points)
        nullable_own_idx = pc.index_in(own_labels, labels)
        own_idx = nullable_own_idx.fill_null(-1).to_numpy()
        to_own = np.zeros(len(points))
        to_other = np.full(len(points), np.inf)
        neighbor_idx = np.full(len(points), -1)
        for cluster_idx, (mean, variance) in enumerate(zip(means, variances)):
            distance = block.distances(mean[None])[0] + variance
            distance[distance <= _ROUNDING_TOLERANCE * (mean @ mean)] = 0
            is_own = own_idx == cluster_idx
            is_nearer = ~is_own & (distance * (1 + TIE_TOLERANCE) < to_other)
            to_own[is_own] = distance[is_own]
            to_other[is_nearer], neighbor_idx[is_nearer] = (
                distance[is_nearer],
                cluster_idx,
            )
        columns = {
            "to_own": pa.array(to_own, mask=own_idx < 0),
            "own_size": sizes.take(nullable_own_idx),
            "to_other": pa.array(to_other, mask=neighbor_idx < 0),
            "other": labels.take(pa.array(neighbor_idx, mask=neighbor_idx < 0)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return compute_distances("point", label)


def _merge_page_distances(old: Column, new: Column) -> Column:
    """Merge the distances from two pages, keeping the nearer neighboring cluster."""

    def build_sort_key(distances: Column) -> Column:
        pair = struct(
            distances["to_other"].alias("to_other"), distances["other"].alias("other")
        )
        return when(distances["other"].isNotNull(), pair)

    nearest = least(build_sort_key(old), build_sort_key(new))
    return struct(
        coalesce(old["to_own"], new["to_own"]).alias("to_own"),
        coalesce(old["own_size"], new["own_size"]).alias("own_size"),
        nearest["to_other"].alias("to_other"),
        nearest["other"].alias("other"),
    )
