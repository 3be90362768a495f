"""K-means on sparse text vectors over a vocabulary of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    inline,
    size,
    sort_array,
    struct,
)

from cohortkit.operators.blocks import PackedCentres, SparseBlock, find_nearest_centre
from cohortkit.operators.joins import join_labels
from cohortkit.operators.kmeans import lloyd
from cohortkit.operators.kmeans.cached_points import CachedPoints
from cohortkit.operators.kmeans.joined_points import (
    CentreTable,
    JoinedPoints,
    centres_to_dataframe,
)
from cohortkit.operators.ordering import get_top_n_per_group

# 64 MB of doubles.
MAX_CENTRE_VALUES = 1 << 23


@dataclass(frozen=True)
class TopicModel:
    """Cluster centres in a term space."""

    centres: np.ndarray | CentreTable
    silhouette: float | None = None

    def assign(
        self, vectors: DataFrame, id_column: str, output_column: str = "cluster"
    ) -> DataFrame:
        """Add the index of the centre nearest to each ``vector``. Ties go to the lowest index."""
        centres = self.centres
        if isinstance(centres, CentreTable):
            labels = centres.labels(_to_points(vectors, id_column))
            return join_labels(
                vectors, labels.toDF(id_column, output_column), id_column
            )
        packed = PackedCentres.of(centres)

        @arrow_udf("int")
        def nearest_centre(indices: pa.Array, weights: pa.Array) -> pa.Array:
            dimensions, block = SparseBlock.from_lists(indices, weights).compacted()
            return pa.array(
                find_nearest_centre(block, packed.within(dimensions))[0], pa.int32()
            )

        return vectors.withColumn(
            output_column, nearest_centre("vector.term_index", "vector.weight")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centres as rows of ``term_index`` and ``coordinates`` for storage."""
        if isinstance(self.centres, CentreTable):
            return self.centres.table
        return centres_to_dataframe(
            spark, np.arange(self.centres.shape[1]), self.centres
        )

    @classmethod
    def from_table(cls, centres_df: DataFrame, n_terms: int) -> TopicModel:
        """Load a model from the output of :meth:`to_table`, for a vocabulary of size ``n_terms``."""
        k = centres_df.agg(F.max(size("coordinates"))).first()[0] or 1
        if k * n_terms > MAX_CENTRE_VALUES:
            return cls(CentreTable.of(centres_df, k))
        rows = centres_df.toArrow()
        coordinates = rows["coordinates"].combine_chunks().flatten().to_numpy()
        by_term = np.zeros((n_terms, k))
        by_term[rows["term_index"].to_numpy()] = coordinates.reshape(-1, k)
        return cls(np.ascontiguousarray(by_term.T))


def _to_points(vectors: DataFrame, id_column: str) -> DataFrame:
    return vectors.select(
        col(id_column).alias("identity"), col("vector").alias("point")
    )


def sweep(
    vectors: DataFrame,
    id_column: str,
    n_terms: int,
    ks: Sequence[int],
    seed: int,
    *,
    tolerance: float = lloyd.TOLERANCE,
    scored: bool = True,
    max_passes: int = lloyd.MAX_PASSES,
) -> dict[int, TopicModel]:
    """Fit and optionally score a model for each k on a materialised table of unique ids and ``vector``.

    Centres are broadcast if they hold at most :data:`MAX_CENTRE_VALUES` values: for all k together
    if they fit, otherwise for one k at a time. Larger centres are joined instead.
    """
    points_df = _to_points(vectors, id_column)

    def fit_batch(
        points: lloyd.DistributedPoints, k_batch: Sequence[int]
    ) -> dict[int, TopicModel]:
        if not points.n_points:
            return dict.fromkeys(k_batch, TopicModel(np.zeros((1, n_terms))))
        stats_by_k = lloyd.fit(points, k_batch, seed, tolerance, max_passes)
        scores = lloyd.score(points, stats_by_k) if scored else {}
        return {k: TopicModel(stats_by_k[k].centres, scores.get(k)) for k in k_batch}

    if max(ks) * n_terms > MAX_CENTRE_VALUES:
        # Each pass compares every point with both the current and the previous centres of every k.
        with JoinedPoints(
            points_df, max_frequent=MAX_CENTRE_VALUES // (2 * sum(ks))
        ) as points:
            return fit_batch(points, ks)
    k_batches = [ks] if sum(ks) * n_terms <= MAX_CENTRE_VALUES else [[k] for k in ks]
    with CachedPoints(points_df, SparseBlock, n_terms) as points:
        return {
            k: model
            for k_batch in k_batches
            for k, model in fit_batch(points, k_batch).items()
        }


def fit(
    vectors: DataFrame,
    id_column: str,
    n_terms: int,
    k: int,
    seed: int,
    tolerance: float = lloyd.TOLERANCE,
    max_passes: int = lloyd.MAX_PASSES,
) -> TopicModel:
    """Fit one model; see :func:`sweep`."""
    return sweep(
        vectors,
        id_column,
        n_terms,
        [k],
        seed,
        tolerance=tolerance,
        scored=False,
        max_passes=max_passes,
    )[k]


def get_top_terms(
    labelled: DataFrame, vocabulary: DataFrame, n_terms: int = 5
) -> DataFrame:
    """Return the ``top_terms`` of each ``cluster`` by mean weight, breaking ties alphabetically."""
    term_weights = (
        labelled.select("cluster", inline("vector"))
        .groupBy("cluster", "term_index")
        .agg(F.round(F.sum("weight"), 9).alias("strength"))
    )
    top_terms = get_top_n_per_group(
        term_weights,
        ["cluster"],
        [desc("strength"), asc("term_index")],
        n_terms,
        "rank",
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    return (
        vocabulary.join(
            broadcast(top_terms), "term_index"
        )  # At most n_terms rows per cluster.
        .groupBy("cluster")
        .agg(array_join(sorted_terms, " ").alias("top_terms"))
    )
