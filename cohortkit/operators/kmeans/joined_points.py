"""K-means passes over sparse points whose centres are too large to broadcast.

Centres are stored as a table with one row per term. The points' entries are split once by term frequency:
frequent terms use a broadcast join against their subset of that table, and the remaining terms, none of
which is a hot key, use a regular join. Each pass aggregates by point and then by term, for all centre
sets at once, and materialises one table. Only a few statistics per cluster are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    struct,
    when,
    zip_with,
)

from cohortkit.functions.vectors import make_sparse_entry
from cohortkit.operators.blocks import SparseBlock
from cohortkit.operators.joins import LookupTable
from cohortkit.operators.kmeans.lloyd import ClusterStats
from cohortkit.operators.kmeans.numeric import argmin_with_ties
from cohortkit.operators.kmeans.seeding import SeedCandidates, sample_candidates
from cohortkit.operators.silhouette import silhouette
from cohortkit.runtime import ScratchTables

# Negative sentinel term indexes, so that a pass can sum these metrics per cluster along with the real terms.
_SIZE, _COST, _SQUARED_NORM, _MOVED = _MEASURES = (-1, -2, -3, -4)


def centres_to_dataframe(
    spark: SparkSession, dimensions: np.ndarray, coordinates: np.ndarray
) -> DataFrame:
    """Convert in-memory centres, with one column per dimension, to the rows of a :class:`CentreTable`."""
    by_term = pa.FixedSizeListArray.from_arrays(
        coordinates.T.ravel(), len(coordinates)
    ).cast(pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"term_index": dimensions, "coordinates": by_term})
    )


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0.0))


def _squared_norms(n_centres: int) -> Column:
    squares = (
        when(col("term_index") >= 0, F.pow(col("coordinates")[i], 2))
        for i in range(n_centres)
    )
    return array(*map(_sum_or_zero, squares))


def _compute_squared_distances(
    joined: DataFrame, squared_norms: Sequence[float]
) -> DataFrame:
    """Aggregate entries joined to ``coordinates`` into each ``point``, its ``squared_norm`` and squared ``distances``."""
    weight = col("weight")
    dot_products = array(
        *(
            _sum_or_zero(weight * col("coordinates")[i])
            for i in range(len(squared_norms))
        )
    )
    point = collect_list(
        when(weight.isNotNull(), make_sparse_entry(col("term_index"), weight))
    )
    distances = zip_with(
        "products",
        lit(list(squared_norms)),
        lambda dot_product, norm: greatest(
            col("squared_norm") + norm - 2 * dot_product, lit(0.0)
        ),
    )
    return (
        joined.groupBy("identity")
        .agg(
            point.alias("point"),
            _sum_or_zero(weight * weight).alias("squared_norm"),
            dot_products.alias("products"),
        )
        .select("identity", "point", "squared_norm", distances.alias("distances"))
    )


def _find_nearest_in_range(start: int, end: int) -> tuple[Column, Column]:
    """Return the index, relative to ``start``, and the distance of the nearest centre in ``distances[start:end]``."""
    min_distance = array_min(F.slice("distances", start + 1, end - start))
    return (
        argmin_with_ties(
            [col("distances")[i] for i in range(start, end)], min_distance
        ),
        min_distance,
    )


@dataclass(frozen=True, eq=False)
class CentreTable:
    """Centres as rows of ``term_index`` and ``coordinates``, an array with one value per cluster."""

    table: DataFrame
    squared_norms: Sequence[float]

    @classmethod
    def of(cls, centres_df: DataFrame, k: int) -> CentreTable:
        return cls(centres_df, centres_df.agg(_squared_norms(k)).first()[0])

    @property
    def k(self) -> int:
        return len(self.squared_norms)

    def labels(self, points: DataFrame) -> DataFrame:
        """Return the nearest ``cluster`` for each ``identity``."""
        joined = LookupTable.of(self.table, ["term_index"]).attach(
            points.select("identity", inline_outer("point")), "left"
        )
        return _compute_squared_distances(joined, self.squared_norms).select(
            "identity", _find_nearest_in_range(0, self.k)[0].alias("cluster")
        )


def _get_centre_offsets(
    centre_sets: Sequence[CentreTable],
) -> dict[CentreTable, tuple[int, int]]:
    """Return the start and end offsets of each centre set in the concatenation of all sets."""
    return dict(
        zip(
            centre_sets,
            pairwise(accumulate((centres.k for centres in centre_sets), initial=0)),
        )
    )


class JoinedPoints:
    """Context manager for k-means passes over a materialised table of unique ``identity`` and sparse ``point``.

    Centre rows are broadcast for fewer than ``max_frequent`` terms.
    """

    def __init__(self, points: DataFrame, max_frequent: int):
        self._points = points
        self._max_frequent = max_frequent
        self._scratch = ScratchTables()
        self._stored_in: dict[CentreTable, DataFrame] = {}

    def __enter__(self) -> JoinedPoints:
        self.n_points, n_entries = self._points.agg(
            count("*"), _sum_or_zero(F.size("point"))
        ).first()
        entries = self._points.select("identity", inline_outer("point"))
        term_counts = entries.dropna().groupBy("term_index").count()
        self._frequent = self._scratch.store(
            term_counts.filter(col("count") * self._max_frequent > n_entries)
        )
        flagged = entries.join(broadcast(self._frequent), "term_index", "left")
        is_rare = col("count").isNull() & col("term_index").isNotNull()
        self._common, self._rare = (
            self._scratch.store(flagged.filter(condition).drop("count"))
            for condition in (~is_rare, is_rare)
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in set(self._stored_in.values()):
            self._scratch.keep(table)
        self._scratch.__exit__(*exc_info)

    def candidates(self, k: int, seed: int) -> SeedCandidates:
        return sample_candidates(self._points, SparseBlock, k, seed)

    def place(self, dimensions: np.ndarray, coordinates: np.ndarray) -> CentreTable:
        table = centres_to_dataframe(self._points.sparkSession, dimensions, coordinates)
        return CentreTable(table, np.square(coordinates).sum(axis=1).tolist())

    def retain(self, needed: Collection[CentreTable]) -> None:
        previous_tables = set(self._stored_in.values())
        self._stored_in = {
            centres: table
            for centres, table in self._stored_in.items()
            if centres in needed
        }
        self._scratch.release(*previous_tables - set(self._stored_in.values()))

    def tally(
        self, steps: Sequence[tuple[CentreTable, CentreTable | None]]
    ) -> list[ClusterStats[CentreTable]]:
        current_sets = [centres for centres, _ in steps]
        offsets = _get_centre_offsets(
            [*current_sets, *(previous for _, previous in steps if previous)]
        )
        sums_df = self._scratch.store(self._sums(steps, offsets))
        metrics = (
            first(when(col("term_index") == index, col("coordinates")), True)
            for index in _MEASURES
        )
        totals = np.array(
            sums_df.agg(*metrics, _squared_norms(offsets[current_sets[-1]][1])).first()
        )

        cluster_stats = []
        for centres in current_sets:
            start, end = offsets[centres]
            sizes, costs, squared_norm_sums, moved, squared_sums = totals[:, start:end]
            divisors = np.maximum(sizes, 1)
            sums = F.slice("coordinates", start + 1, centres.k)
            mean = zip_with(
                sums, lit(divisors.tolist()), lambda total, size: total / size
            ).alias("coordinates")
            squared_norms = squared_sums / divisors**2
            means = CentreTable(
                sums_df.filter(col("term_index") >= 0).select("term_index", mean),
                squared_norms.tolist(),
            )
            self._stored_in[means] = sums_df
            shifts = np.maximum(
                (costs - squared_norm_sums) / divisors + squared_norms, 0
            )
            cluster_stats.append(
                ClusterStats(
                    centres,
                    means,
                    sizes.astype(np.int64),
                    costs,
                    shifts,
                    int(moved.sum()),
                )
            )
        return cluster_stats

    def silhouettes(
        self, cluster_stats: Sequence[ClusterStats[CentreTable]]
    ) -> list[float]:
        offsets = _get_centre_offsets(
            [
                centres
                for stats in cluster_stats
                for centres in (stats.centres, stats.means)
            ]
        )

        def point_silhouette(
            stats: ClusterStats[CentreTable], cluster: Column
        ) -> Column:
            variances = lit(np.where(stats.sizes > 0, stats.variances, np.inf).tolist())
            distances_to_means = F.slice(
                "distances", offsets[stats.means][0] + 1, stats.means.k
            )
            cluster_distances = zip_with(
                distances_to_means,
                variances,
                lambda distance, variance: distance + variance,
            )
            min_other_distance = array_min(
                F.filter(cluster_distances, lambda _, i: i != cluster)
            )
            return silhouette(
                get(cluster_distances, cluster),
                get(lit(stats.sizes.tolist()), cluster),
                min_other_distance,
            )

        clusters = array(
            *(
                _find_nearest_in_range(*offsets[stats.centres])[0]
                for stats in cluster_stats
            )
        )
        scores = (
            avg(point_silhouette(stats, col("clusters")[i]))
            for i, stats in enumerate(cluster_stats)
        )
        return list(
            self._measured(list(offsets))
            .withColumn("clusters", clusters)
            .agg(*scores)
            .first()
        )

    def _measured(self, centre_sets: Sequence[CentreTable]) -> DataFrame:
        """Return each point with its squared ``distances`` to all centres, concatenated in set order."""

        def get_coordinates(set_index: int) -> Column:
            coordinates = first(
                when(col("set") == set_index, col("coordinates")), ignorenulls=True
            )
            return coalesce(
                coordinates, array_repeat(lit(0.0), centre_sets[set_index].k)
            )

        centre_rows = reduce(
            DataFrame.union,
            (
                centres.table.withColumn("set", lit(i))
                for i, centres in enumerate(centre_sets)
            ),
        )
        all_centres = centre_rows.groupBy("term_index").agg(
            concat(*map(get_coordinates, range(len(centre_sets)))).alias("coordinates")
        )
        frequent = broadcast(
            all_centres.join(broadcast(self._frequent), "term_index", "semi")
        )
        joined = self._common.join(frequent, "term_index", "left").union(
            self._rare.join(all_centres, "term_index", "left")
        )
        return _compute_squared_distances(
            joined, [norm for centres in centre_sets for norm in centres.squared_norms]
        )

    def _sums(
        self,
        steps: Sequence[tuple[CentreTable, CentreTable | None]],
        offsets: dict[CentreTable, tuple[int, int]],
    ) -> DataFrame:
        """Sum the term weights and metrics for each cluster of each step, with one row per ``term_index``."""

        def build_assignment(
            centres: CentreTable, previous: CentreTable | None
        ) -> Column:
            cluster, cost = _find_nearest_in_range(*offsets[centres])
            moved = (
                cluster != _find_nearest_in_range(*offsets[previous])[0]
                if previous
                else lit(False)
            )
            metrics = {
                _SIZE: lit(1),
                _COST: cost,
                _SQUARED_NORM: col("squared_norm"),
                _MOVED: moved,
            }
            metric_entries = array(
                *(
                    make_sparse_entry(lit(index), value)
                    for index, value in metrics.items()
                )
            )
            return struct(
                (cluster + offsets[centres][0]).alias("place"),
                metric_entries.alias("measures"),
            )

        n_centres = sum(centres.k for centres, _ in steps)
        sums = (
            _sum_or_zero(when(col("place") == i, col("weight")))
            for i in range(n_centres)
        )
        return (
            self._measured(list(offsets))
            .select(
                "point", inline(array(*(build_assignment(*step) for step in steps)))
            )
            .select("place", inline(concat("point", "measures")))
            .groupBy("term_index")
            .agg(array(*sums).alias("coordinates"))
        )
