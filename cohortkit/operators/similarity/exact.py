"""Exact similarity search using a join on terms. Cost scales with the document pairs that share a term."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortkit.operators.joins import LookupTable
from cohortkit.operators.similarity.pruned import pruned_matches
from cohortkit.operators.similarity.ranking import best_matches
from cohortkit.operators.tfidf import Vocabulary
from cohortkit.runtime import materialize

# If one side of a group has at most this many documents, the pair count is linear in the other side's size.
MAX_JOINED_SIDE = 64


@dataclass(frozen=True)
class InvertedIndex:
    """Postings (document id, ``term``, ``weight``) for one side of a similarity join, keyed by term."""

    entries: LookupTable
    id_column: str
    within: Sequence[str]

    @classmethod
    def of(
        cls, weights: DataFrame, id_column: str, blocking_keys: Sequence[str] = ()
    ) -> InvertedIndex:
        """Index a materialized table of weights. Matches must have equal, non-null ``blocking_keys``."""
        entries = weights.select(
            *blocking_keys, "term", id_column, col("weight").alias("_indexed_weight")
        )
        return cls(
            LookupTable.of(entries, [*blocking_keys, "term"]), id_column, blocking_keys
        )

    def similarities(self, weights: DataFrame, id_column: str) -> DataFrame:
        """Compute the ``similarity`` of each document in ``weights`` to each indexed document sharing a term."""
        return (
            self.entries.attach(
                weights.select(*self.within, "term", id_column, "weight"), costly=True
            )
            .groupBy(id_column, *self.within, self.id_column)
            .agg(F.sum(col("weight") * col("_indexed_weight")).alias("similarity"))
        )


def exact_top_k_matches(
    vocabulary: Vocabulary,
    queries: DataFrame,
    query_id: str,
    candidates: DataFrame,
    candidate_id: str,
    k: int,
    blocking_keys: Sequence[str] = (),
) -> DataFrame:
    """Return each query's exact top ``k`` candidates among those with equal, non-null ``blocking_keys``.

    Groups with few documents on one side are joined on terms. Groups that are large on both sides
    are pruned with score bounds instead, which avoids generating most of their pairs.
    """

    def match_by_join(query_docs: DataFrame, candidate_docs: DataFrame) -> DataFrame:
        index = InvertedIndex.of(
            materialize(vocabulary.weights(query_docs)), query_id, blocking_keys
        )
        scores = index.similarities(vocabulary.weights(candidate_docs), candidate_id)
        return best_matches(scores, query_id, candidate_id, k)

    def match_with_pruning(
        query_docs: DataFrame, candidate_docs: DataFrame
    ) -> DataFrame:
        left, right = vocabulary.numbered().stored_vectors(
            query_docs, candidate_docs, scaled=False
        )
        return pruned_matches(left, query_id, right, candidate_id, k, blocking_keys)

    if not blocking_keys:
        return (
            match_by_join if queries.count() <= MAX_JOINED_SIDE else match_with_pruning
        )(queries, candidates)

    sides = [side.dropna(subset=list(blocking_keys)) for side in (queries, candidates)]
    group_sizes = (side.groupBy(*blocking_keys).count() for side in sides)
    large_query_groups, large_candidate_groups = (
        groups.filter(col("count") > MAX_JOINED_SIDE) for groups in group_sizes
    )
    large_groups = large_query_groups.join(
        large_candidate_groups, list(blocking_keys), "semi"
    )
    if large_groups.isEmpty():
        return match_by_join(*sides)
    large_group_lookup = LookupTable.of(
        materialize(large_groups.select(*blocking_keys, lit(True).alias("_crowded"))),
        blocking_keys,
    )
    flagged = [large_group_lookup.attach(side, "left") for side in sides]
    join_inputs, pruning_inputs = (
        [side.filter(condition).drop("_crowded") for side in flagged]
        for condition in ("_crowded IS NULL", "_crowded")
    )
    return match_by_join(*join_inputs).unionByName(match_with_pruning(*pruning_inputs))
