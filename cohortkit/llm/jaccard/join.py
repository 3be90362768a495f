"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Sketch every text and collapse texts with identical shingle sets into one node, so duplicates add
   no cost to later steps.
2. Treat nodes that share a MinHash band as candidates and assign them to tiles of bounded size.
3. Prune the candidates in each tile using only their signatures.
4. Compute shingles only for nodes that still have a candidate, and verify their pairs exactly.
   In large buckets, all pairs within a core of highly similar nodes are verified at once.

Pairs are generated only within a task, which emits one row per node unless the pairs are requested.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from cohortkit.llm.components import connected_components
from cohortkit.llm.documents import id_sort_key, to_keyed_documents, join_results
from cohortkit.llm.groups import with_group_totals
from cohortkit.llm.jaccard import cores, seating
from cohortkit.llm.jaccard.pruning import SimilarityConfig
from cohortkit.llm.jaccard.sketches import MinHash, hash_shingles
from cohortkit.llm.jaccard.tiles import Batches, TileSearch
from cohortkit.operators.joins import LookupTable
from cohortkit.runtime import ScratchTables, materialize, get_shuffle_partitions


@dataclass(frozen=True)
class JaccardJoin:
    """A sketched corpus and its LSH buckets; each method prunes and verifies the candidates it needs.

    Texts of any length are compared in full. A text shorter than a shingle is linked only to texts with the
    same words, and one that is null or has no words is never linked. The threshold is inclusive.
    Every row counts as a document, so identical rows are duplicates; null ids sort last. Columns
    other than the id and the text are never read. Empty input produces empty results.
    """

    id_column: str
    similarity: SimilarityConfig
    rows: DataFrame
    members: DataFrame
    nodes: DataFrame
    entries: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        *,
        similarity: SimilarityConfig = SimilarityConfig(),
    ) -> JaccardJoin:
        """Sketch the documents and find the LSH buckets that they share."""
        rows = to_keyed_documents(docs, id_column, text_column)
        sketched = rows.select(
            "key", _compute_sketch(col("text"), similarity).alias("sketch")
        )
        members = materialize(sketched.select("key", "sketch.*"))
        nodes = materialize(_build_nodes(members))
        return cls(
            id_column,
            similarity,
            rows,
            members,
            nodes,
            seating.find_shared_buckets(nodes, similarity),
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for every link between distinct shingle sets.

        Each set is represented by its smallest id. This enumerates every pair in a near-duplicate group;
        :meth:`classes` does not.
        """
        candidates = self._contenders(
            seating.assign_all_tiles(self.entries), ScratchTables()
        )
        links = _map_tiles(
            candidates,
            TileSearch(self.similarity).pairs,
            "one long, other long, jaccard double",
        )
        for side in ("one", "other"):
            ids = self.nodes.select(
                col("node").alias(side), id_sort_key(col("key.id")).alias(f"{side}_id")
            )
            links = links.join(ids, side)
        left = least("one_id", "other_id")
        right = greatest("one_id", "other_id")
        return links.select(
            left["id"].alias("left_id"), right["id"].alias("right_id"), "jaccard"
        )

    def classes(self) -> DataFrame:
        """Return the id, ``class_id`` and ``n_links`` of every row.

        A class is a connected component of the similarity graph, labelled by its smallest id. ``n_links``
        counts the other rows that are directly linked to this one, including duplicates.
        """
        with ScratchTables() as scratch:
            links = self._counted_links(scratch)
            link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
            nodes = self._with_first_keys(
                connected_components(links.select("node", "root")), scratch
            )
            n_links = (coalesce("linked", lit(0)) + col("copies") - 1).alias("n_links")
            classes = materialize(
                nodes.join(link_counts, "node", "left").select(
                    "digest", "first", n_links
                )
            )
        return self.members.join(classes, "digest", "left").select(
            col("key.id").alias(self.id_column),
            coalesce("first", "key")["id"].alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def drop_near_copies(self) -> DataFrame:
        """Drop near-duplicates, keeping one row with the smallest id per class and preserving all columns.

        The classes are the same as in :meth:`classes`. Link counts are not needed, so texts already known to be
        connected are not compared, which is far cheaper than pairwise comparison for very large groups.
        """
        is_canonical = col("key") == col("first")
        with ScratchTables() as scratch:
            nodes = scratch.store(
                self._with_first_keys(self._components(scratch), scratch).select(
                    "digest", "first"
                )
            )
            counts = self.members.join(nodes, "digest").groupBy("key", "first").count()
            duplicates = counts.filter(~is_canonical | (col("count") > 1)).select(
                "key", is_canonical.alias("stays_once")
            )
            rows = join_results(self.rows, duplicates)
        deduplicated = (
            rows.filter("stays_once")
            .groupBy("key")
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        return (
            rows.filter(col("stays_once").isNull())
            .select("row.*")
            .union(deduplicated.select("row.*"))
        )

    def _contenders(self, assignments: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Prune the candidate pairs in each tile and add shingles to the rows that still have a candidate."""
        search = TileSearch(self.similarity)
        shingles = _build_packed_shingles(col("text"), self.similarity)
        candidates = assignments.join(self.nodes, "node").select(
            "node", "core", "size", "signature", inline("seats")
        )
        remaining = _map_tiles(
            candidates, search.contenders, "tile long, side int, band int, node long"
        )
        assignments = remaining.groupBy("node").agg(
            collect_list(struct("tile", "side", "band")).alias("seats")
        )
        with_shingles = self._with_texts(assignments, scratch).withColumn(
            "shingles", shingles
        )
        return with_shingles.select(
            "node", "core", "size", "signature", "copies", "shingles", inline("seats")
        )

    def _with_texts(
        self, selected_nodes: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Join the node columns and ``text`` onto ``selected_nodes``, which must have one row per node."""
        nodes = scratch.store(selected_nodes.join(self.nodes, "node"))
        texts = (
            LookupTable.of(nodes.select("key"), ["key"])
            .attach_unique(self.rows.drop("row"), "semi")
            .distinct()
        )
        return texts.join(nodes, "key")

    def _links(self, assignments: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Compute and materialize the link summaries for the given tile assignments."""
        candidates = self._contenders(assignments, scratch)
        search = TileSearch(self.similarity)
        return scratch.store(
            _map_tiles(
                candidates, search.summaries, "node long, linked long, root long"
            )
        )

    def _counted_links(self, scratch: ScratchTables) -> DataFrame:
        """Summarise all links, counting each exactly once: either from its core's size or in a tile."""
        large_buckets = seating.filter_large_buckets(self.entries)
        if large_buckets.isEmpty():
            return self._links(seating.assign_all_tiles(self.entries), scratch)
        shingles = _build_shingle_array(col("text"), self.similarity).alias("shingles")
        members = self._with_texts(
            cores.assign_candidate_groups(large_buckets), scratch
        ).select("node", "crowd", "copies", shingles)
        core_links = scratch.store(
            cores.find_core_links(
                scratch.store(members), self.similarity.threshold, scratch
            )
        )

        def with_core_id(rows: DataFrame, name: str) -> DataFrame:
            return rows.join(core_links.drop("linked"), "node", "left").withColumn(
                name, coalesce("root", "node")
            )

        assignments = seating.assign_cross_component_tiles(
            with_core_id(large_buckets, "component"), scratch
        )
        assignments = assignments.union(
            seating.assign_all_tiles(seating.filter_small_buckets(self.entries))
        )
        return (
            replace(self, nodes=with_core_id(self.nodes, "core"))
            ._links(assignments, scratch)
            .union(core_links)
        )

    def _components(self, scratch: ScratchTables) -> DataFrame:
        """Find connected components from nearby blocks, then compare across components in large buckets."""
        components = connected_components(
            self._links(seating.assign_nearby_tiles(self.entries), scratch).drop(
                "linked"
            )
        )
        large_buckets = seating.filter_large_buckets(self.entries)
        if large_buckets.isEmpty():
            return components
        large_buckets = large_buckets.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        cross_component_links = self._links(
            seating.assign_cross_component_tiles(large_buckets, scratch), scratch
        )
        return connected_components(
            components.union(cross_component_links.drop("linked"))
        )

    def _with_first_keys(
        self, components: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Return the nodes that have a link or a duplicate, with the smallest key of their class as ``first``."""
        roots = components.select(
            col("component").alias("node"), "component"
        ).distinct()
        linked_nodes = scratch.store(
            self.nodes.join(components.union(roots), "node", "left")
            .filter(col("component").isNotNull() | (col("copies") > 1))
            .select(
                "node",
                "digest",
                "key",
                "copies",
                coalesce("component", "node").alias("component"),
            )
        )
        return with_group_totals(
            linked_nodes, "component", col("node"), _min_document_key().alias("first")
        )


def _min_document_key() -> Column:
    return min_by("key", struct(id_sort_key(col("key.id")), "key.text_hash"))


def _compute_sketch(text: Column, similarity: SimilarityConfig) -> Column:
    """Compute the ``size``, 128-bit ``digest`` and MinHash ``signature`` of the text's shingle set."""
    minhash = MinHash(similarity.bands * similarity.band_rows)
    shingle_words = similarity.shingle_words

    @arrow_udf("size long, digest binary, signature binary")
    def sketch(texts: pa.Array) -> pa.Array:
        sets = (hash_shingles(value.as_py(), shingle_words) for value in texts)
        sketches = [
            (
                len(hashes),
                xxhash.xxh3_128_digest(hashes),
                minhash.signature(hashes).tobytes(),
            )
            for hashes in sets
        ]
        return pa.array(
            sketches,
            pa.struct(
                {"size": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
            ),
        )

    return sketch(make_valid_utf8(text))


def _build_packed_shingles(text: Column, similarity: SimilarityConfig) -> Column:
    shingle_words = similarity.shingle_words

    @arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            (hash_shingles(value.as_py(), shingle_words).tobytes() for value in texts),
            pa.binary(),
        )

    return shingles(make_valid_utf8(text))


def _build_shingle_array(text: Column, similarity: SimilarityConfig) -> Column:
    """Build the shingle set as an array for Spark's built-in functions; tiles use :func:`_build_packed_shingles`."""
    shingle_words = similarity.shingle_words

    @arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        sets = [
            hash_shingles(value.as_py(), shingle_words).view("<i8") for value in texts
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    return shingles(make_valid_utf8(text))


def _build_nodes(members: DataFrame) -> DataFrame:
    """Build one node per distinct non-empty shingle set, each initially in its own ``core``.

    Node ids are stable only after the table is materialized.
    """
    return (
        members.filter(col("size") > 0)
        .groupBy("digest", "size", "signature")
        .agg(_min_document_key().alias("key"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
        .withColumn("core", col("node"))
    )


def _map_tiles(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    # Set the partition count explicitly: AQE would coalesce partitions by byte size rather than pair count.
    tiles = rows.repartition(get_shuffle_partitions(rows.sparkSession), "tile")
    return tiles.sortWithinPartitions("tile", "side").mapInArrow(func, schema)
