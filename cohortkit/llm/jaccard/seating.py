"""Assign nodes to tiles for pairwise comparison.

Nodes that share a MinHash band form a bucket. Each bucket is split into blocks of bounded size, and a tile
compares two blocks, or one block with itself, so large buckets are neither truncated nor sent to one task. The
assignment functions return each ``node`` with its tile assignments in ``seats``: structs of tile, side and band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cohortkit.llm.jaccard.pruning import SimilarityConfig
from cohortkit.llm.jaccard.sketches import VALUE_TYPE
from cohortkit.llm.jaccard.tiles import BOTH, LEFT, RIGHT
from cohortkit.runtime import ScratchTables, materialize

# Target block size in nodes or shingles, whichever is reached first.
NODES_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 1 << 20

# Blocks count as nearby if their indexes differ by at most this much.
MAX_BLOCK_DISTANCE = 3


def find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize one entry per node and shared bucket: ``node``, ``size``, ``band``, ``bucket``, ``n_blocks``."""
    width = similarity.band_rows * VALUE_TYPE.itemsize
    band = col("band")
    entries = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    ).select(
        "node",
        "size",
        "band",
        xxhash64(band, substring("signature", band * width + 1, width)).alias("bucket"),
    )
    buckets = _measured(entries, "bucket").filter(col("n_nodes") > 1)
    with ScratchTables() as scratch:
        # Joining against a materialized table lets AQE split the skewed partitions of hot buckets.
        block_counts = scratch.store(
            buckets.select(
                "bucket", _n_blocks(col("n_nodes"), col("size")).alias("n_blocks")
            )
        )
        return materialize(entries.join(block_counts, "bucket"))


def assign_all_tiles(entries: DataFrame) -> DataFrame:
    """Assign tiles so that every pair of nodes in a bucket is compared once."""
    return _assign_tiles(
        entries, _hash_to_block(col("n_blocks")), lit(0), col("n_blocks") - 1
    )


def assign_nearby_tiles(entries: DataFrame) -> DataFrame:
    """Assign tiles that compare only nearby blocks. The number of assignments is linear in the bucket size."""
    block = _hash_to_block(col("n_blocks"))
    return _assign_tiles(
        entries,
        block,
        greatest(block - MAX_BLOCK_DISTANCE, lit(0)),
        least(block + MAX_BLOCK_DISTANCE, col("n_blocks") - 1),
    )


def filter_large_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of buckets too large for :func:`assign_nearby_tiles` to cover fully."""
    return entries.filter(col("n_blocks") > MAX_BLOCK_DISTANCE + 1)


def filter_small_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries that :func:`filter_large_buckets` excludes."""
    return entries.filter(col("n_blocks") <= MAX_BLOCK_DISTANCE + 1)


def assign_cross_component_tiles(
    entries: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Assign tiles that compare every pair in a bucket unless both nodes are in its largest ``component``."""
    largest = F.max(struct("n_nodes", "size", "component"))
    n_outer = _n_blocks(
        F.sum("n_nodes") - largest["n_nodes"], F.sum("size") - largest["size"]
    )
    buckets = _measured(entries, "bucket", "component").groupBy("bucket")
    buckets = buckets.agg(
        largest["component"].alias("largest"),
        _n_blocks(largest["n_nodes"], largest["size"]).alias("n_inner"),
        n_outer.alias("n_outer"),
    )
    mixed_entries = entries.join(
        scratch.store(buckets.filter(col("n_outer") > 0)), "bucket"
    )

    # Outer blocks (outside the largest component) come first and pair with all blocks; inner blocks only with outer.
    is_outer = col("component") != col("largest")
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    block = when(is_outer, _hash_to_block(n_outer)).otherwise(
        n_outer + _hash_to_block(n_inner)
    )
    return _assign_tiles(
        mixed_entries,
        block,
        lit(0),
        when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1,
    )


def _measured(entries: DataFrame, *keys: str) -> DataFrame:
    return entries.groupBy(*keys).agg(
        count("*").alias("n_nodes"), F.sum("size").alias("size")
    )


def _n_blocks(n_nodes: Column, n_shingles: Column) -> Column:
    return ceil(greatest(n_nodes / NODES_PER_BLOCK, n_shingles / SHINGLES_PER_BLOCK))


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node", "band"), n_blocks)


def _assign_tiles(
    entries: DataFrame, block: Column, first_block: Column, last_block: Column
) -> DataFrame:
    """Assign each entry to the tiles that pair its ``block`` with ``first_block`` through ``last_block``."""

    def build_assignment(other_block: Column) -> Column:
        tile = xxhash64(
            "bucket", least(block, other_block), greatest(block, other_block)
        )
        side = (
            when(block < other_block, LEFT)
            .when(block > other_block, RIGHT)
            .otherwise(BOTH)
        )
        return struct(tile.alias("tile"), side.alias("side"), "band")

    assignments = transform(sequence(first_block, last_block), build_assignment)
    return entries.groupBy("node").agg(
        flatten(collect_list(assignments)).alias("seats")
    )
