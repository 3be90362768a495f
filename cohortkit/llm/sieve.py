"""Join a large table of hashed windows against an index that very few of them match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from cohortkit.operators.joins import LookupTable, balanced_join
from cohortkit.runtime import materialize

# Bloom filter sizing: the maximum number of 64-bit words, and the bits each hash sets within a single word.
MAX_WORDS = 1 << 22
BITS_PER_HASH = 4


def join_with_index(index: LookupTable, probes: DataFrame) -> DataFrame:
    """Inner join the probes with an index whose only join key is a 64-bit hash.

    A small index is broadcast. For a larger index, a Bloom filter is broadcast instead and only the probes
    that pass it are shuffled. The false positive rate is about 1 in 150 for an index of 20 million hashes.
    """
    if index.is_small:
        return index.attach(probes)
    (key,) = map(col, index.on)
    word_index = pmod(key, MAX_WORDS)
    bitmask = _bits(key)
    bloom = index.table.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return balanced_join(
        materialize(probes.join(broadcast(bloom), might_contain, "semi")),
        index.table,
        index.on,
    )


def _bits(key: Column) -> Column:
    """Build the Bloom filter bitmask from the upper 32 bits of the hash."""
    bitmask = lit(0).cast("long")
    for i in range(BITS_PER_HASH):
        bit_position = shiftright(key, 32 + 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )
    return bitmask
