"""Skew-resistant joins by key, by label and by row position."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    get,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from cohortkit.functions.columns import get_field, named
from cohortkit.operators import ordering
from cohortkit.runtime import run_concurrently, materialize, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 << 20

# Limits for the frequent keys of a large lookup: the maximum number of keys and the minimum rows per key.
MAX_FREQUENT_KEYS = 1_000_000
MIN_FREQUENCY = 32

# A key is salted once its input plus output rows exceed one tile (a pair of left and right salt buckets).
# The tile count is capped because more tiles than tasks would only add replication.
ROWS_PER_TILE = 100_000
TILES_PER_PARTITION = 4
MAX_TILED_KEYS = 10_000

_WORD_BYTES = 8
_TILE_COLUMNS = ["_left_slice", "_right_slice"]


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys to spread them over many tasks.

    Both sides are counted by key first. The rows of a hot key are hashed into salt buckets (slices), and
    each pair of left and right buckets is joined as one tile, so each row pair is produced exactly once.
    Adaptive query execution cannot do this alone: it sees a join's input size, not its output row count.
    Large groups of duplicate rows, which hashing cannot split, are counted and divided evenly among buckets.
    With ``match_nulls``, the join is null-safe.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a balanced join is 'inner' or 'left', not {how!r}")
    left, right = _align_key_types(left, right, on)
    if match_nulls:
        # Structs containing null compare equal. A null-safe comparison would require a different partitioning.
        wrapped_keys = {key: struct(named(key).alias("value")) for key in on}
        joined = balanced_join(
            left.withColumns(wrapped_keys), right.withColumns(wrapped_keys), on, how
        )
        return joined.withColumns({key: named(key)["value"] for key in on})
    for key in on:
        right = right.filter(named(key).isNotNull())
        left = left.filter(named(key).isNotNull()) if how == "inner" else left
    grids = _plan_hot_key_grids(left, right, on, slice_right=how == "inner")
    if grids is None:
        return left.join(right, list(on), how)
    left = _salt_and_replicate(left, on, grids, own="_left_slice", other="_right_slice")
    right = _salt_and_replicate(
        right, on, grids, own="_right_slice", other="_left_slice"
    )
    joined = left.join(right, [*on, *_TILE_COLUMNS], how).drop(*_TILE_COLUMNS)
    # Expand duplicates only after the join. Otherwise a side with a small shuffle might be broadcast fully expanded.
    return reduce(
        _repeat_rows,
        [
            f"{side}_copies"
            for side in _TILE_COLUMNS
            if f"{side}_copies" in joined.columns
        ],
        joined,
    )


def _align_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast join keys to a common type, because an ``int`` and an equal ``bigint`` hash differently."""
    mismatched_keys = [
        named(key)
        for key in on
        if get_field(left, key).dataType != get_field(right, key).dataType
    ]
    if not mismatched_keys:
        return left, right
    common_schema = (
        left.select(mismatched_keys).union(right.select(mismatched_keys)).schema
    )
    casts = {
        field.name: named(field.name).cast(field.dataType) for field in common_schema
    }
    return left.withColumns(casts), right.withColumns(casts)


def _key_hash(on: Sequence[str]) -> Column:
    """Hash the join keys. The hash only routes rows, so a collision cannot change the result."""
    return xxhash64(*map(named, on))


def _plan_hot_key_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str], slice_right: bool
) -> DataFrame | None:
    """Return each side's salt bucket count and size per hot key hash, or None if there are no hot keys.

    Only the top :data:`MAX_TILED_KEYS` keys are salted. Any other key accounts for less than
    ``1 / MAX_TILED_KEYS`` of the total work.
    """
    spark = left.sparkSession
    key_hash = _key_hash(on).alias("_key_hash")
    tagged_keys = left.select(key_hash, lit(1.0).alias("m"), lit(0.0).alias("n")).union(
        right.select(key_hash, lit(0.0), lit(1.0))
    )
    n_left, n_right = col("m"), col("n")
    join_cost = n_left * n_right + n_left + n_right
    key_counts = tagged_keys.groupBy("_key_hash").agg(
        F.sum(n_left).alias("m"), F.sum(n_right).alias("n")
    )
    hot_keys = (
        key_counts.filter(join_cost > ROWS_PER_TILE)
        .orderBy(join_cost.desc())
        .limit(MAX_TILED_KEYS)
    )

    n_tiles = least(
        ceil(join_cost / ROWS_PER_TILE),
        lit(TILES_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    # Square tiles minimise row replication.
    left_buckets = (
        least(n_tiles, ceil(sqrt(n_tiles * (n_left + 1) / (n_right + 1))))
        if slice_right
        else n_tiles
    )
    right_buckets = ceil(n_tiles / left_buckets)
    return _materialize_for_broadcast(
        hot_keys.select(
            "_key_hash",
            left_buckets.alias("_left_slices"),
            right_buckets.alias("_right_slices"),
            ceil(n_left / left_buckets).alias("_left_slice_rows"),
            ceil(n_right / right_buckets).alias("_right_slice_rows"),
        )
    )


def _materialize_for_broadcast(small_df: DataFrame) -> DataFrame | None:
    """Collect a DataFrame of at most :data:`MAX_TILED_KEYS` rows and mark it for broadcast. Return None if empty."""
    collected = small_df.toArrow()
    return (
        broadcast(small_df.sparkSession.createDataFrame(collected))
        if collected.num_rows
        else None
    )


def _salt_and_replicate(
    df: DataFrame, on: Sequence[str], grids: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each row to one salt bucket on its own side and replicate it for every bucket on the other side."""
    keys = [named(key) for key in on]
    columns = [named(name) for name in df.columns]
    n_own_buckets, n_other_buckets = (
        coalesce(f"{side}s", lit(1)) for side in (own, other)
    )
    salted = (
        df.join(grids, _key_hash(on) == col("_key_hash"), "left")
        .withColumn("_row_hash", xxhash64(*columns))
        .withColumn(own, pmod("_row_hash", n_own_buckets))
    )
    return (
        _spread_duplicate_rows(salted, own)
        .withColumn(other, explode(sequence(lit(0), n_other_buckets - 1)))
        .drop("_row_hash", *grids.columns)
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, *_TILE_COLUMNS)
    )


def _spread_duplicate_rows(salted: DataFrame, side: str) -> DataFrame:
    """Collapse duplicates that would overflow a salt bucket into one row per bucket, with its share of the count.

    Unlike random salting, this is deterministic across task retries. The ``<side>_copies`` column is added
    only if such duplicates exist.
    """
    n_buckets = col(f"{side}s")
    copies = f"{side}_copies"
    counts = salted.filter(n_buckets > 1).groupBy("_row_hash", f"{side}_rows").count()
    oversized = (
        counts.filter(col("count") > col(f"{side}_rows"))
        .orderBy(desc("count"))
        .limit(MAX_TILED_KEYS)
    )
    hot_row_hashes = _materialize_for_broadcast(oversized.select("_row_hash"))
    if hot_row_hashes is None:
        return salted
    redistributed = (
        salted.join(hot_row_hashes, "_row_hash", "semi")
        .groupBy(*map(named, salted.drop(side).columns))
        .agg(count("*").alias(copies))
        .withColumn(side, explode(sequence(lit(0), n_buckets - 1)))
        .withColumn(copies, expr(f"({copies} + {side}) DIV {side}s"))
        .filter(col(copies) > 0)
    )
    return (
        salted.join(hot_row_hashes, "_row_hash", "anti")
        .withColumn(copies, lit(1))
        .unionByName(redistributed)
    )


def _repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in column ``copies``, exploding in two steps to limit array size."""
    chunk_starts = sequence(lit(0), col(copies) - 1, lit(ROWS_PER_TILE))
    chunk = sequence(lit(1), least(col(copies) - col("_start"), lit(ROWS_PER_TILE)))
    return (
        df.withColumn("_start", explode(chunk_starts))
        .withColumn(copies, explode(chunk))
        .drop("_start", copies)
    )


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with a size estimate that determines its join strategy.

    A table of at most :data:`MAX_BROADCAST_BYTES` is broadcast in full. For a larger table, the
    subset for the most frequent keys is broadcast, within the same limit, and the rest is joined
    with :func:`balanced_join`. Rows with a frequent key, such as most words of a text, are never shuffled.
    Key frequencies are computed from the input rows, unless ``frequencies`` provides a ``count`` per key.
    """

    table: DataFrame
    on: Sequence[str]
    n_rows: int
    n_bytes: int
    frequencies: DataFrame | None = None

    @classmethod
    def of(
        cls, table: DataFrame, on: Sequence[str], frequencies: DataFrame | None = None
    ) -> LookupTable:
        """Create a lookup, scanning the table once to count its rows and estimate its size."""
        row_bytes = sum(
            (
                _estimate_bytes(named(field.name), field.dataType)
                for field in table.schema
            ),
            _WORD_BYTES,
        )
        n_rows, n_bytes = table.agg(count("*"), F.sum(lit(row_bytes))).first()
        return cls(table, on, n_rows, n_bytes or 0, frequencies)

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def attach_unique(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table on unique keys, which need no skew handling."""
        return rows.join(
            broadcast(self.table) if self.is_small else self.table, list(self.on), how
        )

    def attach(
        self, rows: DataFrame, how: str = "inner", *, costly: bool = False
    ) -> DataFrame:
        """Join ``rows`` to the lookup table.

        A large lookup scans ``rows`` several times. Set ``costly`` if they are expensive to recompute,
        so that they are materialized first in that case.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), list(self.on), how)
        rows, table = _align_key_types(
            materialize(rows) if costly else rows, self.table, self.on
        )
        key_hash = _key_hash(self.on).alias("_key_hash")
        if self.frequencies is None:
            key_counts = materialize(
                rows.groupBy(key_hash).count().filter(col("count") >= MIN_FREQUENCY)
            )
        else:
            key_counts = self.frequencies.select(key_hash, "count")
        frequent_hashes, frequent_lookup = _build_frequent_key_lookup(
            table, key_counts, self.on
        )
        tagged = rows.join(
            broadcast(frequent_hashes), _key_hash(self.on) == col("_key_hash"), "left"
        )
        frequent_df, rare_df = (
            tagged.filter(f"_key_hash IS {state}").drop("_key_hash")
            for state in ("NOT NULL", "NULL")
        )
        return frequent_lookup.attach(frequent_df, how).unionByName(
            balanced_join(rare_df, table, self.on, how)
        )


def _build_frequent_key_lookup(
    table: DataFrame, key_counts: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, LookupTable]:
    """Return the hashes of the most frequent keys and a broadcastable lookup restricted to those keys.

    At most :data:`MAX_FREQUENT_KEYS` keys can reach the count threshold, which bounds the number of hashes.
    """
    min_count = max(
        (key_counts.agg(F.sum("count")).first()[0] or 0) // MAX_FREQUENT_KEYS + 1,
        MIN_FREQUENCY,
    )
    while True:
        frequent_hashes = key_counts.filter(col("count") >= min_count).select(
            "_key_hash"
        )
        lookup = LookupTable.of(
            table.join(
                broadcast(frequent_hashes), _key_hash(on) == col("_key_hash"), "semi"
            ),
            on,
        )
        if lookup.is_small:
            return frequent_hashes, lookup
        min_count *= 4


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes. Fixed-width types return an int instead of a Column."""
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)).cast("long") + 2 * _WORD_BYTES
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            2 * _WORD_BYTES,
        )
    if isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        if isinstance(
            item_bytes := _estimate_bytes(get(value, 0), data_type.elementType), int
        ):
            total = array_size(value).cast("long") * item_bytes
        else:
            total = aggregate(
                value,
                zero,
                lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
            )
        return coalesce(total, zero) + 2 * _WORD_BYTES
    if isinstance(data_type, AtomicType):
        return _WORD_BYTES
    raise TypeError(f"cannot measure values of type {data_type.simpleString()}")


def _with_suffixes(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to disambiguate non-key columns that appear in both DataFrames."""
    left_names, right_names, keys = (
        {name.lower() for name in names} for names in (left.columns, right.columns, on)
    )
    ambiguous_names = (left_names & right_names) - keys

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(
            *(
                name + suffix if name.lower() in ambiguous_names else name
                for name in df.columns
            )
        )

    return add_suffix(left, suffixes[0]), add_suffix(right, suffixes[1])


def merge_on_key(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Run a null-safe inner join, adding suffixes to non-key columns that appear on both sides."""
    return balanced_join(
        *_with_suffixes(left, right, on, suffixes), on, match_nulls=True
    )


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    order_by: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join two DataFrames by row position, added as ``row_pos``, padding the shorter one with nulls.

    The ``order_by`` columns must uniquely identify the rows of each side. Both sides are split into equal-sized
    blocks of positions, and full rows are shuffled only once, by block. The result is sorted by position,
    within and across partitions.
    """
    spark, tables = left.sparkSession, (left, right)
    row_counts = run_concurrently(spark, left.count, right.count)
    n_blocks = min(
        max(row_counts) // ordering.MIN_ROWS_PER_RANGE + 1,
        get_shuffle_partitions(spark),
        ordering.MAX_RANGES,
    )
    rows_per_block = max(row_counts) // n_blocks + 1

    def assign_blocks(table: DataFrame, side: str, n_rows: int) -> DataFrame:
        with_block = ordering.with_position_block(
            table, order_by, "_block", rows_per_block, n_rows
        )
        return with_block.select(
            "_block", struct(*map(named, table.columns)).alias(side)
        )

    sides = run_concurrently(
        spark,
        *(
            partial(assign_blocks, *args)
            for args in zip(tables, ("left", "right"), row_counts)
        ),
    )
    sort_keys = [col(side)[key] for side in ("left", "right") for key in order_by]
    pos_in_block = (
        row_number().over(
            Window.partitionBy("_block", col("left").isNull()).orderBy(*sort_keys)
        )
        - 1
    )
    output_columns = [
        name
        for table in _with_suffixes(left, right, [], suffixes)
        for name in table.columns
    ]
    return (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .repartitionById(n_blocks, "_block")
        .withColumn(
            "row_pos", col("_block").cast("long") * rows_per_block + pos_in_block
        )
        .groupBy("_block", "row_pos")
        .agg(*(first(side, ignorenulls=True).alias(side) for side in ("left", "right")))
        .sortWithinPartitions("_block", "row_pos")
        .select("row_pos", "left.*", "right.*")
        .toDF("row_pos", *output_columns)
    )


def join_labels(df: DataFrame, labels: DataFrame, id_column: str) -> DataFrame:
    """Left join ``labels`` to ``df`` on its unique id column. Unmatched rows get null labels."""
    return df.join(labels, id_column, "left")
