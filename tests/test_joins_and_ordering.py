"""Tests for row numbering and joins, with thresholds lowered to exercise large-input code paths on small tables."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    array,
    col,
    lit,
    repeat,
    spark_partition_id,
    timestamp_micros,
    when,
)

from cohortkit.operators import joins, ordering
from cohortkit.plans import merging
from cohortkit.runtime import local_table
from cohortkit.sources.csv_files import read_export
from tests.support import assert_same_rows, physical_plan, rows


@pytest.fixture(autouse=True)
def small_thresholds(monkeypatch):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 40)
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 50)


def largest_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("order_by", [["number"], ["text", "number"]])
def test_row_positions_are_contiguous_for_any_sort_key(spark, order_by):
    rng = random.Random(0)
    numbers = [*range(1_000), *rng.sample(range(2**62, 2**62 + 10_000), 500), -5]
    texts = ["hot", "hot", "hot", None, "", 'q"\\', "é", "Ａ", "🚀"]
    records = [
        {"number": number, "text": rng.choice(texts)}
        for number in rng.sample(numbers, len(numbers))
    ]
    df = local_table(
        spark,
        [tuple(record.values()) for record in records],
        "number bigint, text string",
    )
    expected = sorted(
        records,
        key=lambda record: [
            (record[name] is not None, record[name]) for name in order_by
        ],
    )
    numbered_df = ordering.with_row_position(df, order_by).select("row_pos", "number")
    assert rows(numbered_df) == [
        (position, record["number"]) for position, record in enumerate(expected)
    ]
    assert "SinglePartition" not in physical_plan(numbered_df)


def test_zip_by_position_pads_shorter_side_with_nulls(spark):
    short_df = spark.range(0, 200, 2).withColumn("Name", lit("s"))
    long_df = spark.range(300).withColumn("name", lit("l"))
    zipped_df = joins.zip_by_position(short_df, long_df, ["id"])
    assert zipped_df.columns == ["row_pos", "id_x", "Name_x", "id_y", "name_y"]
    assert rows(zipped_df) == [
        (i, *((2 * i, "s") if i < 100 else (None, None)), i, "l") for i in range(300)
    ]
    assert (
        joins.zip_by_position(long_df, short_df, ["id"]).filter("id_y IS NULL").count()
        == 200
    )


def test_zip_by_position_shuffles_once_and_returns_sorted_rows(spark):
    timestamps_df = spark.range(500).select(
        timestamp_micros(-col("id")).alias("at"), "id"
    )
    zipped_df = joins.zip_by_position(
        timestamps_df, timestamps_df.filter("id < 333"), ["at"]
    )
    assert physical_plan(zipped_df).count("Exchange") == 1
    actual = [(row.row_pos, row.id_x, row.id_y) for row in zipped_df.collect()]
    assert actual == [(i, 499 - i, 332 - i if i < 333 else None) for i in range(500)]


def test_positional_join_exports_merged_table(spark, awkward_dir, output_dir):
    merging.positional_join(spark, awkward_dir, output_dir)
    merged_df = merging.positional_join(spark, awkward_dir, output_dir)
    assert_same_rows(
        read_export(spark, f"{output_dir}/merged_csv", merged_df.schema),
        merged_df.replace("", None),
    )


@pytest.fixture
def skewed(spark):
    """Return two skewed DataFrames, each with a hot key on a third of its rows and many null keys."""

    def make_skewed_df(value_col, n_rows):
        key = when(col("id") % 3 == 0, -1).when(col("id") % 10 != 1, col("id") % 200)
        return spark.range(n_rows).select(key.alias("key"), col("id").alias(value_col))

    return make_skewed_df("a", 900), make_skewed_df("b", 150)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_balanced_join_matches_builtin_join_and_distributes_hot_key(skewed, how):
    left_df, right_df = skewed
    joined_df = joins.balanced_join(left_df, right_df, ["key"], how)
    assert rows(joined_df) == rows(left_df.join(right_df, "key", how))
    assert largest_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_balanced_join_distributes_duplicate_hot_key_rows(skewed, how):
    def null_most_hot_key_values(df, name):
        return df.withColumn(
            name, when((col("key") != -1) | (col(name) % 45 == 0), col(name))
        )

    left_df, right_df = map(null_most_hot_key_values, skewed, "ab")
    joined_df = joins.balanced_join(left_df, right_df, ["key"], how)
    assert joined_df.columns == ["key", "a", "b"]
    assert rows(joined_df) == rows(left_df.join(right_df, "key", how))
    assert largest_partition_fraction(joined_df) < 0.3


def test_left_join_preserves_unmatched_hot_key_rows(spark):
    hot_key_df = spark.range(5_003).select(
        lit(1).alias("key"), lit("same").alias("count")
    )
    joined_df = joins.balanced_join(
        hot_key_df, local_table(spark, [(2, 2)], "key int, b int"), ["key"], "left"
    )
    assert rows(joined_df) == [(1, "same", None)] * 5_003
    assert largest_partition_fraction(joined_df) < 0.3


def test_balanced_join_matches_int_and_bigint_keys(skewed):
    left_df = skewed[0].withColumn("key", col("key").cast("int"))
    right_df = skewed[1]
    assert rows(joins.balanced_join(left_df, right_df, ["key"])) == rows(
        left_df.join(right_df, "key")
    )


def test_merge_is_null_safe_and_preserves_duplicates(skewed):
    left_df = skewed[0].union(skewed[0])
    right_df = skewed[1].withColumnRenamed("key", "other")
    expected_df = left_df.join(right_df, left_df.key.eqNullSafe(right_df.other)).drop(
        "other"
    )
    assert rows(joins.merge_on_key(left_df, skewed[1], ["key"])) == rows(expected_df)


def test_merge_shuffles_each_side_once_and_distributes_hot_and_null_keys(spark, skewed):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        merged_df = joins.merge_on_key(*skewed, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        merged_rows = merged_df.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    final_plan = physical_plan(merged_df).partition("Initial Plan")[0]
    assert (
        final_plan.count("Exchange hashpartitioning") == 2
        and "coalesced" not in final_plan
    )
    for key in (-1, None):
        rows_per_task = Counter(row.task for row in merged_rows if row.key == key)
        assert max(rows_per_task.values()) < 0.35 * rows_per_task.total()


def test_lookup_is_fully_broadcast_only_below_size_threshold(
    spark, skewed, monkeypatch
):
    names_df = spark.range(-1, 100).select(
        col("id").alias("key"), array(repeat(lit("x"), 1_000)).alias("name")
    )
    lookup = joins.LookupTable.of(names_df, ["key"])
    assert lookup.is_small and 101_000 < lookup.n_bytes < 120_000
    broadcast_df = lookup.attach(skewed[0], "left")
    assert "hashpartitioning" not in physical_plan(broadcast_df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    split_df = lookup.attach(skewed[0], "left")
    assert "Union" in physical_plan(split_df) and "_left_slice" not in physical_plan(
        split_df
    )
    assert rows(split_df) == rows(broadcast_df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    salted_df = lookup.attach(skewed[0], "left")
    assert "_left_slice" in physical_plan(salted_df)
    assert rows(salted_df) == rows(broadcast_df)


def test_join_labels_preserves_unlabelled_rows(spark):
    labelled_df = joins.join_labels(
        spark.range(3), local_table(spark, [(1, 7)], "id bigint, cluster int"), "id"
    )
    assert rows(labelled_df) == [(0, None), (1, 7), (2, None)]
