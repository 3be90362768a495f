"""Tests for hot-key salting, lossless join prefiltering, and connected components against a union-find reference."""

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from cohortkit.llm import sieve
from cohortkit.llm.components import connected_components
from cohortkit.llm.groups import repartition_with_salt, with_group_totals
from cohortkit.operators.joins import LookupTable, balanced_join
from cohortkit.runtime import local_table
from tests.llm.brute_force import min_node_by_component
from tests.support import rows


def skewed(spark):
    return spark.range(3_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    )


def test_group_totals_match_window_aggregate(spark):
    totals_df = with_group_totals(
        skewed(spark), "key", col("id"), F.sum("id").alias("total")
    )
    expected_df = skewed(spark).selectExpr("id", "sum(id) OVER (PARTITION BY key)")
    assert rows(totals_df.select("id", "total")) == rows(expected_df)


def test_only_hot_keys_are_salted(spark):
    salted = repartition_with_salt(skewed(spark), "key", col("id")).withColumn(
        "task", spark_partition_id()
    )
    salted = salted.collect()
    hot_key_rows = [row for row in salted if row.key == -1]
    assert len(salted) == 3_000 and {row.hot_rows for row in hot_key_rows} == {1_000}
    assert max(Counter(row.task for row in hot_key_rows).values()) < 600
    assert {(row.slice, row.hot_rows) for row in salted if row.key != -1} == {(0, None)}


def test_large_index_join_prefilters_probes_without_losing_matches(
    spark, no_broadcasts, monkeypatch
):
    shuffled_counts = []

    def spy_balanced_join(probes_df, *args):
        shuffled_counts.append(probes_df.count())
        return balanced_join(probes_df, *args)

    monkeypatch.setattr(sieve, "balanced_join", spy_balanced_join)
    monkeypatch.setattr(sieve, "MAX_WORDS", 256)
    index = LookupTable.of(
        spark.range(1_200).select(xxhash64("id").alias("hash")), ["hash"]
    )
    result_df = sieve.join_with_index(
        index, spark.range(101_200).withColumn("hash", xxhash64("id"))
    )
    assert rows(result_df.select("id")) == [(i,) for i in range(1_200)]
    assert 1_200 < shuffled_counts[0] < 1_200 + 1_000


def test_components_match_union_find_on_long_path_star_and_edge_cases(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((1_999, leaf) for leaf in range(1_000, 1_999))]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    result_df = connected_components(
        local_table(
            spark, [*edges, *edges[:5], (7, 7), (3, None)], "a bigint, b bigint"
        )
    )
    assert rows(result_df) == sorted(
        (node, root)
        for node, root in min_node_by_component(edges).items()
        if node != root
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(local_table(spark, [], "a string, b string")).isEmpty()
