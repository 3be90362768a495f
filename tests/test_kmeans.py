"""Tests for k-means and silhouette scores on synthetic clusters, ties and skewed data."""

import pickle
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector

from cohortkit.operators import joins, silhouette
from cohortkit.operators.blocks import SparseBlock
from cohortkit.operators.features import Scaler
from cohortkit.operators.kmeans import cached_points, lloyd, numeric, seeding, sparse
from cohortkit.operators.kmeans.joined_points import CentreTable, JoinedPoints
from cohortkit.operators.kmeans.numeric import SegmentationModel
from cohortkit.plans import clustering, clustering_sql, entities
from cohortkit.runtime import local_table
from cohortkit.sources.workspace import Workspace
from tests.support import assert_matches_sql, assert_same_rows, rows

IDENTITY_SCALER = Scaler.dividing_by({"x": 1})


def make_1d_points(spark, *values):
    return local_table(
        spark,
        [(i, float(value)) for i, value in enumerate(values)],
        "id bigint, x double",
    )


def test_recovers_known_clusters_regardless_of_partitioning(spark):
    true_centres = np.array([(0, 0), (10, 0), (0, 10)])
    points = np.repeat(
        true_centres, [3_000, 1_500, 500], axis=0
    ) + np.random.default_rng(0).normal(size=(5_000, 2))
    df = local_table(
        spark,
        [(i, *point) for i, point in enumerate(points.tolist())],
        "id int, x double, y double",
    )
    scaler = Scaler.dividing_by({"x": 1, "y": 1})
    baseline_fits = numeric.sweep_k(df.coalesce(1), scaler, "id", [2, 3, 5], seed=1)
    repartitioned_fits = numeric.sweep_k(
        df.repartition(7), scaler, "id", [2, 3, 5], seed=1
    )

    assert max(baseline_fits, key=lambda k: baseline_fits[k].silhouette) == 3
    assert sorted(baseline_fits[3].sizes) == [500, 1_500, 3_000]
    for k, fit in baseline_fits.items():
        assert repartitioned_fits[k].sizes == fit.sizes
        assert np.allclose(repartitioned_fits[k].model.centres, fit.model.centres)

    labelled_df = scaler.points(baseline_fits[5].model.assign(df)).withColumn(
        "features", array_to_vector("point")
    )
    assert baseline_fits[5].silhouette == pytest.approx(
        ClusteringEvaluator(predictionCol="cluster").evaluate(labelled_df)
    )


def test_finds_small_distant_cluster_in_large_dataset(spark):
    df = spark.range(200_000).selectExpr(
        "id", "if(id < 20, 300, id % 3 * 10) + randn(1) AS x"
    )
    fit = numeric.fit(df, IDENTITY_SCALER, "id", k=4, seed=0)
    assert min(fit.sizes) == 20 and fit.cost < 1.02 * 200_000


def test_fit_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        numeric.fit(
            spark.range(5_000).selectExpr("id", "id AS x"),
            IDENTITY_SCALER,
            "id",
            k=3,
            seed=0,
            max_passes=1,
        )


def test_rare_points_form_separate_clusters_among_many_duplicates(spark):
    df = spark.range(100_000).selectExpr("0 AS id", "if(id < 3, id, 0) AS x")
    assert sorted(numeric.fit(df, IDENTITY_SCALER, "id", k=4, seed=0).sizes) == [
        1,
        1,
        99_998,
    ]


def test_initial_centres_skip_duplicates(spark):
    assert numeric.select_initial_centres(
        make_1d_points(spark, *[5] * 200, *[1] * 200, 3, 2), IDENTITY_SCALER, "id", 3
    ) == [[5], [1], [3]]


def test_ties_use_lowest_index_and_empty_cluster_keeps_its_centre(spark):
    (fit,) = numeric.run_lloyd_iterations(
        make_1d_points(spark, 0.1, 0.2, 0.3),
        IDENTITY_SCALER,
        [[[0.1], [0.3], [9.0]]],
        n_steps=1,
    )
    assert np.allclose(fit.model.centres, [[0.15], [0.3], [9.0]]) and fit.sizes == [
        2,
        1,
        0,
    ]
    assert (
        SegmentationModel(IDENTITY_SCALER, [[0.1], [0.3]])
        .assign(make_1d_points(spark, 0.2))
        .first()
        .cluster
        == 0
    )


def test_partial_sums_above_collect_limit_are_reduced_in_spark(spark, monkeypatch):
    monkeypatch.setattr(cached_points, "MAX_COLLECTED_VALUES", 0)
    fit = numeric.fit(
        make_1d_points(spark, 0, 2, 10, 12), IDENTITY_SCALER, "id", k=2, seed=0
    )
    assert (sorted(fit.model.centres), fit.cost) == ([[1.0], [11.0]], 4.0)


def test_fit_is_unaffected_by_cache_eviction(spark):
    df = make_1d_points(spark, *range(40))
    initial_centres = [[[0.0], [1.0]]]
    actual = numeric.run_lloyd_iterations(
        df,
        IDENTITY_SCALER,
        initial_centres,
        4,
        after_step=lambda *_: spark.catalog.clearCache(),
    )
    assert actual == numeric.run_lloyd_iterations(
        df, IDENTITY_SCALER, initial_centres, 4
    )


def test_interrupted_fit_resumes_from_checkpoint(
    spark, sample_dir, awkward_dir, output_dir, monkeypatch
):
    original_save = Workspace.save_model
    saved_steps = []

    def save_and_interrupt_once(self, name, content):
        original_save(self, name, content)
        saved_steps.append(content["steps"])
        if saved_steps == [1, 2]:
            raise InterruptedError

    monkeypatch.setattr(Workspace, "save_model", save_and_interrupt_once)
    with pytest.raises(InterruptedError):
        clustering.kmeans_reproducible(spark, sample_dir, output_dir)
    resumed_df = clustering.kmeans_reproducible(spark, sample_dir, output_dir)
    assert saved_steps[:3] == [1, 2, 3]
    assert_matches_sql(
        resumed_df, clustering_sql.REPRODUCIBLE_CAREER_CLUSTERS, sample_dir
    )

    refitted_df = clustering.kmeans_reproducible(spark, awkward_dir, output_dir)
    assert_matches_sql(
        refitted_df, clustering_sql.REPRODUCIBLE_CAREER_CLUSTERS, awkward_dir
    )


def test_saved_model_reproduces_job_predictions(spark, sample_dir, output_dir):
    labelled_df = clustering.kmeans_assign(spark, sample_dir, output_dir)
    model = SegmentationModel.from_dict(
        Workspace.open(spark, output_dir).load_model("model")
    )
    assert (
        model.assign(labelled_df)
        .filter("cluster IS DISTINCT FROM prediction")
        .isEmpty()
    )


def test_joined_and_broadcast_centres_produce_same_clusters(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(seeding, "MIN_POINTS_PER_DRAW", 8)
    vocabulary = entities.fit_startup_vocabulary(spark, awkward_dir).numbered()
    (vectors_df,) = vocabulary.stored_vectors(
        entities.startup_documents(spark, awkward_dir)
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 400)
    monkeypatch.setattr(joins, "MIN_FREQUENCY", 8)

    def run_sweep(ks, max_centres):
        monkeypatch.setattr(sparse, "MAX_CENTRE_VALUES", max_centres * vocabulary.size)
        model = sparse.sweep(vectors_df, "startup_id", vocabulary.size, ks, seed=0)[3]
        reloaded = sparse.TopicModel.from_table(model.to_table(spark), vocabulary.size)
        assert {isinstance(m.centres, CentreTable) for m in (model, reloaded)} == {
            max_centres < 3
        }
        return rows(reloaded.assign(vectors_df, "startup_id").drop("vector")), round(
            model.silhouette, 9
        )

    assert (
        run_sweep([2, 3], max_centres=5)
        == run_sweep([2, 3], max_centres=3)
        == run_sweep([3], max_centres=1)
    )


def test_joined_passes_are_shared_across_k_and_release_scratch_tables(
    spark, sample_dir, monkeypatch
):
    vocabulary = entities.fit_startup_vocabulary(spark, sample_dir).numbered()
    (vectors_df,) = vocabulary.stored_vectors(
        entities.startup_documents(spark, sample_dir)
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    sc = spark.sparkContext
    n_tables_before = len(list(checkpoint_dir.iterdir()))
    original_tally = JoinedPoints.tally
    pass_stats = []

    def spy_tally(points, steps):
        sc.setJobGroup(group := f"pass-{len(pass_stats)}", "")
        tallies = original_tally(points, steps)
        n_jobs = len(sc.statusTracker().getJobIdsForGroup(group))
        pass_stats.append(
            (len(steps), n_jobs, len(list(checkpoint_dir.iterdir())) - n_tables_before)
        )
        return tallies

    monkeypatch.setattr(JoinedPoints, "tally", spy_tally)
    monkeypatch.setattr(sparse, "MAX_CENTRE_VALUES", vocabulary.size)
    sparse.sweep(
        vectors_df, "startup_id", vocabulary.size, [2, 3], seed=0, scored=False
    )
    assert len(pass_stats) > 3 and pass_stats[0][0] == 2
    # Allow three tables for the split points, three for the latest passes, and two per completed fit.
    assert all(
        n_jobs <= 12 and n_tables <= 6 + 2 * (2 - n_running)
        for n_running, n_jobs, n_tables in pass_stats
    )


def test_text_centres_are_computed_by_distributed_passes(
    spark, sample_dir, monkeypatch
):
    vocabulary = entities.fit_startup_vocabulary(spark, sample_dir).numbered()
    (vectors_df,) = vocabulary.stored_vectors(
        entities.startup_documents(spark, sample_dir)
    )
    original_choose_seeds = lloyd.choose_seeds
    seeds = []

    def spy_choose_seeds(*args):
        seeds.append(original_choose_seeds(*args))
        return seeds[-1]

    monkeypatch.setattr(lloyd, "choose_seeds", spy_choose_seeds)
    centres = sparse.fit(vectors_df, "startup_id", vocabulary.size, k=2, seed=0).centres
    assert len(seeds[-1][0]) < np.count_nonzero(centres.any(axis=0)) == vocabulary.size


def make_sparse_points(spark, values: np.ndarray):
    entries = [
        [{"term_index": int(i), "weight": float(row[i])} for i in np.flatnonzero(row)]
        for row in values
    ]
    schema = "identity bigint, point array<struct<term_index: bigint, weight: double>>"
    return local_table(spark, list(enumerate(entries)), schema)


@pytest.mark.parametrize("room", [0, cached_points.MAX_COLLECTED_VALUES])
def test_later_passes_collect_only_deltas_from_reassigned_points(
    spark, monkeypatch, room
):
    # Three shared terms determine the clusters; each point also has ten unique terms.
    values = np.hstack(
        [
            np.random.default_rng(0).random((400, 3)),
            np.repeat(np.eye(400), 10, axis=1) / 100,
        ]
    )
    df = make_sparse_points(spark, values)
    collected_bytes = []
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(result_df):
        arrow_table = original_to_arrow(result_df)
        collected_bytes.append(arrow_table.nbytes)
        return arrow_table

    monkeypatch.setattr(cached_points, "MAX_COLLECTED_VALUES", room)
    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    with cached_points.CachedPoints(df, SparseBlock, values.shape[1]) as points:
        tallies = points.tally([(values[:3], None)])
        for _ in range(3):
            tallies += points.tally([(tallies[-1].means, tallies[-1].centres)])
    for tally in tallies:
        labels = np.argmin(
            [np.square(values - centre).sum(axis=1) for centre in tally.centres], axis=0
        )
        assert np.allclose(
            tally.means,
            [values[labels == i].mean(axis=0) for i in range(3)],
            rtol=1e-12,
            atol=0,
        )
    assert tallies[-1].moved and sum(collected_bytes[1:]) < collected_bytes[0]


def test_dense_centre_matrix_is_not_broadcast(spark, monkeypatch):
    k, n_terms = 12, 120_000
    centres = np.repeat(np.eye(k), n_terms // k, axis=1) / 100
    df = make_sparse_points(spark, centres * (np.arange(n_terms) % 500 == 0))
    sc = spark.sparkContext
    broadcast_bytes = []
    original_broadcast = sc.broadcast

    def spy_broadcast(value):
        broadcast_bytes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(sc, "broadcast", spy_broadcast)
    with cached_points.CachedPoints(df, SparseBlock, n_terms) as points:
        (tally,) = points.tally([(centres, None)])
    labelled_df = sparse.TopicModel(centres).assign(df.toDF("id", "vector"), "id")
    assert sorted(labelled_df.drop("vector").collect()) == [(i, i) for i in range(k)]
    assert tally.sizes.tolist() == [1] * k and tally.costs == pytest.approx([0.998] * k)
    assert max(broadcast_bytes) < centres.nbytes / 5


def test_silhouette_matches_hand_computed_value(spark):
    values = [(0, [0.0]), (0, [1.0]), (1, [10.0]), (1, [11.0]), (2, [30.0])]
    scores_df = silhouette.silhouette_by_label(
        local_table(spark, values, "label int, point array<double>"), "label", 1
    )
    assert rows(scores_df)[2] == (2, 1, 0.0, pytest.approx(0.791960, abs=1e-6))


def test_coincident_clusters_score_zero_and_use_lowest_neighbour_label(spark):
    points_df = local_table(
        spark,
        [(label, [0.1]) for label in "aaabbc"],
        "label string, point array<double>",
    )
    scored_df = (
        silhouette.with_silhouettes(points_df, "label", 1).drop("point").distinct()
    )
    assert rows(scored_df) == [("a", 0.0, "b"), ("b", 0.0, "a"), ("c", 0.0, "a")]


def test_silhouettes_are_independent_of_label_page_size(
    spark, awkward_dir, monkeypatch
):
    expected = rows(clustering.silhouette_per_row(spark, awkward_dir))
    monkeypatch.setattr(silhouette, "MAX_PAGE_VALUES", 3 * 64)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert_same_rows(clustering.silhouette_per_row(spark, awkward_dir), expected)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
