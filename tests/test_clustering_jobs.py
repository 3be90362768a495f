"""Tests for randomly initialized clustering jobs, checked by brute force on every set of input tables."""

import csv
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from cohortkit.plans import clustering, topics
from cohortkit.sources.workspace import Workspace
from tests import brute_force as brute
from tests.brute_force import (
    CAREER_MEASURES,
    COMPANY_MEASURES,
    assert_is_kmeans,
    is_complete,
    matrix,
    scaled,
)
from tests.support import assert_same_rows, rows, read_arrow_table


def assert_centres_fit(points, centroids, cluster_sizes, k):
    """Assert that cluster sizes match nearest-centroid assignment and that updating centroids barely reduces SSE."""
    distances = brute.squared_distances(points, centroids)
    labels = distances.argmin(axis=1)
    assert_is_kmeans(points, labels, k)
    assert np.bincount(labels).tolist() == cluster_sizes
    assert (
        brute.within_cluster_sse(points, labels)
        >= 0.998 * distances.min(axis=1).sum() - 1e-9
    )
    return labels


def test_kmeans_assign_clusters_job_seekers_and_keeps_incomplete_rows(spark, data_dir):
    result = clustering.kmeans_assign(spark, data_dir).toArrow()
    features = ["city_development_index", "training_hours"]
    assert_same_rows(
        result.drop("prediction"),
        read_arrow_table(data_dir, "job_seekers").select(["enrollee_id", *features]),
    )
    points = matrix(result.to_pylist(), features)
    labels = matrix(result.to_pylist(), ["prediction"])
    complete_mask = is_complete(points)
    assert (is_complete(labels) == complete_mask).all()
    assert_is_kmeans(
        scaled(points[complete_mask], centred=False), labels[complete_mask, 0], 4
    )


def test_mixed_features_are_imputed_indexed_and_clustered(spark, data_dir):
    seekers = read_arrow_table(data_dir, "job_seekers").to_pydict()

    def index_labels(name):
        labels = [
            "Unknown" if not text or text.strip(" ").lower() == "nan" else text
            for text in seekers[name]
        ]
        counts = Counter(labels)
        labels_by_frequency = sorted(counts, key=lambda label: (-counts[label], label))
        return [labels_by_frequency.index(label) for label in labels]

    def impute_max(name):
        finite_values = {
            value for value in seekers[name] if value is not None and np.isfinite(value)
        }
        max_value = max(finite_values, default=0)
        return [
            value if value in finite_values else max_value for value in seekers[name]
        ]

    city_indices = [float(value) for value in impute_max("city_development_index")]
    columns = (
        index_labels("education_level"),
        index_labels("company_type"),
        city_indices,
        impute_max("training_hours"),
    )
    result = clustering.kmeans_mixed_features(spark, data_dir).toArrow()
    assert_same_rows(result.drop("cluster"), zip(seekers["enrollee_id"], *columns))
    points = matrix(result.to_pylist(), result.column_names[1:-1])
    assert_is_kmeans(scaled(points, centred=False), result["cluster"].to_pylist(), 3)


def test_sampled_fit_cost_is_within_tolerance_of_best_full_fit(spark, data_dir):
    careers = matrix(
        brute.read_table_rows(data_dir, "careers"), ["row_id", *CAREER_MEASURES]
    )
    careers = careers[is_complete(careers)]
    result = sorted(clustering.kmeans_sampled_fit(spark, data_dir).collect())
    assert [row.row_id for row in result] == careers[:, 0].tolist()
    if result:
        points = scaled(careers[:, 1:], centred=True)
        cost = brute.within_cluster_sse(
            points, np.array([row.cluster for row in result])
        )
        assert cost <= 1.1 * brute.best_kmeans_cost(points, 3)


def test_company_centroids_are_reported_in_scaled_and_original_units(spark, data_dir):
    companies = matrix(brute.read_table_rows(data_dir, "companies"), COMPANY_MEASURES)
    companies = companies[is_complete(companies)]
    result = clustering.cluster_centers(spark, data_dir).collect()
    assert bool(result) == bool(len(companies))
    if result:
        assert [row.feature for row in result[:4]] == COMPANY_MEASURES
        assert {row.n_points for row in result} == {len(companies)}
        centroids, unscaled = (
            matrix(result, [name]).reshape(-1, 4)
            for name in ("scaled_value", "original_value")
        )
        assert unscaled == pytest.approx(
            centroids * companies.std(axis=0) + companies.mean(axis=0)
        )
        assert_centres_fit(
            scaled(companies, centred=True),
            centroids,
            [row.n_members for row in result[::4]],
            3,
        )


def test_projection_returns_first_two_features_of_zipped_rows(spark, data_dir):
    careers = brute.read_table_rows(data_dir, "careers")
    companies = brute.read_table_rows(data_dir, "companies")
    zipped_rows = [career | company for career, company in zip(careers, companies)]
    features = matrix(zipped_rows, [*CAREER_MEASURES, "list_rank", *COMPANY_MEASURES])
    points = scaled(features[is_complete(features)], centred=True)
    result = sorted(clustering.cluster_projection(spark, data_dir).collect())
    assert [row.row_pos for row in result] == np.flatnonzero(
        is_complete(features)
    ).tolist()
    assert matrix(result, ["x", "y"]) == pytest.approx(points[:, :2], abs=1e-9)
    assert_is_kmeans(points, [row.cluster for row in result], 3)


def test_zipped_records_are_exported_clustered_and_labelled(
    spark, data_dir, output_dir
):
    careers = brute.read_delivered_records(data_dir, "careers", 10)
    companies = brute.read_delivered_records(data_dir, "companies", 13)
    pairs = zip(careers.values(), companies.values())
    raw_features = [
        [*career[3:9], *(company[i] for i in (0, 5, 8, 9, 10))]
        for career, company in pairs
    ]
    features = matrix(
        [list(map(brute.number, record)) for record in raw_features], range(11)
    )
    points = scaled(features[is_complete(features)], centred=True)

    result = sorted(clustering.zip_and_cluster(spark, data_dir, output_dir).collect())
    n_rows = max(len(careers), len(companies))
    padded_ids = [[*ids, *[None] * n_rows][:n_rows] for ids in (careers, companies)]
    assert [row[:3] for row in result] == list(zip(range(n_rows), *padded_ids))
    assert [row.row_pos for row in result if row.is_complete] == np.flatnonzero(
        is_complete(features)
    ).tolist()
    assert all((row.cluster is not None) == row.is_complete for row in result)
    labels = [row.cluster for row in result if row.is_complete]
    assert_is_kmeans(points, labels, 3)

    workspace = Workspace.open(spark, output_dir)
    labelled_df = workspace.table("labelled").orderBy("row_pos")
    exported_rows = []
    for part_file in sorted(Path(workspace.path("zipped_csv")).glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            exported_rows += csv.DictReader(file)
    assert all(
        len(record) == 23 and record.keys() < set(labelled_df.columns)
        for record in exported_rows
    )
    names = [
        (record["occupation"] or None, record["company_name"] or None)
        for record in exported_rows
    ]
    assert names == labelled_df.select("occupation", "company_name").collect()
    assert [
        row.cluster for row in sorted(workspace.table("scatter").collect())
    ] == labels
    assert workspace.table("centres").count() == 11 * len(set(labels))


def test_k_sweep_on_raw_job_seeker_records(spark, data_dir, output_dir):
    records = brute.read_delivered_records(data_dir, "job_seekers", 9).values()
    features = matrix([list(map(brute.number, record)) for record in records], [0, 2])
    points = scaled(features[is_complete(features)], centred=False)
    result = sorted(clustering.scale_and_sweep(spark, data_dir, output_dir).collect())

    workspace = Workspace.open(spark, output_dir)
    assert workspace.table("incomplete_records").count() == len(features) - len(points)
    silhouette_by_k = {
        row.k: row.silhouette for row in workspace.table("score_curve").collect()
    }
    assert sorted(silhouette_by_k) == [2, 3, 4, 5, 6, 7]
    assert {row.k for row in result} == (set(silhouette_by_k) if len(points) else set())
    for k in {row.k for row in result}:
        cluster_rows = [row for row in result if row.k == k]
        centroids = matrix(cluster_rows, ["center_enrollee", "center_index"])
        labels = assert_centres_fit(
            points, centroids, [row.n_members for row in cluster_rows], k
        )
        assert {(row.n_points, row.silhouette) for row in cluster_rows} == {
            (len(points), silhouette_by_k[k])
        }
        assert silhouette_by_k[k] == pytest.approx(
            brute.mean_silhouette(points, labels)
        )


def test_k_sweep_on_startup_text(spark, data_dir):
    corpus = brute.count_table_terms(data_dir, "startups")
    points = brute.tfidf(corpus, corpus)
    result = sorted(topics.text_k_sweep(spark, data_dir).collect())
    assert len(result) == 6 * len(points)
    for k in range(2, 8):
        labels = [row.cluster for row in result if row.k == k]
        assert_is_kmeans(points, labels, k)
        for score in {row.silhouette for row in result if row.k == k}:
            assert score == pytest.approx(brute.mean_silhouette(points, labels))


def test_topics_are_labelled_with_top_weighted_terms(spark, data_dir):
    corpus = brute.count_table_terms(data_dir, "startups")
    vocabulary = sorted(set().union(*corpus))
    result = sorted(topics.kmeans_text_topics(spark, data_dir).collect())
    assert [row.n_terms for row in result] == [len(counts) for counts in corpus]
    assert all(
        row.cluster is None and row.top_terms is None
        for row in result
        if not row.n_terms
    )

    points = brute.tfidf([counts for counts in corpus if counts], corpus)
    labels = np.array([row.cluster for row in result if row.n_terms])
    assert_is_kmeans(points, labels, 12)
    for cluster, topic_label in {
        (row.cluster, row.top_terms) for row in result if row.n_terms
    }:
        top_terms = sorted(
            zip(-points[labels == cluster].mean(axis=0).round(12), vocabulary)
        )[:5]
        assert topic_label == " ".join(term for weight, term in top_terms if weight)


def test_faculty_are_clustered_by_profile(spark, data_dir):
    corpus = brute.count_profile_tokens(data_dir)
    points = brute.tfidf(corpus, corpus, offset=0)
    result = sorted(topics.cluster_faculty_profiles(spark, data_dir).collect())
    assert [row[:2] for row in result] == rows(
        read_arrow_table(data_dir, "faculty").select(["row_id", "faculty_id"])
    )
    assert [row.n_tokens for row in result] == np.count_nonzero(points, axis=1).tolist()
    assert all((row.cluster is None) == (row.n_tokens == 0) for row in result)
    assert_is_kmeans(
        points[points.any(axis=1)], [row.cluster for row in result if row.n_tokens], 12
    )
