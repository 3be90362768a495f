"""Tests for matching jobs with no fixed expected output, validated by brute force on every input dataset."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from cohortkit.plans import end_to_end
from cohortkit.sources.workspace import Workspace
from tests import brute_force as brute
from tests.support import LINES_SCHEMA, make_line_rows, rows


def ids(data_dir, table_name):
    return [
        row[f"{table_name[:-1]}_id"]
        for row in brute.read_table_rows(data_dir, table_name)
    ]


def vectors(data_dir, researcher_text, startups_table="startups"):
    corpus = brute.count_table_terms(data_dir, startups_table)
    return brute.tfidf(corpus, corpus), brute.tfidf(
        brute.count_table_terms(data_dir, "researchers", researcher_text), corpus
    )


def validate_and_get_labels(result_df, data_dir, startup_vectors, researcher_vectors):
    """Validate IDs, term counts and match counts, then return the startup and researcher cluster labels."""
    members = sorted(result_df.collect())
    rows_by_side = {
        side: [row for row in members if row.side == side]
        for side in ("startup", "researcher")
    }
    for side, other_side, points in (
        ("startup", "researcher", startup_vectors),
        ("researcher", "startup", researcher_vectors),
    ):
        match_counts = Counter(row.cluster for row in rows_by_side[other_side])
        assert [row.entity_id for row in rows_by_side[side]] == ids(
            data_dir, f"{side}s"
        )
        assert [row.n_terms for row in rows_by_side[side]] == np.count_nonzero(
            points, axis=1
        ).tolist()
        assert all(
            row.n_matches == match_counts[row.cluster] for row in rows_by_side[side]
        )
    return [
        np.array([row.cluster for row in side_rows], dtype=int)
        for side_rows in rows_by_side.values()
    ]


def similarities(data_dir):
    """Return the startup-researcher dot product matrix and a function mapping a pair to its (row, column) index."""
    startup_vectors, researcher_vectors = vectors(data_dir, "description")
    row_index = {key: i for i, key in enumerate(ids(data_dir, "startups"))}
    col_index = {key: i for i, key in enumerate(ids(data_dir, "researchers"))}
    return startup_vectors @ researcher_vectors.T, lambda pair: (
        row_index[pair.startup_id],
        col_index[pair.researcher_id],
    )


def test_pipeline_matches_faculty_within_startup_cluster(spark, data_dir, output_dir):
    matches = end_to_end.match_from_raw_files(spark, data_dir, output_dir).collect()
    (run_dir,) = Path(output_dir).iterdir()
    workspace = Workspace.open(spark, str(run_dir))
    startup_labels, faculty_labels = (
        dict(
            sorted(
                workspace.table(f"{side}_clusters")
                .select(f"{side}_line_id", "cluster")
                .collect()
            )
        )
        for side in ("startup", "faculty")
    )
    startup_records = brute.read_delivered_records(data_dir, "startups", 2, ";")
    faculty_records = brute.read_delivered_records(
        data_dir, "faculty", 13, multiline=True
    )
    assert list(startup_labels) == list(startup_records)

    def build_profile(record):
        return " ".join(
            record[i] for i in (2, 3, 6, 9) if record[i].strip(" ").lower() != "nan"
        )

    corpus = brute.count_description_terms(
        data_dir, [record[1] for record in startup_records.values()]
    )
    profiles = brute.count_description_terms(
        data_dir,
        [build_profile(faculty_records[line_id]) for line_id in faculty_labels],
    )
    startup_vectors = brute.tfidf(corpus, corpus)
    score_curve = sorted(workspace.table("score_curve").collect())
    best_k = max(
        score_curve, key=lambda row: -1 if row.silhouette is None else row.silhouette
    ).k
    brute.assert_is_kmeans(startup_vectors, list(startup_labels.values()), best_k)

    same_cluster = np.equal.outer(
        list(startup_labels.values()), list(faculty_labels.values())
    )
    similarity_matrix = startup_vectors @ brute.tfidf(profiles, corpus).T * same_cluster
    for match in matches:
        index = list(startup_labels).index(match.startup_line_id), list(
            faculty_labels
        ).index(match.faculty_line_id)
        assert 0 < match.similarity == pytest.approx(similarity_matrix[index])
        assert match.researcher_name == (
            faculty_records[match.faculty_line_id][1] or None
        )
    faculty_line_ids = list(faculty_labels)
    assert sorted(
        (match.startup_line_id, match.match_rank, match.faculty_line_id)
        for match in matches
    ) == [
        (startup_line_id, rank, faculty_line_ids[index])
        for startup_line_id, scores in zip(startup_labels, similarity_matrix)
        for rank, index in enumerate(np.argsort(-scores.round(9), kind="stable")[:3], 1)
        if scores[index] > 0
    ]


def test_pipeline_parses_multiline_record_and_keeps_literal_unknown(
    spark, data, output_dir
):
    faculty = [
        "header",
        '1,Ann,,,,,"unknown',
        'worlds",,,,,,',
        "2,Ben,,,,,,,,,,,",
        "3,too short",
        '4,"never closed',
    ]
    files = {"faculty/1": faculty, "startups/1": ["header", "Acme;the unknown"]}
    data.add_rows("csv_lines", LINES_SCHEMA, make_line_rows(files))
    matches_df = end_to_end.match_from_raw_files(spark, data.path, output_dir, ks=[2])
    assert rows(matches_df.select("startup_name", "researcher_name", "similarity")) == [
        ("Acme", "Ann", 1.0)
    ]
    rejected_df = Workspace.open(spark, str(next(Path(output_dir).iterdir()))).table(
        "rejected_lines"
    )
    assert rows(rejected_df.select("line_no", "reason")) == [
        (4, "wrong_width"),
        (5, "bad_quotes"),
    ]


def test_pipeline_resumes_without_rerunning_completed_stages(
    spark, awkward_dir, output_dir, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "pruned_matches", interrupt)
        end_to_end.match_from_raw_files(spark, awkward_dir, output_dir)
    completed_paths = set(Path(output_dir).glob("*/*/*"))

    resumed_rows = rows(end_to_end.match_from_raw_files(spark, awkward_dir, output_dir))
    assert [
        path.parent.name
        for path in set(Path(output_dir).glob("*/*/*")) - completed_paths
    ] == ["matches"]
    assert resumed_rows and resumed_rows == rows(
        end_to_end.match_from_raw_files(spark, awkward_dir)
    )
