"""Resumable end-to-end pipeline from raw faculty and startup files to matches."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from cohortkit.functions.missing import null_if_missing
from cohortkit.functions.text import tokenize_letters
from cohortkit.operators.impute import fill_null_strings
from cohortkit.operators.joins import LookupTable
from cohortkit.operators.kmeans import sparse
from cohortkit.operators.ordering import get_latest_per_key
from cohortkit.operators.profile import (
    compute_fingerprint,
    missing_counts,
    union_table_reports,
)
from cohortkit.operators.similarity.pruned import pruned_matches
from cohortkit.operators.tfidf import Vocabulary, documents, index_terms
from cohortkit.plans import entities
from cohortkit.plans.clustering import SWEEP_KS
from cohortkit.plans.topics import SEED
from cohortkit.runtime import run_concurrently, local_table
from cohortkit.sources.csv_multiline import MultilineDataset
from cohortkit.sources.csv_records import (
    filter_data_lines,
    rejected_lines,
    parse_text_records,
    with_declared_types,
)
from cohortkit.sources.layouts import FACULTY, STARTUPS
from cohortkit.sources.tables import read_delivery, read_stop_words
from cohortkit.sources.workspace import Workspace


def match_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ks: Sequence[int] = SWEEP_KS,
    n_matches: int = 3,
    current_year: int = entities.REPORTING_YEAR,
    seed: int = SEED,
) -> DataFrame:
    """Recommend faculty members for every delivered startup, starting from the raw files.

    The job reads, profiles and cleans both datasets, vectorises them with the startups' TF-IDF
    vocabulary, selects the k with the best silhouette score and assigns both datasets to clusters.
    It then finds each startup's exact top ``n_matches`` faculty members by similarity within its
    cluster. A faculty record may span several lines.

    Every stage is published to ``run-<digest>``, where the digest is a hash of the input and the
    settings. A rerun with both unchanged builds only the missing stages.
    """
    lines = filter_data_lines(
        read_delivery(spark, data_dir, FACULTY, STARTUPS), FACULTY, STARTUPS
    )
    stop_words = read_stop_words(spark, data_dir)
    run_key = json.dumps(
        [
            compute_fingerprint(lines),
            stop_words,
            list(ks),
            n_matches,
            current_year,
            seed,
        ]
    )
    run = Workspace(
        Workspace.open(spark, output_dir).folder
        / f"run-{hashlib.sha256(run_key.encode()).hexdigest()[:16]}"
    )

    faculty, startups = _read_and_clean(run, lines, current_year)

    analyzer = tokenize_letters(col("text"), stop_words)
    startup_docs = documents(startups, "description", "startup_line_id", "startup_name")
    faculty_docs = documents(
        faculty, "profile", "faculty_line_id", "faculty_id", "full_name"
    )
    vocabulary = Vocabulary.of(
        run.stage("vocabulary", lambda: index_terms(startup_docs, analyzer)), analyzer
    )
    startup_vectors, faculty_vectors = _run_stages(
        run,
        startup_vectors=lambda: vocabulary.vectors(startup_docs),
        faculty_vectors=lambda: vocabulary.vectors(faculty_docs),
    )

    centres = run.stage(
        "centres",
        lambda: _select_best_centres(run, startup_vectors, vocabulary.size, ks, seed),
    )
    model = sparse.TopicModel.from_table(centres, vocabulary.size)
    clustered_startups, clustered_faculty = _run_stages(
        run,
        startup_clusters=lambda: model.assign(startup_vectors, "startup_line_id"),
        faculty_clusters=lambda: model.assign(faculty_vectors, "faculty_line_id"),
    )
    return run.stage(
        "matches",
        lambda: _match_with_names(clustered_startups, clustered_faculty, n_matches),
    )


def _run_stages(run: Workspace, **builders: Callable[[], DataFrame]) -> list[DataFrame]:
    return run_concurrently(
        run.folder.spark,
        *(partial(run.stage, name, build) for name, build in builders.items()),
    )


def _read_and_clean(
    run: Workspace, lines: DataFrame, current_year: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned faculty and startups, keeping only the last record for each non-null ``faculty_id``."""
    scan_faculty = cache(lambda: MultilineDataset.scan(lines, FACULTY))
    raw_faculty = run.stage(
        "raw_faculty",
        lambda: scan_faculty()
        .records()
        .drop("n_lines")
        .withColumnRenamed("line_id", "faculty_line_id"),
    )
    raw_startups, _ = _run_stages(
        run,
        raw_startups=lambda: parse_text_records(lines, STARTUPS).withColumnRenamed(
            "line_id", "startup_line_id"
        ),
        rejected_lines=lambda: rejected_lines(lines, STARTUPS).unionByName(
            scan_faculty().rejected_lines()
        ),
    )

    def count_missing() -> DataFrame:
        return union_table_reports(
            {
                "faculty": missing_counts(raw_faculty),
                "startups": missing_counts(raw_startups),
            }
        )

    def prepare_faculty() -> DataFrame:
        # Build the profile text before imputation, because the placeholder says nothing about a person.
        profile_columns = [
            null_if_missing(raw_faculty.schema[name])
            for name in entities.FACULTY_PROFILE
        ]
        with_profile = with_declared_types(raw_faculty, FACULTY).withColumn(
            "profile", concat_ws(" ", *profile_columns)
        )
        cleaned = entities.clean_faculty(with_profile, current_year)
        has_id = col("faculty_id").isNotNull()
        return get_latest_per_key(
            cleaned.filter(has_id), "faculty_id", ["faculty_line_id"]
        ).union(cleaned.filter(~has_id))

    _, faculty = _run_stages(run, missing_counts=count_missing, faculty=prepare_faculty)
    return faculty, fill_null_strings(raw_startups)


def _select_best_centres(
    run: Workspace, vectors: DataFrame, n_terms: int, ks: Sequence[int], seed: int
) -> DataFrame:
    spark = vectors.sparkSession
    models = sparse.sweep(vectors, "startup_line_id", n_terms, ks, seed)
    silhouette_scores = [(k, model.silhouette) for k, model in models.items()]
    run.publish(
        "score_curve", local_table(spark, silhouette_scores, "k int, silhouette double")
    )
    return max(
        models.values(),
        key=lambda model: -1 if model.silhouette is None else model.silhouette,
    ).to_table(spark)


def _match_with_names(
    startups: DataFrame, faculty: DataFrame, n_matches: int
) -> DataFrame:
    matches = pruned_matches(
        startups, "startup_line_id", faculty, "faculty_line_id", n_matches, ["cluster"]
    )
    faculty_names = faculty.select(
        "faculty_line_id", "faculty_id", col("full_name").alias("researcher_name")
    )
    enriched = (
        LookupTable.of(faculty_names, ["faculty_line_id"])
        .attach(matches)
        .join(startups.drop("cluster"), "startup_line_id")
    )
    return enriched.select(
        "startup_line_id",
        "startup_name",
        "cluster",
        "match_rank",
        *faculty_names.columns,
        "similarity",
    )
