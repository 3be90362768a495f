"""Tests that jobs return the same results on large-input code paths and produce the expected physical plans."""

import re

import pytest
from cohortkit.plans import (
    cleaning,
    clustering,
    features,
    imputation,
    ingest,
    lookups,
    profiling,
    text,
)
from tests.support import physical_plan


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(
    ingest.csv_scan_strings,
    ingest.csv_scan_typed,
    cleaning.entity_profiles,
    imputation.impute_by_type,
    imputation.impute_experience_years,
    features.scale_zscore,
    text.tokenize_words,
    clustering.attach_labels,
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, job):
    assert not re.search("Exchange|Python|Arrow", physical_plan(job(spark, sample_dir)))


@parametrize_jobs(
    profiling.profile_blank,
    profiling.approx_distinct_profile,
    imputation.compare_fill_methods,
)
def test_profiling_jobs_scan_input_once(spark, sample_dir, job):
    assert physical_plan(job(spark, sample_dir)).count("FileScan") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "PushedFilters: [In(faculty_id" in physical_plan(
        lookups.filter_by_keys(spark, sample_dir)
    )
    read_schema = (
        "ReadSchema: struct<row_id:bigint,start_year:string,years_of_experience:string>"
    )
    assert read_schema in physical_plan(
        imputation.impute_experience_years(spark, sample_dir)
    )


def test_tfidf_transform_shuffles_and_tokenizes_once(spark, sample_dir):
    plan = physical_plan(text.tfidf_transform(spark, sample_dir))
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("regexp_extract_all"),
    ) == (1, 1)


def test_vectorize_corpora_reads_weights_directly_from_vectors(spark, awkward_dir):
    assert not re.search(
        "Join|Exchange|json", physical_plan(text.vectorize_corpora(spark, awkward_dir))
    )
