"""Tests that sketch- and hash-based jobs stay within their error bounds on every set of input tables."""

import math
from collections import Counter, defaultdict

from cohortkit.plans import imputation, profiling, text
from cohortkit.sources.workspace import Workspace
from tests import brute_force as brute
from tests.support import read_arrow_table


def is_gap(value) -> bool:
    return value is None or value != value


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    faculty = read_arrow_table(data_dir, "faculty").to_pydict()
    result = profiling.approx_distinct_profile(spark, data_dir).collect()
    assert [row.column_name for row in result] == list(faculty)
    for name, n_present, estimate in result:
        strings = [str(value) for value in faculty[name] if value is not None]
        non_missing = [
            value for value in strings if value.strip(" ").lower() not in ("", "nan")
        ]
        assert n_present == len(non_missing)
        assert abs(estimate - len(set(non_missing))) <= 0.03 * len(set(non_missing))


def test_imputes_missing_values_with_approx_median(spark, data_dir):
    companies = brute.read_table_rows(data_dir, "companies")
    result = sorted(imputation.impute_median_approx(spark, data_dir).collect())
    for name, missing_flag in (
        ("growth_pct", "growth_missing"),
        ("previous_workers", "workers_missing"),
    ):
        non_missing = [row[name] for row in companies if not is_gap(row[name])]
        assert [row[missing_flag] for row in result] == [
            is_gap(row[name]) for row in companies
        ]
        assert [row[name] for row in result if not row[missing_flag]] == non_missing
        fill_values = {row[name] for row in result if row[missing_flag]}
        if not non_missing:
            assert all(map(is_gap, fill_values))
        elif fill_values:
            (median,) = fill_values
            assert median in non_missing
            assert sum(value < median for value in non_missing) <= 0.51 * len(
                non_missing
            )
            assert sum(value > median for value in non_missing) <= 0.51 * len(
                non_missing
            )


def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        term
        for doc_counts in brute.count_table_terms(data_dir, "researchers")
        for term in doc_counts.elements()
    )
    total = counts.total()
    result = text.approx_frequent_terms(spark, data_dir).collect()
    assert {term for term, count in counts.items() if count >= 0.005 * total} <= {
        row.term for row in result
    }
    for row in result:
        assert row.total_terms == total
        assert counts[row.term] >= 0.004 * total
        assert abs(row.approx_count - counts[row.term]) <= 0.001 * total


def test_hashing_tf_counts_match_published_vectors(spark, data_dir, output_dir):
    n_buckets = 262_144
    row_ids = [row["row_id"] for row in brute.read_table_rows(data_dir, "faculty")]
    profiles = dict(zip(row_ids, brute.count_profile_tokens(data_dir)))
    result = text.hashing_tf(spark, data_dir, output_dir).collect()
    expected_counts = [
        (row_id, *item)
        for row_id, token_counts in profiles.items()
        for item in token_counts.items()
    ]
    assert sorted(row[:3] for row in result) == sorted(expected_counts)

    buckets = {(row.token, row.bucket) for row in result}
    assert len(buckets) == len(dict(buckets))
    assert len({bucket for _, bucket in buckets}) >= 0.9 * n_buckets * (
        1 - math.exp(-len(buckets) / n_buckets)
    )

    bucket_counts = defaultdict(Counter)
    for row in result:
        bucket_counts[row.row_id][row.bucket] += row.token_count
    assert all(
        row.bucket_count == bucket_counts[row.row_id][row.bucket] for row in result
    )
    vectors = dict(
        Workspace.open(spark, output_dir)
        .table("features")
        .select("row_id", "features")
        .collect()
    )
    assert vectors.keys() == profiles.keys()
    for row_id, vector in vectors.items():
        assert (vector.size, dict(zip(vector.indices, vector.values))) == (
            n_buckets,
            bucket_counts[row_id],
        )
