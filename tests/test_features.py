"""Tests for scaling, feature assembly and TF-IDF against hand-computed values or MLlib."""

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from cohortkit.functions.text import tokenize_letters
from cohortkit.functions.vectors import to_ml_vector
from cohortkit.operators.features import Scaler, assemble
from cohortkit.operators.term_sketches import (
    map_terms_to_buckets,
    find_frequent_terms,
    hash_term_frequencies,
)
from cohortkit.operators.tfidf import Vocabulary
from cohortkit.plans import features, text
from cohortkit.runtime import local_table
from cohortkit.sources.workspace import Workspace
from tests.brute_force import read_delivered_records
from tests.support import INF, NAN, assert_same_rows, rows, read_arrow_table


def make_corpus(spark, *texts):
    return local_table(spark, list(enumerate(texts)), "id int, text string")


def test_scalers_skip_incomplete_rows_and_scale_constant_columns_to_zero(spark):
    df = local_table(
        spark,
        [(1, 0.1), (2, 0.1), (3, 0.1), (None, 9.0), (9, NAN), (9, INF)],
        "a int, b double",
    )
    uncentred_df = Scaler.unit_deviation(df, ["a", "b"]).transform(df, ["a", "b"])
    assert_same_rows(uncentred_df, [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)])
    centred_df = Scaler.z_score(df, ["a", "b"]).transform(df, ["a", "b"])
    assert_same_rows(centred_df, [(-(1.5**0.5), 0.0), (0.0, 0.0), (1.5**0.5, 0.0)])


def test_strict_assembly_raises_only_on_missing_features(spark, awkward_dir):
    complete_df = local_table(spark, [(0, INF)], "a int, b double")
    assert assemble(complete_df, ["a", "b"], strict=True).first().features == [0.0, INF]
    with pytest.raises(Exception, match="missing feature"):
        features.assemble_features(spark, awkward_dir, strict=True).collect()


def test_category_encoding_matches_mllib_string_indexer(spark, sample_dir, output_dir):
    features.index_strings(spark, sample_dir, output_dir)
    encoded_df = Workspace.open(spark, output_dir).table("encoded")
    assert encoded_df.count() == read_arrow_table(sample_dir, "job_seekers").num_rows
    for name in ("city", "company_type"):
        indexer = StringIndexer(
            inputCol=name, outputCol="expected", handleInvalid="keep"
        )
        indexed_df = indexer.fit(encoded_df).transform(encoded_df)
        expected = when(col(name).isNotNull(), col("expected"))
        assert indexed_df.filter(~expected.eqNullSafe(col(f"{name}_index"))).isEmpty()


def test_tfidf_weights_match_hand_computed_values(spark):
    train_df = make_corpus(
        spark, "solar energy solar panels", "wind energy", "medical imaging"
    )
    vocabulary = Vocabulary.fit(train_df, tokenize_letters(col("text")))

    def collect_weights(docs_df):
        return rows(
            vocabulary.weights(docs_df).select("id", "term", F.round("weight", 6))
        )

    assert collect_weights(train_df)[:3] == [
        (0, "energy", 0.322002),
        (0, "panels", 0.423394),
        (0, "solar", 0.846789),
    ]
    unseen_df = make_corpus(spark, "solar cells", "medical energy", "poetry", None)
    assert collect_weights(unseen_df) == [
        (0, "solar", 1.0),
        (1, "energy", 0.605349),
        (1, "medical", 0.795961),
    ]
    vectors_df = (
        vocabulary.numbered().vectors(unseen_df).select("id", "vector.term_index")
    )
    assert rows(vectors_df) == [(0, [4]), (1, [0, 2]), (2, []), (3, [])]


def test_every_input_record_has_mllib_convertible_vector(
    spark, awkward_dir, output_dir
):
    weights = text.vectorize_corpora(spark, awkward_dir, output_dir).collect()
    workspace = Workspace.open(spark, output_dir)
    ml_vector_col = to_ml_vector(col("vector"), workspace.table("vocabulary").count())
    assert workspace.table("features").columns == ["line_id", "side", "vector", "terms"]
    vectors = dict(
        workspace.table("features").select("line_id", ml_vector_col).collect()
    )
    records = read_delivered_records(
        awkward_dir, "startups", 2, ";"
    ) | read_delivered_records(awkward_dir, "researchers", 3, ";")
    assert vectors.keys() == records.keys() > {row.line_id for row in weights}
    assert {vector.size for vector in vectors.values()} == {
        workspace.table("vocabulary").count()
    }
    assert sum(vector.numNonzeros() for vector in vectors.values()) == len(weights)
    assert all(vectors[row.line_id][row.term_index] == row.weight for row in weights)


def test_colliding_terms_share_hash_bucket_count(spark):
    hashed_df = hash_term_frequencies(
        make_corpus(spark, "aa bb aa", None), tokenize_letters(col("text")), n_buckets=1
    )
    assert rows(map_terms_to_buckets(hashed_df, n_buckets=1)) == [
        (0, "aa", 2, 0, 3),
        (0, "bb", 1, 0, 3),
    ]


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    term = (
        when(id_col % 20 == 0, "frequent")
        .when(id_col % 40 == 1, "rarer")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(100_000).select(term.alias("text"))
    ((top_term, count, total),) = find_frequent_terms(
        df, array("text"), min_share=0.05, error_share=0.02
    ).collect()
    assert (top_term, total) == ("frequent", 100_000) and abs(count - 5_000) <= 2_000
