"""Jobs that tokenize descriptions and profiles, fit vocabularies and build feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, size

from cohortkit.functions.text import (
    normalize,
    split_on_whitespace,
    remove_stop_words,
    words,
)
from cohortkit.operators.term_sketches import (
    N_BUCKETS,
    map_terms_to_buckets,
    find_frequent_terms,
    hash_term_frequencies,
)
from cohortkit.operators.tfidf import Vocabulary, documents, index_terms
from cohortkit.plans import entities
from cohortkit.sources.csv_records import rejected_lines, parse_text_records
from cohortkit.sources.layouts import RESEARCHERS, STARTUPS
from cohortkit.sources.tables import read_delivery, read_stop_words
from cohortkit.sources.workspace import Workspace

MATRIX_TERMS = (
    "battery",
    "clinical",
    "energy",
    "fieldwork",
    "genome",
    "health",
    "robot",
    "software",
)

_TOKEN_COLUMN_RENAMES = {"term": "token", "term_count": "token_count"}


def _read_all_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    startups = entities.startup_documents(spark, data_dir)
    researchers = entities.read_researcher_documents(spark, data_dir)
    return entities.union_entities(startups, researchers, "text")


def normalize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase all descriptions and remove everything except letters and whitespace."""
    return _read_all_descriptions(spark, data_dir).select(
        "side", "entity_id", normalize(col("text")).alias("clean_text")
    )


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize raw researcher descriptions into Unicode words and remove stop words."""
    tokenized = entities.read_researcher_documents(spark, data_dir).withColumn(
        "words", words(col("text"))
    )
    tokens = remove_stop_words(col("words"), read_stop_words(spark, data_dir))
    return tokenized.select(
        "researcher_id", size("words").alias("n_words"), tokens.alias("tokens")
    )


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split faculty profiles on whitespace, keeping punctuation, and return tokens with and without stop words."""
    profiles = entities.read_faculty_documents(spark, data_dir)
    tokenized = profiles.select(
        "row_id", split_on_whitespace(col("text")).alias("tokens")
    )
    return tokenized.withColumn(
        "kept_tokens",
        remove_stop_words(col("tokens"), read_stop_words(spark, data_dir)),
    )


def fit_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a vocabulary and its IDF weights on the startup descriptions. Publishes ``vocabulary``."""
    terms = index_terms(
        entities.startup_documents(spark, data_dir),
        entities.description_analyzer(spark, data_dir),
    )
    return Workspace.open(spark, output_dir).publish("vocabulary", terms)


def tfidf_fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF on the startup descriptions and return their term weights."""
    return entities.fit_startup_vocabulary(spark, data_dir).weights(
        entities.startup_documents(spark, data_dir)
    )


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for researcher descriptions using the startup vocabulary.

    Out-of-vocabulary terms are dropped before normalization.
    """
    return entities.fit_startup_vocabulary(spark, data_dir).weights(
        entities.read_researcher_documents(spark, data_dir)
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse TF-IDF vector for each startup and researcher, with terms indexed alphabetically."""
    vectors = (
        entities.fit_startup_vocabulary(spark, data_dir)
        .numbered()
        .vectors(_read_all_descriptions(spark, data_dir))
    )
    return vectors.selectExpr(
        "side",
        "entity_id",
        "vector.term_index AS term_indices",
        "vector.weight AS weights",
    )


def tfidf_matrix(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = MATRIX_TERMS
) -> DataFrame:
    """Build a document-term matrix for startups and researchers, with one column per given term."""
    return entities.fit_startup_vocabulary(spark, data_dir).matrix(
        _read_all_descriptions(spark, data_dir), terms
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the startup vocabulary's coverage of each researcher's text. Matching uses only covered terms."""
    return entities.fit_startup_vocabulary(spark, data_dir).coverage(
        entities.read_researcher_documents(spark, data_dir)
    )


def vectorize_corpora(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Vectorize the delivered startup and researcher records with TF-IDF fitted on the startups only.

    Publishes ``documents``, ``rejected_lines``, ``vocabulary`` and ``features``, which holds every
    record's sparse ``vector`` and its ``terms``; :func:`cohortkit.functions.vectors.to_ml_vector` converts
    a vector for MLlib. Returns the non-zero weights.
    """
    workspace = Workspace.open(spark, output_dir)
    lines = read_delivery(spark, data_dir, STARTUPS, RESEARCHERS)
    analyzer = entities.description_analyzer(spark, data_dir)
    startups, researchers = (
        documents(
            parse_text_records(lines, layout),
            "description",
            "line_id",
            lit(layout.dataset).alias("side"),
        )
        for layout in (STARTUPS, RESEARCHERS)
    )
    docs = workspace.publish_all(
        documents=startups.unionByName(researchers),
        rejected_lines=rejected_lines(lines, STARTUPS, RESEARCHERS),
    )["documents"]
    terms = workspace.publish(
        "vocabulary",
        index_terms(docs.filter(col("side") == STARTUPS.dataset), analyzer),
    )
    features = workspace.publish(
        "features", Vocabulary.of(terms, analyzer).vectors(docs, spelled=True)
    )
    weights = features.select("line_id", "side", inline(arrays_zip("terms", "vector")))
    return weights.select("line_id", "side", col("terms").alias("term"), "vector.*")


def hashing_tf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Compute term frequencies for faculty profiles with feature hashing, which needs no vocabulary.

    Publishes ``features``, an MLlib count vector for every row. Returns each token with its bucket.
    """
    docs = entities.read_faculty_documents(spark, data_dir)
    analyzer = entities.profile_analyzer(spark, data_dir)
    features = Workspace.open(spark, output_dir).publish(
        "features", hash_term_frequencies(docs, analyzer, n_buckets)
    )
    return map_terms_to_buckets(features, n_buckets).withColumnsRenamed(
        _TOKEN_COLUMN_RENAMES
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the token counts of faculty profiles by inverse document frequency, without normalization."""
    docs = entities.read_faculty_documents(spark, data_dir)
    vocabulary = Vocabulary.fit(
        docs, entities.profile_analyzer(spark, data_dir), idf_offset=0.0
    )
    return vocabulary.raw_weights(docs).withColumnsRenamed(_TOKEN_COLUMN_RENAMES)


def approx_frequent_terms(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    error_share: float = 0.001,
) -> DataFrame:
    """Estimate the most frequent terms in researcher descriptions, as candidate domain-specific stop words."""
    docs = entities.read_researcher_documents(spark, data_dir)
    analyzer = entities.description_analyzer(spark, data_dir)
    return find_frequent_terms(docs, analyzer, min_share, error_share)
