"""Streaming jobs for newly listed researchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, inline, lit

from cohortkit.functions.text import term_counts
from cohortkit.operators.similarity.exact import InvertedIndex
from cohortkit.operators.similarity.ranking import best_matches
from cohortkit.operators.tfidf import (
    Vocabulary,
    documents,
    inverse_document_frequency,
    compute_term_statistics,
)
from cohortkit.plans import entities
from cohortkit.sources.tables import stream_table
from cohortkit.sources.workspace import Workspace
from cohortkit.streaming import sinks

# Added to every document, so its document frequency equals the document count. Real terms are never empty.
_DOC_COUNT_SENTINEL = ""


def _aggregate_term_statistics(rows: DataFrame) -> DataFrame:
    return rows.groupBy("term").agg(
        F.sum("doc_freq").alias("doc_freq"),
        F.sum("term_count").alias("term_count"),
        F.min("first_listed_at").alias("first_listed_at"),
    )


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the corpus term statistics in ``terms``, without refitting.

    Only counts are stored. IDF is computed on read, because each new document changes it for every term.
    """
    terms = array_append(
        entities.description_analyzer(spark, data_dir), _DOC_COUNT_SENTINEL
    )
    researchers_df = stream_table(
        spark, data_dir, "researchers", files_per_batch, spread=True
    )
    doc_terms = documents(researchers_df, "description", "listed_at").select(
        inline(term_counts(terms)),
        lit(1).alias("doc_freq"),
        col("listed_at").alias("first_listed_at"),
    )
    term_stats = sinks.upsert(
        doc_terms,
        Workspace.open(spark, output_dir),
        "terms",
        "term",
        _aggregate_term_statistics,
    )
    is_sentinel = col("term") == _DOC_COUNT_SENTINEL
    idf = inverse_document_frequency(
        term_stats.filter(is_sentinel).select("doc_freq").scalar(), col("doc_freq")
    )
    return term_stats.filter(~is_sentinel).select(
        "term", "doc_freq", "term_count", idf.alias("idf"), "first_listed_at"
    )


def stream_match_researchers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match each incoming researcher to the most similar new startup and append the result to ``matches``.

    The first run saves the startups' ``vocabulary`` and the new startups' TF-IDF weights (``pitches``) for
    reuse by later runs. A researcher who shares no term with any new startup gets a row with a null match.
    """
    workspace = Workspace.open(spark, output_dir)
    analyzer = entities.description_analyzer(spark, data_dir)
    startups = entities.startup_documents(spark, data_dir)
    vocabulary = Vocabulary.of(
        workspace.stage(
            "vocabulary", lambda: compute_term_statistics(startups, analyzer)
        ),
        analyzer,
    )
    weights = workspace.stage(
        "pitches",
        lambda: vocabulary.weights(
            entities.read_new_startup_documents(spark, data_dir)
        ),
    )
    index = InvertedIndex.of(weights, "new_startup_id")

    def match_batch(batch_df: DataFrame) -> DataFrame:
        scores = index.similarities(vocabulary.weights(batch_df), "researcher_id")
        matches = best_matches(scores, "researcher_id", "new_startup_id", 1)
        return batch_df.join(matches, "researcher_id", "left").select(
            "researcher_id", "new_startup_id", "similarity"
        )

    docs = documents(
        stream_table(spark, data_dir, "researchers", files_per_batch),
        "research_area",
        "researcher_id",
    )
    return sinks.append_results(docs, workspace, "matches", match_batch)
