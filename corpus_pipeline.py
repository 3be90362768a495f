"""Convert raw documents to token ids: identify the language, deduplicate, decontaminate and tokenise.

Each stage takes the session, the previous stage's output and the data directory. All but the last only
filter rows and preserve the schema, including any extra columns. The first stage drops null and empty
texts and the second drops duplicate rows; null and duplicate ids pass through.
Texts are never truncated, and empty input produces empty output.

Stages that run Python UDFs reduce the session's Arrow batch size, unless it is already configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cohortkit.llm.decontamination import BenchmarkIndex
from cohortkit.llm.documents import null_to_empty
from cohortkit.llm.exact_dedup import drop_exact_duplicates
from cohortkit.llm.jaccard.join import JaccardJoin
from cohortkit.llm.jobs import default_tokenizer
from cohortkit.llm.language.identifier import LanguageIdentifier
from cohortkit.runtime import ScratchTables, repartition_if_needed
from cohortkit.sources.tables import read_table

# Minimum probability of the predicted language for a document to be kept.
MIN_LANGUAGE_SCORE = 0.65

# Spark's default batch size of 64 MB uses much more off-heap memory on every executor.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "2m"


def _use_small_batches(spark: SparkSession) -> None:
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` column and drop documents scoring below ``MIN_LANGUAGE_SCORE``.

    Texts with no letters are always dropped. If no document is labelled, all documents are dropped.
    """
    _use_small_batches(spark)
    docs = repartition_if_needed(docs)
    return LanguageIdentifier.fit(docs).drop_rejected(
        docs, min_score=MIN_LANGUAGE_SCORE
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    _use_small_batches(spark)
    return JaccardJoin.of(repartition_if_needed(docs)).drop_near_copies()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, verbatim or with substituted values."""
    return BenchmarkIndex.of(read_table(spark, sf_dir, "benchmark")).drop_contaminated(
        repartition_if_needed(docs)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding reproduces the text. Null text is encoded as an empty string.
    """
    _use_small_batches(spark)
    tokens = default_tokenizer(spark).round_trip(col("text"))
    return (
        repartition_if_needed(docs)
        .select("doc_id", "text", tokens.alias("tokens"))
        .select(
            "doc_id",
            col("tokens.ids").alias("token_ids"),
            size("tokens.ids").cast("long").alias("n_tokens"),
            (col("tokens.decoded") == null_to_empty(col("text")).cast("binary")).alias(
                "round_trip"
            ),
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is written as Parquet to the shared checkpoint directory and read back, so losing an executor
    does not trigger recomputation of earlier stages. A stage's output is deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with ScratchTables() as scratch:
        for _, stage in STAGES:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return scratch.keep(docs)
