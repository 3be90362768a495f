"""Jobs that run each corpus operator on its full input table in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from cohortkit.llm.byte_bpe import ByteBpeTokenizer
from cohortkit.llm.decontamination import BenchmarkIndex
from cohortkit.llm.documents import create_literal_table
from cohortkit.llm.exact_dedup import find_exact_duplicates
from cohortkit.llm.jaccard.join import JaccardJoin
from cohortkit.llm.jaccard.pruning import SimilarityConfig
from cohortkit.llm.language.identifier import LanguageIdentifier
from cohortkit.llm.license_notices import load_standard_notices
from cohortkit.llm.license_scan import LicenseScanner
from cohortkit.llm.line_dedup import TemplateTree, drop_recurring_lines
from cohortkit.llm.personal_data import find_pii_spans
from cohortkit.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from cohortkit.runtime import repartition_if_needed
from cohortkit.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# PII kinds that can be detected by format alone, without a context keyword.
COUNTED_KINDS = ("email", "ip", "card", "phone")


def default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteBpeTokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to the local path in ``TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return ByteBpeTokenizer.from_rank_file(spark, vocab_dir, RANK_FILE)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def without_boilerplate(
    spark: SparkSession, data_dir: str, min_documents: int = 3
) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    docs = repartition_if_needed(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )
    return drop_recurring_lines(docs, tree=TemplateTree(min_documents=min_documents))


def benchmark_leaks(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    """Report the benchmark items each document contains, either verbatim or with substituted values."""
    index = BenchmarkIndex.of(read_table(spark, data_dir, "benchmark"), window=window)
    return index.report(repartition_if_needed(read_table(spark, data_dir, "documents")))


def document_languages(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Predict every document's language, with a third of the documents held out to measure accuracy.

    Documents with a null id are never held out.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = repartition_if_needed(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = LanguageIdentifier.fit(
        docs.filter(~col("held_out")), max_examples=max_examples
    )
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the token count and SHA-256 digests of both results."""
    tokens = default_tokenizer(spark, tokenizer_dir).round_trip(
        col("text"), packed=True
    )
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", tokens.alias("tokens")).select(
        "doc_id",
        expr("octet_length(tokens.ids) DIV 4").alias("n_tokens"),
        sha2("tokens.ids", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def page_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page using (host, path, verdict) rules, following redirects and canonical links."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_literal_table(spark, rules, ["host", "path", "verdict"]),
    )


def document_licenses(
    spark: SparkSession, data_dir: str, min_containment: float = 0.8
) -> DataFrame:
    """List the licenses whose notices appear in each document."""
    scanner = LicenseScanner.of(
        load_standard_notices(spark), min_containment=min_containment
    )
    return scanner.report(
        repartition_if_needed(read_table(spark, data_dir, "documents"))
    )


def near_copy_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count the documents similar to it."""
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"))
    return JaccardJoin.of(docs, similarity=SimilarityConfig(threshold)).classes()


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in every document.

    ``spans`` lists every match as ``kind:start:end``. ``base_sha256`` is the digest of that list
    restricted to :data:`COUNTED_KINDS`.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    docs = repartition_if_needed(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", find_pii_spans(col("text")).alias("found")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )
