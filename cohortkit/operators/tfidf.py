"""TF-IDF with a table-backed vocabulary, so there is no limit on vocabulary size.

*Documents* are DataFrames with a ``text`` column. The other columns must form a unique key and
are passed through to the output. An *analyzer* is an expression that tokenises ``text`` into an array
of terms, including duplicates. Terms are counted within each row, so as long as the vocabulary is
small enough to broadcast, computing weights for a corpus takes a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    inline,
    lit,
    log,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from cohortkit.functions.columns import named
from cohortkit.functions.text import term_counts
from cohortkit.functions.vectors import make_sparse_entry, unit_length
from cohortkit.operators.joins import LookupTable
from cohortkit.operators.ordering import with_row_position
from cohortkit.operators.profile import row_count
from cohortkit.runtime import (
    ScratchTables,
    run_concurrently,
    materialize,
    repartition_by_keys,
    repartition_if_needed,
)


def documents(df: DataFrame, text: Column | str, *keys: Column | str) -> DataFrame:
    """Project a DataFrame to the document format: key columns and ``text``."""
    return df.select(
        *keys, (named(text) if isinstance(text, str) else text).alias("text")
    )


def inverse_document_frequency(
    n_documents: Column, doc_freq: Column, offset: float = 1.0
) -> Column:
    """Compute ``ln((1 + N) / (1 + df)) + offset``. With offset 0, a term in every document has zero weight."""
    return log((n_documents + 1) / (doc_freq + 1)) + offset


def compute_term_statistics(
    docs: DataFrame, analyzer: Column, idf_offset: float = 1.0
) -> DataFrame:
    """Compute ``doc_freq`` and ``idf`` for each ``term``. Documents without terms count toward N."""
    return (
        repartition_if_needed(docs.select("text"))
        .select(explode(array_distinct(analyzer)).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("doc_freq"))
        .withColumn(
            "idf",
            inverse_document_frequency(
                row_count(docs).scalar(), col("doc_freq"), idf_offset
            ),
        )
    )


def index_terms(
    docs: DataFrame, analyzer: Column, idf_offset: float = 1.0
) -> DataFrame:
    """Return the output of :func:`compute_term_statistics` with a zero-based, alphabetical ``term_index``."""
    statistics = materialize(compute_term_statistics(docs, analyzer, idf_offset))
    return with_row_position(statistics, ["term"], "term_index").select(
        "term", "term_index", "doc_freq", "idf"
    )


def _key_columns(docs: DataFrame) -> list[Column]:
    return [named(name) for name in docs.columns if name != "text"]


def _raw_weight() -> Column:
    return col("term_count") * col("idf")


@dataclass(frozen=True)
class Vocabulary:
    """Fitted term statistics that can be applied to the training corpus or any other corpus."""

    terms: LookupTable
    counts: Column
    """Expression that extracts terms and their counts from the ``text`` column."""

    @classmethod
    def of(cls, term_stats: DataFrame, analyzer: Column) -> Vocabulary:
        """Build a vocabulary from the stored output of :func:`compute_term_statistics` or :func:`index_terms`."""
        frequencies = term_stats.select("term", col("doc_freq").alias("count"))
        return cls(
            LookupTable.of(term_stats.drop("doc_freq"), ["term"], frequencies),
            term_counts(analyzer),
        )

    @classmethod
    def fit(
        cls, docs: DataFrame, analyzer: Column, idf_offset: float = 1.0
    ) -> Vocabulary:
        """Fit a vocabulary on a corpus."""
        return cls.of(
            materialize(compute_term_statistics(docs, analyzer, idf_offset)), analyzer
        )

    def numbered(self) -> Vocabulary:
        """Return the vocabulary with an alphabetical ``term_index``, which is required to build vectors."""
        if "term_index" in self.terms.table.columns:
            return self
        table = materialize(
            with_row_position(
                self.terms.table, ["term"], "term_index", n_rows=self.size
            )
        )
        n_bytes = (
            self.terms.n_bytes + 8 * self.size
        )  # The index adds one bigint per term.
        return replace(self, terms=replace(self.terms, table=table, n_bytes=n_bytes))

    @property
    def size(self) -> int:
        return self.terms.n_rows

    def _entries(self, docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Explode documents into one row per term, with a null ``idf`` for out-of-vocabulary terms.

        Empty text yields one row. The passthrough columns in ``carry`` are null except in a document's first row.
        """
        keys = _key_columns(docs.drop(*carry))
        # A broadcast join preserves partitioning by document, which avoids shuffling the exploded rows later.
        partitioned = (
            repartition_by_keys(docs, *keys)
            if self.terms.is_small
            else repartition_if_needed(docs)
        )
        passthrough = [
            when(coalesce("_at", lit(0)) == 0, named(name)).alias(name)
            for name in carry
        ]
        entries = partitioned.select(
            "*", posexplode_outer(self.counts).alias("_at", "_entry")
        )
        return self.terms.attach(
            entries.select(*keys, *passthrough, "_entry.*"), "left", costly=True
        )

    def raw_weights(self, docs: DataFrame) -> DataFrame:
        """Return ``term_count``, ``idf`` and their product, ``weight``, per document and in-vocabulary ``term``."""
        known_terms = self.terms.attach(
            repartition_if_needed(docs).select(
                *_key_columns(docs), inline(self.counts)
            ),
            costly=True,
        )
        return known_terms.select(
            *_key_columns(docs),
            "term",
            "term_count",
            "idf",
            _raw_weight().alias("weight"),
        )

    def weights(self, docs: DataFrame) -> DataFrame:
        """Return ``term_count`` and the L2-normalised ``weight`` per document and in-vocabulary ``term``."""
        weight = _raw_weight()
        norm = sqrt(
            F.sum(weight * weight).over(Window.partitionBy(*_key_columns(docs)))
        )
        known_terms = self._entries(docs).filter(col("idf") > 0)
        return known_terms.select(
            *_key_columns(docs), "term", "term_count", (weight / norm).alias("weight")
        )

    def vectors(
        self,
        docs: DataFrame,
        *,
        carry: Sequence[str] = (),
        spelled: bool = False,
        scaled: bool = True,
    ) -> DataFrame:
        """Return each document with its sparse L2-normalised ``vector``, empty if no term has a weight.

        Columns in ``carry`` are passed through without being part of the grouping key, so they may be large.
        If ``spelled`` is true, a ``terms`` array lists the term for each vector entry. If ``scaled`` is false,
        normalisation is left to the caller; raw weights repeat across documents, so they compress well.
        """
        entry = make_sparse_entry(col("term_index"), _raw_weight())
        nonzero_entry = when(
            col("idf") > 0, entry.withField("term", col("term")) if spelled else entry
        )
        passthrough = [
            first(named(name), ignorenulls=True).alias(name) for name in carry
        ]
        by_document = self._entries(docs, carry).groupBy(
            *_key_columns(docs.drop(*carry))
        )
        raw_vectors = by_document.agg(
            *passthrough, sort_array(collect_list(nonzero_entry)).alias("vector")
        )
        raw_vectors = (
            raw_vectors.withColumn("terms", col("vector.term"))
            if spelled
            else raw_vectors
        )
        return (
            raw_vectors.withColumn("vector", unit_length(col("vector")))
            if scaled
            else raw_vectors
        )

    def stored_vectors(
        self,
        *corpora: DataFrame,
        scaled: bool = True,
        scratch: ScratchTables | None = None,
    ) -> list[DataFrame]:
        """Materialize the :meth:`vectors` of each corpus for reuse by downstream steps.

        The tables are retained for the lifetime of ``scratch``, or until the application ends if it is omitted.
        """
        store = (scratch or ScratchTables()).store
        actions = (
            partial(store, self.vectors(docs, scaled=scaled), compression="zstd")
            for docs in corpora
        )
        return run_concurrently(corpora[0].sparkSession, *actions)

    def matrix(self, docs: DataFrame, terms: Sequence[str]) -> DataFrame:
        """Build a document-term matrix of L2-normalised weights, with a column for each of ``terms`` (0 if absent)."""
        weight = _raw_weight()
        norm = sqrt(F.sum(weight * weight))

        def compute_weight(term: str) -> Column:
            return coalesce(
                try_divide(F.sum(when(col("term") == term, weight)), norm), lit(0.0)
            )

        return (
            self._entries(docs)
            .groupBy(*_key_columns(docs))
            .agg(*(compute_weight(term).alias(term) for term in terms))
        )

    def coverage(self, docs: DataFrame) -> DataFrame:
        """Return each document's fraction of in-vocabulary terms and its most frequent out-of-vocabulary term."""
        count = coalesce("term_count", lit(0))
        is_known = col("idf").isNotNull()
        top_unknown = F.min(when(~is_known, struct((-count).alias("rarity"), "term")))
        n_terms = F.sum(count)
        n_known = F.sum(when(is_known, count).otherwise(0))
        return (
            self._entries(docs)
            .groupBy(*_key_columns(docs))
            .agg(
                n_terms.alias("n_terms"),
                n_known.alias("n_known"),
                try_divide(n_known, n_terms).alias("coverage"),
                top_unknown["term"].alias("top_unknown"),
            )
        )
