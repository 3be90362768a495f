"""Train a language identifier on labeled documents and apply it to a corpus.

Document frequencies are computed over all labeled rows. The regression is fitted on a bounded sample
by training shards in parallel and averaging their weights. Inference is a single pass with no
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    exp,
    get,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cohortkit.functions.columns import let, named, deterministic_uniform
from cohortkit.llm.documents import unpack_rows
from cohortkit.llm.language.features import (
    N_BUCKETS,
    count_document_frequencies,
    compute_tfidf,
)
from cohortkit.llm.language.regression import FtrlOptimiser, fit_temperature
from cohortkit.runtime import ScratchTables

UNDETERMINED = "und"
MAX_LANGUAGES = 256
EXAMPLES_PER_SHARD = 2_500

# Fraction of the sample held out for temperature scaling. Languages with few texts need them all for training.
CALIBRATION_FRACTION = 0.15
MIN_TEXTS_TO_CALIBRATE = 20


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """A fitted model with ``weights`` indexed by n-gram bucket and language. Its size is independent of corpus size."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_column: str = "lang",
        text_column: str = "text",
        *,
        max_examples: int = 20_000,
        optimiser: FtrlOptimiser = FtrlOptimiser(),
    ) -> LanguageIdentifier:
        """Train on the rows that have a non-null label and at least one letter in their text.

        The regression uses up to roughly ``max_examples`` untruncated texts, with an equal quota per
        language. Texts are sampled by hash and deduplicated, so neither partitioning nor duplicates
        affect the sample. If no rows qualify, the returned model has no languages.
        """
        text, label = col("text"), col("label")
        labeled_docs = docs.select(
            named(text_column).alias("text"),
            named(label_column).cast("string").alias("label"),
        )
        labeled_docs = labeled_docs.filter(label.isNotNull() & _has_letter(text))
        label_counts = labeled_docs.groupBy(label).agg(
            count("*").alias("rows"), approx_count_distinct(text).alias("texts")
        )
        label_stats = sorted(label_counts.take(MAX_LANGUAGES + 1))
        if len(label_stats) > MAX_LANGUAGES:
            raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
        if not label_stats:
            return cls(
                (), np.ones(N_BUCKETS, np.float32), np.zeros((N_BUCKETS, 0), np.float32)
            )

        languages = [row.label for row in label_stats]
        label_index = (array_position(lit(languages), label) - 1).cast("int")
        labeled_docs = labeled_docs.withColumns(
            {"text": make_valid_utf8(text), "label": label_index}
        )
        idf = _compute_idf(labeled_docs, sum(row.rows for row in label_stats))
        n_texts = lit([row.texts for row in label_stats])[label]
        is_calibration = (n_texts >= MIN_TEXTS_TO_CALIBRATE) & (
            deterministic_uniform(text, "calibration") < CALIBRATION_FRACTION
        )
        with ScratchTables() as scratch:
            sampled_docs = labeled_docs.filter(
                deterministic_uniform(text, "sample") * n_texts
                < max_examples / len(languages)
            )
            examples = scratch.store(
                sampled_docs.distinct().withColumn("calibrates", is_calibration)
            )
            weights = _fit_averaged_weights(
                examples.filter("NOT calibrates"), idf, len(languages), optimiser
            )
            return cls(tuple(languages), idf, weights)._calibrated(
                examples.filter("calibrates")
            )

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its calibrated probability ``score``, based only on each row's full text.

        Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
        languages. Ties are broken alphabetically by language. Duplicate rows get identical results.
        Existing ``lang_pred`` and ``score`` columns are overwritten; other columns pass through. Empty
        input produces an empty result.
        """
        predictions = self._with_guess(docs, text_column)
        return unpack_rows(
            predictions,
            {"lang_pred": col("guess.language"), "score": col("guess.score")},
        )

    def drop_rejected(
        self,
        docs: DataFrame,
        text_column: str = "text",
        *,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (any by default) with a score of at least ``min_score``."""
        allowed_languages = list(self.languages if languages is None else languages)
        is_accepted = let(
            col("guess"),
            lambda pred: pred["language"].isin(allowed_languages)
            & (pred["score"] >= min_score),
        )
        return self._with_guess(docs, text_column).filter(is_accepted).select("row.*")

    def _with_guess(self, docs: DataFrame, text_column: str) -> DataFrame:
        def to_prediction(logits: Column) -> Column:
            max_logit = array_max(logits)
            language = get(
                lit(list(self.languages)),
                (array_position(logits, max_logit) - 1).cast("int"),
            )
            sum_exp = aggregate(
                logits,
                lit(0.0),
                lambda acc, logit: acc + exp((logit - max_logit) / self.temperature),
            )
            return struct(
                coalesce(language, lit(UNDETERMINED)).alias("language"),
                coalesce(try_divide(lit(1.0), sum_exp), lit(0.0)).alias("score"),
            )

        return docs.select(
            struct("*").alias("row"),
            let(self._logits(named(text_column)), to_prediction).alias("guess"),
        )

    def _logits(self, text: Column) -> Column:
        """Return one logit per language, or an empty array for a text without letters."""
        idf, weights = self.idf, self.weights

        def compute_logits(value: str | None) -> list[float]:
            if value is None:
                return []
            buckets, tfidf = compute_tfidf(value, idf)
            return (tfidf @ weights.take(buckets, axis=0)).tolist()

        @arrow_udf("array<double>")
        def logits_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [compute_logits(value.as_py()) for value in texts],
                pa.list_(pa.float64()),
            )

        return logits_udf(when(_has_letter(text), make_valid_utf8(text)))

    def _calibrated(self, holdout: DataFrame) -> LanguageIdentifier:
        """Return a copy with the temperature fitted on ``holdout``. The sample size bounds the collect to the driver."""
        scored_rows = sorted(
            holdout.select("label", self._logits(col("text")).alias("logits")).collect()
        )
        logits = np.array([row.logits for row in scored_rows]).reshape(
            -1, len(self.languages)
        )
        return replace(
            self,
            temperature=fit_temperature(
                logits, np.array([row.label for row in scored_rows], int)
            ),
        )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _compute_idf(labeled_docs: DataFrame, n_rows: int) -> np.ndarray:
    def count_partition_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = count_document_frequencies(
            text.as_py() for batch in batches for text in batch["text"]
        )
        nonzero_indices = np.flatnonzero(frequencies)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": frequencies[nonzero_indices]}
        )

    partial_counts = labeled_docs.select("text").mapInArrow(
        count_partition_frequencies, "cell long, value long"
    )
    return (
        np.log((1 + n_rows) / (1 + _collect_cell_sums(partial_counts, N_BUCKETS))) + 1
    ).astype(np.float32)


def _fit_averaged_weights(
    examples: DataFrame, idf: np.ndarray, n_languages: int, optimiser: FtrlOptimiser
) -> np.ndarray:
    shape = (N_BUCKETS, n_languages)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        vectors = [compute_tfidf(text.as_py(), idf) for text in shard["text"]]
        weights = optimiser.fit(vectors, shard["label"].to_pylist(), shape).ravel()
        nonzero_indices = np.flatnonzero(weights)
        return pa.table({"cell": nonzero_indices, "value": weights[nonzero_indices]})

    n_shards = max(math.ceil(examples.count() / EXAMPLES_PER_SHARD), 1)
    hashed_examples = examples.withColumn("draw", xxhash64("text"))
    shards = hashed_examples.withColumn(
        "shard", pmod("draw", n_shards).cast("int")
    ).repartitionById(n_shards, "shard")
    shard_weights = shards.groupBy("shard").applyInArrow(
        train_shard, "cell long, value float"
    )
    return (
        (_collect_cell_sums(shard_weights, math.prod(shape)) / n_shards)
        .astype(np.float32)
        .reshape(shape)
    )


def _collect_cell_sums(cells: DataFrame, size: int) -> np.ndarray:
    """Sum ``value`` by ``cell`` index into a dense array of length ``size``, collecting at most ``size`` rows."""
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    dense = np.zeros(size)
    dense[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return dense
