"""Detect license notices anywhere in a document using MinHash LSH.

Documents and notice templates are split into overlapping windows of word shingles. Each window is
MinHashed into band keys, and document windows are joined to templates on those keys. Only the
resulting candidates are verified exactly: the text span around the window must contain enough of the
template's shingles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortkit.functions.columns import let
from cohortkit.llm.documents import to_keyed_documents, null_to_empty, join_results
from cohortkit.llm.license_notices import CATEGORIES
from cohortkit.llm.sieve import join_with_index
from cohortkit.operators.joins import LookupTable
from cohortkit.runtime import materialize


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: windows of ``window`` shingles every ``stride`` words, with ``rows`` MinHash values per band.

    The number of bands is derived from the worst case. A text that contains a template shares at least
    one shingle with it, so some pair of their windows has a Jaccard similarity of at least
    ``1 / (2 * window - 1)``. The false negative probability for that pair is at most ``max_miss``.
    The defaults use small windows and one row per band because a notice may be a single shingle.
    """

    shingle_words: int = 3
    window: int = 4
    stride: int = 3
    rows: int = 1
    max_miss: float = 1e-3

    def __post_init__(self) -> None:
        if not (
            1 <= self.stride < self.window
            and min(self.shingle_words, self.rows) >= 1
            and 0 < self.max_miss < 1
        ):
            raise ValueError(
                "windows must overlap, sizes be positive and max_miss lie between 0 and 1"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.max_miss) / math.log1p(-((2 * self.window - 1) ** -self.rows))
        )


@dataclass(frozen=True)
class LicenseScanner:
    """Scans documents against a reusable index of license notice templates.

    Matching ignores case and punctuation. Null or empty texts never match, and long texts are not
    truncated. Each row is matched on its own text, so null ids, duplicate ids and duplicate rows are
    safe. Only the id and text columns are read. Empty input produces an empty result.
    """

    templates: LookupTable
    bands: LookupTable
    banding: LshConfig
    min_containment: float

    @classmethod
    def of(
        cls,
        notices: DataFrame,
        *,
        banding: LshConfig = LshConfig(),
        min_containment: float = 0.8,
    ) -> LicenseScanner:
        """Index a DataFrame of ``license``, ``category`` and ``text``. Texts shorter than a shingle are ignored."""
        templates = materialize(
            notices.select(
                "license",
                "category",
                _tokenize(null_to_empty(col("text"))).alias("words"),
            )
            .filter(F.size("words") >= banding.shingle_words)
            .distinct()
            .withColumns(
                {
                    "template": xxhash64("license", "category", "words"),
                    "length": F.size("words"),
                }
            )
        )
        last_start = greatest(
            col("length") - banding.shingle_words - banding.window + 1, lit(0)
        )
        windows = templates.withColumn("start", explode(sequence(lit(0), last_start)))
        bands = materialize(
            _with_band_keys(windows, banding)
            .select("band_key", "template", "length")
            .distinct()
        )
        shingles = array_distinct(
            _build_shingles(col("words"), banding.shingle_words)
        ).alias("shingles")
        return cls(
            LookupTable.of(
                templates.select("template", "license", "category", shingles),
                ["template"],
            ),
            LookupTable.of(bands, ["band_key"]),
            banding,
            min_containment,
        )

    def matches(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the best match per document and license, breaking ties by earliest position.

        Output columns are the id, ``license``, ``category``, ``containment`` and the zero-based ``first_word``.
        """
        best_matches = self._matches(to_keyed_documents(docs, id_column, text_column))
        return best_matches.select(
            col("key.id").alias(id_column),
            "license",
            "category",
            "containment",
            "first_word",
        )

    def report(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, sorted ``licenses``, most restrictive ``category`` and highest ``containment``.

        The last two are null for rows with no match. Custom categories rank as most restrictive.
        """
        keyed_docs = to_keyed_documents(docs, id_column, text_column)
        category_rank = array_position(lit(list(CATEGORIES)), col("category"))
        match_summary = (
            self._matches(keyed_docs)
            .groupBy("key")
            .agg(
                sort_array(collect_set("license")).alias("licenses"),
                max_by(
                    "category", struct(category_rank == 0, category_rank, "category")
                ).alias("category"),
                F.max("containment").alias("containment"),
            )
        )
        licenses = coalesce("licenses", array()).alias("licenses")
        joined = keyed_docs.select("key").join(match_summary, "key", "left")
        return joined.select(
            col("key.id").alias(id_column), licenses, "category", "containment"
        )

    def _candidates(self, keyed_docs: DataFrame) -> DataFrame:
        """Return each document's candidate word spans as ``stretches``, omitting documents with none.

        A text is divided into blocks of the template length plus one window. A span covers the block of a
        colliding window and both adjacent blocks, so it contains the whole notice regardless of its offset.
        """
        banding = self.banding
        last_start = F.size("words") - banding.shingle_words
        starts = when(
            last_start >= 0, sequence(lit(0), last_start, lit(banding.stride))
        )
        windows = keyed_docs.select(
            "key", _tokenize(col("text")).alias("words")
        ).withColumn("start", explode(starts))
        block_size = col("length") + banding.window
        block_start = col("start") - col("start") % block_size
        span = struct(
            "template",
            greatest(block_start - block_size, lit(0)).alias("begin"),
            (block_start + 2 * block_size).alias("end"),
        )
        collisions = join_with_index(
            self.bands,
            _with_band_keys(windows, banding).select("key", "start", "band_key"),
        )
        return collisions.groupBy("key").agg(collect_set(span).alias("stretches"))

    def _matches(self, keyed_docs: DataFrame) -> DataFrame:
        def extract_spans(words: Column) -> Column:
            def with_words(span: Column) -> Column:
                begin, end = span["begin"], span["end"]
                return span.withField("words", F.slice(words, begin + 1, end - begin))

            return transform("stretches", with_words)

        candidate_docs = join_results(keyed_docs, self._candidates(keyed_docs), "inner")
        candidate_spans = candidate_docs.select(
            "key", inline(let(_tokenize(col("text")), extract_spans))
        )
        containment = F.size("shared") / F.size("shingles")
        first_word = col("begin") + array_position("seen", get("shared", 0)) - 1
        return (
            self.templates.attach(candidate_spans, costly=True)
            .withColumn(
                "seen", _build_shingles(col("words"), self.banding.shingle_words)
            )
            .withColumn("shared", array_intersect("seen", "shingles"))
            .groupBy("key", "license", "category")
            .agg(
                F.max(
                    struct(
                        containment.alias("containment"),
                        (-first_word).alias("earliness"),
                    )
                ).alias("best")
            )
            .filter(col("best.containment") >= self.min_containment)
            .select(
                "key",
                "license",
                "category",
                "best.containment",
                (-col("best.earliness")).alias("first_word"),
            )
        )


def _tokenize(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0), lambda word: lower(word)
    )


def _build_shingles(words: Column, size: int) -> Column:
    """Return all shingles of ``size`` words as strings. The array must contain at least ``size`` words."""
    starts = sequence(lit(1), F.size(words) - size + 1)
    return transform(starts, lambda start: array_join(F.slice(words, start, size), " "))


def _with_band_keys(windows: DataFrame, banding: LshConfig) -> DataFrame:
    """Explode the window at ``start`` into one row per LSH band and add its ``band_key``.

    Only scalar expressions are used, so the exploded rows stay within whole-stage codegen. A window that
    extends past the last word repeats the final shingle, which does not change its MinHash values.
    """
    shingle_hashes = {}
    for offset in range(banding.window):
        shingle_start = least(
            col("start") + offset, F.size("words") - banding.shingle_words
        )
        shingle_hashes[f"shingle{offset}"] = xxhash64(
            *(col("words")[shingle_start + i] for i in range(banding.shingle_words))
        )
    base_seed = col("band") * banding.rows
    minhashes = [
        least(*(xxhash64(base_seed + row, name) for name in shingle_hashes))
        for row in range(banding.rows)
    ]
    return (
        windows.withColumns(shingle_hashes)
        .withColumn("band", explode(lit(list(range(banding.bands)))))
        .withColumn("band_key", xxhash64(*minhashes))
    )
