"""Detect benchmark items in documents, even if their numbers, names or units were changed.

Items and documents are both converted to templates, with a typed placeholder (slot) for each such
value. Every sliding window of a document's template is hash-joined with the item windows. Windows that
align a document with an item at the same offset form one match, which counts only if its slot bindings
are consistent: a value repeated in the item must map to a single value in the document, and distinct
names must remain distinct.

Names are detected by capitalisation, which may differ in a copy. The same join therefore also
compares the plain lowercase tokens, as a template without slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cohortkit.llm.documents import to_keyed_documents, join_results
from cohortkit.llm.sieve import join_with_index
from cohortkit.operators.joins import LookupTable
from cohortkit.runtime import ScratchTables, materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Lowercase units of currency, proportion, length, mass, volume and time.
UNITS = """
    $ € £ ¥ dollar dollars euro euros cent cents yen % percent ° degree degrees
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
""".split()

# Matches a word, a number with its separators, or a unit symbol.
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°]"

# Index of the template view without slots.
_PLAIN_VIEW = 1


@dataclass(frozen=True)
class BenchmarkIndex:
    """An index of a benchmark's template windows, reusable across corpora.

    ``windows`` holds the distinct window hashes for lookup; ``members`` holds every occurrence in an item.

    All methods treat null or empty text as clean and search text without truncation. Each row is
    evaluated on its own text, so null IDs, duplicate IDs and duplicate rows are safe. Only the ID and
    text columns are inspected. Empty input produces an empty result.
    """

    windows: LookupTable
    members: LookupTable
    window_sizes: Sequence[int]

    @classmethod
    def of(
        cls,
        items_df: DataFrame,
        id_column: str = "item_id",
        text_column: str = "text",
        *,
        window: int = 10,
        min_tokens: int = 5,
    ) -> BenchmarkIndex:
        """Index every sliding window of ``window`` tokens in the items. Shorter items are indexed whole.

        Items with fewer than ``min_tokens`` tokens, including nulls, are indistinguishable from ordinary
        text and are skipped, as are template windows that are mostly placeholders. A window shared by
        several items matches each of them. With an empty benchmark, every document is clean.
        """
        if not 1 <= min_tokens <= window:
            raise ValueError("min_tokens must be positive and at most the window")
        views_df = _build_template_views(
            to_keyed_documents(items_df, id_column, text_column)
        )
        window_size = least(size("values"), lit(window))
        views_df = views_df.filter(window_size >= min_tokens).withColumns(
            {"size": window_size, "slots": _extract_slots()}
        )
        slots = F.slice("slots", col("start") + 1, "size")
        member_columns = (
            col("key").alias("item"),
            col("start").alias("item_start"),
            slots.alias("slots"),
        )
        members_df = materialize(
            _explode_windows(views_df)
            .filter(2 * size(array_compact(slots)) <= col("size"))
            .select("window", "size", *member_columns)
            .distinct()
        )
        windows_df = materialize(members_df.select("window").distinct())
        sizes = sorted(
            row.size for row in members_df.select("size").distinct().collect()
        )
        return cls(
            LookupTable.of(windows_df, ["window"]),
            LookupTable.of(members_df.drop("size"), ["window"]),
            sizes or [window],
        )

    def matches(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row for each alignment between a document and a benchmark item.

        Each row has the document ID, ``item_id``, the token positions ``start`` and ``end`` (exclusive),
        the ``slots`` with their item and document values, and whether those bindings are ``consistent``.
        """
        matches_df = self._matches(
            self._hits(to_keyed_documents(docs_df, id_column, text_column))
        )
        return matches_df.select(
            col("key.id").alias(id_column),
            "item_id",
            "start",
            "end",
            "slots",
            "consistent",
        )

    def report(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the ID, ``contaminated`` flag, sorted ``item_ids`` and ``n_changed_slots`` for each input row.

        ``n_changed_slots`` is the maximum number of changed values in a consistent match, or 0 if all are verbatim.
        """
        keyed_df = to_keyed_documents(docs_df, id_column, text_column)
        num_changed_slots = size(
            F.filter("slots", lambda slot: slot["item_value"] != slot["value"])
        )
        contaminated_df = (
            self._matches(self._hits(keyed_df))
            .filter("consistent")
            .groupBy("key")
            .agg(
                sort_array(collect_set("item_id")).alias("item_ids"),
                F.max(num_changed_slots).alias("changed"),
            )
        )
        return (
            keyed_df.select("key")
            .join(contaminated_df, "key", "left")
            .select(
                col("key.id").alias(id_column),
                col("changed").isNotNull().alias("contaminated"),
                coalesce("item_ids", array()).alias("item_ids"),
                coalesce("changed", lit(0)).cast("long").alias("n_changed_slots"),
            )
        )

    def drop_contaminated(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Drop the rows that have a consistent match, preserving all input columns."""
        keyed_df = to_keyed_documents(docs_df, id_column, text_column)
        with ScratchTables() as scratch:
            hits_df = scratch.store(self._hits(keyed_df))
            # Matches without slots are always consistent, so these documents can skip the fan-out join to items.
            verbatim_df = (
                hits_df.filter(col("view") == _PLAIN_VIEW).select("key").distinct()
            )
            modified_df = (
                self._matches(hits_df.join(verbatim_df, "key", "anti"))
                .filter("consistent")
                .select("key")
                .distinct()
            )
            return join_results(
                keyed_df, verbatim_df.union(modified_df), "anti"
            ).select("row.*")

    def _hits(self, keyed_df: DataFrame) -> DataFrame:
        """Return one row per document window found in the index, regardless of how many items contain it."""
        views_df = _build_template_views(keyed_df).withColumn(
            "size", explode(lit(list(self.window_sizes)))
        )
        probes_df = _explode_windows(views_df).select(
            "key",
            "view",
            "start",
            "size",
            "window",
            F.slice("values", col("start") + 1, "size").alias("values"),
        )
        return join_with_index(self.windows, probes_df)

    def _matches(self, hits_df: DataFrame) -> DataFrame:
        bindings = array_compact(zip_with("slots", "values", _bind_slot))
        # Each group aligns with one item, so its size is bounded by that item's length.
        return (
            self.members.attach(hits_df, costly=True)
            .withColumn("slots", bindings)
            .groupBy(
                "key", "view", "item", (col("start") - col("item_start")).alias("shift")
            )
            .agg(
                F.min("start").alias("start"),
                F.max(col("start") + col("size")).alias("end"),
                sort_array(array_distinct(flatten(collect_set("slots")))).alias(
                    "slots"
                ),
            )
            .withColumns(
                {
                    "item_id": col("item.id"),
                    "consistent": _are_bindings_consistent(col("slots")),
                }
            )
        )


def _build_template_views(keyed_df: DataFrame) -> DataFrame:
    """Return two rows per text, each with its lowercase ``values``: one ``template`` with slots and one without.

    ``codes`` holds precomputed hashes of the template's tokens, so overlapping windows need not rehash the strings.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")

    def to_template_token(token: Column, value: Column) -> Column:
        is_name = (token != value) & (token != upper(token)) & ~value.isin(stop_words)
        is_number = F.ascii(value).between(ord("0"), ord("9"))
        return (
            when(is_number, NUMBER)
            .when(value.isin(UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(value)
        )

    templates = array(zip_with("tokens", "values", to_template_token), "values")
    return (
        keyed_df.select(
            "key", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0).alias("tokens")
        )
        .withColumn("values", transform("tokens", lambda token: lower(token)))
        .select("key", "values", posexplode(templates).alias("view", "template"))
        .withColumn("codes", transform("template", lambda token: xxhash64(token)))
    )


def _explode_windows(views_df: DataFrame) -> DataFrame:
    """Return one row per sliding window of ``size`` tokens, with its ``start`` and template hash."""
    last_start = size("codes") - col("size")
    return (
        views_df.withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn(
            "window", xxhash64("view", F.slice("codes", col("start") + 1, "size"))
        )
        .drop("codes")
    )


def _extract_slots() -> Column:
    """Map each token to its slot (kind, value and distance from the value's first occurrence), or null for literals."""

    def build_slot(kind: Column, index: Column) -> Column:
        value = col("values")[index]
        distance_from_first = (index + 1 - array_position("values", value)).alias(
            "since_first"
        )
        return when(
            kind != value,
            struct(kind.alias("kind"), value.alias("value"), distance_from_first),
        )

    return transform("template", build_slot)


def _bind_slot(slot: Column, value: Column) -> Column:
    binding = struct(
        slot["kind"].alias("kind"),
        slot["value"].alias("item_value"),
        value.alias("value"),
    )
    return when(slot.isNotNull(), binding)


def _are_bindings_consistent(bindings: Column) -> Column:
    """Check that deduplicated bindings map each item value to one document value and keep distinct names distinct."""

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    name_bindings = F.filter(bindings, lambda slot: slot["kind"] == NAME)
    return all_distinct(bindings["item_value"]) & all_distinct(name_bindings["value"])
