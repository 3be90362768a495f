"""Remove boilerplate lines that match templates recurring across documents.

Lines are parsed with a fixed-depth tree, following He et al., "Drain: An Online Log Parsing Approach
with Fixed Depth Tree" (2017). Obviously variable tokens are masked, then the token count and leading
tokens assign each line to a leaf. The paper merges the lines of a leaf sequentially; here a line is
dropped if it matches any template used by enough documents. The result is independent of row order
and of unrelated lines in the same leaf.

Lines are shuffled once, by leaf, and those with too many rare tokens are pruned within each partition.
Most remaining lines are matched by the template of their most frequent tokens. Only the rest are
compared pairwise, with candidates found by joining on their rarest tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cohortkit.functions.columns import let
from cohortkit.llm.documents import to_keyed_documents, unpack_rows, join_results
from cohortkit.llm.groups import repartition_with_salt, with_group_totals
from cohortkit.operators.joins import balanced_join
from cohortkit.runtime import ScratchTables, materialize

WILDCARD = "<*>"

# Matches a token containing a digit, an at-sign or a URL scheme.
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S+"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for extracting templates from lines and deciding which ones are recurring.

    A line matches every template that keeps its leading tokens and at least a ``similarity`` fraction of
    its unmasked tokens, with wildcards for the others. A template is recurring if it matches lines in at
    least ``min_documents`` documents. Exact duplicates are therefore always detected, and adding documents
    never stops a template from being detected.
    """

    leading_tokens: int = 2
    min_documents: int = 3
    similarity: float = 0.7

    def __post_init__(self) -> None:
        if self.leading_tokens < 1 or self.min_documents < 2:
            raise ValueError(
                "a tree needs at least one leading token, and recurring takes two documents"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity lies above 0 and at most at 1")


def drop_recurring_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines matching recurring templates from each row's text, and add ``n_lines`` and ``n_dropped``.

    With ``keep_first``, the first document to use a template keeps its lines. Otherwise, deduplicate the
    documents first, because a text with enough duplicates loses every line.

    Lines are split on ``\\n`` and may be of any length; blank lines are always kept. Null text stays null
    and, like empty text, has no lines. Rows with the same id and text count as one document, and a null id
    is treated like any other id. Other columns pass through, but existing ``n_lines`` and ``n_dropped``
    columns are overwritten. Empty input returns an empty result.
    """
    rows = to_keyed_documents(docs, id_column, text_column)
    with ScratchTables() as scratch:
        recurring = _find_recurring_lines(rows, tree, scratch).select(
            _digest("template").alias("template"), "first", inline("places")
        )
        if keep_first:
            recurring = with_group_totals(
                recurring, "template", col("key"), F.min("first").alias("keeper")
            )
            recurring = recurring.filter(col("key") != col("keeper"))
        rows = join_results(
            rows, recurring.groupBy("key").agg(collect_set("line_no").alias("dropped"))
        )

    text = col("row")[text_column]
    dropped = col("dropped")
    n_lines = when(text != "", size(split(text, "\n"))).otherwise(0)
    cleaned = when(dropped.isNull(), text).otherwise(
        let(split(text, "\n"), lambda lines: _remove_lines(lines, dropped))
    )
    counts = {
        "n_lines": n_lines.cast("long"),
        "n_dropped": coalesce(array_size(dropped), lit(0)).cast("long"),
    }
    # Use a generator because, unlike a projection, it is not inlined into downstream expressions on the text.
    return unpack_rows(
        rows.withColumn("cleaned", explode(array(cleaned))),
        {text_column: col("cleaned"), **counts},
    )


def find_recurring_templates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Return ``template`` and ``n_documents`` for inspecting what :func:`drop_recurring_lines` removes.

    A line that matches several recurring templates is counted for only one of them.
    """
    with ScratchTables() as scratch:
        recurring = _find_recurring_lines(
            to_keyed_documents(docs, id_column, text_column), tree, scratch
        )
        occurrences = recurring.select("template", inline("places"))
        return materialize(
            occurrences.groupBy("template").agg(
                count_distinct("key").alias("n_documents")
            )
        )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")


def _mask_variable_tokens(line: Column) -> Column:
    """Normalise whitespace and mask variable tokens, unless that would mask every token."""

    def mask(normalised: Column) -> Column:
        masked = regexp_replace(normalised, _VARIABLE_TOKEN_PATTERN, WILDCARD)
        return let(
            masked,
            lambda text: when(trim(replace(text, lit(WILDCARD))) != "", text).otherwise(
                normalised
            ),
        )

    # Fast path: most prose lines need neither regex replacement, and this check is much cheaper.
    is_plain = ~line.rlike(r"[0-9@:\t\x0B\f\r]") & ~line.contains("  ")
    return when(is_plain, trim(line)).otherwise(
        let(trim(regexp_replace(line, r"\s+", " ")), mask)
    )


def _digest(text: Column | str) -> Column:
    return unhex(md5(text))


def _count_literal_tokens(text: Column | str) -> Column:
    return size(array_remove(split(text, " "), WILDCARD))


def _merge_first_document_keys(keys: Column, tree: TemplateTree) -> Column:
    """Merge arrays of document keys, keeping only the first ``min_documents``, enough to check the threshold."""
    return F.slice(
        sort_array(array_distinct(flatten(collect_set(keys)))), 1, tree.min_documents
    )


def _find_recurring_lines(
    rows: DataFrame, tree: TemplateTree, scratch: ScratchTables
) -> DataFrame:
    """Return each recurring line's occurrences (``places``), ``template`` and the ``first`` document seen to use it."""
    variants = scratch.store(
        _filter_candidate_variants(_aggregate_leaf_variants(rows, tree), tree)
    )
    lines = scratch.store(
        _with_token_support(scratch.store(_deduplicate_lines(variants, tree)), tree)
    )
    matches = scratch.store(_match_by_frequent_tokens(lines, tree))
    # Try a few candidates first. That matches nearly all lines of a large template without an all-pairs comparison.
    for exhaustive in (False, True):
        probes = scratch.store(
            _select_rarest_tokens(lines.join(matches, "line", "anti"))
        )
        if probes.isEmpty():
            break
        pairs = _build_candidate_pairs(
            probes,
            scratch.store(_find_candidate_lines(lines, probes, tree, exhaustive)),
        )
        for new_matches in _match_pairwise(lines, pairs, tree, scratch):
            matches = matches.unionByName(new_matches)
    return variants.select("line", "places").join(matches, "line").drop("line")


def _aggregate_leaf_variants(rows: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the distinct masked lines per leaf and slice, skipping leaves too small for a template to recur.

    A slice is a salt bucket holding a fraction of one task's rows, which bounds the size of ``places``.
    Duplicate rows go to the same slice, so they increase ``n_lines`` but add nothing to ``places``.
    """
    masked = col("masked")
    occurrence = struct("key", "line_no")
    n_tokens = octet_length(masked) - octet_length(replace(masked, lit(" "))) + 1
    leaf = xxhash64(n_tokens, substring_index(masked, " ", tree.leading_tokens))
    lines = (
        rows.select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(col("line").rlike(r"\S"))
        .select("key", "line_no", _mask_variable_tokens(col("line")).alias("masked"))
        .withColumn("leaf", leaf)
    )
    slice_window = Window.partitionBy("leaf", "slice")
    return (
        repartition_with_salt(lines, "leaf", occurrence)
        .groupBy("leaf", "slice", "hot_rows", "masked")
        .agg(collect_set(occurrence).alias("places"), count("*").alias("n_lines"))
        .withColumns(
            {
                "is_sliced": col("hot_rows").isNotNull(),
                "leaf_lines": coalesce("hot_rows", F.sum("n_lines").over(slice_window)),
            }
        )
        .filter(col("leaf_lines") >= tree.min_documents)
    )


def _filter_candidate_variants(variants: DataFrame, tree: TemplateTree) -> DataFrame:
    """Keep variants that may recur, adding their digest (``line``) and minimum literal token count (``needed``).

    In an unsalted leaf, which is processed by a single task, a variant is pruned if too few of its tokens
    occur in at least ``min_documents`` lines. All variants of a salted leaf are kept. No shuffle is needed.
    """
    min_literals = ceil(
        _count_literal_tokens("masked") * lit(Decimal(str(tree.similarity)))
    ).cast("int")
    tokens = _tokens(
        variants.withColumns({"line": _digest("masked"), "needed": min_literals})
    )
    # Store the variant only on the first token's row to avoid copying a long line for each of its tokens.
    variant = when(col("position") == 0, struct("masked", "needed", "places"))
    weight = when(col("token") != WILDCARD, col("n_lines")).otherwise(0)
    is_common = (
        F.sum("weight").over(Window.partitionBy("field", "leaf", "slice"))
        >= tree.min_documents
    )
    is_singleton = ~col("is_sliced") & (
        count("*").over(Window.partitionBy("leaf", "slice")) == 1
    )
    group_columns = ["leaf", "slice", "is_sliced", "line"]
    return (
        tokens.select(
            *group_columns,
            _token_key(),
            weight.alias("weight"),
            variant.alias("variant"),
        )
        .withColumn("is_common", is_common)
        .filter(col("is_common") | col("variant").isNotNull())
        .groupBy(*group_columns)
        .agg(
            first("variant", ignorenulls=True).alias("variant"),
            count_if("is_common").alias("n_common"),
        )
        .filter(col("is_sliced") | (col("n_common") >= col("variant.needed")))
        .select("leaf", "line", "variant.*", is_singleton.alias("is_alone"))
    )


def _tokens(lines: DataFrame) -> DataFrame:
    return lines.select(
        "*", posexplode(split("masked", " ")).alias("position", "token")
    )


def _token_key() -> Column:
    """Hash the leaf, position and token into a compact key. Templates are built from the tokens, not the hashes."""
    return xxhash64("leaf", "position", "token").alias("field")


def _explode_tokens(lines: DataFrame) -> DataFrame:
    """Return one row per token, skipping any line that is the only one in its leaf."""
    tokens = _tokens(lines.filter(~col("is_alone")))
    return tokens.select(
        "line",
        "holders",
        "position",
        _token_key(),
        (col("token") != WILDCARD).alias("is_literal"),
    )


def _deduplicate_lines(variants: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per masked line, with the keys of the first documents containing it in ``holders``."""

    def take_first_distinct(keys: Column) -> Column:
        distinct_keys = F.filter(keys, lambda key, i: ~key.eqNullSafe(get(keys, i - 1)))
        return F.slice(distinct_keys, 1, tree.min_documents)

    document_keys = _merge_first_document_keys(
        let(sort_array("places.key"), take_first_distinct), tree
    )
    return variants.groupBy("line", "leaf", "masked", "needed", "is_alone").agg(
        document_keys.alias("holders")
    )


def _with_document_counts(rows: DataFrame, group_column: str) -> DataFrame:
    """Add each group's line count (``n_lines``) and document count (``n_holders``, exact up to ``min_documents``)."""
    exploded = rows.select("*", posexplode("holders").alias("nth", "holder"))
    totals = count_if(col("nth") == 0).alias("n_lines"), count_distinct("holder").alias(
        "n_holders"
    )
    return with_group_totals(exploded, group_column, col("line"), *totals).filter(
        col("nth") == 0
    )


def _with_token_support(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Add ``supports``, the number of distinct lines sharing each token, and drop lines that cannot recur.

    A token that is masked or occurs in too few documents cannot be a template literal and has support 0.
    ``cutoff`` is the minimum support among a line's ``needed`` most frequent tokens.
    """
    support = when(
        col("is_literal") & (col("n_holders") >= tree.min_documents), col("n_lines")
    ).otherwise(0)
    ordered_supports = sort_array(
        collect_list(struct("position", support.alias("support")))
    )["support"]
    supports = (
        _with_document_counts(_explode_tokens(lines), "field")
        .groupBy("line")
        .agg(ordered_supports.alias("supports"))
    )
    return (
        lines.join(supports, "line", "left")
        .withColumn("cutoff", get(sort_array("supports", asc=False), col("needed") - 1))
        .filter((col("cutoff") > 0) | (size("holders") >= tree.min_documents))
    )


def _match_by_frequent_tokens(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``line``, ``template`` and ``first`` for lines whose most frequent tokens match in enough documents."""

    def mask_rare_token(token: Column, support: Column) -> Column:
        return when(support < col("cutoff"), WILDCARD).otherwise(token)

    # A line that is the only one in its leaf has null supports and is used as its own template.
    generalised = coalesce(
        array_join(zip_with(split("masked", " "), "supports", mask_rare_token), " "),
        "masked",
    )
    template = when(col("n_lines") > 1, col("general")).otherwise(col("masked"))
    return (
        _with_document_counts(
            lines.withColumn("general", generalised).withColumn(
                "digest", _digest("general")
            ),
            "digest",
        )
        .filter(col("n_holders") >= tree.min_documents)
        .select("line", template.alias("template"), col("holder").alias("first"))
    )


def _select_rarest_tokens(lines: DataFrame) -> DataFrame:
    """Return ``line`` and ``field`` for each line's rarest tokens, for prefix filtering.

    Selecting one more token than a template may mask ensures that every matching template keeps at least one.
    """

    def to_token_struct(token: Column, position: Column) -> Column:
        return struct(
            get("supports", position).alias("support"),
            position.alias("position"),
            token.alias("token"),
        )

    sorted_tokens = sort_array(
        transform(split("masked", " "), to_token_struct), asc=False
    )
    rarest = F.slice(sorted_tokens, greatest("needed", lit(1)), array_size("supports"))
    return (
        lines.select("line", "leaf", inline(rarest))
        .filter(col("support") > 0)
        .select("line", _token_key())
    )


def _find_candidate_lines(
    lines: DataFrame, probes: DataFrame, tree: TemplateTree, exhaustive: bool
) -> DataFrame:
    """Find the candidate lines (``other``) containing each probed token key (``field``).

    Return all of them if ``exhaustive`` is set, otherwise one from each of the first ``min_documents`` documents.
    """
    tokens = _explode_tokens(lines).join(
        probes.select("field").distinct(), "field", "semi"
    )
    if exhaustive:
        return tokens.select("field", col("line").alias("other"))
    return (
        tokens.groupBy("field", col("holders")[0].alias("holder"))
        .agg(F.min("line").alias("other"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("field").orderBy("holder"))
        )
        .filter(col("rank") <= tree.min_documents)
        .select("field", "other")
    )


def _build_candidate_pairs(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    return (
        balanced_join(probes, candidates, ["field"])
        .filter(col("line") != col("other"))
        .drop("field")
        .distinct()
    )


def _match_pairwise(
    lines: DataFrame, pairs: DataFrame, tree: TemplateTree, scratch: ScratchTables
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``line``, ``template`` and ``first`` for lines sharing a template with enough candidates.

    Each line's tokens are intersected with one candidate, then two, and so on. Each iteration adds a
    document, so fewer than ``min_documents`` iterations cover every combination. The most general template
    is selected.
    """
    line_templates = lines.select(
        "line", col("masked").alias("template"), "needed", "holders"
    )
    candidate = struct("template", "needed", "holders").alias("partner")
    paired = pairs.join(
        line_templates.select(col("line").alias("other"), candidate), "other"
    ).join(line_templates, "line")
    shared_templates = pair_templates = scratch.store(_refine_templates(paired, tree))
    sort_key = struct(
        _count_literal_tokens("template").alias("n_constants"),
        "template",
        col("holders")[0].alias("first"),
    )
    for n_candidates in range(1, tree.min_documents):
        if shared_templates.isEmpty():
            return
        recurring = shared_templates.filter(size("holders") >= tree.min_documents)
        best = recurring.groupBy("line").agg(F.min(sort_key).alias("best"))
        matches = scratch.store(best.select("line", "best.template", "best.first"))
        yield matches
        if n_candidates + 1 < tree.min_documents:
            paired = balanced_join(
                shared_templates.join(matches, "line", "anti"),
                pair_templates.select("line", candidate),
                ["line"],
            )
            shared_templates = scratch.store(_refine_templates(paired, tree))


def _refine_templates(paired: DataFrame, tree: TemplateTree) -> DataFrame:
    """Merge each ``template`` with a ``partner`` that adds a document, if the result still matches all their lines."""

    def mask_mismatch(token: Column, other: Column) -> Column:
        return when(token == other, token).otherwise(WILDCARD)

    template = array_join(
        zip_with(split("template", " "), split("partner.template", " "), mask_mismatch),
        " ",
    )
    document_keys = array_union("holders", "partner.holders")
    return (
        paired.filter(size(document_keys) > size("holders"))
        .select(
            "line",
            greatest("needed", "partner.needed").alias("needed"),
            document_keys.alias("holders"),
            explode(array(template)).alias("template"),
        )
        .filter(_count_literal_tokens("template") >= col("needed"))
        .groupBy("line", "template", "needed")
        .agg(_merge_first_document_keys(col("holders"), tree).alias("holders"))
    )
