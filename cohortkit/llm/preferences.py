"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on each
side form its completion, with a loss mask that marks the characters to train on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cohortkit.functions.columns import named
from cohortkit.llm.documents import null_to_empty

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"

_MASK_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening``, role, ``after_role``, text, ``closing``, ``separator``.

    Defaults to ChatML. The loss mask covers the text and closing marker of turns in ``trained_roles``,
    marking them for training.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of ``role`` and ``text`` structs as a single string."""

        def render_turn(turn: Column) -> Column:
            suffix = lit(self.closing + self.separator)
            return concat(
                lit(self.opening),
                turn["role"],
                lit(self.after_role),
                turn["text"],
                suffix,
            )

        return array_join(transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the spans of the rendered turns to train on, as code point offsets with exclusive ends.

        Offsets are computed from lengths alone, so template markers inside a text cannot affect them.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc["length"]
                + length(turn["role"])
                + len(self.opening + self.after_role)
            )
            end = start + length(turn["text"]) + len(self.closing)
            extended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"].isin(*self.trained_roles), extended).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial = struct(
            lit(0).alias("length"), array().cast(_MASK_TYPE).alias("spans")
        )
        return aggregate(turns, initial, accumulate_spans)["spans"]


def format_preferences(
    turns: DataFrame,
    id_column: str = "pair_id",
    *,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Render preference pairs from rows of pair id, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``.

    The result has the id, ``part``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``,
    ``rejected``, ``rejected_mask`` and ``usable``, which is true if both completions of the pair have
    a span to train on. Pairs with identical conversations or a missing side are not usable.

    Turns are numbered from 0 and bucketed into one row per ``turns_per_part`` turn numbers, so a pair is
    normally a single row, part 0. A longer pair is never collected into one row or truncated: concatenate
    its parts in order to get the full prompt and completions. Mask offsets are relative to their own row.

    Rows with a null id or an unrecognised side are dropped. Null text is treated as empty, and a null role
    as ``unknown``. Null turn numbers sort first, ties are broken by role and text, and duplicate rows are
    removed. Other columns are ignored, and empty input returns an empty result.
    """
    parts = _parts(turns, id_column, turns_per_part)
    n_prompt = col("n_prompt_turns")
    completions = []
    for side in SIDES:
        completion_turns = F.slice(side, n_prompt + 1, size(side))
        completions += [
            template.render(completion_turns).alias(side),
            template.mask(completion_turns).alias(f"{side}_mask"),
        ]
    return parts.join(
        _find_prompt_boundaries(parts, template), ["pair", "part"]
    ).select(
        col("pair").alias(id_column),
        "part",
        n_prompt,
        template.render(F.slice("chosen", 1, n_prompt)).alias("prompt"),
        *completions,
        "usable",
    )


def _parts(turns: DataFrame, id_column: str, turns_per_part: int) -> DataFrame:
    """Collect each side's sorted turns per ``pair`` and ``part``, with their common prefix length as ``n_shared``."""
    role = coalesce("role", lit(UNKNOWN_ROLE))
    rows = turns.filter(named(id_column).isNotNull() & col("side").isin(*SIDES)).select(
        named(id_column).alias("pair"),
        greatest(floor(col("turn") / turns_per_part), lit(0)).alias("part"),
        "side",
        struct(
            "turn", role.alias("role"), null_to_empty(col("text")).alias("text")
        ).alias("said"),
    )
    sides = [
        sort_array(collect_set(when(col("side") == side, col("said")))).alias(side)
        for side in SIDES
    ]
    turns_match = zip_with(
        *SIDES,
        lambda left, right: left["role"].eqNullSafe(right["role"])
        & (left["text"] == right["text"]),
    )
    n_shared = array_position(array_append(turns_match, False), False) - 1
    return (
        rows.groupBy("pair", "part")
        .agg(*sides)
        .withColumn("n_shared", n_shared.cast("int"))
    )


def _find_prompt_boundaries(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return the number of prompt turns in each part and whether its pair is ``usable``.

    Text is dropped before windowing by pair, so only one narrow row per part is shuffled.
    """

    def find_last_trained_index(side: str) -> Column:
        indices = transform(
            side, lambda turn, i: when(turn["role"].isin(*template.trained_roles), i)
        )
        return coalesce(array_max(indices), lit(-1)).alias(f"last_{side}")

    differs = col("n_shared") < greatest(*map(size, SIDES))
    pair_window = Window.partitionBy("pair")
    first_divergent_part = F.min(when(col("differs"), col("part"))).over(pair_window)
    chosen_trainable, rejected_trainable = (
        F.max(col(f"last_{side}") >= col("n_prompt_turns")) for side in SIDES
    )
    return (
        parts.select(
            "pair",
            "part",
            "n_shared",
            differs.alias("differs"),
            *map(find_last_trained_index, SIDES),
        )
        .withColumn(
            "n_prompt_turns",
            when(col("part") > first_divergent_part, 0).otherwise(col("n_shared")),
        )
        .withColumn(
            "usable",
            chosen_trainable.over(pair_window) & rejected_trainable.over(pair_window),
        )
        .select("pair", "part", "n_prompt_turns", "usable")
    )
