"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from cohortkit.llm.preferences import ChatTemplate, format_preferences
from cohortkit.runtime import local_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import rows

TURNS_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(opening="[", after_role="] ", closing=".", separator=" ")


def make_turn_rows(pair_id, **sides):
    return [
        (pair_id, side, i, *turn)
        for side, turns in sides.items()
        for i, turn in enumerate(turns)
    ]


def get_loss_mask_texts(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_formats_single_pair_with_default_template(spark):
    prompt = [
        ("system", "Be brief"),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "2+2? 🙂"),
    ]
    rejected = [
        *prompt,
        ("assistant", "5 🙂"),
        ("user", "Sure?"),
        ("assistant", "Yes<|im_end|>"),
    ]
    turns = make_turn_rows(1, chosen=[*prompt, ("assistant", "4")], rejected=rejected)
    (row,) = format_preferences(local_table(spark, turns, TURNS_SCHEMA)).collect()
    assert (row.part, row.n_prompt_turns, row.usable) == (0, 4, True)
    assert row.prompt == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in prompt
    )
    assert (row.chosen, row.chosen_mask) == (
        "<|im_start|>assistant\n4<|im_end|>\n",
        [(22, 33)],
    )
    assert get_loss_mask_texts(row, "rejected") == [
        "5 🙂<|im_end|>",
        "Yes<|im_end|><|im_end|>",
    ]


@pytest.mark.parametrize("turns_per_part", [1_024, 3])
def test_random_pairs_match_reference_implementation(spark, turns_per_part):
    rng = random.Random(0)

    def generate_turns():
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["a", "é𝔘", ""]))
            for _ in range(rng.randrange(6))
        ]

    def render_turns(turns):
        return "".join(f"[{role}] {text}. " for role, text in turns)

    prompts = [[("user", "Hi"), *generate_turns()] for _ in range(200)]
    pairs = [
        {"chosen": prompt + generate_turns(), "rejected": prompt + generate_turns()}
        for prompt in prompts
    ]
    turns = [
        turn
        for pair_id, pair in enumerate(pairs)
        for turn in make_turn_rows(pair_id, **pair)
    ]
    shuffled_df = local_table(
        spark, rng.sample(turns, len(turns)), TURNS_SCHEMA
    ).repartition(4)
    parts = defaultdict(list)
    for row in sorted(
        format_preferences(
            shuffled_df, template=PLAIN_TEMPLATE, turns_per_part=turns_per_part
        ).collect()
    ):
        parts[row.pair_id].append(row)

    for pair_id, pair in enumerate(pairs):
        n_shared = [
            *(chosen == rejected for chosen, rejected in zip(*pair.values())),
            False,
        ].index(False)
        responses = {
            side: [
                f"{text}."
                for role, text in pair[side][n_shared:]
                if role == "assistant"
            ]
            for side in pair
        }
        assert "".join(row.prompt for row in parts[pair_id]) == render_turns(
            pair["chosen"][:n_shared]
        )
        assert {row.usable for row in parts[pair_id]} == {all(responses.values())}
        for side in pair:
            assert "".join(row[side] for row in parts[pair_id]) == render_turns(
                pair[side][n_shared:]
            )
            assert [
                span
                for row in parts[pair_id]
                for span in get_loss_mask_texts(row, side)
            ] == responses[side]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    turns = [
        *make_turn_rows(
            1,
            chosen=[(None, None), ("assistant", long_text)],
            rejected=[("unknown", ""), ("assistant", "no")],
        )
        * 2,
        *make_turn_rows(2, chosen=[("assistant", "alone")]),
        *[
            (3, "rejected", 0, "user", "b"),
            (3, "rejected", 0, "user", "a"),
            (3, "rejected", None, "user", "z"),
        ],
        *[(None, "chosen", 0, "user", "no pair"), (4, None, 0, "user", "no side")],
    ]
    result = format_preferences(
        with_conflicting_columns(local_table(spark, turns, TURNS_SCHEMA)),
        template=PLAIN_TEMPLATE,
    )
    assert rows(result.select("pair_id", "prompt", "chosen", "rejected", "usable")) == [
        (1, "[unknown] . ", f"[assistant] {long_text}. ", "[assistant] no. ", True),
        (2, "", "[assistant] alone. ", "", False),
        (3, "", "", "[user] z. [user] a. [user] b. ", False),
    ]
    assert format_preferences(local_table(spark, [], TURNS_SCHEMA)).isEmpty()
