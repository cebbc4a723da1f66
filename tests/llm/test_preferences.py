"""Tests for the prompts, completions and loss masks of preference pairs. All chat turns are synthetic."""

import random
from itertools import takewhile

from linkledger.llm.preferences import ChatTemplate, format_preferences
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_df, with_conflicting_columns

SCHEMA_DDL = "conv_id long, turn long, role string, text string"


def run_format_preferences(spark, chosen, rejected, **options):
    input_dfs = (
        with_conflicting_columns(create_df(spark, turns, SCHEMA_DDL))
        for turns in (chosen, rejected)
    )
    return format_preferences(*input_dfs, **options)


def get_masked_segments(row, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def brute_force_format_preferences(
    chosen: list[tuple], rejected: list[tuple], conv_id: int | None
) -> tuple:
    def get_sorted_turns(rows: list[tuple]) -> list[tuple]:
        unique_turns = {
            (n is not None, n, role or "unknown", text or "")
            for row_conv_id, n, role, text in rows
            if row_conv_id == conv_id
        }
        return [turn[2:] for turn in sorted(unique_turns)]

    def render(turns: list[tuple]) -> str:
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )

    sides = get_sorted_turns(chosen), get_sorted_turns(rejected)
    prefix_len = len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(*sides, strict=False)))
    )
    masked_segments = [
        [f"{text}<|im_end|>" for role, text in side[prefix_len:] if role == "assistant"]
        for side in sides
    ]
    return (
        render(sides[0][:prefix_len]),
        render(sides[0][prefix_len:]),
        render(sides[1][prefix_len:]),
        *masked_segments,
    )


def test_formats_pair_with_custom_template(spark):
    prompt_turns = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        *prompt_turns,
        (1, 3, "assistant", "4 😀"),
        (1, 4, "user", "Sure?"),
        (1, 5, "assistant", "Yes"),
    ]
    rejected = [*prompt_turns, (1, 3, "assistant", "5"), (1, 4, "user", "Sure?")]
    (row,) = run_format_preferences(
        spark, chosen, rejected, template=ChatTemplate("[", "] ", "$", "")
    ).collect()
    assert (row.n_prompt_turns, row.prompt) == (
        3,
        "[user] Hi 😀$[assistant] Hello$[user] 2+2?$",
    )
    assert row.chosen == "[assistant] 4 😀$[user] Sure?$[assistant] Yes$"
    assert row.rejected == "[assistant] 5$[user] Sure?$"
    assert (
        get_masked_segments(row, "chosen"),
        get_masked_segments(row, "rejected"),
        row.trainable,
    ) == (["4 😀$", "Yes$"], ["5$"], True)


def test_edge_case_conversations_match_brute_force_with_and_without_splitting(spark):
    rng = random.Random(0)
    conv_ids = [None, *range(60)]

    def generate_turn(conv_id, turn_number):
        role = rng.choice(["user", "assistant", "assistant", "system", None])
        return (
            conv_id,
            turn_number,
            role,
            rng.choice([None, "", "yes", "né 😀", "long " * 5000]),
        )

    chosen = [
        generate_turn(conv_id, turn_number)
        for conv_id in conv_ids
        for turn_number in [None, 0, 0, *range(rng.randint(0, 9))]
    ]
    rejected = [
        row if rng.random() < 0.85 else generate_turn(*row[:2])
        for row in chosen
        if rng.random() < 0.97
    ]
    chosen += chosen[:30]
    for turns_per_part in (1024, 2):
        rows = (
            run_format_preferences(
                spark, chosen, rejected, turns_per_part=turns_per_part
            )
            .orderBy("part")
            .collect()
        )
        for conv_id in conv_ids:
            parts = [row for row in rows if row.conv_id == conv_id]
            texts = (
                "".join(row[column] for row in parts)
                for column in ("prompt", "chosen", "rejected")
            )
            masked_segments = (
                [text for row in parts for text in get_masked_segments(row, side)]
                for side in ("chosen", "rejected")
            )
            assert (*texts, *masked_segments) == brute_force_format_preferences(
                chosen, rejected, conv_id
            )


def test_identical_and_unpaired_conversations_are_returned_but_not_trainable(spark):
    identical_turn = (1, 0, "assistant", "same")
    unpaired_turn = (2, 0, "assistant", "alone")
    pairs_df = run_format_preferences(
        spark, [identical_turn, unpaired_turn], [identical_turn]
    ).select("conv_id", "n_prompt_turns", "rejected", "trainable")
    assert collect_sorted_rows(pairs_df) == [(1, 1, "", False), (2, 0, "", False)]
    assert run_format_preferences(spark, [], []).collect() == []
