"""Format chosen/rejected conversation pairs for preference training, using only built-in Spark functions.

The common prefix of both conversations is rendered once as the prompt. The remaining turns of each form its
completion, and a loss mask marks the characters to train on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.llm.frames import text_or_empty
from linkledger.operators.joins import join_on

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``before_role``, role, ``after_role``, text, ``end_of_turn``, ``separator``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        role_prefix, role_suffix, turn_suffix = map(
            F.lit,
            (self.before_role, self.after_role, self.end_of_turn + self.separator),
        )
        return F.array_join(
            F.transform(
                turns,
                lambda turn: F.concat(
                    role_prefix, turn.role, role_suffix, turn.text, turn_suffix
                ),
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the spans of the :meth:`render` output that cover the text and end marker of ``trained_roles``."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc["length"]
                + len(self.before_role)
                + F.length(turn.role)
                + len(self.after_role)
            )
            end = start + F.length(turn.text) + len(self.end_of_turn)
            appended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(
                turn.role.isin(*self.trained_roles), appended_spans
            ).otherwise(acc["spans"])
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: long, end: long>>")
        initial_state = F.struct(
            F.lit(0).cast("long").alias("length"), empty_spans.alias("spans")
        )
        return F.aggregate(
            turns, initial_state, accumulate_spans, lambda acc: acc["spans"]
        )


CHAT_ML = ChatTemplate()


def _group_turns_into_parts(
    chosen_df: DataFrame, rejected_df: DataFrame, unknown_role: str, turns_per_part: int
) -> DataFrame:
    """Collect both sides' sorted turns per ``conv_id`` and ``part``, with their common prefix length as ``shared``."""
    turn_number = F.col("turn").cast("long")
    role = F.coalesce(F.col("role").cast("string"), F.lit(unknown_role))
    turn = F.struct(
        turn_number.alias("number"), role.alias("role"), text_or_empty().alias("text")
    ).alias("turn")
    part = F.floor(F.greatest(turn_number, F.lit(0)) / turns_per_part).alias("part")
    chosen_turns_df, rejected_turns_df = (
        df.select("conv_id", part, turn, F.lit(side).alias("side"))
        for side, df in zip(_SIDES, (chosen_df, rejected_df), strict=True)
    )
    side_aggs = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("turn")))).alias(
            side
        )
        for side in _SIDES
    ]
    turns_match = F.zip_with(
        *_SIDES,
        lambda left, right: left.role.eqNullSafe(right.role)
        & left.text.eqNullSafe(right.text),
    )
    prefix_length = F.array_position(F.array_append(turns_match, False), False) - 1
    return (
        chosen_turns_df.union(rejected_turns_df)
        .groupBy("conv_id", "part")
        .agg(*side_aggs)
        .withColumn("shared", prefix_length.cast("int"))
    )


def _reset_shared_after_divergence(parts_df: DataFrame) -> DataFrame:
    """Set ``shared`` to 0 in parts after the first divergence, where matching turns are no longer in the prompt."""
    later_parts_df = parts_df.where("part > 0")
    if later_parts_df.isEmpty():
        return parts_df
    diverged_df = parts_df.where(F.col("shared") < F.greatest(*map(F.size, _SIDES)))
    later_parts_df = join_on(
        later_parts_df,
        diverged_df.groupBy("conv_id").agg(F.min("part").alias("fork")),
        ["conv_id"],
        "left",
    )
    later_parts_df = later_parts_df.withColumn(
        "shared", F.when(F.col("part") > F.col("fork"), 0).otherwise(F.col("shared"))
    )
    return parts_df.where("part = 0").unionByName(later_parts_df.drop("fork"))


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) by ``conv_id`` and render each pair.

    Each output row has the ``prompt`` and its ``n_prompt_turns``, the ``chosen`` and ``rejected`` completions, and
    their ``chosen_mask`` and ``rejected_mask`` (spans in code points, end exclusive). ``trainable`` is true when
    both masks are non-empty. ``turn`` is the turn number within a conversation. To bound task memory, long
    conversations are split into one row per ``turns_per_part`` turn numbers; concatenate the rows in ``part``
    order to get the full texts.

    Turns are sorted by number (nulls first), role and text, and duplicate turns are dropped. Null text is treated
    as empty, a null role becomes the template's ``unknown_role``, and ``conv_id`` matching is null-safe. Identical
    conversations have empty completions, and an unmatched one has an empty prompt. Other columns are ignored.
    """
    parts_df = _reset_shared_after_divergence(
        _group_turns_into_parts(
            chosen_df, rejected_df, template.unknown_role, turns_per_part
        )
    )
    prefix_length = F.col("shared")
    completion_turns = {
        side: F.slice(side, prefix_length + 1, F.size(side) - prefix_length)
        for side in _SIDES
    }
    pairs_df = parts_df.select(
        "conv_id",
        "part",
        prefix_length.alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, prefix_length)).alias("prompt"),
        *(
            template.render(turns).alias(side)
            for side, turns in completion_turns.items()
        ),
        *(
            template.mask(turns).alias(f"{side}_mask")
            for side, turns in completion_turns.items()
        ),
    )
    return pairs_df.withColumn(
        "trainable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    )
