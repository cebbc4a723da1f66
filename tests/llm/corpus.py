"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkledger.session import create_local_df

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im".split(),
}
_SYLLABLES = "ba ke li mo nu ra se ti vo wu zä ré".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two words",
    "  It's  they'll\tO'Neil's\n\n12 345,6 …!? ",
    "ÉCOLE école ΟΔΟΣ İstanbul é ́ ß",
    "汉字 かな 한글 😀👩‍👩‍👧 \U0010ffff",
    "a b   c　 d \x85e \x1c f\x00g ﻿",
    "line\r\nline\r\n\r\nline\nline\n",
    "<|endoftext|> inside<|startoftext|>a word",
    "a" * 5000,
    "ab " * 3000,
]


def generate_prose(
    seed: int, n_words: int = 120, language: str = "en", words_per_line: int = 12
) -> str:
    """Generate text that mixes a language's common words with random pseudo-words."""
    rng = random.Random(seed)
    common_words = COMMON_WORDS[language]

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choices(
                common_words, [1 / rank for rank in range(1, len(common_words) + 1)]
            )[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 5)))

    words = [generate_word() for _ in range(n_words)]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with nulls, boundary IDs, a very long text, a duplicate ID and a duplicate row."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_prose(seed) for seed in range(20)),
                generate_prose(99, 350_000),
            ]
        )
    )
    boundary_rows = [(-(2**63), generate_prose(2)), (2**63 - 1, generate_prose(2))]
    return [
        *rows,
        *boundary_rows,
        (None, "no id"),
        (None, generate_prose(1)),
        (3, "same id"),
        rows[4],
    ]


def create_df(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with output or intermediate columns, or require quoting."""
    column_names = """key row run tie shard count group_size fingerprint kept N_WORDS n_tokens token_ids decoded copy rate
        n_removed_lines payload part side first size weight"""
    return df.withColumns(
        dict.fromkeys([*column_names.split(), "a.b c"], F.lit("extra"))
    )
