"""Tests that winnowing removes exactly the same lines as a brute-force search over all runs of lines."""

import random

import pytest

from linkledger.llm import queries
from linkledger.llm.line_dedup import remove_repeated_lines
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_df, generate_prose, with_conflicting_columns


def brute_force_dedup_lines(
    texts: list[str], min_lines: int, min_words: int
) -> list[str]:
    seen_runs, cleaned_texts = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        line_numbers = [number for number, line in enumerate(lines) if line.strip()]
        nonblank_lines = [lines[number].strip() for number in line_numbers]
        for start in range(len(nonblank_lines)):
            n_words = 0
            for stop in range(start + 1, len(nonblank_lines) + 1):
                run = tuple(nonblank_lines[start:stop])
                n_words = n_words + len(nonblank_lines[stop - 1].split())
                if run in seen_runs and (len(run) >= min_lines or n_words >= min_words):
                    duplicate_indices.update(range(start, stop))
                seen_runs.add(run)
        removed = {
            n
            for i in duplicate_indices
            for n in range(
                line_numbers[i], line_numbers[i + (i + 1 in duplicate_indices)] + 1
            )
        }
        cleaned_texts.append(
            "\n".join(
                line for number, line in enumerate(lines) if number not in removed
            )
        )
    return cleaned_texts


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 50), (6, 9)])
def test_repetitive_texts_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c",
        "d e",
        "f g h",
        "é " * 8,
        "long " * 60,
        *map(str, range(12)),
    ]
    weights = [3, 1, 20, 3, 20, 10, 5, 5, 2, 1, *[1] * 12]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randint(0, 25))) for _ in range(150)
    ]
    cleaned_df = remove_repeated_lines(
        create_df(spark, list(enumerate(texts))[::-1]), min_lines, min_words
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate(brute_force_dedup_lines(texts, min_lines, min_words))
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(0, 120_000)
    run = "one\ntwo\nthree"
    rows = [
        (None, run),
        (1, None),
        (2, ""),
        (3, run),
        (3, run),
        (4, long_text),
        (5, f"head\n\n{long_text}\ntail\n{run}"),
    ]
    cleaned_df = remove_repeated_lines(with_conflicting_columns(create_df(spark, rows)))
    assert collect_sorted_rows(
        cleaned_df,
        "doc_id",
        "text",
        "n_removed_lines",
        "removed_runs.first_line",
        "key",
    ) == [
        (None, "", 3, [0], "extra"),
        (1, None, 0, [], "extra"),
        (2, "", 0, [], "extra"),
        (3, run, 0, [], "extra"),
        (3, run, 0, [], "extra"),
        (4, long_text, 0, [], "extra"),
        (5, "head\n\ntail", 10_003, [2, 10_003], "extra"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_empty_or_blank_input_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            remove_repeated_lines(create_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_query_matches_brute_force_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    doc_ids, texts = zip(
        *collect_sorted_rows(queries.load_documents(spark, data_dir), "doc_id", "text"),
        strict=True,
    )
    expected = brute_force_dedup_lines(texts, min_lines=3, min_words=50)
    assert expected != list(texts)
    assert collect_sorted_rows(
        queries.deduplicated_lines(spark, data_dir), "doc_id", "text"
    ) == list(zip(doc_ids, expected))
