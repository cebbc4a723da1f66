"""Tests that Jensen-Shannon distances separate prose from junk, with safeguards for short texts and rare languages."""

import numpy as np
import pytest

from linkledger.llm import queries
from linkledger.llm.quality import (
    jensen_shannon_distance,
    build_language_references,
    score_quality,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    COMMON_WORDS,
    create_df,
    generate_prose,
    with_conflicting_columns,
)

SCHEMA_DDL = "doc_id long, text string, lang string"
CLEAN_DOCS = [
    (seed, generate_prose(seed, 60 + seed, lang), lang)
    for seed in range(80)
    for lang in [("en", "de")[seed % 2]]
]


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[7, 0], [0, 3], [1, 1]]), np.array([5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_rejects_junk_and_keeps_prose(spark):
    words = generate_prose(500, 400).split()
    # Intentionally corrupted prose.
    junk_texts = [
        " ".join(f"{word}###" for word in words),
        " ".join(words).upper(),
        " | ".join(word for word in words if len(word) > 5),
        " ".join(str(i * 7919) for i in range(200)),
    ]
    rows = [*CLEAN_DOCS, *((100 + i, text, "en") for i, text in enumerate(junk_texts))]
    actual = collect_sorted_rows(
        score_quality(create_df(spark, rows, SCHEMA_DDL)),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert actual == [(doc_id, False, doc_id < 100) for doc_id, _, _ in rows]


def test_references_exclude_texts_that_fail_base_rules(spark):
    references_df = build_language_references(
        create_df(spark, [*CLEAN_DOCS, (999, "spam " * 9000, "en")], SCHEMA_DDL)
    )
    for lang, n_words, common_words in collect_sorted_rows(
        references_df, "lang", "n_words", "common_words"
    ):
        assert n_words == sum(
            len(text.split()) for _, text, doc_lang in CLEAN_DOCS if doc_lang == lang
        )
        assert common_words[:2] == COMMON_WORDS[lang][:2] and "spam" not in common_words

    scored_df = score_quality(
        create_df(spark, [(1, generate_prose(1, 300).upper(), "en")], SCHEMA_DDL),
        references=references_df,
    )
    assert collect_sorted_rows(scored_df, "kept") == [(False,)]


def test_handles_nulls_duplicates_and_rare_languages(spark):
    edge_case_rows = [
        (100, None, None),
        (101, "", "en"),
        (102, generate_prose(1), "xx"),
        (103, generate_prose(2), None),
    ]
    edge_case_rows += [(None, generate_prose(3), "en")] * 2
    scored_df = score_quality(
        with_conflicting_columns(
            create_df(spark, [*CLEAN_DOCS, *edge_case_rows], SCHEMA_DDL)
        )
    )
    edge_case_df = scored_df.where("doc_id IS NULL OR doc_id >= 100")
    assert collect_sorted_rows(
        edge_case_df.selectExpr(
            "doc_id", "n_words", "kept", "word_distance IS NOT NULL", "`a.b c`"
        )
    ) == [
        (None, 120, True, True, "extra"),
        (None, 120, True, True, "extra"),
        (100, 0, False, False, "extra"),
        (101, 0, False, False, "extra"),
        (102, 120, True, False, "extra"),
        (103, 120, True, False, "extra"),
    ]
    assert score_quality(create_df(spark, [], SCHEMA_DDL)).collect() == []


def test_quality_filter_agrees_with_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = (
        queries.document_quality(spark, data_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    keep_rate_by_label = dict(
        scored_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.2
