"""Tests that each pipeline stage's output feeds the next and that the remaining documents are tokenized."""

from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from linkledger.llm.byte_bpe import ByteBPECodec
from linkledger.session import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

SCHEMA_DDL = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_filter_deduplicate_mix_and_tokenize(spark, byte_ranks):
    passage = generate_prose(900, 60, words_per_line=60)
    long_text = generate_prose(901, 2000)
    texts = [
        *(generate_prose(seed) for seed in range(40)),
        f"{generate_prose(40)}\n{passage}",
        f"{passage}\n{generate_prose(41)}",
        long_text,
        "too short",
        generate_prose(42).upper(),
        generate_prose(0),
        long_text.replace("\n", " ") + " more",
    ]
    docs_df = create_df(
        spark,
        [(n, text, "en", f"source {n % 3}", len(text)) for n, text in enumerate(texts)],
        SCHEMA_DDL,
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df)
    filtered_df, cleaned_df, deduplicated_df, mixed_df, tokens_df = stage_outputs

    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in [*range(43), 45, 46]
    ]
    remaining = {n: texts[n] for n in [*range(43), 46]} | {41: generate_prose(41)}
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in remaining.items()
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(n,) for n in range(43)]
    sampled_rows = collect_sorted_rows(mixed_df, "doc_id", "text")
    assert (
        len(set(sampled_rows)) < len(sampled_rows)
        and set(sampled_rows) <= remaining.items()
    )
    codec = ByteBPECodec(Path(byte_ranks).read_bytes())
    encoded_rows = collect_sorted_rows(tokens_df, "doc_id", "token_ids")
    assert [
        (n, *codec.decode(np.array(ids), np.array([0, len(ids)])))
        for n, ids in encoded_rows
    ] == sampled_rows


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(spark, name, stage):
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            [(*row, None, None, None) for row in make_edge_case_rows()],
            SCHEMA_DDL,
        )
    )
    result_df = stage(spark, docs_df, "")
    assert collect_sorted_rows(
        result_df.select("kept", "copy", "n_removed_lines", "`a.b c`").distinct()
    ) == [("extra",) * 4]
    assert name == "byte_bpe" or result_df.dtypes == docs_df.dtypes


def test_tokenize_flags_lossless_round_trips(spark):
    # The last text is intentionally invalid UTF-8.
    rows = [(1, None), (2, b""), (3, "né 😀".encode()), (4, b"broken \xff")]
    docs_df = create_df(spark, rows, "doc_id long, text binary").selectExpr(
        "doc_id", "string(text)", "'extra' AS decoded"
    )
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, "")
    assert collect_sorted_rows(tokens_df, "doc_id", "lossless", "decoded") == [
        (doc_id, doc_id < 4, "extra") for doc_id, _ in rows
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_df(spark, [], SCHEMA_DDL).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
