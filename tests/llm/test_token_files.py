"""Tests that token files round-trip the exact token IDs the tokenizer library produces for each full text."""

import random
import string
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkledger.llm import queries, stream_vbyte
from linkledger.llm.token_files import read_token_files, write_token_files
from linkledger.llm.tokenization import tokenize
from linkledger.session import SPARK_ERRORS
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def encode_with_reference_tokenizer(
    tokenizer_path: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def read_stored_tokens(spark, folder) -> list[tuple]:
    rows = collect_sorted_rows(
        read_token_files(spark, str(folder)), "start", "doc_id", "token_ids"
    )
    return [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in rows
    ]


def test_stream_vbyte_control_bytes_encode_lengths():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert control.tolist() == [0b11_10_01_00] and data.tolist() == list(range(1, 11))


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trips_any_bit_width(numbers):
    numbers += [0] * (-len(numbers) % 4)
    assert (
        stream_vbyte.decode(*stream_vbyte.encode(np.array(numbers, np.uint32))).tolist()
        == numbers
    )


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, word_tokenizer
):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(create_df(spark, rows))
    manifest_df = write_token_files(
        docs_df,
        str(tmp_path),
        word_tokenizer,
        end_id=1,
        by_word=True,
        shard_tokens=20_000,
    )
    expected = encode_with_reference_tokenizer(
        word_tokenizer, [text for _, text in rows], end_id=1
    )
    starts, doc_ids, token_ids = zip(*read_stored_tokens(spark, tmp_path), strict=True)

    assert manifest_df.count() > 1
    assert Counter(zip(doc_ids, map(tuple, token_ids))) == Counter(
        (row[0], tuple(ids)) for row, ids in zip(rows, expected)
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert list(starts) == [0, *accumulate(map(len, token_ids[:-1]))]
    token_counts = Counter(token for tokens in expected for token in tokens)
    counts_by_rank = [
        token_counts[token] for token in np.fromfile(tmp_path / "ranks.u32", "<u4")
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)


def test_by_word_matches_reference_on_mixed_case_punctuation_and_special_tokens(
    spark, word_tokenizer
):
    special_tokens = [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "<|StartOfText|>",
    ]
    words = [
        "the",
        "The",
        "WORD",
        "s",
        "re",
        "LL",
        "'",
        " ",
        "7",
        "É",
        "İ",
        "Σ",
        "́",
        "̸",
        "\xa0",
        "\x1c",
    ]
    rng = random.Random(0)
    fragments = [*string.punctuation, *string.whitespace, *special_tokens, *words * 3]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(5000)]
    tokens_df, _ = tokenize(
        create_df(spark, list(enumerate(texts))), word_tokenizer, end_id=1, by_word=True
    )
    actual = [
        np.frombuffer(ids, "<u2").tolist()
        for _, ids in collect_sorted_rows(tokens_df, "doc_id", "token_ids")
    ]
    assert actual == encode_with_reference_tokenizer(word_tokenizer, texts, end_id=1)


def test_whitespace_preserving_tokenizer_only_encodes_full_texts(spark, tmp_path):
    tokenizer_path = queries.resolve_tokenizer_path("byte_bpe_50k.json")
    docs_df = create_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    with pytest.raises(ValueError, match="word by word"):
        tokenize(docs_df, tokenizer_path, end_id=1, by_word=True)
    write_token_files(docs_df, str(tmp_path), tokenizer_path, end_id=70_000)
    assert [
        ids for _, _, ids in read_stored_tokens(spark, tmp_path)
    ] == encode_with_reference_tokenizer(tokenizer_path, EDGE_CASE_TEXTS, end_id=70_000)

    data_path = tmp_path / "00000.data"
    data_path.write_bytes(data_path.read_bytes()[:-1])
    with pytest.raises(SPARK_ERRORS, match="control bytes describe"):
        read_stored_tokens(spark, tmp_path)


def test_empty_input_is_written_and_cannot_be_overwritten(
    spark, tmp_path, word_tokenizer
):
    write_token_files(create_df(spark, []), str(tmp_path), word_tokenizer, end_id=1)
    assert read_stored_tokens(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(create_df(spark, []), str(tmp_path), word_tokenizer, end_id=1)


def test_stored_tokens_query_matches_reference_on_sample_data(
    spark, samples, word_tokenizer
):
    folder = str(samples / "sf0.001")
    doc_ids, texts = zip(
        *collect_sorted_rows(queries.load_documents(spark, folder), "doc_id", "text"),
        strict=True,
    )
    token_ids = encode_with_reference_tokenizer(word_tokenizer, texts, end_id=1)
    checksums = [zlib.crc32(np.array(tokens, "<u4")) for tokens in token_ids]
    expected = zip(
        doc_ids,
        [0, *accumulate(map(len, token_ids))],
        map(len, token_ids),
        checksums,
        strict=False,
    )
    assert collect_sorted_rows(queries.stored_tokens(spark, folder)) == list(expected)
