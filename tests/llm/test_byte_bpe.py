"""Tests that the byte-level BPE transducer matches tiktoken and that decoding restores the input text."""

import hashlib
import random
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from linkledger.llm import byte_bpe, queries
from linkledger.llm.pieces import PieceCache
from linkledger.llm.transducer import Transducer, decode_stream
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import create_df, make_edge_case_rows, with_conflicting_columns


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(byte_ranks) -> byte_bpe.ByteBPECodec:
    return byte_bpe.ByteBPECodec(Path(byte_ranks).read_bytes())


@pytest.fixture(scope="module")
def library(codec) -> tiktoken.Encoding:
    return build_tiktoken_encoding(codec.ranks)


def assert_matches_tiktoken(codec, encoding, texts: list[str]) -> None:
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(encoding.encode_ordinary, texts)
    )
    assert codec.decode(ids, offsets) == texts


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text("  \n\t\r\x1c\x85  　'stdl1.—é«あ😀"), min_size=1))
def test_mixed_whitespace_and_symbols_match_tiktoken(codec, library, texts):
    assert_matches_tiktoken(codec, library, texts)


def test_trailing_whitespace_is_tokenized_independently_of_next_text(codec, library):
    assert_matches_tiktoken(codec, library, ["one\n\n", "two\n\n", "", "three"])


def test_sampled_unicode_characters_match_tiktoken(codec, library):
    characters = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    sampled_chars = [
        *characters[:1000],
        *characters[::40],
        *filter(str.isspace, characters),
    ]
    assert_matches_tiktoken(
        codec, library, [f"a{c}1  {c}  {c}." for c in sampled_chars]
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_vocabularies_match_tiktoken_with_small_transition_table(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = Transducer(ranks, max_transitions=25)
    encoding = build_tiktoken_encoding(ranks)
    for _ in range(100):
        text = "".join(rng.choices("abc", k=rng.randint(1, 30)))
        ids = []
        transducer.encode(text.encode(), ids)
        assert ids == encoding.encode_ordinary(text)


def test_pending_tokens_stay_bounded_for_long_word(codec, library):
    word = "".join(
        random.Random(0).choices(["the", "ing", "a" * 9, "tion", "x"], k=1000)
    )
    transducer = Transducer(codec.ranks)
    state = 0
    ids = []
    for byte in word.encode():
        state = transducer.feed(state, bytes([byte]), ids)
        pending = []
        transducer.finish(state, pending)
        assert len(pending) <= 6
    assert ids + pending == library.encode_ordinary(word)


@given(
    st.lists(
        st.lists(st.sampled_from("aé€😀".encode() + b"\xc0\xe0\xed\xa0\xf4\xff")).map(
            bytes
        )
    )
)
def test_decode_stream_matches_decoding_concatenated_bytes(chunks):
    assert "".join(decode_stream(chunks)) == b"".join(chunks).decode(errors="replace")


def test_decode_stream_buffers_incomplete_multibyte_character():
    assert list(decode_stream(bytes([byte]) for byte in "a😀".encode())) == [
        "a",
        "",
        "",
        "",
        "😀",
    ]


def test_cache_is_cleared_when_full():
    cache_misses = []

    def encode_as_lengths(pieces: list[str]) -> tuple[list[int], np.ndarray]:
        cache_misses.extend(pieces)
        return list(map(len, pieces)), np.arange(len(pieces) + 1)

    cache = PieceCache(encode_as_lengths, "<u2", max_bytes=100)
    for pieces in ([b"a", b"bb", b"a"], [b"bb", b"c" * 200], [b"a"]):
        assert cache.encode(pa.array(pieces))[0].tolist() == list(map(len, pieces))
    assert cache_misses == ["a", "bb", "c" * 200, "a"]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, byte_ranks, library, packed):
    rows = make_edge_case_rows()
    encoded_df = byte_bpe.encode(
        with_conflicting_columns(create_df(spark, rows)), byte_ranks, packed
    )
    expected = [
        (doc_id, len(library.encode_ordinary(text or "")), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(
        byte_bpe.decode(encoded_df, byte_ranks).select("doc_id", "n_tokens", "decoded"),
        expected,
    )
    assert byte_bpe.encode(create_df(spark, []), byte_ranks, packed).collect() == []


def test_decode_handles_missing_ids_invalid_utf8_and_unknown_ids(
    spark, byte_ranks, codec
):
    df = create_df(
        spark,
        [(1, None), (2, []), (3, [codec.ranks[b"\xf0"]])],
        "doc_id long, token_ids array<int>",
    )
    assert collect_sorted_rows(
        byte_bpe.decode(df, byte_ranks), "doc_id", "decoded"
    ) == [(1, ""), (2, ""), (3, "�")]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(np.array([10**6]), np.array([0, 1]))


def test_query_matches_tiktoken_on_sample_data(spark, samples, library):
    data_dir, expected = str(samples / "sf0.001"), []
    for doc_id, text in collect_sorted_rows(
        queries.load_documents(spark, data_dir), "doc_id", "text"
    ):
        ids = np.array(library.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.byte_tokens(spark, data_dir)) == expected
