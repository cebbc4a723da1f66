"""Tokenize documents with a Hugging Face ``tokenizers`` tokenizer file."""

import re
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from linkledger.llm.frames import text_or_empty
from linkledger.llm.pieces import (
    ASCII_SPACE,
    PieceCache,
    byte_lookup_table,
    cut,
    token_id_dtype,
    in_byte_set,
)
from linkledger.llm.storage import read_bytes
from linkledger.llm.tasks import sizes_to_offsets, pack_binary, with_arrow_columns

_PROBE_TEXT = " It's    one,\ttwo\n\n\n3 . e.g., don't... THE End.\n\n" + "word".join(
    ["", *string.punctuation, ""]
)
_ASCII_LETTERS = byte_lookup_table(string.ascii_letters.encode())


def _flatten_encodings(encodings: Iterable[list[int]]) -> tuple[list[int], np.ndarray]:
    encodings = list(encodings)
    return list(chain.from_iterable(encodings)), sizes_to_offsets(
        np.fromiter(map(len, encodings), np.int64)
    )


class _Encoder:
    """Per-worker tokenizer. ``whole`` and ``by_word`` both return flat token ids and the offsets of each text."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1
        self._model = self._tokenizer.model
        normalizer = self._tokenizer.normalizer
        letter_range = (
            "A-Za-z"
            if normalizer is not None and normalizer.normalize_str("A") == "a"
            else "a-z"
        )
        self._plain_word = re.compile(rf"\s?([{letter_range}]+)", re.ASCII).fullmatch
        # Don't split on punctuation that appears in added tokens, as that would break those tokens apart.
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._signs = byte_lookup_table(
            bytes(set(string.punctuation.encode()) - set(added_token_chars.encode()))
        )
        self._words = PieceCache(
            lambda words: _flatten_encodings(map(self._encode_word, words)),
            token_id_dtype(self.id_count),
        )

    def _starts_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark word boundaries at whitespace and at punctuation following a letter, which limits word variants."""
        return in_byte_set(data, ASCII_SPACE) | (
            in_byte_set(data, self._signs)
            & np.roll(in_byte_set(data, _ASCII_LETTERS), 1)
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Plain ASCII words skip normalization and pre-tokenization, which dominate the runtime."""
        if plain_match := self._plain_word(word):
            return [token.id for token in self._model.tokenize(plain_match[1].lower())]
        return self._encode_text(word)

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = _flatten_encodings(map(self._encode_text, texts.to_pylist()))
        return np.array(ids, np.uint32), offsets

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = cut(texts, self._starts_word)
        ids, offsets = self._words.encode(words)
        return ids, offsets[first_word_indices]


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _encode(
    texts: pa.Array, tokenizer_json: bytes, end_id: int, by_word: bool, dtype: str
) -> dict:
    encoder = _get_encoder(tokenizer_json)
    ids, offsets = encoder.by_word(texts) if by_word else encoder.whole(texts)
    ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    return {"n_tokens": np.diff(offsets), "token_ids": pack_binary(ids, offsets)}


def tokenize(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, by_word: bool = False
) -> tuple[DataFrame, int]:
    """Return ``docs_df`` with ``n_tokens`` and ``token_ids`` added, and the vocabulary size including ``end_id``.

    Ids are packed using the :func:`~linkledger.llm.pieces.token_id_dtype` for that size. Each document ends with
    ``end_id``; no other special tokens are added. With ``by_word``, each worker tokenizes a distinct word once and
    caches the result, which produces the same ids several times faster. This is only valid for tokenizers that drop
    whitespace, split letters from punctuation, and pass words of ASCII letters to the model unchanged or lowercased.
    """
    tokenizer_json = read_bytes(tokenizer_path)
    encoder = _get_encoder(tokenizer_json)
    probe = pa.array([_PROBE_TEXT])
    if by_word and not np.array_equal(
        encoder.by_word(probe)[0], encoder.whole(probe)[0]
    ):
        raise ValueError(
            f"{tokenizer_path} gives other ids when it is applied word by word."
        )
    id_count = max(encoder.id_count, end_id + 1)
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_chunk(texts: pa.Array) -> dict:
        return _encode(
            texts, tokenizer_broadcast.value, end_id, by_word, token_id_dtype(id_count)
        )

    return (
        with_arrow_columns(
            docs_df, encode_chunk, [text_or_empty()], "n_tokens long, token_ids binary"
        ),
        id_count,
    )
