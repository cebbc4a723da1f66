"""Encode documents with a byte-level BPE vocabulary, and decode token ids back to text.

Neither operation requires a shuffle. Each task splits its texts into words with numpy, encodes the words missing
from the worker's cache with the :class:`~linkledger.llm.transducer.Transducer`, and gathers the ids with Arrow.
"""

import base64
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.llm.frames import text_or_empty
from linkledger.llm.pieces import (
    ASCII_SPACE,
    PieceCache,
    byte_lookup_table,
    cut,
    token_id_dtype,
)
from linkledger.llm.storage import read_bytes
from linkledger.llm.tasks import pack_binary, unpack_binary, with_arrow_columns
from linkledger.llm.transducer import Transducer, decode_stream

# Pre-tokenization pattern: contractions, letters, numbers, other symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = ASCII_SPACE | byte_lookup_table(b"\xc2\xe1\xe2\xe3")
_ID_BATCH_SIZE = 4096


def _starts_word(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark the last whitespace byte before a word in the same text, where ``SPLIT_PATTERN`` always starts a piece."""
    is_word_byte = np.append(~_WHITESPACE_LEAD_BYTES.take(data), False)
    is_word_byte[offsets] = False
    return ASCII_SPACE.take(data) & is_word_byte[1:]


class ByteBPECodec:
    """Per-worker encoder and decoder built from a rank file's contents (one base64 token and its id per line)."""

    def __init__(self, rank_file: bytes) -> None:
        entries = map(bytes.split, filter(None, rank_file.splitlines()))
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._id_count = max(self.ranks.values()) + 1
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._words = PieceCache(self._encode_words, token_id_dtype(self._id_count))

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(token_by_rank.get, range(self._id_count)), pa.large_binary()
        )

    def _encode_words(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        ids = []
        offsets = [0]
        encode = self._transducer.encode
        for word in words:
            for piece in self._split(word):
                encode(piece.encode(), ids)
            offsets.append(len(ids))
        return ids, np.array(offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of each text."""
        words, word_offsets = cut(texts, _starts_word)
        ids, offsets = self._words.encode(words)
        return ids, offsets[word_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Invert :meth:`encode`, decoding each text incrementally in batches of ids."""
        if ((ids < 0) | (ids >= self._id_count)).any() or (
            tokens := self._tokens.take(ids)
        ).null_count:
            raise ValueError("A token id is not in the vocabulary.")
        data, byte_offsets = unpack_binary(tokens)

        def decode_text(start: int, end: int) -> str:
            batches = (
                data[byte_offsets[i] : byte_offsets[min(i + _ID_BATCH_SIZE, end)]]
                for i in range(start, end, _ID_BATCH_SIZE)
            )
            return "".join(decode_stream(batch.tobytes() for batch in batches))

        return list(map(decode_text, offsets[:-1].tolist(), offsets[1:].tolist()))


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> ByteBPECodec:
    return ByteBPECodec(rank_file)


def _with_codec(
    df: DataFrame,
    rank_file: str,
    compute: Callable[[ByteBPECodec, pa.Array], dict],
    input_col: Column,
    schema: str,
) -> DataFrame:
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(read_bytes(rank_file))
    return with_arrow_columns(
        df,
        lambda values: compute(_get_codec(broadcast_ranks.value), values),
        [input_col],
        schema,
    )


def encode(
    docs: DataFrame,
    rank_file: str,
    packed: bool = False,
    decode_into: str | None = None,
) -> DataFrame:
    """Tokenize each text with ``rank_file``, adding ``n_tokens`` and ``token_ids``. No special tokens are used.

    The ids are an array or, if ``packed``, a binary of little-endian unsigned 32-bit integers. ``decode_into``
    names an optional column for the output of :func:`decode`, computed in the same pass.

    A null or empty text produces no tokens. Rows are encoded independently, so null document ids and duplicate
    rows need no special handling.
    """

    def encode_batch(codec: ByteBPECodec, texts: pa.Array) -> dict:
        ids, offsets = codec.encode(texts)
        token_ids = (
            pack_binary(ids.astype("<u4"), offsets)
            if packed
            else pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
        )
        result = {"n_tokens": np.diff(offsets).astype(np.int64), "token_ids": token_ids}
        return (
            result | {decode_into: pa.array(codec.decode(ids, offsets), pa.string())}
            if decode_into
            else result
        )

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    if decode_into:
        schema += f", `{decode_into}` string"
    return _with_codec(
        docs, rank_file, encode_batch, text_or_empty().cast("binary"), schema
    )


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids``, in either format produced by :func:`encode`, into a ``decoded`` column.

    Null or empty ``token_ids`` decode to an empty string, invalid UTF-8 is replaced with U+FFFD, and an unknown
    id fails the job.
    """

    def decode_batch(codec: ByteBPECodec, token_ids: pa.Array) -> dict:
        if pa.types.is_list(token_ids.type):
            offsets = token_ids.offsets.to_numpy()
            ids = token_ids.flatten().fill_null(-1).to_numpy()
            offsets = offsets - offsets[0]
        else:
            ids, offsets = unpack_binary(token_ids.fill_null(b""), "<u4")
        return {"decoded": pa.array(codec.decode(ids, offsets), pa.string())}

    return _with_codec(
        df, rank_file, decode_batch, F.col("token_ids"), "decoded string"
    )
