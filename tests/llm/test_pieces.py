"""Tests that PieceCache returns the correct token IDs across hits, misses and evictions."""

import random

import numpy as np
import pyarrow as pa
import pytest

from linkledger.llm import pieces
from linkledger.llm.tasks import sizes_to_offsets


def code_points(words: list[str]) -> tuple[list[int], np.ndarray]:
    return list(map(ord, "".join(words))), sizes_to_offsets(
        np.array(list(map(len, words)), np.int64)
    )


@pytest.mark.parametrize(
    ("slots", "max_bytes"), [(3, 10**6), (1000, 100), (1000, 10**6)]
)
def test_slot_collisions_and_evictions_do_not_change_ids(monkeypatch, slots, max_bytes):
    monkeypatch.setattr(pieces, "_SLOTS", slots)
    rng = random.Random(0)
    cache = pieces.PieceCache(code_points, "<u4", max_bytes)
    for batch_size in range(60):
        words = [
            "".join(rng.choices("a\0é😀", k=rng.randint(0, 4)))
            for _ in range(batch_size)
        ]
        ids, offsets = cache.encode(pa.array(words, pa.binary()))
        expected_ids, expected_offsets = code_points(words)
        assert (ids.tolist(), offsets.tolist()) == (
            expected_ids,
            expected_offsets.tolist(),
        )


def test_cached_piece_is_not_reencoded():
    cache_misses = []

    def encode(words: list[str]) -> tuple[list[int], np.ndarray]:
        cache_misses.extend(words)
        return code_points(words)

    cache = pieces.PieceCache(encode, "<u2")
    for words in ([b"one", b"two", b"one"], [b"three", b"two"]):
        cache.encode(pa.array(words))
    assert cache_misses == ["one", "two", "three"]
