"""Per-worker cache of token ids for pieces of text, such as words, that have already been encoded."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from linkledger.llm.tasks import pack_binary, unpack_binary

_NEW_PIECE_BATCH_SIZE = 8192
_SLOTS = 1 << 23


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


ASCII_SPACE = byte_lookup_table(b" \t\n\v\f\r")


def in_byte_set(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in a :func:`byte_lookup_table`. Avoids numpy indexing, which upcasts to 64 bits."""
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


def cut(
    texts: pa.Array, boundary_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` before the bytes that ``boundary_fn`` marks; return the pieces and each text's offset in them.

    ``boundary_fn`` receives the concatenated bytes of all texts and the offsets of each text.
    """
    data, offsets = unpack_binary(texts)
    is_boundary = np.append(boundary_fn(data, offsets), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary(data, boundaries), np.searchsorted(boundaries, offsets)


class _BinaryArrayBuffer:
    """Binary array that supports appending without copying existing values. Index 0 holds the empty value."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = bytearray(np.zeros(2, np.int32).tobytes())

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets += (
            (len(self._data) + offsets[1:] * values.itemsize).astype(np.int32).tobytes()
        )
        self._data += values.tobytes()

    def take(self, places: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(places)


class PieceCache:
    """Direct-mapped cache of encoded pieces, cleared when the stored pieces and ids exceed ``max_bytes``.

    ``encode_fn`` takes uncached pieces and returns their concatenated ids and the offsets of each piece. Each
    piece hashes to a slot holding its storage index. Lookups compare the piece itself, so a hash collision only
    causes a cache miss.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], tuple[list[int], np.ndarray]],
        dtype: str,
        max_bytes: int = 64 << 20,
    ) -> None:
        self._encode = encode_fn
        self._dtype = dtype
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._pieces, self._ids = _BinaryArrayBuffer(), _BinaryArrayBuffer()
        self._place_in_slot = np.zeros(_SLOTS, np.int32)

    def _learn(self, pieces: pa.Array) -> None:
        for start in range(0, len(pieces), _NEW_PIECE_BATCH_SIZE):
            batch = pieces[start : start + _NEW_PIECE_BATCH_SIZE]
            texts = [
                piece.decode(errors="replace")
                for piece in batch.to_numpy(zero_copy_only=False)
            ]
            ids, offsets = self._encode(texts)
            self._ids.extend(np.array(ids, self._dtype), offsets)
            self._pieces.extend(*unpack_binary(batch))

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the binary ``pieces`` and the offsets of each piece."""
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False)),
            np.uint64,
            len(distinct),
        )
        slots = (hashes % _SLOTS).astype(np.int64)
        cache_idx = self._place_in_slot.take(slots)
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(cache_idx), distinct).to_numpy(
                zero_copy_only=False
            )
        )
        cache_idx[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(distinct.take(misses))
        self._place_in_slot[slots[misses]] = cache_idx[misses]
        return unpack_binary(
            self._ids.take(cache_idx).take(dict_encoded.indices), self._dtype
        )


def token_id_dtype(id_count: int) -> str:
    """Return the little-endian uint16 dtype if it fits all ids below ``id_count``, otherwise uint32."""
    return "<u2" if id_count <= 1 << 16 else "<u4"
