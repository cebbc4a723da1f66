"""Stream VByte codec: byte-aligned variable-length encoding of 32-bit integers with separate control bytes.

The layout follows Lemire, Kurz and Rupp, "Stream VByte" (2018). The data stream stores the one to four low bytes
of each integer. Each control byte stores ``length - 1`` for four integers, starting at the least significant bits.
"""

import numpy as np

GROUP_SIZE = 4

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables indexed by control byte: the four byte lengths, which of the 16 bytes are stored, and the bit masks.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_IS_BYTE_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_MASKS = (_IS_BYTE_STORED * np.uint8(255)).view("<u4")
_GROUP_BYTES = _LENGTHS.sum(axis=1, dtype=np.int64)
_START_OFFSETS = _LENGTHS.cumsum(axis=1, dtype=np.int64) - _LENGTHS


def count_data_bytes(control: np.ndarray) -> np.ndarray:
    """Return the number of data bytes described by each control byte."""
    return _GROUP_BYTES.take(control)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as control bytes and data bytes. The number of values must be a multiple of four."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        extra_bytes[i::GROUP_SIZE] << shift for i, shift in enumerate(_SHIFTS)
    )
    return control, values.view(np.uint8).compress(
        _IS_BYTE_STORED.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode control and data bytes into integers. Offset and mask lookup tables keep this fully vectorized."""
    group_sizes = count_data_bytes(control)
    if group_sizes.sum() != len(data):
        raise ValueError(
            f"The control bytes describe {group_sizes.sum()} data bytes, but there are {len(data)}."
        )
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    uint32_windows = np.ndarray(len(data), "<u4", padded, strides=(1,))
    starts = _START_OFFSETS.take(control, axis=0)
    starts += (group_sizes.cumsum() - group_sizes)[:, None]
    return uint32_windows.take(starts.ravel()) & _MASKS.take(control, axis=0).ravel()
