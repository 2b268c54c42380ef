"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, two bits per integer and four integers per control byte, starting at the
least significant bits. Decoding is therefore branchless: one table lookup per control byte locates its data bytes.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# For each control byte, a mask of which of the 16 little-endian bytes of its four integers are stored.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control bytes and data bytes. The last group of four is zero-padded."""
    padded = np.zeros(control_bytes(len(values)) * 4, "<u4")
    padded[: len(values)] = values
    extra_bytes = sum((padded >> bits > 0).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, padded.view(np.uint8).take(_stored_byte_indices(control))


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the stream and return the first `count` integers."""
    decoded = np.zeros(len(control) * 16, np.uint8)
    decoded[_stored_byte_indices(control)] = data
    return decoded.view("<u4")[:count]


def control_bytes(count: int) -> int:
    return (count + 3) // 4


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
