"""Byte-aligned variable-length coding of unsigned 32-bit integers, control bytes apart from data.

Each value takes one to four data bytes, lowest first. Two control bits per value, four
values to a control byte, give its length less one. A table lookup turns control bytes
into lengths, so arrays are decoded without a loop over values.
"""

from __future__ import annotations

import numpy as np

#: Lengths of the four values that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the data bytes of ``values``."""
    values = values.astype("<u4")
    lengths = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``encode`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    padded = np.frombuffer(data + bytes(4), np.uint8)
    fours = np.ndarray((len(data) + 1,), "<u4", padded, 0, (1,))
    return fours[ends - lengths] & MASKS[lengths]
