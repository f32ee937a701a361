"""Bit counts over many 64-bit hashes."""

from __future__ import annotations

import numpy as np

#: Hashes whose bits are counted at once.
CHUNK = 1 << 16
#: For each byte, its eight bits as the eight bytes of one integer, so that one addition counts eight bits.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def count_set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes set each bit, the highest bit first."""
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        some = hashes[at:at + CHUNK].astype(">u8")
        lanes = SPREAD[some.view(np.uint8).reshape(-1, 8)]
        sums = np.add.reduceat(lanes, np.arange(0, len(some), 255))  # a byte counts to 255
        total += sums.view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return total
