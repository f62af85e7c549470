"""Places along a Hilbert curve, for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the curve of each row of ``cells``, whole numbers below ``2 ** bits``.

    Cells that follow each other on the curve touch, so near places mean near
    points.  Going from the coarsest bit to the finest, each axis whose bit is
    set flips the finer bits of the first axis, and otherwise swaps them with
    its own; a Gray code over all axes then gives the digits of the place.
    ``columns * bits`` must not exceed 63.
    """
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for i in range(axes):
            set_ = (x[i] >> bit) & 1 == 1
            swap = np.where(set_, 0, (x[0] ^ x[i]) & finer)
            x[0] ^= np.where(set_, finer, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key
