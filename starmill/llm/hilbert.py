"""Hilbert curve indexing in any number of dimensions, based on Skilling, "Programming the Hilbert Curve" (2004)."""

import numpy as np

INDEX_BITS = 63


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each cell's Hilbert index, given `bits` bits per coordinate. Consecutive indices are adjacent cells."""
    axes = cells.T.astype(np.int64, order="C")
    if bits * len(axes) > INDEX_BITS:
        raise ValueError(
            f"{len(axes)} dimensions of {bits} bits do not fit into {INDEX_BITS} bits"
        )

    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(upper_half, low_mask, swap_mask)
            axis ^= swap_mask

    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | (((axis >> level) ^ index) & 1)
    return index
