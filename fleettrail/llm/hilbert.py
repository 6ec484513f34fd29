"""Shifted Hilbert curve keys for random projections of unit vectors."""

import numpy as np

_AXES, _BITS = 12, 5
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell (Skilling, 2004); `cells[i]` is the ith axis."""
    axes = cells.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip_mask = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip_mask ^= (axes[-1] >> bit & 1) * ((1 << bit) - 1)
    axes ^= flip_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


class Curves:
    """Hilbert curves, each with its own random orthogonal projection and random grid shift.

    Neighbours separated by a cell boundary on one curve can thus stay close on another (Liao, Lopez
    and Leutenegger, 2001). Each axis is scaled so that `sample` is roughly uniform across its cells.
    """

    def __init__(self, sample: np.ndarray, count: int, seed: int):
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        self._shape = count, min(_AXES, dimensions)
        bases = np.linalg.qr(rng.normal(size=(count, dimensions, self._shape[1]))).Q
        self._axes = np.hstack(list(bases))
        projected = sample @ self._axes
        self._centres = projected.mean(axis=0)
        self._spreads = projected.std(axis=0) + 1e-12
        self._shifts = rng.uniform(0, _MAX_SHIFT, len(self._centres))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve."""
        normalized = (
            1 + np.tanh((vectors @ self._axes - self._centres) / self._spreads)
        ) / 2
        cells = ((normalized + self._shifts) / (1 + _MAX_SHIFT) * (1 << _BITS)).astype(
            np.uint8
        )
        return hilbert_keys(np.moveaxis(cells.reshape(-1, *self._shape), 2, 0), _BITS)
