"""Hilbert curve positions of projected vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIMENSIONS = 8
BITS = 7  # per dimension; a position has DIMENSIONS * BITS bits


def positions(cells: np.ndarray) -> np.ndarray:
    """Position on the Hilbert curve of every row of cells, DIMENSIONS numbers of BITS bits each."""
    x = cells.T.astype(np.int64).copy()
    for bit in range(BITS - 1, 0, -1):  # undo the rotations of ever smaller cubes
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(BITS - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(flip)
    for bit in range(BITS - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit) & 1
    return key


@dataclass
class Curves:
    """Several curves, each over a random projection and shifted by a random part of the cube."""

    projections: np.ndarray  # curve, vector dimension, DIMENSIONS
    low: np.ndarray  # curve, DIMENSIONS
    width: np.ndarray
    shift: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, n_curves: int, seed: int) -> Curves:
        """Curves whose cubes hold the sample; what lies outside is moved to the border."""
        rng = np.random.default_rng(seed)
        projections = rng.standard_normal((n_curves, sample.shape[1], DIMENSIONS))
        seen = np.einsum("nd,cdk->cnk", sample, projections)
        low, high = seen.min(axis=1), seen.max(axis=1)
        return cls(projections, low, np.maximum(high - low, 1e-12), rng.random((n_curves, DIMENSIONS)) / 2)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Position of every vector on every curve: an array of (curve, vector)."""
        out = np.empty((len(self.projections), len(vectors)), np.int64)
        for k, p in enumerate(self.projections):
            place = np.clip((vectors @ p - self.low[k]) / self.width[k], 0, 1) / 2 + self.shift[k]
            out[k] = positions(np.minimum((place * (1 << BITS)).astype(np.int64), (1 << BITS) - 1))
        return out
