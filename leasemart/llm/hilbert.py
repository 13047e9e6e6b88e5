"""Hilbert curve indexing of randomly projected and shifted vectors."""

from typing import NamedTuple, Self

import numpy as np

N_AXES = 20
BITS_PER_AXIS = 3

# Each curve's grid is shifted by up to this fraction of each axis, so that the curves' discontinuities don't coincide.
MAX_SHIFT = 0.25


class CurveFamily(NamedTuple):
    """Hilbert curves with independent random axes and shifts, scaled to spread a sample evenly over the grid."""

    radius: float
    axes: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> Self:
        """Fit `n_curves` curves to a sample with one vector per row."""
        rng = np.random.default_rng(seed)
        radius = float(np.hypot.reduce(sample, axis=1, initial=0).max())
        unit_vectors = _project_to_unit_sphere(
            sample, np.zeros(len(sample), bool), radius
        )
        axes, _ = np.linalg.qr(
            rng.standard_normal((n_curves, unit_vectors.shape[1], N_AXES))
        )
        projected = unit_vectors @ axes
        means = projected.mean(axis=1, keepdims=True)
        stds = projected.std(axis=1, keepdims=True)
        return cls(
            radius,
            axes,
            means,
            stds.clip(min=1e-9),
            rng.uniform(0, MAX_SHIFT, means.shape),
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index on each curve."""
        n_components = self.axes.shape[1] - 1
        resized = np.pad(
            vectors[:, :n_components],
            ((0, 0), (0, max(n_components - vectors.shape[1], 0))),
        )
        z_scores = (
            _project_to_unit_sphere(resized, is_query, self.radius) @ self.axes
            - self.centres
        ) / self.spreads
        cdf_values = (1 + np.tanh(0.85 * z_scores)) / 2
        cells = (cdf_values + self.shifts) / (1 + MAX_SHIFT) * 2**BITS_PER_AXIS
        return hilbert_index(cells.astype(np.uint8).T, BITS_PER_AXIS)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell. The first dimension of `cells` holds the coordinates.

    See Skilling, "Programming the Hilbert curve" (2004): undo each level's reflections and swaps, then decode the
    interleaved bits as a Gray code.
    """
    cells = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in cells:
            is_bit_set = axis >> level & 1
            swap_mask = (cells[0] ^ axis) & low_bits_mask * (1 - is_bit_set)
            cells[0] ^= swap_mask | low_bits_mask * is_bit_set
            axis ^= swap_mask
    index = np.zeros(cells.shape[1:], np.int64)
    for level in reversed(range(bits)):
        for axis in cells:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _project_to_unit_sphere(
    vectors: np.ndarray, is_query: np.ndarray, radius: float
) -> np.ndarray:
    """Project the vectors onto a unit sphere with one extra dimension.

    This reduces maximum inner product search to nearest neighbour search.
    See Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs for Inner Product Search" (2015).
    """
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    scaled = (
        vectors
        / np.where(is_query & (norms > 0), norms, np.maximum(norms, radius))[:, None]
    )
    return np.column_stack(
        [scaled, np.sqrt((1 - np.square(scaled).sum(axis=1)).clip(min=0))]
    )
