"""Pivot selection and lookup for a permutation index over cosine similarity."""

import math
from dataclasses import dataclass

import numpy as np

# Maximum number of similarity matrix cells computed at once.
_MAX_CELLS_PER_BLOCK = 4_000_000
# Well above float32 rounding error, so the guarantees about cores (see Pivots) hold exactly.
_MARGIN = 1e-3


@dataclass(frozen=True)
class Pivots:
    """Unit vectors separated by more than twice the threshold angle, ``acos(min_cosine)``.

    Multiple pivots inside a near-duplicate cluster would rank differently for each member, causing missed matches.
    Separation also resolves such clusters without pairwise comparisons: by the triangle inequality, vectors within half
    the threshold angle of a pivot (its *core*) all match each other and never match vectors in another core.
    """

    points: np.ndarray
    min_cosine: float

    @classmethod
    def choose(cls, sample: np.ndarray, min_cosine: float) -> "Pivots":
        """Compute each sampled vector's neighbourhood centroid, then greedily select separated ones, densest first."""
        sample = unit(sample).astype(np.float32)
        centroids = sample.copy()
        density = np.ones(len(sample), np.int64)
        for block in split_row_blocks(len(sample), len(sample)):
            is_near = sample[block] @ sample.T >= min_cosine - _MARGIN
            centroids[block], density[block] = unit(
                is_near.astype(np.float32) @ sample
            ), is_near.sum(axis=1)

        centroids = centroids[np.argsort(-density, kind="stable")]
        max_pivot_cosine = math.cos(min(2 * math.acos(min_cosine), math.pi)) - _MARGIN
        is_selected = np.ones(len(centroids), bool)
        for block in split_row_blocks(len(centroids), len(centroids)):
            for row, is_near in enumerate(
                centroids[block] @ centroids.T >= max_pivot_cosine, block.start
            ):
                if is_selected[row]:
                    is_selected[row + 1 :] &= ~is_near[row + 1 :]
        return cls(centroids[is_selected], min_cosine)

    def describe(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's ``k`` nearest pivots, nearest first, and whether it is in the nearest pivot's core.

        Vectors whose dimension differs from the pivots' all get the same pivots, so every pair of them is a candidate.
        """
        k = min(k, len(self.points))
        nearest = np.tile(np.arange(k, dtype=np.int32), (len(vectors), 1))
        in_core = np.zeros(len(vectors), bool)
        if vectors.shape[1] == self.points.shape[1]:
            for block in split_row_blocks(len(vectors), len(self.points)):
                cosines = unit(vectors[block]).astype(np.float32) @ self.points.T
                top_indices = np.argpartition(cosines, -k, axis=1)[:, -k:]
                top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
                nearest[block] = np.take_along_axis(
                    top_indices, np.argsort(-top_cosines, axis=1), axis=1
                )
                in_core[block] = (
                    top_cosines.max(axis=1)
                    >= math.cos(math.acos(self.min_cosine) / 2) + _MARGIN
                )
        return nearest, in_core


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two so squaring cannot overflow. Cosines are unchanged."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def split_row_blocks(n_rows: int, n_columns: int) -> list[slice]:
    """Split the rows of a matrix into slices small enough to compute at once."""
    step = max(1, _MAX_CELLS_PER_BLOCK // n_columns)
    return [slice(start, start + step) for start in range(0, n_rows, step)]
