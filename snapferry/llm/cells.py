"""A locality-sensitive index that assigns each vector to a few cells, so similar vectors almost always share one.

A cell is a random Gaussian direction, or a sum of several when there are very many cells. A vector is assigned to the
cells with the highest dot product (Andoni et al., 2017). The collision probability of two vectors depends only on
their angle, not on the data distribution. Recall can therefore be estimated up front on synthetic pairs at the
similarity threshold, and it is higher for more similar pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

MIN_PROBES = 6

_DIRECTIONS_PER_CODEBOOK = 4096
_NUM_SYNTHETIC_PAIRS = 2000
_BATCH_SIZE = 500


@dataclass(frozen=True)
class CellIndex:
    """A cell combines one direction from each codebook in `books`. Each vector is assigned to `probes` cells."""

    books: np.ndarray
    probes: int

    @classmethod
    def with_recall(
        cls, dim: int, min_cells: int, threshold: float, recall: float
    ) -> CellIndex:
        """Build an index with at least `min_cells` cells and enough probes for `recall` at cosine similarity `threshold`."""
        rng = np.random.default_rng(0)
        num_codebooks = max(math.ceil(math.log(min_cells, _DIRECTIONS_PER_CODEBOOK)), 1)
        index = cls(
            rng.standard_normal(
                (num_codebooks, math.ceil(min_cells ** (1 / num_codebooks)), dim)
            ),
            MIN_PROBES,
        )
        left, right = generate_synthetic_pairs(
            rng, _NUM_SYNTHETIC_PAIRS, dim, threshold
        )
        while share_a_cell(index.cells(left), index.cells(right)).mean() < recall:
            index = replace(index, probes=math.ceil(1.2 * index.probes))
        return index

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of cell IDs per unit vector."""
        batches = np.split(
            unit_vectors, range(_BATCH_SIZE, len(unit_vectors), _BATCH_SIZE)
        )
        return np.concatenate([self._best_cells(batch) for batch in batches])

    def _best_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        cell_ids = np.zeros((len(unit_vectors), 1), np.int64)
        scores = np.zeros((len(unit_vectors), 1))
        for codebook in self.books:
            direction_ids, projections = self._best(unit_vectors @ codebook.T)
            top_indices, scores = self._best(
                (scores[:, :, None] + projections[:, None]).reshape(
                    len(unit_vectors), -1
                )
            )
            candidate_ids = (
                cell_ids[:, :, None] * len(codebook) + direction_ids[:, None]
            ).reshape(len(unit_vectors), -1)
            cell_ids = np.take_along_axis(candidate_ids, top_indices, axis=1)
        return cell_ids

    def _best(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k = min(self.probes, scores.shape[1])
        top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
        return top_indices, np.take_along_axis(scores, top_indices, axis=1)


def share_a_cell(left_cells: np.ndarray, right_cells: np.ndarray) -> np.ndarray:
    """Return, for each row, whether the two arrays have a cell ID in common."""
    return (left_cells[:, :, None] == right_cells[:, None]).any(axis=(1, 2))


def generate_synthetic_pairs(
    rng: np.random.Generator, num_pairs: int, dim: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random pairs of unit vectors with the given cosine similarity. If `dim` is 1, both vectors are identical."""
    bases, _ = np.linalg.qr(rng.standard_normal((num_pairs, dim, 2)))
    anchors = bases[..., 0] * rng.choice([-1, 1], (num_pairs, 1))
    orthogonal = bases[..., -1]
    return anchors, (
        cosine * anchors + math.sqrt(max(1 - cosine**2, 0)) * orthogonal
        if dim > 1
        else anchors
    )
