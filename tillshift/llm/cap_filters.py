"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product exceeds a threshold. The directions
are all concatenations of one codeword from each of a few small random codebooks. There are billions of them,
but an inner product is a sum of one score per codebook, so the filters that a vector passes can be enumerated in
time proportional to their number.
"""

from dataclasses import dataclass

import numpy as np

_PROBES = 512
_MIN_PART_WIDTH = 16


@dataclass(frozen=True)
class CapFilters:
    """Settings for `codewords ** parts` directions, which must far outnumber the vectors to avoid chance collisions.

    The threshold is calibrated so that a fraction `full_share` of random vectors pass at least `min_filters` filters.
    For any other vector, the threshold is lowered until it passes that many, so every vector is indexed.
    """

    parts: int = 4
    codewords: int = 256
    min_filters: int = 24
    full_share: float = 0.1
    seed: int = 0

    def __post_init__(self):
        if (
            not 1 <= self.min_filters <= self.codewords
            or not 1 < self.codewords**self.parts < 2**63
        ):
            raise ValueError(
                "there must be at least min_filters codewords, and fewer than 2^63 directions"
            )


class ProductCode:
    """Filters for vectors of a given dimension. The same settings produce identical filters in every task."""

    def __init__(self, filters: CapFilters, dimension: int):
        self.filters = filters
        rng = np.random.default_rng([filters.seed, dimension])
        part_width = max(_MIN_PART_WIDTH, -(-dimension // filters.parts))
        # A random rotation first spreads each vector's norm evenly across the parts.
        self._rotation = np.linalg.qr(
            rng.standard_normal((filters.parts * part_width, dimension))
        )[0].T
        codebooks = rng.standard_normal((filters.parts, part_width, filters.codewords))
        self._books = (
            codebooks
            / np.linalg.norm(codebooks, axis=1, keepdims=True)
            / np.sqrt(filters.parts)
        )
        probes = normalize_vectors(rng.standard_normal((_PROBES, dimension)))
        sorted_scores = -np.sort(-self.scores(probes))
        self.threshold = np.quantile(
            self._widest_needed(sorted_scores), 1 - filters.full_share
        )

    def scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each codeword's contribution to the inner product, with shape (parts, vectors, codewords)."""
        return (unit_vectors @ self._rotation).reshape(
            len(unit_vectors), self.filters.parts, -1
        ).transpose(1, 0, 2) @ self._books

    def list_decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and the ids of the filters each row passes, ordered by row.

        Directions are built part by part, and a prefix is pruned if even its best completion would not pass.
        """
        scores = self.scores(unit_vectors)
        sort_indices = np.argsort(-scores)
        sorted_scores = np.take_along_axis(scores, sort_indices, axis=2)
        score_gaps = sorted_scores[:, :, :1] - sorted_scores
        slack = sorted_scores[:, :, 0].sum(axis=0) - np.minimum(
            self.threshold, self._widest_needed(sorted_scores) - 1e-12
        )
        row_indices = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        for part_gaps, codewords in zip(score_gaps, sort_indices):
            num_candidates = np.searchsorted(
                part_gaps.min(axis=0), slack.max(), side="right"
            )
            parent_indices, codeword_ranks = np.nonzero(
                part_gaps[row_indices, :num_candidates] <= slack[:, None]
            )
            row_indices = row_indices[parent_indices]
            slack = slack[parent_indices] - part_gaps[row_indices, codeword_ranks]
            filter_ids = (
                filter_ids[parent_indices] * self.filters.codewords
                + codewords[row_indices, codeword_ranks]
            )
        return row_indices, filter_ids

    def _widest_needed(self, sorted_scores: np.ndarray) -> np.ndarray:
        """Return each vector's inner product with its `min_filters`-th nearest direction."""
        k = self.filters.min_filters
        top_scores = sorted_scores[0, :, :k]
        for part_scores in sorted_scores[1:]:
            top_scores = np.sort(
                (top_scores[:, :, None] + part_scores[:, None, :k]).reshape(
                    len(top_scores), -1
                )
            )[:, -k:]
        return top_scores.min(axis=1)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows. They are rescaled first to avoid overflow or underflow when squared."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
