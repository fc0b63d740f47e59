"""Similarity search over unit vectors by counting collisions across random projections.

Under a Gaussian projection, the difference between two vectors at distance ``d`` is normal with
standard deviation ``d``. A vector *collides* with a query if its projection falls in a window
centred on the query's. Similar pairs collide in most projections and other pairs in few, so a
collision threshold with high recall still leaves few candidates to verify. Based on Huang et al.,
"Query-aware locality-sensitive hashing" (2015).
"""

import math
from dataclasses import dataclass

import numpy as np

# Window half-width, as a multiple of the distance between a pair at the similarity threshold.
# Such a pair collides in 91% of the projections.
_HALF_WINDOW = 1.7


def random_projections(n_dims: int, count: int, *seed: int) -> np.ndarray:
    """Return ``count`` Gaussian projection vectors as columns, deterministic across tasks."""
    return np.random.default_rng([n_dims, *seed]).standard_normal((count, n_dims)).T


def required_collisions(n_projections: int, miss_rate: float) -> int:
    """Return the highest collision count that can be required without exceeding ``miss_rate``.

    ``miss_rate`` is the false negative rate for a pair at the similarity threshold.
    """
    p = math.erf(_HALF_WINDOW / math.sqrt(2))
    cdf = 0.0
    for k in range(n_projections):
        cdf += math.comb(n_projections, k) * p**k * (1 - p) ** (n_projections - k)
        if cdf > miss_rate:
            return k
    return n_projections


def required_hash_tables(n_planes: int, threshold: float, miss_rate: float) -> int:
    """Return the number of LSH tables needed for a similar pair to share at least one bucket."""
    p_collision = (1 - math.acos(threshold) / math.pi) ** n_planes
    return (
        1
        if p_collision == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-p_collision))
    )


def compute_lsh_buckets(
    vectors: np.ndarray, n_planes: int, layouts: int, seed: int
) -> np.ndarray:
    """Return each vector's bucket in each of ``layouts`` hash tables, one bit per hyperplane."""
    sign_bits = (
        vectors @ random_projections(vectors.shape[1], layouts * n_planes, seed, 1) > 0
    )
    return sign_bits.reshape(len(vectors), layouts, n_planes) @ (
        1 << np.arange(n_planes)
    )


@dataclass(frozen=True)
class CollisionCounter:
    """Selects candidate pairs of unit vectors whose cosine similarity may reach ``threshold``."""

    threshold: float
    lines: int
    needed: int
    seed: int

    def collisions(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Count the projections in which each vector falls within each query's window."""
        projections = random_projections(vectors.shape[1], self.lines, self.seed, 0)
        radius = _HALF_WINDOW * math.sqrt(2 - 2 * self.threshold) + 1e-6
        rank_dtype = np.min_scalar_type(len(vectors))
        counts = np.zeros((len(queries), len(vectors)), np.min_scalar_type(self.lines))
        ranks = np.empty(len(vectors), rank_dtype)
        for centres, values in zip(
            (queries @ projections).T, (vectors @ projections).T
        ):
            order = np.argsort(values)
            ranks[order] = np.arange(len(vectors))
            start = np.searchsorted(values[order], centres - radius, "left").astype(
                rank_dtype
            )
            end = np.searchsorted(values[order], centres + radius, "right").astype(
                rank_dtype
            )
            # Unsigned subtraction wraps for ranks below start, so one comparison tests both bounds.
            counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
        return counts

    def candidates(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return self.collisions(queries, vectors) >= self.needed
