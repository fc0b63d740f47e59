"""Adaptive prefix filtering for the Jaccard similarity of shingle sets.

Shingles are ordered globally by ascending frequency. If a set of ``n`` shingles shares ``overlap``
of them with another set, its first ``n - overlap + k`` contain the first ``k`` shared ones. A
longer prefix costs more lookups, but prunes more candidates by requiring more shared shingles.
``k`` is chosen per set, following Wang, Li and Feng, "Can we beat the prefix filtering?" (2012).
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripmart.llm.batches import is_run_start
from tripmart.llm.frequencies import HashCounts
from tripmart.llm.words import ngrams, tokenize_whitespace

MAX_MATCHES = 8
# Costs are measured in index entries. These constants affect only performance, never the result.
_SHINGLE_VERIFICATION_COST = 0.1
_RARE_SHINGLE_EXPECTED_MATCHES = 0.05
_RAREST_PER_PREFIX = 1.1

_COLUMN_BATCH_SIZE = 4096


class ShingleSet(NamedTuple):
    """Distinct shingles with their prefix, required match count and number of rarest shingles."""

    shingles: np.ndarray
    prefix: np.ndarray
    matches: int
    rarest: int


def distinct_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct ``width``-word shingles."""
    sorted_hashes = map(
        np.sort, ngrams(tokenize_whitespace(texts), width, short_as_one=True).split()
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def count_shared_values(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of ``sets[left]`` and ``sets[right]``.

    Counts are not valid for a set paired with itself.
    """
    used_indices = np.union1d(left, right)
    values = np.concatenate([sets[index] for index in used_indices])
    order = np.argsort(values)
    set_indices = np.repeat(used_indices, [len(sets[index]) for index in used_indices])[
        order
    ]
    is_first = is_run_start(values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    counts = np.zeros((len(left), len(right)), np.int64)
    batch_starts = np.flatnonzero(is_run_start(columns // _COLUMN_BATCH_SIZE)).tolist()
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        batch_columns = columns[batch] % _COLUMN_BATCH_SIZE
        incidence = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
        incidence[set_indices[batch], batch_columns] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


class PrefixFilter:
    """Chooses prefixes and finds similar pairs, given the corpus's shingle frequencies."""

    def __init__(
        self, width: int, threshold: Fraction, frequencies: HashCounts
    ) -> None:
        self.width = width
        self.threshold = threshold
        self.frequencies = frequencies
        self.noise_ceiling = frequencies.noise_ceiling()
        # Every prefix includes all its text's shingles up to this cutoff; most would anyway.
        self.last_of_rarest = frequencies.rarest(
            _RAREST_PER_PREFIX * float(1 - threshold)
        )

    def sets_of(self, texts: pa.Array) -> list[ShingleSet]:
        return [
            self._with_prefix(shingles)
            for shingles in distinct_shingles(texts, self.width)
        ]

    def _with_prefix(self, shingles: np.ndarray) -> ShingleSet:
        """Build a ``ShingleSet`` whose required match count minimizes lookup and verification cost.

        A prefix that hits ``m`` index entries of other sets yields at most ``m / k`` candidates
        with ``k`` matches, so it is extended over rare shingles and stops before frequent ones.
        """
        size = len(shingles)
        if not size:
            return ShingleSet(shingles, shingles, 0, 0)
        min_overlap = -(-size * self.threshold.numerator // self.threshold.denominator)
        max_unmatched = size - min_overlap
        counts = self.frequencies.of(shingles)
        order = np.argsort(counts, kind="stable")
        estimated_hits = (
            counts[order[: max_unmatched + MAX_MATCHES]] - self.noise_ceiling
        )
        hits = np.maximum(estimated_hits, _RARE_SHINGLE_EXPECTED_MATCHES).cumsum()[
            max_unmatched:
        ]
        k_values = np.arange(1, len(hits) + 1)
        costs = k_values + hits + hits / k_values * (size * _SHINGLE_VERIFICATION_COST)
        cutoff_count, cutoff_hash = self.last_of_rarest
        n_rarest = np.count_nonzero(counts < cutoff_count + (shingles <= cutoff_hash))
        length = max(max_unmatched + int(costs.argmin()) + 1, n_rarest)
        return ShingleSet(
            shingles, shingles[order[:length]], length - max_unmatched, n_rarest
        )

    def similar_pairs(
        self,
        sets: list[ShingleSet],
        left: np.ndarray,
        right: np.ndarray,
        pair_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (left, right) index pairs in ``pair_mask`` that meet the Jaccard threshold."""
        sizes = np.array([len(s.shingles) for s in sets])
        suffix_sizes = sizes - [len(s.prefix) for s in sets]
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = -(
            -(sizes[left, None] + sizes[right]) * numerator // (numerator + denominator)
        )
        min_matches = min_overlap - np.maximum(
            suffix_sizes[left, None], suffix_sizes[right]
        )
        candidates = pair_mask & (
            min_overlap <= np.minimum(sizes[left, None], sizes[right])
        )
        candidates &= (
            count_shared_values([s.prefix for s in sets], left, right) >= min_matches
        )
        row_mask = candidates.any(axis=1)
        column_mask = candidates.any(axis=0)
        left = left[row_mask]
        right = right[column_mask]
        submatrix = np.ix_(row_mask, column_mask)
        if not len(left):
            return left, right
        overlap = count_shared_values([s.shingles for s in sets], left, right)
        rows, columns = np.nonzero(
            candidates[submatrix] & (overlap >= min_overlap[submatrix])
        )
        return left[rows], right[columns]
