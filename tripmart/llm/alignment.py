"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


class Alignment(NamedTuple):
    """The best alignment score and its word span ``start:end`` in the passage."""

    points: int
    start: int
    end: int


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best score and the query and passage end offsets where it first occurs."""
    gap_penalties = GAP_SCORE * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, start=1):
        diagonal = row[:-1] + np.where(passage == word, MATCH_SCORE, MISMATCH_SCORE)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP_SCORE), 0)
        # Gaps that skip passage words depend on the current row, so use a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), query_end, passage_end)
    return best


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment. A reverse pass finds its start using one matrix row."""
    score, query_end, passage_end = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:passage_end][::-1])
    return Alignment(score, passage_end - length, passage_end)


def _score_upper_bound(words: list[int], other_words: list[int]) -> int:
    """Return the best span score in ``words``, assuming every word in ``other_words`` matches."""
    vocabulary = set(other_words)
    penalty = max(MISMATCH_SCORE, GAP_SCORE)
    prefix_sums = np.cumsum(
        [0] + [MATCH_SCORE if word in vocabulary else penalty for word in words]
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def align_with_min_score(
    query: np.ndarray, passage: np.ndarray, min_score: float
) -> Alignment:
    """Return the best alignment if it scores at least ``min_score``, otherwise an empty one.

    Linear-time upper bounds skip the full alignment for pairs with little overlap, such as those
    sharing only a common phrase.
    """
    query_words = query.tolist()
    passage_words = passage.tolist()
    if (
        _score_upper_bound(query_words, passage_words) >= min_score
        and _score_upper_bound(passage_words, query_words) >= min_score
    ):
        alignment = align(query, passage)
        if alignment.points >= min_score:
            return alignment
    return Alignment(0, 0, 0)
