"""A linear-chain conditional random field (CRF), vectorised across sequences.

The transition matrix has a row and a column per label, plus a final row for the start of a sequence
and a final column for its end.
"""

from typing import NamedTuple

import numpy as np

from tripmart.llm.batches import enumerate_groups, counts_to_offsets

FORBIDDEN_SCORE = -1e4

_EPOCHS = 8
_MIN_STEPS = 150
_BATCH_SIZE = 128
_LEARNING_RATE = 0.3
_REGULARIZATION = 0.1
# Bounds memory use: decoding stores a score per label pair for each position in a time step.
_WIDEST_STEP = 1 << 12


class PackedSequences(NamedTuple):
    """Sequence ``rows`` in time-major order, with the longest sequence first in each time step.

    Step ``t`` occupies ``bounds[t]:bounds[t + 1]`` and continues the leading entries of step
    ``t - 1``.
    """

    rows: np.ndarray
    bounds: list[int]
    is_last: np.ndarray

    def steps(self) -> list[tuple[slice, slice]]:
        """Return (previous, current) slices for each step after the first, splitting wide steps."""
        slice_pairs = []
        for prev_start, curr_start, curr_end in zip(
            self.bounds, self.bounds[1:], self.bounds[2:]
        ):
            for start in range(curr_start, curr_end, _WIDEST_STEP):
                stop = min(start + _WIDEST_STEP, curr_end)
                shift = curr_start - prev_start
                slice_pairs.append(
                    (slice(start - shift, stop - shift), slice(start, stop))
                )
        return slice_pairs


def pack_sequences(starts: np.ndarray, lengths: np.ndarray) -> PackedSequences:
    """Pack one or more non-empty sequences, each spanning rows ``start:start + length``."""
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    steps, ranks = enumerate_groups(batch_sizes)
    seq_idx = longest_first[ranks]
    bounds = counts_to_offsets(batch_sizes).tolist()
    return PackedSequences(
        starts[seq_idx] + steps, bounds, steps == lengths[seq_idx] - 1
    )


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, packed: PackedSequences
) -> np.ndarray:
    """Decode each sequence's best label path from packed ``emissions`` with a column per label."""
    label_trans = transitions[:-1, :-1]
    steps = packed.steps()
    outgoing = label_trans[:, :, None].copy()
    incoming = label_trans.T.copy()
    scores = np.array(emissions.T, order="C")
    scores[:, : packed.bounds[1]] += transitions[-1, :-1, None]
    for prev, curr in steps:
        scores[:, curr] += (scores[:, None, prev] + outgoing).max(axis=0)
    labels = np.zeros(len(emissions), np.intp)
    labels[packed.is_last] = (scores[:, packed.is_last] + transitions[:-1, -1:]).argmax(
        axis=0
    )
    for prev, curr in reversed(steps):
        labels[prev] = (scores.T[prev] + incoming.take(labels[curr], axis=0)).argmax(
            axis=1
        )
    return labels


def expected_counts(
    emissions: np.ndarray, transitions: np.ndarray, packed: PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts by forward-backward."""

    def normalise_rows(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    exp_trans = np.exp(transitions)
    first_step = slice(packed.bounds[1])
    label_trans = exp_trans[:-1, :-1]
    evidence = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    evidence[first_step] *= exp_trans[-1, :-1]
    evidence[packed.is_last] *= exp_trans[:-1, -1]
    forward = evidence.copy()
    backward = np.ones(evidence.shape)
    counts = np.zeros(exp_trans.shape)
    for prev, curr in packed.steps():
        forward[curr] = normalise_rows(forward[prev] @ label_trans * evidence[curr])
    for prev, curr in reversed(packed.steps()):
        message = normalise_rows(evidence[curr] * backward[curr])
        backward[prev] = message @ label_trans.T
        totals = (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
        counts[:-1, :-1] += (forward[prev] / totals).T @ message * label_trans
    marginals = normalise_rows(forward * backward)
    counts[-1, :-1], counts[:-1, -1] = marginals[first_step].sum(0), marginals[
        packed.is_last
    ].sum(0)
    return marginals, counts


def _observed_counts(
    labels: np.ndarray, packed: PackedSequences, num_states: int
) -> np.ndarray:
    prev_labels = np.full(len(labels), num_states - 1)
    for prev, curr in packed.steps():
        prev_labels[curr] = labels[prev]
    counts = np.zeros((num_states, num_states))
    np.add.at(counts, (prev_labels, labels), 1)
    np.add.at(counts, (labels[packed.is_last], -1), 1)
    return counts


def train(
    features: np.ndarray,
    labels: np.ndarray,
    sequences: tuple[np.ndarray, np.ndarray],
    feature_count: int,
    allowed: np.ndarray,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transitions by maximising the regularised likelihood with AdaGrad.

    ``features`` holds each row's feature indices, ``sequences`` is a ``(starts, lengths)`` pair,
    and ``allowed`` is a mask of valid transitions.
    """
    starts, lengths = sequences
    num_labels = len(allowed) - 1
    weights = np.zeros((feature_count, num_labels))
    transitions = np.where(allowed, 0, FORBIDDEN_SCORE)
    if not len(starts):
        return weights, transitions
    shuffled = np.random.default_rng(seed).permutation(len(starts))
    batches = np.array_split(shuffled, -(-len(starts) // _BATCH_SIZE))
    packed_batches = [
        pack_sequences(starts[batch], lengths[batch]) for batch in batches
    ]
    observed = [
        _observed_counts(labels[b.rows], b, len(allowed)) for b in packed_batches
    ]
    grad_sq_sums = [np.full(weights.shape, 1e-2), np.full(transitions.shape, 1e-2)]
    for step in range(max(_EPOCHS * len(batches), _MIN_STEPS)):
        packed = packed_batches[step % len(batches)]
        actual = observed[step % len(batches)]
        active = features[packed.rows]
        errors, expected = expected_counts(
            weights[active.T].sum(axis=0), transitions, packed
        )
        errors[np.arange(len(errors)), labels[packed.rows]] -= 1
        grad_weights = np.column_stack(
            [
                np.bincount(
                    active.ravel(), np.repeat(column, active.shape[1]), feature_count
                )
                for column in errors.T
            ]
        )
        gradients = (
            grad_weights + _REGULARIZATION / len(batches) * weights,
            expected - actual,
        )
        for param, gradient, grad_sq_sum in zip(
            (weights, transitions), gradients, grad_sq_sums
        ):
            grad_sq_sum += gradient**2
            param -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return weights, transitions
