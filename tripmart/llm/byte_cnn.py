"""A small byte-level convolutional neural network (CNN) for text classification.

Each text is split into overlapping chunks. Convolution, max pooling and a hidden layer produce one
logit per chunk, and the sigmoid of the mean logit is the text's probability. Each input byte has an
extra flag, set if it continues a repeat of recent bytes, because the filters are too narrow to
detect such repetition.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripmart.llm.batches import enumerate_groups, text_bytes

CHUNK_BYTES = 64
CHUNK_STRIDE = 56
FILTERS = 16
FILTER_BYTES = 4
HIDDEN_UNITS = 16

_REPEAT_BYTES = 6
_MAX_REPEAT_DISTANCE = 20
_PADDING = 0xFF
_VOCAB_SIZE = 2 * 256
_CHUNK_BATCH_SIZE = 128
_ENCODING_BATCH_SIZE = 4096

_STEPS = 500
_TEXTS_PER_CLASS_AND_STEP = 32
_CHUNKS_PER_TEXT_AND_STEP = 4
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


class Weights(NamedTuple):
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping byte chunks, one per row, and each text's chunk count (at least one).

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    data, offsets = text_bytes(texts)
    padded = np.insert(data, np.repeat(offsets[1:], CHUNK_BYTES), _PADDING)
    last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    text_idx, chunk_idx = enumerate_groups(counts)
    starts = offsets[text_idx] + text_idx * CHUNK_BYTES
    starts += np.minimum(chunk_idx * CHUNK_STRIDE, last_starts[text_idx])
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts], counts


def _encode_chunks(chunks: np.ndarray) -> np.ndarray:
    """Encode each chunk as a column of tokens: the byte, plus 256 if it ends an in-chunk repeat."""
    columns = np.ascontiguousarray(chunks.T)
    is_repeat = np.zeros(columns.shape, bool)
    for distance in range(1, _MAX_REPEAT_DISTANCE + 1):
        matches = columns[distance:] == columns[:-distance]
        for _ in range(_REPEAT_BYTES - 1):
            matches = matches[1:] & matches[:-1]
        is_repeat[-len(matches) :] |= matches
    return columns + np.uint16(256) * (is_repeat & (columns != _PADDING))


def _convolve(filters: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Apply the filters at every chunk position. On one-hot input, this is a sum of lookups."""
    output_length = CHUNK_BYTES - FILTER_BYTES + 1
    feature_maps = filters[0].take(tokens[:output_length], axis=0)
    for tap in range(1, FILTER_BYTES):
        feature_maps += filters[tap].take(tokens[tap : tap + output_length], axis=0)
    return feature_maps


def _forward_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled @ weights.hidden + weights.hidden_bias, 0)
    return hidden, hidden @ weights.output + weights.output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def predict_proba(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text, using all of its chunks."""
    chunks, counts = chunk_texts(texts)
    logits = []
    for start in range(0, len(chunks), _ENCODING_BATCH_SIZE):
        tokens = _encode_chunks(chunks[start : start + _ENCODING_BATCH_SIZE])
        pooled = [
            _convolve(weights.filters, tokens[:, i : i + _CHUNK_BATCH_SIZE]).max(axis=0)
            for i in range(0, tokens.shape[1], _CHUNK_BATCH_SIZE)
        ]
        logits.append(_forward_head(weights, np.concatenate(pooled))[1])
    text_idx, _ = enumerate_groups(counts)
    return _sigmoid(np.bincount(text_idx, np.concatenate(logits)) / counts)


def loss_and_gradients(
    weights: Weights, chunks: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss and its gradients.

    Every text must have the same number of consecutive rows in ``chunks``.
    """
    tokens = _encode_chunks(chunks)
    feature_maps = _convolve(weights.filters, tokens)
    argmax = feature_maps.argmax(axis=0)
    pooled = np.take_along_axis(feature_maps, argmax[None], axis=0)[0]
    hidden, chunk_logits = _forward_head(weights, pooled)
    logits = chunk_logits.reshape(len(labels), -1).mean(axis=1)

    grad_output = np.repeat(
        _sigmoid(logits) - labels, len(chunks) // len(labels)
    ) / len(chunks)
    grad_hidden = np.outer(grad_output, weights.output) * (hidden > 0)
    grad_pooled = grad_hidden @ weights.hidden.T
    inputs = tokens[
        argmax + np.arange(FILTER_BYTES)[:, None, None], np.arange(len(chunks))[:, None]
    ]
    grad_filters = [
        np.bincount(weight_idx.ravel(), grad_pooled.ravel(), _VOCAB_SIZE * FILTERS)
        for weight_idx in inputs * FILTERS + np.arange(FILTERS)
    ]
    return np.mean(np.logaddexp(0, logits) - labels * logits), Weights(
        np.reshape(grad_filters, weights.filters.shape),
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_output,
        grad_output.sum(keepdims=True),
    )


def init_weights(rng: np.random.Generator) -> Weights:
    return Weights(
        rng.normal(0, 0.05, (FILTER_BYTES, _VOCAB_SIZE, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        np.full(HIDDEN_UNITS, 0.1),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    )


def train(
    chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int
) -> Weights:
    """Train the network with Adam. Text ``i`` consists of ``chunks[offsets[i]:offsets[i + 1]]``.

    Each step samples a class-balanced minibatch, so both labels must be present. The prior log-odds
    of the labels are added to the output bias after training.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in weights] for _ in range(2)
    )
    class_idx = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, _STEPS + 1):
        batch = np.concatenate(
            [rng.choice(idx, _TEXTS_PER_CLASS_AND_STEP) for idx in class_idx]
        )
        text_idx = np.repeat(batch, _CHUNKS_PER_TEXT_AND_STEP)
        sampled_chunks = chunks[rng.integers(offsets[text_idx], offsets[text_idx + 1])]
        _, gradients = loss_and_gradients(weights, sampled_chunks, labels[batch])
        learning_rate = _LEARNING_RATE * (1 - step / _STEPS)
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    prior_logit = np.log(len(class_idx[1]) / len(class_idx[0]))
    return weights._replace(output_bias=weights.output_bias + prior_logit)
