"""Personal data (PII) detection using regex patterns and a tagger trained on labelled examples.

The tagger is a conditional random field (CRF) over the tokens of each line. Its features are the
word shapes and frequent words in a window around each token. It predicts BIO labels: a token
begins a span of some kind, is inside one, or is outside all spans.
"""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    length,
    lit,
    pmod,
    size,
    split,
    xxhash64,
)

from tripmart.llm import crf
from tripmart.llm.batches import (
    counts_to_offsets,
    map_texts,
    is_run_start,
    sanitize_text,
)
from tripmart.llm.personal_patterns import PATTERNS, PREFILTER_PATTERN, pattern_spans
from tripmart.llm.rows import with_derived_columns
from tripmart.llm.spans import SPANS_TYPE, Span, spans_to_arrow
from tripmart.llm.word_shapes import (
    PADDING,
    NUM_SHAPES,
    Tokens,
    character_classes,
    tokenize,
)

MAX_TRAINING_ROWS = 5_000
MAX_TRAINING_CHARS = 1_000
# Rarer words are excluded from the vocabulary so the tagger learns shapes, not specific values.
MIN_WORD_COUNT = 12

_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_WORD_OFFSETS = (-3, -2, -1, 0, 1, 2)
# Texts are sorted within a slice, tagged a group at a time, and scored in blocks of tokens.
_SLICE_BYTES = 1 << 24
_GROUP_BYTES = 1 << 19
_BLOCK_TOKENS = 1 << 12


def _extract_features(tokens: Tokens, vocabulary: np.ndarray) -> list[np.ndarray]:
    """Return an array of per-token feature ids for each shape offset and word offset."""
    vocab_indices = pc.index_in(tokens.spellings, pa.array(vocabulary))
    word_ids = vocab_indices.fill_null(len(vocabulary)).to_numpy()
    features, base_id = [], 0
    for values, cardinality, offsets in (
        (tokens.shapes, NUM_SHAPES, _SHAPE_OFFSETS),
        (word_ids, len(vocabulary) + 1, _WORD_OFFSETS),
    ):
        for offset in offsets:
            features.append(np.roll(values, -offset) + base_id)
            base_id += cardinality
    return features


def _line_token_ranges(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the first token index and token count of each line, skipping lines without tokens."""
    line_feeds = np.flatnonzero(tokens.is_line_feed)
    lengths = np.diff(line_feeds) - 1
    return line_feeds[:-1][lengths > 0] + 1, lengths[lengths > 0]


def _span_token_ranges(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first token index and token count of each span."""
    is_begin = labels % 2 == 1
    starts = np.flatnonzero(is_begin)
    boundaries = np.flatnonzero(is_begin | (labels == 0))
    return starts, boundaries[np.searchsorted(boundaries, starts, "right")] - starts


def _block_slices(n_tokens: int) -> list[slice]:
    return [
        slice(start, start + _BLOCK_TOKENS)
        for start in range(0, n_tokens, _BLOCK_TOKENS)
    ]


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Kind ``k`` has begin label ``2k + 1`` and inside label ``2k + 2``.

    A linear-chain CRF doesn't model span length, so a small per-token gain can extend a span across
    a repetitive line. Spans longer than ``max_tokens``, twice the longest training span of their
    kind, are discarded.
    """

    kinds: list[str]
    max_tokens: np.ndarray
    classes: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Predict the spans of each text, sorted by start offset."""
        spans: list[list[Span]] = [[] for _ in texts]
        tokens = tokenize(texts, self.classes)
        line_starts, line_lengths = _line_token_ranges(tokens)
        if not len(line_starts):
            return spans
        packing = crf.pack_sequences(line_starts, line_lengths)
        emissions = self._emissions(tokens, packing.rows)
        labels = np.zeros(len(tokens.starts), np.intp)
        labels[packing.rows] = crf.viterbi(emissions, self.transitions, packing)

        first, span_lengths = _span_token_ranges(labels)
        within_limit = span_lengths <= self.max_tokens[labels[first] // 2]
        first, last = first[within_limit], (first + span_lengths - 1)[within_limit]
        text_indices = (
            np.searchsorted(tokens.text_starts, tokens.starts[first], "right") - 1
        )
        offsets = tokens.text_starts[text_indices]
        fields = (
            labels[first] // 2,
            tokens.starts[first] - offsets,
            tokens.ends[last] - offsets,
        )
        for text_idx, (kind, start, end) in zip(
            text_indices, np.column_stack(fields).tolist()
        ):
            spans[text_idx].append(Span(self.kinds[kind], start, end))
        return spans

    def _emissions(self, tokens: Tokens, token_indices: np.ndarray) -> np.ndarray:
        """Compute per-label emission scores for ``token_indices`` in cache-sized blocks."""
        n_labels = self.weights.shape[1]
        dtype = self.weights.dtype
        features = _extract_features(tokens, self.vocabulary)
        scores = np.zeros((len(tokens.starts), n_labels), dtype)
        for block in _block_slices(len(scores)):
            for feature_ids in features:
                scores[block] += self.weights.take(feature_ids[block], axis=0)
        del features
        # Use column-major order because the decoder reads one label at a time.
        emissions = np.empty((len(token_indices), n_labels), dtype, order="F")
        for block in _block_slices(len(token_indices)):
            emissions[block] = scores.take(token_indices[block], axis=0)
        return emissions


def _label_tokens(
    tokens: Tokens, annotations: list[list[dict]], kinds: list[str]
) -> np.ndarray:
    labels = np.zeros(len(tokens.starts), np.intp)
    for text_start, spans in zip(tokens.text_starts, annotations):
        for span in spans:
            start = np.searchsorted(tokens.ends, text_start + span["start"], "right")
            end = np.searchsorted(tokens.starts, text_start + span["end"])
            if start < end and not labels[start:end].any():
                is_begin = np.append(True, tokens.is_line_feed[start : end - 1])
                labels[start:end] = 2 * kinds.index(span["kind"]) + 2 - is_begin
    return labels


def _allowed_transitions(n_kinds: int) -> np.ndarray:
    """Build the BIO transition mask: an inside label must follow a label of the same kind."""
    allowed = np.ones((2 * n_kinds + 2,) * 2, bool)
    for inside_label in range(2, 2 * n_kinds + 1, 2):
        allowed[:, inside_label] = False
        allowed[inside_label - 1 : inside_label + 1, inside_label] = True
    return allowed


def fit_tagger(
    labelled: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_chars: int = MAX_TRAINING_CHARS,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on short examples, each a ``text`` annotated with all its ``spans``.

    Samples, by hash, at most ``max_rows`` distinct examples of up to ``max_chars`` code points.
    Null texts and null span lists are treated as empty. A span is ignored if it has a null field,
    is out of bounds or overlaps one listed earlier. A tagger trained without spans predicts none.
    """
    text = sanitize_text("text")
    valid_spans = F.filter(
        coalesce(col("spans"), array().cast(SPANS_TYPE)),
        lambda span: span["kind"].isNotNull()
        & (span["start"] >= 0)
        & (span["end"] <= length(text)),
    )
    sample = (
        labelled.select(text.alias("text"), valid_spans.alias("spans"))
        .filter(length("text") <= max_chars)
        .distinct()
        .orderBy(xxhash64(lit(seed), "text", "spans"))
        .limit(max_rows)
        .toArrow()
    )
    annotations = sample["spans"].to_pylist()
    classes = character_classes()
    kinds = sorted({span["kind"] for spans in annotations for span in spans})
    tokens = tokenize(sample["text"].to_pylist(), classes)
    words, counts = np.unique(tokens.spellings, return_counts=True)
    vocabulary = words[counts >= MIN_WORD_COUNT]
    labels = _label_tokens(tokens, annotations, kinds)
    span_starts, span_lengths = _span_token_ranges(labels)
    max_lengths = np.zeros(len(kinds), np.intp)
    np.maximum.at(max_lengths, labels[span_starts] // 2, span_lengths)
    crf_params = crf.train(
        np.column_stack(_extract_features(tokens, vocabulary)),
        labels,
        _line_token_ranges(tokens),
        len(_SHAPE_OFFSETS) * NUM_SHAPES + len(_WORD_OFFSETS) * (len(vocabulary) + 1),
        _allowed_transitions(len(kinds)),
        seed,
    )
    weights, transitions = (values.astype(np.float32) for values in crf_params)
    return Tagger(kinds, 2 * max_lengths, classes, vocabulary, weights, transitions)


def _find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    prefilter_hits = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        pattern_spans(text.as_py()) if hit else []
        for text, hit in zip(texts, prefilter_hits)
    ]


def build_pattern_examples(
    docs: DataFrame,
    text_column: str = "text",
    max_rows: int = 1_000,
    max_chars: int = 400,
) -> DataFrame:
    """Label corpus lines with the regex patterns to give the tagger in-domain training examples.

    Samples, by hash, one line of up to ``max_chars`` from each of at most ``max_rows`` texts.
    """
    text = sanitize_text(text_column)
    lines = split(text, "\n")
    line = get(lines, pmod(F.hash(text), size(lines)))
    sample = (
        docs.select(line.alias("text"), xxhash64(text).alias("order"))
        .filter(length("text").between(1, max_chars))
        .orderBy("order")
        .limit(max_rows)
    )
    spans = map_texts(
        lambda texts: spans_to_arrow(_find_pattern_spans(texts)), SPANS_TYPE, "text"
    )
    return sample.select("text", spans.alias("spans"))


def _merge_spans(
    matched: list[Span], tagged: list[Span], kinds: list[str]
) -> list[Span]:
    """Merge regex matches with the ``tagged`` spans that overlap none, sorted by kind and start."""
    by_start = sorted(matched, key=lambda span: span.start)
    starts = [span.start for span in by_start]
    max_ends = [0, *accumulate((span.end for span in by_start), max)]
    disjoint = [
        span for span in tagged if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(
        matched + disjoint, key=lambda span: (kinds.index(span.kind), span.start)
    )


def _map_by_length_bucket(
    compute: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Apply ``compute`` to texts bucketed by maximum line length, preserving input order.

    Lines are decoded in parallel, so a bucket takes one step per token of its longest line.
    """
    order = np.argsort([max(map(len, text.as_py().split("\n"))) for text in texts])
    sizes = pc.binary_length(texts).to_numpy()[order] + PADDING
    starts = np.flatnonzero(is_run_start(counts_to_offsets(sizes)[:-1] // _GROUP_BYTES))
    results = pa.concat_arrays(
        [compute(texts.take(rows)) for rows in np.split(order, starts[1:])]
    )
    return results.take(np.argsort(order))


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text_column: str = "text"
) -> DataFrame:
    """Add ``pattern_spans`` (regex matches) and ``personal_data`` (regex and tagger spans).

    Tagger spans that overlap a regex match are dropped. Both lists are sorted by kind, pattern
    kinds first, then by start offset. Null and empty texts have no spans. Each row is processed in
    full and independently, without a shuffle, so ids and duplicate rows don't affect the result.
    """
    kinds = list(dict.fromkeys([*PATTERNS, *tagger.kinds]))

    def detect_spans(texts: pa.Array) -> pa.Array:
        matched = _find_pattern_spans(texts)
        tagged = tagger.tag(texts.to_pylist())
        merged = [_merge_spans(*pair, kinds) for pair in zip(matched, tagged)]
        span_arrays = [spans_to_arrow(matched), spans_to_arrow(merged)]
        return pa.StructArray.from_arrays(span_arrays, ["certain", "merged"])

    detect_by_bucket = partial(_map_by_length_bucket, detect_spans)
    return with_derived_columns(
        docs,
        map_texts(
            detect_by_bucket,
            f"certain {SPANS_TYPE}, merged {SPANS_TYPE}",
            text_column,
            _SLICE_BYTES,
        ),
        lambda result: {
            "pattern_spans": result["certain"],
            "personal_data": result["merged"],
        },
    )
