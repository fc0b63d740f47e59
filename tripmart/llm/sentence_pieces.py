"""Encode texts as their most likely sequence of SentencePiece pieces, and decode them.

Texts aren't normalised, so the round trip is lossless. The vocabulary's whitespace marker
represents a space; a literal marker in the input is encoded with byte fallback.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tripmart.llm.batches import (
    binary_array,
    list_array,
    counts_to_offsets,
    map_texts,
    is_run_start,
    text_bytes,
)
from tripmart.llm.double_array import DoubleArrayTrie, build_trie
from tripmart.llm.rows import with_derived_columns

DEFAULT_MODEL = "piece_bpe_32k.model"
WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Out-of-vocabulary characters score this far below the least likely piece, as in SentencePiece.
_FALLBACK_PENALTY = 10
_SPACE = ord(" ")
_INVALID_UTF8_BYTE = 0xFF
# Each distinct word is segmented once per slice, but the lattice is far larger than the text.
_SLICE_BYTES = 1 << 19
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: a trie, plus log scores and surface bytes indexed by piece id."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    adds_leading_space: bool
    pieces_span_words: bool

    def _lattice(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every matching piece and fallback byte in ``data``."""
        matches = [
            (starts, starts + length, ids)
            for length, starts, ids in self.trie.matches(data)
        ]
        starts, ends, ids = map(np.concatenate, zip(*matches))
        char_index = np.cumsum(data & 0xC0 != 0x80)
        in_vocab = np.zeros(char_index[-1] + 1, bool)
        in_vocab[char_index[starts[char_index[starts] == char_index[ends - 1]]]] = True
        fallback_positions = np.flatnonzero(~in_vocab[char_index])
        return (
            np.concatenate([fallback_positions, starts]),
            np.concatenate([fallback_positions + 1, ends]),
            np.concatenate([self.byte_ids[data[fallback_positions]], ids]),
        )

    def _viterbi(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the best-path piece starting at each byte, or -1 if none starts there.

        Every path crosses the positions that no piece spans, so the segments between them are
        independent. They are solved together, with one vectorised step per byte of the longest
        segment. Ties are broken in favour of the longer final piece.
        """
        starts, ends, ids = self._lattice(data)
        max_ends = np.zeros(len(data) + 1, np.intp)
        np.maximum.at(max_ends, starts + 1, ends)
        positions = np.arange(len(max_ends))
        is_boundary = np.maximum.accumulate(max_ends) == positions
        steps = ends - np.maximum.accumulate(positions * is_boundary)[starts]
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        # Each segment starts with a score of zero, which it reads from position 0.
        origins = starts * ~is_boundary[starts]
        scores = self.scores[ids]
        best_scores = np.full(len(max_ends), -np.inf)
        backpointers = np.zeros(len(max_ends), np.intp)
        best_scores[0] = 0
        step_starts = np.flatnonzero(is_run_start(steps[order])).tolist()
        for edges in map(slice, step_starts, [*step_starts[1:], None]):
            path_scores = best_scores[origins[edges]] + scores[edges]
            np.maximum.at(best_scores, ends[edges], path_scores)
            best_edges = (
                np.flatnonzero(path_scores == best_scores[ends[edges]]) + edges.start
            )
            np.maximum.at(backpointers, ends[best_edges], best_edges)

        path_ids = np.full(len(data), -1, np.int32)
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            path_edges = backpointers[cursors]
            cursors = starts[path_edges]
            path_ids[cursors] = ids[path_edges]
            cursors = cursors[~is_boundary[cursors]]
        return path_ids

    def _segment(self, words: pa.Array) -> pa.Array:
        data, offsets = text_bytes(words)
        delimited = np.insert(data, offsets, _INVALID_UTF8_BYTE)
        path_ids = self._viterbi(delimited)[delimited != _INVALID_UTF8_BYTE]
        return list_array(
            path_ids[path_ids >= 0], counts_to_offsets(path_ids >= 0)[offsets]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        data, offsets = text_bytes(texts)
        if self.adds_leading_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], _SPACE)
            offsets = offsets + counts_to_offsets(non_empty)
        is_word_start = np.zeros(len(data) + 1, bool)
        if not self.pieces_span_words:
            is_word_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = binary_array(data, word_offsets).dictionary_encode()
        pieces = self._segment(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, offsets)
        return list_array(pieces.values, pieces.offsets.to_numpy()[first_word_indices])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Null or unknown ids decode to U+FFFD."""
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.scores)), ids, len(self.scores))
        data, piece_offsets = text_bytes(self.surfaces.take(ids))
        offsets = piece_offsets[
            counts_to_offsets(pc.fill_null(id_lists.value_lengths(), 0).to_numpy())
        ]
        texts = binary_array(data, offsets)
        if not self.adds_leading_space:
            return texts
        without_first_byte = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_first_byte, texts)


def log_scores(model: ModelProto) -> np.ndarray:
    """Return each piece's log probability, using Zipf's law for BPE models, which only have ranks."""
    scores = np.array([piece.score for piece in model.pieces], np.float64)
    if model.trainer_spec.model_type != TrainerSpec.UNIGRAM:
        normal_ids = np.flatnonzero(
            [piece.type == piece.NORMAL for piece in model.pieces]
        )
        weights = 1 / np.arange(1, len(normal_ids) + 1)
        ranked_ids = normal_ids[np.argsort(-scores[normal_ids], kind="stable")]
        scores[ranked_ids] = np.log(weights / weights.sum()).astype(np.float32)
    return scores


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a ``.model`` file with byte fallback; by default the one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = ModelProto.FromString(Path(path).read_bytes())
    if not model.trainer_spec.byte_fallback:
        raise ValueError(f"{path} has no byte fallback, so it can't encode every text")
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    surfaces = []
    surface_to_id = {}
    byte_ids = np.zeros(256, np.intp)
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == piece.BYTE:
            surfaces.append(bytes([int(piece.piece[1:-1], 16)]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif piece.type in (piece.NORMAL, piece.USER_DEFINED):
            surfaces.append(piece.piece.replace(WHITESPACE_MARKER, " ").encode())
            surface_to_id[surfaces[-1]] = piece_id
        else:
            surfaces.append(replacement if piece.type == piece.UNKNOWN else b"")
    scores = log_scores(model)
    # Apply the fallback penalty once per character, on its leading byte.
    scores[byte_ids] = scores.min() - _FALLBACK_PENALTY
    scores[byte_ids[0x80:0xC0]] = 0
    return PieceModel(
        build_trie(surface_to_id),
        scores,
        pa.array([*surfaces, replacement], pa.large_binary()),
        byte_ids,
        adds_leading_space=model.normalizer_spec.add_dummy_prefix,
        pieces_span_words=any(
            re.search(rb"[^ ] ", surface) for surface in surface_to_id
        ),
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether decoding restores the text).

    Null and empty texts have no pieces. Rows are encoded independently, without a shuffle, so
    document ids and duplicate rows don't affect the result.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        round_trip_ok = pc.equal(model.decode(ids), texts.cast(pa.large_binary()))
        return pa.StructArray.from_arrays([ids, round_trip_ok], ["ids", "restored"])

    return with_derived_columns(
        docs,
        map_texts(
            encode, "ids ARRAY<INT>, restored BOOLEAN", text_column, _SLICE_BYTES
        ),
        lambda encoded: {
            "piece_ids": encoded["ids"],
            "n_pieces": size(encoded["ids"]).cast("long"),
            "round_trip": encoded["restored"],
        },
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    ids_column: str = "piece_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode the piece ids in ``ids_column`` into ``text_column``.

    A null list decodes to an empty string, and control pieces are skipped. Null ids, unknown ids
    and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                yield model.decode(id_lists.slice(start, _DECODE_BATCH_SIZE)).cast(
                    pa.binary()
                )

    decoded = arrow_udf(decode, "BINARY")(ids_column).cast("string")
    return df.withColumn(text_column, make_valid_utf8(decoded))
