"""Tokenize texts and extract a word shape and a spelling hash for each token."""

from typing import NamedTuple

import numpy as np

from tripmart.llm.batches import counts_to_offsets
from tripmart.llm.words import hash_spans

# Number of line feeds around each text, so a token's context window never overlaps another text.
PADDING = 3

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_OTHER = 8
_BLANK = 16
_MAX_NUMBER_LENGTH = 20

# Shape ids: one per ASCII symbol and one for all other symbols; numbers by length; then words by
# the class of the first character, the classes of the rest, and length (one, two or more).
_NUMBER_SHAPE_OFFSET = 129
_WORD_SHAPE_OFFSET = _NUMBER_SHAPE_OFFSET + _MAX_NUMBER_LENGTH
_NUM_BASE_SHAPES = _WORD_SHAPE_OFFSET + 3 * 8 * 3
NUM_SHAPES = 2 * _NUM_BASE_SHAPES


class Tokens(NamedTuple):
    """Tokens of padded, concatenated texts. Offsets are code points in the concatenated text."""

    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    spellings: np.ndarray
    is_line_feed: np.ndarray
    text_starts: np.ndarray


def character_classes() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane.

    The last entry is also used for all higher code points.
    """

    def classify(character: str) -> int:
        if character.isalpha():
            return _UPPER if character.isupper() else _LOWER
        if character.isdecimal():
            return _DIGIT
        return _BLANK if character.isspace() and character != "\n" else _OTHER

    return np.array([classify(chr(code)) for code in range(0x10000)], np.uint8)


def tokenize(texts: list[str], classes_by_code: np.ndarray) -> Tokens:
    """Split texts into alphanumeric runs, single symbols and line feeds.

    The shape also encodes whether a token follows the previous one without whitespace. The
    spelling is a hash of the token with ASCII letters lowercased and digits normalised to zero.
    """
    separator = "\n" * PADDING
    codes = np.frombuffer(
        separator.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    classes = classes_by_code.take(codes, mode="clip")
    in_word = classes <= _DIGIT
    in_token = classes != _BLANK
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
    starts = np.flatnonzero(in_token & ~continues_word[:-1])
    ends = np.flatnonzero(in_token & ~continues_word[1:]) + 1

    lengths = ends - starts
    first_codes = codes[starts]
    first_classes = classes[starts]
    rest_classes = np.bitwise_or.reduceat(classes * continues_word[:-1], starts)
    shapes = np.select(
        [first_classes == _OTHER, first_classes | rest_classes == _DIGIT],
        [
            np.minimum(first_codes, 128),
            _NUMBER_SHAPE_OFFSET + np.minimum(lengths, _MAX_NUMBER_LENGTH) - 1,
        ],
        _WORD_SHAPE_OFFSET
        + (first_classes // 2 * 8 + rest_classes) * np.intp(3)
        + np.minimum(lengths, 3)
        - 1,
    )
    is_line_feed = first_codes == ord("\n")
    no_space_before = (starts[1:] == ends[:-1]) & ~is_line_feed[1:] & ~is_line_feed[:-1]
    shapes[1:] += _NUM_BASE_SHAPES * no_space_before

    # For non-ASCII code points, the lowest seven bits are enough to distinguish words.
    byte_codes = codes.astype(np.uint8) | (codes > 127).view(np.uint8) << 7
    normalized = byte_codes.tobytes().translate(
        bytes.maketrans(b"123456789", b"0" * 9).lower()
    )
    spellings = hash_spans(np.frombuffer(normalized, np.uint8), starts, ends)
    text_starts = counts_to_offsets([len(text) + PADDING for text in texts]) + PADDING
    return Tokens(starts, ends, shapes, spellings, is_line_feed, text_starts)
