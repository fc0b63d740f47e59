"""Compute 64-bit hashes of words and word n-grams for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.batches import enumerate_groups, counts_to_offsets, text_bytes

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables that lowercase ASCII letters and map word delimiters to spaces.
_WHITESPACE_TRANSLATION = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_PUNCTUATION_TRANSLATION = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class HashSequences(NamedTuple):
    """Concatenated hashes of several texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def split(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.hashes[start:end] for start, end in zip(bounds, bounds[1:])]


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned values in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span ``data[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return _mix(blocks + remaining.astype(np.uint64) * _HASH_MULTIPLIER)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    span_ids, block_indices = enumerate_groups((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[span_ids]
    byte_offsets = 8 * (block_indices + 1)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets),
    )
    return hashes.view(np.int64)


def _hash_words(texts: pa.Array, translation: bytes) -> HashSequences:
    data, offsets = text_bytes(texts)
    normalized = np.insert(data, offsets, _SPACE).tobytes().translate(translation)
    data = np.frombuffer(normalized, np.uint8)
    in_word = data != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    first_word_indices = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return HashSequences(hash_spans(data, starts, ends), first_word_indices)


def tokenize_whitespace(texts: pa.Array) -> HashSequences:
    """Split on ASCII whitespace, lowercase ASCII letters and hash each word."""
    return _hash_words(texts, _WHITESPACE_TRANSLATION)


def tokenize_alphanumeric(texts: pa.Array) -> HashSequences:
    """Hash lowercased alphanumeric runs, treating each Chinese or Japanese character as a word."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return _hash_words(texts, _PUNCTUATION_TRANSLATION)


def ngrams(words: HashSequences, n: int, short_as_one: bool = False) -> HashSequences:
    """Hash every sequence of ``n`` consecutive words, in order.

    With ``short_as_one``, a text with at least one but fewer than ``n`` words yields one n-gram.
    """
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - n + 1, np.minimum(lengths, int(short_as_one)))
    # Zero-pad each text so that a short text's n-gram doesn't include words from the next text.
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], n), 0).view(np.uint64)
    window_hashes = np.zeros(max(len(padded) - n + 1, 0), np.uint64)
    for i in range(n):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[i : i + len(window_hashes)]
    offsets = counts_to_offsets(counts)
    shifts = words.offsets[:-1] + n * np.arange(len(lengths)) - offsets[:-1]
    ngram_hashes = window_hashes[np.arange(offsets[-1]) + np.repeat(shifts, counts)]
    return HashSequences(_mix(ngram_hashes).view(np.int64), offsets)
