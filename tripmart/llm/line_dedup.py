"""Line-level deduplication across documents.

Texts are split on ``\\n``. Each line is normalized by trimming ASCII whitespace and lowercasing
A to Z. If the normalized line has at least ``min_chars`` code points, all its occurrences are kept
in the lowest-id document that contains it and removed from all other documents.

Lines are shuffled only as 128-bit hashes. The result is one compressed bitmap per document, which
can be stored and applied to the texts later.

A null or empty text is treated as one empty line. Rows with the same id count as one document, so
duplicate rows don't remove each other's lines. Rows with a null id form one document, sorted last.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, lit, size, when

from tripmart.llm.batches import (
    enumerate_groups,
    iter_sliced_batches,
    iter_slices,
    sanitize_text,
)
from tripmart.llm.rows import key_type, select_keyed_texts, row_key, join_results
from tripmart.runtime.scratch import materialize, scratch_folder

MIN_CHARS = 10

_LINE_SCHEMA = (
    "key {}, n_lines BIGINT, position BIGINT, line_hash BINARY, repeated BOOLEAN"
)
_RAW_DEFLATE = -zlib.MAX_WBITS


def pack_bitmap(keep_mask: np.ndarray) -> bytes:
    """Pack a keep mask into a deflated bitmap: one bit per line, most significant bit first."""
    compressor = zlib.compressobj(wbits=_RAW_DEFLATE, memLevel=1)
    return compressor.compress(np.packbits(keep_mask).tobytes()) + compressor.flush()


def unpack_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decompress a bitmap into a boolean mask of the lines to keep."""
    packed = np.frombuffer(zlib.decompress(bitmap, _RAW_DEFLATE), np.uint8)
    return np.unpackbits(packed, count=n_lines).view(bool)


def _rank_documents(batch: pa.RecordBatch) -> np.ndarray:
    return pc.rank(batch["key"].field("id"), tiebreaker="dense").to_numpy()


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per line with its hash, which is null for short lines.

    Lines that also occur in a lower-id document of the same slice are flagged as duplicates here.
    They skip the sort, so a very common line is shuffled for only one document per slice.
    """
    for batch in iter_sliced_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        n_lines = pc.list_value_length(lines).to_numpy().astype(np.int64)
        doc_indices, positions = enumerate_groups(n_lines)
        encoded = pc.ascii_lower(
            pc.ascii_trim_whitespace(lines.flatten())
        ).dictionary_encode()
        distinct, codes = encoded.dictionary, encoded.indices.to_numpy()
        is_short = pc.utf8_length(distinct).to_numpy() < min_chars
        hashes = [
            xxhash.xxh3_128_digest(line)
            for line in distinct.cast(pa.binary()).to_pylist()
        ]
        ranks = _rank_documents(batch)[doc_indices]
        min_ranks = np.full(len(distinct), ranks.max())
        np.minimum.at(min_ranks, codes, ranks)
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_indices),
                "n_lines": n_lines[doc_indices],
                "position": positions,
                "line_hash": pa.array(hashes, pa.binary(), mask=is_short).take(codes),
                "repeated": (ranks != min_ranks[codes]) & ~is_short[codes],
            }
        )


def _find_duplicate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lines whose hash first occurs in an earlier document.

    The input must be sorted by hash, document and position. The only state carried between batches
    is the first occurrence of the most recent hash.
    """
    carryover = []
    for batch in filter(len, batches):
        lines = pa.concat_batches([*carryover, batch])
        hashes = lines["line_hash"]
        ranks = _rank_documents(lines)
        is_new_hash = np.append(
            True, pc.not_equal(hashes[1:], hashes[:-1]).to_numpy(False)
        )
        run_starts = np.flatnonzero(is_new_hash)[np.cumsum(is_new_hash) - 1]
        carryover = [lines.take(run_starts[-1:])]
        yield lines.filter(ranks != ranks[run_starts])


def _pack_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    bitmaps = []
    for line_count, positions in zip(n_lines.to_pylist(), dropped.to_pylist()):
        keep_mask = np.ones(line_count, bool)
        keep_mask[positions] = False
        bitmaps.append(pack_bitmap(keep_mask))
    return pa.array(bitmaps, pa.binary())


def keep_bitmaps(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Return ``key``, ``n_lines``, ``n_dropped`` and ``keep_bitmap`` per distinct id and text."""
    texts = select_keyed_texts(docs, id_column, text_column)
    schema = _LINE_SCHEMA.format(key_type(texts))
    with scratch_folder(docs.sparkSession) as scratch_dir:
        # Materialize the hashes because range partitioning needs an extra pass to find its bounds.
        hashed = texts.mapInArrow(partial(_hash_lines, min_chars=min_chars), schema)
        lines = materialize(hashed, "lines", scratch_dir)
        duplicates = (
            lines.filter("line_hash IS NOT NULL AND NOT repeated")
            .repartitionByRange("line_hash")
            .sortWithinPartitions("line_hash", "key", "position")
            .mapInArrow(_find_duplicate_lines, schema)
            .withColumn("repeated", lit(True))
        )
        # Include every document's first line so documents without duplicates still get a bitmap.
        bitmaps = (
            lines.filter("repeated OR position = 0")
            .union(duplicates)
            .groupBy("key", "n_lines")
            .agg(collect_set(when(col("repeated"), col("position"))).alias("dropped"))
            .select(
                "key",
                "n_lines",
                size("dropped").cast("long").alias("n_dropped"),
                arrow_udf(_pack_bitmaps, "BINARY")("n_lines", "dropped").alias(
                    "keep_bitmap"
                ),
            )
        )
        return materialize(bitmaps, "keep_bitmaps")


def _filter_lines(text: bytes, bitmap: bytes) -> bytes:
    lines = text.split(b"\n")
    return b"\n".join(compress(lines, unpack_bitmap(bitmap, len(lines)).tolist()))


def _apply_bitmaps(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, bitmaps in batches:
        for rows in iter_slices(texts):
            pairs = zip(
                texts[rows].cast(pa.binary()).to_pylist(), bitmaps[rows].to_pylist()
            )
            yield pa.array([_filter_lines(*pair) for pair in pairs], pa.string())


def apply_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Filter each document's lines by its bitmap and add the result columns of ``bitmaps``."""
    filter_lines_udf = arrow_udf(_apply_bitmaps, "STRING").asNondeterministic()
    return join_results(
        docs,
        row_key(id_column, text_column),
        bitmaps,
        lambda result: {
            text_column: filter_lines_udf(
                sanitize_text(text_column), result["keep_bitmap"]
            ),
            **{name: result[name] for name in ("n_lines", "n_dropped", "keep_bitmap")},
        },
    )


def dedup_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Deduplicate lines across ``docs`` by computing and applying their ``keep_bitmaps``."""
    bitmaps = keep_bitmaps(docs, id_column, text_column, min_chars)
    return apply_bitmaps(docs, bitmaps, id_column, text_column)
