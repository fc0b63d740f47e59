"""Helpers for processing texts with NumPy in Spark tasks, in slices that fit the CPU cache."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 1 << 20
# Fixed per-row overhead, so that slices of empty texts are also bounded.
_ROW_BYTES = 64

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to two slices unless the user has already configured a size.

    Each task holds several copies of a batch outside the JVM heap, which is expensive at Spark's
    default of 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices of about ``slice_bytes`` each.

    Texts are never split, so a slice that ends in a long text may be larger.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(
        is_run_start(counts_to_offsets(sizes)[:-1] // slice_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_sliced_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each record batch by applying ``iter_slices`` to its ``text`` column."""
    return (batch[rows] for batch in batches for rows in iter_slices(batch["text"]))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of sanitized texts as a UDF. It must return one value per text."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_slices(texts, slice_bytes):
                yield func(texts[rows])

    # Nondeterministic so the optimizer doesn't copy the UDF into later filters and run it twice.
    return arrow_udf(apply_to_slices, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. Inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive group sizes, return each element's group and its index within it."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts
