"""Approximate corpus-wide hash frequencies using a fixed-size counter table."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.batches import iter_sliced_batches

DEFAULT_COUNTER_BITS = 20
_STRIPES = 256
_STRIPE_SCHEMA = "stripe INT, counters BINARY"


class HashCounts(NamedTuple):
    """Counters indexed by a hash's low bits. Collisions can overcount, but never undercount."""

    counters: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return self.counters[hashes & (len(self.counters) - 1)]

    def rarest(self, fraction: float) -> tuple[int, int]:
        """Return the approximate (count, hash) cutoff of the rarest ``fraction`` of occurrences."""
        counts, num_counters = np.unique(self.counters, return_counts=True)
        occurrences = counts * num_counters.astype(np.float64)
        target = fraction * occurrences.sum()
        cutoff_idx = min(np.searchsorted(occurrences.cumsum(), target), len(counts) - 1)
        hash_fraction = (target - occurrences[:cutoff_idx].sum()) / max(
            occurrences[cutoff_idx], 1
        )
        return (
            int(counts[cutoff_idx]),
            min(int(hash_fraction * 2**64), 2**64 - 1) - 2**63,
        )

    def noise_ceiling(self) -> float:
        """Estimate the count that a counter rarely exceeds unless a frequent hash maps to it."""
        p16, median = np.percentile(self.counters, [16, 50])
        return median + 3 * max(median - p16, 1)


def _stripes_to_batches(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    nonzero = {
        stripe: counters.tobytes()
        for stripe, counters in stripes.items()
        if counters.any()
    }
    columns = [
        pa.array(list(nonzero), pa.int32()),
        pa.array(list(nonzero.values()), pa.binary()),
    ]
    yield pa.record_batch(columns, ["stripe", "counters"])


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = defaultdict(int)
    for batch in batches:
        for stripe, counters in zip(batch["stripe"].to_pylist(), batch["counters"]):
            totals[stripe] += np.frombuffer(counters.as_py(), np.int64)
    return totals


def count_hashes(
    texts: DataFrame,
    hash_fn: Callable[[pa.Array], np.ndarray],
    counter_bits: int = DEFAULT_COUNTER_BITS,
) -> HashCounts:
    """Count the hashes of every ``text`` in ``2 ** counter_bits`` counters (minimum 256).

    Each task builds a local counter table. The tables are summed by stripe on the executors, so
    the driver collects only the totals: eight bytes per counter, regardless of corpus size.
    """
    num_counters = max(1 << counter_bits, _STRIPES)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_counters, np.int64)
        for batch in iter_sliced_batches(batches):
            np.add.at(counters, hash_fn(batch["text"]) & (num_counters - 1), 1)
        return _stripes_to_batches(dict(enumerate(counters.reshape(_STRIPES, -1))))

    stripes = (
        texts.select("text")
        .mapInArrow(count_partition, _STRIPE_SCHEMA)
        .repartition("stripe")
        .mapInArrow(
            lambda batches: _stripes_to_batches(_sum_stripes(batches)), _STRIPE_SCHEMA
        )
    )
    totals = np.zeros((_STRIPES, num_counters // _STRIPES), np.int64)
    for stripe, counters in _sum_stripes(stripes.toArrow().to_batches()).items():
        totals[stripe] = counters
    return HashCounts(totals.ravel().astype(np.min_scalar_type(totals.max())))
