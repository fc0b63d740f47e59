"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from tripmart.llm import byte_cnn
from tripmart.llm.batches import (
    binary_array,
    enumerate_groups,
    counts_to_offsets,
    map_texts,
    text_bytes,
)
from tripmart.llm.rows import select_keyed_texts

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_CHUNKS = 64


@dataclass(frozen=True)
class QualityModel:
    """A trained CNN, or a constant score if the training data had fewer than two classes."""

    weights: byte_cnn.Weights | None
    only_score: float = 1.0

    def scores(self, texts: pa.Array) -> pa.Array:
        if self.weights is None:
            return pa.array(np.full(len(texts), self.only_score))
        return pa.array(byte_cnn.predict_proba(self.weights, texts))


def held_out(id_column: str = "doc_id") -> Column:
    """Return a predicate for the holdout set: a fixed 25% of ids reserved for evaluation."""
    return coalesce(crc32(col(id_column).cast("string")) % 4 == 2, lit(False))


def _sample_chunks(texts: pa.Array, max_chunks: int) -> pa.Array:
    chunks, counts = byte_cnn.chunk_texts(texts)
    n_sampled = np.minimum(counts, max_chunks)
    rows, positions = enumerate_groups(n_sampled)
    sample = chunks[
        counts_to_offsets(counts)[rows] + positions * counts[rows] // n_sampled[rows]
    ]
    return binary_array(
        sample.ravel(), counts_to_offsets(n_sampled) * byte_cnn.CHUNK_BYTES
    ).cast(pa.binary())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    max_chunks: int = MAX_TRAINING_CHUNKS,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on a sample of the ``docs`` that ``labels`` marks as good (1) or bad (0).

    Samples up to ``max_rows`` documents by id hash, and up to ``max_chunks`` evenly spaced chunks
    from each (at most 16 MB by default). The same input and ``seed`` produce the same model
    regardless of partitioning.

    Null ids, other label values and ids with conflicting labels are ignored, and rows are
    deduplicated. With only one class, every text gets that label as its score; with no labels,
    every text scores 1.
    """
    texts = select_keyed_texts(docs, id_column, text_column).withColumn(
        "id", col("key.id")
    )
    sample_order = [xxhash64(lit(seed), "id"), "id"]
    sampled_labels = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select(col(id_column).alias("id")), "id", "semi")
        .orderBy(sample_order)
        .limit(max_rows)
    )
    chunks = map_texts(partial(_sample_chunks, max_chunks=max_chunks), "BINARY", "text")
    sample = (
        texts.join(broadcast(sampled_labels), "id")
        .select("id", "label", chunks.alias("chunks"))
        .distinct()
        .orderBy(*sample_order, "chunks")
        .limit(max_rows)
        .toArrow()
    )
    targets = sample["label"].to_numpy()
    if len(set(targets)) < 2:
        return QualityModel(None, float(targets.min(initial=1)))
    data, offsets = text_bytes(sample["chunks"].combine_chunks())
    inputs = data.reshape(-1, byte_cnn.CHUNK_BYTES)
    return QualityModel(
        byte_cnn.train(inputs, offsets // byte_cnn.CHUNK_BYTES, targets, seed)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, and ``predicted`` (1 or 0).

    The score uses the full text and nothing else; null is treated as empty. Rows are scored
    independently, without a shuffle. Scores at or above ``threshold`` predict 1.
    """
    scored = docs.withColumn("score", map_texts(model.scores, "DOUBLE", text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter ``docs`` to the rows for which ``score_quality`` predicts 1."""
    return docs.filter(map_texts(model.scores, "DOUBLE", text_column) >= threshold)
