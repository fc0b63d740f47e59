"""Group near-duplicate embeddings within each label by cosine similarity.

Distinct vectors are hash-partitioned into blocks of bounded size. Each tile (a pair of blocks)
finds candidates by counting collisions on sorted projections, then verifies them by cosine
similarity in double precision.

The tile count is quadratic in the number of vectors to compare. Where it saves work, a label's
vectors are first bucketed by random-hyperplane LSH, using enough independent hash tables to meet
the recall target, and only blocks in the same bucket are compared. Each pair is emitted only by
the first hash table in which it shares a bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
)

from tripmart.llm.batches import list_array
from tripmart.llm.groups import (
    compare_tiles,
    collapse_exact_duplicates,
    assign_duplicate_groups,
    tile_pair_mask,
    tile_sides,
)
from tripmart.llm.projections import (
    CollisionCounter,
    compute_lsh_buckets,
    required_collisions,
    required_hash_tables,
)
from tripmart.llm.rows import digest, key_type, row_key, join_results
from tripmart.operators.joins import materialize_for_join
from tripmart.runtime.scratch import materialize, scratch_folder

THRESHOLD = 0.93
RECALL = 0.99999
PROJECTIONS = 64
BLOCK_VECTORS = 1024
_MAX_HYPERPLANES = 30

_IS_VALID_VECTOR = """
    forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)
"""
_BUCKETED_SCHEMA = "space BINARY, key {}, copies BIGINT, vector ARRAY<DOUBLE>, cuts INT, cells ARRAY<LONG>"
_BUCKET_KEYS = ["space", "layout", "cell"]


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so squares can't overflow."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], layouts: list[int], seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = np.column_stack([batch["cuts"], pc.list_value_length(batch["vector"])])
        for shape in np.unique(shapes, axis=0):
            group = batch.filter((shapes == shape).all(axis=1))
            num_planes = int(shape[0])
            buckets = compute_lsh_buckets(
                _to_scaled_matrix(group["vector"]),
                num_planes,
                layouts[num_planes],
                seed,
            )
            offsets = np.arange(len(group) + 1) * layouts[num_planes]
            yield group.append_column("cells", list_array(buckets.ravel(), offsets))


def _assign_buckets(
    nodes: DataFrame,
    layouts: list[int],
    block_vectors: int,
    seed: int,
    scratch_dir: str,
) -> DataFrame:
    """Assign each node an LSH bucket (``cell``) in every hash table (``layout``).

    The number of hyperplanes is chosen to minimise the number of tiles per node.
    """
    cost_structs = ", ".join(
        f"struct({num_tables} * (1 + count(*) / {block_vectors << num_planes}D) AS tiles, {num_planes} AS cuts)"
        for num_planes, num_tables in enumerate(layouts)
    )
    planes_per_space = nodes.groupBy("space").agg(
        expr(f"least({cost_structs}).cuts").alias("cuts")
    )
    hashed = (
        nodes.select("space", "key", "copies", "vector")
        .join(materialize_for_join(planes_per_space, "spaces", scratch_dir), "space")
        .mapInArrow(
            partial(_hash_vectors, layouts=layouts, seed=seed),
            _BUCKETED_SCHEMA.format(key_type(nodes)),
        )
    )
    hashed = materialize(hashed, "located", scratch_dir)
    return hashed.select("*", posexplode("cells").alias("layout", "cell")).drop("cells")


def _replicate_to_tiles(
    bucketed: DataFrame, block_vectors: int, scratch_dir: str
) -> DataFrame:
    """Replicate each row to every tile (``low``, ``high``) that includes its ``block``."""
    buckets = bucketed.groupBy(_BUCKET_KEYS).count().filter("count > 1")
    buckets = buckets.select(
        *_BUCKET_KEYS, ceil(col("count") / block_vectors).alias("blocks")
    )
    return (
        bucketed.join(materialize_for_join(buckets, "cells", scratch_dir), _BUCKET_KEYS)
        .withColumn("block", expr("pmod(xxhash64(key), blocks)"))
        .withColumn("partner", expr("explode(sequence(0L, blocks - 1))"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("blocks", "partner")
    )


def _find_similar_pairs(
    counter: CollisionCounter, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    left, right = tile_sides(tile)
    candidates = tile_pair_mask(left, right) & counter.candidates(
        unit_vectors[left], unit_vectors[right]
    )
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left, right = left[row_mask], right[column_mask]
    similarities = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
    is_match = candidates[np.ix_(row_mask, column_mask)] & (
        similarities >= counter.threshold
    )
    num_planes = tile["cuts"][0].as_py()
    table_index = tile["layout"][0].as_py()
    for earlier_buckets in compute_lsh_buckets(
        vectors, num_planes, table_index, counter.seed
    ).T:
        is_match &= earlier_buckets[left, None] != earlier_buckets[right]
    left_matches, right_matches = np.nonzero(is_match)
    return left[left_matches], right[right_matches]


def dedup_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    projections: int = PROJECTIONS,
    block_vectors: int = BLOCK_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Flag near-duplicate vectors by adding ``n_links``, ``component_id`` and ``kept``.

    Rows with the same label are linked if their cosine similarity is at least ``threshold``;
    without a ``label_column`` all rows are compared. There are no false positives. A pair exactly
    at the threshold is found with probability at least ``recall`` regardless of table size, and
    more similar pairs with higher probability. ``block_vectors`` bounds memory use per task.

    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id``
    is the minimum id in the connected component, and rows with that id are marked ``kept``; rows
    with a null id never are. A row has no links if its label is null, or its vector is null, empty,
    zero or has a null or non-finite element. Vectors of different lengths are never linked.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    # Split the false-negative budget evenly between LSH bucketing and collision counting.
    miss_rate = (1 - recall) / 2
    table_counts = [
        required_hash_tables(num_planes, threshold, miss_rate)
        for num_planes in range(_MAX_HYPERPLANES + 1)
    ]
    min_collisions = required_collisions(projections, miss_rate)
    counter = CollisionCounter(threshold, projections, min_collisions, seed)

    vector = col(vector_column).cast("ARRAY<DOUBLE>")
    label = col(label_column) if label_column else lit(0)
    key = row_key(id_column, label, size(vector), vector)
    valid_vectors = (
        df.select(key.alias("key"), label.alias("label"), vector.alias("vector"))
        .filter(f"label IS NOT NULL AND {_IS_VALID_VECTOR}")
        .select(
            "key",
            "vector",
            digest(expr("to_json(struct(label, size(vector) AS length))")).alias(
                "space"
            ),
            digest(expr("to_json(struct(label, vector))")).alias("content"),
        )
    )
    with scratch_folder(df.sparkSession) as scratch_dir:
        nodes = materialize(
            collapse_exact_duplicates(valid_vectors), "nodes", scratch_dir
        )
        bucketed = _assign_buckets(
            nodes, table_counts, block_vectors, seed, scratch_dir
        )
        tiled = _replicate_to_tiles(bucketed, block_vectors, scratch_dir)
        edges = compare_tiles(
            tiled, [*_BUCKET_KEYS, "low", "high"], partial(_find_similar_pairs, counter)
        )
        duplicate_groups = assign_duplicate_groups(
            valid_vectors.select("key", "content"), nodes, edges, scratch_dir
        )
        duplicate_groups = materialize(duplicate_groups, "vector_groups")
    with_groups = join_results(
        df,
        key,
        duplicate_groups,
        lambda result: {
            "n_links": coalesce(result["n_links"], lit(0)),
            "component_id": coalesce(result["leader"]["id"], col(id_column)),
        },
    )
    is_representative = col(id_column) == col("component_id")
    return with_groups.withColumn("kept", coalesce(is_representative, lit(False)))
