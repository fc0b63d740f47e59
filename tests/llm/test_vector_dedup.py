import math

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    reference_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tripmart.llm.projections import (
    CollisionCounter,
    compute_lsh_buckets,
    required_collisions,
    required_hash_tables,
)
from tripmart.llm.vector_dedup import dedup_vectors

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_pair_with_cosine(cosine, rng):
    base, orthogonal = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
    return np.array([base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal])


# At this vector count, a block size of 2 is small enough to trigger LSH bucketing first.
@pytest.mark.parametrize(
    "count, threshold, block_vectors", [(900, 0.93, 100), (80, 0.99, 2)]
)
def test_edge_counts_and_components_match_brute_force(
    spark, count, threshold, block_vectors
):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((count // 10, 24))[
        rng.zipf(1.5, count) % (count // 10)
    ]
    vectors = centroids + rng.standard_normal(centroids.shape) * math.sqrt(
        1 - threshold
    )
    vectors[::7] = vectors[0]
    labels = (rng.random(count) < 0.1).astype(int)
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= threshold
    ) & (labels[:, None] == labels)
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    embeddings_df = table(
        spark,
        list(zip(range(count), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    )
    result_df = dedup_vectors(
        embeddings_df, threshold=threshold, block_vectors=block_vectors
    )
    assert_same_rows(
        result_df.select("vec_id", "n_links", "component_id", "kept"),
        [(*row, row[0] == row[2]) for row in reference_components(count, edges)],
    )


def test_collision_filter_meets_target_recall_at_threshold_and_rejects_distant_pairs():
    rng = np.random.default_rng(1)
    min_collisions = required_collisions(64, miss_rate=0.1)

    def estimate_candidate_rate(cosine):
        counters = (
            CollisionCounter(0.93, 64, min_collisions, seed) for seed in range(500)
        )
        return np.mean(
            [
                counter.candidates(*make_pair_with_cosine(cosine, rng)[:, None])
                for counter in counters
            ]
        )

    assert 0.88 <= estimate_candidate_rate(0.93) < 1
    assert estimate_candidate_rate(0.5) == 0


def test_lsh_bucketing_meets_target_recall_at_threshold():
    rng = np.random.default_rng(2)
    n_hash_tables = required_hash_tables(12, 0.93, miss_rate=0.1)
    buckets = [
        compute_lsh_buckets(make_pair_with_cosine(0.93, rng), 12, n_hash_tables, seed)
        for seed in range(1000)
    ]
    assert 0.88 <= np.mean([(left == right).any() for left, right in buckets]) <= 0.96


def test_leaves_invalid_vectors_unmatched_and_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 2)]
    rows += [(33, [1.0, 0.0, 0.0], 1), (34, [-1.0, 0.0], 1), (35, [1.0] * 50_000, 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(1, [1.0, 0.0], 1)] * 2 + [
        (2, [1e300, 1e299], 1),
        (None, [1e-300, 0.0], 1),
    ]
    result_df = dedup_vectors(
        with_conflicting_columns(
            table(spark, rows, EMBEDDINGS_SCHEMA), "kept", "vector", "space"
        )
    )
    assert_same_rows(
        result_df.select("vec_id", "n_links", "component_id", "kept"),
        [
            *singletons,
            (1, 3, 1, True),
            (1, 3, 1, True),
            (2, 3, 1, False),
            (None, 3, 1, False),
        ],
    )
    assert_extra_columns_preserved(result_df)
