import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_extra_columns_preserved,
    reference_components,
    create_docs_df,
    make_sentence,
    to_string_array,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, setting
from tripmart.llm.crowds import in_tiles
from tripmart.llm.frequencies import HashCounts
from tripmart.llm.groups import tile_pair_mask
from tripmart.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tripmart.llm.prefixes import MAX_MATCHES, PrefixFilter, distinct_shingles
from tripmart.operators.joins import BROADCAST_LIMIT_SETTING


def reference_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_similar_pairs(shingle_sets, threshold):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and len(a & b) >= threshold * len(a | b)
    ]


def make_varied_texts():
    """Build a near-duplicate cluster, an edit chain, short texts, shared passages and excerpts."""
    rng = random.Random(5)

    def apply_random_edits(original, num_edits):
        tokens = list(original)
        for _ in range(num_edits):
            i = rng.randrange(len(tokens))
            tokens[i : i + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
        return tokens

    base = words(rng, 120)
    chain = [words(rng, 90)]
    passage = words(rng, 70)
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 1))
    docs = chain + [apply_random_edits(base, rng.randint(0, 4)) for _ in range(150)]
    docs += [
        rng.choices(["a", "A", "b", "É", "é"], k=rng.randint(0, 8)) for _ in range(100)
    ]
    docs += [passage + words(rng, rng.randint(0, 25)) for _ in range(60)]
    for source in (words(rng, rng.randint(10, 80)) for _ in range(60)):
        docs += [
            source,
            source[: round(len(source) * rng.choice([0.6, 0.62, 0.8, 0.85, 0.87]))],
        ]
    rng.shuffle(docs)
    return [None, *(rng.choice([" ", " ", "\t", "\r\n "]).join(doc) for doc in docs)]


@pytest.mark.parametrize(
    "width, threshold, block_texts, broadcast_limit",
    [(4, "0.85", 16, -1), (2, "0.6", 512, 1 << 24)],
)
def test_degrees_and_components_match_brute_force(
    spark, width, threshold, block_texts, broadcast_limit
):
    texts = make_varied_texts()
    shingle_sets = [reference_shingles(text, width) for text in texts]
    expected = reference_components(
        len(texts), reference_similar_pairs(shingle_sets, Fraction(threshold))
    )
    with setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        joined = jaccard_join(
            create_docs_df(spark, texts),
            shingle_words=width,
            threshold=float(threshold),
            block_texts=block_texts,
        )
    assert_same_rows(
        joined.select("doc_id", "n_links", "component_id", "n_shingles"),
        [(*row, len(shingles)) for row, shingles in zip(expected, shingle_sets)],
    )


def test_components_remain_exact_when_skipping_connected_pairs(spark, monkeypatch):
    texts, tile_row_counts = make_varied_texts(), []
    texts += [f"{make_sentence(9, 100)} {i}" for i in range(1000)]
    shingle_sets = [reference_shingles(text, 5) for text in texts[:-999]]
    expected = reference_components(
        len(shingle_sets), reference_similar_pairs(shingle_sets, Fraction(4, 5))
    )

    def in_tiles_spy(*args):
        tiles = in_tiles(*args)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr("tripmart.llm.jaccard_join.in_tiles", in_tiles_spy)
    deduped = drop_near_duplicates(create_docs_df(spark, texts), block_texts=25)
    assert_same_rows(deduped.select("doc_id"), list({row[2:] for row in expected}))
    # An all-pairs comparison of the 40 near-duplicate blocks would require 40,000 rows.
    assert sum(tile_row_counts) < 8_000


@given(
    st.lists(st.sets(st.integers(0, 24), min_size=1), min_size=2, max_size=8),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
    st.integers(0, 5),
)
def test_prefix_filter_has_no_false_negatives(token_sets, threshold, seed):
    counters = np.random.default_rng(seed).integers(1, 9, 256) ** seed
    prefix_filter = PrefixFilter(1, threshold, HashCounts(counters))
    shingle_sets = prefix_filter.sets_of(
        to_string_array(*(" ".join(map(str, tokens)) for tokens in token_sets))
    )
    rows = np.arange(len(token_sets))
    pair_indices = prefix_filter.similar_pairs(
        shingle_sets, rows, rows, tile_pair_mask(rows, rows)
    )
    assert sorted(zip(*pair_indices)) == reference_similar_pairs(token_sets, threshold)
    for i, j in zip(*pair_indices):
        overlap = np.intersect1d(shingle_sets[i].prefix, shingle_sets[j].prefix)
        assert len(overlap) >= min(shingle_sets[i].matches, shingle_sets[j].matches)


@pytest.mark.parametrize("rare, matches", [(1000, MAX_MATCHES), (203, 3), (201, 1)])
def test_prefix_is_extended_only_with_rare_shingles(rare, matches):
    text = to_string_array(" ".join(map(str, range(1000))))
    frequencies = HashCounts(np.ones(1 << 22, np.int64))
    buckets = distinct_shingles(text, 1)[0] % len(frequencies.counters)
    frequencies.counters[buckets] = np.where(np.arange(1000) < rare, 2, 1_000)
    (shingle_set,) = PrefixFilter(1, Fraction(4, 5), frequencies).sets_of(text)
    assert (shingle_set.matches, len(shingle_set.prefix)) == (matches, 200 + matches)


def make_edge_case_rows():
    long_text = make_sentence(1, 150_000)
    tokens = [f"w{n}" for n in range(24)]
    return [
        (1, long_text),
        (2, f"{long_text} and more"),
        (3, " ".join(tokens)),
        (4, " ".join(tokens[:20])),
        (5, " ".join(tokens[5:])),
        (6, make_sentence(2)),
        (6, make_sentence(2)),
        (6, make_sentence(3)),
        (None, make_sentence(3).upper().replace("Ä", "ä")),
        (None, make_sentence(4)),
        (7, None),
        (8, " \n"),
        (8, " \n"),
    ]


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    joined = jaccard_join(
        with_conflicting_columns(
            table(spark, make_edge_case_rows()), "n_links", "size", "prefix"
        )
    )
    assert_same_rows(
        joined.select("doc_id", "n_links", "component_id"),
        [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), *[(6, 1, 6)] * 3]
        + [(None, 1, 6), (None, 0, None), (7, 0, 7), (8, 0, 8), (8, 0, 8)],
    )
    assert_extra_columns_preserved(joined)


def test_keeps_one_row_per_component(spark):
    rows = make_edge_case_rows()
    deduped = drop_near_duplicates(with_conflicting_columns(table(spark, rows)))
    expected = [rows[i] for i in (0, 2, 4, 5, 7, 9, 10, 11, 12)]
    assert_same_rows(deduped.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(deduped)
