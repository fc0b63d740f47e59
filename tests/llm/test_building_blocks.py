"""Test slicing, word hashing, hash counts and connected components against reference results."""

import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    reference_components,
    create_docs_df,
    make_sentence,
    to_string_array,
    table,
)
from tests.support import collect_rows
from tripmart.llm.batches import (
    BATCH_BYTES_SETTING,
    set_default_batch_size,
    iter_slices,
)
from tripmart.llm.frequencies import count_hashes
from tripmart.llm.groups import find_connected_components
from tripmart.llm.words import ngrams, tokenize_alphanumeric, tokenize_whitespace

TEXTS = st.lists(st.text("aAbÄ\0 \t\n\xa0", max_size=40), min_size=1, max_size=5)


def assert_hashes_match_values(sequences, values):
    """Assert that equal values have equal hashes and distinct values have distinct hashes."""
    hashes = [sequence.tolist() for sequence in sequences.split()]
    assert list(map(len, hashes)) == list(map(len, values))
    pairs = set(zip(sum(hashes, []), sum(values, [])))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def words_by_hand(text):
    return text.encode().lower().split()


@given(TEXTS, st.integers(1, 300))
def test_slices_cover_every_text_once(texts, size):
    assert (
        sum((texts[rows] for rows in iter_slices(to_string_array(*texts), size)), [])
        == texts
    )


@given(TEXTS)
def test_hashes_uniquely_identify_words(texts):
    sliced = to_string_array("skipped", *texts)[1:]
    assert_hashes_match_values(
        tokenize_whitespace(sliced), list(map(words_by_hand, texts))
    )


@given(TEXTS, st.integers(1, 4), st.booleans())
def test_hashes_uniquely_identify_ngrams(texts, width, keep_short):
    def reference_ngrams(words):
        count = max(len(words) - width + 1, bool(words and keep_short))
        return [tuple(words[i : i + width]) for i in range(count)]

    hashed = ngrams(tokenize_whitespace(to_string_array(*texts)), width, keep_short)
    assert_hashes_match_values(
        hashed, [reference_ngrams(words_by_hand(text)) for text in texts]
    )


def test_default_batch_size_does_not_override_explicit_config(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_SETTING, "32m")
    for session in (default_session, configured_session):
        set_default_batch_size(session)
    assert default_session.conf.get(BATCH_BYTES_SETTING) == str(2 << 20)
    assert configured_session.conf.get(BATCH_BYTES_SETTING) == "32m"


def test_long_word_hashes_depend_on_every_byte():
    texts = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    assert len(set(tokenize_whitespace(to_string_array(*texts)).hashes)) == len(texts)


def test_tokenize_alphanumeric_ignores_unicode_case_and_punctuation():
    texts = ["Élan, “vital”—NO.2", "élan vital no 2", "東京へ", "", "?!"]
    tokens = ["élan", "vital", "no", "2"]
    assert_hashes_match_values(
        tokenize_alphanumeric(to_string_array(*texts)),
        [tokens, tokens, list("東京へ"), [], []],
    )


def test_count_hashes_aggregates_across_partitions(spark):
    texts = [make_sentence(seed) for seed in range(200)]
    counts = count_hashes(
        create_docs_df(spark, texts).repartition(5),
        lambda batch: tokenize_whitespace(batch).hashes,
        10,
    )
    expected = Counter(tokenize_whitespace(to_string_array(*texts)).hashes & 1023)
    assert counts.counters.tolist() == [expected[bucket] for bucket in range(1024)]
    assert (
        counts.of(tokenize_whitespace(to_string_array("the")).hashes)
        > counts.noise_ceiling()
    )


def test_connected_components_converge_to_min_node_for_chains_and_stars(
    spark, tmp_path
):
    nodes = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(nodes[:249], nodes[1:250]),
        *((nodes[250], leaf) for leaf in nodes[251:390]),
    ]
    edges_df = table(spark, edges, "root BIGINT, key BIGINT")
    expected = {
        node: min_id
        for node, _, min_id in reference_components(400, edges)
        if min_id != node
    }
    assert (
        dict(collect_rows(find_connected_components(edges_df, str(tmp_path))))
        == expected
    )
    assert len(list(tmp_path.iterdir())) == 2
