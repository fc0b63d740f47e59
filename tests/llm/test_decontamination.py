"""Test decontamination on synthetic benchmark items, documents and deliberately edited copies."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_docs_df,
    make_sentence,
    read_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows, setting
from tripmart.llm.alignment import (
    GAP_SCORE,
    MATCH_SCORE,
    MISMATCH_SCORE,
    align,
    align_with_min_score,
)
from tripmart.llm.decontamination import drop_contaminated, flag_contamination
from tripmart.llm.queries import benchmark_contamination
from tripmart.operators.joins import BROADCAST_LIMIT_SETTING

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item, start=1):
        for j, passage_word in enumerate(passage, start=1):
            diagonal = scores[i - 1, j - 1] + (
                MATCH_SCORE if item_word == passage_word else MISMATCH_SCORE
            )
            gap = max(scores[i - 1, j], scores[i, j - 1]) + GAP_SCORE
            scores[i, j] = max(0, diagonal, gap)
    return scores.max()


@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert score == reference_alignment_score(item, passage)
    assert score == reference_alignment_score(item, passage[start:end])


@given(SEQUENCES, SEQUENCES)
def test_pruning_keeps_alignments_that_meet_min_score(item, passage):
    item, passage = np.array(item), np.array(passage)
    best = align(item, passage)
    assert align_with_min_score(item, passage, best.points) == best
    assert align_with_min_score(item, passage, best.points + 1) == (0, 0, 0)


def get_matched_item_ids(spark, items, excerpts):
    texts = [
        " ".join([make_sentence(i), *excerpt, make_sentence(1000 + i)])
        for i, excerpt in enumerate(excerpts)
    ]
    benchmark = table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA)
    flagged = flag_contamination(create_docs_df(spark, texts), benchmark)
    return [
        row[1]
        for row in sorted(collect_rows(flagged.select("doc_id", "matches.item_id")))
    ]


def test_shared_passage_matches_all_items_containing_it(spark):
    rng = random.Random("shared")
    passage = words(rng, 200)
    problem = words(rng, 30)
    template = words(rng, 7)
    items = [[*passage, f"q{i}", *words(rng, 15)] for i in range(11)]
    items += [[*problem[:15], str(i), *problem[15:]] for i in range(40)]
    items += [template + words(rng, 25) for _ in range(40)]
    excerpts = [passage, [*problem[:15], "999", *problem[15:]], template]
    assert get_matched_item_ids(spark, items, excerpts) == [
        list(range(11)),
        list(range(11, 51)),
        [],
    ]


def test_detects_short_item_when_only_common_bigrams_remain(spark):
    item = "of the zebra and a yak to the okapi in a tapir is the lemur and to ibex of a".split()
    changed = ["changed" if i % 3 == 2 else word for i, word in enumerate(item)]
    shortened = [word for i, word in enumerate(item) if i % 3 != 2]
    excerpts = [
        ["pad"] * offset + copy
        for copy in (changed, shortened)
        for offset in range(len(item))
    ]
    assert get_matched_item_ids(spark, [item], excerpts) == [[0]] * len(excerpts)


@pytest.mark.parametrize("filter_bits, broadcast_limit", [(25, 1 << 24), (6, -1)])
def test_flags_edited_copies_without_false_positives(
    spark, filter_bits, broadcast_limit
):
    rng = random.Random("items")
    item, long_item = words(rng, 40), words(rng, 400)
    template = "which of the following statements is true".split()
    templated_items = [template + words(rng, 25) for _ in range(30)]
    positives = [
        item,
        [f"{word.upper()}," for word in item],
        ["changed" if i % 3 == 2 else word for i, word in enumerate(item)],
        [word for i, word in enumerate(item) if i % 5],
        [f"{word} indeed" if i % 4 == 0 else word for i, word in enumerate(item)],
        item[20:] + item[:20],
        long_item[100:130],
        templated_items[3],
    ]
    negatives = [item[:7], sorted(item), template, []]
    texts = [
        " ".join([make_sentence(i, 100), *excerpt, make_sentence(1000 + i, 50)])
        for i, excerpt in enumerate([*positives, *negatives, *[item] * 100])
    ]
    benchmark = table(
        spark,
        list(enumerate(map(" ".join, [item, long_item, *templated_items]))),
        BENCHMARK_SCHEMA,
    )
    with setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        flagged = flag_contamination(
            create_docs_df(spark, texts), benchmark, filter_bits=filter_bits
        )
    matches = [
        row[1] for row in sorted(collect_rows(flagged.select("doc_id", "matches")))
    ]
    matched_ids = [
        [match["item_id"] for match in doc_matches] for doc_matches in matches
    ]
    assert matched_ids == [[0]] * 6 + [[1], [5]] + [[]] * 4 + [[0]] * 100
    exact_match = {"item_id": 0, "score": 1.0, "start_word": 100, "end_word": 140}
    assert matches[0] == matches[1] == matches[-1] == [exact_match]
    assert matches[2][0]["score"] == (27 - 13 / 2) / 40


def test_handles_edge_case_documents_and_items(spark):
    item = make_sentence(0, 20)
    stopword_text = "of the and of a to the in a of"
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "the"),
        (5, stopword_text),
    ]
    rows = [
        (1, f"{make_sentence(1, 150_000)}\n{item}"),
        (2, item),
        (2, item),
        (None, item),
        (3, stopword_text),
    ]
    clean = [
        (2, make_sentence(2)),
        (None, make_sentence(3)),
        (4, None),
        (5, ""),
        (5, ""),
        (6, "the"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows + clean), "matches", "item", "seed"
    )
    flagged = flag_contamination(docs, table(spark, items, BENCHMARK_SCHEMA))
    assert_same_rows(
        flagged.selectExpr("doc_id", "contaminated", "string(matches.item_id)"),
        [(doc_id, True, "[5]" if doc_id == 3 else "[null, 1]") for doc_id, _ in rows]
        + [(doc_id, False, "[]") for doc_id, _ in clean],
    )
    assert_extra_columns_preserved(flagged)
    decontaminated = drop_contaminated(docs, table(spark, items, BENCHMARK_SCHEMA))
    assert_same_rows(decontaminated.select("doc_id", "text"), clean)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            create_docs_df(spark, [make_sentence(0)]),
            table(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )


def test_sample_document_flags_are_consistent_with_ngram_overlap(spark, sample_dir):
    def extract_five_grams(text):
        tokens = text.lower().split()
        return set(zip(*(tokens[i:] for i in range(5))))

    items = [
        extract_five_grams(text)
        for (text,) in read_rows(sample_dir, "benchmark", "text")
    ]
    overlap = {}
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        doc_ngrams = extract_five_grams(text)
        overlap[doc_id] = max(len(item & doc_ngrams) / len(item) for item in items)
    flags = collect_rows(
        benchmark_contamination(spark, sample_dir).select("doc_id", "contaminated")
    )
    assert any(flagged for _, flagged in flags)
    assert all(
        overlap[doc_id] > 0 if flagged else overlap[doc_id] < 0.5
        for doc_id, flagged in flags
    )
