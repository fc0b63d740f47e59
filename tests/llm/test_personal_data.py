"""Tests for PII detection. All names, numbers and addresses are synthetic."""

import random
import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    make_sentence,
    read_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows
from tripmart.llm import crf
from tripmart.llm.batches import counts_to_offsets
from tripmart.llm.personal_data import Tagger, find_personal_data, fit_tagger
from tripmart.llm.personal_patterns import pattern_spans
from tripmart.llm.queries import personal_data_report
from tripmart.llm.spans import SPANS_TYPE, format_spans
from tripmart.llm.tables import read_table

EXAMPLES_SCHEMA = f"text STRING, spans {SPANS_TYPE}"


def passes_luhn(digits):
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 9 <= len(digits) <= 15,
    ),
}


def spans_by_hand(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def example(seed):
    rng = random.Random(seed)
    name = " ".join(word.capitalize() + "son" for word in words(rng, 2))
    cue, kind, value = rng.choice(
        [
            ("Mrs. ", "name", name),
            ("signed by ", "name", name),
            ("", "phone", "{}-{}-{}0".format(*rng.choices(range(100, 1000), k=3))),
            ("", None, name),
            (
                "",
                None,
                f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}",
            ),
        ]
    )
    prefix = " ".join([*words(rng, rng.randint(0, 6)), cue])
    text = " ".join([prefix + value, *words(rng, rng.randint(0, 6))])
    return text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []


@pytest.fixture(scope="module")
def examples(spark):
    return table(spark, [example(seed) for seed in range(500)], EXAMPLES_SCHEMA)


@pytest.fixture(scope="module")
def tagger(examples):
    return fit_tagger(examples)


def test_pattern_spans_match_reference_regexes_on_dense_fragments():
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "@",
        "_x",
        ".",
        ".9",
        "-",
        " ",
        "+1",
        "(",
        "4111",
        "0",
        "25",
        "256",
        "é٣",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(4000)]
    assert list(map(pattern_spans, texts)) == list(map(spans_by_hand, texts))
    assert {
        span.kind for text in texts for span in pattern_spans(text)
    } == REFERENCE_RULES.keys()


def test_pattern_matching_takes_linear_time_on_long_digit_runs():
    text = "7" * 300_000 + " @ " + "0" * 9_000 + ".1.2.3"
    assert pattern_spans(text) == [("ip", 300_003, 309_009)]


def test_viterbi_and_expected_counts_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 5, 3])
    offsets = counts_to_offsets(lengths)
    emissions = rng.standard_normal((lengths.sum(), 3))
    transitions = rng.standard_normal((4, 4))
    best_labels, marginals, counts = (
        [],
        np.zeros(emissions.shape),
        np.zeros(transitions.shape),
    )
    for rows in map(np.arange, offsets, offsets[1:]):
        paths = list(product(range(3), repeat=len(rows)))
        transition_indices = [tuple(zip(*pairwise([3, *path, 3]))) for path in paths]
        scores = [emissions[rows, path].sum() for path in paths]
        weights = np.exp(
            np.add(
                scores, [transitions[indices].sum() for indices in transition_indices]
            )
        )
        best_labels += paths[weights.argmax()]
        for path, indices, probability in zip(
            paths, transition_indices, weights / weights.sum()
        ):
            marginals[rows, path] += probability
            np.add.at(counts, indices, probability)
    packing = crf.pack_sequences(offsets[:-1], lengths)
    packed = emissions[packing.rows]
    assert crf.viterbi(packed, transitions, packing).tolist() == [
        best_labels[i] for i in packing.rows
    ]
    actual_marginals, actual_counts = crf.expected_counts(packed, transitions, packing)
    assert actual_marginals == pytest.approx(marginals[packing.rows])
    assert actual_counts == pytest.approx(counts)


def test_tagger_is_accurate_on_held_out_examples_and_independent_of_batching(tagger):
    texts, spans = zip(*(example(seed) for seed in range(1000, 1500)))
    predicted_spans = tagger.tag(list(texts))
    assert (
        np.mean(
            [actual == expected for actual, expected in zip(predicted_spans, spans)]
        )
        >= 0.97
    )
    assert predicted_spans[:50] == [tagger.tag([text])[0] for text in texts[:50]]


def test_combines_tagger_spans_with_pattern_spans(spark, tagger):
    line = "é Mrs. Ola Berg has 555-867-5309 or +1 555-867-5309 and ola@example.org"
    long_text = make_sentence(0, 20_000) + "\n" + f"{make_sentence(1)}\n" * 3_000
    rows = [
        (1, None),
        (2, ""),
        (3, line),
        (3, line),
        (None, long_text + "10.0.0.1"),
        (4, " \n "),
    ]
    result_df = find_personal_data(
        with_conflicting_columns(table(spark, rows), "personal_data"), tagger
    )
    line_spans = (
        "email:56:71,phone:36:51",
        "email:56:71,phone:20:32,phone:36:51,name:7:15",
    )
    ip_span = f"ip:{len(long_text)}:{len(long_text) + 8}"
    assert_same_rows(
        result_df.select(
            "doc_id", format_spans("pattern_spans"), format_spans("personal_data")
        ),
        [
            (1, "", ""),
            (2, "", ""),
            (3, *line_spans),
            (3, *line_spans),
            (None, ip_span, ip_span),
            (4, "", ""),
        ],
    )
    assert_extra_columns_preserved(result_df)
    assert "Exchange" not in get_query_plan(result_df)


def test_scattered_long_lines_are_batched_to_reduce_decoding_steps(spark, tagger):
    decoding_steps = spark.sparkContext.accumulator(0)

    class StepCountingTagger(Tagger):
        def tag(self, texts):
            decoding_steps.add(
                max(len(line.split()) for text in texts for line in text.split("\n"))
            )
            return super().tag(texts)

    long_line = "word " * 3_000
    short_lines = "only a few words\n" * 600
    rows = [(n, short_lines if n % 50 else long_line) for n in range(300)]
    find_personal_data(
        table(spark, rows).coalesce(1), StepCountingTagger(**vars(tagger))
    ).collect()
    assert 3_000 <= decoding_steps.value < 3 * 3_000


def test_spans_stay_aligned_with_texts_across_batches(spark, tagger):
    texts = [
        f"{make_sentence(n, 1 + n * 37 % 900)}\n{example(n)[0]}" for n in range(400)
    ]
    texts += [None, "", "\n\n", texts[0], "Mrs. Ola Berg\n" * 5_000]
    docs_df = table(
        spark, [(n % 7 or None, text) for n, text in enumerate(texts)]
    ).coalesce(1)
    rows = find_personal_data(docs_df, tagger).select("text", "personal_data").collect()
    assert len(rows) == len(texts) and any(spans for _, spans in rows)
    assert all(spans == tagger.tag([text or ""])[0] for text, spans in rows)


def test_chunking_wide_viterbi_steps_preserves_labels(monkeypatch):
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 9, 50)
    transitions = rng.standard_normal((4, 4))
    packing = crf.pack_sequences(counts_to_offsets(lengths)[:-1], lengths)
    emissions = rng.standard_normal((lengths.sum(), 3))
    unchunked_labels = crf.viterbi(emissions, transitions, packing).tolist()
    monkeypatch.setattr(crf, "_WIDEST_STEP", 7)
    assert max(current.stop - current.start for _, current in packing.steps()) == 7
    assert crf.viterbi(emissions, transitions, packing).tolist() == unchunked_labels


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (None, None),
            ("", []),
            ("a b", [None, (None, 0, 1), ("x", None, 1), ("x", 0, 9)]),
        ],
        [("a b", [("x", 1, 1), ("x", 2, 0)])],
    ],
)
def test_tagger_trained_without_valid_spans_returns_no_spans(spark, rows):
    assert fit_tagger(table(spark, rows, EXAMPLES_SCHEMA)).tag(["a b", ""]) == [[], []]


def test_report_includes_pattern_spans_and_rarely_flags_clean_documents(
    spark, sample_dir, examples
):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    rows = collect_rows(
        personal_data_report(read_table(spark, sample_dir, "documents"), examples)
    )
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, all_spans in rows:
        spans = spans_by_hand(texts[doc_id])
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(all_spans.split(","))
    assert sum(bool(row[-1]) and not any(row[1:5]) for row in rows) <= 0.01 * len(rows)
