"""Tests for secret scanning. All passwords, keys and tokens are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_extra_columns_preserved,
    read_rows,
    to_string_array,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan
from tripmart.llm.automaton import build_end_automaton, build_search_automaton
from tripmart.llm.queries import document_secrets
from tripmart.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    SecretScanner,
    scan_secrets,
)
from tripmart.llm.spans import format_spans

SCANNER = SecretScanner(DEFAULT_RULES)
BASE_KINDS = [rule.kind for rule in BASE_RULES]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    (ASSIGNMENT_PATTERN, 2, 8),
    (r"AKIA[A-Z0-9]+", 0, 16),
    (r"[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    *(
        "password",
        "Passwd",
        "SECRET",
        "token",
        "toKen",
        "api_key",
        "ApiKey",
        "AKIA",
        "AKIA12",
    ),
    *(
        "=",
        ":",
        " ",
        "  ",
        '"',
        "'",
        "\n",
        "é",
        "\U0001f511",
        "x",
        "ABCDEF",
        "0123456789abcdef",
    ),
]


def base_spans_by_hand(text):
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [(BASE_KINDS[rule_index], start, end) for start, rule_index, end in matches]


def scan_spans(scanner, *texts):
    spans_per_text = scanner.scan(to_string_array(*texts)).to_pylist()
    return [[tuple(span.values()) for span in spans] for spans in spans_per_text]


def test_base_rules_match_reference_regexes_on_dense_fragments():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 150))) for _ in range(3000)
    ]
    assert scan_spans(SCANNER, *texts) == list(map(base_spans_by_hand, texts))


def test_match_below_min_length_still_suppresses_overlapping_match():
    assert scan_spans(
        SCANNER, "token=secret: abcdefghij", "token= secret: abcdefghij"
    ) == [[], []]


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("private_key", "-----BEGIN OPENSSH PRIVATE KEY-----"),
        ("github_token", "ghp_" + "Zz9" * 12),
        ("slack_token", "xoxb-" + "12-Zz" * 4),
        ("stripe_key", "sk_live_" + "Zz9" * 8),
        ("google_key", "AIza" + "Zz9_-" * 7),
        ("web_token", "eyJhZ.eyJzZ." + "Zz" * 8),
        ("bearer_token", "Bearer " + "Zz9" * 8),
        ("url_password", "://user:made-up@"),
    ],
)
def test_detects_known_secret_formats_unless_truncated(kind, secret):
    actual = scan_spans(SCANNER, f"née {secret} etc", f"née {secret[:-1]} etc")
    assert actual == [[(kind, 4, 4 + len(secret))], []]


PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", r"\."]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from("? * + {2} {2,} {0,2}".split())
        ),
    ),
    max_leaves=4,
).filter(lambda pattern: not re.fullmatch(pattern, ""))


@given(PATTERNS, st.text("ab.c", max_size=10))
def test_any_rule_returns_leftmost_longest_matches(pattern, text):
    expected, last_match_end = [], 0
    for start in range(len(text)):
        ends = [
            end
            for end in range(len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        ]
        if ends and start >= last_match_end:
            last_match_end = ends[-1]
            expected.append(("rule", start, last_match_end))
    assert (
        scan_spans(SecretScanner([Rule("rule", pattern)]), text, text) == [expected] * 2
    )


def test_automata_are_minimal():
    # Four states to track the three-character suffix, plus one dead state.
    assert len(build_end_automaton("(a|b)*abb").transitions) == 5
    assert len(build_end_automaton("aa*|a+|aaa").transitions) == 3


@pytest.mark.parametrize("pattern", r"a* (a a) ^a a\b a+? (?=a)b é a{2}{3}".split())
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        build_search_automaton([pattern])


def test_scans_edge_case_rows_without_truncation_or_shuffle(spark):
    long_text = "é" * 2_000_000 + "token" + " " * 3_000 + "=" + "f" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "token=1234"),
        (3, "5678"),
        (None, long_text),
        (None, long_text),
    ]
    result_df = scan_secrets(with_conflicting_columns(table(spark, rows), "secrets"))
    spans = "assign:2000000:2103006,hex:2003006:2103006"
    assert_same_rows(
        result_df.select("doc_id", format_spans("secrets")),
        [(1, ""), (2, ""), (3, ""), (3, ""), (None, spans), (None, spans)],
    )
    assert_extra_columns_preserved(result_df)
    assert "Exchange" not in get_query_plan(result_df)


def test_report_counts_and_hashes_base_rule_spans(spark, sample_dir):
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        spans = base_spans_by_hand(text)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        formatted_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert_same_rows(document_secrets(spark, sample_dir), expected)
