"""Scan texts for passwords, keys and tokens, matching all rules in one pass over the bytes."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.automaton import (
    SEPARATOR,
    build_end_automaton,
    build_search_automaton,
    build_start_automaton,
)
from tripmart.llm.batches import map_texts, text_bytes
from tripmart.llm.spans import SPANS_TYPE, Span, spans_to_arrow


class Rule(NamedTuple):
    """A secret detection rule. A trailing ``[...]+`` must match at least ``min_tail`` bytes.

    A shorter match is dropped, but still suppresses overlapping matches of the same rule.
    """

    kind: str
    pattern: str
    min_tail: int = 1


# Generic secrets: credential assignments, cloud access key ids and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        min_tail=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_tail=12),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Documented formats of common keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN (([DR]SA|EC|OPENSSH|PGP|ENCRYPTED) )?PRIVATE KEY[A-Z ]*-----",
    ),
    Rule("github_token", r"(gh[oprsu]|github_pat)_[A-Za-z0-9_]+", min_tail=36),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_tail=20),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]+", min_tail=24),
    Rule("google_key", r"AIza[A-Za-z0-9_-]+", min_tail=35),
    Rule(
        "web_token",
        r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
        min_tail=16,
    ),
    Rule("bearer_token", r"Bearer [A-Za-z0-9._~+/=-]+", min_tail=24),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """Matches all rules with one automaton, then finds match bounds with two small ones per rule."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self.search = build_search_automaton([rule.pattern for rule in rules])
        self._to_start = [build_start_automaton(rule.pattern) for rule in rules]
        self._to_end = [build_end_automaton(rule.pattern) for rule in rules]

    def _matches(
        self, rule_id: int, data: bytes, hits: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a rule's leftmost-longest, non-overlapping matches from its accepting positions."""
        end = 0
        for start in self._to_start[rule_id].accepted_backwards(data, hits).tolist():
            if start >= end:
                accept_positions = self._to_end[rule_id].accepted_from(data, start)
                first_accept = next(accept_positions)
                end = max(accept_positions, default=first_accept) + 1
                if end - first_accept >= self.rules[rule_id].min_tail:
                    yield start, end

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans of each text, sorted by start offset and then rule order."""
        content, offsets = text_bytes(texts)
        data = np.insert(content, offsets[1:], SEPARATOR).tobytes()
        accepted = self.search.accepted_after(data)
        hits = np.flatnonzero(accepted)
        matches = sorted(
            (start, rule_id, end)
            for rule_id in range(len(self.rules))
            for start, end in self._matches(
                rule_id, data, hits[accepted[hits] >> rule_id & 1 == 1]
            )
        )
        text_starts = offsets + np.arange(len(offsets))
        text_indices = (
            np.searchsorted(text_starts, [start for start, _, _ in matches], "right")
            - 1
        )
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        byte_pos = char_pos = 0
        for text_idx, (start, rule_id, end) in zip(text_indices, matches):
            if not spans[text_idx]:
                byte_pos, char_pos = text_starts[text_idx], 0
            char_pos += len(data[byte_pos:start].decode(errors="ignore"))
            byte_pos = start
            length = len(data[start:end].decode(errors="ignore"))
            spans[text_idx].append(
                Span(self.rules[rule_id].kind, char_pos, char_pos + length)
            )
        return spans_to_arrow(spans)


def scan_secrets(
    docs: DataFrame, text_column: str = "text", rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` column of full-match spans, sorted by start offset and then rule order.

    Matches of one rule are leftmost-longest and non-overlapping; matches of different rules may
    overlap. Null and empty texts have no matches. Rows are scanned independently, without a
    shuffle, so ids and duplicate rows don't affect the result.
    """
    return docs.withColumn(
        "secrets", map_texts(SecretScanner(rules).scan, SPANS_TYPE, text_column)
    )
