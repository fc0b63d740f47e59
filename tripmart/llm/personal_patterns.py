"""Regex-based detection of email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from tripmart.llm.spans import Span

# Every match of every pattern contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


class _Pattern(NamedTuple):
    """A regex, a variant anchored to the start of its leading character run, and a validator.

    A match that fails at the start of a run fails throughout it, and retrying at every position
    would take quadratic time.
    """

    anywhere: re.Pattern
    at_run_start: re.Pattern
    is_valid: Callable[[str], bool]

    def matches(self, text: str) -> Iterator[re.Match]:
        pos = 0
        while match := self.anywhere.match(text, pos) or self.at_run_start.search(
            text, pos
        ):
            pos = match.end()
            if self.is_valid(match[0]):
                yield match


def _compile_pattern(regex: str, is_valid: Callable[[str], bool] = bool) -> _Pattern:
    leading_run = re.match(r"(\[[^\]]+\])\+", regex)
    lookbehind = f"(?<!{leading_run[1]})" if leading_run else ""
    return _Pattern(re.compile(regex), re.compile(lookbehind + regex), is_valid)


PATTERNS = {
    "email": _compile_pattern(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": _compile_pattern(r"[0-9]+(\.[0-9]+){3}", _is_ip_address),
    "card": _compile_pattern(r"[0-9]([ -]?[0-9])+", _is_card),
    "phone": _compile_pattern(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost, non-overlapping matches, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in pattern.matches(text)
    ]
