"""Compile multiple byte patterns into one minimal deterministic finite automaton (DFA).

Patterns may use literals, character classes, groups, ``|`` and the quantifiers
``? * + {m} {m,} {m,n}``, and may begin with ``(?i)``. Each class or literal is a *position* of a
Glushkov automaton, which has no epsilon transitions. Position sets are stored as integer bitmasks.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np

# Safe to use as a text delimiter: no pattern matches this byte and it never occurs in UTF-8.
SEPARATOR = 0xFF

_LANE_BYTES = 256
_TOKEN = re.compile(
    r"\[(?:\\.|[^\]\\])+\]|\\x..|\\.|\{\d+(?:,\d*)?\}|\(\?:|.", re.DOTALL
)
_QUANTIFIER_SHORTHANDS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_UNSUPPORTED = re.compile(r"[?*+^$]|\{.+|\\[AbBzZ1-9]")
_START = 1


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and its first and last sets."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _Positions:
    """Parse patterns into Glushkov positions, with a mask per byte and a follow set per position."""

    def __init__(self, patterns: Sequence[str]) -> None:
        self.reading = [0] * 256
        self.following = [0]
        self.accepting = []
        for pattern in patterns:
            self._flags = re.IGNORECASE if pattern.startswith("(?i)") else 0
            self._tokens = [*_TOKEN.findall(pattern.removeprefix("(?i)")), ""]
            self._at = 0
            root = self._alternatives()
            if self._tokens[self._at] or root.optional:
                raise ValueError(f"{pattern!r} is unbalanced or matches the empty text")
            self._connect(_START, root.first)
            self.accepting.append(root.last)

    def _connect(self, sources: int, targets: int) -> None:
        for source in _iter_set_bits(sources):
            self.following[source] |= targets

    def _chain(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        self._connect(head.last, tail.first)
        first = head.first | (tail.first if head.optional else 0)
        last = tail.last | (head.last if tail.optional else 0)
        return _Fragment(head.optional and tail.optional, first, last)

    def _alternatives(self) -> _Fragment:
        fragment = _Fragment()
        while self._tokens[self._at] not in ("", "|", ")"):
            fragment = self._chain(fragment, self._repeated())
        if self._tokens[self._at] != "|":
            return fragment
        self._at += 1
        return _Fragment(*map(or_, fragment, self._alternatives()))

    def _repeated(self) -> _Fragment:
        """Parse an atom and its quantifier, reparsing each repetition to give it new positions."""
        atom_start = self._at
        atom = self._atom()
        quantifier = _QUANTIFIER_SHORTHANDS.get(
            self._tokens[self._at], self._tokens[self._at]
        )
        if not quantifier.startswith("{") or len(quantifier) == 1:
            return atom
        bounds = quantifier[1:-1].split(",")
        minimum = int(bounds[0])
        unbounded = not bounds[-1]
        fragment = _Fragment()
        for i in range(max(minimum, 1) if unbounded else int(bounds[-1])):
            if i:
                self._at = atom_start
                atom = self._atom()
            fragment = self._chain(
                fragment, atom._replace(optional=atom.optional or i >= minimum)
            )
        if unbounded:
            self._connect(atom.last, atom.first)
        self._at += 1
        return fragment

    def _atom(self) -> _Fragment:
        token = self._tokens[self._at]
        self._at += 1
        if token in ("(", "(?:"):
            inner = self._alternatives()
            if self._tokens[self._at] != ")":
                raise ValueError("a group isn't closed")
            self._at += 1
            return inner
        if _UNSUPPORTED.fullmatch(token) or not token.isascii():
            raise ValueError(f"{token!r} isn't supported here")
        position = 1 << len(self.following)
        self.following.append(0)
        for match in re.finditer(token.encode(), bytes(range(SEPARATOR)), self._flags):
            self.reading[match.start()] |= position
        return _Fragment(False, position, position)

    def following_until_accepted(self) -> list[int]:
        """Return the follow sets, cleared at accepting positions so matches end at first accept."""
        accepting = reduce(or_, self.accepting, 0)
        return [
            0 if accepting >> pos & 1 else follow
            for pos, follow in enumerate(self.following)
        ]


class Automaton(NamedTuple):
    """DFA tables. State 0 is the start state; bit ``i`` of ``accepts`` marks pattern ``i``."""

    byte_classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    is_dead: np.ndarray

    def accepted_after(self, data: bytes) -> np.ndarray:
        """Return the bitmask of patterns accepted after each byte of ``data``.

        The data is split into lanes that are scanned in lockstep, each speculatively from the
        start state. A lane whose actual entry state differs is rescanned until it converges with
        its recorded trace, usually within a few bytes.
        """
        num_classes = self.transitions.shape[1]
        next_rows = (self.transitions * num_classes).ravel()
        lanes = len(data) // _LANE_BYTES + 1
        padded = data.ljust(lanes * _LANE_BYTES, bytes([SEPARATOR])).translate(
            self.byte_classes
        )
        steps = np.frombuffer(padded, np.uint8).reshape(lanes, _LANE_BYTES).T.copy()
        trace = np.empty(steps.shape, np.intp)
        entry_rows = np.zeros(lanes, np.intp)
        rows = entry_rows
        for step, classes in enumerate(steps):
            rows = trace[step] = next_rows[rows + classes]
        while len(stale_lanes := np.flatnonzero(entry_rows[1:] != trace[-1, :-1]) + 1):
            rows = entry_rows[stale_lanes] = trace[-1, stale_lanes - 1]
            for step, classes in enumerate(steps):
                rows = next_rows[rows + classes[stale_lanes]]
                diverged = rows != trace[step, stale_lanes]
                stale_lanes = stale_lanes[diverged]
                rows = rows[diverged]
                if not len(stale_lanes):
                    break
                trace[step, stale_lanes] = rows
        return np.repeat(self.accepts, num_classes)[trace].T.ravel()[: len(data)]

    def accepted_from(self, data: bytes, start: int) -> Iterator[int]:
        """Scan forwards from ``start`` and yield each offset at which the automaton accepts."""
        state = 0
        for offset in range(start, len(data)):
            state = self.transitions.item(state, self.byte_classes[data[offset]])
            if self.accepts.item(state):
                yield offset
            elif self.is_dead.item(state):
                return

    def accepted_backwards(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Scan backwards from each of ``offsets`` and return the sorted, distinct accept offsets."""
        classes, values = (
            np.frombuffer(buffer, np.uint8) for buffer in (self.byte_classes, data)
        )
        states = np.zeros(len(offsets), np.intp)
        accepted = [offsets[:0]]
        while len(offsets):
            states = self.transitions[states, classes[values[offsets]]]
            accepted.append(offsets[self.accepts[states] > 0])
            active = ~self.is_dead[states] & (offsets > 0)
            offsets = offsets[active] - 1
            states = states[active]
        return np.unique(np.concatenate(accepted))


def _minimise(
    byte_classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Merge equivalent states using Moore's partition refinement algorithm."""
    groups, num_groups = accepts.astype(np.intp), 0
    while True:
        ids: dict[bytes, int] = {}
        signatures = np.column_stack([groups, groups[transitions]])
        groups = np.array(
            [ids.setdefault(row.tobytes(), len(ids)) for row in signatures]
        )
        if len(ids) == num_groups:
            _, representatives = np.unique(groups, return_index=True)
            transitions = groups[transitions[representatives]]
            accepts = accepts[representatives]
            is_dead = (transitions.T == np.arange(num_groups)).all(axis=0) & (
                accepts == 0
            )
            return Automaton(byte_classes, transitions, accepts, is_dead)
        num_groups = len(ids)


def _determinise(
    byte_masks: list[int],
    follow_sets: list[int],
    accepting: list[int],
    anywhere: bool = False,
) -> Automaton:
    """Build a minimal DFA by subset construction. ``anywhere`` lets matches start at any byte."""
    classes = list(dict.fromkeys(byte_masks))
    restart = _START if anywhere else 0
    states = [_START]
    state_ids = {_START: 0}
    transitions = []
    for state in states:
        reachable = reduce(or_, (follow_sets[pos] for pos in _iter_set_bits(state)), 0)
        targets = [reachable & class_mask | restart for class_mask in classes]
        for target in targets:
            if state_ids.setdefault(target, len(states)) == len(states):
                states.append(target)
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, last in enumerate(accepting) if state & last)
        for state in states
    ]
    return _minimise(
        bytes(map(classes.index, byte_masks)),
        np.array(transitions),
        np.array(accepts, np.min_scalar_type(max(accepts))),
    )


def build_search_automaton(patterns: Sequence[str]) -> Automaton:
    """Build an unanchored DFA that accepts wherever a pattern match first becomes complete.

    Matches are not extended beyond that point, which avoids state explosion across patterns.
    """
    if len(patterns) > 63:
        raise ValueError("one automaton takes up to 63 patterns")
    positions = _Positions(patterns)
    follow_sets = positions.following_until_accepted()
    return _determinise(
        positions.reading, follow_sets, positions.accepting, anywhere=True
    )


def build_start_automaton(pattern: str) -> Automaton:
    """Build a reverse DFA that finds match starts from where the search automaton accepted."""
    positions = _Positions([pattern])
    follow_sets = positions.following_until_accepted()
    predecessors = positions.accepting + [0] * (len(follow_sets) - 1)
    for source, targets in enumerate(follow_sets[1:], start=1):
        for target in _iter_set_bits(targets):
            predecessors[target] |= 1 << source
    return _determinise(positions.reading, predecessors, follow_sets[:1])


def build_end_automaton(pattern: str) -> Automaton:
    """Build an anchored DFA that runs from a match start and accepts at every possible end."""
    positions = _Positions([pattern])
    return _determinise(positions.reading, positions.following, positions.accepting)
