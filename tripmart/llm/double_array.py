"""A double-array trie of byte strings, with vectorised lookup from every offset of a text."""

from collections import deque
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np


class DoubleArrayTrie(NamedTuple):
    """A trie in which byte ``b`` leads from node ``n`` to ``m = base[n] + b`` if ``check[m] == n``.

    Node 0 is the root. ``values[m]`` is the value of the key ending at ``m``, or -1 if none does.
    """

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    def matches(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for the keys found in ``data``, from length 1 up.

        ``data`` must end with a sentinel byte that does not occur in any key.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.intp)
        length = 0
        while len(starts):
            children = self.base[nodes] + data[length:][starts]
            active = np.flatnonzero(self.check[children] == nodes)
            starts = starts[active]
            nodes = children[active]
            length = length + 1
            values = self.values[nodes]
            matched = np.flatnonzero(values >= 0)
            yield length, starts[matched], values[matched]


def build_trie(values: dict[bytes, int]) -> DoubleArrayTrie:
    """Build the trie breadth-first, giving each node the first base that fits all its children."""
    capacity = 1 + sum(map(len, values)) + 256
    bases, parents, terminals = {}, {}, {}
    occupied = bytearray(b"\x01" * 256 + bytes(capacity))
    first_free = 0
    queue = deque([(0, 0, sorted(values))])
    while queue:
        node, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            terminals[node] = values[keys.pop(0)]
        children = {
            byte: list(group) for byte, group in groupby(keys, lambda key: key[depth])
        }
        if not children:
            continue
        min_byte = min(children)
        slot = first_free = occupied.find(0, first_free)
        while any(occupied[slot - min_byte + byte] for byte in children):
            slot = occupied.find(0, slot + 1)
        occupied.extend(bytes(max(slot + 2 * 256 - len(occupied), 0)))
        bases[node] = slot - min_byte
        for byte, child_keys in children.items():
            child = bases[node] + byte
            occupied[child], parents[child] = 1, node
            queue.append((child, depth + 1, child_keys))

    def as_array(entries: dict[int, int], default: int) -> np.ndarray:
        array = np.full(max(bases.values(), default=0) + 256, default, np.intp)
        array[list(entries)] = list(entries.values())
        return array

    return DoubleArrayTrie(
        as_array(bases, 0), as_array(parents, -1), as_array(terminals, -1)
    )
