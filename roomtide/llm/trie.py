"""A byte-level double-array trie (Aoe, 1989) with vectorized matching from every position in a text."""

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256


class DoubleArrayTrie:
    """Trie in which node ``s`` has child ``t = base[s] + byte`` if ``check[t] == s``.

    ``value`` is -1 for non-terminal nodes.
    """

    def __init__(self, values: Mapping[bytes, int]):
        occupied = bytearray(b"\1" * _ALPHABET_SIZE)
        base, check, value = {}, {}, {}
        stack = [(0, 0, sorted(values))]
        first_free = _ALPHABET_SIZE
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node], keys = values[keys[0]], keys[1:]
            if children := {
                byte: list(group)
                for byte, group in groupby(keys, lambda key, index=depth: key[index])
            }:
                occupied.extend(
                    bytes(
                        max(occupied.rfind(1) + 2 * _ALPHABET_SIZE - len(occupied), 0)
                    )
                )
                slot = first_free = occupied.index(0, first_free)
                min_byte = min(children)
                while any(occupied[slot - min_byte + byte] for byte in children):
                    slot = occupied.index(0, slot + 1)
                base[node] = slot - min_byte
                for byte, group in children.items():
                    child = base[node] + byte
                    occupied[child], check[child] = 1, node
                    stack.append((child, depth + 1, group))
        self.base, self.check, self.value = (
            np.array(
                [entries.get(slot, default) for slot in range(len(occupied))], np.int32
            )
            for entries, default in ((base, 0), (check, -1), (value, -1))
        )

    def matches(
        self, text: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and values of all keys found in ``text``, shortest keys first.

        A match starting at ``i`` must end at or before ``limits[i]``.
        """
        starts = np.arange(len(text), dtype=np.int32)
        nodes = np.zeros(len(text), np.int32)
        length = 0
        while len(starts):
            children = self.base[nodes] + text[starts + length]
            has_child = self.check[children] == nodes
            starts = starts[has_child]
            nodes = children[has_child]
            length = length + 1
            node_values = self.value[nodes]
            yield starts[node_values >= 0], node_values[node_values >= 0]
            within_limit = starts + length < limits[starts]
            starts = starts[within_limit]
            nodes = nodes[within_limit]
