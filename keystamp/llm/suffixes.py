"""Sort byte strings with long common prefixes: deep-shallow sorting.

The shallow phase is a multikey sort that reads eight bytes at a time and only
touches strings that are still tied; it runs breadth first, on all tied groups
at once.  Groups still tied at ``SHALLOW`` bytes share long prefixes, which
comparison sorts would read again and again.  The deep phase puts each of them
into a blind trie, which stores branching positions only: a string is compared
once, with one leaf, and the rest of its way down looks at single bytes.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 96


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


class BlindTrie:
    """Inner nodes are [position, {byte there or -1: child}], leaves are lists of
    the numbers of equal strings."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root = None

    def _at(self, s: bytes, position: int) -> int:
        return s[position] if position < len(s) else -1

    def insert(self, number: int) -> None:
        s = self.strings[number]
        if self.root is None:
            self.root = [number]
            return
        node = self.root
        while isinstance(node[-1], dict):
            branches = node[1]
            node = branches.get(self._at(s, node[0])) or next(iter(branches.values()))
        other = self.strings[node[0]]
        shared = common_prefix(s, other)
        if shared == len(s) == len(other):
            node.append(number)
            return
        above, node = None, self.root
        while isinstance(node[-1], dict) and node[0] < shared:
            above, node = node, node[1][self._at(s, node[0])]
        if isinstance(node[-1], dict) and node[0] == shared:
            node[1][self._at(s, shared)] = [number]
            return
        split = [shared, {self._at(other, shared): node, self._at(s, shared): [number]}]
        if above is None:
            self.root = split
        else:
            above[1][self._at(s, above[0])] = split

    def in_order(self) -> list[int]:
        out, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node[-1], dict):
                stack.extend(child for _, child in sorted(node[1].items(), key=lambda kv: -kv[0]))
            else:
                out.extend(node)
        return out


def padded(strings: list[bytes], width: int) -> np.ndarray:
    """The strings as rows of ``width`` bytes, filled up with zeros."""
    return np.frombuffer(b"".join(s[:width].ljust(width, b"\0") for s in strings), np.uint8).reshape(len(strings), width)


def sort_strings(strings: list[bytes]) -> np.ndarray:
    """Numbers of the strings in lexicographic order."""
    n = len(strings)
    # Lengths part strings that differ in trailing zero bytes alone.
    keys = padded(strings, SHALLOW).view(">u8").astype(np.uint64)
    order, group = np.arange(n), np.zeros(n, np.int64)
    for step in range(keys.shape[1] + 1):
        size = np.bincount(group, minlength=n)
        tied = np.flatnonzero(size[group] > 1)
        if not len(tied):
            break
        if step < keys.shape[1]:
            key = keys[order[tied], step]
        else:
            key = np.minimum([len(strings[i]) for i in order[tied]], SHALLOW).astype(np.uint64)
        by = np.lexsort((key, group[tied]))
        order[tied] = order[tied][by]
        key, old = key[by], group[tied]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (old[1:] != old[:-1])])
        # A group is named by the place of its first string.
        group[tied] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    for a, b in zip(first, np.append(first[1:], n)):
        if b - a > 1:
            trie = BlindTrie(strings)
            for i in order[a:b].tolist():
                trie.insert(i)
            order[a:b] = trie.in_order()
    return order


def neighbour_prefixes(strings: list[bytes], order: np.ndarray, width: int) -> np.ndarray:
    """Length of the prefix (up to ``width``) that each string shares with the one before it in ``order``."""
    rows = padded(strings, width)[order]
    size = np.array([min(len(s), width) for s in strings])[order]
    differ = rows[1:] != rows[:-1]
    first = np.where(differ.any(1), differ.argmax(1), width)
    return np.concatenate([[0], np.minimum(first, np.minimum(size[1:], size[:-1]))])
