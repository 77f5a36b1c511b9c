"""Words of many texts at once as arrays of 64-bit hashes.

The texts of an Arrow batch lie in one buffer of UTF-8 bytes.  Hashing works on
stretches of that buffer, so the cost of a text depends on its bytes only, and
memory on the stretch length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

STRETCH = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 3


def _table(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... (n of them), modulo 2^64."""
    out = np.full(n, base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts (one more for the end).
    Null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def separators(keep_punctuation: bool) -> np.ndarray:
    """Which bytes part words: ASCII white space, or all of ASCII but letters
    and digits."""
    parts = np.zeros(256, bool)
    if keep_punctuation:
        parts[[0x20, *range(0x09, 0x0E)]] = True
    else:
        parts[:0x80] = True
        for a, b in (("0", "9"), ("A", "Z"), ("a", "z")):
            parts[ord(a) : ord(b) + 1] = False
    return parts


@dataclass
class Words:
    """``hashes`` of all words in order; text i has ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


class WordHasher:
    """Hashes words with A-Z lower-cased."""

    def __init__(self, keep_punctuation: bool = True):
        self.parts = separators(keep_punctuation)
        self.codes = _table(7)
        self.codes[ord("A") : ord("Z") + 1] = self.codes[ord("a") : ord("z") + 1]
        self._up = powers(_BASE, 1)
        self._down = self._up

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            self._up, self._down = powers(_BASE, n), powers(pow(_BASE, -1, 2**64), n)

    def __call__(self, texts: pa.Array) -> Words:
        data, bounds = text_buffer(texts)
        opens = np.zeros(len(data) + 1, bool)
        opens[bounds] = True  # a word never runs from one text into the next
        hashes, starts, at = [], [], 0
        size = STRETCH
        while at < len(data):
            end = min(len(data), at + size)
            inside = ~self.parts[data[at:end]]
            before = np.empty(len(inside) + 1, bool)
            before[0], before[1:] = False, inside
            first = np.flatnonzero(inside & (~before[:-1] | opens[at:end]))
            if end < len(data) and inside[-1] and not opens[end]:
                # The last word goes on: leave it to the next stretch.
                if first[0] == first[-1] and not (~inside).any():
                    size *= 2
                    continue
                end = at + int(first[-1])
                first, inside = first[:-1], inside[: end - at]
            size = STRETCH
            if len(first):
                n = end - at
                self._grow(n + 1)
                total = np.zeros(n + 1, np.uint64)
                np.cumsum(np.where(inside, self.codes[data[at:end]], np.uint64(0)) * self._up[:n], out=total[1:])
                # Separators add nothing, so a word's sum ends where the next one starts.
                sums = np.diff(total[np.append(first, n)])
                hashes.append(mixed(sums * self._down[first]))
                starts.append(first + at)
            at = end
        hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        starts = np.concatenate(starts) if starts else np.empty(0, np.int64)
        return Words(hashes, np.searchsorted(starts, bounds))


def slices(texts: pa.Array, most_bytes: int = 4 * STRETCH):
    """Ranges of row numbers whose texts come to about ``most_bytes`` together."""
    _, bounds = text_buffer(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, "right")) - 1)
        yield row, min(stop, len(texts))
        row = stop
