"""Short fingerprints of documents by one-permutation MinHash.

A document is the set of its five-word shingles.  Every shingle is hashed once:
the upper bits of the hash choose one of ``BINS`` bins, and each bin keeps its
smallest hash.  Two sets agree in a bin with a probability equal to their
Jaccard similarity, for the price of one hash function.

Small sets leave bins empty.  Each empty bin tries the others in a random order
of its own and copies the first that is filled, so borrowed values are as
independent as they can be (optimal densification).

Only the lowest ``BITS`` bits of each bin are stored.  Unequal values agree in
them by chance once in ``2 ** BITS`` bins, which :func:`with_likeness` corrects.

Texts of fewer than five words have one shingle, their whole sequence.  Null
texts and texts without words share one fingerprint, which is like no other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystamp.llm.near_duplicates import shingle_sets
from keystamp.llm.words import WordHasher, slices
from keystamp.session import ship_package

BINS = 256
BITS = 4  # two bins share a byte
TRIES = np.random.default_rng(13).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1).T


def bins_of(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The stored bits of every bin, one row for each of the sorted sets."""
    n = len(first) - 1
    place = np.repeat(np.arange(n) * BINS, np.diff(first)) + (sets >> np.uint64(56)).astype(np.int64)
    smallest = np.flatnonzero(np.diff(place, prepend=-1))
    bits, filled = np.zeros(n * BINS, np.uint8), np.zeros(n * BINS, bool)
    bits[place[smallest]] = sets[smallest] & np.uint64(2**BITS - 1)
    filled[place[smallest]] = True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(first) > 0, BINS))
    for order in TRIES:
        if not len(empty):
            break
        source = empty - empty % BINS + order[empty % BINS]
        found = filled[source]
        bits[empty[found]] = bits[source[found]]
        empty = empty[~found]
    return bits.reshape(n, BINS)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as binary column ``name``."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("binary")
    def sign(texts: pa.Array) -> pa.Array:
        hasher, packed = WordHasher(), []
        for low, high in slices(texts):
            bins = bins_of(*shingle_sets(hasher, texts.slice(low, high - low)))
            packed.extend(row.tobytes() for row in bins[:, ::2] << BITS | bins[:, 1::2])
        return pa.array(packed, pa.binary())

    return docs.withColumn(name, sign(text))


def with_likeness(docs: DataFrame, one: str, other: str, name: str) -> DataFrame:
    """``docs`` with column ``name``: the similarity (0 to 1) of the sets behind two
    columns of fingerprints, null where either is."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        known = np.asarray(a.is_valid()) & np.asarray(b.is_valid())
        blank = bytes(BINS * BITS // 8)
        a, b = (np.frombuffer(b"".join(x.fill_null(blank).to_pylist()), np.uint8).reshape(len(x), -1) for x in (a, b))
        differ = a ^ b
        equal = ((differ >> BITS == 0).sum(1) + (differ & (2**BITS - 1) == 0).sum(1)) / BINS
        chance = 2.0**-BITS
        return pa.array(np.maximum(equal - chance, 0) / (1 - chance), mask=~known)

    return docs.withColumn(name, compare(one, other))
