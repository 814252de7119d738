r"""Shingle sets and their MinHash signatures, inside a task.

Words are the runs of ``[^\x20\x09-\x0D]`` after lower-casing A-Z. A set holds the 64-bit hashes of a text's distinct
shingles. A text with fewer words than a shingle is one shingle, and a text without words has the empty set.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from firstbill.llm.texts import WordSplitter, combine_hashes

# The chance that banding, or the signature test, misses a pair that lies exactly at the threshold.
MISS_RATE = 1e-6

_split_words = WordSplitter(rb"[^\x20\x09-\x0D]", lower=True)
_SHINGLE_BATCH_SIZE = 2048


def _deduplicate_sorted(ordered: np.ndarray) -> np.ndarray:
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Each text's set, in ascending order."""
    words = _split_words(texts)
    # The padding after each text completes the one shingle of a short text.
    padding = np.repeat(words.bounds[1:], shingle_words - 1)
    hashes = shingles = np.insert(words.hashes(), padding, 0)
    for offset in range(1, shingle_words):
        shingles = combine_hashes(shingles[:-1], hashes[offset:])
    starts = words.bounds[:-1] + np.arange(len(texts)) * (shingle_words - 1)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    return [
        _deduplicate_sorted(np.sort(shingles[start : start + count]))
        for start, count in zip(starts, counts)
    ]


@dataclass(frozen=True)
class MinHash:
    """Minima under ``hashes`` multiply-add-shift functions, a strongly universal family on 32-bit keys."""

    threshold: float
    hashes: int
    seed: int

    @cached_property
    def _coefficients(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            2**64, size=(2, self.hashes, 1), dtype=np.uint64
        )

    @cached_property
    def band_rows(self) -> int:
        """The longest bands that keep the miss rate; longer ones let fewer dissimilar pairs through."""
        lengths = range(1, self.hashes + 1)
        return max(
            (
                n
                for n in lengths
                if (1 - self.threshold**n) ** (self.hashes // n) <= MISS_RATE
            ),
            default=1,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        factors, addends = self._coefficients
        least = np.full(self.hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashed = factors * (shingles[start : start + _SHINGLE_BATCH_SIZE] >> 32)
            hashed += addends
            np.minimum(least, hashed.min(axis=1), out=least)
        return least >> 32

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """One bucket number for each band of each signature."""
        count = self.hashes // self.band_rows
        buckets = np.arange(1, count + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = combine_hashes(
                buckets, signatures[:, row * count : (row + 1) * count]
            )
        return buckets.view(np.int64)

    def signature_test(self) -> "SignatureAgreement":
        share, hashes = self.threshold, self.hashes
        at_most = accumulate(
            comb(hashes, n) * share**n * (1 - share) ** (hashes - n)
            for n in range(hashes)
        )
        return SignatureAgreement(
            hashes - sum(chance <= MISS_RATE for chance in at_most)
        )


@dataclass(frozen=True)
class SignatureAgreement:
    """Links signatures, cut to one byte per minimum, that differ in at most ``reach`` places."""

    reach: int

    def matrix(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        rows, columns = (
            np.frombuffer(b"".join(side), np.uint8).reshape(len(side), -1)
            for side in (left, right)
        )
        apart = [
            (rows[at : at + 32, None] != columns).sum(axis=2, dtype=np.uint16)
            for at in range(0, len(rows), 32)
        ]
        return np.concatenate(apart) <= self.reach

    def distance(self, one: bytes, other: bytes) -> int:
        return int(
            np.count_nonzero(
                np.frombuffer(one, np.uint8) != np.frombuffer(other, np.uint8)
            )
        )


@dataclass(frozen=True)
class Jaccard:
    """Links whole sets whose intersection has at least ``percent`` percent of the size of their union."""

    percent: int

    @property
    def reach(self) -> int:
        return 100 - self.percent

    def matrix(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Intersections are products of 0/1 matrices, with a column for each shingle that two sets or more hold."""
        sets = left if left is right else [*left, *right]
        sizes = np.array([len(shingles) // 8 for shingles in sets])
        shingles = np.frombuffer(b"".join(sets), np.uint64)
        order = np.argsort(shingles)
        repeats = np.zeros(len(shingles) + 1, bool)
        repeats[1:-1] = np.diff(shingles[order]) == 0
        shared = repeats[:-1] | repeats[1:]
        owner = np.repeat(np.arange(len(sets)), sizes)[order[shared]]
        column = np.cumsum(~repeats[:-1][shared]) - 1

        common = np.zeros((len(left), len(right)), np.int64)
        for first in range(
            0, column[-1] + 1 if len(column) else 0, _SHINGLE_BATCH_SIZE
        ):
            part = slice(*np.searchsorted(column, [first, first + _SHINGLE_BATCH_SIZE]))
            holds = np.zeros((len(sets), column[part][-1] - first + 1), np.float32)
            holds[owner[part], column[part] - first] = 1
            common += (holds[: len(left)] @ holds[-len(right) :].T).astype(np.int64)
        return 100 * common >= self.percent * (
            sizes[: len(left), None] + sizes[-len(right) :] - common
        )

    def distance(self, one: bytes, other: bytes) -> Fraction:
        """The percentage of the union that is not in the intersection."""
        both = np.sort(np.frombuffer(one + other, np.uint64))
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        return Fraction(100 * (len(both) - 2 * common), max(len(both) - common, 1))
