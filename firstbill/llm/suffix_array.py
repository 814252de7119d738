"""Word-level suffix array for one shard of documents."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from firstbill.llm.texts import Words

_NO_WORD = -1


class Matches(NamedTuple):
    """Query suffixes whose first ``length`` words match, with their suffix array ranges ``[low, high)``."""

    length: int
    text: np.ndarray
    offset: np.ndarray
    low: np.ndarray
    high: np.ndarray


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    positions = suffixes = np.arange(size)
    keys, prefix_length = symbols, 1
    while len(positions):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[positions] = suffixes
        ranks[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class SuffixArray:
    """Suffix array with a unique sentinel after each document, so matches never cross document boundaries."""

    def __init__(self, words: Words):
        sentinels = len(words.vocabulary) + np.arange(len(words.counts))
        self.vocabulary = words.vocabulary
        self.symbols = np.insert(
            words.codes.astype(np.int64), words.bounds[1:], sentinels
        )
        self.starts = words.bounds + np.arange(len(words.bounds))
        self.order = sort_suffixes(self.symbols)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and the word offset within that document for each position."""
        doc_indices = np.searchsorted(self.starts, positions, "right") - 1
        return doc_indices, positions - self.starts[doc_indices]

    def search(self, queries: Words) -> Iterator[Matches]:
        """Run a vectorized binary search for all suffixes of ``queries``, narrowing the ranges one word at a time."""
        codes = (
            pc.index_in(queries.vocabulary, self.vocabulary)
            .fill_null(_NO_WORD)
            .to_numpy()[queries.codes]
        )
        pattern = np.insert(codes, queries.bounds[1:], _NO_WORD)
        query_idx = np.repeat(np.arange(len(queries.counts)), queries.counts)
        offset = np.arange(len(codes)) - queries.bounds[query_idx]
        low, high, length = (
            np.zeros(len(codes), np.int64),
            np.full(len(codes), len(self.order)),
            0,
        )
        while True:
            targets = pattern[queries.bounds[query_idx] + query_idx + offset + length]
            low, high = (
                self._first_at_least(symbol, low, high, length)
                for symbol in (targets, targets + 1)
            )
            found = low < high
            if not found.any():
                return
            query_idx, offset, low, high, length = (
                query_idx[found],
                offset[found],
                low[found],
                high[found],
                length + 1,
            )
            yield Matches(length, query_idx, offset, low, high)

    def _first_at_least(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
        return low
