"""Whole-batch text handling inside tasks: no Python object is made per word."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**21


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Cut a batch into runs of whole texts of about ``size`` bytes, which bounds the working memory."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(cuts)]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts' bytes in a row, and where each begins and the last ends. A null text is empty."""
    filled = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def split_buffer(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive byte positions, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All the ranges ``start .. start + length - 1`` in a row."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of ordered pairs of 64-bit hashes."""
    scrambled = first * np.uint64(0x9E3779B97F4A7C15)
    return (scrambled ^ (scrambled >> np.uint64(29))) * np.uint64(
        0xBF58476D1CE4E5B9
    ) + second


@dataclass(frozen=True)
class Words:
    """The words of several texts as ``codes`` into ``vocabulary``. Text i has those from ``bounds[i]`` on."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every batch."""
        distinct = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(distinct, np.uint64, len(self.vocabulary))[self.codes]


class WordSplitter:
    """Takes as words the longest runs of one byte class. With ``lower``, A-Z are lower-cased first.

    A class is a regular expression for one byte, and must hold all bytes beyond ASCII or none.
    """

    def __init__(self, *classes: bytes, lower: bool):
        self.lower = lower
        self.class_of = bytes(
            next(
                (
                    number
                    for number, pattern in enumerate(classes, 1)
                    if re.match(pattern, bytes([byte]))
                ),
                0,
            )
            for byte in range(256)
        )

    def __call__(self, texts: pa.Array) -> Words:
        data, bounds = to_utf8_buffer(texts)
        data = data.lower() if self.lower else data
        classes = np.frombuffer(data.translate(self.class_of), np.uint8)
        changes = np.ones(len(data) + 1, bool)
        changes[1:-1] = classes[1:] != classes[:-1]
        changes[bounds] = True
        edges = np.flatnonzero(changes)
        words = np.flatnonzero(classes[edges[:-1]])
        encoded = split_buffer(data, edges).take(words).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(edges[words], bounds),
        )
