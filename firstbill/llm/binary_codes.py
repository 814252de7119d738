"""Learned binary codes for vectors (Gong and Lazebnik 2011) and multi-index hashing (Norouzi et al. 2012)."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from math import comb

import numpy as np

from firstbill.llm.texts import lengths_to_offsets, ranges

# Minimum margin between a neighbour's expected distance and the search radius, in standard deviations.
MIN_SLACK = 2.0
_CALIBRATION_QUERIES = 200
_CALIBRATION_NEIGHBOURS = 10
_CALIBRATION_RECALL = 0.99
_ROTATION_TOLERANCE = 1e-4
# Encoding batch size. Limits memory use, since projections take eight bytes per bit.
_VECTORS_PER_PRODUCT = 1024
# Query batch size. Limits memory use, since a batched table scan takes a few bytes per (query, code) pair.
_QUERIES_PER_PASS = 64
# Probing one bucket costs a query about as much as checking this many codes in a batched scan.
_CODES_PER_PROBE = 4


def _learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Run iterative quantization (ITQ): rotate the points toward the hypercube's vertices until convergence."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    objective = 0.0
    while True:
        u, singular_values, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
        prev_objective = objective
        objective = singular_values.sum()
        if objective <= prev_objective * (1 + _ROTATION_TOLERANCE):
            return rotation


def hamming(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ others).sum(axis=-1, dtype=np.int32)


@dataclass(frozen=True)
class Coder:
    """Binary encoder that packs the signs of a vector's projections into 64-bit words.

    Vectors are not centred, so the normalized Hamming distance of two codes estimates their angle divided by pi.
    """

    projection: np.ndarray
    slack: float = MIN_SLACK

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int) -> "Coder":
        """Fit a rotation of the top principal axes, or several rotations if there are fewer axes than ``bits``."""
        if bits % 64:
            raise ValueError("bits must be a multiple of 64")
        points = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        axes = np.linalg.eigh(points.T @ points)[1][:, -bits:]
        rng = np.random.default_rng(seed)
        rotated_axes = [
            axes @ _learn_rotation(points @ axes, rng)
            for _ in range(0, bits, axes.shape[1])
        ]
        return cls(np.hstack(rotated_axes)[:, :bits])._calibrated(points)

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        batches = np.array_split(vectors, len(vectors) // _VECTORS_PER_PRODUCT + 1)
        return np.vstack(
            [np.packbits(batch @ self.projection > 0, axis=1) for batch in batches]
        ).view(np.uint64)

    def radius(self, cosines: np.ndarray) -> np.ndarray:
        """Return the Hamming radius that covers nearly all vectors at or above each cosine similarity."""
        mean, std = self._expected_distance(cosines)
        return np.minimum(np.ceil(mean + self.slack * std), self.bits).astype(np.int32)

    def _expected_distance(self, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        flip_prob = np.arccos(np.clip(cosines, -1, 1)) / np.pi
        return self.bits * flip_prob, np.sqrt(
            1 + self.bits * flip_prob * (1 - flip_prob)
        )

    def _calibrated(self, points: np.ndarray) -> "Coder":
        """Increase ``slack`` if true neighbours in the sample are further apart than independent bits would predict."""
        if len(points) < 2:
            return self
        cosines = points[:_CALIBRATION_QUERIES] @ points.T
        neighbours = np.argsort(-cosines, axis=1)[:, 1 : _CALIBRATION_NEIGHBOURS + 1]
        mean, std = self._expected_distance(
            np.take_along_axis(cosines, neighbours, axis=1)
        )
        codes = self.encode(points)
        z_scores = (
            hamming(codes[: len(neighbours), None], codes[neighbours]) - mean
        ) / std
        return replace(
            self,
            slack=max(MIN_SLACK, float(np.quantile(z_scores, _CALIBRATION_RECALL))),
        )


def _max_bit_flips(tables: int, radius: int | np.ndarray) -> np.ndarray:
    """Return, for each table, the maximum Hamming distance between a probed bucket and the query's substring.

    Let ``radius = tables * quotient + remainder``. A code that differs in more than ``quotient`` bits in each of the
    first ``remainder + 1`` substrings, and in more than ``quotient - 1`` in all others, is outside the radius.
    """
    quotient, remainder = divmod(radius, tables)
    return np.where(np.arange(tables) <= remainder, quotient, quotient - 1)


@lru_cache(maxsize=32)
def _build_probes(
    tables: int, width: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the table index and XOR mask of each probe."""
    return np.nonzero(
        np.bitwise_count(np.arange(2**width)) <= _max_bit_flips(tables, radius)[:, None]
    )


def _hamming_distance_table(values: np.ndarray, width: int) -> np.ndarray:
    """Return the Hamming distance from every ``width``-bit integer to each value. ``width`` must be at most 8."""
    return np.bitwise_count(
        np.arange(2**width, dtype=np.uint8)[:, None] ^ values.astype(np.uint8)
    ).astype(np.int8)


class MultiIndexHashTables:
    """Index with one hash table per code substring, each with about as many buckets as there are codes."""

    def __init__(self, codes: np.ndarray):
        # Use column-major order so that distance sums vectorize over whole columns rather than each code's few words.
        self.codes = np.asfortranarray(codes)
        self.width = int(np.clip(np.log2(len(codes)), 4, 16))
        self.tables = 64 * codes.shape[1] // self.width
        buckets = self.buckets(codes)
        self.substrings = self._substrings_by_table(buckets)
        self.members = np.argsort(self.substrings, axis=1, kind="stable").ravel()
        self.sizes = np.bincount(buckets.ravel(), minlength=self.tables << self.width)
        self.starts = lengths_to_offsets(self.sizes)

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(
            codes.view(np.uint8), axis=-1, count=self.tables * self.width
        )
        substrings = bits.reshape(*codes.shape[:-1], self.tables, self.width) @ (
            1 << np.arange(self.width, dtype="u2")
        )
        return substrings + (np.arange(self.tables) << self.width)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance ``radius`` of ``code``. The search is exact."""
        table_indices, xor_masks = _build_probes(self.tables, self.width, radius)
        probed_buckets = self.buckets(code)[table_indices] ^ xor_masks
        candidate_mask = np.zeros(len(self.codes), bool)
        candidate_mask[
            self.members[
                ranges(self.starts[probed_buckets], self.sizes[probed_buckets])
            ]
        ] = True
        return self._confirmed(candidate_mask, code, radius)

    def within_each(self, codes: np.ndarray, radii: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the result of ``within`` for each query.

        A large radius matches the same rows in many tables, so probing per query would cost several full shard scans.
        Such queries are batched to share a single scan of each table. The probed buckets are the same either way.
        """
        for start in range(0, len(codes), _QUERIES_PER_PASS):
            batch = codes[start : start + _QUERIES_PER_PASS]
            batch_radii = radii[start : start + _QUERIES_PER_PASS]
            if self._is_wide(batch_radii.max()):
                yield from map(
                    self._confirmed,
                    self._met_in_one_pass(batch, batch_radii),
                    batch,
                    batch_radii,
                )
            else:
                yield from map(self.within, batch, batch_radii)

    def _is_wide(self, radius: int) -> bool:
        """Return whether probing a query's buckets would cost more than its share of a batched table scan."""
        num_probes = sum(
            comb(self.width, k)
            for limit in _max_bit_flips(self.tables, radius)
            for k in range(limit + 1)
        )
        return num_probes * _CODES_PER_PROBE > len(self.codes)

    def _met_in_one_pass(self, codes: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a (query, row) mask that is true where the row is in a bucket probed by the query.

        A bucket's Hamming distance is the sum over its high and low halves, so popcounts are only needed per half.
        """
        low_width = self.width // 2
        high_bits, low_bits = divmod(
            self._substrings_by_table(self.buckets(codes)), 2**low_width
        )
        max_flips = np.minimum(
            _max_bit_flips(self.tables, radii[:, None]), self.width
        ).astype(np.int8)
        candidate_mask = np.zeros((len(self.codes), len(codes)), bool)
        for table, row_buckets in enumerate(self.substrings):
            flip_budget = max_flips[:, table] - _hamming_distance_table(
                high_bits[table], self.width - low_width
            )
            # Tile rather than broadcast over the low halves, which would run thousands of loops of one value per query.
            probed = _hamming_distance_table(
                low_bits[table], low_width
            ).ravel() <= np.tile(flip_budget, 2**low_width)
            candidate_mask |= probed.reshape(-1, len(codes)).take(row_buckets, axis=0)
        return candidate_mask.T

    def _confirmed(
        self, candidate_mask: np.ndarray, code: np.ndarray, radius: int
    ) -> np.ndarray:
        candidates = np.flatnonzero(candidate_mask)
        # Candidates are valid row indices, so nothing is clipped. Bounds checking would cost more than the copy.
        return candidates[
            hamming(self.codes.T.take(candidates, axis=1, mode="clip").T, code)
            <= radius
        ]

    def _substrings_by_table(self, buckets: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(buckets.T % 2**self.width, np.uint16)
