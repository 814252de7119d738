"""Static range asymmetric numeral system (rANS, Duda 2013) with interleaved coders (Giesen 2014).

The i-th token ID is assigned to coder ``i % lanes``. All coders run in lockstep and share one sequence of 32-bit words.
The stream layout is little-endian:

    header       frequency table checksum, lane count, ID count, IDs per segment
    checkpoints  per segment: the offset of its first word, the CRC-32 of its IDs, and each coder's 64-bit state
    words

Each segment can be decoded and verified independently.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION = 20
MAX_LANES = 1024
SEGMENT_IDS = 2**19

_SLOTS = 2**PRECISION
_LOWEST_STATE = 2**31
_MIN_IDS_PER_LANE = 256
_HEADER = struct.Struct("<IIQQ")


class CorruptTokensError(ValueError):
    """Raised when stored token IDs fail an integrity check or were encoded with a different frequency table."""


class FrequencyTable:
    """Quantized token frequencies: the number of slots, out of ``2**PRECISION``, assigned to each ID."""

    def __init__(self, serialized: bytes):
        self.stored = serialized
        self.checksum = zlib.crc32(serialized)
        self.widths = np.frombuffer(serialized, "<u4").astype(np.uint64)
        self.starts = np.cumsum(self.widths) - self.widths

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Assign one slot to each observed ID and distribute the rest in proportion to ``counts``."""
        is_present = counts > 0
        if is_present.sum() > _SLOTS:
            raise ValueError(f"more than {_SLOTS} distinct ids")
        cumulative_slots = np.rint(
            np.cumsum(counts) / max(counts.sum(), 1) * (_SLOTS - is_present.sum())
        )
        return cls(
            (is_present + np.diff(cumulative_slots, prepend=0)).astype("<u4").tobytes()
        )

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.widths), dtype=np.uint32), self.widths.astype(np.int64)
        )


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u8"), ("crc", "<u4"), ("states", "<u8", (lanes,))])


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode(
    ids: np.ndarray, table: FrequencyTable, segment_ids: int = SEGMENT_IDS
) -> bytes:
    """Encode token IDs in reverse order so that decoding runs forward."""
    lanes = int(np.clip(min(len(ids), segment_ids) // _MIN_IDS_PER_LANE, 1, MAX_LANES))
    checkpoints = np.zeros(-(-len(ids) // segment_ids), _checkpoint_dtype(lanes))
    states = np.full(lanes, _LOWEST_STATE, np.uint64)
    chunks, num_words = [], 0
    for segment_index in reversed(range(len(checkpoints))):
        segment = ids[segment_index * segment_ids : (segment_index + 1) * segment_ids]
        freqs = table.widths[segment]
        starts = table.starts[segment]
        if not freqs.all():
            raise ValueError("an id is missing from the frequency table")
        for offset in reversed(range(0, len(segment), lanes)):
            freq = freqs[offset : offset + lanes]
            state = states[: len(freq)]
            renorm_lanes = (state >> (63 - PRECISION) >= freq).nonzero()[0]
            chunks.append(state[renorm_lanes].astype("<u4").tobytes())
            num_words += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, freq)
            state[:] = (
                (quotient << PRECISION) + remainder + starts[offset : offset + lanes]
            )
        checkpoints[segment_index] = (num_words, _checksum(segment), states)
    checkpoints["word"] = num_words - checkpoints["word"]
    header = _HEADER.pack(table.checksum, lanes, len(ids), segment_ids)
    return b"".join([header, checkpoints.tobytes(), *reversed(chunks)])


class Stream:
    """Decoder for an rANS-encoded stream."""

    def __init__(self, encoded: bytes, table: FrequencyTable):
        table_checksum, self.lanes, self.size, self.segment_ids = _HEADER.unpack_from(
            encoded
        )
        if table_checksum != table.checksum:
            raise CorruptTokensError(
                "the ids were encoded with another frequency table"
            )
        self.table = table
        num_segments = -(-self.size // self.segment_ids)
        self.checkpoints = np.frombuffer(
            encoded, _checkpoint_dtype(self.lanes), num_segments, _HEADER.size
        )
        self.words = np.frombuffer(
            encoded, "<u4", offset=_HEADER.size + self.checkpoints.nbytes
        )

    def segment(self, segment_index: int) -> np.ndarray:
        checkpoint = self.checkpoints[segment_index]
        word_offset = int(checkpoint["word"])
        states = checkpoint["states"].astype(np.uint64)
        ids = np.empty(
            min(self.segment_ids, self.size - segment_index * self.segment_ids), np.intp
        )
        for offset in range(0, len(ids), self.lanes):
            decoded = ids[offset : offset + self.lanes]
            state = states[: len(decoded)]
            slot = state & (_SLOTS - 1)
            decoded[:] = self.table.owners[slot.view(np.int64)]
            state[:] = (
                self.table.widths[decoded] * (state >> PRECISION)
                + slot
                - self.table.starts[decoded]
            )
            renorm_lanes = (state < _LOWEST_STATE).nonzero()[0]
            next_words = self.words[word_offset : word_offset + len(renorm_lanes)]
            if len(next_words) < len(renorm_lanes):
                raise CorruptTokensError(f"segment {segment_index} runs out of words")
            state[renorm_lanes] = state[renorm_lanes] << 32 | next_words
            word_offset += len(renorm_lanes)
        if _checksum(ids) != checkpoint["crc"]:
            raise CorruptTokensError(f"segment {segment_index} fails its checksum")
        return ids.astype("<u4")

    def decode(self) -> np.ndarray:
        return np.concatenate(
            [np.empty(0, "<u4"), *map(self.segment, range(len(self.checkpoints)))]
        )
