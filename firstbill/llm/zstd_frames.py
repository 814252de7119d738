"""Zstandard framing (RFC 8878) for ``.warc.zst`` files: a skippable dictionary frame, then one frame per record."""

import io
import struct
from collections.abc import Iterator
from typing import BinaryIO

import zstandard

from firstbill.llm.warc_records import WarcError

_SKIPPABLE = struct.Struct("<II")
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_MAX_HEADER_BYTES = 18
_RUN_LENGTH_BLOCK, _RESERVED_BLOCK = 1, 3


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _SKIPPABLE.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed


class FrameReader:
    """Reads frames from an archive. The dictionary is optional and may be compressed or uncompressed."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.size = stream.seek(0, io.SEEK_END)
        self.decompressor = None

    def frames(self, start: int, stop: int) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each non-skippable frame, parsing only the headers.

        If a header is corrupt, the range up to the next magic number is yielded as a frame that will fail to decode.
        """
        while start < stop:
            try:
                end, is_skippable = self._frame_end(start)
            except (WarcError, zstandard.ZstdError):
                end, is_skippable = self._next_magic(start + 1), False
            if not is_skippable:
                yield start, end
            start = end

    def decode(self, start: int, end: int) -> bytes:
        try:
            self.decompressor = self.decompressor or zstandard.ZstdDecompressor(
                self._dictionary()
            )
            # Use streaming decompression so that a corrupt size field can't trigger a large allocation.
            decoder = self.decompressor.decompressobj()
            content = decoder.decompress(self._read(start, end - start))
        except zstandard.ZstdError as error:
            raise WarcError(str(error)) from error
        if not decoder.eof:
            raise WarcError("the frame is cut off")
        return content

    def _read(self, start: int, size: int) -> bytes:
        if start + size > self.size:
            raise WarcError("the file is cut off")
        self.stream.seek(start)
        return self.stream.read(size)

    def _dictionary(self) -> zstandard.ZstdCompressionDict | None:
        magic, size = _SKIPPABLE.unpack(self._read(0, _SKIPPABLE.size))
        if magic != _DICTIONARY_MAGIC:
            return None
        content = self._read(_SKIPPABLE.size, size)
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        return zstandard.ZstdCompressionDict(content)

    def _frame_end(self, start: int) -> tuple[int, bool]:
        header = self._read(
            start, max(_SKIPPABLE.size, min(_MAX_HEADER_BYTES, self.size - start))
        )
        magic, size = _SKIPPABLE.unpack_from(header)
        if magic in _SKIPPABLE_MAGICS:
            end = start + _SKIPPABLE.size + size
        else:
            checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
            end = (
                self._blocks_end(start + zstandard.frame_header_size(header))
                + checksum_bytes
            )
        if end > self.size:
            raise WarcError("the file is cut off")
        return end, magic in _SKIPPABLE_MAGICS

    def _blocks_end(self, offset: int) -> int:
        is_last = False
        while not is_last:
            header = int.from_bytes(self._read(offset, 3), "little")
            is_last = header & 1
            block_type = header >> 1 & 3
            size = header >> 3
            if block_type == _RESERVED_BLOCK or size > zstandard.BLOCKSIZE_MAX:
                raise WarcError("malformed block")
            offset += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else size)
        return offset

    def _next_magic(self, offset: int) -> int:
        chunk_size = 2**16
        for start in range(offset, self.size, chunk_size):
            match_index = self._read(
                start, min(chunk_size + 3, self.size - start)
            ).find(zstandard.FRAME_HEADER)
            if match_index >= 0:
                return start + match_index
        return self.size
