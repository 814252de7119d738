"""Encode batches of texts as token ids using a tokenizer definition from the ``tokenizers`` library."""

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from firstbill.llm.texts import lengths_to_offsets, split_buffer, to_utf8_buffer

MAX_REMEMBERED_WORDS = 2**20
_WORDS_PER_CALL = 128


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether tokens are guaranteed not to span a non-whitespace character and the whitespace after it."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.get_vocab().keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or re.search(r"\s", token.content)
            for token in added_tokens
        )
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the offset of each space or newline after a known non-whitespace character."""
    utf8 = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[1:] = (utf8 > 0x20) & (utf8 < 0x7F)
    # Non-ASCII whitespace only uses the UTF-8 lead bytes C2 and E1 to E3.
    is_boundary[2:] |= (utf8[:-1] > 0xC2) & (utf8[:-1] < 0xE0)
    is_boundary[3:] |= (utf8[:-2] == 0xE0) | (utf8[:-2] > 0xE3) & (utf8[:-2] < 0xF0)
    is_boundary[:-1] &= (utf8 == 0x20) | (utf8 == 0x0A)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Byte-level tokenizers encode words independently, so each word is tokenized once and its ids are stored in a
    bounded cache, which is many times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _splits_before_spaces(self.tokenizer)
        self.token_bytes = _token_byte_lengths(self.tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and their ``len(texts) + 1`` offsets."""
        if not self.by_word:
            return self._encode_each(texts.fill_null(""))
        data, text_offsets = to_utf8_buffer(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = split_buffer(data, word_offsets).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids_per_word = (
            pa.LargeListArray.from_arrays(self.id_bounds, self.ids)
            .take(cache_indices)
            .take(words.indices)
        )
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in strings
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in chunks that preserve word boundaries, then derive word offsets from token byte lengths."""
        data, word_offsets = to_utf8_buffer(words)
        chunk_starts = np.union1d(
            np.setdiff1d(word_offsets, _find_word_boundaries(data, word_offsets[:0])),
            word_offsets[::_WORDS_PER_CALL],
        )
        ids, _ = self._encode_each(
            split_buffer(data, np.append(chunk_starts, len(data)))
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), word_offsets
        )

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_binary())
        self.ids, self.id_bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every input word."""
        if (
            len(self.words) > MAX_REMEMBERED_WORDS
            or len(self.ids) > 8 * MAX_REMEMBERED_WORDS
        ):
            self._forget()
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        ids, offsets = self._encode_words(distinct_words.take(cache_misses))
        self.words = pa.concat_arrays([self.words, distinct_words.take(cache_misses)])
        self.id_bounds = np.concatenate([self.id_bounds, len(self.ids) + offsets[1:]])
        self.ids = np.concatenate([self.ids, ids])
        return cache_indices


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return one shared encoder per worker process, so that tasks reuse its word cache."""
    return TextEncoder(definition)
