"""Batch tokenization with a per-worker cache, so each Python worker tokenizes a distinct word only once."""

from __future__ import annotations

import os
import string
from functools import lru_cache, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from onwing.llm import texts

_LETTER = texts.byte_class(string.ascii_letters.encode())
_GRAPHIC = texts.byte_class(range(0x21, 0x7F))
_PUNCTUATION = texts.byte_class(string.punctuation.encode())
# UTF-8 lead bytes that never start a whitespace character. The excluded ones can start Unicode spaces.
_SOLID = texts.byte_class({*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3})

# The cache is reset when half of its slots are used or its token id buffer is full.
_CACHE_SLOTS = 1 << 21
_CACHE_IDS = 5 << 20
# The tokenizer returns a large object per word, so limit the number of words per call.
_WORDS_PER_CALL = 1024


class Encoder:
    """A caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across certain character pairs. Texts are split at those boundaries, and
    the token ids of each resulting word are cached in an open-addressing hash table keyed by a 64-bit hash. For any
    other tokenizer, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._splits_at_words = (
            is_plain_byte_level and self._tokenizer.normalizer is None
        )
        self._forget(0, 0)

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the offsets between texts."""
        data, text_offsets = texts.flatten_bytes(batch)
        word_offsets = self._word_bounds(data, text_offsets)
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        if 2 * (self._n_words + len(starts)) > len(self._keys) or self._n_ids + 2 * len(
            data
        ) > len(self._ids):
            self._forget(len(starts), 2 * len(data))
        slots, cache_misses = self._claim(
            texts.hash_runs(data, starts, lengths) | np.uint64(1)
        )
        self._learn(
            slots[cache_misses],
            data.tobytes(),
            starts[cache_misses],
            word_offsets[cache_misses + 1],
        )
        id_starts, id_counts = self._places.take(slots, axis=0).T
        id_offsets = texts.counts_to_offsets(id_counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return self._ids.take(texts.concat_ranges(id_starts, id_counts)), id_offsets

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words and len(data):
            is_letter, is_graphic, is_punctuation, is_non_space = (
                texts.translate_bytes(data, table, bool)
                for table in (_LETTER, _GRAPHIC, _PUNCTUATION, _SOLID)
            )
            is_boundary[1:-1] = (is_letter[:-1] & is_punctuation[1:]) | (
                is_graphic[:-1] & (data[1:] == ord("\n"))
            )
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_non_space[1:]
            for text_index in self._with_special_strings(data, text_offsets):
                is_boundary[text_offsets[text_index] : text_offsets[text_index + 1]] = (
                    False
                )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _with_special_strings(self, data: np.ndarray, bounds: np.ndarray) -> list[int]:
        """Return the indices of texts that contain one of the tokenizer's added tokens and so must not be split."""
        raw_bytes = data.tobytes()
        present_tokens = [token for token in self._special if token in raw_bytes]
        return [
            i
            for token in present_tokens
            for i in range(len(bounds) - 1)
            if token in raw_bytes[bounds[i] : bounds[i + 1]]
        ]

    def _forget(self, n_words: int, n_ids: int) -> None:
        """Reset the cache, with capacity for at least ``n_words`` words and ``n_ids`` token ids."""
        n_slots = max(_CACHE_SLOTS, 2 << n_words.bit_length())
        self._keys = np.zeros(n_slots, np.uint64)
        self._places = np.zeros((n_slots, 2), np.int32)
        self._ids = np.zeros(max(_CACHE_IDS, n_ids), np.int32)
        self._n_words = self._n_ids = 0

    def _claim(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or insert keys by linear probing. Return each key's slot, and one key index per slot with no cached ids."""
        slots = (keys >> np.uint64(1)).view(np.int64) & (len(self._keys) - 1)
        unresolved = np.flatnonzero(self._keys.take(slots) != keys)
        while len(unresolved):
            insertable = unresolved[self._keys[slots[unresolved]] == 0]
            self._keys[slots[insertable]] = keys[insertable]
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = (slots[unresolved] + 1) & (len(self._keys) - 1)
        cache_misses = np.flatnonzero(self._places.take(2 * slots + 1) == 0)
        return slots, cache_misses[np.unique(slots[cache_misses], return_index=True)[1]]

    def _learn(
        self, slots: np.ndarray, raw_bytes: bytes, starts: np.ndarray, stops: np.ndarray
    ) -> None:
        self._n_words += len(slots)
        words = [
            raw_bytes[start:stop].decode(errors="replace")
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        token_ids = [
            encoding.ids
            for word_batch in batched(words, _WORDS_PER_CALL)
            for encoding in encode(word_batch)
        ]
        offsets = self._n_ids + texts.counts_to_offsets(
            np.fromiter(map(len, token_ids), np.int64)
        )
        self._n_ids = offsets[-1]
        self._ids[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(token_ids), np.int32
        )
        self._places[slots] = np.column_stack([offsets[:-1], np.diff(offsets)])


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, reused across tasks. Parallelism is off by default because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
