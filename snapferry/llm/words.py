"""Vectorized word splitting, hashing and encoding for batches of texts, avoiding a per-word Python loop."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from snapferry.llm.tasks import list_array, sizes_to_offsets, concat_ranges

# SplitMix64 constants: the increment and the two multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_ONE = 0xBF58476D1CE4E5B9
_MIX_TWO = 0x94D049BB133111EB


class Words:
    """The flattened words of a batch of texts, split on ASCII whitespace (U+0020 and U+0009 to U+000D).

    `data` holds the bytes of the texts, each followed by a newline, and `bounds` holds each text's start offset.
    `starts` and `ends` are the words' byte offsets in `data`. Text i has the words `offsets[i]` to `offsets[i + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = strings_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
        )
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        self.values = bytes_to_strings(
            self.data[is_word_byte], sizes_to_offsets(self.ends - self.starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def distinct(self) -> pa.StringArray:
        return self._coded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in `distinct`."""
        return self._coded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]


def strings_to_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def bytes_to_strings(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets; the inverse of `strings_to_bytes`."""
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on all input bits."""
    values = values + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _MIX_ONE), (27, _MIX_TWO)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit rolling hash of each span `hashes[starts[i]:ends[i]]`, in constant time per span."""
    powers = np.cumprod(np.full(len(hashes), _GOLDEN, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(_GOLDEN, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def find_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.fill_null(pc.index_in(values, pa.array(value_set)), -1).to_numpy()


def concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """For each i, concatenate the lists selected by `indices[offsets[i]:offsets[i + 1]]`."""
    selected = lists.take(indices)
    return list_array(selected.values, selected.offsets.to_numpy()[offsets])


class WordCache:
    """Encodes texts word by word, caching the token ids of recent words in a fixed-size, direct-mapped table.

    A word's 64-bit hash is its cache key and determines its slot. Words with more than `max_tokens` ids are not cached.
    """

    def __init__(
        self,
        encode_word: Callable[[str], list[int]],
        max_id: int,
        rows: int = 1_999_993,
        max_tokens: int = 8,
    ):
        self._encode_word = encode_word
        self._keys = np.zeros(rows, np.uint64)
        self._sizes = np.zeros(rows, np.int8)
        self._ids = np.zeros((rows, max_tokens), np.min_scalar_type(max_id))

    def encode(self, words: pa.StringArray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, where text i consists of `words[offsets[i]:offsets[i + 1]]`."""
        dict_array = words.dictionary_encode()
        max_tokens = self._ids.shape[1]
        keys = hash_strings(dict_array.dictionary)
        rows = (keys % np.uint64(len(self._keys))).astype(np.int64)
        is_hit = self._keys[rows] == keys
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        sizes = self._sizes[rows[hits]]
        cached = list_array(
            self._ids.take(concat_ranges(rows[hits] * max_tokens, sizes)).astype(
                np.int32
            ),
            sizes_to_offsets(sizes),
        )
        uncached_words = dict_array.dictionary.take(misses).to_numpy(
            zero_copy_only=False
        )
        encoded = pa.array(map(self._encode_word, uncached_words), pa.list_(pa.int32()))
        self._remember(keys[misses], rows[misses], encoded)
        positions = (
            np.where(is_hit, np.cumsum(is_hit), len(hits) + np.cumsum(~is_hit)) - 1
        )
        return concat_lists(
            pa.concat_arrays([cached, encoded]),
            positions[dict_array.indices.to_numpy()],
            offsets,
        )

    def _remember(self, keys: np.ndarray, rows: np.ndarray, ids: pa.ListArray) -> None:
        sizes = ids.value_lengths().to_numpy()
        max_tokens = self._ids.shape[1]
        cacheable = np.flatnonzero(sizes <= max_tokens)
        rows, first_indices = np.unique(rows[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._keys[rows], self._sizes[rows] = keys[to_cache], sizes[to_cache]
        self._ids.put(
            concat_ranges(rows * max_tokens, sizes[to_cache]),
            ids.take(to_cache).flatten().to_numpy(),
        )
