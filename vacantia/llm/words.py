"""Word tokenization and n-gram hashing for batches of text. Words are delimited by ASCII whitespace (9-13 and 32)."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vacantia.llm.arrays import (
    to_binary_array,
    to_object_array,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
    to_ragged_bytes,
    split_by_weight,
)

# Bounds task memory, since a slice's arrays take about 20x the size of its text. A single text is never split.
SLICE_BYTES = 2 * 2**20

# Odd multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def text_spans(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return split_by_weight(pc.binary_length(texts).to_numpy(), limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[span] for span in text_spans(batch["text"], limit))


class WordBatch:
    """The words in a batch of texts, stored as a single ragged array."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = to_ragged_bytes(texts)
        self._inside = is_word_byte = (self.data != 32) & (self.data - np.uint8(9) > 4)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        self.ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return get_segment_ids(self.offsets)

    @cached_property
    def places(self) -> np.ndarray:
        return get_segment_positions(self.offsets)

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        """The dictionary-encoded words, with dictionary entries in order of first occurrence."""
        return to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    @cached_property
    def hashes(self) -> np.ndarray:
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_object_array(self.encoded.dictionary)),
            np.uint64,
        )
        return vocab_hashes[self.encoded.indices.to_numpy()]

    def has_room_for(self, n: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        return self.places <= np.repeat(self.counts - n, self.counts)


def ngram_hashes(word_hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of the n-gram starting at each position, in O(log n) passes."""
    padded = np.concatenate([word_hashes, np.zeros(n, np.uint64)])
    if seed:
        padded = _combine_hashes(padded, np.uint64(seed))
    ngrams, width = padded, 1
    for bit in f"{n:b}"[1:]:
        ngrams = _combine_hashes(ngrams[:-width], ngrams[width:])
        width = 2 * width
        if bit == "1":
            ngrams = _combine_hashes(ngrams[:-1], padded[width:])
            width = width + 1
    return ngrams[: len(word_hashes)].view(np.int64)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(31)
    mixed += right
    mixed *= HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


class TokenCache:
    """A memory-bounded LRU cache of token ids that avoids re-encoding repeated words."""

    REMEMBERED_BYTES = 48 * 2**20
    ENCODED_AT_ONCE = 20_000

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        """`encode` must return each word's token ids as a binary value of packed 32-bit integers."""
        self._encode = encode
        self._words = self._ids = pa.array([], pa.binary())

    def token_ids(
        self, words: pa.DictionaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-sequence token offsets for a ragged array of words."""
        data, byte_offsets = to_ragged_bytes(
            self._look_up(words.dictionary.view(pa.binary())).take(words.indices)
        )
        return data.view(np.int32), byte_offsets[offsets] // 4

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding cache misses, and move the words to the front of the cache."""
        indices = pc.index_in(self._words, distinct_words)
        hits = indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(distinct_words)), hits, assume_unique=True)
        uncached_words = to_object_array(
            distinct_words.take(misses).view(pa.string())
        ).tolist()
        encoded = (
            self._encode(list(batch))
            for batch in batched(uncached_words, self.ENCODED_AT_ONCE)
        )
        ids = pa.concat_arrays([self._ids.filter(indices.is_valid()), *encoded]).take(
            np.argsort(np.append(hits, misses))
        )

        all_words = pa.concat_arrays(
            [distinct_words, self._words.filter(indices.is_null())]
        )
        all_ids = pa.concat_arrays([ids, self._ids.filter(indices.is_null())])
        cumulative_bytes = (
            to_ragged_bytes(all_words)[1]
            + to_ragged_bytes(all_ids)[1]
            + 8 * np.arange(len(all_words) + 1)
        )
        num_entries = (
            np.searchsorted(cumulative_bytes, self.REMEMBERED_BYTES, "right") - 1
        )
        self._words, self._ids = all_words[:num_entries], all_ids[:num_entries]
        return ids
