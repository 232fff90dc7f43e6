"""Column expressions and vectorized hashing for words and word shingles.

Throughout this package, a word is a run of characters other than ASCII whitespace.
"""

import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size, translate

from spendlab.llm.batches import (
    lengths_to_offsets,
    flatten_text_bytes,
    spans_to_indices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# SplitMix64 constants: the increment and the two mixing multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_CHUNK_BYTES = 8


def split_words(text: Column) -> Column:
    """Split text into an array of words, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return size(split_words(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


class Words:
    """The words in a batch of texts, stored as spans over their UTF-8 bytes.

    Word i is ``data[starts[i]:ends[i]]``, and ``bounds`` holds each text's offset into the words.
    """

    def __init__(self, texts: pa.Array):
        # Pad with spaces to separate the texts and allow any word to be read in full chunks.
        non_null_texts = texts.cast(pa.string()).fill_null("")
        padded = pc.binary_join_element_wise(non_null_texts, "", " " * _CHUNK_BYTES)
        self.data, self.text_bounds = flatten_text_bytes(padded)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        chunk_counts = (self.ends - self.starts + _CHUNK_BYTES - 1) // _CHUNK_BYTES
        chunk_offsets = lengths_to_offsets(chunk_counts)
        byte_offsets = np.repeat(
            self.starts - chunk_offsets[:-1] * _CHUNK_BYTES, chunk_counts
        )
        byte_offsets += np.arange(0, chunk_offsets[-1] * _CHUNK_BYTES, _CHUNK_BYTES)
        remaining = (np.repeat(self.ends, chunk_counts) - byte_offsets).view(np.uint64)
        chunk_view = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        word_chunks = chunk_view[byte_offsets] << (
            64 - 8 * np.minimum(remaining, _CHUNK_BYTES)
        )
        prefix_sums = np.cumsum(mix64(word_chunks + remaining * _GOLDEN_GAMMA))
        return np.diff(prefix_sums[chunk_offsets[1:] - 1], prepend=np.uint64(0))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that are selected by a mask over ``data``."""
        return np.add.reduceat(mask, self.text_bounds[:-1], dtype=np.int64)


class Shingles:
    """Sliding windows of ``width`` words per text. A shorter, nonempty text is one shingle."""

    def __init__(self, words: Words, width: int):
        self.counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        self.bounds = lengths_to_offsets(self.counts)
        # Pad each text with empty slots so that no window crosses into the next text.
        slot_offsets = lengths_to_offsets(words.counts + width - 1)
        self._width, self._slots = width, slot_offsets[-1]
        self._word_slots = spans_to_indices(slot_offsets[:-1], words.counts)
        self._window_slots = spans_to_indices(slot_offsets[:-1], self.counts)

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Combine word hashes into an order-sensitive hash for each shingle."""
        combined = reduce(
            lambda acc, x: acc * _MIX_FIRST + x, self._shifts(word_hashes)
        )
        return mix64(combined[self._window_slots])

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values over each shingle."""
        return sum(self._shifts(word_values))[self._window_slots]

    def _shifts(self, word_values: np.ndarray) -> list[np.ndarray]:
        padded = np.zeros(self._slots + self._width, word_values.dtype)
        padded[self._word_slots] = word_values
        return [padded[shift : shift + self._slots] for shift in range(self._width)]
