"""Word embeddings learned by random indexing in a single pass over the corpus.

Every term has a fixed, sparse, random index vector, and its context vector is the sum of the index
vectors of all its neighbours; see Sahlgren, "An Introduction to Random Indexing" (2005). Each word
maps to two terms: its spelling, hashed into a fixed number of buckets, and its word shape, which
also covers words too rare to have a vector of their own.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlab.llm.batches import split_rows
from spendlab.llm.frames import aggregate_text_counters
from spendlab.llm.words import Words

# The nonzero entries of an index vector.
_SIGNS = (1, 1, -1, -1)

# A word shape combines the classes of the first, middle and last bytes, a length bucket, and
# whether the word repeats the previous one. Bytes not listed here form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
)
_LENGTH_STEPS = (2, 5, 16)
_SHAPE_FIELDS = (*[len(_BYTE_CLASSES) + 1] * 3, len(_LENGTH_STEPS) + 1, 2)
_BYTE_TO_CLASS = sum(
    class_id * np.isin(np.arange(256), list(byte_values))
    for class_id, byte_values in enumerate(_BYTE_CLASSES, 1)
)
_SHAPES = math.prod(_SHAPE_FIELDS)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one row per term, shapes first.

    Each row is the sum of the term's L2-normalized index and context vectors.
    """

    table: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, dimensions: int, num_buckets: int, seed: int
    ) -> "WordVectors":
        """Learn embeddings from all texts, using a context window of one word on each side."""
        num_terms = _SHAPES + num_buckets
        permutations = (
            np.random.default_rng(seed).random((num_terms, dimensions)).argsort(axis=1)
        )
        nonzero_dims = permutations[:, : len(_SIGNS)].T.astype(np.int16, order="C")

        def accumulate_contexts(counters: np.ndarray, texts: pa.Array) -> None:
            words = Words(texts)
            bigram_ends = np.flatnonzero(_has_previous_word(words))
            for term_ids in _embedding_indices(words, num_buckets):
                bigrams = term_ids[bigram_ends - 1], term_ids[bigram_ends]
                for target_ids, context_ids in (bigrams, bigrams[::-1]):
                    row_offsets = target_ids * dimensions
                    for dims, sign in zip(nonzero_dims, _SIGNS):
                        np.add.at(counters, row_offsets + dims[context_ids], sign)

        context_vectors = aggregate_text_counters(
            docs, num_terms * dimensions, accumulate_contexts
        ).reshape(num_terms, dimensions)
        index_vectors = np.zeros((num_terms, dimensions), np.float32)
        np.put_along_axis(index_vectors, nonzero_dims.T, _SIGNS, axis=1)
        return cls(
            _normalize_rows(index_vectors)
            + _normalize_rows(context_vectors.astype(np.float32))
        )

    @property
    def pooled_size(self) -> int:
        """The dimensionality of a pooled document vector."""
        return 2 * self.table.shape[1]

    def pool(self, words: Words) -> np.ndarray:
        """Mean-pool each text's shape and spelling vectors. Texts without words get zeros."""
        pooled = np.zeros((len(words.counts), 2, self.table.shape[1]))
        for term_type, term_ids in enumerate(
            _embedding_indices(words, len(self.table) - _SHAPES)
        ):
            for text_index, text_term_ids in enumerate(
                split_rows(term_ids, words.bounds)
            ):
                unique_ids, counts = np.unique(text_term_ids, return_counts=True)
                pooled[text_index, term_type] = (
                    counts.astype(np.float32) @ self.table[unique_ids]
                )
        return (
            pooled.reshape(-1, self.pooled_size) / np.maximum(words.counts, 1)[:, None]
        )


def _embedding_indices(words: Words, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table indices of each word's shape and spelling."""
    hashes = words.hashes()
    starts = words.starts
    ends = words.ends
    classes = [
        _BYTE_TO_CLASS[words.data[pos]]
        for pos in (starts, (starts + ends) // 2, ends - 1)
    ]
    length_bucket = sum(ends - starts >= threshold for threshold in _LENGTH_STEPS)
    is_repeat = (hashes == np.roll(hashes, 1)) & _has_previous_word(words)
    shape_ids = np.ravel_multi_index(
        [*classes, length_bucket, is_repeat], _SHAPE_FIELDS
    )
    return shape_ids, _SHAPES + (hashes % num_buckets).view(np.int64)


def _has_previous_word(words: Words) -> np.ndarray:
    has_previous = np.ones(len(words.starts) + 1, bool)
    has_previous[words.bounds] = False
    return has_previous[:-1]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
