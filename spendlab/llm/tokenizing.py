"""Batch text encoding with a ``tokenizers`` vocabulary."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from spendlab.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    flatten_text_bytes,
    spans_to_indices,
    split_rows,
)
from spendlab.llm.frames import share

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 1 << 21
_REMEMBERED_WORDS = 400_000
_WORDS_PER_CALL = 256

# Bytes that can start a whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_BEGINS_CHARACTER = ~np.isin(np.arange(256), range(0x80, 0xC0))


def read_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a tokenizer file, or set TOKENIZER_DIR to its folder"
            )
        path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def broadcast_encoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast an ``Encoder`` so that executors don't need the tokenizer file."""
    return share(spark, Encoder(read_tokenizer(path)))


class Encoder:
    """Encodes texts as token IDs. Special tokens are plain text unless ``match_special`` is set.

    A byte-level tokenizer never merges a word with punctuation or with the text before its leading
    space. Texts are therefore split at those boundaries, each distinct word is encoded once, and
    the results are kept in a bounded cache.
    """

    def __init__(self, tokenizer: Tokenizer, match_special: bool = False):
        self.tokenizer = tokenizer
        self._match_special = match_special
        self._special = _special_token_pattern(tokenizer) if match_special else None
        can_split = _supports_word_splitting(tokenizer) and (
            self._special or not match_special
        )
        self._token_bytes = _token_bytes(tokenizer) if can_split else None
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def documents(
        self, batches: Iterator[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's ``doc_id`` and the token IDs of its ``text``, followed by ``end_id``."""
        end_token = np.array([end_id], np.uint32)
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], _SLICE_BYTES):
                encoded = self.encode(batch["text"][row_slice])
                for doc_id, ids in zip(batch["doc_id"][row_slice].to_pylist(), encoded):
                    yield doc_id, np.concatenate([ids, end_token])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text, treating nulls as empty strings."""
        if self._token_bytes is None:
            return [
                np.array(self._ids_of(text or ""), np.uint32)
                for text in texts.to_pylist()
            ]

        data, text_offsets = flatten_text_bytes(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[_find_punctuation_after_letters(data)] = True
        starts, ends = self._special_spans(data, text_offsets)
        is_boundary[spans_to_indices(starts, ends - starts)] = False
        forced_boundaries = np.concatenate([text_offsets, starts, ends])
        is_boundary[forced_boundaries - 1] = False
        is_boundary[forced_boundaries] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        ids, id_offsets = self._look_up(
            pa.Array.from_buffers(self._words.type, len(word_offsets) - 1, buffers)
        )
        return split_rows(ids, id_offsets[word_offsets.searchsorted(text_offsets)])

    def encode_with_offsets(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each text's token IDs with their start and end offsets in code points."""
        if self._token_bytes is None:
            for encoding in map(self._encoding_of, texts.fill_null("").to_pylist()):
                starts, ends = (
                    np.array(encoding.offsets, np.int64).reshape(-1, 2).T.copy()
                )
                yield np.array(encoding.ids, np.uint32), starts, ends
            return
        for row_slice in bounded_slices(texts, _SLICE_BYTES):
            for ids, data in zip(
                self.encode(texts[row_slice]),
                split_rows(*flatten_text_bytes(texts[row_slice])),
            ):
                cumulative_chars = np.cumsum(_BEGINS_CHARACTER[data])
                offsets = lengths_to_offsets(self._token_bytes[ids])
                yield ids, cumulative_chars[offsets[:-1]] - 1, cumulative_chars[
                    offsets[1:] - 1
                ]

    def _special_spans(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start and end byte offsets of special tokens, if matching is enabled."""
        text_spans = pairwise(text_offsets.tolist()) if self._special else ()
        spans = [
            match.span()
            for span in text_spans
            for match in self._special.finditer(data, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-word offsets, encoding only the cache misses."""
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids, new_offsets = self._encode_words(dict_array.dictionary[num_cached:])
        ids = np.concatenate([self._ids, new_ids])
        offsets = np.concatenate([self._bounds, len(self._ids) + new_offsets[1:]])

        # Frequent words tend to appear early, so cache the first words seen.
        cache_size = min(len(dict_array.dictionary), _REMEMBERED_WORDS)
        self._words = dict_array.dictionary[:cache_size]
        self._ids, self._bounds = ids[: offsets[cache_size]], offsets[: cache_size + 1]

        word_indices = dict_array.indices[num_cached:].to_numpy()
        lengths = np.diff(offsets)[word_indices]
        return ids[
            spans_to_indices(offsets[word_indices], lengths)
        ], lengths_to_offsets(lengths)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks, recovering word offsets from token byte lengths."""
        data, offsets = flatten_text_bytes(words)
        is_chunk_start = ~_word_start_mask(data)[offsets]
        is_chunk_start[:-1] |= np.diff(offsets) == 1
        is_chunk_start[::_WORDS_PER_CALL] = True
        text_bytes = data.tobytes()
        chunks = (
            text_bytes[start:end].decode()
            for start, end in pairwise(offsets[is_chunk_start].tolist())
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, chunks)), np.uint32)
        return ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)

    def _ids_of(self, text: str) -> list[int]:
        return self._encoding_of(text).ids

    def _encoding_of(self, text: str) -> Encoding:
        # This flag isn't serialized with the tokenizer, so set it at the point of use.
        self.tokenizer.encode_special_tokens = not self._match_special
        return self.tokenizer.encode(text, add_special_tokens=False)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces and newlines before a visible character, in a mask of ``len(data) + 1``."""
    mask = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    mask[space_indices] = ~_MAY_BEGIN_SPACE[data[space_indices + 1]]
    return mask


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """Return the indices of commas and periods that follow a lowercase ASCII letter."""
    indices = 1 + np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return indices[(data[indices - 1] >= ord("a")) & (data[indices - 1] <= ord("z"))]


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level BPE that can encode words independently."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(token["special"] for token in config["added_tokens"])
    )


def _special_token_pattern(tokenizer: Tokenizer) -> re.Pattern | None:
    """Compile a regex that matches the added tokens in UTF-8 bytes.

    Return None if there are none, or if any contains whitespace or depends on adjacent text.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        t.lstrip or t.rstrip or t.single_word or re.search(r"\s", t.content)
        for t in added_tokens
    ):
        return None
    longest_first = sorted(
        (token.content.encode() for token in added_tokens), key=len, reverse=True
    )
    return (
        re.compile(b"|".join(map(re.escape, longest_first))) if added_tokens else None
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return byte lengths by token ID. A byte-level vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths
