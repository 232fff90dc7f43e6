"""Test batched word splitting, shingling and tokenization against per-text references."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from spendlab.llm import tokenizing
from spendlab.llm.batches import bounded_slices
from spendlab.llm.frames import aggregate_text_counters
from spendlab.llm.tokenizing import Encoder, read_tokenizer
from spendlab.llm.words import Shingles, Words
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose, words_of

FRAGMENTS = [
    "a",
    "b",
    "abcdefg",
    "'s",
    "'",
    "1",
    "é",
    "😀",
    "\x00",
    *".,    \n\t\x85\xa0\u2003\x1c",
]
TEXT = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)
TEXTS = st.lists(TEXT, min_size=1, max_size=8)


def is_one_to_one(values, hashes):
    return len({*values}) == len({*hashes}) == len({*zip(values, hashes, strict=True)})


@given(TEXTS, st.integers(1, 5))
@example(EDGE_CASE_TEXTS, 3)
@settings(deadline=None)
def test_word_and_shingle_hashes_are_one_to_one(texts, width):
    words = Words(pa.array(["cut off", *texts])[1:])
    expected = list(map(words_of, texts))
    assert words.counts.tolist() == list(map(len, expected))
    assert is_one_to_one(list(chain(*expected)), words.hashes())

    windows = [
        tuple(row[start : start + width])
        for row in expected
        if row
        for start in range(max(1, len(row) - width + 1))
    ]
    shingles = Shingles(words, width)
    assert is_one_to_one(windows, shingles.hashes(words.hashes()))
    assert shingles.sums(np.ones(len(words.starts), int)).tolist() == list(
        map(len, windows)
    )


def test_bounded_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "", "dd"])
    assert list(bounded_slices(texts, 6)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(bounded_slices(texts[:0])) == []


def test_aggregates_large_and_negative_counters_across_tasks(spark):
    increments = {0: 127, 1: -128, 70_000: 2**40, 199_999: 1}

    def update_counters(counters, texts):
        counters[list(increments)] += np.array(list(increments.values())) * len(texts)

    totals = aggregate_text_counters(
        documents(spark, enumerate("abcd")), 200_000, update_counters
    )
    assert {i: totals[i] for i in np.flatnonzero(totals)} == {
        k: 4 * n for k, n in increments.items()
    }


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


@given(texts=TEXTS)
@example(texts=[*EDGE_CASE_TEXTS, " ", "a", " a", prose(1, 3000)])
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == list(map(plain_ids, texts))


def test_token_ids_are_correct_when_word_cache_is_full(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    encoder = Encoder(read_tokenizer())
    for text in map(prose, range(3)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    encoded = Encoder(tokenizer).encode(pa.array(EDGE_CASE_TEXTS))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert [ids.tolist() for ids in encoded] == expected


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_tokenizer()
