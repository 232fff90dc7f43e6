"""Tests comparing MinHash estimates with the exact Jaccard similarity of shingle sets."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from spendlab.llm.fingerprints import MinHash, with_fingerprints
from spendlab.sources.tables import inline_table
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, replace_words, prose, words_of
from tests.support import get_physical_plan


def jaccard(texts, width):
    shingles_a, shingles_b = (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        for words in (words_of(text.lower()) for text in texts)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def errors(spark, pairs, minhash=MinHash()):
    pairs_df = inline_table(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(minhash.fingerprint(col(name)).alias(name) for name in "ab")
    )
    estimates = fingerprints_df.select(minhash.similarity(col("a"), col("b"))).collect()
    return np.ravel(estimates) - [jaccard(pair, minhash.width) for pair in pairs]


@pytest.mark.parametrize("bits", [1, 4, 16])
def test_estimates_are_unbiased_across_bit_widths(spark, bits):
    pairs = [
        (prose(n, 400), replace_words(prose(n, 400), n % 60, n)) for n in range(120)
    ]
    error = errors(spark, pairs, MinHash(bits=bits))
    assert abs(error.mean()) < 0.012
    assert error.std() < (0.06 if bits == 1 else 0.035)


@pytest.mark.parametrize("n_words", [6, 12, 50])
def test_densified_fingerprints_of_short_texts_are_unbiased(spark, n_words):
    word_lists = [words_of(prose(n, n_words + n_words // 6)) for n in range(150)]
    error = errors(
        spark, [(" ".join(w[:n_words]), " ".join(w[-n_words:])) for w in word_lists]
    )
    assert abs(error.mean()) < 0.012
    assert error.std() < 0.06


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"first{n}", f"second{n}") for n in range(100)] + [("", "word")]
    error = errors(spark, pairs)
    assert 0 <= error.min() <= error.max() < 0.08


def test_prefix_and_suffix_of_long_text_are_weighted_equally(spark):
    prefix, suffix, other = (prose(seed, 40_000) for seed in "abc")
    pairs = [
        (f"{prefix} {suffix}", f"{prefix} {other}"),
        (f"{prefix} {suffix}", f"{other} {suffix}"),
    ]
    assert np.abs(errors(spark, pairs)).max() < 0.1


def test_equal_words_give_equal_fingerprints_and_rows_are_preserved(spark):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    rows = with_fingerprints(docs).collect()
    keys = [tuple(words_of((row.text or "").lower())) for row in rows]
    fingerprints = [bytes(row.fingerprint) for row in rows]
    assert len({*keys}) == len({*fingerprints}) == len({*zip(keys, fingerprints)})
    assert list(map(len, fingerprints)) == [128] * 2 * len(EDGE_CASE_TEXTS)
    assert len(rows[0]) == len(docs.columns)
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_fingerprint_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        with_fingerprints(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("arguments", [{"bits": 3}, {"bins": 100}, {"width": 0}])
def test_rejects_invalid_minhash_parameters(arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        MinHash(**arguments)
