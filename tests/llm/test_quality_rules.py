"""Test text statistics against a Python reference and robust estimates with injected outliers."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from spendlab.llm.mcd import chi_square_quantile, fit_mcd
from spendlab.llm.quality_rules import evaluate_quality, text_statistics
from spendlab.sources.tables import inline_table
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, junk, prose, words_of

TEXT = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from([*"aB#é \n\r", "a b ", "a\n"])).map("".join)
)


def plain_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_capitals": sum("A" <= char <= "Z" for char in text or ""),
    }


@given(st.lists(TEXT, min_size=1, max_size=6))
@example(EDGE_CASE_TEXTS + ["a b c", "a b c", "a a a a"])
@settings(deadline=None, max_examples=200)
def test_text_statistics_match_python_reference(texts):
    actual = pa.table(text_statistics(pa.array(texts, pa.string()))).to_pylist()
    assert actual == list(map(plain_statistics, texts))


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case) for case in [(0.95, 1), (0.5, 2), (0.999, 6)]
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 22.458], abs=1e-3)


def test_mcd_is_robust_to_twenty_percent_outliers(spark, as_if_large):
    rng = np.random.default_rng(6)
    covariance = [[1.0, 0.9], [0.9, 1.0]]
    # These are multivariate outliers: each feature alone is within its normal range.
    outliers = rng.normal([7, -2], 0.1, (2000, 2))
    samples = [*rng.multivariate_normal([5, 0], covariance, 8000), *outliers]
    rows = (
        [("mixed", *point) for point in samples]
        + [("flat", 1.0, 2.0)] * 200
        + [("few", 0.0, 0.0)]
    )
    points_df = inline_table(
        spark, rows, "group string, x double, y double"
    ).checkpoint()
    models = {
        row.group: row for row in fit_mcd(points_df, {"x": 0.01, "y": 0.01}).collect()
    }

    assert set(models) == {"mixed", "flat"}
    assert models["flat"].whitening == pytest.approx([100, 0, 0, 100], abs=1e-6)
    assert models["mixed"].center == pytest.approx([5, 0], abs=0.06)
    whitening = np.reshape(models["mixed"].whitening, (2, 2))
    estimate = np.linalg.inv(whitening.T @ whitening)
    np.testing.assert_allclose(estimate / estimate[0, 0], covariance, atol=0.03)


def test_quality_is_evaluated_per_language_and_source(spark):
    def make_menu_texts(seeds):
        return [junk(4 * seed + 3) for seed in seeds]

    groups = {
        ("clean", "en", "web", True): [prose(n, 60 + n) for n in range(600)],
        ("junk", "en", "web", False): list(map(junk, range(40))),
        ("usual here", None, None, True): make_menu_texts(range(110)),
        ("unusual here", None, None, False): list(map(prose, range(5))),
        ("clean, few peers", "fr", "web", True): [prose(1)] * 3,
        ("junk, few peers", "de", "web", False): make_menu_texts(range(3)),
        ("too short", "en", "web", False): EDGE_CASE_TEXTS,
    }
    rows = [
        (group_id, text, lang, source)
        for group_id, ((_, lang, source, _), texts) in enumerate(groups.items())
        for text in texts
    ]
    results = evaluate_quality(documents(spark, rows)).collect()
    expected = {
        (n, key[-1]): len(texts) for n, (key, texts) in enumerate(groups.items())
    }
    assert Counter((row.doc_id, row.kept) for row in results) == expected
    assert all((row.distance is None) == row.base_failed for row in results)


def test_small_corpus_falls_back_to_fixed_rules(spark):
    def make_text(start, count):
        return " ".join(map(str, range(start, start + count)))

    half_repeated = f"{make_text(0, 15)} {make_text(100, 30)} {make_text(0, 15)}"
    texts = [
        make_text(0, 49),
        make_text(0, 50),
        half_repeated,
        half_repeated.replace("100 ", ""),
    ]
    quality_df = evaluate_quality(
        documents(spark, [*enumerate(texts), (None, make_text(0, 100_000))])
    )
    results = {row.doc_id: (row.n_words, row.kept) for row in quality_df.collect()}
    assert results == {
        0: (49, False),
        1: (50, True),
        2: (60, True),
        3: (59, False),
        None: (100_000, True),
    }


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
