"""Tests for source mixing against worked examples of capped water-filling."""

import random
from collections import Counter, defaultdict

import pytest

from spendlab.concurrency import run_concurrently
from spendlab.llm.mixing import MixConfig, cycling_weights, mix_documents, plan_repeats
from spendlab.sources.tables import inline_table
from tests.llm.made_up import documents, words_of
from tests.support import assert_same_rows

# With a 10,000-word budget and weights 1 : 2 : 3 : 14, "tiny" exceeds its cap immediately and the
# null source does after the first redistribution. The remaining 7,000 words go to "hot" and "mid".
WEIGHTS = [
    ("hot", 1.0),
    ("mid", 1.5),
    ("mid", 0.5),
    (None, 3.0),
    ("tiny", 14.0),
    ("absent", 9.0),
]
SIZES = {"hot": 6000, "mid": 2500, None: 900, "tiny": 100, "unweighted": 500}
TARGETS = {
    "hot": 7000 / 3,
    "mid": 14000 / 3,
    None: 2700,
    "tiny": 300,
    "unweighted": 0,
    "blank": 0,
}


def make_rows():
    rng = random.Random(4)
    rows = [
        (None, "no id", "en", "hot"),
        (-1, None, None, "mid"),
        (-2, " ", "en", "blank"),
    ]
    rows += [(-3, "one row three times", "en", "mid")] * 3 + [
        (-4, "w " * 900, "en", None)
    ]
    for source, remaining_words in SIZES.items():
        remaining_words -= sum(
            len(words_of(row[1])) for row in rows if row[3] == source
        )
        while remaining_words:
            n_words = min(remaining_words, rng.randint(1, 40))
            rows.append((len(rows), "word\t" * n_words, "en", source))
            remaining_words -= n_words
    return rows


ROWS = make_rows()


@pytest.fixture(scope="module")
def weights(spark):
    return inline_table(
        spark, [*WEIGHTS, ("blank", 5.0)], "source string, weight double"
    )


@pytest.fixture(scope="module")
def results(spark, weights):
    docs = documents(spark, ROWS)
    empty_df = documents(spark, [])
    scenarios = {
        "plan": lambda: plan_repeats(docs, weights),
        "other seed": lambda: plan_repeats(docs, weights, MixConfig(seed=1)),
        "too large": lambda: plan_repeats(
            docs, weights, MixConfig(budget=5, max_epochs=2)
        ),
        "mixed": lambda: mix_documents(docs, weights),
        "empty": lambda: mix_documents(empty_df, cycling_weights(empty_df)),
    }
    return run_concurrently(
        spark, list(scenarios), lambda name: scenarios[name]().collect()
    )


def test_excess_weight_is_redistributed_until_no_source_exceeds_cap(results):
    plan = results["plan"]
    assert {row.source: row.target for row in plan} == pytest.approx(TARGETS)
    assert {row.source: row.source_size for row in plan} == SIZES | {"blank": 0}
    assert Counter(row[:2] for row in plan) == Counter(
        (r[0], len(words_of(r[1]))) for r in ROWS
    )


def test_sources_are_sampled_evenly_to_within_half_a_document_of_target(results):
    rows_by_source = defaultdict(list)
    for row in results["plan"]:
        rows_by_source[row.source].append(row)
        assert row.taken == row.size * row.repeats
    for source, rows in rows_by_source.items():
        repeats = {row.repeats for row in rows}
        assert max(repeats) <= min(3, min(repeats) + 1)
        assert sum(row.taken for row in rows) == pytest.approx(TARGETS[source], abs=20)


def test_sampling_depends_on_seed_but_not_partitioning(
    spark, weights, results, as_if_large
):
    repartitioned_df = documents(spark, ROWS[::-1]).repartition(7)
    assert_same_rows(plan_repeats(repartitioned_df, weights).collect(), results["plan"])
    assert set(results["other seed"]) != set(results["plan"])


def test_budget_above_caps_repeats_weighted_sources_for_max_epochs(results):
    repeats = {(row.source, row.repeats) for row in results["too large"]}
    assert repeats == {
        (source, 2 if target else 0) for source, target in TARGETS.items()
    }


def test_mixed_row_counts_match_planned_repeats(spark, results):
    planned_counts = Counter(
        row.doc_id for row in results["plan"] for _ in range(row.repeats)
    )
    assert Counter(row.doc_id for row in results["mixed"]) == planned_counts
    assert set(results["mixed"]) <= set(documents(spark, ROWS).collect())
    assert results["empty"] == []


def test_cycling_weights_use_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "é", "Ａ", "😀", None]
    docs = documents(spark, [(1, "x", "en", source) for source in sources * 2])
    assert_same_rows(cycling_weights(docs).collect(), zip(sources, [1.0, 2.0, 3.0] * 2))
