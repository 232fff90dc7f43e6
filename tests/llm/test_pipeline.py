"""Tests for each corpus pipeline stage, run on the previous stage's output."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from spendlab.concurrency import run_concurrently
from spendlab.llm.jobs import PSEUDONYM_KEY_SETTING
from spendlab.llm.tables import DOCUMENTS, LABELS
from spendlab.sources.workspace import stage
from tests.llm.made_up import (
    make_document,
    documents,
    replace_words,
    junk,
    prose,
    words_of,
)
from tests.support import setting, write_parquet

# Dummy card number for testing only.
CARD = "4111111111111111"
CLEAN = [
    *((n, prose(n), "en", "abc"[n % 3]) for n in range(150)),
    (150, f"{prose(150)} {CARD}", None, "c"),
    (151, prose(151, 5000), "en", "a"),
    (None, prose("no id"), "en", None),
]
DUPLICATES = [
    CLEAN[0],
    (200, prose(1)),
    (201, replace_words(prose(2), 1, 0)),
    *[(202, prose(3))] * 100,
]
JUNK = [*((n, junk(n)) for n in range(300, 360)), (400, None), (401, "")]
ROWS = CLEAN + DUPLICATES + JUNK


def write_corpus(data_dir, rows):
    write_parquet(
        DOCUMENTS.path(data_dir), DOCUMENTS, [make_document(*row) for row in rows]
    )
    labels = [(row[0], int(row not in JUNK)) for row in rows]
    write_parquet(LABELS.path(data_dir), LABELS, labels)
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), ROWS)
    empty_data_dir = write_corpus(tmp_path_factory.mktemp("no_corpus"), [])

    def collect_stage_outputs():
        docs, outputs = documents(spark, ROWS), {}
        for name, transform in corpus_pipeline.STAGES:
            docs = stage(transform(spark, docs, data_dir))
            outputs[name] = docs.collect()
        return outputs

    scenarios = {
        "stages": collect_stage_outputs,
        "whole": lambda: corpus_pipeline.run(spark, data_dir).collect(),
        "empty": lambda: corpus_pipeline.run(spark, empty_data_dir).collect(),
    }
    outputs = run_concurrently(spark, list(scenarios), lambda name: scenarios[name]())
    return outputs.pop("stages") | outputs


def ids(rows):
    return Counter(row[0] for row in rows)


def test_filters_low_quality_documents_then_deduplicates(results):
    assert ids(results["quality_classifier"]) == ids(CLEAN + DUPLICATES)
    assert ids(results["near_duplicates"]) == ids(CLEAN)


def test_pii_stage_changes_only_documents_with_pii(results):
    (changed_row,) = set(results["pii"]) - set(results["near_duplicates"])
    assert ids(results["pii"]) == ids(CLEAN)
    assert (changed_row.doc_id, changed_row.n_chars) == (150, len(changed_row.text))
    assert CARD not in changed_row.text


def test_source_mix_matches_weights(results):
    word_counts = Counter()
    for row in results["source_mixing"]:
        word_counts[row.source] += len(words_of(row.text))
    assert word_counts["c"] / word_counts["b"] == pytest.approx(3 / 2, rel=0.03)
    assert word_counts[None] == 3 * 120


def test_all_stages_except_last_preserve_input_columns(spark, results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(results[name][0].asDict()) == documents(spark, []).columns


@pytest.mark.parametrize("run", ["packing", "whole"])
def test_packed_tokens_match_mixed_documents(results, plain_ids, run):
    mixed = results["source_mixing"]
    expected = Counter(
        (row.doc_id, n) for row in mixed for n in [*plain_ids(row.text), 0]
    )
    packed = Counter(
        (p.doc_id, n) for p in results[run] for n in np.frombuffer(p.ids, "<u4")
    )
    assert packed == expected


def test_empty_corpus_returns_no_sequences(results):
    assert results["empty"] == []


def test_rerun_skips_completed_stages_unless_inputs_or_key_change(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(tmp_path / "corpus", CLEAN[:3])
    started_stages = []

    def run_first_stage(spark, docs, sf_dir):
        started_stages.append("first")
        return docs.filter("doc_id > 0")

    def run_second_stage(spark, docs, sf_dir):
        started_stages.append("second")
        if started_stages == ["first", "second"]:
            raise InterruptedError
        return docs

    def run_pipeline():
        return corpus_pipeline.run(spark, data_dir, tmp_path / "out").count()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert (run_pipeline(), run_pipeline(), started_stages[2:]) == (2, 2, ["second"])

    write_corpus(data_dir, CLEAN[:5])
    assert (run_pipeline(), started_stages[3:]) == (4, ["first", "second"])
    # Dummy key for testing only.
    with setting(spark, PSEUDONYM_KEY_SETTING, "another key"):
        assert (run_pipeline(), started_stages[5:]) == (4, ["first", "second"])
