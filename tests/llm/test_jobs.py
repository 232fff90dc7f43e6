"""Tests for the corpus jobs on the sample tables, checked against reference SQL where possible."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from spendlab.concurrency import run_concurrently
from spendlab.llm import jobs, jobs_sql
from spendlab.llm.__main__ import JOBS, main
from spendlab.llm.tables import CONVERSATIONS, DOCUMENTS, LABELS, PAGES
from tests.llm.made_up import chunk_ids
from tests.support import assert_same_rows, setting


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_concurrently(
        spark, list(JOBS), lambda name: JOBS[name](spark, sample_dir).toArrow()
    )


@pytest.fixture(scope="module")
def sql(sample_dir):
    with duckdb.connect() as connection:
        for table in (CONVERSATIONS, DOCUMENTS, LABELS, PAGES):
            connection.read_parquet(table.path(sample_dir)).create_view(table.name)
        yield connection.sql


def columns(table, *names):
    return list(zip(*table.select(names).to_pydict().values()))


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("similar_documents", "SIMILAR_DOCUMENTS"),
        ("url_verdicts", "URL_VERDICTS"),
        ("source_mix", "SOURCE_TARGETS"),
        ("quality_verdicts", "TEXT_STATISTICS"),
    ],
)
def test_job_matches_reference_sql(results, sql, name, statement):
    expected = sql(getattr(jobs_sql, statement))
    assert_same_rows(columns(results[name], *expected.columns), expected.fetchall())


def test_checksums_match_reference_tokenizer(results, sql, plain_ids):
    records, chunks, n_tokens = [], [], 0
    for doc_id, text in sql("SELECT doc_id, text FROM documents ORDER BY 1").fetchall():
        ids = plain_ids(text)
        records.append((doc_id, n_tokens, crc32([*ids, 2])))
        n_tokens += len(ids) + 1
        chunks += [
            (doc_id, start, crc32(chunk)) for start, chunk in chunk_ids([*ids, 0], 2048)
        ]
    assert_same_rows(
        columns(results["token_records"], "doc_id", "start", "ids_crc32"), records
    )
    assert_same_rows(
        columns(results["packed_pieces"], "doc_id", "start", "ids_crc32"), chunks
    )
    assert n_tokens / 2048 <= len(results["packed_sequences"]) <= n_tokens / 2048 + 2


def test_both_quality_filters_agree_with_held_out_labels(results, sql):
    labels = sql("FROM labels").df()
    scores = results["quality_scores"].to_pandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    held_out = pd.merge(scores.query("held_out"), labels)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

    verdicts = pd.merge(
        results["quality_verdicts"].to_pandas().query("not base_failed"), labels
    )
    assert (verdicts.kept == verdicts.quality).groupby(
        verdicts.quality
    ).mean().min() >= 0.9


def test_emails_are_pseudonymized_and_clean_texts_are_unchanged(results, sql):
    pseudonymized = dict(columns(results["pseudonymized_documents"], "doc_id", "text"))
    emails = sql(
        r"SELECT doc_id, unnest(regexp_extract_all(text, '\S+@\S+')) FROM documents"
    )
    assert {
        address in pseudonymized[doc_id] for doc_id, address in emails.fetchall()
    } == {False}
    clean_docs = sql(
        "SELECT doc_id, text FROM documents WHERE NOT regexp_matches(text, '[0-9@]')"
    )
    assert set(clean_docs.fetchall()) < pseudonymized.items()


def test_row_wise_jobs_cover_all_input_records(results, sql):
    assert len(results["document_fingerprints"]) == len(sql("FROM documents"))
    conv_ids = sql("SELECT DISTINCT conv_id FROM conversations").fetchall()
    assert_same_rows(columns(results["formatted_conversations"], "conv_id"), conv_ids)


def test_pseudonym_key_uses_session_config_or_falls_back_with_warning(spark, caplog):
    # Dummy key for testing only.
    with setting(spark, jobs.PSEUDONYM_KEY_SETTING, "ours"):
        assert (jobs.get_pseudonym_key(spark), caplog.text) == (b"ours", "")
    assert jobs.get_pseudonym_key(spark) != b"ours"
    assert "anyone can undo" in caplog.text


def test_cli_passes_options_to_job(spark, sample_dir, tmp_path):
    rules = '[["org", "/", "allow"]]'
    path = f"{tmp_path}/verdicts"
    main(
        [
            "url_verdicts",
            sample_dir,
            "--rules",
            rules,
            "--default",
            "block",
            "--save",
            path,
        ]
    )
    verdicts = (
        spark.read.parquet(path)
        .selectExpr("endswith(host, '.org')", "verdict")
        .collect()
    )
    assert set(verdicts) == {(True, "allow"), (False, "block")}
