"""Tests that batching, replays and restarts do not change the results of incremental jobs."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from spendlab.columns import CLAIMS, NUMERIC_FEATURES, PAID
from spendlab.concurrency import run_concurrently
from spendlab.jobs import JOBS
from spendlab.plans import common_sql
from spendlab.plans.deliveries import merge_deliveries, refresh_monthly_throughput
from spendlab.plans.exports import export_volume_reports
from spendlab.sources import files
from spendlab.sources.keyed import KeyedTable
from spendlab.sources.schemas import SchemaError
from spendlab.sources.tables import DELIVERIES, PAYMENTS, PREDICTIONS, inline_table
from spendlab.streaming.appended import AppendOnlyTable
from spendlab.streaming.ingestion import (
    stream_delivery_features,
    stream_latest_payments,
    stream_score_deliveries,
)
from spendlab.streaming.monitors import stream_run_error, stream_volume_anomalies
from spendlab.streaming.runner import TriggerConfig
from tests import made_up
from tests.made_up import line, make_payment
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fit_least_squares,
    get_reference_sql,
    load_usable_frame,
    write_parquet,
    write_tables,
)

ROWS = made_up.tables()
STREAM_JOBS_WITH_SQL = [
    name for name in JOBS if name.startswith("stream_") and get_reference_sql(name)
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", payments=ROWS["payments"])


@pytest.fixture
def out_dir(tmp_path):
    return tmp_path / "out"


def append_input_batch(data_dir, batch_index):
    """Append every other row to both streaming sources as a new file, backdating batch 1."""
    for table, rows in (
        (DELIVERIES, ROWS["deliveries"]),
        (PREDICTIONS, ROWS["predictions"]),
    ):
        path = f"{table.path(data_dir)}/{batch_index}.parquet"
        write_parquet(path, table, rows[batch_index::2])
        if batch_index:
            os.utime(path, (1e9, 1e9))


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def count_added_rows(spark, files_before, files_after):
    assert files_before.items() < files_after.items()
    return spark.read.parquet(
        *map(str, files_after.keys() - files_before.keys())
    ).count()


def corrupt_files(paths):
    """Deliberately corrupt stored files, so that reading any of them fails."""
    assert paths
    for path in paths:
        path.write_bytes(b"not to be read")


def inject_failure_after(monkeypatch, target, name):
    """Patch a write function to raise after it completes, simulating a killed job."""
    original = getattr(target, name)

    def call_then_fail(*args):
        original(*args)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(target, name, call_then_fail)


def test_streams_recover_from_failure_between_write_and_commit(
    spark, data_dir, out_dir
):
    def run_and_verify(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir, out_dir), data_dir, get_reference_sql(name)
        )

    def run_expecting_failure(name):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_and_verify(name)

    append_input_batch(data_dir, 0)
    run_concurrently(spark, STREAM_JOBS_WITH_SQL, run_and_verify)
    append_input_batch(data_dir, 1)
    with pytest.MonkeyPatch.context() as patch:
        inject_failure_after(patch, files, "create_json")
        inject_failure_after(patch, AppendOnlyTable, "append")
        run_concurrently(spark, STREAM_JOBS_WITH_SQL, run_expecting_failure)
    run_concurrently(spark, STREAM_JOBS_WITH_SQL, run_and_verify)


def test_scoring_stream_reuses_model_and_scores_each_line_once(
    spark, data_dir, out_dir
):
    features = list(NUMERIC_FEATURES)
    train = load_usable_frame(data_dir).query("side == 'train'")
    intercept, weights = fit_least_squares(train[features], train.label)
    append_input_batch(data_dir, 0)
    stream_score_deliveries(spark, data_dir, out_dir)

    write_tables(data_dir, payments=[make_payment()])
    append_input_batch(data_dir, 1)
    lines = load_usable_frame(data_dir, common_sql.LINES)
    expected = zip(lines.line_id, lines.label, intercept + lines[features] @ weights)
    assert_same_rows(
        stream_score_deliveries(spark, data_dir, out_dir).collect(), expected
    )


def test_stream_deduplicates_and_quarantines_lines_across_batches(
    spark, data_dir, out_dir
):
    Path(DELIVERIES.path(data_dir)).mkdir()
    assert stream_delivery_features(spark, data_dir, out_dir).collect() == []

    write_parquet(
        f"{DELIVERIES.path(data_dir)}/a.parquet",
        DELIVERIES,
        [line(1, 0, make_payment())],
    )
    duplicate_and_invalid = [
        line(1, 0, make_payment()),
        line(2, 0, make_payment("bad")),
    ]
    write_parquet(
        f"{DELIVERIES.path(data_dir)}/b.parquet", DELIVERIES, duplicate_and_invalid
    )
    stream_delivery_features(spark, data_dir, out_dir, TriggerConfig(files_per_batch=1))

    job_dir = out_dir / "stream_delivery_features"
    (accepted,) = spark.read.parquet(f"{job_dir}/features").collect()
    (rejected,) = spark.read.parquet(f"{job_dir}/quarantine").collect()
    assert (accepted.line_id, accepted.paid_per_claim) == (1, 25.0)
    assert (rejected.claim_from_month, rejected.status) == ("bad", "bad_period")
    assert len(list(job_dir.glob("features/batch=*"))) == 2


def test_processing_time_trigger_ingests_new_files_while_running(
    spark, data_dir, out_dir
):
    conf_before = spark.conf.getAll
    append_input_batch(data_dir, 0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_run_error,
            spark,
            data_dir,
            out_dir,
            TriggerConfig(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (active_query,) = spark.streams.active
        try:
            active_query.processAllAvailable()
            append_input_batch(data_dir, 1)
            active_query.processAllAvailable()
        finally:
            active_query.stop()
    assert_matches_sql(future.result(), data_dir, get_reference_sql("stream_run_error"))
    assert spark.conf.getAll == conf_before


def test_stream_rejects_files_with_mismatched_schema(spark, data_dir):
    shutil.copyfile(PAYMENTS.path(data_dir), DELIVERIES.path(data_dir))
    with pytest.raises(SchemaError, match="line_id is missing"):
        stream_delivery_features(spark, data_dir)


def test_stream_casts_numeric_types_like_batch_read(spark, data_dir):
    lines_df = inline_table(
        spark, [line(1, 0, make_payment(paid=12.5))], DELIVERIES.schema.toDDL()
    )
    casts = {PAID: col(PAID).cast("decimal(18,2)"), CLAIMS: col(CLAIMS).cast("short")}
    lines_df.withColumns(casts).write.parquet(DELIVERIES.path(data_dir))
    assert stream_delivery_features(spark, data_dir).first().paid_per_claim == 3.125


def test_batch_for_new_month_does_not_read_extract_keys(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "data", payments=[make_payment("2024-01")])
    deliveries_dir = DELIVERIES.path(data_dir)
    write_parquet(
        f"{deliveries_dir}/a.parquet", DELIVERIES, [line(1, 0, make_payment("2024-01"))]
    )
    stream_volume_anomalies(spark, data_dir, out_dir)

    corrupt_files(get_file_mtimes(out_dir / "stream_volume_anomalies" / "keys"))
    write_tables(data_dir, payments=[])
    write_parquet(
        f"{deliveries_dir}/b.parquet", DELIVERIES, [line(2, 0, make_payment("2025-01"))]
    )
    months = stream_volume_anomalies(spark, data_dir, out_dir).collect()
    assert_same_rows(months, [(2024, 1, 0, 1, 0), (2025, 1, 1, 1, 0)])


def test_anomaly_flag_clears_after_larger_spike_in_another_month(
    spark, tmp_path, out_dir
):
    history = [make_payment(f"2024-0{month}") for month in range(1, 9)] + [
        make_payment("2024-01")
    ] * 5
    data_dir = write_tables(tmp_path / "data", payments=history)

    def ingest_and_flag(file_name, lines):
        write_parquet(f"{DELIVERIES.path(data_dir)}/{file_name}", DELIVERIES, lines)
        months = stream_volume_anomalies(spark, data_dir, out_dir).collect()
        return [(row.month, row.added_records) for row in months if row.is_anomaly]

    assert ingest_and_flag(
        "correction.parquet", [line(0, 0, make_payment("2024-01"))]
    ) == [(1, 0)]
    spike_lines = [
        line(n, 0, make_payment("2024-02", provider=str(n))) for n in range(1, 41)
    ]
    assert ingest_and_flag("surge.parquet", spike_lines) == [(2, 40)]


@pytest.mark.parametrize("name", ["merge_deliveries", "refresh_monthly_throughput"])
def test_overlapping_batches_match_single_merge(
    spark, data_dir, out_dir, odd_dir, name
):
    lines = ROWS["deliveries"]
    JOBS[name](spark, write_tables(data_dir, deliveries=lines[150:]), out_dir)
    write_tables(data_dir, deliveries=lines[:180])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after(patch, KeyedTable, "upsert")
        JOBS[name](spark, data_dir, out_dir)
    assert_matches_sql(
        JOBS[name](spark, data_dir, out_dir), odd_dir, get_reference_sql(name)
    )


def test_merge_writes_only_changed_rows_and_replay_is_noop(spark, data_dir, out_dir):
    def merge_and_verify(lines, **options):
        write_tables(data_dir, deliveries=lines)
        merged_df = merge_deliveries(spark, data_dir, out_dir, **options)
        assert_matches_sql(merged_df, data_dir, get_reference_sql("merge_deliveries"))
        return get_file_mtimes(out_dir)

    mtimes_before = merge_and_verify(ROWS["deliveries"])
    assert merge_and_verify(ROWS["deliveries"]) == mtimes_before

    extended_lines = [*ROWS["deliveries"], line(9999, 500, make_payment(paid=1.0))]
    assert count_added_rows(spark, mtimes_before, merge_and_verify(extended_lines)) == 1
    merge_and_verify(extended_lines, compact=True)


def test_stream_writes_batch_exactly_once_without_rewriting_table(
    spark, data_dir, out_dir
):
    table_dir = out_dir / "stream_latest_payments" / "table"
    append_input_batch(data_dir, 0)
    stream_latest_payments(spark, data_dir, out_dir)
    mtimes_before = get_file_mtimes(table_dir)

    new_lines = [line(9999, 500, make_payment())]
    write_parquet(f"{DELIVERIES.path(data_dir)}/b.parquet", DELIVERIES, new_lines)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after(patch, files, "create_json")
        stream_latest_payments(spark, data_dir, out_dir)
    stream_latest_payments(spark, data_dir, out_dir)
    assert count_added_rows(spark, mtimes_before, get_file_mtimes(table_dir)) == 1

    append_input_batch(data_dir, 1)
    latest_df = stream_latest_payments(
        spark, data_dir, out_dir, TriggerConfig(compact_every=3)
    )
    assert_matches_sql(latest_df, data_dir, get_reference_sql("stream_latest_payments"))
    assert len({Path(path).parent for path in latest_df.inputFiles()}) == 1


def test_refresh_resumes_interrupted_batch_and_reads_only_changed_months(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "data", payments=[make_payment(f"2024-0{m}") for m in (1, 2, 3)]
    )

    def refresh(*lines):
        write_tables(data_dir, deliveries=lines)
        return refresh_monthly_throughput(spark, data_dir, out_dir).collect()

    refresh(line(1, 0, make_payment("2024-03", 7.0)))
    corrupt_files(list(out_dir.rglob("claim_period=2024003/*.parquet")))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after(patch, KeyedTable, "upsert")
        refresh(*(line(m, 0, make_payment(f"2024-0{m}", 200.0, "new")) for m in (1, 2)))

    february_update = line(4, 0, make_payment("2024-02", 0.0))
    expected = [
        (2024, 1, 2, 2, 150.0, 1, True),
        (2024, 2, 2, 2, 100.0, 1, True),
        (2024, 3, 1, 1, 7.0, 1, True),
    ]
    assert_same_rows(refresh(february_update), expected)
    mtimes_before = get_file_mtimes(out_dir)
    assert_same_rows(refresh(february_update), expected)
    assert get_file_mtimes(out_dir) == mtimes_before


def test_volume_export_rewrites_only_incomplete_or_stale_reports(
    spark, data_dir, out_dir
):
    def export_and_verify():
        summary_df = export_volume_reports(spark, data_dir, out_dir)
        assert_matches_sql(
            summary_df, data_dir, get_reference_sql("export_volume_reports")
        )
        return {path.parent.name: path for path in out_dir.glob("*/*.csv")}

    first_run = export_and_verify()
    first_run["annual_volume"].write_text("year,num_rec")
    (out_dir / "seasonal_cycle" / "_receipt.json").unlink()
    rerun = export_and_verify()
    assert {n for n in first_run if first_run[n] != rerun[n]} == {
        "annual_volume",
        "seasonal_cycle",
    }

    write_tables(data_dir, payments=[make_payment()])
    assert not set(export_and_verify().values()) & set(rerun.values())
