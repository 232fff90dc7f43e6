"""Test sampling, previews, sorted output and quarantining of invalid rows."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from spendlab.plans import extract, quality, spending, spending_sql, volume
from spendlab.sources.tables import PAYMENTS
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_single_csv,
    write_tables,
)


def count_row_occurrences(rows):
    return Counter(repr(tuple(row)) for row in rows)


def test_preview_returns_unmodified_input_rows(spark, odd_dir, empty_dir):
    preview_counts = count_row_occurrences(
        extract.preview_payments(spark, odd_dir).collect()
    )
    assert preview_counts.total() == 5
    assert preview_counts <= count_row_occurrences(made_up.tables()["payments"])
    assert extract.preview_payments(spark, empty_dir).collect() == []


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_seeded_sample_is_deterministic_and_about_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    input_counts = count_row_occurrences(PAYMENTS.read(spark, data_dir).collect())
    sample_counts, rerun_counts = (
        count_row_occurrences(extract.sample_payments(spark, data_dir).collect())
        for _ in range(2)
    )
    assert sample_counts == rerun_counts
    assert sample_counts <= input_counts
    ((top_row, top_count),) = input_counts.most_common(1)
    for sampled, total in (
        (sample_counts.total(), input_counts.total()),
        (sample_counts[top_row], top_count),
    ):
        assert abs(sampled - 0.05 * total) <= 1 + 4 * math.sqrt(0.0475 * total)


def test_seeded_split_preserves_rows_and_assigns_duplicates_independently(
    spark, odd_dir
):
    rows = extract.random_split_payments(spark, odd_dir).collect()
    assert count_row_occurrences(row[:-1] for row in rows) == count_row_occurrences(
        made_up.tables()["payments"]
    )
    split_counts = Counter(
        row.side for row in rows if row[:-1] == made_up.make_payment()
    )
    assert split_counts["train"] / split_counts.total() == pytest.approx(0.8, abs=0.09)


def test_part_files_are_globally_sorted_in_filename_order(
    spark, odd_dir, tmp_path, as_if_large
):
    total = extract.sorted_payments(spark, odd_dir, tmp_path).count()
    part_files = sorted((tmp_path / "sorted_payments").glob("*.parquet"))
    positions = [pq.read_table(path)["position"].to_pylist() for path in part_files]
    assert sum(positions, []) == list(range(1, total + 1))
    assert max(map(len, positions)) < total / 4


def test_accepted_and_rejected_rows_reconcile_with_input_after_rerun(
    spark, odd_dir, tmp_path
):
    quality.quarantine_payments(spark, odd_dir, tmp_path)
    rejected_df = quality.quarantine_payments(spark, odd_dir, tmp_path).drop("reason")
    accepted_df = spark.read.parquet(f"{tmp_path}/quarantine_payments/accepted")
    assert_same_rows(
        accepted_df.union(rejected_df).collect(), made_up.tables()["payments"]
    )


@pytest.mark.parametrize(
    "amounts", [[5.0, -7.0], [-float(n) for n in range(30)], [1.0] * 12]
)
def test_top_payments_handles_few_rows_negative_amounts_and_ties(
    spark, tmp_path, amounts
):
    data_dir = write_tables(
        tmp_path, payments=[made_up.make_payment(paid=paid) for paid in amounts]
    )
    assert_matches_sql(
        spending.top_payments(spark, data_dir), data_dir, spending_sql.TOP_PAYMENTS
    )


def test_empty_report_includes_header(spark, empty_dir, tmp_path):
    volume.monthly_volume(spark, empty_dir, tmp_path)
    assert read_single_csv(tmp_path / "monthly_volume") == [
        ["year", "month", "num_records"]
    ]


def test_report_is_single_csv_sorted_by_period_with_nulls_first(
    spark, odd_dir, tmp_path
):
    report_df = volume.cumulative_volume(spark, odd_dir, tmp_path)
    header, *rows = read_single_csv(tmp_path / "cumulative_volume")
    periods = [[float(field or "-inf") for field in row[:2]] for row in rows]
    assert header == report_df.columns
    assert periods == sorted(periods)
    assert int(rows[-1][-1]) == len(made_up.tables()["payments"])
