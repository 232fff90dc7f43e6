"""Tests for the scans and shuffles in physical plans, which determine cost on large tables."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, xxhash64

from spendlab.columns import CLAIM_MONTH, PAID, PAYMENT_KEY, PERIOD, PROVIDER
from spendlab.jobs import JOBS
from spendlab.operators import volume
from spendlab.operators.features import with_period
from spendlab.operators.joins import BROADCAST_LIMIT_SETTING, measure
from spendlab.operators.ranking import sort_stored_table
from spendlab.sources.monthly import filter_periods, get_or_create_monthly_copy
from spendlab.sources.tables import PAYMENTS
from spendlab.streaming import monitors
from tests.support import assert_same_rows, get_physical_plan, setting


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
        yield


@pytest.mark.parametrize(
    ("derive", "columns", "shuffles"),
    [
        (volume.monthly_volume, [CLAIM_MONTH], 1),
        (volume.seasonal_cycle, [CLAIM_MONTH, PAID], 2),
        (volume.monthly_throughput, [PROVIDER, CLAIM_MONTH, PAID], 2),
    ],
)
def test_rollup_report_prunes_unused_columns_and_shuffles(
    spark, odd_dir, derive, columns, shuffles
):
    plan = get_physical_plan(
        derive(volume.monthly_rollup(PAYMENTS.read(spark, odd_dir)))
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns
    assert plan.count("Exchange") == shuffles


def test_filters_are_pushed_down_to_parquet_scan(spark, odd_dir):
    plan = get_physical_plan(JOBS["code_regressions"](spark, odd_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert "GreaterThan(total_claims,0)" in pushed_filters
    assert "LessThan(total_paid,Infinity)" in pushed_filters


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("payment_features", 0),
        ("sample_and_split", 0),
        ("unit_price_outliers", 0),
        ("residual_outliers", 0),
        ("fit_linear", 0),
        ("running_paid_total", 1),
    ],
)
def test_row_level_jobs_stay_distributed_and_avoid_python_udfs(
    spark, odd_dir, name, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, odd_dir))
    assert len(re.findall(r"\bExchange\b", plan)) == shuffles
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python|Arrow", plan)


def test_repeated_keys_and_global_sort_use_single_scan(spark, odd_dir):
    sorted_df = sort_stored_table(PAYMENTS.read(spark, odd_dir), PAYMENT_KEY)
    for df, shuffles in ((JOBS["repeated_keys"](spark, odd_dir), 2), (sorted_df, 1)):
        plan = get_physical_plan(df)
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
        assert not re.search("Join|ExistingRDD", plan)


@pytest.fixture(scope="module")
def known_keys(spark, odd_dir, tmp_path_factory):
    keys_df = PAYMENTS.read(spark, odd_dir).select(*PAYMENT_KEY).distinct()
    hashed_df = keys_df.withColumn("key_hash", xxhash64(*PAYMENT_KEY))
    return get_or_create_monthly_copy(
        hashed_df, str(tmp_path_factory.mktemp("keys")), ["key_hash"]
    )


def test_period_filter_prunes_monthly_copy_partitions(known_keys):
    jan_df = filter_periods(known_keys, [2024001])
    assert re.search(
        r"PartitionFilters: \[.*claim_period#\d+ = 2024001", get_physical_plan(jan_df)
    )
    assert jan_df.select(CLAIM_MONTH).distinct().collect() == [("2024-01",)]


def test_batch_just_over_broadcast_limit_avoids_known_key_shuffle(
    spark, known_keys, monkeypatch
):
    batch_df = known_keys.select(*PAYMENT_KEY).checkpoint()
    monkeypatch.setattr(monitors, "materialize", Mock(wraps=monitors.materialize))
    with setting(spark, BROADCAST_LIMIT_SETTING, str(measure(batch_df)[1] - 1)):
        new_key_counts_df = monitors.count_new_keys(batch_df, known_keys)
    assert {month.added_records for month in new_key_counts_df.collect()} == {0}

    plans = [
        get_physical_plan(*call.args) for call in monitors.materialize.call_args_list
    ]
    assert len(plans) > 1
    for plan in plans:
        assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}
        assert "LessThanOrEqual(key_hash" in plan


def test_batch_far_over_broadcast_limit_is_not_broadcast(
    spark, known_keys, monkeypatch
):
    existing_keys_df = known_keys.select(*PAYMENT_KEY)
    new_keys_df = existing_keys_df.withColumn(PROVIDER, lit("unseen")).distinct()
    batch_df = existing_keys_df.union(new_keys_df).checkpoint()
    monkeypatch.setattr(monitors, "materialize", Mock(wraps=monitors.materialize))
    with setting(spark, BROADCAST_LIMIT_SETTING, str(measure(batch_df)[1] // 3)):
        new_key_counts_df = monitors.count_new_keys(batch_df, known_keys)
    expected_df = with_period(new_keys_df).groupBy(*PERIOD).count()
    assert_same_rows(new_key_counts_df.collect(), expected_df.collect())

    plans = [
        get_physical_plan(*call.args) for call in monitors.materialize.call_args_list
    ]
    assert ["Broadcast" in plan for plan in plans] == [False]
