"""Test that every job with reference SQL matches it on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spendlab.jobs import JOBS
from tests.support import assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]

JOBS_WITH_JOINS = [
    "running_paid_total",
    "unit_price_outliers",
    "repeated_keys",
    "sorted_payments",
    "delivery_feature_slots",
    "residual_boxplot",
    "residual_by_decile",
    "merge_deliveries",
    "stream_volume_anomalies",
]


def compare(spark, name, data_dir):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, get_reference_sql(name))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, as small jobs spend most of their time waiting."""
    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected
    ]
    with ThreadPoolExecutor(8) as pool:
        return {
            (name, folder): pool.submit(
                compare, spark, name, request.getfixturevalue(folder)
            )
            for name, folder in cases
        }


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_job_matches_reference_sql_without_broadcast_joins(
    spark, odd_dir, as_if_large, name
):
    compare(spark, name, odd_dir)
