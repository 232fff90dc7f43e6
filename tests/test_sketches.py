"""Tests that sketch estimates match exact results within their error bounds."""

import random

import numpy as np
import pytest

from spendlab.columns import NUMERIC_FEATURES, PAYMENT_KEY, PROVIDER
from spendlab.plans import common_sql, monitoring, quality
from tests.made_up import START, make_payment
from tests.support import assert_same_rows, query, load_usable_frame, write_tables

DATA_DIR_FIXTURES = ["many_dir", "odd_dir", "empty_dir"]


@pytest.fixture(scope="module")
def many_payments():
    """Generate payments with high enough cardinality to force the sketches to approximate."""
    rng = random.Random(5)
    return [
        make_payment(
            f"2024-0{n % 4}", rng.lognormvariate(5, 2), str(rng.randrange(25_000))
        )
        for n in range(60_000)
    ]


@pytest.fixture(scope="module")
def many_dir(tmp_path_factory, many_payments):
    entries = [
        (n, 1, START, "", "", "", row[-1], 5.0) for n, row in enumerate(many_payments)
    ]
    return write_tables(
        tmp_path_factory.mktemp("many"), payments=many_payments, predictions=entries
    )


def assert_near_quantile(estimate, values, probability, rank_error):
    assert np.isclose(values, estimate, rtol=1e-12).any()
    assert (values < estimate - 1e-12).sum() <= (probability + rank_error) * len(
        values
    ) + 1
    assert (values <= estimate + 1e-12).sum() >= (probability - rank_error) * len(
        values
    ) - 1


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_distinct_counts_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    key_values = query(
        data_dir, f"SELECT {common_sql.KEY} FROM provider_payments"
    ).to_pydict()
    exact = {name: len(set(key_values[name]) - {None}) for name in PAYMENT_KEY}
    exact["payment_key"] = len(set(zip(*key_values.values())))
    estimates = dict(quality.approx_distinct_counts(spark, data_dir).collect())
    assert estimates == pytest.approx(exact, rel=0.15)


def test_distinct_key_count_distinguishes_null_positions(spark, tmp_path):
    keys = [
        ("a", None, None, None),
        (None, "a", None, None),
        ("a", "", None, None),
        (None,) * 4,
    ]
    data_dir = write_tables(tmp_path, payments=[(*key, 1, 1, 1.0) for key in keys])
    assert (
        dict(quality.approx_distinct_counts(spark, data_dir).collect())["payment_key"]
        == 4
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_monthly_providers_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT year, month, list({PROVIDER}) FROM {common_sql.PAYMENTS}
        GROUP BY year, month ORDER BY {common_sql.TIME_ORDER}"""
    exact, seen = {}, set()
    for year, month, providers in zip(*query(data_dir, sql).to_pydict().values()):
        active = set(providers) - {None}
        seen |= active
        exact[year, month] = (
            len(providers),
            pytest.approx((len(active), len(seen)), rel=0.15),
        )
    months = quality.approx_monthly_providers(spark, data_dir).collect()
    assert {row[:2]: (row.num_records, row[3:]) for row in months} == exact


def test_distinct_estimates_ignore_duplicates_and_row_order(
    spark, many_dir, many_payments, tmp_path
):
    reordered_dir = write_tables(
        tmp_path, payments=many_payments[::-1] + many_payments[::3]
    )
    for job in (quality.approx_distinct_counts, quality.approx_monthly_providers):
        results = (
            job(spark, path).drop("num_records") for path in (many_dir, reordered_dir)
        )
        assert_same_rows(*(df.collect() for df in results))


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_feature_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    usable = load_usable_frame(data_dir)
    cut_points = quality.approx_feature_quantiles(spark, data_dir).collect()
    expected = [
        (name, cut, len(usable)) for name in NUMERIC_FEATURES for cut in range(1, 32)
    ]
    assert_same_rows([row[:3] for row in cut_points], expected if len(usable) else [])
    for feature, cut, _, value in cut_points:
        assert_near_quantile(value, usable[feature].to_numpy(float), cut / 32, 0.005)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_residual_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"SELECT run_id, list(abs(residual)) FROM {common_sql.SCORED_ENTRIES} GROUP BY run_id"
    errors = dict(zip(*query(data_dir, sql).to_pydict().values()))
    estimates = monitoring.approx_residual_quantiles(spark, data_dir).collect()
    expected = [
        (run, p, len(values))
        for run, values in errors.items()
        for p in (50, 90, 95, 99)
    ]
    assert_same_rows([row[:3] for row in estimates], expected)
    for run, percentile, _, value in estimates:
        assert_near_quantile(value, np.array(errors[run]), percentile / 100, 0.001)
