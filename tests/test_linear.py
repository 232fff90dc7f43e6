"""Test linear models fitted from sufficient statistics against dense least squares in NumPy."""

import numpy as np
import pandas as pd
import pytest

from spendlab.columns import CODE, NUMERIC_FEATURES
from spendlab.models.linear import fit_linear
from spendlab.plans import diagnostics, training, validation
from tests.made_up import make_payment
from tests.support import (
    assert_same_rows,
    fit_least_squares,
    load_usable_frame,
    write_tables,
)

FEATURES = list(NUMERIC_FEATURES)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fit_and_evaluate(train_pdf, test_pdf):
    intercept, weights = fit_least_squares(train_pdf[FEATURES], train_pdf.label)
    mse = float(
        ((intercept + test_pdf[FEATURES] @ weights - test_pdf.label) ** 2).mean()
    )
    return (
        len(train_pdf),
        len(test_pdf),
        mse**0.5,
        float(1 - mse / test_pdf.label.var(ddof=0)),
    )


def build_dense_features(usable_pdf):
    categories = ("code:" + usable_pdf[CODE]).fillna("code_unknown")
    features = pd.concat(
        [usable_pdf[FEATURES], pd.get_dummies(categories)], axis=1
    ).astype(float)
    return features.assign(code_unknown=features.get("code_unknown", 0.0))


def test_numeric_baseline(spark, data_dir):
    usable_pdf = load_usable_frame(data_dir)
    train_pdf = usable_pdf[usable_pdf.side == "train"]
    test_pdf = usable_pdf[usable_pdf.side == "test"]
    intercept, weights = fit_least_squares(train_pdf[FEATURES], train_pdf.label)
    train_rows, test_rows, rmse, r2 = fit_and_evaluate(train_pdf, test_pdf)
    expected = (train_rows, test_rows, intercept, *weights.tolist(), rmse, r2)
    assert_same_rows(training.fit_linear_numeric(spark, data_dir).collect(), [expected])


def test_cross_validation(spark, data_dir):
    usable_pdf = load_usable_frame(data_dir)
    folds = usable_pdf.split_bucket // 2000
    expected = [
        (k, *fit_and_evaluate(usable_pdf[folds != k], usable_pdf[folds == k]))
        for k in range(5)
    ]
    assert_same_rows(
        validation.cross_validate_linear(spark, data_dir).collect(), expected
    )


def test_backtest(spark, data_dir):
    usable_pdf = load_usable_frame(data_dir).query("2000 <= year <= 2099")
    expected = [
        (
            year,
            *fit_and_evaluate(
                usable_pdf[usable_pdf.year < year], usable_pdf[usable_pdf.year == year]
            ),
        )
        for year in sorted(set(usable_pdf.year))[2:]
    ]
    assert_same_rows(validation.backtest_by_year(spark, data_dir).collect(), expected)


def test_learning_curve(spark, data_dir):
    usable_pdf = load_usable_frame(data_dir)
    train_pdf = usable_pdf[usable_pdf.side == "train"]
    test_pdf = usable_pdf[usable_pdf.side == "test"]
    expected = [
        (
            percent,
            *fit_and_evaluate(
                train_pdf[train_pdf.sample_bucket < 100 * percent], test_pdf
            ),
        )
        for percent in (5, 10, 25, 50, 100)
    ]
    assert_same_rows(validation.sample_size_curve(spark, data_dir).collect(), expected)


def test_empty_input_returns_null_metrics_or_no_rows(spark, empty_dir):
    assert training.fit_linear_numeric(spark, empty_dir).collect() == [
        (0, 0, *[None] * 9)
    ]
    curve = validation.sample_size_curve(spark, empty_dir).collect()
    assert [row[1:] for row in curve] == [(0, 0, None, None)] * 5
    for job in (validation.backtest_by_year, diagnostics.ridge_coefficients):
        assert job(spark, empty_dir).collect() == []


def test_full_model_matches_least_squares_solution(spark, data_dir):
    usable_pdf = load_usable_frame(data_dir)
    train_pdf = usable_pdf[usable_pdf.side == "train"]
    intercept, weights = fit_least_squares(
        build_dense_features(train_pdf), train_pdf.label
    )
    expected = intercept + build_dense_features(train_pdf) @ weights

    scored_pdf = training.fit_linear(spark, data_dir).toArrow().to_pandas()
    assert len(scored_pdf) == len(usable_pdf)
    assert np.isfinite(scored_pdf.prediction).all()
    train_predictions = scored_pdf.prediction[scored_pdf.side == "train"]
    np.testing.assert_allclose(np.sort(train_predictions), np.sort(expected), atol=1e-7)


def assert_ridge_is_optimal(spark, data_dir):
    usable_pdf = load_usable_frame(data_dir)
    features = build_dense_features(usable_pdf)
    scaled = features / features.std().where(features.nunique() > 1, np.inf)
    centered = (scaled - scaled.mean()).to_numpy()
    normal_matrix = centered.T @ centered / len(usable_pdf) + 0.01 * np.eye(
        centered.shape[1]
    )
    weights = np.linalg.solve(
        normal_matrix, centered.T @ usable_pdf.label / len(usable_pdf)
    )
    intercept = float(usable_pdf.label.mean() - scaled.mean() @ weights)
    expected = [("intercept", intercept), *zip(features.columns, weights.tolist())]
    assert_same_rows(
        diagnostics.ridge_coefficients(spark, data_dir).collect(), expected, 1e-8
    )


def test_ridge(spark, data_dir):
    assert_ridge_is_optimal(spark, data_dir)


@pytest.mark.parametrize(
    "payments",
    [
        pytest.param([make_payment()], id="one row"),
        pytest.param(
            [make_payment(paid=0.1 * n * n) for n in range(9)], id="one code, collinear"
        ),
        pytest.param(
            [
                make_payment(paid=n + 0.3, code=str(n % 3), claims=7 + n % 3)
                for n in range(30)
            ],
            id="feature fixed by the code",
        ),
    ],
)
def test_ridge_on_degenerate_rows(spark, tmp_path, payments):
    assert_ridge_is_optimal(spark, write_tables(tmp_path, payments=payments))


def test_recovers_known_effects_for_high_cardinality_codes(spark):
    df = spark.range(100_000).selectExpr(
        "int(id % 20000) AS code_index",
        "1e9 + id % 7 AS x",
        "code_index % 3 AS fixed_by_code",
        "1 - 3 * (x - 1e9) + sqrt(code_index) AS label",
    )
    model = fit_linear(df, ["x", "fixed_by_code"])
    assert model.numeric.coefficients == pytest.approx({"x": -3, "fixed_by_code": 0})
    assert model.score(df).selectExpr("max(abs(prediction - label))").first()[0] < 1e-5
