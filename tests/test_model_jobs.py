"""Tests for held-out accuracy of the four models and prediction consistency across jobs.

Every test runs on both the sample and edge-case datasets. The edge-case dataset is too small to
meet the sample's accuracy thresholds, so there a model only has to beat the mean baseline.
"""

import math
from functools import cache

import numpy as np
import pandas as pd
import pytest

from spendlab.columns import CODE, NUMERIC_FEATURES, PAYMENT_COLUMNS, PERIOD
from spendlab.concurrency import run_concurrently
from spendlab.jobs import JOBS
from spendlab.models.experiment import MODELS, TREE_MODELS, ExperimentConfig
from spendlab.plans import common_sql, model_input_sql
from tests.support import assert_same_rows, query, read_single_csv, load_usable_frame

RATIOS = ["paid_per_claim", "paid_per_beneficiary"]
NOTE = 'easy to read, "shallow"\nand quick'
MIN_SAMPLE_R2 = {"linear": 0.3, "tree": 0.9, "forest": 0.85, "boosted": 0.75}


def iter_rows(pdf):
    return pdf.astype(object).itertuples(index=False)


def rmse(predictions):
    return math.sqrt(((predictions.label - predictions.prediction) ** 2).mean())


def r2(predictions):
    return 1 - rmse(predictions) ** 2 / predictions.label.var(ddof=0)


def indicator_names(pdf):
    return ("code:" + pdf[CODE]).fillna("code_unknown")


@pytest.fixture(scope="module", params=[True, False], ids=["sample", "odd"])
def on_sample(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(on_sample, sample_dir, odd_dir):
    return sample_dir if on_sample else odd_dir


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory, data_dir):
    """Create an output directory containing partial output from an interrupted run."""
    path = tmp_path_factory.mktemp("models")
    (path / "monthly_fit" / "_temporary").mkdir(parents=True)
    (path / "monthly_fit" / "part-00007.csv").write_text("year,month\n1999,")
    return path


@pytest.fixture(scope="module")
def results(spark, data_dir, out_dir):
    """Run each model job independently and return the results keyed by job name."""
    job_options = {
        "export_reports": {"out_dir": out_dir, "notes": [("tree", NOTE)]},
        **{f"fit_{name}": {"out_dir": out_dir} for name in MODELS},
        "reuse_saved_models": {"out_dir": out_dir},
        "rank_coefficients": {"k": 100_000},
    }
    jobs_without_options = [
        *("model_comparison", "monthly_fit", "monthly_error", "monthly_spend_fit"),
        *("residual_detail", "importance_matrix", "rank_importances", "tree_rules"),
        *("score_deliveries", "numeric_forest_baseline", "leak_free_comparison"),
        *("boosting_round_errors", "tune_tree_depth"),
        *("calibrated_spend_fit", "permutation_importance"),
    ]

    def run_job(name):
        return (
            JOBS[name](spark, data_dir, **job_options.get(name, {}))
            .toArrow()
            .to_pandas()
        )

    return run_concurrently(spark, [*job_options, *jobs_without_options], run_job)


@pytest.fixture(scope="module")
def scored(data_dir, results):
    """Return a loader for a model's predictions on a split, with independently derived features."""

    @cache
    def load_scored(name):
        result = results[f"fit_{name}"]
        usable = load_usable_frame(data_dir)
        input_cols = [*PAYMENT_COLUMNS, "side", "label"]
        assert_same_rows(iter_rows(result[input_cols]), iter_rows(usable[input_cols]))
        derived_features = usable[
            [*PAYMENT_COLUMNS, *PERIOD, *RATIOS]
        ].drop_duplicates()
        return result.merge(derived_features, on=list(PAYMENT_COLUMNS))

    return lambda name, split="test": load_scored(name)[load_scored(name).side == split]


@pytest.fixture(scope="module")
def report(results, out_dir):
    """Return a loader for the CSV reports written by `export_reports`."""
    return lambda name: pd.concat(map(pd.read_csv, (out_dir / name).glob("*.csv")))


@pytest.mark.parametrize("name", MODELS)
def test_model_meets_min_r2_and_reports_correct_metrics(
    on_sample, scored, out_dir, name
):
    predictions = scored(name)
    assert r2(predictions) >= (MIN_SAMPLE_R2[name] if on_sample else 0)
    metrics = dict(zip(*read_single_csv(out_dir / f"fit_{name}")))
    assert float(metrics["rmse"]) == pytest.approx(rmse(predictions))
    assert float(metrics["r2"]) == pytest.approx(r2(predictions))
    assert float(metrics["training_time_seconds"]) > 0


def test_forest_predictions_stay_within_training_label_range(scored):
    labels = scored("forest", "train").label
    assert scored("forest").prediction.between(labels.min(), labels.max()).all()


def test_comparison_metrics_match_individual_fits(on_sample, results, scored, report):
    comparison = report("model_comparison").set_index("model")
    assert comparison.rmse.to_dict() == pytest.approx(
        {name: rmse(scored(name)) for name in MODELS}
    )
    assert set(comparison.train_rows) == {len(scored("tree", "train"))}
    assert comparison.notes.dropna().to_dict() == {"tree": NOTE}
    assert results["model_comparison"].r2.tolist() == pytest.approx(
        comparison.r2.tolist()
    )
    if on_sample:
        assert comparison.rmse.idxmax() == "linear"


def test_monthly_reports_average_boosted_predictions(results, scored, report):
    means = (
        scored("boosted")
        .groupby(list(PERIOD), as_index=False)[["label", "prediction"]]
        .mean()
    )
    actual = means.label.where(means.label != 0)
    errors = means.assign(error_pct=100 * (means.prediction - actual) / actual)
    for name, expected in (("monthly_fit", means), ("monthly_error", errors)):
        np.testing.assert_allclose(report(name), expected, atol=1e-9)
        np.testing.assert_allclose(results[name], expected, atol=1e-9)


def test_spend_fit_inverts_log_transform_before_averaging(results, scored):
    months = scored("forest").eval("money = expm1(prediction)").groupby(list(PERIOD))
    expected = months.agg(
        {"total_paid": "mean", "money": "mean", "label": "size"}
    ).reset_index()
    assert_same_rows(iter_rows(results["monthly_spend_fit"]), iter_rows(expected))


def test_calibrated_predictions_sum_to_training_total(on_sample, results, scored):
    months = results["calibrated_spend_fit"]
    train = scored("forest", "train")
    (factor,) = set(months.smearing_factor)
    calibrated = factor * np.exp(train.prediction) - 1
    assert calibrated.sum() == pytest.approx(train.total_paid.clip(lower=0).sum())
    assert factor > (1 if on_sample else 0)
    uncalibrated = results["monthly_spend_fit"]
    assert_same_rows(iter_rows(months[uncalibrated.columns]), iter_rows(uncalibrated))
    np.testing.assert_allclose(
        months.avg_calibrated, factor * (uncalibrated.avg_predicted + 1) - 1
    )


@pytest.mark.parametrize("name", MODELS)
def test_reloaded_model_predictions_match_fresh_fit(results, name):
    reloaded = results["reuse_saved_models"][[*PAYMENT_COLUMNS, "side", "label", name]]
    assert_same_rows(iter_rows(reloaded), iter_rows(results[f"fit_{name}"]))


def test_reports_use_saved_models_without_refitting(spark, data_dir, out_dir, results):
    invalid_params = dict.fromkeys(MODELS, {"no_such_argument": 1})
    config = ExperimentConfig(
        models=invalid_params, saved_models=f"{out_dir}/reuse_saved_models"
    )
    for name in ("importance_matrix", "monthly_error"):
        actual = JOBS[name](spark, data_dir, settings=config).toArrow().to_pandas()
        assert_same_rows(iter_rows(actual), iter_rows(results[name]))


def test_permutation_importance_reflects_feature_usage(on_sample, results, scored):
    permutation = results["permutation_importance"].set_index(["model", "feature"])
    assert set(permutation.test_rows) == {len(scored("tree"))}
    for name in MODELS:
        assert permutation.rmse[name].tolist() == pytest.approx(
            [rmse(scored(name))] * 7
        )
    matrix = (
        results["importance_matrix"].set_index("feature").loc[list(NUMERIC_FEATURES)]
    )
    for name in TREE_MODELS:
        importance = permutation.importance[name]
        assert (importance[matrix.index[matrix[name] == 0]].abs() < 1e-9).all()
        assert importance.idxmax() in RATIOS
        assert importance.max() > (0.5 if on_sample else 0)
    assert permutation.importance["linear", CODE] > (0.1 if on_sample else 0)


def test_residual_detail_matches_linear_model(results, scored, report):
    detail = results["residual_detail"]
    expected = scored("linear").eval("residual = label - prediction")[detail.columns]
    assert_same_rows(iter_rows(detail), iter_rows(expected))
    assert rmse(report("residual_detail")) == pytest.approx(rmse(expected))


def test_importances_cover_all_features_and_favor_ratios(on_sample, data_dir, report):
    matrix = report("importance_matrix").set_index("feature")
    slots = query(data_dir, f"{model_input_sql.FEATURE_SCALES} ORDER BY slot")
    assert matrix.index.tolist() == slots["feature"].to_pylist()
    for name, min_share in zip(TREE_MODELS, (0.5, 0.25, 0.25)):
        assert matrix[name].sum() == pytest.approx(1)
        assert matrix[name].min() == 0
        assert matrix[name][RATIOS].sum() > (min_share if on_sample else 0)


def test_rankings_match_importance_matrix(results):
    def rank_features(column):
        ranked = results["importance_matrix"].sort_values(
            [column, "slot"], ascending=[False, True]
        )
        rows = iter_rows(ranked[["slot", "feature", column]])
        return [(rank, *row) for rank, row in enumerate(rows, start=1)]

    top_features = [
        (name, *row) for name in TREE_MODELS for row in rank_features(name)[:10]
    ]
    assert_same_rows(iter_rows(results["rank_importances"]), top_features)
    coefficients = results["rank_coefficients"].drop(columns="coefficient")
    assert_same_rows(iter_rows(coefficients), rank_features("linear_abs_coef"))
    assert rank_features("tree")[0][2] in RATIOS


def test_scaled_coefficients_reproduce_linear_predictions(data_dir, results, scored):
    scales = (
        query(data_dir, model_input_sql.FEATURE_SCALES).to_pandas().set_index("feature")
    )
    unscaled_coefs = (
        results["rank_coefficients"].set_index("feature").coefficient / scales.stddev
    )
    test = scored("linear")
    features = list(NUMERIC_FEATURES)
    scores = test[features] @ unscaled_coefs[features] + indicator_names(test).map(
        unscaled_coefs
    )
    assert np.ptp(test.prediction - scores) < 1e-9


def test_tree_rules_match_training_rows_at_each_node(results, scored):
    nodes = {node.node_id: node for node in iter_rows(results["tree_rules"])}
    rows_by_node = {1: scored("tree", "train")}
    for node_id, node in sorted(nodes.items()):
        rows = rows_by_node[node_id]
        assert node.train_rows == len(rows) >= 10
        assert node.mean_label == pytest.approx(rows.label.mean(), abs=1e-9)
        if node.feature is None:
            np.testing.assert_allclose(rows.prediction, node.mean_label, atol=1e-9)
        else:
            left = (
                rows.get(node.feature, indicator_names(rows) == node.feature)
                <= node.threshold
            )
            rows_by_node[2 * node_id], rows_by_node[2 * node_id + 1] = (
                rows[left],
                rows[~left],
            )
    assert set(rows_by_node) == set(nodes)
    assert 31 < max(nodes) < 64


def test_reloaded_tree_scores_deliveries(on_sample, results, scored):
    lines = results["score_deliveries"].dropna()
    assert set(lines.prediction) <= set(scored("tree", "train").prediction)
    assert r2(lines) >= (0.85 if on_sample else 0)


def test_line_is_scored_iff_all_features_are_present(data_dir, results):
    sql = f"""
        SELECT line_id, coalesce(hcpcs_code IN (SELECT hcpcs_code FROM provider_payments), false),
            label, {" + ".join(NUMERIC_FEATURES)} IS NULL
        FROM {common_sql.LINES}"""
    lines = results["score_deliveries"]
    actual = lines.assign(prediction=lines.prediction.isna())
    assert_same_rows(iter_rows(actual), iter_rows(query(data_dir, sql).to_pandas()))


def test_numeric_forest_baseline_meets_min_r2(on_sample, results, scored):
    (result,) = iter_rows(results["numeric_forest_baseline"])
    assert result[:2] == (len(scored("tree", "train")), len(scored("tree")))
    assert (0.9 if on_sample else 0) <= result.r2 < 1


def test_r2_is_not_inflated_without_target_leakage(on_sample, results, scored):
    metrics = results["leak_free_comparison"].set_index("model")
    beats_baseline = metrics.train_rmse < scored("tree", "train").label.std(ddof=0)
    assert metrics.index.tolist() == list(MODELS)
    assert (metrics.r2 < 0.8).all()
    assert beats_baseline[["linear", "tree"]].all()
    if on_sample:
        assert beats_baseline.all()
        assert (metrics.r2 >= 0).all()


def test_final_boosting_round_rmse_matches_boosted_model(on_sample, results, scored):
    round_errors = results["boosting_round_errors"].set_index("round")
    assert round_errors.index.tolist() == [1, 2, 3, 4, 5]
    assert round_errors.test_rmse[5] == pytest.approx(rmse(scored("boosted")))
    assert round_errors.train_rmse[5] == pytest.approx(rmse(scored("boosted", "train")))
    assert round_errors.train_rmse[5] < round_errors.train_rmse[1]
    if on_sample:
        assert round_errors.test_rmse.max() < 0.7 * scored("boosted").label.std()


def test_only_best_depth_is_evaluated_on_test_set(on_sample, data_dir, results, scored):
    depths = results["tune_tree_depth"].set_index("depth")
    buckets = load_usable_frame(data_dir).split_bucket
    best_depth = depths.validation_rmse.idxmin()
    assert set(depths.train_rows) == {(buckets < 6400).sum()}
    assert set(depths.validation_rows) == {buckets.between(6400, 7999).sum()}
    assert depths.train_rmse.is_monotonic_decreasing
    assert (
        depths.query("is_best").index.tolist()
        == depths.dropna().index.tolist()
        == [best_depth]
    )
    assert depths.test_rmse[best_depth] < scored("tree").label.std() / (
        3 if on_sample else 1
    )
