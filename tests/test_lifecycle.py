"""Test model persistence and promotion after retraining."""

import math
from unittest.mock import Mock

import pytest

from spendlab.columns import PAYMENT_KEY
from spendlab.functions.metrics import rmse
from spendlab.models.experiment import MODELS, experiment
from spendlab.models.store import load_models, save_models
from spendlab.operators.features import usable_features
from spendlab.operators.sampling import filter_split, split_rows
from spendlab.plans import common_sql, deliveries_sql, lifecycle
from spendlab.plans.deliveries import merge_deliveries
from spendlab.plans.lifecycle import load_promoted_model, retrain_and_promote
from spendlab.sources.tables import PAYMENTS
from spendlab.sources.versioned import CommitLog
from tests.support import load_usable_frame

MIN_R2 = {"linear": 0, "tree": 0.85, "forest": 0.8, "boosted": 0.7}


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("service")


@pytest.fixture(scope="module")
def contest(spark, sample_dir, out_dir):
    return retrain_and_promote(spark, sample_dir, out_dir).collect()


def test_both_versions_are_evaluated_on_merged_test_set(sample_dir, contest):
    merged_sql = common_sql.with_features_sql(f"({deliveries_sql.MERGE_DELIVERIES})")
    base_counts = load_usable_frame(sample_dir).side.value_counts()
    merged_counts = load_usable_frame(sample_dir, merged_sql).side.value_counts()
    assert [row[:4] for row in contest] == [
        (version, name, split_counts["train"], merged_counts["test"])
        for version, split_counts in ((1, base_counts), (2, merged_counts))
        for name in MODELS
    ]
    assert all(row.r2 >= MIN_R2[row.model] for row in contest)


def test_best_model_remains_promoted_after_interrupted_run(
    spark, sample_dir, empty_dir, out_dir, contest, monkeypatch
):
    monkeypatch.setattr(lifecycle, "evaluate", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        retrain_and_promote(spark, empty_dir, out_dir)

    (promoted,) = (row for row in contest if row.in_service)
    model_set, name = load_promoted_model(spark, f"{out_dir}/retrain_and_promote")
    merged_df = split_rows(
        usable_features(merge_deliveries(spark, sample_dir)), key=PAYMENT_KEY
    )
    (actual_rmse,) = (
        model_set.score(filter_split(merged_df, "test"))
        .agg(rmse(predicted=name))
        .first()
    )
    assert (name, promoted.rmse) == (promoted.model, min(row.rmse for row in contest))
    assert math.isclose(actual_rmse, promoted.rmse)


def test_empty_input_promotes_first_model(spark, empty_dir):
    promoted = retrain_and_promote(spark, empty_dir).filter("in_service").collect()
    assert promoted == [(1, "linear", 0, 0, None, None, True)]


def test_uncommitted_models_are_not_loaded(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(CommitLog, "append", Mock(side_effect=InterruptedError))
    with experiment(PAYMENTS.read_numbered(spark, odd_dir)) as run, pytest.raises(
        InterruptedError
    ):
        save_models(spark, run.model_set(["linear"]), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no finished write"):
        load_models(spark, str(tmp_path))
