"""Test experiment configuration and caching."""

from unittest.mock import Mock

import pytest

from spendlab.columns import CODE, LABEL, NUMERIC_FEATURES, PAID
from spendlab.models.experiment import ExperimentConfig, experiment
from spendlab.operators.features import usable_features
from spendlab.sources.tables import PAYMENTS
from spendlab.sources.workspace import cached
from tests.support import assert_same_rows, load_usable_frame


def get_cached_rdds(spark):
    return dict(spark.sparkContext._jsc.getPersistentRDDs())


def test_config_restricts_training_rows_and_codes(spark, sample_dir):
    usable_pdf = load_usable_frame(sample_dir)
    train_pdf = usable_pdf.query("sample_bucket < 500 and side == 'train'")
    config = ExperimentConfig(fit_on="train", sample_fraction=0.05)
    with experiment(PAYMENTS.read_numbered(spark, sample_dir), config) as run:
        assert run.train_rows == len(train_pdf)
        assert run.scored_test("linear").count() == (usable_pdf.side == "test").sum()
        assert run.dictionary.num_codes == train_pdf[CODE].nunique()
        assert run.encoder.numeric_scales["month"] == pytest.approx(
            train_pdf.month.std()
        )


@pytest.mark.parametrize("arguments", [{"fit_on": "test"}, {"models": {"forrest": {}}}])
def test_invalid_config_is_rejected(arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        ExperimentConfig(**arguments)


def test_ratios_and_label_are_derived_from_single_cached_amount(
    spark, odd_dir, monkeypatch
):
    cache_spy = Mock(wraps=cached)
    monkeypatch.setattr("spendlab.models.experiment.cached", cache_spy)
    payments_df = PAYMENTS.read_numbered(spark, odd_dir)
    columns = [*NUMERIC_FEATURES, LABEL]
    with experiment(payments_df) as run:
        examples = run.examples.select(columns).collect()
    (cached_df,) = cache_spy.call_args.args
    assert [name for name, dtype in cached_df.dtypes if dtype == "double"] == [PAID]
    assert sorted(examples) == sorted(
        usable_features(payments_df).select(columns).collect()
    )


def test_experiment_releases_cache_and_recovers_from_eviction(spark, sample_dir):
    payments_df = PAYMENTS.read_numbered(spark, sample_dir)
    initial_rdd_ids = get_cached_rdds(spark).keys()
    with experiment(payments_df) as run:
        expected = run.scored_test("forest").collect()
    assert get_cached_rdds(spark).keys() <= initial_rdd_ids

    with experiment(payments_df) as run:
        run.model("tree")
        for rdd in get_cached_rdds(spark).values():
            rdd.unpersist(True)
        assert_same_rows(run.scored_test("forest").collect(), expected)
