"""Model validation and hyperparameter tuning jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from spendlab.columns import LEAK_FREE_FEATURES
from spendlab.models import validation
from spendlab.models.experiment import (
    DEFAULT_CONFIG,
    MODELS,
    ExperimentConfig,
    evaluate,
    experiment,
)
from spendlab.operators.features import usable_features
from spendlab.sources.tables import PAYMENTS, inline_table

# 20% of the training split, which is 80% of all rows.
_VALIDATION_FRACTION = 0.16


def cross_validate_linear(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate the linear baseline on deterministic folds to measure split sensitivity."""
    usable = usable_features(PAYMENTS.read(spark, data_dir))
    return _trial_table(spark, "fold", validation.cross_validate(usable, folds))


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear baseline on each year, training on all earlier years."""
    usable = usable_features(PAYMENTS.read(spark, data_dir))
    return _trial_table(spark, "year", validation.backtest(usable))


def sample_size_curve(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (5, 10, 25, 50, 100)
) -> DataFrame:
    """Compute the linear baseline's learning curve over training sample sizes."""
    usable = usable_features(PAYMENTS.read(spark, data_dir))
    return _trial_table(
        spark, "sample_percent", validation.compute_learning_curve(usable, percents)
    )


def mean_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive baselines: the mean label overall and per procedure code."""
    with experiment(
        PAYMENTS.read_numbered(spark, data_dir), ExperimentConfig(features=())
    ) as run:
        code_mean_model = run.model("linear")
        baselines = {
            "overall_mean": code_mean_model.numeric,
            "code_mean": code_mean_model,
        }
        test_metrics = evaluate(run.examples, list(baselines.values()), "test")
    rows = [
        (name, run.train_rows, *metrics)
        for name, metrics in zip(baselines, test_metrics)
    ]
    return inline_table(
        spark, rows, f"model string, {validation.VALIDATION_RESULT_SCHEMA}"
    )


def leak_free_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four models without the two leaky ratios, indexing only training-set codes."""
    settings = ExperimentConfig(features=LEAK_FREE_FEATURES, fit_on="train")
    with experiment(PAYMENTS.read_numbered(spark, data_dir), settings) as run:
        models = list(run.models(MODELS).values())
        train_metrics, test_metrics = (
            evaluate(run.examples, models, split) for split in ("train", "test")
        )
    rows = [
        (name, train.rows, test.rows, train.rmse, test.rmse, test.r2)
        for name, train, test in zip(MODELS, train_metrics, test_metrics)
    ]
    base_schema = "model string, train_rows long, test_rows long"
    return inline_table(
        spark, rows, f"{base_schema}, train_rmse double, rmse double, r2 double"
    )


def boosting_round_errors(
    spark: SparkSession, data_dir: str, settings: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report train and test RMSE after each boosting round to show whether more rounds help."""
    with experiment(PAYMENTS.read_numbered(spark, data_dir), settings) as run:
        model = run.model("boosted")
        stages = [
            model.first(num_trees) for num_trees in range(1, len(model.trees) + 1)
        ]
        train_metrics, test_metrics = (
            evaluate(run.examples, stages, split) for split in ("train", "test")
        )
    rows = [
        (len(stage.trees), train.rows, test.rows, train.rmse, test.rmse)
        for stage, train, test in zip(stages, train_metrics, test_metrics)
    ]
    base_schema = "round int, train_rows long, test_rows long"
    return inline_table(
        spark, rows, f"{base_schema}, train_rmse double, test_rmse double"
    )


def tune_tree_depth(
    spark: SparkSession, data_dir: str, max_depth: int = 8
) -> DataFrame:
    """Select the tree depth by validation RMSE, then evaluate only that depth on the test set.

    A node's split doesn't depend on its descendants, so pruning the deepest tree gives the others.
    """
    settings = ExperimentConfig(
        validation_fraction=_VALIDATION_FRACTION, models={"tree": {"depth": max_depth}}
    )
    depths = range(1, max_depth + 1)
    with experiment(PAYMENTS.read_numbered(spark, data_dir), settings) as run:
        trees = [run.model("tree").pruned(depth) for depth in depths]
        train_metrics, val_metrics = (
            evaluate(run.examples, trees, split) for split in ("train", "validation")
        )
        _, best_depth = min(zip((val.rmse or 0.0 for val in val_metrics), depths))
        (test_metrics,) = evaluate(run.examples, [trees[best_depth - 1]], "test")
    test_rmse_by_depth = {best_depth: test_metrics.rmse}
    rows = [
        (
            depth,
            train.rows,
            val.rows,
            train.rmse,
            val.rmse,
            depth == best_depth,
            test_rmse_by_depth.get(depth),
        )
        for depth, train, val in zip(depths, train_metrics, val_metrics)
    ]
    schema = (
        "depth int, train_rows long, validation_rows long, train_rmse double, "
        "validation_rmse double, is_best boolean, test_rmse double"
    )
    return inline_table(spark, rows, schema)


def _trial_table(
    spark: SparkSession, key: str, trials: Mapping[int, validation.ValidationResult]
) -> DataFrame:
    rows = [(value, *result) for value, result in trials.items()]
    return inline_table(
        spark, rows, f"{key} int, {validation.VALIDATION_RESULT_SCHEMA}"
    )
