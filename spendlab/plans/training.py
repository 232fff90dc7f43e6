"""Training and scoring jobs for individual models.

The four full-model jobs return every usable payment with its split, label and prediction. Each
also writes a one-row CSV with its test metrics, training time and iteration count.
"""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spendlab.columns import (
    LABEL,
    NUMERIC_FEATURES,
    PAYMENT_COLUMNS,
    PAYMENT_KEY,
    PREDICTION,
    SHORT_FEATURE_NAMES,
)
from spendlab.models.experiment import (
    DEFAULT_CONFIG,
    ExperimentConfig,
    evaluate,
    experiment,
)
from spendlab.models.store import ModelSet, load_models, save_models
from spendlab.models.validation import VALIDATION_RESULT_SCHEMA, evaluate_holdout
from spendlab.operators.features import all_present, engineer_features, usable_features
from spendlab.operators.sampling import split_rows
from spendlab.sources.csv_files import write_csv
from spendlab.sources.parquet import materialize_parquet
from spendlab.sources.tables import DELIVERIES, PAYMENTS, inline_table
from spendlab.sources.workspace import output_path

logger = logging.getLogger(__name__)

_FIT_SCHEMA = "test_rows long, rmse double, r2 double, training_time_seconds double, iterations int"


def fit_linear(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit least squares on the numeric features and all code indicators, and score every row."""
    return _fit_and_score(spark, data_dir, out_dir, settings, "linear")


def fit_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit a single regression tree, and score every row."""
    return _fit_and_score(spark, data_dir, out_dir, settings, "tree")


def fit_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit a random forest, and score every row."""
    return _fit_and_score(spark, data_dir, out_dir, settings, "forest")


def fit_boosted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit gradient-boosted trees, and score every row."""
    return _fit_and_score(spark, data_dir, out_dir, settings, "boosted")


def fit_linear_numeric(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and evaluate the linear baseline on the six unscaled features in a single pass."""
    usable = usable_features(PAYMENTS.read(spark, data_dir))
    path = output_path(spark, data_dir, out_dir, "fit_linear_numeric")
    start = time.perf_counter()
    model, result = evaluate_holdout(usable)
    seconds = time.perf_counter() - start
    _write_fit_metrics(
        spark, path, result.test_rows, result.rmse, result.r2, seconds, iterations=1
    )

    names = ["intercept", *(f"coef_{name}" for name in SHORT_FEATURE_NAMES)]
    weights = (
        [model.intercept, *model.coefficients.values()]
        if model
        else [None] * len(names)
    )
    schema = ", ".join(
        [VALIDATION_RESULT_SCHEMA, *(f"{name} double" for name in names)]
    )
    summary = inline_table(spark, [(*result, *weights)], schema)
    return summary.select("train_rows", "test_rows", *names, "rmse", "r2")


def numeric_forest_baseline(
    spark: SparkSession, data_dir: str, sample_fraction: float | None = None
) -> DataFrame:
    """Evaluate a random forest trained without the procedure code.

    Each tree uses a full-size bootstrap sample and considers every feature at every node.
    """
    forest_params = {"subsample": 1.0, "feature_share": 1.0}
    settings = ExperimentConfig(
        fit_on="none", sample_fraction=sample_fraction, models={"forest": forest_params}
    )
    with experiment(PAYMENTS.read_numbered(spark, data_dir), settings) as run:
        (test_metrics,) = evaluate(run.examples, [run.model("forest")], "test")
        return inline_table(
            spark, [(run.train_rows, *test_metrics)], VALIDATION_RESULT_SCHEMA
        )


def score_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and reload the tree model with its encoder, then score the delivery lines.

    Writes the ``model``, which can be loaded with ``load_models``, and the ``scored`` table.
    """
    payments = PAYMENTS.read_numbered(spark, data_dir)
    lines = DELIVERIES.read(spark, data_dir)
    path = output_path(spark, data_dir, out_dir, "score_deliveries")
    with experiment(payments) as run:
        save_models(spark, run.model_set(["tree"]), f"{path}/model")
    scored = score_lines(lines, load_models(spark, f"{path}/model"), "tree")
    return materialize_parquet(scored, f"{path}/scored")


def score_lines(lines: DataFrame, model_set: ModelSet, name: str) -> DataFrame:
    """Score each distinct line with the named model, predicting null if any feature is missing."""
    dictionary = model_set.encoder.dictionary
    scored = model_set.models[name].score(dictionary.index(engineer_features(lines)))
    # Duplicates get identical predictions, so deduplicate after projecting to fewer columns.
    return scored.select(
        "line_id",
        dictionary.is_known().alias("code_known"),
        LABEL,
        when(all_present(NUMERIC_FEATURES), col(PREDICTION)).alias(PREDICTION),
    ).distinct()


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: ExperimentConfig,
    name: str,
) -> DataFrame:
    payments = PAYMENTS.read_numbered(spark, data_dir)
    path = output_path(spark, data_dir, out_dir, f"fit_{name}")
    with experiment(payments, settings) as run:
        model = run.model(name)
        (test_metrics,) = evaluate(run.examples, [model], "test")
    _write_fit_metrics(
        spark, path, *test_metrics, run.fit_seconds[name], model.iterations
    )

    examples = run.dictionary.index(
        split_rows(usable_features(payments), key=PAYMENT_KEY)
    )
    return model.score(examples).select(*PAYMENT_COLUMNS, "side", LABEL, PREDICTION)


def _write_fit_metrics(
    spark: SparkSession,
    path: str,
    test_rows: int,
    rmse: float | None,
    r2: float | None,
    seconds: float,
    iterations: int,
) -> None:
    logger.info(
        "test RMSE %s, R² %s; %d iteration(s) in %.2f s", rmse, r2, iterations, seconds
    )
    write_csv(
        inline_table(spark, [(test_rows, rmse, r2, seconds, iterations)], _FIT_SCHEMA),
        path,
    )
