"""Model lifecycle jobs: persistence, retraining and promotion."""

import math
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spendlab.columns import CODE, CODE_INDEX, LABEL, PAYMENT_COLUMNS, PAYMENT_KEY
from spendlab.models.experiment import (
    DEFAULT_CONFIG,
    MODELS,
    ExperimentConfig,
    evaluate,
    experiment,
)
from spendlab.models.store import ModelSet, load_models, save_models
from spendlab.models.validation import VALIDATION_RESULT_SCHEMA
from spendlab.operators.features import usable_features
from spendlab.operators.merging import get_latest_lines, upsert_by_key
from spendlab.operators.sampling import split_rows
from spendlab.sources.tables import DELIVERIES, PAYMENTS, inline_table
from spendlab.sources.versioned import CommitLog
from spendlab.sources.workspace import materialize, output_path

_CONTEST_SCHEMA = (
    f"version int, model string, {VALIDATION_RESULT_SCHEMA}, in_service boolean"
)


def reuse_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Train, save and reload the four models, then score every usable row with each.

    Set ``saved_models`` to this job's output directory in the settings of any model job or report
    to reuse these models instead of refitting.
    """
    payments = PAYMENTS.read_numbered(spark, data_dir)
    path = output_path(spark, data_dir, out_dir, "reuse_saved_models")
    with experiment(payments, settings) as run:
        save_models(spark, run.model_set(), path)
    scored = load_models(spark, path).score(
        split_rows(usable_features(payments), key=PAYMENT_KEY)
    )
    return scored.select(*PAYMENT_COLUMNS, "side", LABEL, *MODELS)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Upsert the deliveries, retrain the four models, and promote the best across both versions.

    Version 1 is trained on the extract or loaded from ``saved_models``; version 2 is trained on the
    merged rows. All eight models are saved and evaluated on the merged rows' test split. The model
    with the lowest RMSE is promoted, with ties going to the older version. The promotion is
    committed last, so an interrupted run does not affect ``load_promoted_model``.
    """
    extract = PAYMENTS.read_numbered(spark, data_dir)
    lines = DELIVERIES.read(spark, data_dir)
    path = output_path(spark, data_dir, out_dir, "retrain_and_promote")
    merged = upsert_by_key(extract, materialize(get_latest_lines(lines)), PAYMENT_KEY)
    with experiment(extract, settings) as run:
        versions = {1: run.model_set()}

    results, run_dir = {}, f"runs/{uuid.uuid4().hex}"
    with experiment(merged, replace(settings, saved_models=None), carry=[CODE]) as run:
        versions[2] = run.model_set()
        for version, model_set in versions.items():
            save_models(spark, model_set, f"{path}/{run_dir}/{version}")
            examples = model_set.encoder.dictionary.index(run.examples.drop(CODE_INDEX))
            test_metrics = evaluate(
                examples, [model_set.models[name] for name in MODELS], "test"
            )
            results |= {
                (version, name): metrics for name, metrics in zip(MODELS, test_metrics)
            }

    best = min(
        results,
        key=lambda candidate: (
            math.inf if results[candidate].rows == 0 else results[candidate].rmse
        ),
    )
    CommitLog(spark, f"{path}/in_service").append(
        {"folder": f"{run_dir}/{best[0]}", "model": best[1]}
    )
    rows = [
        (version, name, versions[version].train_rows, *metrics, (version, name) == best)
        for (version, name), metrics in results.items()
    ]
    return inline_table(spark, rows, _CONTEST_SCHEMA)


def load_promoted_model(spark: SparkSession, path: str) -> tuple[ModelSet, str]:
    """Load the set, and the name in it, of the model that ``retrain_and_promote`` last chose."""
    commit = CommitLog(spark, f"{path}/in_service").latest()
    return load_models(spark, f"{path}/{commit['folder']}"), commit["model"]
