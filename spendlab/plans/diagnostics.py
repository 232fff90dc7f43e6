"""Diagnostics for the fitted models: model comparison, error analysis and feature importance."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spendlab.columns import CODE, PAID, PERIOD
from spendlab.models import explain, reports
from spendlab.models.experiment import (
    DEFAULT_CONFIG,
    TREE_MODELS,
    Experiment,
    ExperimentConfig,
    experiment,
)
from spendlab.models.linear import fit_linear
from spendlab.operators.features import usable_features
from spendlab.sources.csv_files import export_report, export_rows
from spendlab.sources.tables import PAYMENTS
from spendlab.sources.workspace import output_path


class ModelReport(NamedTuple):
    """A model report's builder function, sort order and required payment columns.

    A report without a sort order is row-level and is written in parallel.
    """

    derive: Callable[..., DataFrame]
    order: tuple[str, ...] = ()
    carry: tuple[str, ...] = ()

    def write(self, run: Experiment, path: str, **options: object) -> DataFrame:
        """Export the report as CSV and return the written data."""
        df = self.derive(run, **options)
        return (
            export_report(df, path, self.order) if self.order else export_rows(df, path)
        )


MODEL_REPORTS = {
    "model_comparison": ModelReport(reports.model_comparison, ("rmse", "model")),
    "monthly_fit": ModelReport(reports.monthly_fit, PERIOD),
    "monthly_error": ModelReport(reports.monthly_error, PERIOD),
    "monthly_spend_fit": ModelReport(reports.monthly_spend_fit, PERIOD, carry=(PAID,)),
    "calibrated_spend_fit": ModelReport(
        reports.calibrated_spend_fit, PERIOD, carry=(PAID,)
    ),
    "residual_detail": ModelReport(reports.residual_detail, carry=(CODE,)),
    "importance_matrix": ModelReport(reports.importance_matrix, ("slot",)),
}


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
    notes: reports.Notes = (),
) -> DataFrame:
    """Export the four models' training times and test metrics, with the caller's notes."""
    return _export(spark, data_dir, out_dir, settings, "model_comparison", notes=notes)


def monthly_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the boosted model's mean actual and predicted log payment per test set month."""
    return _export(spark, data_dir, out_dir, settings, "monthly_fit")


def monthly_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the boosted model's signed percentage error per test set month."""
    return _export(spark, data_dir, out_dir, settings, "monthly_error")


def monthly_spend_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the random forest's mean actual and predicted amount paid per test set month."""
    return _export(spark, data_dir, out_dir, settings, "monthly_spend_fit")


def calibrated_spend_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the random forest's monthly spend fit, corrected for log retransformation bias."""
    return _export(spark, data_dir, out_dir, settings, "calibrated_spend_fit")


def residual_detail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the full linear model's residual for every test row, for plotting."""
    return _export(spark, data_dir, out_dir, settings, "residual_detail")


def importance_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the importance of every feature vector slot in each of the four models."""
    return _export(spark, data_dir, out_dir, settings, "importance_matrix")


def rank_coefficients(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the full linear model's top ``k`` scaled coefficients, signed and absolute."""
    with experiment(PAYMENTS.read_numbered(spark, data_dir), settings) as run:
        return explain.rank_coefficients(run.model("linear"), run.encoder.slots(), k)


def rank_importances(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the most important features of the decision tree, random forest and boosted model."""
    with experiment(PAYMENTS.read_numbered(spark, data_dir), settings) as run:
        slots = run.dictionary.slots(settings.features)
        return explain.rank_importances(run.models(TREE_MODELS), slots, k)


def permutation_importance(
    spark: SparkSession, data_dir: str, settings: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute permutation feature importance on the test set, comparable across models."""
    with experiment(PAYMENTS.read_numbered(spark, data_dir), settings) as run:
        return reports.permutation_importance(run)


def tree_rules(
    spark: SparkSession, data_dir: str, settings: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Extract the regression tree's rules in original units, with each node's size and mean."""
    with experiment(PAYMENTS.read_numbered(spark, data_dir), settings) as run:
        (tree,) = run.model("tree").trees
        return explain.tree_rules(tree, run.dictionary.slots(settings.features))


def ridge_coefficients(
    spark: SparkSession, data_dir: str, penalty: float = 0.01
) -> DataFrame:
    """Return standardized ridge coefficients for all features and codes.

    The small L2 penalty makes the solution unique.
    """
    features = usable_features(PAYMENTS.read(spark, data_dir))
    return explain.standardised_coefficients(
        fit_linear(features, code=CODE, penalty=penalty)
    )


def _export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: ExperimentConfig,
    name: str,
    **options: object,
) -> DataFrame:
    report = MODEL_REPORTS[name]
    path = output_path(spark, data_dir, out_dir, name)
    with experiment(
        PAYMENTS.read_numbered(spark, data_dir), settings, report.carry
    ) as run:
        return report.write(run, path, **options)
