"""Jobs that evaluate past model runs from their logged predictions, without retraining."""

from pyspark.sql import DataFrame, SparkSession

from spendlab.columns import CLAIM_MONTH, CODE, PAID, PROVIDER
from spendlab.functions.metrics import SIGMAS
from spendlab.operators import residuals
from spendlab.sources.csv_files import export_report
from spendlab.sources.tables import PREDICTIONS, RUNS
from spendlab.sources.workspace import output_path

_RUN = ("run_id",)


def run_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each run's RMSE and R² with its registered training time and notes."""
    scorecard = residuals.build_scorecard(
        PREDICTIONS.read(spark, data_dir), RUNS.read(spark, data_dir)
    )
    return export_report(
        scorecard, output_path(spark, data_dir, out_dir, "run_scorecard"), _RUN
    )


def run_monthly_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted log payment per run and claim month."""
    return residuals.monthly_error(_read_scored_entries(spark, data_dir), _RUN)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's residuals into histogram bins for dashboards."""
    return residuals.histogram(_read_scored_entries(spark, data_dir), _RUN)


def residual_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the residuals per run and claim year."""
    return residuals.boxplot(_read_scored_entries(spark, data_dir), [*_RUN, "year"])


def residual_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual mean and standard deviation per run and prediction decile."""
    return residuals.summarize_by_prediction_decile(
        _read_scored_entries(spark, data_dir), _RUN
    )


def residual_outliers(
    spark: SparkSession, data_dir: str, sigmas: float = SIGMAS
) -> DataFrame:
    """Return records whose residual is over ``sigmas`` standard deviations above the run's mean."""
    return residuals.filter_high_outliers(
        _read_scored_entries(spark, data_dir), _RUN, sigmas
    ).select(
        "prediction_id",
        *_RUN,
        PROVIDER,
        CODE,
        CLAIM_MONTH,
        PAID,
        "residual",
        "threshold"
    )


def worst_codes_by_run(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each run's top ``k`` procedure codes by total squared error."""
    return residuals.rank_codes_by_error(_read_scored_entries(spark, data_dir), _RUN, k)


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate absolute error quantiles per run to show typical and tail errors that RMSE hides."""
    return residuals.approx_error_percentiles(
        _read_scored_entries(spark, data_dir), _RUN
    )


def _read_scored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return residuals.get_scored_entries(PREDICTIONS.read(spark, data_dir))
