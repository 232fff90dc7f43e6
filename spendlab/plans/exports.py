"""Jobs that export sets of dashboard reports, each to ``out_dir/<report name>``."""

import logging
import os.path
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from spendlab.columns import PERIOD
from spendlab.concurrency import run_concurrently
from spendlab.models.experiment import (
    DEFAULT_CONFIG,
    MODELS,
    ExperimentConfig,
    experiment,
)
from spendlab.models.reports import Notes
from spendlab.operators.joins import lookup_join
from spendlab.operators.volume import monthly_rollup
from spendlab.plans.diagnostics import MODEL_REPORTS
from spendlab.plans.volume import VOLUME_REPORTS
from spendlab.sources import files
from spendlab.sources.csv_files import export_report, read_csv, read_header
from spendlab.sources.mapping import map_columns
from spendlab.sources.receipts import is_finished, mark_finished
from spendlab.sources.tables import PAYMENTS, with_source_row
from spendlab.sources.workspace import materialize, new_scratch_path, output_path

logger = logging.getLogger(__name__)

_MODEL_DASHBOARDS = (
    "model_comparison",
    "monthly_error",
    "residual_detail",
    "importance_matrix",
)
# monthly_fit is derived from the written monthly_error to avoid scoring the test set twice.
_DASHBOARDS = (*VOLUME_REPORTS, *_MODEL_DASHBOARDS, "monthly_fit")


def export_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
    notes: Notes = (),
) -> DataFrame:
    """Train and evaluate the four models, and write all eleven dashboard reports.

    The reports share one train/test split and one fit of each model. Every run overwrites every
    report, leaving no stale output from an earlier or interrupted run. Returns each report's row
    and column counts, read back from the output.
    """
    payments = PAYMENTS.read_numbered(spark, data_dir)
    paths = _output_paths(spark, data_dir, out_dir, _DASHBOARDS)
    reports = _write_dashboards(payments, paths, settings, notes)
    headers = run_concurrently(
        spark, _DASHBOARDS, lambda name: read_header(spark, paths[name])
    )
    summaries = (
        report_df.agg(
            lit(name).alias("report"),
            count("*").alias("num_rows"),
            lit(len(headers[name])).alias("num_columns"),
        )
        for name, report_df in reports.items()
    )
    return reduce(DataFrame.union, summaries)


def export_mapped_reports(
    source: DataFrame,
    columns: Mapping[str, str],
    out_dir: str | None = None,
    settings: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the eleven dashboard reports from a DataFrame with custom column names.

    ``columns`` maps column aliases to source column names; individual jobs accept the same mapping
    through a ``MappedPath``. Returns an overview per claim month, read back from the output.
    """
    payments = with_source_row(map_columns(source, columns))
    data_dir = os.path.commonprefix(source.inputFiles())
    paths = _output_paths(source.sparkSession, data_dir, out_dir, _DASHBOARDS)
    reports = _write_dashboards(payments, paths, settings, notes=())

    overview = reports["monthly_throughput"]
    for monthly_df in (
        reports["volume_anomalies"].select(*PERIOD, "is_anomaly"),
        reports["cumulative_volume"].select(*PERIOD, "cumulative_records"),
        materialize(reports["residual_detail"].groupBy(*PERIOD).count()),
        reports["monthly_fit"],
    ):
        overview = lookup_join(overview, monthly_df, PERIOD, "left")
    return overview.fillna({"count": 0}).withColumnRenamed("count", "test_rows")


def export_volume_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the six volume reports in one pass over the extract, without training any model.

    Reports already completed from the same input files are skipped, so a restart writes only the
    missing ones. Returns each report's row count and records covered, read back from the output.
    """
    rollup = monthly_rollup(PAYMENTS.read(spark, data_dir))
    paths = _output_paths(spark, data_dir, out_dir, list(VOLUME_REPORTS))
    fingerprint = files.fingerprint(spark, PAYMENTS.path(data_dir))
    pending = [
        name
        for name, path in paths.items()
        if not is_finished(spark, path, fingerprint)
    ]
    logger.info("reports to write: %s", pending)
    if pending:
        rollup = materialize(rollup)

    def write(name: str) -> None:
        VOLUME_REPORTS[name].write(rollup, paths[name])
        mark_finished(spark, paths[name], fingerprint)

    run_concurrently(spark, pending, write)
    summaries = (
        read_csv(spark, paths[name], report.derive(rollup).schema).agg(
            lit(name).alias("report"),
            count("*").alias("num_rows"),
            zeroifnull(F.sum(report.records)).alias("records_covered"),
        )
        for name, report in VOLUME_REPORTS.items()
    )
    return reduce(DataFrame.union, summaries)


def _write_dashboards(
    payments: DataFrame,
    paths: Mapping[str, str],
    settings: ExperimentConfig,
    notes: Notes,
) -> dict[str, DataFrame]:
    passthrough_cols = [
        column for name in _MODEL_DASHBOARDS for column in MODEL_REPORTS[name].carry
    ]
    spark = payments.sparkSession

    def write_volume_reports() -> dict[str, DataFrame]:
        rollup = materialize(monthly_rollup(payments))
        names = list(VOLUME_REPORTS)
        return run_concurrently(
            spark, names, lambda name: VOLUME_REPORTS[name].write(rollup, paths[name])
        )

    with experiment(payments, settings, passthrough_cols) as run:

        def write(name: str) -> dict[str, DataFrame]:
            if name not in MODEL_REPORTS:
                return write_volume_reports()
            options = {"notes": notes} if name == "model_comparison" else {}
            return {name: MODEL_REPORTS[name].write(run, paths[name], **options)}

        # Fit the models sequentially so that resource contention doesn't distort training times.
        for name in MODELS:
            run.model(name)
        reports = reduce(
            or_, run_concurrently(spark, ["volume", *_MODEL_DASHBOARDS], write).values()
        )

    monthly_fit = reports["monthly_error"].drop("error_pct")
    return reports | {
        "monthly_fit": export_report(monthly_fit, paths["monthly_fit"], PERIOD)
    }


def _output_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None, names: Sequence[str]
) -> dict[str, str]:
    base_dir = new_scratch_path(spark) if out_dir is None else out_dir
    return {name: output_path(spark, data_dir, base_dir, name) for name in names}
