"""Jobs that check new, late-arriving and corrected lines and merge them into stored tables.

The two jobs that write update ``out_dir`` incrementally. Rerun them with the same directory as
deliveries arrive; lines may be duplicated or out of order. A new extract needs a new directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendlab.columns import (
    NUMERIC_FEATURES,
    PAID,
    PAYMENT_COLUMNS,
    PAYMENT_KEY,
    PERIOD,
)
from spendlab.functions.periods import period_id
from spendlab.operators.features import usable_features
from spendlab.operators.joins import lookup_join
from spendlab.operators.merging import (
    get_latest_lines,
    filter_changed_lines,
    upsert_by_key,
    compute_restatements,
)
from spendlab.operators.profiling import population_stability
from spendlab.operators.volume import monthly_rollup, monthly_throughput
from spendlab.sources.keyed import KeyedTable
from spendlab.sources.monthly import (
    claim_period,
    filter_periods,
    get_or_create_monthly_copy,
    list_periods,
)
from spendlab.sources.tables import DELIVERIES, PAYMENTS
from spendlab.sources.versioned import VersionedTable
from spendlab.sources.workspace import materialize, output_path


def merge_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert the delivered lines into a stored copy of the extract, and return that copy.

    ``line_id`` identifies a row's source line and is null for rows from the extract. Only the
    first run writes the full table. Later runs store just the changed lines as deltas, until a
    run with ``compact`` merges them into the base table.
    """
    extract = PAYMENTS.read(spark, data_dir)
    lines = DELIVERIES.read(spark, data_dir)
    path = output_path(spark, data_dir, out_dir, "merge_deliveries")
    table = KeyedTable(spark, path, PAYMENT_KEY)
    latest_lines = materialize(get_latest_lines(lines))
    if table.exists():
        table.upsert(materialize(filter_changed_lines(table.read(), latest_lines)))
    else:
        table.upsert(upsert_by_key(extract, latest_lines, PAYMENT_KEY))
    if compact:
        table.compact()
    return table.read().select(*PAYMENT_COLUMNS, "line_id")


def refresh_monthly_throughput(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Refresh the stored monthly report, recomputing only the months affected by deliveries.

    Maintains three tables: ``extract``, a copy organized by month; ``lines``, the latest line per
    key, which ``compact`` merges into one directory; and ``report``, whose high-water mark is the
    version of ``lines`` it covers. Lines stored by an interrupted run are therefore processed by
    the next run, regardless of that run's input.
    """
    extract = PAYMENTS.read(spark, data_dir)
    lines = DELIVERIES.read(spark, data_dir)
    path = output_path(spark, data_dir, out_dir, "refresh_monthly_throughput")
    report = VersionedTable(spark, f"{path}/report")
    if not report.exists():
        audit_cols = {"records_before": col("num_records"), "refreshed": lit(False)}
        report.replace(
            monthly_throughput(monthly_rollup(extract)).withColumns(audit_cols), mark=0
        )

    lines_table = KeyedTable(spark, f"{path}/lines", PAYMENT_KEY)
    latest_lines = materialize(get_latest_lines(lines))
    if lines_table.exists():
        latest_lines = materialize(
            filter_changed_lines(lines_table.read(), latest_lines)
        )
    lines_table.upsert(latest_lines)
    if compact:
        lines_table.compact()

    if periods := list_periods(lines_table.written_since(report.mark())):
        by_month = get_or_create_monthly_copy(
            extract.select(*PAYMENT_KEY, PAID), f"{path}/extract"
        )
        changes = materialize(lines_table.read().filter(claim_period().isin(periods)))
        merged = upsert_by_key(filter_periods(by_month, periods), changes, PAYMENT_KEY)
        report.replace(
            _refresh_months(report.read(), merged, periods), lines_table.version()
        )
    return report.read()


def delivery_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the deliveries would change each claim month's total payment."""
    extract = PAYMENTS.read(spark, data_dir)
    lines = DELIVERIES.read(spark, data_dir)
    return compute_restatements(extract, materialize(get_latest_lines(lines)))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift (PSI) between the deliveries and the extract used to train the models."""
    extract = PAYMENTS.read(spark, data_dir)
    lines = DELIVERIES.read(spark, data_dir).distinct()
    variables = [name for name in (*NUMERIC_FEATURES, PAID) if name not in PERIOD]
    return population_stability(
        usable_features(extract), usable_features(lines), variables
    )


def _refresh_months(
    report: DataFrame, merged: DataFrame, periods: list[int]
) -> DataFrame:
    recomputed = monthly_throughput(monthly_rollup(merged))
    refreshed = (
        lookup_join(
            recomputed, report.select(*PERIOD, "records_before"), PERIOD, "left"
        )
        .fillna({"records_before": 0})
        .withColumn("refreshed", lit(True))
    )
    return report.filter(~period_id(*map(col, PERIOD)).isin(periods)).unionByName(
        refreshed
    )
