"""Streaming jobs that incrementally update small monitoring reports."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    month,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from spendlab.columns import PAID, PAYMENT_KEY, PERIOD, PROVIDER
from spendlab.functions.amounts import finite_or_null
from spendlab.functions.metrics import r_squared, residual, rmse
from spendlab.functions.periods import month_number, utc_date
from spendlab.operators.features import with_period
from spendlab.operators.joins import get_broadcast_threshold, lookup_join, measure
from spendlab.operators.residuals import get_scored_entries
from spendlab.operators.volume import flag_high_volume, monthly_rollup, monthly_volume
from spendlab.sources.monthly import (
    filter_periods,
    get_or_create_monthly_copy,
    list_periods,
)
from spendlab.sources.tables import DELIVERIES, PAYMENTS, PREDICTIONS
from spendlab.sources.versioned import VersionedTable
from spendlab.sources.workspace import materialize, output_path
from spendlab.streaming.appended import AppendOnlyTable
from spendlab.streaming.dedup import deduplicate_stream
from spendlab.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    upsert_stream,
    read_stream,
)

# A line is backdated if its claim month is more than this many months before it was sent.
_BACKDATED_MONTHS = 3

# Each batch slice is collected for broadcast and needs a scan. Above this, a shuffle is cheaper.
_MAX_SLICES = 4


def stream_monthly_throughput(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain line count, distinct provider count and mean payment per claim month.

    Streaming doesn't support distinct counts, so providers are deduplicated per month first.
    """
    deliveries_df = with_period(read_stream(spark, DELIVERIES, data_dir, pace))
    lines_df = deduplicate_stream(
        deliveries_df.select(*PERIOD, "line_id", PAID), ["line_id"]
    )
    providers_df = deduplicate_stream(
        deliveries_df.select(*PERIOD, PROVIDER), [*PERIOD, PROVIDER]
    )
    monthly_df = (
        lines_df.unionByName(providers_df, allowMissingColumns=True)
        .groupBy(*PERIOD)
        .agg(
            count("line_id").alias("num_records"),
            count(PROVIDER).alias("unique_providers"),
            avg(finite_or_null(col(PAID))).alias("avg_paid"),
        )
    )
    path = output_path(spark, data_dir, out_dir, "stream_monthly_throughput")
    return upsert_stream(monthly_df, PERIOD, path, pace)


def stream_daily_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain distinct, resent and backdated line counts and total paid per UTC send date."""
    deliveries_df = with_period(read_stream(spark, DELIVERIES, data_dir, pace))
    deliveries_df = deliveries_df.withColumn("sent_date", utc_date(col("sent_at")))
    sent_month = month_number(year("sent_date"), month("sent_date"))
    age_months = (sent_month - month_number(col("year"), col("month"))).alias("age")
    lines_df = deduplicate_stream(
        deliveries_df.select("sent_date", "line_id", age_months, PAID), ["line_id"]
    )

    # Union in every raw arrival with a null line_id: resent = total arrivals - distinct lines.
    daily_df = (
        lines_df.unionByName(
            deliveries_df.select("sent_date"), allowMissingColumns=True
        )
        .groupBy("sent_date")
        .agg(
            count("line_id").alias("num_lines"),
            (count_if(isnull("line_id")) - count("line_id")).alias("num_resent"),
            count_if(col("age") > _BACKDATED_MONTHS).alias("num_backdated"),
            F.sum(finite_or_null(col(PAID))).alias(PAID),
        )
    )
    path = output_path(spark, data_dir, out_dir, "stream_daily_arrivals")
    return upsert_stream(daily_df, ["sent_date"], path, pace)


def stream_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update high-volume month flags as new payment keys add to the extract's historical counts.

    Growth in one month shifts the shared threshold, so every batch recomputes all flags. Only the
    first run scans the extract, storing its monthly counts and distinct keys.
    """
    extract_df = PAYMENTS.read(spark, data_dir)
    delivered_keys_df = read_stream(spark, DELIVERIES, data_dir, pace).select(
        *PAYMENT_KEY
    )
    path = output_path(spark, data_dir, out_dir, "stream_volume_anomalies")
    history_table = VersionedTable(spark, f"{path}/history")
    if not history_table.exists():
        history_table.replace(monthly_volume(monthly_rollup(extract_df)))
    history_df = history_table.read()
    known_keys_df = get_or_create_monthly_copy(
        _hashed_keys(extract_df).distinct(), f"{path}/keys", ["key_hash"]
    )
    added_schema = StructType.fromDDL("year int, month int, added_records long")
    added_table = AppendOnlyTable(spark, f"{path}/added", added_schema)
    report_table = VersionedTable(spark, f"{path}/table")

    def update_report(keys_df: DataFrame, batch_id: int) -> None:
        added_table.append(count_new_keys(keys_df, known_keys_df), batch_id)
        report_table.replace(_flag_volume_anomalies(history_df, added_table.read()))

    for_each_batch(
        deduplicate_stream(delivered_keys_df, PAYMENT_KEY), update_report, path, pace
    )
    return (
        report_table.read()
        if report_table.exists()
        else _flag_volume_anomalies(history_df, added_table.read())
    )


def stream_run_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain error and bias metrics per model run and UTC scoring date."""
    daily_df = (
        get_scored_entries(read_stream(spark, PREDICTIONS, data_dir, pace))
        .groupBy("run_id", utc_date(col("scored_at")).alias("scored_date"))
        .agg(
            count("*").alias("num_records"),
            rmse().alias("rmse"),
            avg(residual()).alias("avg_residual"),
            r_squared().alias("r2"),
        )
    )
    path = output_path(spark, data_dir, out_dir, "stream_run_error")
    return upsert_stream(daily_df, ["run_id", "scored_date"], path, pace)


def count_new_keys(keys_df: DataFrame, known_keys_df: DataFrame) -> DataFrame:
    """Count, per month, the keys in ``keys_df`` that are not in ``known_keys_df``.

    ``keys_df`` must be cached and distinct, and ``known_keys_df`` must be a month-partitioned copy
    sorted by key hash. Only the partitions for the batch's months are read.

    Subtracting semi-join matches avoids an anti-join, which would shuffle the known keys. A batch
    of up to twice the broadcast threshold is broadcast in hash-range slices, and Parquet statistics
    limit each scan to its slice. A larger batch stays on the executors and uses one shuffle join.
    """
    keys_df, broadcast_threshold = _hashed_keys(keys_df), get_broadcast_threshold(
        keys_df.sparkSession
    )
    pruned_df = filter_periods(known_keys_df, list_periods(keys_df))
    num_slices = (
        max(1, math.ceil(2 * measure(keys_df)[1] / broadcast_threshold))
        if broadcast_threshold > 0
        else 1
    )
    if num_slices > _MAX_SLICES:
        num_slices = 1
    signed_counts_df = _count_by_month(keys_df, 1)
    for start, end in pairwise(
        2**64 * i // num_slices - 2**63 for i in range(num_slices + 1)
    ):
        in_slice = col("key_hash").between(start, end - 1)
        matched_df = lookup_join(
            pruned_df.filter(in_slice), keys_df.filter(in_slice), PAYMENT_KEY, "semi"
        )
        # Materialize each slice before the next so that only one broadcast is live at a time.
        signed_counts_df = materialize(
            signed_counts_df.union(_count_by_month(matched_df, -1))
        )
    return signed_counts_df.groupBy(*PERIOD).agg(F.sum("keys").alias("added_records"))


def _hashed_keys(rows: DataFrame) -> DataFrame:
    return rows.select(*PAYMENT_KEY, xxhash64(*PAYMENT_KEY).alias("key_hash"))


def _count_by_month(keys_df: DataFrame, sign: int) -> DataFrame:
    return with_period(keys_df).groupBy(*PERIOD).agg((sign * count("*")).alias("keys"))


def _flag_volume_anomalies(history_df: DataFrame, added_df: DataFrame) -> DataFrame:
    counts_df = history_df.unionByName(added_df, allowMissingColumns=True)
    monthly_df = (
        counts_df.fillna(0, ["num_records", "added_records"])
        .groupBy(*PERIOD)
        .agg(
            F.sum("added_records").alias("added_records"),
            F.sum(col("num_records") + col("added_records")).alias("num_records"),
        )
    )
    return flag_high_volume(monthly_df)
