"""Streaming jobs that ingest delivery lines into row-level tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from spendlab.columns import MEASURE_COLUMNS, LABEL, PAYMENT_KEY, PERIOD, PREDICTION
from spendlab.models.linear import fit_linear_numeric
from spendlab.models.store import load_linear, save_linear
from spendlab.operators.features import (
    engineer_features,
    rejection_reason,
    usable_features,
)
from spendlab.operators.merging import latest_line
from spendlab.operators.sampling import filter_split, split_rows
from spendlab.sources import files
from spendlab.sources.tables import DELIVERIES, PAYMENTS
from spendlab.sources.workspace import output_path
from spendlab.streaming.appended import AppendOnlyTable
from spendlab.streaming.dedup import deduplicate_stream
from spendlab.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    upsert_stream,
    read_stream,
)


def stream_delivery_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate delivery lines, compute their features and quarantine invalid lines.

    Appends to the ``features`` and ``quarantine`` tables and returns their union.
    """
    path = output_path(spark, data_dir, out_dir, "stream_delivery_features")
    lines_df = deduplicate_stream(
        read_stream(spark, DELIVERIES, data_dir, pace), ["line_id"]
    )
    status = coalesce(rejection_reason(), lit("accepted"))
    validated_df = engineer_features(lines_df).withColumn("status", status)
    features_table = AppendOnlyTable(spark, f"{path}/features", validated_df.schema)
    quarantine_table = AppendOnlyTable(spark, f"{path}/quarantine", validated_df.schema)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_table.append(batch_df.filter(col("status") == "accepted"), batch_id)
        quarantine_table.append(batch_df.filter(col("status") != "accepted"), batch_id)

    for_each_batch(validated_df, route_batch, path, pace)
    output_cols = [
        "line_id",
        *PERIOD,
        "paid_per_claim",
        "paid_per_beneficiary",
        LABEL,
        "status",
    ]
    return features_table.read().union(quarantine_table.read()).select(output_cols)


def stream_latest_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest measures for each payment key, handling out-of-order corrections."""
    lines_df = deduplicate_stream(
        read_stream(spark, DELIVERIES, data_dir, pace), ["line_id"]
    )
    latest_df = (
        lines_df.groupBy(*PAYMENT_KEY)
        .agg(latest_line().alias("line"), count("*").alias("num_lines"))
        .select(
            *PAYMENT_KEY,
            *(f"line.{name}" for name in (*MEASURE_COLUMNS, "line_id")),
            "num_lines",
        )
    )
    path = output_path(spark, data_dir, out_dir, "stream_latest_payments")
    return upsert_stream(latest_df, PAYMENT_KEY, path, pace)


def stream_score_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score valid lines as they arrive, using the numeric linear model trained on the extract.

    The first run saves ``model.json``; restarts reuse it, so one model scores the whole table.
    """
    path = output_path(spark, data_dir, out_dir, "stream_score_deliveries")
    lines_df = read_stream(spark, DELIVERIES, data_dir, pace)
    model_path = f"{path}/model.json"
    if not files.is_file(spark, model_path):
        split_df = split_rows(
            usable_features(PAYMENTS.read(spark, data_dir)), key=PAYMENT_KEY
        )
        save_linear(
            spark, fit_linear_numeric(filter_split(split_df, "train")), model_path
        )

    # Duplicates get identical predictions, so deduplicate after scoring, when the rows are narrow.
    scored_df = load_linear(spark, model_path).score(usable_features(lines_df))
    deduplicated_df = deduplicate_stream(
        scored_df.select("line_id", LABEL, PREDICTION), ["line_id"]
    )
    scored_table = AppendOnlyTable(spark, f"{path}/scored", deduplicated_df.schema)
    for_each_batch(deduplicated_df, scored_table.append, path, pace)
    return scored_table.read()
