"""Jobs that fit the feature encoder on the extract and apply it to the extract and deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendlab.columns import CODE, CODE_INDEX, LABEL, PAYMENT_KEY, SHORT_FEATURE_NAMES
from spendlab.operators.encoding import CodeDictionary, Encoder
from spendlab.operators.features import usable_features
from spendlab.operators.sampling import split_rows
from spendlab.sources.parquet import materialize_parquet
from spendlab.sources.tables import DELIVERIES, PAYMENTS
from spendlab.sources.workspace import output_path


def code_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index procedure codes by descending frequency, reserving the last index for unknown codes."""
    return CodeDictionary.fit(PAYMENTS.read(spark, data_dir)).table


def feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample standard deviation of each vector slot, including the code indicators."""
    encoder = Encoder.fit(PAYMENTS.read(spark, data_dir))
    return encoder.slots().select("slot", "feature", "stddev")


def prepare_model_input(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write train and test sets of scaled feature vectors, and return them unpacked into columns.

    Writes ``examples/side=train``, ``examples/side=test`` and the ``encoder`` for use on new data.
    Use ``sources.parquet.read_vectors`` to load either set for MLlib.
    """
    payments = PAYMENTS.read(spark, data_dir)
    path = output_path(spark, data_dir, out_dir, "prepare_model_input")
    encoder = Encoder.fit(payments)
    encoder.save(f"{path}/encoder")

    columns = [*PAYMENT_KEY, "side", LABEL]
    encoded = encoder.scale_features(
        split_rows(usable_features(payments), key=PAYMENT_KEY)
    )
    stored = materialize_parquet(
        encoded.select(*columns, "features"), f"{path}/examples", "side"
    )

    values = col("features.values")
    code_offset = len(SHORT_FEATURE_NAMES)
    return stored.select(
        *columns,
        *(
            values[slot].alias(f"scaled_{name}")
            for slot, name in enumerate(SHORT_FEATURE_NAMES)
        ),
        col("features.indices")[code_offset].alias("code_slot"),
        values[code_offset].alias("code_value"),
    )


def encode_delivery_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each delivery line's one-hot ``code_vector``, and return its active index."""
    lines = DELIVERIES.read(spark, data_dir).select("line_id", CODE).distinct()
    dictionary = CodeDictionary.fit(PAYMENTS.read(spark, data_dir))
    encoded = dictionary.index(lines).withColumn("code_vector", dictionary.indicator())
    stored = materialize_parquet(
        encoded, output_path(spark, data_dir, out_dir, "encode_delivery_codes")
    )
    return stored.select(
        "line_id",
        CODE,
        CODE_INDEX,
        col("code_vector.size").alias("width"),
        dictionary.is_known().alias("code_known"),
    )


def delivery_feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and scale delivery lines with the extract's encoder, one row per non-zero slot."""
    lines = DELIVERIES.read(spark, data_dir).distinct()
    encoder = Encoder.fit(PAYMENTS.read(spark, data_dir))
    return encoder.feature_slots(
        encoder.scale_features(usable_features(lines)), "line_id"
    )
