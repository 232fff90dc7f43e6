"""Test the table-based encoder against MLlib's feature stages."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col

from spendlab.columns import CODE, NUMERIC_FEATURES
from spendlab.functions.vectors import as_ml_vector
from spendlab.operators.encoding import Encoder
from spendlab.operators.features import usable_features
from spendlab.plans import model_input_sql
from spendlab.plans.model_input import prepare_model_input
from spendlab.sources.parquet import read_vectors
from spendlab.sources.tables import PAYMENTS, inline_table
from tests.made_up import make_payment
from tests.support import assert_matches_sql, load_usable_frame


def make_payments_df(spark, codes):
    rows = [
        make_payment(paid=10.0 * n, code=code, claims=n) for n, code in enumerate(codes)
    ]
    return inline_table(spark, rows, PAYMENTS.schema.toDDL())


def test_feature_vectors_match_mllib_pipeline(spark):
    train_df = make_payments_df(spark, ["b", "b", "c", "a", None])
    new_df = make_payments_df(spark, ["c", "unseen", None])
    stages = [
        StringIndexer(inputCol=CODE, outputCol="index", handleInvalid="keep"),
        OneHotEncoder(inputCol="index", outputCol="indicator", handleInvalid="keep"),
        VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, "indicator"], outputCol="unscaled"
        ),
        StandardScaler(inputCol="unscaled", outputCol="expected"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(usable_features(train_df))
    encoded_df = pipeline_model.transform(
        Encoder.fit(train_df).scale_features(usable_features(train_df.union(new_df)))
    )
    for actual, expected in encoded_df.select(
        as_ml_vector(col("features")), "expected"
    ).collect():
        np.testing.assert_allclose(actual.toArray(), expected.toArray(), rtol=1e-12)


def test_single_row_has_null_stddev_and_scales_to_zero(spark):
    df = make_payments_df(spark, ["a"])
    encoder = Encoder.fit(df)
    assert [slot.stddev for slot in encoder.slots().collect()] == [None] * 8
    assert (
        encoder.scale_features(usable_features(df)).first().features["values"]
        == [0.0] * 7
    )


def test_saved_encoder_reloads_and_saved_vectors_train_mllib_model(
    spark, odd_dir, tmp_path
):
    prepare_model_input(spark, odd_dir, tmp_path)
    encoder = Encoder.load(spark, f"{tmp_path}/prepare_model_input/encoder")
    slots_df = encoder.slots().select("slot", "feature", "stddev")
    assert_matches_sql(slots_df, odd_dir, model_input_sql.FEATURE_SCALES)

    train_df = read_vectors(
        spark, f"{tmp_path}/prepare_model_input/examples/side=train"
    )
    model = LinearRegression(regParam=0.01).fit(train_df)
    labels = load_usable_frame(odd_dir).query("side == 'train'").label
    assert model.numFeatures == encoder.dictionary.num_codes + 7
    assert model.summary.numInstances == len(labels)
    assert model.summary.rootMeanSquaredError < labels.std()
