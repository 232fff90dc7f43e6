"""Test column expressions against hand-computed values."""

import hashlib
import math
from datetime import date

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit, timestamp_seconds

from spendlab.functions import metrics, vectors
from spendlab.functions.buckets import key_bucket
from spendlab.functions.periods import period_id, split_period, utc_date
from spendlab.operators.features import engineer_features, rejection_reason
from spendlab.sources.tables import PAYMENTS, inline_table
from tests.made_up import make_payment
from tests.support import assert_same_rows, setting

# Claim months, most deliberately malformed, with the expected year and month.
PERIODS = [
    ("2021-03", 2021, 3),
    ("2021/03", 2021, 3),
    ("2021-03-01", 2021, 3),
    ("2021-3", 2021, 3),
    ("2021- 3", 2021, 3),
    ("2021/13/05", 2021, 13),
    ("2022", 2022, None),
    (" 2020-06", 202, 0),
    ("03/2021", None, 21),
    ("-021--1", -21, -1),
    ("20.1-1.", None, None),
    ("２０２１-03", None, 3),
    ("UNKNOWN", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_split_period_parses_integers_or_returns_null(spark, ansi):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        df = inline_table(spark, [row[:1] for row in PERIODS], "text string")
        assert_same_rows(df.withColumns(split_period(col("text"))).collect(), PERIODS)


def test_period_id_is_ordered_and_unique_for_extreme_periods(spark):
    periods = [(y, m) for y in (None, -999, 0, 1, 9999) for m in (None, -9, 0, 13, 99)]
    df = inline_table(spark, periods, "year int, month int")
    ids = [row[0] for row in df.select(period_id(col("year"), col("month"))).collect()]
    assert ids == sorted(set(ids))


def test_utc_date_ignores_session_time_zone(spark):
    df = inline_table(spark, [(-1,), (0,), (86399,), (86400,)], "seconds long")
    dates = [
        row[0] for row in df.select(utc_date(timestamp_seconds("seconds"))).collect()
    ]
    assert dates == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]


def test_engineer_features_handles_valid_and_invalid_values(spark):
    cases = [
        (make_payment(), (25.0, 50.0, math.log(101), None)),
        (make_payment(people=0, claims=0), (0.0, 0.0, math.log(101), None)),
        (make_payment(paid=-40.0), (-10.0, -20.0, 0.0, None)),
        (make_payment(paid=10.0, people=-1, claims=-2), (0.0, 0.0, math.log(11), None)),
        (
            make_payment(paid=10.0, claims=None),
            (0.0, 5.0, math.log(11), "missing_count"),
        ),
        (make_payment(paid=math.nan), (None, None, None, "missing_amount")),
        (make_payment(paid=-math.inf), (None, None, None, "missing_amount")),
        (
            make_payment(paid=None, people=0, claims=0),
            (0.0, 0.0, None, "missing_amount"),
        ),
        (make_payment("bad", paid=None, claims=None), (0.0, None, None, "bad_period")),
    ]
    payments_df = inline_table(
        spark, [row for row, _ in cases], PAYMENTS.schema.toDDL()
    )
    features_df = engineer_features(payments_df).select(
        "paid_per_claim", "paid_per_beneficiary", "label", rejection_reason()
    )
    for row, (_, expected) in zip(features_df.collect(), cases, strict=True):
        assert_same_rows([row], [expected])


def test_key_bucket_can_be_reproduced_outside_spark(spark):
    keys = [("a", "b"), (None, "b"), ("", "b"), (" é ", "\U0001f600")]
    df = inline_table(spark, keys, "x string, y string")
    buckets = [
        row[0] for row in df.select(key_bucket(["x", "y"], "split", seed=7)).collect()
    ]
    digests = [
        hashlib.md5(f"7:split:{x or ''}|{y}".encode()).hexdigest() for x, y in keys
    ]
    assert buckets == [int(digest[:8], 16) % 10_000 for digest in digests]


def test_r_squared_is_not_a_squared_correlation(spark):
    scored_df = inline_table(
        spark, [(1, 2), (2, 3), (3, 4)], "label double, prediction double"
    )
    actual = scored_df.agg(metrics.rmse(), metrics.r_squared()).first()
    expected = [
        RegressionEvaluator(metricName=name).evaluate(scored_df)
        for name in ("rmse", "r2")
    ]
    assert list(actual) == pytest.approx([1.0, -0.5])
    assert list(actual) == pytest.approx(expected)


def test_r_squared_is_null_for_constant_label(spark):
    scored_df = spark.range(1000, numPartitions=7).selectExpr(
        "0.1D AS label", "id * 1D AS prediction"
    )
    assert scored_df.agg(metrics.r_squared()).first()[0] is None


def test_residual_and_percent_error_have_opposite_signs(spark):
    scored_df = inline_table(spark, [(4, 5), (0, 1)], "label double, prediction double")
    errors_df = scored_df.select(
        metrics.residual(), metrics.percent_error("label", "prediction")
    )
    assert errors_df.collect() == [(-1.0, 25.0), (-1.0, None)]


def test_assembled_vector_converts_to_mllib_vector(spark):
    vector = vectors.assemble_features(
        [lit(3), lit(0.5)], vectors.one_hot(lit(2), 4, 7.0)
    )
    converted = spark.range(1).select(vectors.as_ml_vector(vector)).first()[0]
    assert converted == Vectors.dense(3, 0.5, 0, 0, 7, 0)
