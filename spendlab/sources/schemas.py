"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spendlab.columns import (
    BENEFICIARIES,
    CLAIM_MONTH,
    CLAIMS,
    CODE,
    PAID,
    PREDICTION,
    PROVIDER,
    SERVICING_PROVIDER,
)

PAYMENT_SCHEMA = StructType(
    [
        StructField(PROVIDER, StringType()),
        StructField(SERVICING_PROVIDER, StringType()),
        StructField(CODE, StringType()),
        StructField(CLAIM_MONTH, StringType()),
        StructField(BENEFICIARIES, LongType()),
        StructField(CLAIMS, LongType()),
        StructField(PAID, DoubleType()),
    ]
)

DELIVERY_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("sent_at", TimestampType()),
        *PAYMENT_SCHEMA,
    ]
)

PREDICTION_SCHEMA = StructType(
    [
        StructField("prediction_id", LongType()),
        StructField("run_id", LongType()),
        StructField("scored_at", TimestampType()),
        *(PAYMENT_SCHEMA[name] for name in (PROVIDER, CODE, CLAIM_MONTH, PAID)),
        StructField(PREDICTION, DoubleType()),
    ]
)

RUN_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("model", StringType()),
        StructField("trained_at", TimestampType()),
        StructField("training_time_seconds", DoubleType()),
        StructField("notes", StringType()),
    ]
)


class SchemaError(ValueError):
    """Raised when a required column is missing, is ambiguous or has an incompatible type."""


def conform(source_df: DataFrame, schema: StructType) -> DataFrame:
    """Select, rename and cast columns to match ``schema``, or raise listing every mismatch.

    Column order and case are ignored, and numeric types are interchangeable. A numeric column is
    never accepted for a string field, because its leading zeros are already lost.
    """
    select_exprs, errors = [], []
    for expected in schema:
        matches = [
            field
            for field in source_df.schema
            if field.name.lower() == expected.name.lower()
        ]
        expected_type = expected.dataType.simpleString()
        if len(matches) != 1:
            errors.append(
                f"column {expected.name} is {'ambiguous' if matches else 'missing'}"
            )
        elif not _is_compatible_type(matches[0].dataType, expected.dataType):
            actual = matches[0].simpleString()
            errors.append(
                f"column {expected.name} must be {expected_type}, but is {actual}"
            )
        else:
            select_exprs.append(
                f"try_cast(`{matches[0].name}` AS {expected_type}) AS `{expected.name}`"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return source_df.selectExpr(*select_exprs)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    for type_family in (NumericType, (TimestampType, TimestampNTZType)):
        if isinstance(actual, type_family):
            return isinstance(expected, type_family)
    return actual in (expected, NullType())
