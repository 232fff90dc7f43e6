"""Lossless reading and writing of RFC 4180 CSV."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults would escape quotes with backslashes, trim values and rewrite line breaks.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a directory of CSV files, each with a header, overwriting existing output.

    Nulls are written as empty fields and empty strings as ``""``. ``single_file`` writes from one
    task, so use it only for small outputs; upstream stages still run in parallel.
    """
    output_df = df.repartition(1) if single_file else df
    output_df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, failing on malformed rows."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schema,
        mode="FAILFAST",
        multiLine=True,
        # An unquoted empty field is always null, but a quoted one is null only if it matches
        # nullValue. A sentinel that never occurs in the data keeps null and "" distinct.
        nullValue=uuid.uuid4().hex,
        # Defaults to the NUL character, which the parser would drop next to a quote.
        charToEscapeQuoteEscaping='"',
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from the output of ``write_csv``."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def export_rows(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write a DataFrame as CSV and read it back to avoid recomputation downstream."""
    write_csv(df, path, single_file)
    return read_csv(df.sparkSession, path, df.schema)


def export_report(
    report_df: DataFrame, path: str, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Write a report as a single sorted CSV file and read it back."""
    return export_rows(report_df.repartition(1).sortWithinPartitions(*sort_cols), path)
