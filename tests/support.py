"""Helpers for writing test tables, querying them with DuckDB, and comparing rows."""

import csv
import importlib.util
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spendlab.jobs import JOBS
from spendlab.plans import common_sql
from spendlab.sources.tables import DELIVERIES, PAYMENTS, PREDICTIONS, RUNS

TABLES = {
    "payments": PAYMENTS,
    "deliveries": DELIVERIES,
    "predictions": PREDICTIONS,
    "runs": RUNS,
}


def write_parquet(path, table, rows):
    """Atomically write tuples with the table's schema, so streams never read a partial file."""
    staging_path = Path(path).with_name("_draft")
    staging_path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)), staging_path
    )
    staging_path.replace(path)


def write_tables(folder, **rows_by_table):
    """Write one Parquet file per table and return the data directory path."""
    for name, rows in rows_by_table.items():
        write_parquet(TABLES[name].path(folder), TABLES[name], rows)
    return str(folder)


def query(data_dir, sql):
    """Run DuckDB SQL over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES.values():
            path = Path(table.path(data_dir))
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table.name} AS SELECT * FROM '{source}'"
                )
        return pa.table(connection.sql(sql).arrow())


def load_usable_frame(data_dir, table=common_sql.PAYMENTS):
    """Load valid rows with features, buckets and train/test split into pandas without Spark."""
    sql = f"""
        SELECT *, {common_sql.bucket("split")} AS split_bucket,
            {common_sql.bucket("sample")} AS sample_bucket, {common_sql.SPLIT} AS side
        FROM {table} WHERE reason IS NULL"""
    return query(data_dir, sql).to_pandas()


def fit_least_squares(features, labels):
    """Return the intercept and coefficients of a dense least-squares fit."""
    means = features.mean()
    weights = np.linalg.lstsq(features - means, labels - labels.mean(), rcond=1e-12)[0]
    return float(labels.mean() - means @ weights), weights


def get_reference_sql(job_name):
    """Return the reference SQL from a job's `_sql` module, or None if there is none."""
    module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    actual = df.toArrow()
    expected = query(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, including duplicates. NaN equals NaN, but not null."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row):
    """Sort by non-float values first, so that rounding errors can't change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance):
    if not (isinstance(a, float) and isinstance(b, float)):
        return a == b
    both_nan = math.isnan(a) and math.isnan(b)
    return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)


def read_single_csv(folder):
    """Read the only CSV file in a directory without Spark, as an external consumer would."""
    (path,) = Path(folder).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as stream:
        return list(csv.reader(stream))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, name, value):
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
