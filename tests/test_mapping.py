"""Tests that an extract with mapped column names yields the same reports as the published one."""

import json

import pytest

from spendlab.cli import main
from spendlab.columns import PAYMENT_COLUMNS, SOURCE_ROW, COLUMN_ALIASES
from spendlab.plans import common_sql
from spendlab.plans.diagnostics import monthly_fit
from spendlab.plans.exports import export_mapped_reports
from spendlab.sources.mapping import MappedPath, map_columns
from spendlab.sources.schemas import SchemaError
from spendlab.sources.tables import PAYMENTS, with_source_row
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_reference_sql,
    write_tables,
)

MAPPING = {name: f"our {name}".upper() for name in COLUMN_ALIASES}

OVERVIEW = f"""
SELECT months.*, {common_sql.IS_ANOMALY} AS is_anomaly,
    (sum(num_records) OVER (ORDER BY {common_sql.TIME_ORDER}))::BIGINT AS cumulative_records,
    tests.*
FROM {common_sql.throughput_sql("provider_payments")} AS months, LATERAL (
    SELECT count(*) AS test_rows, avg(label) AS avg_actual FROM {common_sql.PAYMENTS} AS usable
    WHERE reason IS NULL AND {common_sql.SPLIT} = 'test'
        AND {common_sql.null_safe_equals("year, month", "months", "usable")}
) AS tests
"""


@pytest.fixture(scope="module")
def source_path(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("mapped") / "ours.parquet")
    renames = {
        canonical: MAPPING[alias].lower() for alias, canonical in COLUMN_ALIASES.items()
    }
    reordered_df = PAYMENTS.read(spark, odd_dir).select(*PAYMENT_COLUMNS[::-1])
    reordered_df.withColumnsRenamed(renames).write.parquet(path)
    return path


def test_full_export_and_single_report_accept_column_mapping(
    spark, source_path, tmp_path
):
    payments = [(row[0], None, *row[2:]) for row in made_up.tables()["payments"]]
    published_dir = write_tables(tmp_path / "published", payments=payments)
    overview_df = export_mapped_reports(
        spark.read.parquet(source_path), MAPPING, tmp_path / "out"
    )
    assert_matches_sql(overview_df.drop("avg_predicted"), published_dir, OVERVIEW)
    assert len({path.parent for path in tmp_path.glob("out/*/*.csv")}) == 11

    monthly_fit_df = monthly_fit(spark, MappedPath(source_path, MAPPING))
    scored_months_df = overview_df.dropna(subset="avg_predicted").select(
        monthly_fit_df.columns
    )
    assert_same_rows(scored_months_df.collect(), monthly_fit_df.collect())


def test_export_accepts_in_memory_source(spark, odd_dir, tmp_path):
    source_df = spark.createDataFrame(PAYMENTS.read(spark, odd_dir).toArrow())
    mapping = {"servicing_provider_id": "servicing_provider_npi_num"}
    overview_df = export_mapped_reports(source_df, mapping, tmp_path)
    assert_matches_sql(overview_df.drop("avg_predicted"), odd_dir, OVERVIEW)


def test_duplicate_rows_get_unique_ids_for_any_source(spark, tmp_path):
    for file_format in ("parquet", "json"):
        spark.range(9).selectExpr("1 AS same").write.save(
            f"{tmp_path}/{file_format}", file_format
        )
    parquet_df = spark.read.parquet(f"{tmp_path}/parquet")
    for df in (
        parquet_df,
        parquet_df.union(parquet_df),
        spark.read.json(f"{tmp_path}/json"),
    ):
        assert with_source_row(df).select(SOURCE_ROW).distinct().count() == df.count()


def test_parquet_extract_gets_row_ids_without_materializing(
    spark, source_path, odd_dir
):
    for data_dir in (odd_dir, MappedPath(source_path, MAPPING)):
        numbered_df = PAYMENTS.read_numbered(spark, data_dir)
        assert numbered_df.inputFiles() == PAYMENTS.read(spark, data_dir).inputFiles()


def test_cli_accepts_column_mapping_for_any_job(spark, source_path, odd_dir, tmp_path):
    mapping_json = json.dumps(
        MAPPING | {"servicing_provider_id": "servicing_provider_npi_num"}
    )
    main(
        [
            "repeated_keys",
            source_path,
            "--map",
            mapping_json,
            "--save",
            f"{tmp_path}/keys",
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/keys")
    assert_matches_sql(saved_df, odd_dir, get_reference_sql("repeated_keys"))


@pytest.mark.parametrize("column", ["amount", "our claim_month"])
def test_schema_error_names_missing_or_wrong_type_column(spark, source_path, column):
    with pytest.raises(SchemaError, match=column):
        map_columns(spark.read.parquet(source_path), MAPPING | {"paid": column})
