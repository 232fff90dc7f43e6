"""Tests for input validation and sink guarantees."""

import math
from itertools import product
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from spendlab.plans.extract import load_payments
from spendlab.sources import files
from spendlab.sources.csv_files import export_rows
from spendlab.sources.keyed import KeyedTable
from spendlab.sources.schemas import SchemaError
from spendlab.sources.tables import PAYMENTS, inline_table
from spendlab.sources.workspace import output_path, get_shared_dir
from tests.made_up import make_payment
from tests.support import assert_same_rows, read_single_csv, write_parquet

EXTRACT = {
    "TOTAL_PAID": pa.array([1.5], pa.float32()),
    "Total_Claims": pa.array([3], pa.int16()),
    "unrelated": [True],
    "TOTAL_UNIQUE_BENEFICIARIES": [2],
    "CLAIM_FROM_MONTH": ["2024-01"],
    "HCPCS_CODE": [""],
    "BILLING_PROVIDER_NPI_NUM": ["007 "],
}
EXPECTED_ROWS = [("007 ", "", "2024-01", 2, 3, 1.5)]


def write_extract_file(folder, **overrides):
    path = str(folder / "extract.parquet")
    columns = {
        name: values
        for name, values in (EXTRACT | overrides).items()
        if values is not None
    }
    pq.write_table(pa.table(columns), path)
    return path


def test_load_normalizes_column_order_case_and_numeric_types(spark, tmp_path):
    payments_df = load_payments(spark, write_extract_file(tmp_path))
    assert payments_df.collect() == EXPECTED_ROWS
    assert [dtype for _, dtype in payments_df.dtypes] == ["string"] * 3 + [
        "bigint"
    ] * 2 + ["double"]


def test_load_applies_column_mapping(spark, tmp_path):
    path = write_extract_file(tmp_path, TOTAL_PAID=None, **{"amount.usd": [1.5]})
    assert load_payments(spark, path, {"paid": "amount.usd"}).collect() == EXPECTED_ROWS


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"HCPCS_CODE": None}, "hcpcs_code is missing"),
        ({"TOTAL_PAID": ["1.5"]}, "total_paid must be double"),
        ({"Total_Claims": [True]}, "total_claims must be bigint"),
        ({"BILLING_PROVIDER_NPI_NUM": [7]}, "billing_provider_npi_num must be string"),
    ],
)
def test_schema_error_names_invalid_column(spark, tmp_path, changes, complaint):
    with pytest.raises(SchemaError, match=complaint):
        load_payments(spark, write_extract_file(tmp_path, **changes))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = ' ,"\\\r\n\t#\0\N{BYTE ORDER MARK}N'
    texts = [
        "".join(chars) for size in range(5) for chars in product(alphabet, repeat=size)
    ]
    rows = [(text, text) for text in [None, *texts]]
    exported_df = export_rows(
        inline_table(spark, rows, "first string, last string"), str(tmp_path)
    )
    assert_same_rows(exported_df.collect(), rows)


any_text = st.none() | st.text()
any_long = st.none() | st.integers(-(2**63), 2**63 - 1)
any_row = st.tuples(any_text, any_long, st.none() | st.floats(), any_text)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(rows=st.lists(any_row, min_size=40, max_size=60))
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    df = inline_table(spark, rows, "a string, b long, c double, d string")
    exported_df = export_rows(df, str(tmp_path_factory.mktemp("csv")))
    assert sorted(repr(tuple(row)) for row in exported_df.collect()) == sorted(
        map(repr, rows)
    )


def test_csv_export_overwrites_output_and_supports_external_readers(spark, tmp_path):
    rows = [("a", math.inf), ('say "hi",\r\nback\\', None), ("x" * 100_000, math.nan)]
    df = inline_table(spark, rows, "a string, b double")
    export_rows(df.union(df), str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) > 1

    assert_same_rows(export_rows(df, str(tmp_path), single_file=True).collect(), rows)
    header, *records = read_single_csv(tmp_path)
    assert header == ["a", "b"]
    assert sorted(text for text, _ in records) == sorted(text for text, _ in rows)


def test_output_path_cannot_overwrite_input(spark, tmp_path):
    with pytest.raises(ValueError, match="would replace the input"):
        output_path(spark, f"file:{tmp_path}/report/data", str(tmp_path), "report")
    assert output_path(spark, f"{tmp_path}/reports", str(tmp_path), "report").endswith(
        "/report"
    )


def test_default_output_paths_are_unique_and_under_shared_dir(spark):
    first_path, second_path = (
        output_path(spark, "data", None, "report") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(get_shared_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_spark)


def test_local_mode_defaults_to_temporary_shared_dir():
    local_spark = Mock()
    local_spark.conf.get.return_value = (
        local_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    local_spark.sparkContext.master = "local[2]"
    folder = get_shared_dir(local_spark)
    local_spark.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = f"{tmp_path}/note.json"
    files.create_json(spark, path, {"é": 0.1})
    with pytest.raises(FileExistsError):
        files.create_json(spark, path, {})
    assert files.read_json(spark, path) == {"é": 0.1}


def test_read_numbered_distinguishes_duplicates_at_same_offset_across_files(
    spark, tmp_path
):
    for name in "ab":
        write_parquet(
            f"{PAYMENTS.path(tmp_path)}/{name}.parquet", PAYMENTS, [make_payment()] * 2
        )
    assert PAYMENTS.read_numbered(spark, tmp_path).distinct().count() == 4


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.upsert(
        inline_table(
            spark, [(1, "a"), (None, "b"), (None, "c")], "id int, value string"
        )
    )
    return keyed_table


def test_upserts_preserve_base_files_until_compaction(spark, table):
    snapshot_df = table.read()
    for changes in ([(None, "B"), (5, "e")], [], [(5, "E")]):
        table.upsert(inline_table(spark, changes, "id int, value string"), mark=7)
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    assert (table.version(), table.unused_folders()) == (3, [])

    for _ in range(2):
        assert_same_rows(table.read().collect(), [(1, "a"), (None, "B"), (5, "E")])
        assert table.written_since(2).collect() == [(5, "E")]
        table.compact()
    assert (table.version(), table.mark(), len(table.unused_folders())) == (4, 7, 3)
    assert_same_rows(snapshot_df.collect(), [(1, "a"), (None, "b"), (None, "c")])


def test_failure_before_commit_preserves_previous_version(table, monkeypatch):
    monkeypatch.setattr(files, "create_json", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        table.upsert(table.read().filter("value = 'b'"))
    assert table.read().count() == 3
