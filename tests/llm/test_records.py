"""Test binary token records: exact round trips, random access and corruption detection."""

import shutil
import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException

from spendlab.llm.records import (
    Shard,
    to_arrow_uri,
    serialize_record,
    read_records,
    deserialize_record,
    write_records,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose
from tests.support import setting

ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -5),
    *((n**5, prose(n, 40)) for n in range(200, 2, -1)),
    *[(50, "the same row again and again")] * 100,
    *((50, "the same id"), (None, "no id"), (None, None), (77, prose("long", 30_000))),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "a set"
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_records(documents(spark, ROWS), str(path), end_id=2, shard_bytes=2000)
    return path


@pytest.fixture(scope="module")
def records(spark, folder):
    return sorted(read_records(spark, str(folder)).collect(), key=lambda row: row.start)


def test_round_trip_preserves_rows_and_sorts_by_doc_id(records, plain_ids):
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in records
    )
    assert actual == Counter((doc_id, *plain_ids(text), 2) for doc_id, text in ROWS)
    doc_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in records] == [None, None, *doc_ids]
    *offsets, _ = accumulate((row.n_tokens for row in records), initial=0)
    assert [row.start for row in records] == offsets


def test_shuffled_read_is_deterministic_and_preserves_records(spark, folder, records):
    first, same_seed, other_seed = (
        read_records(spark, str(folder), seed).collect() for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert sorted(first, key=lambda row: row.start) == records


def test_shards_sort_by_filename_and_support_random_access_without_spark(
    folder, records
):
    doc_ids = []
    for path in sorted(folder.glob("shards/*.rec")):
        with Shard(str(path.with_suffix(""))) as shard:
            doc_ids += [doc_id for doc_id, _ in shard.read(range(len(shard))[::-1])][
                ::-1
            ]
    assert doc_ids == [row.doc_id for row in records]


def test_to_arrow_uri_rewrites_only_hadoop_s3_schemes():
    assert to_arrow_uri("s3a://bucket/a%20set") == "s3://bucket/a%20set"
    for uri in ("hdfs://host/s3a://x", "gs://bucket/x", "/data/s3a"):
        assert to_arrow_uri(uri) == uri


def test_serialized_record_matches_documented_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", -3, 1, 2, 500, 2)
    assert serialize_record(-3, np.array([500, 2])) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)
    assert deserialize_record(serialize_record(0, np.array([70_000, 2])))[
        1
    ].tolist() == [70_000, 2]


def test_detects_truncation_or_bit_flip_at_any_offset():
    record = serialize_record(1, np.arange(5))
    for i in range(len(record)):
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 4]) + record[i + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                deserialize_record(corrupted)


def test_read_ignores_orphan_files_but_fails_on_corrupt_shard(spark, folder, tmp_path):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    shard_path = next(copy_dir.glob("shards/*.rec"))
    shard_path.with_name("000000-0000-lost.rec").write_bytes(b"half a rec")
    assert read_records(spark, str(copy_dir)).count() == len(ROWS)

    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_records(spark, str(copy_dir)).collect()


def test_empty_dataset_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    write_records(documents(spark, []), str(tmp_path))
    assert read_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_records(documents(spark, ROWS), str(tmp_path))
