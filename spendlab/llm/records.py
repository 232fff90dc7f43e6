"""Store token ids as length-delimited, checksummed records, with an index for random access.

A dataset is a directory. All numbers are little-endian.

``shards/<name>.rec``
    Records, each framed as: payload length (8 bytes), masked checksum of that length (4),
    payload, masked checksum of the payload (4). A payload is the document id (8 bytes, signed),
    a non-null flag for the id (1), the bytes per token id (1), and the token ids. Checksums are
    zlib's CRC-32, rotated and offset so that data with embedded checksums is still protected.
``shards/<name>.idx``
    The byte offset (8) and token offset (8) of each record and of the end of the file.
``manifest/``
    A Parquet table of the shards in order. Each task attempt writes to unique file names, and
    Spark commits the manifest last, so readers never see files from a failed attempt.
"""

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from spendlab.llm.batches import lengths_to_offsets, iter_rows
from spendlab.llm.tokenizing import broadcast_encoder
from spendlab.operators.joins import get_shuffle_partitions
from spendlab.sources import files

_LENGTH, _CHECKSUM, _HEAD = "<Q", "<I", "<q?B"
_LENGTH_BYTES, _CHECKSUM_BYTES, _HEAD_BYTES = map(
    struct.calcsize, (_LENGTH, _CHECKSUM, _HEAD)
)
# The constant added when masking a checksum, as in the LevelDB log format.
_MASK_DELTA = 0xA282EAD8

_BUFFER_BYTES = 1 << 20
_TOKENS_PER_BATCH = 1 << 20

_MANIFEST_SCHEMA = "task long, part long, name string, n_records long, n_tokens long"
_RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_records(
    docs: DataFrame,
    path: str,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    shard_bytes: int = 1 << 28,
) -> None:
    """Tokenize documents (``doc_id``, ``text``) and write a new dataset in ascending id order.

    Each record is a full document followed by ``end_id``; a null or empty text encodes to just
    ``end_id``. Every row is written: null ids sort first, and duplicate ids are ordered by text
    hash. Other columns are ignored, and empty input produces an empty dataset. A shard rolls over
    once it reaches ``shard_bytes``. ``path`` must be on a file system that PyArrow supports.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    shard_dir = files.to_uri(spark, f"{path}/shards")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        documents = encoder.value.documents(batches, end_id)
        for part, first_doc in enumerate(documents):
            name = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}"
            counts = _write_shard(
                f"{shard_dir}/{name}", chain([first_doc], documents), shard_bytes
            )
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "part": part, "name": name, **counts}]
            )

    # The last key acts as a salt, so even identical rows can be spread across partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_docs = docs.select(
        "text", col("doc_id").cast("long"), xxhash64("text"), spark_partition_id()
    ).toDF("text", *sort_keys)
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read a dataset, verifying every checksum and raising an error on a corrupt record.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` as
    little-endian 32-bit integers. If ``shuffle_seed`` is set, each shard's records are read in
    random order.
    """
    shard_dir = files.to_uri(spark, f"{path}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in iter_rows(batches):
            with Shard(f"{shard_dir}/{entry['name']}") as shard:
                indices = np.arange(len(shard))
                if shuffle_seed is not None:
                    np.random.default_rng([shuffle_seed, entry["start"]]).shuffle(
                        indices
                    )
                yield from _read_record_batches(shard, indices, entry["start"])

    # The unpartitioned window is cheap because the manifest has only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("task", "part")) - col("n_tokens")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    shards = manifest.select("name", start.alias("start")).repartition(
        get_shuffle_partitions(spark)
    )
    return shards.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


class Shard:
    """A random-access reader for a shard, given its path or URI without the file extension."""

    def __init__(self, location: str):
        fs, stem = FileSystem.from_uri(to_arrow_uri(location))
        with fs.open_input_stream(f"{stem}.idx") as index_file:
            entries = np.frombuffer(index_file.read(), "<i8").reshape(-1, 2)
        self.offsets, self.token_bounds = entries.T
        self._file = fs.open_input_file(f"{stem}.rec")

    def __enter__(self) -> "Shard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def read(self, indices: Iterable[int]) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each requested record's document id and token ids, coalescing consecutive reads."""
        for _, group in groupby(enumerate(indices), lambda pair: pair[1] - pair[0]):
            run = [i for _, i in group]
            start, end = self.offsets[[run[0], run[-1] + 1]].tolist()
            data = self._file.read_at(end - start, start)
            for i in run:
                yield deserialize_record(
                    data[self.offsets[i] - start : self.offsets[i + 1] - start]
                )


def serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one record, using two bytes per token id if they all fit and four otherwise."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload_header = struct.pack(_HEAD, doc_id or 0, doc_id is not None, width)
    payload = payload_header + ids.astype(f"<u{width}").tobytes()
    return _build_record_header(payload) + payload + masked_checksum(payload)


def deserialize_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Verify a record's length and checksums, and return its document id and token ids."""
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if not (
        record.startswith(_build_record_header(payload))
        and record.endswith(masked_checksum(payload))
    ):
        raise ValueError("damaged record: its length or a checksum is wrong")
    doc_id, has_id, width = struct.unpack_from(_HEAD, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_HEAD_BYTES
    )


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 of ``data``, rotated right by 15 bits and offset by ``_MASK_DELTA``."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def to_arrow_uri(location: str) -> str:
    """Rewrite Hadoop's ``s3a`` and ``s3n`` URI schemes to the ``s3`` scheme PyArrow requires."""
    return re.sub(r"^s3[an]://", "s3://", location)


def _build_record_header(payload: bytes) -> bytes:
    length = struct.pack(_LENGTH, len(payload))
    return length + masked_checksum(length)


def _write_shard(
    location: str, documents: Iterator[tuple[int | None, np.ndarray]], shard_bytes: int
) -> dict[str, int]:
    """Write documents until the shard is full, leaving the rest of the iterator unconsumed."""
    fs, stem = FileSystem.from_uri(to_arrow_uri(location))
    fs.create_dir(stem.rpartition("/")[0])
    entries = array("q", [0, 0])
    n_bytes = 0
    n_tokens = 0
    with fs.open_output_stream(f"{stem}.rec", buffer_size=_BUFFER_BYTES) as record_file:
        for doc_id, ids in documents:
            n_bytes += record_file.write(serialize_record(doc_id, ids))
            n_tokens += len(ids)
            entries.extend([n_bytes, n_tokens])
            if n_bytes >= shard_bytes:
                break
    with fs.open_output_stream(f"{stem}.idx") as index_file:
        index_file.write(np.array(entries, "<i8").tobytes())
    return {"n_records": len(entries) // 2 - 1, "n_tokens": n_tokens}


def _read_record_batches(
    shard: Shard, indices: np.ndarray, start: int
) -> Iterator[pa.RecordBatch]:
    batch_ids = (
        lengths_to_offsets(np.diff(shard.token_bounds)[indices])[:-1]
        // _TOKENS_PER_BATCH
    )
    for batch_indices in np.split(indices, 1 + np.flatnonzero(np.diff(batch_ids))):
        doc_ids, tokens = zip(*shard.read(batch_indices.tolist()))
        packed = [ids.astype("<u4").tobytes() for ids in tokens]
        columns = [
            doc_ids,
            start + shard.token_bounds[batch_indices],
            list(map(len, tokens)),
            packed,
        ]
        yield pa.record_batch(columns, schema=_RECORD_SCHEMA)
