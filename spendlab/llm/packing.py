"""Pack tokenized documents into training sequences with minimal padding."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendlab.llm.batches import iter_batches
from spendlab.llm.complements import pack_lengths
from spendlab.llm.tokenizing import broadcast_encoder
from spendlab.operators.joins import get_shuffle_partitions

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)

# A sequence id stores the partition id in its high bits and a counter in this many low bits.
_COUNTER_BITS = 36
# A deliberately low estimate, used only to choose the number of partitions.
_TEXT_BYTES_PER_TOKEN = 2


class _Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    pool_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and pack them into ``capacity``-token sequences.

    Each document ends with ``end_id`` and is split only if it exceeds ``capacity``: the first piece
    holds the remainder and the others are full length. Returns one row per piece: ``doc_id``,
    ``piece``, ``start`` within the document, ``length``, ``ids`` as little-endian 32-bit integers,
    ``sequence_id`` and the ``offset`` in that sequence.

    Documents are partitioned evenly, regardless of id, and packed in pools of about ``pool_tokens``
    to bound memory use. Packing is deterministic for the same input files. A null or empty text
    encodes to just ``end_id``. Every row is packed, including those with null or duplicate ids.
    Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = docs.select(col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools = _iter_piece_pools(
            encoder.value.documents(batches, end_id), capacity, pool_tokens
        )
        sequences = (
            [pool[index] for index in indices]
            for pool in pools
            for indices in pack_lengths([len(piece.ids) for piece in pool], capacity)
        )
        first_id = TaskContext.get().partitionId() << _COUNTER_BITS
        return iter_batches(_iter_piece_rows(sequences, first_id), _PIECE_SCHEMA)

    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_pools = math.ceil(text_bytes / (pool_tokens * _TEXT_BYTES_PER_TOKEN))
    repartitioned = texts.repartition(
        min(n_pools, get_shuffle_partitions(docs.sparkSession))
    )
    # Sorting keeps packing deterministic across task retries and mixes the lengths in each pool.
    sorted_texts = repartitioned.sortWithinPartitions(
        xxhash64("doc_id"), "doc_id", "text"
    )
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "placed"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("placed.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("placed.doc_id").alias("doc_ids"),
            col("placed.offset").alias("offsets"),
        )
    )


def _iter_piece_pools(
    documents: Iterable[tuple[int | None, np.ndarray]], capacity: int, pool_tokens: int
) -> Iterator[list[_Piece]]:
    pool, buffered_tokens = [], 0
    for doc_id, ids in documents:
        ends = reversed(range(len(ids), 0, -capacity))
        for index, (start, end) in enumerate(pairwise([0, *ends])):
            pool.append(_Piece(doc_id, index, start, ids[start:end]))
        buffered_tokens += len(ids)
        if buffered_tokens >= pool_tokens:
            yield pool
            pool, buffered_tokens = [], 0
    if pool:
        yield pool


def _iter_piece_rows(
    sequences: Iterable[list[_Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for doc_id, index, start, ids in pieces:
            yield doc_id, index, start, len(ids), ids.astype(
                "<u4"
            ).tobytes(), sequence_id, offset
            offset += len(ids)
