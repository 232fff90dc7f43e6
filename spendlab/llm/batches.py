"""Conversions between Arrow batches and flat NumPy arrays within a task.

Variable-length rows are stored as a flat array plus ``offsets``: row i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 20x the memory of the input text.
SLICE_BYTES = 1 << 19
_PYTHON_BATCH_ROWS = 128


def bounded_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each under ``max_bytes`` excluding its last one."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = lengths_to_offsets(sizes)[:-1] // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as Python dicts, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _PYTHON_BATCH_ROWS):
            yield from batch.slice(start, _PYTHON_BATCH_ROWS).to_pylist()


def iter_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into small Arrow record batches."""
    while chunk := list(islice(rows, _PYTHON_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand spans into a flat array of the indices they cover, in span order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_rows(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split a flat array into one view per row."""
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def list_column_to_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert a list column without nulls to one NumPy array per row."""
    lengths = pc.list_value_length(column).to_numpy()
    return split_rows(pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths))
