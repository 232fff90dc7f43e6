"""Tests for sequence packing: each token is packed exactly once, with little unused capacity."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlab.llm.complements import SubsetSumIndex, best_fit, pack_lengths
from spendlab.llm.packing import assemble_sequences, pack_documents
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, chunk_ids, prose

CAPACITY = 64
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((n, prose(n, 1 + n % 23)) for n in range(100, 400)),
    *[(7, "the same row again and again")] * 150,
    *((None, "no id"), (None, None), (900, prose("long", 20_000))),
    # Including the EOS token, the first fills a sequence exactly and the second overflows by one.
    *((901, " a" * (CAPACITY - 1)), (902, " a" * CAPACITY)),
]
LENGTHS = st.lists(st.integers(1, 20), max_size=25)


def ids_of(row):
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


@given(LENGTHS, LENGTHS)
@settings(deadline=None)
def test_index_tracks_reachable_subset_sums_after_removals(remaining, removed):
    index = SubsetSumIndex(remaining + removed, 20)
    for length in removed:
        index.take(length)
    for subset_size in (1, 2, 3):
        expected = {
            total
            for total in map(sum, combinations(remaining, subset_size))
            if total <= 20
        }
        assert set(np.flatnonzero(index.ways[subset_size])) == expected


@given(LENGTHS)
@settings(deadline=None)
def test_every_item_is_packed_once_and_no_bin_overflows(lengths):
    bins = pack_lengths(lengths, 20)
    assert sorted(chain(*bins)) == list(range(len(lengths)))
    assert all(0 < sum(lengths[item] for item in items) <= 20 for items in bins)


@pytest.mark.parametrize(
    ("lengths", "capacity"), [([3, 3, *[2] * 4], 7), ([4, 4, *[3] * 6], 13)]
)
def test_packing_pairs_and_triples_uses_fewer_bins_than_best_fit(lengths, capacity):
    assert (len(pack_lengths(lengths, capacity)), len(best_fit(lengths, capacity))) == (
        2,
        3,
    )


def test_bin_count_is_near_optimal_for_realistic_lengths():
    rng = random.Random(2)
    lengths = [1 + int(rng.lognormvariate(6.5, 0.9)) % 2048 for _ in range(5000)]
    assert len(pack_lengths(lengths, 2048)) <= 1.002 * sum(lengths) / 2048


@pytest.fixture(scope="module")
def packed(spark):
    return pack_documents(
        documents(spark, ROWS), CAPACITY, end_id=9, pool_tokens=20_000
    )


@pytest.fixture(scope="module")
def sequences(packed):
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(packed.collect(), key=lambda row: row.offset):
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    return chunks_by_sequence


def test_documents_are_chunked_only_when_over_capacity(sequences, plain_ids):
    expected = [
        (doc_id, chunk_index, *chunk)
        for doc_id, text in ROWS
        for chunk_index, chunk in enumerate(chunk_ids((*plain_ids(text), 9), CAPACITY))
    ]
    chunks = list(chain(*sequences.values()))
    assert Counter((c.doc_id, c.piece, c.start, ids_of(c)) for c in chunks) == Counter(
        expected
    )
    assert all(chunk.length == len(ids_of(chunk)) for chunk in chunks)


def test_sequences_are_contiguous_and_nearly_full(sequences):
    total_tokens = 0
    for chunks in sequences.values():
        *offsets, sequence_length = accumulate(
            (chunk.length for chunk in chunks), initial=0
        )
        assert [chunk.offset for chunk in chunks] == offsets
        assert sequence_length <= CAPACITY
        total_tokens += sequence_length
    assert len(sequences) <= 1.01 * math.ceil(total_tokens / CAPACITY)


def test_recomputed_packing_assembles_into_same_sequences(packed, sequences):
    assembled = assemble_sequences(packed).collect()
    assert {row.sequence_id: (ids_of(row), row.doc_ids) for row in assembled} == {
        sequence_id: (
            tuple(chain(*map(ids_of, chunks))),
            [chunk.doc_id for chunk in chunks],
        )
        for sequence_id, chunks in sequences.items()
    }


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(documents(spark, [])).collect() == []
