"""Test best-fit packing against a quadratic reference implementation."""

from collections import defaultdict
from random import Random

import pytest

from salesmill.llm.packing import OpenBins, assemble_sequences, pack
from tests.llm.brute_force import best_fit_decreasing, encode_uint32
from tests.support import make_df, collect_sorted

CAPACITY = 64


@pytest.fixture
def documents():
    rng = Random(1)
    sizes = [
        0,
        CAPACITY,
        CAPACITY + 1,
        3 * CAPACITY,
        *(rng.randint(1, 150) for _ in range(1500)),
    ]
    return {
        i: encode_uint32(rng.choices(range(2**32), k=size))
        for i, size in enumerate(sizes)
    }


def pack_documents(spark, documents, **options):
    docs_df = make_df(
        spark, "doc_id long, ids binary", [*documents.items(), (-1, None)]
    )
    return pack(docs_df.coalesce(2), CAPACITY, **options)


@pytest.mark.parametrize("capacity", [1, 7, 8, 100])
def test_open_bins_returns_best_fit_bin(capacity):
    rng = Random(capacity)
    bins = OpenBins(capacity)
    free_space = {}
    for bin_id in range(500):
        size = rng.randint(1, capacity)
        best_fit = min(
            (space for space in free_space.values() if space >= size), default=None
        )
        bin_id, space = bins.take_tightest(size) or (bin_id, None)
        assert space == best_fit == free_space.get(bin_id)
        free_space[bin_id] = (space or capacity) - size
        bins.put(bin_id, free_space[bin_id])


def test_single_shard_packing_matches_best_fit_decreasing(spark, documents):
    free_space = defaultdict(lambda: CAPACITY)
    lengths = []
    for sequence_id, length in collect_sorted(
        pack_documents(spark, documents), "sequence_id", "length"
    ):
        free_space[sequence_id] -= length
        lengths.append(length)
    assert sorted(free_space.values()) == best_fit_decreasing(lengths, CAPACITY)


def test_sharded_packing_preserves_documents_with_few_extra_sequences(spark, documents):
    packed_df = pack_documents(spark, documents, pieces_per_shard=400)
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    pieces = collect_sorted(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    )
    restored = dict.fromkeys(documents, b"")
    for doc_id, _, sequence_id, offset, length in pieces:
        restored[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    assert restored == documents
    assert sum(map(len, sequences.values())) == sum(map(len, documents.values()))
    assert max(map(len, sequences.values())) == 4 * CAPACITY
    assert (
        len(sequences)
        <= len(best_fit_decreasing([row[-1] for row in pieces], CAPACITY)) + 4
    )
