"""Tests for local-search bin packing and for packing documents into sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.bins import pack_best_fit, pack_lengths, consolidate_bins
from tablewright.llm.encoding import Encoder, get_tokenizer_path
from tablewright.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tablewright.llm.queries import packed_sequences, read_table
from tests.llm.corpus import collect_multiset, frame, make_edge_case_rows, prose
from tests.llm.test_token_files import BYTE_BPE, reference_token_ids


def reference_chunks(doc_id, text, capacity):
    ids = reference_token_ids(text, BYTE_BPE)
    bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
    spans = enumerate(zip(bounds, bounds[1:]))
    return [
        (doc_id, n, start, stop - start, np.array(ids[start:stop], "<u4").tobytes())
        for n, (start, stop) in spans
    ]


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and end <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_reaches_local_maximum_of_squared_loads(lengths):
    initial_bins = pack_best_fit(lengths, 30)
    bins = consolidate_bins(initial_bins, 30)
    assert sorted(sum(bins, [])) == sorted(lengths) and len(bins) <= len(initial_bins)
    assert all(0 < sum(items) <= 30 for items in bins)
    for fuller, emptier in (
        pair for pair in permutations(bins, 2) if sum(pair[0]) >= sum(pair[1])
    ):
        for n_removed, n_added in ((0, 1), (1, 1), (2, 1), (1, 2)):
            gains = (
                sum(b) - sum(a)
                for a in combinations(fuller, n_removed)
                for b in combinations(emptier, n_added)
            )
            assert not any(0 < gain <= 30 - sum(fuller) for gain in gains)


def test_local_search_uses_fewer_bins_than_best_fit():
    rng = random.Random(1)
    lengths = [rng.randint(200, 500) for _ in range(3000)]
    best_fit_bins = pack_best_fit(sorted(lengths, reverse=True), 1024)
    lower_bound = math.ceil(sum(lengths) / 1024)
    assert (
        len(pack_lengths(lengths, 1024)) - lower_bound
        < (len(best_fit_bins) - lower_bound) / 2
    )


def test_chunks_and_packs_edge_case_rows_across_tasks(spark):
    rows = [*make_edge_case_rows(), *((n, prose(n, n), None) for n in range(150))]
    chunks = chunk_documents(
        frame(spark, rows), Encoder(get_tokenizer_path(BYTE_BPE), 2), 64
    )
    packed = pack_chunks(chunks, 64, pieces_per_task=40).cache()
    expected = [
        chunk
        for doc_id, text, _ in rows
        for chunk in reference_chunks(doc_id, text, 64)
    ]
    assert collect_multiset(
        packed, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected)
    n_sequences = validate_and_count_sequences(packed.collect(), 64)
    assert n_sequences <= sum(chunk[3] for chunk in expected) / 64 + 8

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert len(sequences) == n_sequences
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )


def test_leaves_invalid_lengths_unassigned_and_preserves_extra_columns(spark):
    packed = pack_chunks(
        frame(spark, [(None,), (0,), (9,), (8,), (4,), (4,)], "length int"), 8
    ).cache()
    assert collect_multiset(
        packed.where("sequence_id IS NULL"), "length", "offset"
    ).keys() == {(None, None), (0, None), (9, None)}
    assert validate_and_count_sequences(packed.dropna().collect(), 8) == 2
    assert collect_multiset(packed, "number", "row") == {("extra", "extra"): 6}


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_chunks(
            chunk_documents(
                frame(spark, []), Encoder(get_tokenizer_path(BYTE_BPE), 2), 8
            ),
            8,
        ).collect()
        == []
    )


def test_sample_packing_is_near_optimal(spark, sample_root):
    sf_dir = str(sample_root / "sf0.01")
    documents = read_table(spark, sf_dir, "documents").collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for row in documents
        for chunk in reference_chunks(row.doc_id, row.text, 1024)
    ]
    rows = packed_sequences(spark, sf_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        validate_and_count_sequences(rows, 1024)
        <= 1.005 * sum(row.length for row in rows) / 1024
    )
