import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmood.llm import queries
from parcelmood.llm.best_two_fit import best_two_fit
from parcelmood.llm.packing import assemble_sequences, pack_documents, pack_pieces
from parcelmood.operators.frames import create_local_frame
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS


def expand_planned_bins(lengths, capacity):
    patterns = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        np.repeat(*zip(*length_counts.items())).tolist()
        for length_counts, num_bins in patterns
        for _ in range(num_bins)
    ]


def pack_bins_naively(lengths, capacity):
    remaining, bins = sorted(lengths), []

    def fill_bin(contents):
        for length in sorted(remaining, reverse=True):
            if sum(contents) + length <= capacity:
                contents.append(length)
                remaining.remove(length)
        return contents

    while remaining:
        *other_items, smallest = contents = fill_bin([])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if smallest < sum(pair) <= capacity - sum(other_items)
        ]
        if other_items and pairs:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            for length in best_pair:
                remaining.remove(length)
            remaining.append(smallest)
            contents = fill_bin([*other_items, *best_pair])
        bins.append(sorted(contents, reverse=True))
    return bins


def expected_pieces(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def build_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    return sequences


def test_swapping_smallest_item_for_pair_saves_a_bin():
    assert expand_planned_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9), min_size=1, max_size=8))
def test_histogram_plan_matches_naive_bin_packing(counts):
    lengths = [length for length, count in counts.items() for _ in range(count)]
    assert expand_planned_bins(lengths, 24) == pack_bins_naively(lengths, 24)


def test_plan_stays_compact_for_billions_of_pieces():
    histogram = np.append(0, np.random.default_rng(0).integers(10**8, size=512))
    patterns = list(best_two_fit(histogram))
    assert len(patterns) < 4 * 512
    assert (
        sum(
            sum(length_counts.values()) * num_bins
            for length_counts, num_bins in patterns
        )
        == histogram.sum()
    )


def test_packed_pieces_fill_sequences_to_near_capacity(
    spark, tiny_tables, given_documents, tokenizer
):
    packed_rows = queries.packed_pieces(spark, tiny_tables).collect()
    expected = expected_pieces(
        [(row["doc_id"], row["text"]) for row in given_documents], tokenizer, 2048
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    assert (
        len(build_sequences(packed_rows, 2048))
        <= 1 + 1.02 * sum(row.length for row in packed_rows) / 2048
    )


def test_packs_edge_case_documents_without_losing_tokens(
    odd_documents, tokenizer, many_tasks
):
    packed_df = pack_documents(odd_documents, end_id=0, capacity=300)
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        expected_pieces([row[:2] for row in EDGE_CASE_DOCUMENTS], tokenizer, 300),
    )
    expected_sequences = {
        sequence_id: b"".join(row.ids for row in rows)
        for sequence_id, rows in build_sequences(packed_rows, 300).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_packing_is_independent_of_partitioning(spark, many_tasks):
    rows = [(n, 0, 7 if n % 3 else n % 19 + 1) for n in range(900)]
    pieces_df = create_local_frame(spark, rows, "doc_id long, piece int, length long")
    packed_rows = pack_pieces(pieces_df.repartition(5), 20).collect()
    assert len(build_sequences(packed_rows, 20)) == len(
        expand_planned_bins([row[2] for row in rows], 20)
    )
    assert_same_rows(pack_pieces(pieces_df.coalesce(1), 20).collect(), packed_rows)


def test_empty_input_returns_no_pieces(no_documents):
    assert pack_documents(no_documents, end_id=0).collect() == []


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_local_frame(
                spark, [(1, 0, 21), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            20,
        )
