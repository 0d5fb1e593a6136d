"""Tests that sequence packing preserves every document and uses a near-minimal sequence count."""

import math
import zlib
from itertools import combinations, permutations
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm.bins import best_fit_decreasing, improve_by_swaps
from pricetrail.llm.packing import assemble_sequences, split_documents, pack_pieces
from pricetrail.llm.queries import BYTE_TOKENIZER, packed_documents
from pricetrail.llm.tokenizer import resolve_tokenizer_path
from tests.brute_force.values import group_by
from tests.llm.support import (
    documents,
    sort_rows,
    reference_token_ids,
    load_reference_tokenizer,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import create_dataframe, collect_dicts, stored, to_sorted_tuples


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    pieces = []
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(tokenizer, text), 2]
        start = 0
        for piece_index in range(math.ceil(len(token_ids) / capacity)):
            length = (len(token_ids) - start) % capacity or capacity
            token_bytes = np.array(token_ids[start : start + length], "<u4").tobytes()
            pieces.append((doc_id, piece_index, start, length, token_bytes))
            start += length
    return sort_rows(pieces)


def count_gapless_sequences(rows: list[dict], capacity: int) -> int:
    sequences = group_by(rows, lambda row: row["sequence_id"])
    for pieces in sequences.values():
        next_offset = 0
        for piece in sorted(pieces, key=lambda row: row["offset"]):
            assert piece["offset"] == next_offset
            next_offset += piece["length"]
        assert next_offset <= capacity
    return len(sequences)


def test_sample_splits_correctly_and_packs_no_worse_than_best_fit(spark, sample_dir):
    texts = [(row["doc_id"], row["text"]) for row in stored(sample_dir, "documents")]
    rows = collect_dicts(packed_documents(spark, sample_dir))
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(texts, 1024)
    ]
    assert sorted(tuple(row.values())[:5] for row in rows) == expected
    lengths = [row["length"] for row in rows]
    assert count_gapless_sequences(rows, 1024) <= len(
        best_fit_decreasing(lengths, 1024)
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        *edge_case_rows(),
        *((size, " a" * size) for size in (62, 63, 64, 127, 128)),
    ]
    pieces_df = split_documents(
        documents(spark, rows), resolve_tokenizer_path(BYTE_TOKENIZER), 64, 2
    )
    packed_df = pack_pieces(pieces_df, 64, lot_pieces=1000)
    sequences = dict(
        to_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = [
        (*piece, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *piece, length, _, sequence_id, offset in to_sorted_tuples(packed_df)
    ]
    assert sort_rows(actual) == expected_pieces(rows, 64)


def test_skewed_piece_lengths_are_balanced_across_packing_groups(spark):
    lengths = [1] * 6000 + [Random(n).randint(1, 100) for n in range(3000)]
    pieces_df = with_clashing_columns(
        create_dataframe(spark, {"length": "int"}, zip([*lengths, None, 0, 101]))
    )
    rows = collect_dicts(pack_pieces(pieces_df, 100, lot_pieces=1000))
    packed_rows = [row for row in rows if row["sequence_id"] is not None]
    assert (
        len(packed_rows) == len(rows) - 3 == len(lengths)
        and rows[0]["serial"] == "extra"
    )
    assert count_gapless_sequences(packed_rows, 100) <= 1.03 * sum(lengths) / 100
    assert (
        max(
            map(
                len,
                group_by(packed_rows, lambda row: row["sequence_id"] >> 32).values(),
            )
        )
        < 1100
    )


def test_empty_input_produces_no_pieces(spark):
    pieces_df = split_documents(
        documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER), 64, 2
    )
    assert pack_pieces(pieces_df, 64).isEmpty()


def test_swaps_reduce_best_fit_bin_count():
    three_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert sorted(map(sorted, improve_by_swaps(three_bins, 10))) == [[3, 3, 4]] * 2
    rng = Random(0)
    sizes = [rng.randint(200, 500) for _ in range(3000)]
    initial_bins = best_fit_decreasing(sizes, 1024)
    lower_bound = sum(sizes) / 1024
    assert (
        0
        <= len(improve_by_swaps(initial_bins, 1024)) - lower_bound
        <= (len(initial_bins) - lower_bound) / 2
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_swap_search_preserves_items_and_reaches_local_optimum(sizes):
    bins = improve_by_swaps([[size] for size in sizes], 30)
    assert sorted(sum(bins, [])) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )

    def subset_sums(items):
        return {
            sum(subset) for count in range(3) for subset in combinations(items, count)
        }

    for source, target in permutations(bins, 2):
        deltas = {
            outgoing - incoming
            for outgoing in subset_sums(source)
            for incoming in subset_sums(target)
        }
        assert not any(
            delta > 0 and sum(source) < sum(target) + delta <= 30 for delta in deltas
        )
