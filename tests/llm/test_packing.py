from __future__ import annotations

import math
import random
from itertools import combinations, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32, lit

from quartercast.llm.bin_search import best_fit_decreasing, improve_by_swaps
from quartercast.llm.packing import pack_pieces, assemble_sequences
from quartercast.llm.tokenizing import tokenize_and_chunk
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm import plain
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_sentence,
    with_passthrough_columns,
)

EDGE_CASE_TEXTS = [
    "It's  DONE.\n\n'll 12 3",
    "e ́ é ΟΔΟΣ İ \x1c\x85　 x",
    "a<|endoftext|>b",
    "a " * 15,
    "a " * 16,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS]
    tokenizer_path = plain.get_tokenizer_path(name)
    pieces_df = tokenize_and_chunk(
        documents(spark, rows), tokenizer_path, end_id=1, max_tokens=16
    )
    assert_rows(
        pieces_df.withColumn("ids", crc32("ids")),
        plain.token_pieces(rows, tokenizer_path, 16),
    )


def test_word_level_fast_paths_preserve_token_ids(spark):
    rng = random.Random(0)
    tokenizer_path = plain.get_tokenizer_path()
    alphabet = [
        *map(chr, range(1, 400)),
        *"abJİéß  .,!'#<|\u0301\u030c" * 40,
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [(doc_id, "".join(rng.choices(alphabet, k=200))) for doc_id in range(500)]
    pieces_df = tokenize_and_chunk(documents(spark, rows), tokenizer_path, end_id=1)
    assert_rows(
        pieces_df.withColumn("ids", crc32("ids")),
        plain.token_pieces(rows, tokenizer_path),
    )


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ([[7], [3]], [[3, 7]]),
        ([[6, 3], [4, 4]], [[3, 4], [4, 6]]),
        ([[5, 2, 2], [5]], [[2, 2], [5, 5]]),
        ([[4, 4], [3, 3, 3], [3]], [[3, 3, 4], [3, 3, 4]]),
    ],
    ids=["move", "one_for_one", "two_for_one", "until_a_bin_is_empty"],
)
def test_local_search_applies_each_swap_type(before, after):
    lengths = [length for bin_lengths in before for length in bin_lengths]
    item_ids = iter(range(99))
    bins = improve_by_swaps(
        [[next(item_ids) for _ in bin_lengths] for bin_lengths in before], lengths, 10
    )
    assert sorted(sorted(lengths[item] for item in items) for items in bins) == after


def subset_sums_up_to_two(lengths: list[int]) -> set[int]:
    return {sum(subset) for size in range(3) for subset in combinations(lengths, size)}


@settings(deadline=None)
@given(st.lists(st.integers(0, 50), max_size=30))
def test_local_search_preserves_items_and_reaches_local_maximum_of_squared_fill(
    lengths,
):
    initial_bins = best_fit_decreasing(lengths, 50)
    bins = improve_by_swaps(initial_bins, lengths, 50)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert len(bins) <= len(initial_bins)
    lengths_by_bin = [[lengths[item] for item in items] for items in bins]
    assert all(sum(bin_lengths) <= 50 for bin_lengths in lengths_by_bin)
    for target_bin, source_bin in permutations(lengths_by_bin, 2):
        outgoing_sums, incoming_sums = subset_sums_up_to_two(
            target_bin
        ), subset_sums_up_to_two(source_bin)
        gains = {
            incoming - outgoing
            for incoming in incoming_sums
            for outgoing in outgoing_sums
        }
        assert sum(target_bin) < sum(source_bin) or not any(
            0 < gain <= 50 - sum(target_bin) for gain in gains
        )


def test_cross_shard_swaps_outperform_global_best_fit(spark):
    rng = random.Random(0)
    lengths = [rng.randint(200, 450) for _ in range(3000)]
    pieces_df = create_df(spark, enumerate(lengths), "doc_id long, length int")
    packed_rows = pack_pieces(pieces_df, capacity=1000, shard_pieces=300).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(3000))
    sequence_count = plain.count_sequences(packed_rows, 1000)
    assert sequence_count < len(best_fit_decreasing(lengths, 1000))
    assert sequence_count <= 1.03 * math.ceil(sum(lengths) / 1000)


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    rows = [(doc_id, 1 + doc_id * 7 % 6) for doc_id in range(300)]
    first_df, second_df = (
        pack_pieces(
            create_df(spark, ordered_rows, "doc_id long, length int").repartition(
                num_partitions
            ),
            capacity=20,
            shard_pieces=100,
        )
        for ordered_rows, num_partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_handles_duplicate_rows_null_lengths_and_passthrough_columns(spark):
    rows = [*[(1, 5)] * 200, (None, None), (None, 10), (2, 0)]
    pieces_df = with_passthrough_columns(
        create_df(spark, rows, "doc_id long, length long")
    ).withColumn("offset", lit("old"))
    packed_rows = pack_pieces(pieces_df, capacity=10, shard_pieces=30).collect()
    assert (len(packed_rows), plain.count_sequences(packed_rows, 10)) == (203, 101)
    assert all(packed_rows[0][name] == "mine" for name in PASSTHROUGH_COLUMNS)
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(pieces_df, capacity=9)


def test_documents_round_trip_through_packed_sequences(spark):
    docs_df = documents(
        spark, [(seed, make_sentence(seed, 1 + seed)) for seed in range(40)]
    )
    pieces_df = tokenize_and_chunk(
        docs_df, plain.get_tokenizer_path(), end_id=1, max_tokens=64
    )
    restored_ids = {
        (piece.doc_id, piece.piece): row.ids[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        for row in assemble_sequences(pack_pieces(pieces_df, capacity=64)).collect()
        for piece in row.pieces
    }
    assert restored_ids == {
        (row.doc_id, row.piece): row.ids for row in pieces_df.collect()
    }


def test_handles_empty_table(spark):
    assert (
        assemble_sequences(
            pack_pieces(
                tokenize_and_chunk(
                    documents(spark, []), plain.get_tokenizer_path(), end_id=1
                )
            )
        ).collect()
        == []
    )


def test_swaps_between_equally_full_bins_are_tried_in_both_directions():
    lengths = [46, 2, 30, 13, 5]
    for initial_bins in permutations([[0, 1], [2, 3, 4]]):
        bins = improve_by_swaps(initial_bins, lengths, 50)
        assert sorted(sum(lengths[item] for item in items) for items in bins) == [
            46,
            50,
        ]
