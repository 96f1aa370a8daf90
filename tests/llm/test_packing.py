"""Tests for sequence packing: comparison with sequential best-fit decreasing, and document reconstruction."""

import random
from bisect import bisect_left, insort
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from certloom.llm.packing import assemble_sequences, split_into_pieces, pack_best_fit
from certloom.llm.queries import BYTE_TOKENIZER
from certloom.llm.tokenizing import read_tokenizer
from tests.builders import make_df, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    encode_with_tokenizers,
    make_edge_case_rows,
    pack_token_ids,
    add_conflicting_columns,
)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(layout_df, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        layout_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


def test_packing_skewed_lengths_is_close_to_sequential_best_fit(spark, as_if_huge):
    rng = random.Random(4)
    lengths = [min(int(rng.lognormvariate(3, 0.8)) + 1, 100) for _ in range(2000)] + [
        17
    ] * 1000
    layout_df = pack_best_fit(
        make_df(spark, "number int, length int", list(enumerate(lengths))), 100
    )
    assert collect_sorted_rows(layout_df, "number", "length") == list(
        enumerate(lengths)
    )
    assert count_sequences(layout_df, 100) <= 1.01 * best_fit_decreasing(lengths, 100)


def test_places_pieces_by_best_fit_and_preserves_columns(spark):
    rows = [(length, -1) for length in (12, 14, 17, 20, 3, 6, 6)]
    pieces_df = add_conflicting_columns(make_df(spark, "length int, offset int", rows))
    layout_df = pack_best_fit(pieces_df, 20)
    assert collect_sorted_rows(layout_df, "length", "offset") == [
        (3, 17),
        (6, 12),
        (6, 14),
        (12, 0),
        (14, 0),
        (17, 0),
        (20, 0),
    ]
    assert sorted(layout_df.columns) == sorted([*pieces_df.columns, "sequence_id"])


def test_splits_only_long_documents_and_preserves_all_tokens(spark):
    rows = make_edge_case_rows()
    capacity = 256
    expected = []
    for doc_id, text in rows:
        ids = encode_with_tokenizers(BYTE_TOKENIZER, text) + [0]
        end_offsets = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    pack_token_ids(ids[start:end]),
                )
            )
    layout_df = pack_best_fit(
        split_into_pieces(
            make_documents_df(spark, rows), read_tokenizer(BYTE_TOKENIZER), capacity
        ),
        capacity,
    )
    assert collect_sorted_rows(layout_df.drop("sequence_id", "offset")) == sort_rows(
        expected
    )

    sequences = dict(
        collect_sorted_rows(assemble_sequences(layout_df), "sequence_id", "ids")
    )
    assert len(sequences) == count_sequences(layout_df, capacity)
    for sequence_id, offset, ids in collect_sorted_rows(
        layout_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id].startswith(ids, 4 * offset)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(PySparkException, match="from 1 to 10"):
        pack_best_fit(make_df(spark, "length int", [(5,), (length,)]), 10)


def test_empty_input_returns_no_sequences(spark):
    assert (
        collect_sorted_rows(
            pack_best_fit(
                split_into_pieces(
                    make_documents_df(spark, []), read_tokenizer(BYTE_TOKENIZER)
                )
            )
        )
        == []
    )
