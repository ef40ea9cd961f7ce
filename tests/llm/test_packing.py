"""Test that token pieces match the reference tokenizer's IDs and are packed densely, each exactly once."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallypoint.errors import InvalidArgument
from tallypoint.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from tallypoint.llm.tokenizing import DistinctWordEncoder, tokenize_documents
from tallypoint.runtime.workspace import create_local_table
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"ast1é😀'.!_ \n\t\x1c\x00\x85\xa0 　́",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, request.param).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), DistinctWordEncoder(tokenizer_json)


def get_sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    return list(sequence_lengths.values())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_distinct_word_encoder_matches_reference_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    ((_, token_ids, end_offsets),) = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        chunk.tolist() for chunk in np.split(token_ids, end_offsets[:-1])
    ] == expected


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 0, 5])


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rng = random.Random(5)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *[" a" * count for count in (62, 63, 64, 127, 128, 100_000)],
    ]
    texts += [
        " ".join(corpus.generate_words(rng, rng.randrange(9))) for _ in range(100)
    ]
    pieces_df = tokenize_documents(
        corpus.with_clashing_columns(documents(spark, texts)), tokenizer_path, 64, 0
    )
    packed_df = pack_pieces(pieces_df, 64, leaf_pieces=300, fan_in=3)
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids in collect_sorted_rows(
            assemble_sequences(packed_df), "sequence_id", "ids"
        )
    }
    assert max(get_sequence_lengths(packed_df)) == 64

    tokens_by_doc = defaultdict(list)
    for doc_id, piece_index, start, length, sequence_id, offset in collect_sorted_rows(
        packed_df.drop("ids")
    ):
        assert start == len(tokens_by_doc[doc_id]) and (
            length == 64 or piece_index == 0 < length
        )
        tokens_by_doc[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_tree_merge_consolidates_partially_filled_sequences(spark):
    rng = random.Random(6)
    rows = [(i, rng.randrange(1, 30)) for i in range(600)]
    pieces_df = create_local_table(spark, rows, "name int, length int")
    packed_df = pack_pieces(pieces_df, 500, leaf_pieces=5, fan_in=200)
    sequence_lengths = get_sequence_lengths(packed_df)
    assert (
        sum(sequence_lengths) == sum(length for _, length in rows)
        and max(sequence_lengths) <= 500
    )
    assert len(sequence_lengths) <= 1.25 * sum(sequence_lengths) / 500
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 500, leaf_pieces=5, fan_in=200)
    ) == collect_sorted_rows(packed_df)


def test_pieces_over_half_capacity_get_separate_sequences(spark):
    packed_df = pack_pieces(
        spark.range(200).selectExpr("id", "6 as length"), 10, leaf_pieces=20, fan_in=4
    )
    assert get_sequence_lengths(packed_df) == [6] * 200


def test_handles_null_ids_duplicate_rows_and_clashing_columns(spark, tokenizer_dir):
    docs_df = documents(spark, [(None, "a"), (1, "a"), (1, "a")])
    pieces_df = corpus.with_clashing_columns(
        tokenize_documents(docs_df, f"{tokenizer_dir}/byte_bpe_50k.json", 4, 0)
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'old' as offset", "1 as fill", "1 as task"), 4
    )
    assert sorted(get_sequence_lengths(packed_df)) == [2, 4] and collect_sorted_rows(
        packed_df, "doc_id"
    ) == [(None,), (1,), (1,)]
    corpus.assert_clashing_columns_preserved(packed_df)


def test_handles_empty_table_and_null_lengths_and_rejects_oversized_pieces(
    spark, tokenizer_dir
):
    assert (
        collect_sorted_rows(
            pack_pieces(
                tokenize_documents(
                    documents(spark, []), f"{tokenizer_dir}/byte_bpe_50k.json", 4, 0
                ),
                4,
            )
        )
        == []
    )
    assert get_sequence_lengths(
        pack_pieces(create_local_table(spark, [(None,), (4,)], "length int"), 4)
    ) == [4]
    with pytest.raises(InvalidArgument, match="between 0 and 4"):
        pack_pieces(create_local_table(spark, [(5,)], "length int"), 4)
