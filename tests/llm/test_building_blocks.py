"""Tests for word hashing and packed shuffles."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallypoint.llm.exchange import OCCURRENCE_DTYPE, shared_occurrences, to_records
from tallypoint.llm.words import Words
from tallypoint.runtime.workspace import create_local_table
from tests.llm.corpus import split_words
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "\x00", "é", " ", "\n", "\r", "\x1c", "a" * 8, "a" * 31]
)


@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6
    ),
    st.integers(1, 5),
)
def test_ngram_hashes_match_iff_words_match(texts, width):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    rows, hashes = words.ngrams(words.hashes(), width)
    tokenized = [split_words(text) for text in texts]
    expected = [
        (row, tuple(tokens[start : start + width]))
        for row, tokens in enumerate(tokenized)
        for start in range(len(tokens) - width + 1)
    ]
    assert rows.tolist() == [row for row, _ in expected]
    ngrams = [ngram for _, ngram in expected]
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@pytest.mark.parametrize("later_only", [False, True])
def test_shared_occurrences_handles_hot_key(spark, limits, configure, later_only):
    limits(group_rows=10)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rng = random.Random(1)
    rows = [
        (7 if slot % 3 == 0 else rng.randrange(3000), slot, rng.randrange(-99, 99))
        for slot in range(3000)
    ]

    def emit_records(batches):
        for batch in batches:
            yield to_records(
                OCCURRENCE_DTYPE,
                **{name: batch[name].to_numpy() for name in OCCURRENCE_DTYPE.names}
            )

    def extract_slots(occurrences):
        return pa.table({"slot": np.array(occurrences["slot"])})

    df = create_local_table(
        spark, rows, "key bigint, slot bigint, owner bigint"
    ).repartition(4)
    actual = shared_occurrences(
        df,
        emit_records,
        extract_slots,
        "slot bigint",
        records=3000,
        sweeps=2,
        later_only=later_only,
    )
    owners_by_key = {
        key: {owner for row_key, _, owner in rows if row_key == key}
        for key in {row[0] for row in rows}
    }
    expected = [
        (slot,)
        for key, slot, owner in rows
        if (owner if later_only else max(owners_by_key[key])) > min(owners_by_key[key])
    ]
    assert collect_sorted_rows(actual.frame) == expected
