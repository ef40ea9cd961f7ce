"""Synthetic documents for testing the corpus operators."""

import random
import re

from pyspark.sql.functions import lit

from tallypoint.runtime.workspace import create_local_table

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = [
    "_spare",
    "_SPARE_",
    "tag",
    "row",
    "bucket",
    "words",
    "start",
    "rank",
    "content",
    "label",
    "node",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "one",
    "ÉCOLE école İ x 😀 \x00 \x1c",
    "same " * 300,
]


def documents(spark, rows, num_partitions=3):
    """Create a ``doc_id, text`` DataFrame from pairs, or from texts with sequential ids starting at 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_table(spark, pairs, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df):
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(result):
    table = result.toArrow()
    assert {
        value for name in CLASHING_COLUMNS for value in table[name].to_pylist()
    } == {"extra"}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng, num_words, vocabulary=400):
    """Generate random words of varying length, some with non-ASCII characters."""
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return [
        f"w{'é' * (word_id % 3)}{'x' * (word_id % 37)}{word_id}" for word_id in word_ids
    ]


def apply_random_edits(rng, words, num_edits):
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def assign_shuffled_ids(texts, seed=0):
    """Pair the texts with unique, shuffled ids, including negative and very large values."""
    ids = [(index - 5) * 2**40 + index for index in range(len(texts))]
    random.Random(seed).shuffle(ids)
    return list(zip(ids, texts))
