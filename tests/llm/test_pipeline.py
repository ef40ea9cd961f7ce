"""Test that each pipeline stage removes only the cases injected for it. All texts are synthetic."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallypoint.llm.queries import SCHEMAS, TOKENIZER_FILE, read_corpus_table
from tallypoint.runtime.workspace import StagedTable, create_local_table
from tallypoint.sources.tables import table_path
from tests.llm import corpus
from tests.support import collect_sorted_rows

TOXIC = range(100, 130)
COPY = 200
REWRAPPED = 201
QUOTING = 202
FOOTED = 203


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus and return its data directory and the expected cleaned texts."""
    rng = random.Random(8)
    data_dir = str(tmp_path_factory.mktemp("corpus"))

    def generate_text(num_words=60):
        return " ".join(corpus.generate_words(rng, num_words))

    question = generate_text(20)
    clean_texts = {doc_id: generate_text() for doc_id in range(90)} | {
        90: None,
        91: "",
        FOOTED: generate_text(),
    }
    texts = clean_texts | {doc_id: f"{generate_text()} snarkwit" for doc_id in TOXIC}
    texts |= {
        COPY: clean_texts[1],
        REWRAPPED: clean_texts[2].replace(" ", "\n", 2),
        QUOTING: f"{generate_text()} {question}",
    }
    texts[FOOTED] += f"\n{clean_texts[3]} extra"
    tables = {
        "documents": [
            (doc_id, text, None, "made up", text and len(text) or None)
            for doc_id, text in texts.items()
        ],
        "labels": [(doc_id, None, int(doc_id in TOXIC)) for doc_id in texts],
        "benchmark": [(1, question)],
    }
    for table_name, rows in tables.items():
        create_local_table(spark, rows, SCHEMAS[table_name]).coalesce(2).write.parquet(
            table_path(data_dir, table_name)
        )
    return data_dir, clean_texts


def test_each_stage_drops_expected_rows_and_preserves_edge_case_rows_and_columns(
    spark, planted
):
    data_dir, clean_texts = planted
    docs_df = read_corpus_table(spark, data_dir, "documents")
    null_id_df = create_local_table(
        spark, [(None, "a row without an id", None, None, None)], SCHEMAS["documents"]
    )
    docs_df = corpus.with_clashing_columns(
        docs_df.union(docs_df.filter("doc_id = 7")).union(null_id_df)
    )
    remaining_ids = collect_sorted_rows(docs_df, "doc_id")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, [COPY], [REWRAPPED, 7], [QUOTING]]
    ):
        result_df = StagedTable(stage(spark, docs_df, data_dir)).frame
        for doc_id in dropped_ids:
            remaining_ids.remove((doc_id,))
        assert (
            result_df.dtypes == docs_df.dtypes
            and collect_sorted_rows(result_df, "doc_id") == remaining_ids
        )
        docs_df = result_df
    corpus.assert_clashing_columns_preserved(docs_df)
    assert collect_sorted_rows(
        docs_df.filter(f"doc_id = {FOOTED}"), "text", "n_chars"
    ) == [(clean_texts[FOOTED], len(clean_texts[FOOTED]))]
    assert (
        collect_sorted_rows(
            corpus_pipeline.pack_sequences(spark, docs_df, data_dir).filter(
                "piece = 0"
            ),
            "doc_id",
        )
        == remaining_ids
    )


def test_sequences_contain_tokens_of_cleaned_texts(spark, planted, tokenizer_dir):
    data_dir, clean_texts = planted
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in clean_texts.items()
    }
    expected = [
        (doc_id, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, token_ids in tokens_by_doc.items()
    ]
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir), "doc_id", "length", "ids_crc32"
        )
        == expected
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_handles_empty_table(spark, planted, stage):
    assert (
        collect_sorted_rows(
            stage(
                spark, create_local_table(spark, [], SCHEMAS["documents"]), planted[0]
            )
        )
        == []
    )
