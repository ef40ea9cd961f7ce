"""Test the named corpus queries on the sample tables, using reference SQL or held-out accuracy."""

import zlib

import duckdb
import pytest

from tallypoint.llm import queries, queries_sql
from tallypoint.sources.tables import table_path
from tests.support import assert_same_rows, collect_sorted_rows

SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
}


def run_corpus_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table_name in queries.SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_data, query):
    assert_same_rows(
        query(spark, sample_data).toArrow(),
        run_corpus_sql(SQL_BY_QUERY[query], sample_data),
    )


@pytest.mark.parametrize(
    ("query", "fold", "is_right", "accuracy"),
    [
        (queries.toxicity_scores, (5, 0), "predicted = toxic", 0.97),
        (queries.quality_scores, (5, 0), "predicted = quality", 0.99),
        (queries.document_languages, (4, 2), "lang_pred = lang", 0.99),
    ],
)
def test_held_out_accuracy(spark, sample_data, query, fold, is_right, accuracy):
    data_dir = sample_data.removesuffix("sf0.001") + "sf0.1"
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, table_name)
        for table_name in ("documents", "labels")
    )
    result_df = spark.createDataFrame(query(spark, data_dir).toArrow())
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1])
        for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))
    ]
    assert collect_sorted_rows(result_df, "doc_id", "held_out") == expected_split
    assert result_df.filter("score between 0 and 1").count() == len(expected_split)
    held_out_df = (
        result_df.filter("held_out")
        .join(docs_df, "doc_id")
        .join(labels_df, "doc_id", "left")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] >= accuracy


def test_no_duplicate_lines_remain(spark, sample_data):
    texts = [
        text
        for (text,) in collect_sorted_rows(
            queries.repeated_lines(spark, sample_data), "text"
        )
    ]
    lines = [line for text in texts for line in text.split("\n") if line.strip()]
    assert len(texts) == queries.read_corpus_table(
        spark, sample_data, "documents"
    ).count() and len(lines) == len(set(lines))
