"""Tests for reading lines, parsing them and loading them into tables."""

from math import nan

import pytest
from pyspark.sql.types import StructType

from tallypoint.cli import main
from tallypoint.errors import BadInput
from tallypoint.jobs.ingest import (
    load_points,
    load_transactions,
    validate_and_quarantine_points,
)
from tallypoint.runtime.workspace import create_local_table
from tallypoint.sources.points import POINT_SCHEMA, validate_points, parse_points
from tallypoint.sources.requests import popularity_requests, two_round_requests
from tallypoint.sources.tables import SCHEMAS
from tallypoint.sources.text import read_lines
from tallypoint.sources.transactions import TRANSACTION_SCHEMA, parse_transactions
from tests.made_up_tables import BROKEN_FIELDS
from tests.support import collect_sorted_rows


def make_lines_df(spark, lines):
    return create_local_table(
        spark, list(enumerate(lines)), "line_id bigint, line string"
    )


def test_line_numbers_do_not_depend_on_file_splits(spark, tmp_path, configure):
    lines = [f"line {number * 7919 % 1000}" for number in range(600)]
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]))
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]) + "\n")
    configure("spark.sql.files.maxPartitionBytes", 700)
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path)), "line_id", "line"
    ) == list(enumerate(lines))


def test_read_lines_preserves_parquet_line_ids(spark, tmp_path):
    spark.sql("select 70L as line_id, '1,2' as line").write.parquet(
        str(tmp_path / "lines")
    )
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path / "lines")), "line_id", "line"
    ) == [(70, "1,2")]


def test_read_lines_detects_partitioned_parquet(spark, tmp_path):
    lines_df = spark.sql(
        "select 70L as line_id, '1,2' as line, 2024 as year, 'monday' as day"
    )
    lines_df.write.parquet(str(tmp_path / "log"), partitionBy=["year", "day"])
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path / "log")), "line_id", "line"
    ) == [(70, "1,2")]


def test_transaction_fields_are_parsed_by_position_without_trimming(spark):
    # Synthetic lines: a typical row, a comma in the price, a short row with overlapping fields, and three malformed rows.
    lines = [
        "n, p ,d, +04 ,t,1.5, c,",
        "n,p,d,-2,t,1,5,c,Italy",
        "n,p,d,7",
        "n,p,d,2.0,t,1,c,Italy",
        "n,p",
        "",
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(parse_transactions(make_lines_df(spark, lines)))
    ] == [
        (True, " p ", 4, " c", ""),
        (True, "p", -2, "c", "Italy"),
        (True, "p", 7, "d", "7"),
        *[(False, None, None, None, None)] * 3,
    ]


def test_parse_points_accepts_only_finite_ascii_decimals(spark):
    lines = [
        " 1. ,+.5e1",
        "-0,1E-999",
        "1",
        "1,2,3",
        "1,2,",
        *[f"1,{field}" for field in BROKEN_FIELDS],
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(parse_points(make_lines_df(spark, lines), 2))
    ] == [
        ("ok", [1.0, 5.0]),
        ("ok", [0.0, 0.0]),
        *[("wrong_length", None)] * 2,
        *[("not_numeric", None)] * (1 + len(BROKEN_FIELDS)),
    ]


def test_load_transactions_is_idempotent(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/monday.csv").write_text(
        "header\nn,p,d,1,t,1,c,Italy\nn,p,d,1,t,1,c,Italy\n"
    )
    store_path = str(tmp_path / "store")
    with pytest.raises(BadInput, match="'header'"):
        load_transactions(
            read_lines(spark, str(tmp_path / "in")), store_path, strict=True
        )
    assert (
        main(["load-transactions", str(tmp_path / "in"), "--output", store_path], spark)
        == 0
    )

    (tmp_path / "in/friday.csv").write_text("n,q,d,2,t,1,c,Spain\n")
    store = load_transactions(
        read_lines(spark, str(tmp_path / "in")), store_path, strict=True
    )
    assert store.read("transactions").schema == StructType.fromDDL(TRANSACTION_SCHEMA)
    assert collect_sorted_rows(
        store.read("transactions"), "product_id", "quantity"
    ) == [("p", 1), ("p", 1), ("q", 2)]
    assert collect_sorted_rows(store.read("quarantine"), "line") == [("header",)]


def test_load_transactions_ingests_appended_lines_and_rejects_modified_files(
    spark, tmp_path
):
    def write_and_load(file_name, *customers):
        # Synthetic log lines.
        (tmp_path / file_name).write_text(
            "header\n"
            + "".join(f"n,p,d,1,t,1,{customer},Italy\n" for customer in customers)
        )
        return load_transactions(
            read_lines(spark, str(tmp_path / file_name)), str(tmp_path / "store")
        )

    write_and_load("a.csv", "x")
    write_and_load("b.csv", "y")
    write_and_load("a.csv", "x", "x", "z")
    for modified_customers in (["x", "w", "z", "v"], ["x"]):
        with pytest.raises(BadInput, match="a.csv has changed in its 4 loaded lines"):
            write_and_load("a.csv", *modified_customers)
    store = write_and_load("a.csv", "x", "x", "z")
    assert collect_sorted_rows(
        store.read("transactions"), "line_id", "customer_id"
    ) == [(1, "x"), (3, "y"), (4, "x"), (5, "z")]
    assert collect_sorted_rows(store.read("quarantine"), "line_id") == [(0,), (2,)]


def test_load_points_infers_most_common_dimension(spark, tmp_path):
    (tmp_path / "points.txt").write_text("1,2,3\nx,y\n1,2\n3,4\n")
    lines_df = read_lines(spark, str(tmp_path / "points.txt"))
    with pytest.raises(BadInput, match="line id 0"):
        load_points(lines_df, str(tmp_path / "out"), strict=True)
    assert (
        main(
            [
                "load-points",
                str(tmp_path / "points.txt"),
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )

    points_df = spark.read.parquet(str(tmp_path / "out/points"))
    assert points_df.schema == StructType.fromDDL(POINT_SCHEMA)
    assert collect_sorted_rows(points_df) == [(2, 2, [1.0, 2.0]), (3, 3, [3.0, 4.0])]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")), "line"
    ) == [("1,2,3",), ("x,y",)]


def test_weights_default_to_one_and_may_be_fractional(spark, tmp_path):
    rows = [
        (0, [1.0], None),
        (1, [1.0], 0.0),
        (2, [1.0], -1.0),
        (3, [1.0], 0.5),
        (4, None, 2.0),
        (5, [1.0], nan),
    ]
    points_df = create_local_table(
        spark, rows, "point_id bigint, features array<double>, riders double"
    )
    validated_df = validate_and_quarantine_points(points_df, str(tmp_path), 1, "riders")
    assert collect_sorted_rows(
        validated_df.filter("status = 'ok'"), "point_id", "weight"
    ) == [(0, 1), (1, 0), (3, 0.5)]
    rejected = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "point_id", "status"
    )
    assert rejected == [(2, "bad_weight"), (4, "bad_vector"), (5, "bad_weight")]
    assert (
        collect_sorted_rows(
            validate_points(points_df, 1).filter("status = 'ok'"), "weight"
        )
        == [(1,)] * 5
    )


@pytest.mark.parametrize(
    "parse, job, arguments, reason",
    [
        (
            popularity_requests,
            "popularity",
            None,
            "expected the three arguments K, H and S",
        ),
        (
            popularity_requests,
            "popularity",
            ["four", "5", "all"],
            "K must be 1 to 9 digits",
        ),
        (
            popularity_requests,
            "popularity",
            ["4", " 5", "all"],
            "H must be 1 to 9 digits",
        ),
        (
            popularity_requests,
            "popularity",
            ["4", "5", None],
            "S must be a country or 'all'",
        ),
        (
            two_round_requests,
            "two_round",
            ["3", "3"],
            "expected the three arguments k, z and L",
        ),
        (
            two_round_requests,
            "two_round",
            ["0", "3", "4"],
            "k must be 1 to 4 digits and at least 1",
        ),
        (two_round_requests, "two_round", ["3", "-1", "4"], "z must be 1 to 4 digits"),
        (
            two_round_requests,
            "two_round",
            ["3", "3", "0"],
            "L must be 1 to 4 digits and at least 1",
        ),
        (two_round_requests, "two_round", ["3", "0", "0001"], None),
    ],
)
def test_request_validation_reports_rejection_reason(
    spark, parse, job, arguments, reason
):
    assert collect_sorted_rows(
        parse(
            create_local_table(spark, [(1, job, arguments)], SCHEMAS["run_requests"])
        ),
        "reason",
    ) == [(reason,)]
