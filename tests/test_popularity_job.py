"""End-to-end tests for the popularity job, from text input and CLI arguments to the output report."""

import gzip

import pytest

from tallypoint.cli import main
from tallypoint.errors import BadInput, InvalidArgument, MissingInput
from tallypoint.jobs.popularity import (
    CountryListings,
    run_popularity,
    write_listing_formats,
)
from tallypoint.runtime.workspace import create_local_table
from tests.support import read_text_folder, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

# Synthetic log with a repeat purchase, a return, a zero quantity, an empty customer ID and a tie.
TRANSACTION_LOG = """\
t1,9,x,2,x,x,c1,Italy
t2,9,x,1,x,x,c1,Italy
t3,9,x,4,x,x,c2,United_Kingdom
t4,10,x,1,x,x,c1,Italy
t5,10,x,3,x,x,,Italy
t6,10,x,-1,x,x,c3,Italy
t7,7B,x,0,x,x,c2,United_Kingdom
t8,8A,x,5,x,x,c3,Italy
"""


@pytest.fixture
def log(tmp_path):
    (tmp_path / "log.csv").write_text(TRANSACTION_LOG)
    return str(tmp_path / "log.csv")


@pytest.mark.parametrize(
    "partitions, country, pairs, products",
    [
        (1, "all", 5, [("10", 2), ("8A", 1), ("9", 2)]),
        (7, "all", 5, [("10", 2), ("8A", 1), ("9", 2)]),
        (4, "Italy", 4, [("10", 2), ("8A", 1), ("9", 1)]),
        (4, "italy", 0, []),
    ],
)
def test_listing_is_sorted_lexicographically_for_any_partition_count(
    spark, log, tmp_path, partitions, country, pairs, products
):
    report_df = run_popularity(
        spark, partitions, 0, country, log, str(tmp_path / "out")
    )
    assert collect_sorted_rows(report_df) == [
        (product, position, n, 8, pairs)
        for position, (product, n) in enumerate(products, start=1)
    ]
    entries = "".join(
        f"Product {product} Popularity {n}; \n" for product, n in products
    )
    header = f"Number of rows = 8\nProduct-Customer Pairs = {pairs}\n"
    assert read_text_folder(tmp_path / "out/report") == header + entries


def test_top_n_breaks_ties_by_product_id(spark, log, tmp_path, capsys):
    assert (
        main(
            ["popularity", "4", "1", "all", log, "--output", str(tmp_path / "out")],
            spark,
        )
        == 0
    )
    assert read_text_folder(tmp_path / "out/report").splitlines()[2:] == [
        "Top 1 Products and their Popularities",
        "Product 10 Popularity 2; ",
    ]
    assert str(tmp_path / "out") in capsys.readouterr().out


@pytest.mark.parametrize("length", [3, 5000])
def test_top_n_is_written_in_rank_order_for_small_and_large_n(
    spark, log, tmp_path, length
):
    run_popularity(spark, 4, length, "all", log, str(tmp_path / "out"))
    entries = read_text_folder(tmp_path / "out/report").splitlines()[3:]
    assert [entry.split()[1] for entry in entries] == ["10", "9", "8A"]


def test_rejects_non_empty_output_dir(spark, log, tmp_path):
    with pytest.raises(InvalidArgument, match="not empty"):
        run_popularity(spark, 4, 5, "all", log, str(tmp_path))


def test_reads_gzip_input_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "log.csv.gz").write_bytes(
        gzip.compress(TRANSACTION_LOG.replace("\n", "\r\n").encode())
    )
    report_df = run_popularity(
        spark, 2, 1, "Italy", str(tmp_path / "*.gz"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(report_df) == [(1, "10", 2, 8, 4)]


def test_quarantines_bad_lines_from_any_country_or_fails_when_strict(spark, tmp_path):
    bad_line = "t9,9,x,two,x,x,c1,Spain"
    (tmp_path / "log.csv").write_text(f"{TRANSACTION_LOG}{bad_line}\n{bad_line}\n")
    arguments = (spark, 4, 1, "Italy", str(tmp_path / "log.csv"), str(tmp_path / "out"))
    with pytest.raises(BadInput, match="log.csv.*Spain.*no integer quantity"):
        run_popularity(*arguments, strict=True)
    assert not (tmp_path / "out").exists()

    assert collect_sorted_rows(run_popularity(*arguments)) == [(1, "10", 2, 10, 4)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")), "line", "copies"
    ) == [(bad_line, 2)]


@pytest.mark.parametrize(
    "partitions, length",
    [("four", "5"), ("4", "-1"), ("4", "2.5"), ("4", ""), ("٤", "5")],
)
def test_rejects_invalid_integer_arguments(spark, log, tmp_path, partitions, length):
    with pytest.raises(InvalidArgument, match="must be a whole number"):
        run_popularity(spark, partitions, length, "all", log, str(tmp_path / "out"))


def test_rejects_missing_input(spark, tmp_path, capsys):
    with pytest.raises(MissingInput):
        run_popularity(
            spark, 4, 5, "all", str(tmp_path / "absent.csv"), str(tmp_path / "out")
        )
    assert (
        main(["popularity", "4", "5", "all", str(tmp_path / "absent.csv")], spark) == 1
    )
    assert "no input at" in capsys.readouterr().err


def test_both_listing_formats_are_written_in_order(spark, tmp_path):
    counts_df = create_local_table(
        spark,
        [("9", 1), ("10", 1200), ("%d ", 3)],
        "product_id string, popularity bigint",
    )
    write_listing_formats(counts_df, str(tmp_path))
    expected_inline = (
        "Product %d  Popularity 3; Product 10 Popularity 1200; Product 9 Popularity 1; "
    )
    assert read_text_folder(tmp_path / "inline") == expected_inline
    expected_lines = [
        "Product: %d , popularity: 3",
        "Product: 10, popularity: 1200",
        "Product: 9, popularity: 1",
    ]
    assert read_text_folder(tmp_path / "lines").splitlines() == expected_lines


def test_country_listings_are_replaced_and_read_independently(spark, tmp_path):
    def make_listing_df(*rows):
        return create_local_table(spark, rows, "country string, product_id string")

    listings = CountryListings(spark, str(tmp_path))
    listings.publish(
        make_listing_df(("Italy", "1"), ("Italy", "2"), ("italy", "3"), ("", "4"))
    )
    original_files = set(tmp_path.rglob("*.parquet"))
    listings.publish(make_listing_df(("Italy", "5")))

    assert collect_sorted_rows(listings.read()) == [
        ("", "4"),
        ("Italy", "5"),
        ("italy", "3"),
    ]
    assert collect_sorted_rows(listings.read("")) == [("", "4")]
    assert original_files < set(tmp_path.rglob("*.parquet"))


def test_cli_runs_named_query(spark, sample_data, tmp_path):
    assert (
        main(
            ["query", "top_products", sample_data, "--output", str(tmp_path / "out")],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
