"""Check that incrementally updated tables stay consistent across replays, interruptions and restarts."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from tallypoint.errors import MissingInput
from tallypoint.jobs.incremental import (
    MonthlySketches,
    PopularityTables,
    WeeklyCoresets,
)
from tallypoint.jobs.requests import (
    process_popularity_requests,
    process_two_round_requests,
)
from tallypoint.runtime import files
from tallypoint.runtime.workspace import create_local_table
from tallypoint.sources.store import TableStore
from tallypoint.sources.tables import SCHEMAS
from tests.support import make_points_df, collect_sorted_rows, stop_at_commit


def table(spark, *rows):
    return create_local_table(spark, rows, "key string, value int")


def test_changes_are_appended_or_upserted_and_survive_compaction(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), keys={"latest": ["key"]})
    with pytest.raises(MissingInput):
        store.read("latest")
    for rows in [[("a", 1), (None, 1), ("b", 1)], [], [("a", None), (None, 2)]]:
        store.update(latest=table(spark, *rows), log=table(spark, *rows))
    for _ in range(2):
        assert collect_sorted_rows(store.read("latest")) == [
            (None, 2),
            ("a", None),
            ("b", 1),
        ]
        assert (store.read("log").count(), store.version()) == (5, 2)
        store.compact()


def test_cleanup_removes_only_superseded_versions_from_current_run(spark, tmp_path):
    TableStore(spark, str(tmp_path)).replace(state=table(spark, ("earlier run", 0)))
    store = TableStore(spark, str(tmp_path))
    for version in range(1, 5):
        store.replace(state=table(spark, ("this run", version)))
    assert sorted(int(folder.name.split("-")[0]) for folder in tmp_path.iterdir()) == [
        0,
        3,
        4,
    ]
    assert collect_sorted_rows(store.read("state")) == [("this run", 4)]
    assert [
        int(folder.rsplit("/", 1)[1].split("-")[0]) for folder in store.superseded()
    ] == [0, 3]


def test_text_file_round_trip_preserves_content(spark, tmp_path):
    files.write_note(spark, str(tmp_path / "note"), "Türkiye\n")
    assert files.read_text_file(spark, str(tmp_path / "note")) == "Türkiye\n"


def test_popularity_merge_is_atomic_and_idempotent(spark, tmp_path):
    # Synthetic purchase history and log lines.
    history_df = create_local_table(
        spark,
        [("p", "a", 1), ("p", None, 1)],
        "product_id string, customer_id string, quantity int",
    )
    lines = [
        "n,p,d,1,t,1,a,Italy",
        "n,p,d,1,t,1,,Italy",
        "n,q,d,1,t,1,a,Italy",
        "header",
    ]
    batch_df = create_local_table(
        spark,
        [(n, "day1.csv", line) for n, line in enumerate(lines)],
        SCHEMAS["purchase_log"],
    )

    def reopen_tables():
        return PopularityTables(spark, str(tmp_path))

    reopen_tables().build(history_df)
    with stop_at_commit():
        reopen_tables().merge(batch_df)
    assert (
        reopen_tables().store.read("pairs").count(),
        collect_sorted_rows(reopen_tables().store.read("popularity")),
    ) == (2, [("p", 2)])

    for lines_df in [
        batch_df,
        batch_df,
        batch_df.filter("line != 'header'").withColumn("file_name", lit("copy.csv")),
    ]:
        reopen_tables().merge(lines_df)
        store = reopen_tables().store
        assert collect_sorted_rows(store.read("pairs")) == [
            ("p", None),
            ("p", ""),
            ("p", "a"),
            ("q", "a"),
        ]
        assert collect_sorted_rows(store.read("popularity")) == [("p", 3), ("q", 1)]
        assert collect_sorted_rows(store.read("quarantine"), "line") == [("header",)]


def make_transaction_log(spark, file_name, *purchases):
    """Build a synthetic log DataFrame with a header. Each purchase is two letters: product ID, then customer ID."""
    lines = [
        "header",
        *[f"n,{product},d,1,t,1,{customer},Italy" for product, customer in purchases],
    ]
    return create_local_table(
        spark,
        [(n, file_name, line) for n, line in enumerate(lines)],
        SCHEMAS["purchase_log"],
    )


def test_merge_adds_new_buyers_from_appended_lines(spark, tmp_path):
    tables = PopularityTables(spark, str(tmp_path))
    tables.merge(make_transaction_log(spark, "a.csv", "px", "py"))
    tables.merge(make_transaction_log(spark, "a.csv", "px", "py", "pz"))
    assert (
        collect_sorted_rows(tables.store.read("popularity")),
        tables.store.read("quarantine").count(),
    ) == ([("p", 3)], 1)


def test_file_withdrawal_is_idempotent_and_allows_reload(spark, tmp_path):
    def read_state():
        pairs = [
            "".join(pair) for pair in collect_sorted_rows(tables.store.read("pairs"))
        ]
        return (
            pairs,
            collect_sorted_rows(tables.store.read("popularity")),
            tables.store.read("quarantine").count(),
        )

    tables = PopularityTables(spark, str(tmp_path))
    tables.build(
        spark.sql("select 'p' as product_id, 'h' as customer_id, 1 as quantity")
    )
    tables.merge(
        make_transaction_log(spark, "good.csv", "px").union(
            make_transaction_log(spark, "bad.csv", "ph", "px", "py", "qy")
        )
    )
    for _ in range(2):
        tables.withdraw(col("file_name") == "bad.csv")
        assert read_state() == (["ph", "px"], [("p", 2), ("q", 0)], 1)
    tables.merge(make_transaction_log(spark, "bad.csv", "qy"))
    for _ in range(2):
        assert read_state() == (["ph", "px", "qy"], [("p", 2), ("q", 1)], 2)
        tables.store.compact()


def test_late_arriving_rows_merge_into_existing_monthly_sketch(spark, tmp_path):
    def make_sales_df(day, start_id, end_id):
        return spark.range(start_id, end_id).selectExpr(
            "'p' as product_id",
            "string(id) as customer_id",
            "1 as quantity",
            f"timestamp_ntz '{day}' as sold_at",
        )

    sketches = MonthlySketches(spark, str(tmp_path))
    sketches.add(
        make_sales_df("2023-01-31", 0, 60_000).union(
            make_sales_df("2023-03-01", 40_000, 90_000)
        )
    )
    sketches.add(
        make_sales_df("2023-01-05", 50_000, 120_000).union(
            make_sales_df("2023-04-01", 0, 7)
        )
    )
    q1_row, q2_row = collect_sorted_rows(sketches.by_quarter())
    assert q1_row == (
        "p",
        datetime.date(2023, 1, 1),
        2,
        pytest.approx(120_000, rel=0.04),
    )
    assert q2_row == ("p", datetime.date(2023, 4, 1), 1, 7)
    assert (
        sketches.store.read("sketches").agg(F.max(length("sketch"))).first()[0] < 70_000
    )

    sketches.add(make_sales_df("2023-01-05", 0, 120_000).repartition(5))
    assert collect_sorted_rows(sketches.by_quarter()) == [q1_row, q2_row]


def test_weekly_coresets_resume_build_and_replace_only_target_week(spark, tmp_path):
    week_starts = [datetime.date(2023, 1, day) for day in (2, 9, 16)]
    points_df = spark.range(21).selectExpr(
        "id as point_id",
        "array(double(id)) as features",
        "timestampadd(day, id, timestamp_ntz '2023-01-02') as loaded_at",
    )
    with stop_at_commit(after=1):
        WeeklyCoresets(spark, str(tmp_path), 2).build_missing(
            points_df, weeks_per_commit=1
        )
    coresets = WeeklyCoresets(spark, str(tmp_path), 2)
    assert coresets.build_missing(points_df) == week_starts[1:]
    assert coresets.build_missing(points_df) == []

    mtime_by_path = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    coresets.replace_week(points_df.filter("point_id < 9"), datetime.date(2023, 1, 15))
    coresets.replace_week(points_df.filter("false"), week_starts[2])
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtime_by_path.items()
    )
    assert collect_sorted_rows(coresets.merged(), "pick", "point_id", "weight") == [
        (1, 0, 4),
        (2, 8, 5),
    ]


def test_restarted_request_batch_runs_only_unfinished_requests(spark, tmp_path):
    arguments = [["1", "0", "1"], ["2", "0", "1"], ["0", "0", "1"]]
    requests_df = create_local_table(
        spark,
        [(n, "two_round", args) for n, args in enumerate(arguments)],
        SCHEMAS["run_requests"],
    )
    with stop_at_commit(after=2):
        process_two_round_requests(
            requests_df,
            make_points_df(spark, [[0], [1]]),
            str(tmp_path),
            settings_per_commit=1,
        )

    store = process_two_round_requests(
        requests_df, make_points_df(spark, [[0], [1], [2]]), str(tmp_path)
    )
    assert collect_sorted_rows(store.read("summaries"), "point_count") == [(2,), (3,)]
    assert collect_sorted_rows(store.read("centers"), "request_id", "pick") == [
        (0, 1),
        (1, 1),
    ]
    assert collect_sorted_rows(store.read("refused"), "request_id") == [(2,)]


def test_popularity_results_are_partitioned_by_request_id(spark, tmp_path):
    rows = [(1, "popularity", ["4", "1", "all"]), (2, "popularity", ["4"])]
    history_df = spark.sql(
        "select 'p' as product_id, 'c' as customer_id, 1 as quantity, 'Italy' as country"
    )
    process_popularity_requests(
        create_local_table(spark, rows, SCHEMAS["run_requests"]),
        history_df,
        str(tmp_path),
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "answers/request_id=1"))
    ) == [(1, "ok", "p", 1)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "refused"))) == [
        (2, "expected the three arguments K, H and S")
    ]
