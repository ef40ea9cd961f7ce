"""Streaming jobs match the batch results across multiple micro-batches, failures and replays."""

import datetime
import time
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tallypoint.operators.summaries import build_grid_summary
from tallypoint.plans import inputs, streams, streams_sql
from tallypoint.plans.inputs_sql import PURCHASES_CTE, PURCHASE_LOG_CTE, POINTS_CTE
from tallypoint.runtime import files
from tallypoint.sources.points import to_xy_columns, filter_valid_points
from tallypoint.sources.store import TableStore
from tallypoint.sources.tables import stream_table
from tallypoint.sources.text import stream_lines
from tallypoint.streaming import clustering, monitoring, purchases, runner
from tests import brute_force, made_up_tables
from tests.support import collect_sorted_rows, run_sql, stop_at_commit


def run_stream_with_replay(spark, tmp_path, table_name, start_job, rows=None):
    """Stream a table as two files. The second batch fails once before its commit and once after, then is replayed."""
    rows = (
        made_up_tables.generate_edge_case_rows()[table_name] if rows is None else rows
    )

    def run_job():
        return start_job(
            stream_table(spark, str(tmp_path / "in"), table_name), str(tmp_path / "job")
        ).wait()

    made_up_tables.write_part(rows[: len(rows) // 2], tmp_path / "in", table_name, 0)
    run_job()
    made_up_tables.write_part(rows[len(rows) // 2 :], tmp_path / "in", table_name, 1)
    with stop_at_commit(expected=StreamingQueryException):
        run_job()
    with stop_at_commit(expected=StreamingQueryException, completed=True):
        run_job()
    job = run_job()
    assert job.store.version() == 1
    return job


def count_sql_rows(statement, data_dir):
    return run_sql(statement, data_dir).num_rows


def make_pickup_row(point_id, x, y, day=0):
    timestamp = datetime.datetime(2023, 1, 1) + datetime.timedelta(days=day)
    return (point_id, 1, [float(x), float(y)], 1, timestamp, timestamp)


def test_popularity(spark, tmp_path, odd_data):
    job = run_stream_with_replay(
        spark, tmp_path, "purchase_log", purchases.track_popularity
    )
    assert collect_sorted_rows(job.read("popularity")) == collect_sorted_rows(
        run_sql(streams_sql.STREAM_LOG_POPULARITY, odd_data)
    )
    assert job.read("quarantine").count() == count_sql_rows(
        f"with {PURCHASE_LOG_CTE} from logged where quantity is null", odd_data
    )


def test_popularity_ingests_new_text_files_while_running(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)
    (tmp_path / "in").mkdir()
    lines_df = stream_lines(spark, str(tmp_path / "in"))
    job = purchases.track_popularity(
        lines_df, str(tmp_path / "job"), "100 milliseconds"
    )
    try:
        for version, customer in enumerate("aba"):
            # Write a synthetic log line, then rename atomically so the stream never reads a partial file.
            (tmp_path / "draft").write_text(f"n,p,d,1,t,1,{customer},Italy\n")
            (tmp_path / "draft").rename(tmp_path / f"in/{version}.csv")
            deadline = time.monotonic() + 60
            while job.store.version() < version and time.monotonic() < deadline:
                time.sleep(0.1)
        assert (job.store.version(), collect_sorted_rows(job.read("popularity"))) == (
            2,
            [("p", 2)],
        )
    finally:
        job.stop()


def test_stream_rejects_tables_it_did_not_write(spark, tmp_path, odd_data):
    TableStore(spark, str(tmp_path / "tables")).update(
        5, first_purchases=spark.range(1)
    )
    with pytest.raises(
        StreamingQueryException, match="the tables are at batch 5, the stream at 0"
    ):
        purchases.track_first_purchases(
            stream_table(spark, odd_data, "purchases"), str(tmp_path)
        ).wait()


def test_first_purchases(spark, tmp_path, odd_data):
    job = run_stream_with_replay(
        spark, tmp_path, "purchases", purchases.track_first_purchases
    )
    assert collect_sorted_rows(job.read("first_purchases")) == collect_sorted_rows(
        run_sql(streams_sql.STREAM_FIRST_PURCHASES, odd_data)
    )


def test_weekly_top_products(spark, tmp_path, odd_data):
    def start_job(stream_df, job_dir):
        return purchases.track_weekly_top_products(stream_df, job_dir, 5, 168)

    job = run_stream_with_replay(spark, tmp_path, "purchases", start_job)
    assert collect_sorted_rows(job.read("weekly_leaders")) == collect_sorted_rows(
        run_sql(streams_sql.STREAM_WEEKLY_TOP_PRODUCTS, odd_data)
    )
    late_rows_sql = f"with {PURCHASES_CTE} from bought where sold_at is null or loaded_at > sold_at + interval 7 days"
    assert job.read("set_aside").count() == count_sql_rows(late_rows_sql, odd_data)


def test_alerts(spark, tmp_path, odd_data):
    def start_job(stream_df, job_dir):
        return monitoring.alert_uncovered(
            stream_df, to_xy_columns(inputs.sites(spark, odd_data)), 150, job_dir
        )

    job = run_stream_with_replay(spark, tmp_path, "pickups", start_job)
    alerts = collect_sorted_rows(job.read("alerts"), "point_id", "fleet_id", "seen_at")
    assert alerts == collect_sorted_rows(
        run_sql(streams_sql.STREAM_UNCOVERED_ALERTS, odd_data)
    )
    invalid_rows_sql = (
        f"with {POINTS_CTE} from pickups anti join points using (point_id)"
    )
    assert job.read("quarantine").count() == count_sql_rows(invalid_rows_sql, odd_data)


def test_store_is_listed_once_per_run_and_compacted_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 3)
    listing_spy = mock.Mock(wraps=files.matching)
    monkeypatch.setattr(files, "matching", listing_spy)
    for run_index in range(2):
        for point_id in range(4 * run_index, 4 * run_index + 4):
            made_up_tables.write_part(
                [make_pickup_row(point_id, point_id, 0)],
                tmp_path / "in",
                "pickups",
                point_id,
            )
        stream_df = stream_table(
            spark, str(tmp_path / "in"), "pickups", bytes_per_batch=1
        )
        job = monitoring.alert_uncovered(
            stream_df, spark.sql("select 0D as x, 0D as y"), 1, str(tmp_path / "job")
        ).wait()
    assert listing_spy.call_count == 2 and job.store.version() == 7
    assert collect_sorted_rows(job.read("alerts"), "point_id") == [
        (point_id,) for point_id in range(2, 8)
    ]
    assert (
        len({path.rsplit("/", 1)[0] for path in job.read("alerts").inputFiles()}) == 3
    )


def test_daily_clusters(spark, tmp_path, odd_data):
    def start_job(stream_df, job_dir):
        centers = inputs.read_plan_centers(spark, odd_data, "current")
        return monitoring.track_daily_clusters(
            filter_valid_points(stream_df, 2), centers, 150_000, job_dir
        )

    job = run_stream_with_replay(spark, tmp_path, "pickups", start_job)
    assert collect_sorted_rows(job.read("daily_clusters")) == collect_sorted_rows(
        run_sql(streams_sql.STREAM_CLUSTER_WEIGHTS, odd_data)
    )


def test_outliers(spark, tmp_path, odd_data):
    def start_job(stream_df, job_dir):
        centers = inputs.read_plan_centers(spark, odd_data, "current")
        return monitoring.track_outliers(
            filter_valid_points(stream_df, 2), centers, 100, job_dir
        )

    job = run_stream_with_replay(spark, tmp_path, "pickups", start_job)
    assert collect_sorted_rows(job.read("farthest")) == collect_sorted_rows(
        run_sql(streams_sql.STREAM_FARTHEST_OUTLIERS, odd_data)
    )


def test_coreset_matches_batch_grid_summary(spark, tmp_path, odd_data):
    def start_job(stream_df, job_dir):
        return clustering.track_coreset(filter_valid_points(stream_df, 2), 200, job_dir)

    coreset_df = (
        run_stream_with_replay(spark, tmp_path, "pickups", start_job)
        .read("coreset")
        .drop("radius")
    )
    assert collect_sorted_rows(coreset_df) == collect_sorted_rows(
        build_grid_summary(inputs.pickups(spark, odd_data), 200)
    )


def test_coreset_covers_all_points_within_eight_times_optimal_radius(spark, tmp_path):
    coords = np.random.default_rng(2).normal(size=(1500, 2)) * 100
    made_up_tables.write_part(
        [make_pickup_row(i, *point) for i, point in enumerate(coords)],
        tmp_path,
        "pickups",
        0,
    )
    stream_df = filter_valid_points(stream_table(spark, str(tmp_path), "pickups"), 2)
    coreset_df = (
        clustering.track_coreset(stream_df, 100, str(tmp_path / "job"))
        .wait()
        .read("coreset")
    )
    ids, weights, (cell_size, *_), (radius, *_) = map(
        np.array,
        zip(*collect_sorted_rows(coreset_df, "point_id", "weight", "side", "radius")),
    )
    same_cell_mask = (
        np.floor(coords[ids] / cell_size)[:, None] == np.floor(coords / cell_size)
    ).all(axis=2)
    assert (same_cell_mask.sum(axis=0) == 1).all() and (
        same_cell_mask.sum(axis=1) == weights
    ).all()
    assert (
        0 < brute_force.distances(coords[ids], coords)[same_cell_mask].max() <= radius
    )
    assert radius <= 8 * brute_force.radius_lower_bound(coords, 10, 0)


def test_recent_centers_objective_is_within_eight_times_optimal(spark, tmp_path):
    rng = np.random.default_rng(3)
    coords = rng.integers(0, 2, size=(3000, 2)) * 1000 + rng.normal(size=(3000, 2)) * 30
    coords[:1000] += 10**6
    days = np.r_[np.zeros(1000), rng.integers(40, 70, size=2000)]
    made_up_tables.write_part(
        [make_pickup_row(i, *point, int(days[i])) for i, point in enumerate(coords)],
        tmp_path,
        "pickups",
        0,
    )
    ((count, objective),) = set(
        collect_sorted_rows(
            streams.stream_sliding_kcenter(spark, str(tmp_path)),
            "point_count",
            "objective",
        )
    )
    assert count == 2000 and 0 < objective <= 8 * brute_force.radius_lower_bound(
        coords[1000:], 10, 100
    )


def test_centers_adapt_to_new_cluster_in_later_batch(spark, tmp_path):
    def start_job(stream_df, job_dir):
        return clustering.track_centers(
            filter_valid_points(stream_df, 2), 2, 3, job_dir
        )

    coords = np.random.default_rng(1).uniform(-100, 100, size=(4000, 2))
    coords[2000:, 0] += 5000
    coords[:3] *= 1e9
    job = run_stream_with_replay(
        spark,
        tmp_path,
        "pickups",
        start_job,
        [make_pickup_row(i, *point) for i, point in enumerate(coords)],
    )
    assert job.read("summary").count() <= 2 * 289 + 3
    centers = np.array(
        [
            features
            for (features,) in collect_sorted_rows(job.read("centers"), "features")
        ]
    )
    assert np.abs(centers - [[0, 0], [5000, 0]]).max() < 40


def test_recent_centers_evict_expired_days_and_include_late_points(spark, tmp_path):
    def start_job(stream_df, job_dir):
        return clustering.track_recent_centers(
            filter_valid_points(stream_df, 2), 5, 0, 3, job_dir
        )

    first_batch = [
        make_pickup_row(0, 0, 0, day=0),
        make_pickup_row(1, 10, 0, day=1),
        make_pickup_row(2, 20, 0, day=2),
    ]
    second_batch = [
        make_pickup_row(3, 30, 0, day=4),
        make_pickup_row(4, 40, 0, day=2),
        make_pickup_row(5, 50, 0, day=1),
    ]
    job = run_stream_with_replay(
        spark, tmp_path, "pickups", start_job, first_batch + second_batch
    )
    window_end = datetime.date(2023, 1, 5)
    assert collect_sorted_rows(job.read("centers"), "center_id", "window_end") == [
        (2, window_end),
        (3, window_end),
        (4, window_end),
    ]
    assert [day.day for (day,) in collect_sorted_rows(job.read("days"), "day")] == [
        3,
        3,
        5,
    ]
