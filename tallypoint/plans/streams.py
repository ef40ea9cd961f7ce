"""Queries that read a table as a stream, run a streaming job to completion and return its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from tallypoint.operators.nearest import assign_nearest
from tallypoint.operators.scoring import objective
from tallypoint.plans import inputs
from tallypoint.plans.inputs import NUM_CENTERS, NUM_OUTLIERS
from tallypoint.runtime.workspace import new_scratch_path
from tallypoint.sources.points import to_xy_columns, filter_valid_points
from tallypoint.sources.tables import stream_table
from tallypoint.streaming import clustering, monitoring, purchases

MAX_DELAY_HOURS = 168
CORESET_CAPACITY = 1110
WINDOW_DAYS = 30


def stream_log_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally count each product's distinct buyers as log files arrive."""
    stream_df = stream_table(spark, folder, "purchase_log")
    output_dir = new_scratch_path(spark, "log-popularity")
    return purchases.track_popularity(stream_df, output_dir).wait().read("popularity")


def stream_first_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Track the first purchase time of each product-customer pair, updating it for late-arriving rows."""
    stream_df = stream_table(spark, folder, "purchases")
    output_dir = new_scratch_path(spark, "first-purchases")
    return (
        purchases.track_first_purchases(stream_df, output_dir)
        .wait()
        .read("first_purchases")
    )


def stream_weekly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Track each week's top five products by distinct buyers, including rows that arrive up to a week late."""
    stream_df = stream_table(spark, folder, "purchases")
    output_dir = new_scratch_path(spark, "weekly-leaders")
    job = purchases.track_weekly_top_products(
        stream_df, output_dir, inputs.TOP_N, MAX_DELAY_HOURS
    )
    return job.wait().read("weekly_leaders")


def stream_uncovered_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for every pickup more than 150 m from the nearest site (waiting stand)."""
    stream_df = stream_table(spark, folder, "pickups").select(
        "point_id", "fleet_id", "seen_at", "features"
    )
    sites_df = to_xy_columns(inputs.sites(spark, folder))
    job = monitoring.alert_uncovered(
        stream_df, sites_df, inputs.SITE_RADIUS, new_scratch_path(spark, "alerts")
    )
    return job.wait().read("alerts").select("point_id", "fleet_id", "seen_at")


def stream_cluster_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Track the daily size, radius and uncovered pickup count of the current plan's clusters."""
    centers_df = inputs.read_plan_centers(spark, folder, "current")
    output_dir = new_scratch_path(spark, "daily-clusters")
    job = monitoring.track_daily_clusters(
        _read_pickup_stream(spark, folder), centers_df, inputs.REGION_RADIUS, output_dir
    )
    return job.wait().read("daily_clusters")


def stream_farthest_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Track the current plan's 100 outliers and the next farthest pickup, which determines its objective."""
    centers_df = inputs.read_plan_centers(spark, folder, "current")
    output_dir = new_scratch_path(spark, "outliers")
    return (
        monitoring.track_outliers(
            _read_pickup_stream(spark, folder), centers_df, NUM_OUTLIERS, output_dir
        )
        .wait()
        .read("farthest")
    )


def stream_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Build a coreset of at most 1110 weighted pickups in a single pass over the stream."""
    job = clustering.track_coreset(
        _read_pickup_stream(spark, folder),
        CORESET_CAPACITY,
        new_scratch_path(spark, "stream-coreset"),
    )
    return to_xy_columns(job.wait().read("coreset")).select(
        "point_id", "x", "y", "weight", "radius"
    )


def stream_kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain ten centers over the stream, then compute their exact objective on all pickups."""
    job = clustering.track_centers(
        _read_pickup_stream(spark, folder),
        NUM_CENTERS,
        NUM_OUTLIERS,
        new_scratch_path(spark, "stream-centers"),
    )
    return _score_centers(job.wait().read("centers"), inputs.pickups(spark, folder))


def stream_sliding_kcenter(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain ten centers over a 30-day sliding window, then compute their exact objective on the final window."""
    output_dir = new_scratch_path(spark, "recent-centers")
    job = clustering.track_recent_centers(
        _read_pickup_stream(spark, folder),
        NUM_CENTERS,
        NUM_OUTLIERS,
        WINDOW_DAYS,
        output_dir,
    )
    centers_df = job.wait().read("centers")
    is_in_window = clustering.in_window(
        to_date("seen_at"), centers_df.agg(F.max("window_end")).first()[0], WINDOW_DAYS
    )
    return _score_centers(
        centers_df,
        inputs.pickups(spark, folder, "seen_at").filter(is_in_window),
        "window_end",
    )


def _read_pickup_stream(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_points(
        stream_table(spark, folder, "pickups"), inputs.PLANE_DIMENSION
    )


def _score_centers(
    centers: DataFrame, points: DataFrame, *extra_cols: str
) -> DataFrame:
    point_count = points.agg(count("*")).scalar().alias("point_count")
    score = objective(assign_nearest(points, centers), NUM_OUTLIERS)
    return to_xy_columns(centers).select(
        col("center_id").alias("point_id"), "x", "y", *extra_cols, point_count, score
    )
