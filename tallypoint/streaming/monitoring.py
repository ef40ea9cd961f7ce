"""Monitor a stream of points against a fixed set of centers or sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date

from tallypoint.errors import validate_integer
from tallypoint.functions.vectors import is_finite_vector
from tallypoint.operators.balls import BallIndex
from tallypoint.operators.nearest import CenterIndex
from tallypoint.operators.scoring import farthest
from tallypoint.runtime.workspace import materialize
from tallypoint.sources.points import to_xy_columns
from tallypoint.streaming.runner import StreamJob, Tables


def alert_uncovered(
    rows: DataFrame,
    sites: DataFrame,
    radius: float,
    root: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Append each 2D point that is not within ``radius`` of any site to ``alerts``, exactly once.

    Rows with an invalid vector go to ``quarantine``. ``sites`` has ``x`` and ``y`` columns and may be any
    size; it is indexed by bucket once, at job startup.
    """
    index = BallIndex(sites, radius)

    def detect_uncovered(batch_df: DataFrame) -> Tables:
        batch_df = materialize(batch_df)
        is_valid = is_finite_vector(col("features"), 2)
        invalid_df = batch_df.filter(~is_valid).withColumn("status", lit("bad_vector"))
        return {
            "alerts": index.outside(to_xy_columns(batch_df.filter(is_valid))),
            "quarantine": invalid_df,
        }

    return StreamJob(rows.sparkSession, root, trigger_interval).update(
        rows, detect_uncovered
    )


def track_daily_clusters(
    points: DataFrame,
    centers: DataFrame,
    radius: float,
    root: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Upsert statistics per center and ``seen_at`` date into ``daily_clusters``, with no cutoff for late data.

    Each row has ``point_count``, ``max_distance`` and ``uncovered_count`` (points beyond ``radius``).
    """
    keys = ["seen_date", "center_id"]
    index = CenterIndex(centers)
    job = StreamJob(
        points.sparkSession, root, trigger_interval, keys={"daily_clusters": keys}
    )

    def update_daily_stats(batch_df: DataFrame) -> Tables:
        grouped = index.assign(batch_df).groupBy(
            to_date("seen_at").alias("seen_date"), "center_id"
        )
        daily_stats = grouped.agg(
            count("*").alias("point_count"),
            F.max("distance").alias("max_distance"),
            count_if(col("distance") > radius).alias("uncovered_count"),
        )
        if job.store.has("daily_clusters"):
            joined_df = daily_stats.alias("new").join(
                job.read("daily_clusters").alias("old"), keys, "left"
            )
            daily_stats = joined_df.selectExpr(
                *keys,
                "new.point_count + coalesce(old.point_count, 0) as point_count",
                "greatest(new.max_distance, old.max_distance) as max_distance",
                "new.uncovered_count + coalesce(old.uncovered_count, 0) as uncovered_count",
            )
        return {"daily_clusters": daily_stats}

    return job.update(
        points.filter("seen_at is not null").select("point_id", "features", "seen_at"),
        update_daily_stats,
    )


def track_outliers(
    points: DataFrame,
    centers: DataFrame,
    z: int,
    root: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain ``farthest``: the top ``z`` outliers so far, followed by the point that determines the objective.

    No other state is needed, since a point that drops out of the top ``z + 1`` can never re-enter it.
    """
    is_outlier = f"position <= {validate_integer('z', z, 0)} as is_outlier"
    index = CenterIndex(centers)
    job = StreamJob(points.sparkSession, root, trigger_interval)

    def update_outliers(batch_df: DataFrame) -> Tables:
        ranked_df = farthest(
            job.with_earlier(
                "farthest", index.assign(batch_df).select("point_id", "distance")
            ),
            z + 1,
        )
        return {
            "farthest": ranked_df.selectExpr(
                "int(position)", "point_id", "distance", is_outlier
            )
        }

    return job.replace(points.select("point_id", "features"), update_outliers)
