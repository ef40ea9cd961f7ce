"""Maintain coresets and centers for an unbounded stream of 2D points using fixed-size state.

The state is a grid summary. Merging in a micro-batch gives exactly the summary of all points so far,
so results and guarantees match the batch operators regardless of arrival order.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lit

from tallypoint.errors import validate_integer
from tallypoint.operators.robust import fit_centers, compute_grid_capacity
from tallypoint.operators.summaries import build_grid_summary
from tallypoint.runtime.workspace import materialize
from tallypoint.streaming.runner import StreamJob, Tables


def track_coreset(
    points: DataFrame, capacity: int, root: str, trigger_interval: str | None = None
) -> StreamJob:
    """Maintain ``coreset``: at most ``capacity`` weighted points, each representing points within ``radius``.

    That radius is less than 2.83 times the minimum needed to cover the stream with ``capacity / 9`` balls.
    """
    job = StreamJob(points.sparkSession, root, trigger_interval)

    def update_coreset(batch_df: DataFrame) -> Tables:
        summary = build_grid_summary(job.with_earlier("coreset", batch_df), capacity)
        return {
            "coreset": summary.withColumn("radius", expr("side * sqrt(size(features))"))
        }

    return job.replace(_to_coreset_rows(points), update_coreset)


def track_centers(
    points: DataFrame, k: int, z: int, root: str, trigger_interval: str | None = None
) -> StreamJob:
    """Maintain ``centers`` for all points so far, a 6-approximation to the optimum with ``z`` outliers."""
    capacity = compute_grid_capacity(k, z)
    job = StreamJob(points.sparkSession, root, trigger_interval)

    def refit_centers(batch_df: DataFrame) -> Tables:
        summary = materialize(
            build_grid_summary(job.with_earlier("summary", batch_df), capacity)
        )
        return {"summary": summary, "centers": fit_centers(summary, k, z, capacity)}

    return job.replace(_to_coreset_rows(points), refit_centers)


def track_recent_centers(
    points: DataFrame,
    k: int,
    z: int,
    days: int,
    root: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Like ``track_centers``, over a sliding window of ``days`` calendar days ending at the latest ``seen_at``.

    The state holds one summary per day in the window, and older days are evicted. Late points are
    merged into their event date while it is in the window. The centers include a ``window_end`` column.
    """
    capacity = compute_grid_capacity(k, z)
    validate_integer("days", days, 1)
    job = StreamJob(points.sparkSession, root, trigger_interval)

    def update_window(batch_df: DataFrame) -> Tables:
        combined_df = job.with_earlier("days", batch_df)
        window_end = combined_df.agg(F.max("day")).first()[0]
        daily_summaries = materialize(
            build_grid_summary(
                combined_df.filter(in_window(col("day"), window_end, days)),
                capacity,
                ["day"],
            )
        )
        centers = fit_centers(
            build_grid_summary(daily_summaries, capacity), k, z, capacity
        )
        return {
            "days": daily_summaries,
            "centers": centers.withColumn("window_end", lit(window_end).cast("date")),
        }

    return job.replace(
        _to_coreset_rows(
            points.filter("seen_at is not null"), "to_date(seen_at) as day"
        ),
        update_window,
    )


def in_window(day: Column, window_end: datetime.date | None, days: int) -> Column:
    """Return whether ``day`` is within the ``days`` calendar days ending on ``window_end``, inclusive."""
    end_date = lit(window_end).cast("date")
    return day.between(date_sub(end_date, days - 1), end_date)


def _to_coreset_rows(points: DataFrame, *extra_exprs: str) -> DataFrame:
    return points.selectExpr(
        "point_id", "features", "1L as weight", "0D as side", *extra_exprs
    )
