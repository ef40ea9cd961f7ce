"""Validated inputs and parameters shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallypoint.sources.points import (
    select_parsed_points,
    parse_points,
    filter_valid_points,
)
from tallypoint.sources.tables import read_table

# Vector dimensions, by table.
PLANE_DIMENSION = 2
SET_DIMENSION = 3
LINE_DIMENSION = 7
EMBEDDING_DIMENSION = 64

# Center, outlier and shard counts for the large point tables; center and outlier counts for small sets.
NUM_CENTERS = 10
NUM_OUTLIERS = 100
NUM_SHARDS = 16
NUM_SET_CENTERS = 3
NUM_SET_OUTLIERS = 3

# Number of products per ranking, and shard count for the purchase tables.
TOP_N = 5
NUM_BUYER_SHARDS = 4

# Radii in metres: walking distance between pickups, site coverage, and regional center coverage.
WALK_RADIUS = 50.0
SITE_RADIUS = 150.0
REGION_RADIUS = 150_000.0


def pickups(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read unweighted pickups with valid coordinates, selecting ``point_id, features`` and ``columns``."""
    return filter_valid_points(
        read_table(spark, folder, "pickups"), PLANE_DIMENSION
    ).select("point_id", "features", *columns)


def read_weighted_pickups(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Like ``pickups``, but include ``weight`` and drop rows where it is negative."""
    valid_points = filter_valid_points(
        read_table(spark, folder, "pickups"), PLANE_DIMENSION, "weight"
    )
    return valid_points.select("point_id", "features", "weight", *columns)


def sites(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sites (waiting stands) with valid coordinates."""
    return filter_valid_points(
        read_table(spark, folder, "sites"), PLANE_DIMENSION
    ).drop("weight")


def read_plan_centers(
    spark: SparkSession, folder: str, plan: str | None = None
) -> DataFrame:
    """Read the valid centers of one manually defined plan, or of all plans if ``plan`` is None."""
    centers = filter_valid_points(
        read_table(spark, folder, "center_plans"), PLANE_DIMENSION
    ).drop("weight")
    return centers if plan is None else centers.filter(col("plan_name") == plan)


def read_weighted_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid points of the small weighted sets."""
    return filter_valid_points(
        read_table(spark, folder, "point_sets"), SET_DIMENSION, "weight"
    )


def line_points(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the large point file and return its valid points, using the line id as ``point_id``."""
    return select_parsed_points(
        parse_points(read_table(spark, folder, "vector_lines"), LINE_DIMENSION)
    )
