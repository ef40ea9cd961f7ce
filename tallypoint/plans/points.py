"""Queries that load and validate points, compute distances and run distance joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tallypoint.functions.shards import hash_shard
from tallypoint.functions.vectors import is_finite_vector
from tallypoint.jobs.ingest import load_points, validate_and_quarantine_points
from tallypoint.operators import (
    audits,
    balls,
    components,
    distances,
    nearest,
    neighbors,
    nets,
    space,
)
from tallypoint.plans import inputs
from tallypoint.runtime.workspace import materialize, new_scratch_path
from tallypoint.sources.points import to_xy_columns, filter_valid_points
from tallypoint.sources.tables import read_table, table_path, write_table
from tallypoint.sources.text import read_lines


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load the large point file into a vector table, numbering every line and quarantining invalid ones."""
    lines = read_lines(spark, table_path(folder, "vector_lines"))
    return load_points(lines, new_scratch_path(spark, "points"), inputs.LINE_DIMENSION)


def point_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the invalid lines, dimensions and distinct points of each point file."""
    return audits.audit_point_files(read_table(spark, folder, "point_files"))


def weighted_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pickup's validation status, with coordinates and weight for valid rows."""
    validated = validate_and_quarantine_points(
        read_table(spark, folder, "pickups"),
        new_scratch_path(spark, "screened"),
        inputs.PLANE_DIMENSION,
        "weight",
    )
    values = expr(
        "if(status = 'ok', (features[0] as x, features[1] as y, double(weight) as weight), null)"
    )
    return validated.withColumn("usable", values).select(
        "point_id", "status", "usable.*"
    )


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Distribute the pickups evenly across 16 shards using a deterministic hash."""
    shard = hash_shard("point_id", inputs.NUM_SHARDS).alias("shard")
    return read_table(spark, folder, "pickups").select("point_id", shard)


def collapse_duplicate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the vectors of the large point file and write them to a table with their occurrence counts."""
    deduplicated = distances.deduplicate_points(
        inputs.line_points(spark, folder)
    ).withColumnRenamed("point_id", "line_id")
    return write_table(deduplicated, new_scratch_path(spark, "distinct-points")).select(
        "line_id", "weight"
    )


def squared_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each embedding's squared distance to the first valid embedding."""
    scored = distances.squared_distance_to_first(_read_embeddings(spark, folder))
    return scored.selectExpr("point_id as vec_id", "squared_distance")


def euclidean_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each embedding's distance to the first valid embedding with the same label."""
    vectors = _read_embeddings(spark, folder)
    is_valid = expr("features is not null and label is not null")
    anchor_distances = distances.distance_to_anchor(vectors.filter(is_valid), "label")
    all_rows = anchor_distances.unionByName(
        vectors.filter(~is_valid), allowMissingColumns=True
    )
    return all_rows.selectExpr("point_id as vec_id", "anchor_id", "distance")


def pairwise_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance matrix of each small point set, in long format."""
    points = filter_valid_points(
        read_table(spark, folder, "point_sets"), inputs.SET_DIMENSION
    )
    return distances.distance_matrix(points, ["set_id"], inputs.SET_DIMENSION)


def nearest_center(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each pickup to its nearest center in the current plan."""
    assigned = nearest.assign_nearest(
        inputs.pickups(spark, folder),
        inputs.read_plan_centers(spark, folder, "current"),
    )
    return assigned.select("point_id", "center_id", "distance")


def nearest_site(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each pickup to its nearest site, with no distance limit."""
    sites = inputs.sites(spark, folder).withColumnRenamed("site_id", "center_id")
    assigned = nearest.assign_nearest(inputs.pickups(spark, folder), sites)
    return assigned.selectExpr("point_id", "center_id as site_id", "distance")


def uncovered_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find the pickups more than 150 km from every center in the current plan."""
    centers = inputs.read_plan_centers(spark, folder, "current")
    return to_xy_columns(
        nearest.find_uncovered_points(
            inputs.pickups(spark, folder), centers, inputs.REGION_RADIUS
        )
    )


def ball_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find the pickups within 100 m of each site."""
    pairs = balls.members(
        _read_pickup_coordinates(spark, folder),
        to_xy_columns(inputs.sites(spark, folder)),
        100.0,
        "site_id",
    )
    return pairs.select("site_id", "point_id", "distance")


def isolated_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find the pickups with fewer than three neighbors within 50 m."""
    return balls.find_sparse_points(
        _read_pickup_coordinates(spark, folder), inputs.WALK_RADIUS, min_neighbors=3
    )


def ball_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the weight within 50 m of each pickup, counting only points over 50 km from the current plan's centers."""
    index = nearest.CenterIndex(inputs.read_plan_centers(spark, folder, "current"))
    points = to_xy_columns(
        index.with_coverage(inputs.read_weighted_pickups(spark, folder), 50_000.0)
    )
    return balls.ball_weights(
        points.withColumn("weight", expr("if(is_covered, 0L, weight)")),
        inputs.WALK_RADIUS,
    )


def approx_ball_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the weight within 20 km of each pickup, with a radius tolerance of 2 km."""
    estimates = balls.estimate_ball_weights(
        to_xy_columns(inputs.read_weighted_pickups(spark, folder)), 20_000.0, 2_000.0
    )
    return estimates.withColumnRenamed("ball_weight", "weight_estimate")


def densest_ball(spark: SparkSession, folder: str) -> DataFrame:
    """For each fleet, find the pickup with the most same-fleet weight within 50 m."""
    points = inputs.read_weighted_pickups(spark, folder, "fleet_id").filter(
        "fleet_id is not null"
    )
    return balls.find_heaviest_balls(
        to_xy_columns(points), inputs.WALK_RADIUS, ["fleet_id"]
    )


def vector_ball_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find the members of the ball around each point in the large file; ``is_center`` flags the point itself."""
    points, radius = _read_points_and_radius(spark, folder)
    pairs = space.find_vector_ball_members(points, None, radius)
    return pairs.selectExpr(
        "center_id",
        "point_id as member_id",
        "distance",
        "center_id = point_id as is_center",
    )


def vector_ball_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Count the members of the ball around each point in the large file, and flag the densest ball."""
    return space.compute_vector_ball_weights(
        *_read_points_and_radius(spark, folder)
    ).withColumnRenamed("point_id", "line_id")


def radius_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the graph that links pickups at most 50 m apart."""
    return components.find_connected_components(
        _read_pickup_coordinates(spark, folder), inputs.WALK_RADIUS
    )


def radius_net(spark: SparkSession, folder: str) -> DataFrame:
    """Select centers over 150 m apart that cover all pickups within 150 m, and assign each pickup to the nearest."""
    points = _read_pickup_coordinates(spark, folder)
    return nets.assign_to_net(
        points, nets.select_net_centers(points, inputs.SITE_RADIUS), inputs.SITE_RADIUS
    )


def approx_nearest_neighbor(spark: SparkSession, folder: str) -> DataFrame:
    """Find an approximate nearest neighbor for each point in the large file, as a measure of isolation."""
    nearest_neighbors = neighbors.find_approximate_neighbors(
        materialize(inputs.line_points(spark, folder)), inputs.LINE_DIMENSION
    )
    return nearest_neighbors.withColumnRenamed("point_id", "line_id")


def _read_pickup_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return to_xy_columns(inputs.pickups(spark, folder))


def _read_points_and_radius(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, float]:
    """Return the points of the large file and a radius that decreases as the point count grows."""
    points = materialize(inputs.line_points(spark, folder))
    return points, 2.5 / max(points.count(), 1) ** (1 / inputs.LINE_DIMENSION)


def _read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read all embeddings as double-precision points, with null features for invalid vectors."""
    embedding = col("embedding").cast("array<double>")
    features = when(
        is_finite_vector(embedding, inputs.EMBEDDING_DIMENSION), embedding
    ).alias("features")
    return read_table(spark, folder, "embeddings").select(
        col("vec_id").alias("point_id"), "label", features
    )
