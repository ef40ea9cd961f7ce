"""Queries that build coresets and select cluster centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, struct

from tallypoint.jobs.clustering import (
    cluster_in_two_rounds,
    label_points,
    run_per_file_kcenter,
    run_two_round_kcenter,
    run_global_kcenter,
)
from tallypoint.jobs.incremental import WeeklyCoresets
from tallypoint.jobs.models import NoveltyModel, SegmentModel, build_customer_features
from tallypoint.jobs.requests import process_two_round_requests
from tallypoint.operators import coresets, kcenter, parameters, robust, selection
from tallypoint.operators.cover import cover_greedily
from tallypoint.operators.kmeans import refine_means
from tallypoint.operators.nearest import assign_nearest
from tallypoint.operators.scoring import compute_covering_radius
from tallypoint.operators.traversal import farthest_first
from tallypoint.plans import inputs
from tallypoint.plans.inputs import (
    NUM_CENTERS,
    NUM_OUTLIERS,
    NUM_SET_CENTERS,
    NUM_SET_OUTLIERS,
    NUM_SHARDS,
)
from tallypoint.runtime.workspace import materialize, new_scratch_path
from tallypoint.sources.points import to_xy_columns, filter_valid_points
from tallypoint.sources.tables import read_table, table_path, write_table

CORESET_SIZE = coresets.coreset_size(NUM_CENTERS, NUM_OUTLIERS)
JOB_COLUMNS = [
    "pick",
    "line_id",
    "point_count",
    "initial_radius",
    "final_radius",
    "guesses",
    "objective",
]
TRAINING_END = "2023-10-01"
NEWEST_MONTH = "2023-12-01"
MOST_HALVINGS = 12


def kcenter_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, cluster and score each point file independently; return one row per center."""
    input_path = table_path(folder, "point_files")
    result = run_per_file_kcenter(
        spark,
        input_path,
        NUM_SET_CENTERS,
        NUM_SET_OUTLIERS,
        new_scratch_path(spark, "direct-kcenter"),
    )
    return result.centers.join(result.summary, "file_name").select(
        "file_name", *JOB_COLUMNS
    )


def direct_kcenter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run greedy k-center on the large point file without coresets; return one row per center."""
    input_path = table_path(folder, "vector_lines")
    output_path = new_scratch_path(spark, "whole-kcenter")
    result = run_global_kcenter(
        spark, input_path, NUM_CENTERS, NUM_OUTLIERS, output_path, inputs.LINE_DIMENSION
    )
    summary_columns = [
        "point_count",
        "initial_radius",
        "final_radius",
        "guesses",
        "uncovered_count",
        "objective",
    ]
    return _cross_join_single_row(result.centers, result.summary).select(
        "pick", "line_id", "ball_weight", *summary_columns
    )


def two_round_kcenter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the large point file using 16 coresets and score on all points; return one row per center."""
    input_path = table_path(folder, "vector_lines")
    output_path = new_scratch_path(spark, "two-round-kcenter")
    result = run_two_round_kcenter(
        spark,
        input_path,
        NUM_CENTERS,
        NUM_OUTLIERS,
        NUM_SHARDS,
        output_path,
        inputs.LINE_DIMENSION,
    )
    return _cross_join_single_row(result.centers, result.summary).select(*JOB_COLUMNS)


def kcenter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a two-round clustering of the pickups in one row: sizes, radii, guesses and objective."""
    return cluster_in_two_rounds(
        inputs.pickups(spark, folder), NUM_CENTERS, NUM_OUTLIERS, NUM_SHARDS
    ).summary


def kcenter_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run two-round clustering on the pickups for each valid request, to compare their objectives."""
    requests = read_table(spark, folder, "run_requests")
    store = process_two_round_requests(
        requests,
        inputs.pickups(spark, folder),
        new_scratch_path(spark, "kcenter-requests"),
    )
    return store.read("summaries").select(
        "request_id", "center_count", "guesses", "objective"
    )


def coreset_kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Label each pickup with its center and an outlier flag, using coresets sized to the table."""
    return label_points(
        inputs.pickups(spark, folder),
        NUM_CENTERS,
        NUM_OUTLIERS,
        new_scratch_path(spark, "labelled-points"),
    )


def recency_weighted_kcenter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write two-round centers for the pickups, decaying weights with a one-month half-life."""
    age_months = (
        f"months_between(date '{NEWEST_MONTH}', trunc(date(loaded_at), 'month'))"
    )
    decayed_weight = expr(
        f"weight / shiftleft(1, int(least(greatest({age_months}, 0), {MOST_HALVINGS})))"
    )
    points = inputs.read_weighted_pickups(spark, folder, "loaded_at").withColumn(
        "weight", decayed_weight
    )
    solution = coresets.two_round_kcenter(
        coresets.with_shards(points, NUM_SHARDS), NUM_CENTERS, NUM_OUTLIERS
    )
    centers = kcenter.explode_centers(solution).selectExpr(
        "pick",
        "point_id",
        "features",
        "covered_weight as newly_covered_weight",
        "radius as final_radius",
        "uncovered_weight as final_uncovered_weight",
    )
    return write_table(centers, new_scratch_path(spark, "recent-weight-centers")).drop(
        "features"
    )


def coreset_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the objectives of the coreset and direct solutions for each small set."""
    points = filter_valid_points(
        read_table(spark, folder, "point_sets"), inputs.SET_DIMENSION
    )
    return selection.compare_coreset_to_direct(
        points, "set_id", NUM_SET_CENTERS, NUM_SET_OUTLIERS, shards=1
    )


def initial_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the initial search radius for each small set."""
    return kcenter.initial_radii(
        inputs.read_weighted_sets(spark, folder),
        ["set_id"],
        NUM_SET_CENTERS,
        NUM_SET_OUTLIERS,
    )


def weighted_kcenter_outliers(
    spark: SparkSession, folder: str, alpha: float = 0.0
) -> DataFrame:
    """Select centers for each small weighted set, allowing a total outlier weight of 3."""
    solutions = kcenter.radius_search(
        inputs.read_weighted_sets(spark, folder),
        ["set_id"],
        NUM_SET_CENTERS,
        NUM_SET_OUTLIERS,
        alpha,
    )
    return kcenter.explode_centers(solutions).selectExpr(
        "set_id",
        "pick",
        "point_id",
        "radius as final_radius",
        "guess as guesses",
        "uncovered_weight",
    )


def radius_guess_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return every radius guess for each small set, under three outlier budgets."""
    problems = inputs.read_weighted_sets(spark, folder).withColumn(
        "z", explode(lit([0, 1, 3]))
    )
    guesses = kcenter.radius_search(
        problems, ["set_id", "z"], NUM_SET_CENTERS, col("z"), trace=True
    )
    return guesses.selectExpr(
        "set_id",
        "z",
        "guess",
        "radius",
        "size(centers) as center_count",
        "uncovered_weight",
    )


def greedy_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select 10 centers, each at the pickup with the most uncovered weight within 50 m."""
    points = to_xy_columns(inputs.read_weighted_pickups(spark, folder))
    return cover_greedily(points, NUM_CENTERS, inputs.WALK_RADIUS).drop("features")


def farthest_first_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 111 points of a farthest-first traversal of the entire large point file."""
    centers = farthest_first(inputs.line_points(spark, folder), [], CORESET_SIZE)
    return centers.selectExpr("pick", "point_id as line_id", "gap as distance")


def fleet_kcenter(spark: SparkSession, folder: str) -> DataFrame:
    """Return 10 farthest-first centers per fleet, with their cluster sizes and radii."""
    points = inputs.pickups(spark, folder, "fleet_id").filter("fleet_id is not null")
    return farthest_first(points, ["fleet_id"], NUM_CENTERS).select(
        "fleet_id", "pick", "point_id", "point_count", "radius"
    )


def weighted_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write a weighted coreset of 111 points for each shard of the pickups."""
    sharded = coresets.with_balanced_shards(inputs.pickups(spark, folder), CORESET_SIZE)
    coreset = write_table(
        coresets.build_shard_coresets(sharded, CORESET_SIZE),
        new_scratch_path(spark, "coreset"),
    )
    return to_xy_columns(coreset).select(
        "shard", "pick", "point_id", "x", "y", "weight"
    )


def coreset_error_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the approximation error of four coreset sizes on each shard of the pickups."""
    return coresets.coreset_errors(
        coresets.with_shards(inputs.pickups(spark, folder), NUM_SHARDS),
        [7, 11, 111, 310],
    )


def coreset_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store a coreset for each ingestion week, then merge them into one for the full history."""
    weekly_coresets = WeeklyCoresets(
        spark, new_scratch_path(spark, "weekly-coresets"), CORESET_SIZE
    )
    weekly_coresets.build_missing(inputs.pickups(spark, folder, "loaded_at"))
    return weekly_coresets.merged().drop("features")


def approx_weighted_kcenter(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 10 centers to all weighted pickups (a 6-approximation) and compute their exact covering radius."""
    points = inputs.read_weighted_pickups(spark, folder)
    centers = materialize(robust.fit_robust_centers(points, NUM_CENTERS, NUM_OUTLIERS))
    score = compute_covering_radius(
        assign_nearest(points, centers), lit(NUM_OUTLIERS)
    ).drop("allowed_weight")
    return _cross_join_single_row(
        to_xy_columns(centers).withColumnRenamed("center_id", "point_id"), score
    )


def kcenter_outlier_share(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 10 centers to the large point file with a 1% outlier budget; exclude the farthest 2% from scoring."""
    points = materialize(inputs.line_points(spark, folder))
    z = points.count() // 100
    centers = robust.fit_bicriteria_centers(points, NUM_CENTERS, z)
    scored = _cross_join_single_row(
        centers, compute_covering_radius(assign_nearest(points, centers), lit(2 * z))
    )
    return scored.selectExpr(
        "center_id as line_id",
        "total_weight as point_count",
        f"{z}L as z",
        "radius as objective",
    )


def kcenter_multi_start(spark: SparkSession, folder: str) -> DataFrame:
    """Run six seeded two-round clusterings of the pickups and compare their centers with the best run's."""
    return to_xy_columns(
        selection.run_multi_start(
            inputs.pickups(spark, folder), NUM_CENTERS, NUM_OUTLIERS, runs=6
        )
    )


def kcenter_parameter_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Return centers for the large point file, selecting k and z from its objective curves."""
    centers = parameters.choose_parameters(
        materialize(inputs.line_points(spark, folder))
    )
    return centers.withColumnRenamed("center_id", "line_id")


def kcenter_model_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model on the pickups before October, then reload it and flag novel pickups."""
    dated = inputs.pickups(spark, folder, "seen_at").filter("seen_at is not null")
    points = dated.selectExpr(
        "point_id",
        "features",
        f"seen_at < timestamp_ntz '{TRAINING_END}' as is_training",
    )
    path = new_scratch_path(spark, "novelty-model")
    NoveltyModel.fit(points.filter("is_training"), NUM_CENTERS, NUM_OUTLIERS).save(path)
    return NoveltyModel.load(spark, path).score(points).drop("features")


def kmeans_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Run standard k-means on the large point file, to show how untrimmed outliers inflate cluster radii."""
    points = materialize(inputs.line_points(spark, folder))
    initial_centers = farthest_first(points, [], NUM_CENTERS).selectExpr(
        "pick as center_id", "features"
    )
    clusters = refine_means(points, initial_centers, inputs.LINE_DIMENSION)
    return clusters.withColumnsRenamed(
        {"features": "centroid", "member_count": "point_count"}
    )


def trimmed_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the proposed plan with k-means iterations that ignore the 100 farthest pickups."""
    initial_centers = inputs.read_plan_centers(spark, folder, "proposed")
    clusters = refine_means(
        inputs.pickups(spark, folder),
        initial_centers,
        inputs.PLANE_DIMENSION,
        NUM_OUTLIERS,
    )
    return to_xy_columns(clusters).select(
        "cluster_id", "x", "y", "member_count", "squared_cost"
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into 10 segments by purchase volume and flag the top 100 outliers."""
    customers = build_customer_features(read_table(spark, folder, "purchases"))
    model = SegmentModel.fit(customers, NUM_CENTERS, NUM_OUTLIERS)
    model.save(new_scratch_path(spark, "segment-model"))
    return model.segment(customers, NUM_OUTLIERS).select(
        "customer_id",
        "product_count",
        "purchase_rows",
        "center_customer_id",
        "distance",
        "is_outlier",
    )


def _cross_join_single_row(frame: DataFrame, single_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row DataFrame to every row of ``frame``."""
    return frame.withColumn("_row", single_row.select(struct("*")).scalar()).select(
        *frame.columns, "_row.*"
    )
