"""Clustering jobs that read point files or tables and write centers and summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, when

from tallypoint.errors import validate_integer
from tallypoint.operators.audits import describe_point_files
from tallypoint.operators.coresets import (
    coreset_size,
    two_round_kcenter,
    with_balanced_shards,
    with_shards,
)
from tallypoint.operators.kcenter import explode_centers, radius_search
from tallypoint.operators.nearest import assign_nearest
from tallypoint.operators.scoring import objective, with_outlier_flag
from tallypoint.runtime.files import require_empty_output
from tallypoint.runtime.workspace import CountedFrame, materialize
from tallypoint.sources.points import (
    INVALID_POINT_MESSAGE,
    select_quarantined_lines,
    select_parsed_points,
    parse_single_point_set,
    parse_points,
)
from tallypoint.sources.tables import write_table
from tallypoint.sources.text import read_lines, raise_on_bad_lines


@dataclass(frozen=True)
class ClusteringResult:
    """Clustering job output: ``centers`` has one row per center and ``summary`` one row per problem solved."""

    centers: DataFrame
    summary: DataFrame

    def write(self, output_path: str) -> ClusteringResult:
        """Write both tables under ``output_path`` and return a result backed by the written files."""
        centers = write_table(self.centers, f"{output_path}/centers")
        return ClusteringResult(
            centers, write_table(self.summary, f"{output_path}/summary")
        )


def run_per_file_kcenter(
    spark: SparkSession, input_path: str, k: int | str, z: int | str, output_path: str
) -> ClusteringResult:
    """Solve an independent k-center problem for each point file under ``input_path``.

    Writes ``centers``, ``summary`` and ``skipped``, which lists files with malformed lines or mixed
    dimensions. Each file's objective excludes exactly the points that its solution leaves uncovered.
    """
    k = validate_integer("k", k, 1)
    z = validate_integer("z", z, 0)
    require_empty_output(spark, output_path)
    parsed = materialize(parse_points(read_lines(spark, input_path)).drop("line"))
    bad_lines_message = format_string(
        "%d of %d lines are not finite numbers", "bad_lines", "line_count"
    )
    mixed_dims_message = format_string(
        "lines have from %d to %d fields", "min_dimension", "max_dimension"
    )
    reason = (
        when(col("bad_lines") > 0, bad_lines_message)
        .otherwise(mixed_dims_message)
        .alias("reason")
    )
    skipped = CountedFrame.of(
        describe_point_files(parsed).filter("not is_usable").select("file_name", reason)
    )
    skipped.frame.write.parquet(f"{output_path}/skipped")
    valid_rows = parsed.join(skipped.for_join(), "file_name", "left_anti")

    solutions = materialize(
        radius_search(
            select_parsed_points(valid_rows, "file_name"), ["file_name"], k, z
        )
    )
    summary = _build_summary(
        solutions.withColumnRenamed("covered_radius", "objective"),
        "file_name",
        k=k,
        z=z,
    )
    centers = explode_centers(solutions).selectExpr(
        "file_name", "pick", "point_id as line_id", "features"
    )
    return ClusteringResult(centers, summary).write(output_path)


def run_global_kcenter(
    spark: SparkSession,
    input_path: str,
    k: int | str,
    z: int | str,
    output_path: str,
    dimension: int | None = None,
    strict: bool = False,
) -> ClusteringResult:
    """Cluster all points under ``input_path`` by running the greedy cover on the full dataset, without coresets.

    Writes ``centers``, ``summary`` and ``quarantine``; strict mode fails on a malformed line instead.
    The objective is the maximum distance from a covered point to its nearest center.
    """
    k = validate_integer("k", k, 1)
    z = validate_integer("z", z, 0)
    points = _read_valid_points(spark, input_path, output_path, dimension, strict)
    solution = materialize(radius_search(points, [], k, z))
    solution = solution.withColumnsRenamed(
        {"covered_radius": "objective", "uncovered_weight": "uncovered_count"}
    )
    centers = explode_centers(solution).selectExpr(
        "pick", "point_id as line_id", "features", "ball_weight"
    )
    return ClusteringResult(
        centers, _build_summary(solution, "uncovered_count", k=k, z=z)
    ).write(output_path)


def run_two_round_kcenter(
    spark: SparkSession,
    input_path: str,
    k: int | str,
    z: int | str,
    num_shards: int | str,
    output_path: str,
    dimension: int | None = None,
    strict: bool = False,
) -> ClusteringResult:
    """Cluster all points under ``input_path`` together, using one coreset per shard.

    Writes ``centers``, ``summary`` and ``quarantine``; strict mode fails on a malformed line instead.
    ``dimension`` defaults to the most common one in the input. The objective is evaluated on the full dataset.
    """
    k = validate_integer("k", k, 1)
    z = validate_integer("z", z, 0)
    num_shards = validate_integer("L", num_shards, 1)
    result = cluster_in_two_rounds(
        _read_valid_points(spark, input_path, output_path, dimension, strict),
        k,
        z,
        num_shards,
    )
    return ClusteringResult(
        result.centers.withColumnRenamed("point_id", "line_id"), result.summary
    ).write(output_path)


def cluster_in_two_rounds(
    points: DataFrame, k: int, z: int, num_shards: int
) -> ClusteringResult:
    """Run two-round clustering and return the centers and a one-row summary; both are empty for empty input."""
    solution = two_round_kcenter(with_shards(points, num_shards), k, z)
    centers = explode_centers(solution).select("pick", "point_id", "features")
    assigned = assign_nearest(points, centers.withColumnRenamed("pick", "center_id"))
    return ClusteringResult(
        centers,
        _build_summary(
            solution.select("*", objective(assigned, z)), k=k, z=z, shards=num_shards
        ),
    )


def label_points(points: DataFrame, k: int, z: int, output_path: str) -> DataFrame:
    """Cluster points using automatically sized shards, and label each with its center and an outlier flag.

    Writes ``centers`` and ``points``, the latter partitioned by ``is_outlier``.
    Returns ``point_id, center_point_id, distance, is_outlier``.
    """
    require_empty_output(points.sparkSession, output_path)
    solution = two_round_kcenter(with_balanced_shards(points, coreset_size(k, z)), k, z)
    centers = write_table(
        explode_centers(solution).select("pick", "point_id", "features"),
        f"{output_path}/centers",
    )
    centers = centers.toDF("center_id", "center_point_id", "features")
    labelled = (
        with_outlier_flag(assign_nearest(points, centers), z)
        .join(CountedFrame(centers.drop("features"), k).for_join(), "center_id")
        .select("point_id", "center_point_id", "distance", "is_outlier")
    )
    return write_table(labelled, f"{output_path}/points", partition_by="is_outlier")


def _read_valid_points(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dimension: int | None,
    strict: bool,
) -> DataFrame:
    """Return the valid input points. Malformed lines are quarantined, or raise an error in strict mode."""
    require_empty_output(spark, output_path)
    parsed = materialize(
        parse_single_point_set(read_lines(spark, input_path), dimension)
    )
    if strict:
        raise_on_bad_lines(select_quarantined_lines(parsed), INVALID_POINT_MESSAGE)
    select_quarantined_lines(parsed).write.parquet(f"{output_path}/quarantine")
    return select_parsed_points(parsed)


def _build_summary(
    solutions: DataFrame, *leading_columns: str, **parameters: int
) -> DataFrame:
    parameter_exprs = [f"{value} as {name}" for name, value in parameters.items()]
    return solutions.selectExpr(
        *leading_columns,
        "point_count",
        *parameter_exprs,
        "initial_radius",
        "radius as final_radius",
        "guess as guesses",
        "objective",
    )
