"""Tests for the clustering jobs, using small point files with hand-computed solutions."""

import math

import pytest

from tallypoint.cli import main
from tallypoint.errors import BadInput, InvalidArgument, MissingInput
from tallypoint.jobs.clustering import (
    label_points,
    run_per_file_kcenter,
    run_two_round_kcenter,
)
from tallypoint.jobs.models import NoveltyModel, SegmentModel, build_customer_features
from tallypoint.operators.coresets import build_shard_coresets, with_shards
from tallypoint.runtime.workspace import create_local_table
from tests.support import make_points_df, collect_sorted_rows

# Sample point sets: three clusters of four points each, two points between them, and outliers.
CLOSE_CLUSTERS = [
    *[(1, 1), (1.1, 1.1), (0.9, 0.9), (1, 0.9)],
    *[(4, 1), (4.1, 1.1), (3.9, 0.9), (4, 0.9)],
    *[(1, 4), (1.1, 4.1), (0.9, 3.9), (1, 3.9)],
    *[(2, 2), (2.2, 2), (4, 4)],
]
DISTANT_CLUSTERS = [
    *[(1, 1), (1.1, 1.1), (0.9, 0.9), (1, 0.9)],
    *[(10, 1), (10.1, 1.1), (9.9, 0.9), (10, 0.9)],
    *[(1, 10), (1.1, 10.1), (0.9, 9.9), (1, 9.9)],
    *[(2, 2), (2.2, 2), (50, 50), (-50, -50)],
]


def write_points(path, points):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(f"{x}, {y}" for x, y in points))
    return str(path)


@pytest.mark.parametrize(
    "z, final_radius, guesses, centers, objective",
    [
        (3, 0.05, 1, [0, 4, 8], math.sqrt(0.02)),
        (1, 0.8, 5, [0, 4, 8], math.sqrt(2.44)),
        (0, 1.6, 6, [0], math.sqrt(18)),
    ],
)
def test_per_file_kcenter_solution(
    spark, tmp_path, z, final_radius, guesses, centers, objective
):
    run_per_file_kcenter(
        spark,
        write_points(tmp_path / "knots.txt", CLOSE_CLUSTERS),
        3,
        z,
        str(tmp_path / "out"),
    )
    (summary,) = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/summary")).drop("file_name")
    )
    assert summary == pytest.approx((15, 3, z, 0.05, final_radius, guesses, objective))
    center_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/centers")), "pick", "line_id", "features"
    )
    assert center_rows == [
        (pick, line_id, list(CLOSE_CLUSTERS[line_id]))
        for pick, line_id in enumerate(centers, start=1)
    ]


def test_each_input_file_is_solved_or_skipped_with_reason(spark, tmp_path):
    write_points(tmp_path / "in/a.txt", CLOSE_CLUSTERS)
    (tmp_path / "in/b.txt").write_text("1,2,3\n1,2,3\n")
    (tmp_path / "in/c.txt").write_text("1,2\nx,y\n")
    (tmp_path / "in/d.txt").write_text("1,2\n1,2,3\n")
    assert (
        main(
            [
                "kcenter",
                str(tmp_path / "in"),
                "3",
                "3",
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )

    solved = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/summary")),
        "file_name",
        "point_count",
        "guesses",
    )
    assert [(name[-5:], *rest) for name, *rest in solved] == [
        ("a.txt", 15, 1),
        ("b.txt", 2, 1),
    ]
    skipped = [
        (name[-5:], reason)
        for name, reason in collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out/skipped"))
        )
    ]
    assert skipped == [
        ("c.txt", "1 of 2 lines are not finite numbers"),
        ("d.txt", "lines have from 2 to 3 fields"),
    ]


def test_single_shard_coreset(spark):
    coreset_df = build_shard_coresets(
        with_shards(make_points_df(spark, DISTANT_CLUSTERS), 1), 7
    )
    weighted_points = [
        row[1:] for row in collect_sorted_rows(coreset_df, "pick", "point_id", "weight")
    ]
    assert weighted_points == [
        (0, 4),
        (15, 1),
        (14, 1),
        (5, 1),
        (9, 4),
        (13, 2),
        (6, 3),
    ]


def test_two_round_solution(spark, tmp_path):
    path = write_points(tmp_path / "knots.txt", DISTANT_CLUSTERS)
    assert (
        main(
            [
                "two-round",
                path,
                "3",
                "3",
                "1",
                "--strict",
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    (summary,) = collect_sorted_rows(spark.read.parquet(str(tmp_path / "out/summary")))
    assert summary == pytest.approx(
        (16, 3, 3, 1, math.sqrt(0.02), math.sqrt(0.08), 2, math.sqrt(2))
    )
    center_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "out/centers")))
    assert center_rows == [
        (pick, line_id, list(DISTANT_CLUSTERS[line_id]))
        for pick, line_id in enumerate([0, 5, 9], start=1)
    ]


def test_two_round_job_quarantines_bad_lines_or_fails_when_strict(spark, tmp_path):
    (tmp_path / "points.txt").write_text("0,0\n1,2,3\n3,4\nNaN,1\n")
    arguments = (spark, str(tmp_path / "points.txt"), 1, 5, 2, str(tmp_path / "out"))
    with pytest.raises(BadInput, match="line id 1: '1,2,3'"):
        run_two_round_kcenter(*arguments, strict=True)
    assert collect_sorted_rows(
        run_two_round_kcenter(*arguments).summary, "point_count", "objective"
    ) == [(2, None)]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")), "line", "status"
    )
    assert quarantined_rows == [("1,2,3", "wrong_length"), ("NaN,1", "not_numeric")]


@pytest.mark.parametrize(
    "k, z, shards", [(0, 3, 1), (3, -1, 1), (3, 3, 0), ("3.5", 3, 1)]
)
def test_two_round_job_rejects_invalid_parameters(spark, tmp_path, k, z, shards):
    path = write_points(tmp_path / "knots.txt", DISTANT_CLUSTERS)
    with pytest.raises(InvalidArgument):
        run_two_round_kcenter(spark, path, k, z, shards, str(tmp_path / "out"))


def test_per_file_job_rejects_invalid_parameters_and_missing_input(spark, tmp_path):
    input_path = write_points(tmp_path / "knots.txt", DISTANT_CLUSTERS)
    output_path = str(tmp_path / "out")
    for k, z in [(0, 3), (3, -1)]:
        with pytest.raises(InvalidArgument):
            run_per_file_kcenter(spark, input_path, k, z, output_path)
    with pytest.raises(MissingInput):
        run_per_file_kcenter(spark, str(tmp_path / "absent"), 3, 3, output_path)


@pytest.mark.parametrize(
    "arguments", [["points.txt", "3", "3"], ["points.txt", "3", "3", "1", "1"]]
)
def test_cli_rejects_wrong_argument_count(spark, arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["two-round", *arguments], spark)


def test_labelled_points_are_partitioned_by_outlier_flag(spark, tmp_path):
    label_points(make_points_df(spark, DISTANT_CLUSTERS), 3, 2, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "points/is_outlier=true")), "point_id"
    ) == [(14,), (15,)]
    assert spark.read.parquet(str(tmp_path / "points/is_outlier=false")).count() == 14
    assert spark.read.parquet(str(tmp_path / "centers")).columns == [
        "pick",
        "point_id",
        "features",
    ]


def test_loaded_novelty_model_flags_point_in_unseen_region(spark, tmp_path):
    NoveltyModel.fit(make_points_df(spark, DISTANT_CLUSTERS), 3, 4).save(str(tmp_path))
    model = NoveltyModel.load(spark, str(tmp_path))
    assert (model.k, model.z, model.threshold) == (3, 4, pytest.approx(math.sqrt(0.02)))
    new_points_df = make_points_df(spark, [(10.05, 1.0), (10.0, 10.0)])
    assert collect_sorted_rows(
        model.score(new_points_df), "point_id", "is_outlier"
    ) == [(0, False), (1, True)]


def test_loaded_segment_model_preserves_scaling_and_segments(spark, tmp_path):
    # Synthetic customers with one purchase of the same product each, so only quantity varies.
    rows = [
        ("P", f"c{i}", quantity) for i, quantity in enumerate([1, 1, 2, 50, 60, 10**12])
    ]
    customers_df = build_customer_features(
        create_local_table(
            spark, rows, "product_id string, customer_id string, quantity bigint"
        )
    )
    fitted = SegmentModel.fit(customers_df, 2, 1)
    fitted.save(str(tmp_path))
    loaded = SegmentModel.load(spark, str(tmp_path))

    assert loaded.scaling == fitted.scaling and loaded.scaling.deviations[:2] == [0, 0]
    _, center_ids, outlier_flags = zip(
        *collect_sorted_rows(
            loaded.segment(customers_df, 1),
            "customer_id",
            "center_customer_id",
            "is_outlier",
        )
    )
    assert (
        len(set(center_ids[:3])) == len(set(center_ids[3:])) == 1
        and center_ids[0] != center_ids[3]
    )
    assert outlier_flags == (False,) * 5 + (True,)
