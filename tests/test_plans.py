"""Tests for the physical plan properties that scalability depends on."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from tallypoint.errors import InvalidArgument
from tallypoint.operators.scoring import compute_covering_radius
from tallypoint.plans import points, purchases, scoring
from tallypoint.runtime.workspace import CountedFrame, materialize, get_checkpoint_dir


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data, plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]",
        plan_of(purchases.country_purchases(spark, sample_data)),
    )[1]
    assert (
        "GreaterThan(quantity,0)" in pushed_filters
        and "EqualTo(country,Italy)" in pushed_filters
    )
    read_schema = (
        "ReadSchema: struct<product_id:string,quantity:bigint,customer_id:string>"
    )
    assert read_schema in plan_of(purchases.product_popularity(spark, sample_data))


def test_top_n_limit_is_applied_before_shuffle(spark, sample_data, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        purchases.top_products(spark, sample_data)
    )
    assert re.search(
        r"WindowGroupLimit .* 101, Partial",
        plan_of(scoring.shard_farthest_distances(spark, sample_data)),
    )


def test_inlined_centers_avoid_shuffles_joins_and_python_udfs(
    spark, sample_data, plan_of
):
    assert not re.search(
        "Exchange|Join|Python|Arrow", plan_of(points.nearest_center(spark, sample_data))
    )


def test_centers_above_inline_limit_use_one_arrow_udf_without_shuffle(
    spark, sample_data, plan_of, limits
):
    limits(inline_coordinates=0)
    plan = plan_of(points.uncovered_points(spark, sample_data))
    assert count_shuffles(plan) == 0 and plan.count("ArrowEvalPython") == 1


def test_radius_join_is_equi_join_with_one_shuffle_per_side(
    spark, sample_data, plan_of
):
    plan = plan_of(points.ball_members(spark, sample_data))
    assert "SortMergeJoin [bucket" in plan and count_shuffles(plan) == 2


def test_global_covering_radius_avoids_nested_loop_join(spark, plan_of):
    radius_df = compute_covering_radius(
        spark.range(50).selectExpr("double(id) as distance"), lit(3)
    )
    assert not re.search("NestedLoop|Cartesian", plan_of(radius_df))


def test_broadcast_respects_row_limit(spark, plan_of, limits):
    limits(broadcast_rows=5)
    assert "BroadcastHashJoin" in plan_of(
        spark.range(9).join(CountedFrame.of(spark.range(5)).for_join(), "id")
    )
    assert "SortMergeJoin" in plan_of(
        spark.range(9).join(CountedFrame.of(spark.range(6)).for_join(), "id")
    )


@pytest.mark.parametrize("count", [CountedFrame.of, CountedFrame.stored])
def test_broadcast_respects_byte_limit_for_wide_rows(spark, limits, count):
    limits(broadcast_bytes=10_000)
    narrow_df, wide_df = (
        spark.range(3).selectExpr(f"array(array_repeat(id, {length})) as cell")
        for length in (300, 500)
    )
    assert count(narrow_df).is_small and not count(wide_df).is_small
    assert sorted(count(narrow_df).frame.collect()) == narrow_df.collect()


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark):
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def test_checkpoint_dir_follows_session_config(spark, tmp_path):
    original_dir = get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    with mock.patch.object(type(spark.conf), "get", return_value=original_dir):
        materialize(spark.range(3))
    assert not list(tmp_path.rglob("part-*"))


@pytest.mark.parametrize(
    "master, setting", [("yarn", "hdfs:///shared"), ("yarn", None), ("local[2]", None)]
)
def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    master, setting, tmp_path
):
    session = mock.Mock(
        **{"conf.get.return_value": setting, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    if master == "yarn" and not setting:
        with pytest.raises(InvalidArgument, match="spark.checkpoint.dir"):
            get_checkpoint_dir(session)
        return
    with mock.patch("tempfile.mkdtemp", return_value=str(tmp_path)):
        assert get_checkpoint_dir(session) == (setting or str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        setting or str(tmp_path)
    )
