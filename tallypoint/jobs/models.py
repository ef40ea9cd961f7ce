"""Clustering models that can be fitted, saved, loaded and applied to new data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr, lit, ln

from tallypoint.operators.nearest import assign_nearest
from tallypoint.operators.popularity import filter_product_purchases
from tallypoint.operators.ranking import with_row_number
from tallypoint.operators.robust import fit_robust_centers
from tallypoint.operators.scoring import (
    objective,
    compute_objectives,
    with_outlier_flag,
)
from tallypoint.operators.traversal import farthest_first
from tallypoint.runtime.workspace import CountedFrame, create_local_table, materialize

CUSTOMER_FEATURES = ["product_count", "purchase_rows", "total_quantity"]


@dataclass(frozen=True)
class NoveltyModel:
    """Novelty detector that flags points beyond a distance threshold from outlier-robust centers."""

    centers: DataFrame
    threshold: float
    k: int
    z: int

    @classmethod
    def fit(cls, points: DataFrame, k: int, z: int) -> NoveltyModel:
        """Fit centers and use the training objective as the threshold, so at most ``z`` training points exceed it."""
        points = points.select("point_id", "features")
        centers = materialize(fit_robust_centers(points, k, z))
        threshold = (
            points.sparkSession.range(1)
            .select(objective(assign_nearest(points, centers), z))
            .first()[0]
        )
        return cls(centers, threshold or 0.0, k, z)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NoveltyModel:
        return cls(
            spark.read.parquet(f"{path}/centers"),
            *spark.read.parquet(f"{path}/settings").first(),
        )

    def save(self, path: str) -> None:
        self.centers.write.parquet(f"{path}/centers")
        row = (self.threshold, self.k, self.z)
        schema = "threshold double, k int, z bigint"
        create_local_table(self.centers.sparkSession, [row], schema).write.parquet(
            f"{path}/settings"
        )

    def score(self, points: DataFrame) -> DataFrame:
        """Add ``center_point_id, distance, threshold, is_outlier``. Returns no rows if the model has no centers."""
        assigned = assign_nearest(points, self.centers).withColumnRenamed(
            "center_id", "center_point_id"
        )
        threshold = lit(self.threshold)
        return assigned.withColumns(
            {"threshold": threshold, "is_outlier": col("distance") > threshold}
        )


def build_customer_features(transactions: DataFrame) -> DataFrame:
    """Compute ``CUSTOMER_FEATURES`` per identified customer and assign a ``point_id`` in customer id order."""
    per_product = (
        filter_product_purchases(transactions.filter("customer_id != ''"))
        .groupBy("customer_id", "product_id")
        .agg(
            count("*").alias("rows"),
            expr("sum(cast(quantity as decimal(19, 0))) as quantity"),
        )
    )
    customers = per_product.groupBy("customer_id").agg(
        count("*").alias("product_count"),
        F.sum("rows").alias("purchase_rows"),
        F.sum("quantity").alias("total_quantity"),
    )
    return with_row_number(customers, [], ["customer_id"], "point_id")


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes log-transformed customer features using their means and standard deviations."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, customers: DataFrame) -> FeatureScaler:
        means = [expr(f"coalesce(avg(ln({name})), 0)") for name in CUSTOMER_FEATURES]
        stddevs = [
            expr(f"if(min({name}) < max({name}), stddev_pop(ln({name})), 0)")
            for name in CUSTOMER_FEATURES
        ]
        return cls(*customers.agg(array(*means), array(*stddevs)).first())

    def features(self) -> Column:
        """Return the standardized feature vector, with zero-variance features set to 0."""
        feature_stats = zip(CUSTOMER_FEATURES, self.means, self.deviations)
        return array(
            *[
                (ln(name) - mean) / stddev if stddev else lit(0.0)
                for name, mean, stddev in feature_stats
            ]
        )


@dataclass(frozen=True)
class SegmentModel:
    """Customer segmentation model consisting of a feature scaler and the customers chosen as cluster centers."""

    scaling: FeatureScaler
    centers: DataFrame

    @classmethod
    def fit(cls, customers: DataFrame, k: int, z: int) -> SegmentModel:
        """Fit both robust and plain farthest-first centers, and keep the set with the lower objective."""
        scaler = FeatureScaler.fit(customers)
        points = customers.select("point_id", scaler.features().alias("features"))
        robust_centers = fit_robust_centers(points, k, z).selectExpr(
            "true as is_robust", "center_id", "features"
        )
        candidates = materialize(
            robust_centers.union(
                farthest_first(points, [], k).selectExpr(
                    "false", "point_id", "features"
                )
            )
        )

        scores = compute_objectives(points, candidates, "is_robust", [z])
        best_centers = candidates.join(
            scores.orderBy("objective", desc("is_robust")).limit(1),
            "is_robust",
            "left_semi",
        )
        id_lookup = customers.selectExpr(
            "point_id as center_id", "customer_id as center_customer_id"
        )
        return cls(
            scaler,
            materialize(
                id_lookup.join(
                    CountedFrame(best_centers.drop("is_robust"), k).for_join(),
                    "center_id",
                )
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        scaler_row = spark.read.parquet(f"{path}/scaling").first()
        return cls(
            FeatureScaler(scaler_row.means, scaler_row.deviations),
            spark.read.parquet(f"{path}/centers"),
        )

    def save(self, path: str) -> None:
        self.centers.write.parquet(f"{path}/centers")
        row = (CUSTOMER_FEATURES, self.scaling.means, self.scaling.deviations)
        schema = "features array<string>, means array<double>, deviations array<double>"
        create_local_table(self.centers.sparkSession, [row], schema).write.parquet(
            f"{path}/scaling"
        )

    def segment(self, customers: DataFrame, z: int) -> DataFrame:
        """Add ``center_customer_id``, ``distance`` and ``is_outlier``, which flags the ``z`` farthest customers."""
        assigned = assign_nearest(
            customers.withColumn("features", self.scaling.features()), self.centers
        )
        id_lookup = CountedFrame(
            self.centers.select("center_id", "center_customer_id"), self.centers.count()
        )
        return (
            with_outlier_flag(assigned, z)
            .join(id_lookup.for_join(), "center_id")
            .drop("center_id")
        )
