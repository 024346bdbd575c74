"""Cluster instruments into styles by return, volatility and liquidity using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.numbers import EPSILON
from closebook.plans.context import JobContext
from closebook.research.series import filter_returns_within_limit
from closebook.session import create_local_df, materialize
from closebook.sources.tables import Table

STYLE_FEATURES = ("mean_return", "volatility", "log_turnover")
MIN_RETURNS = 60
_MIN_TASKS = 8
_POINTS_PER_TASK = 200_000

STYLE_SCALING = Table("style_scaling", "trait string, mean double, deviation double")
STYLE_CENTRES = Table(
    "style_centre",
    "cluster_id int, instruments bigint, "
    + ", ".join(f"{feature}_centre double" for feature in STYLE_FEATURES),
)


def compute_style_features(adjusted_df: DataFrame) -> DataFrame:
    """Compute the style features of each instrument with at least ``MIN_RETURNS`` returns within the price limit."""
    features_df = (
        filter_returns_within_limit(adjusted_df)
        .groupBy("instrument_id")
        .agg(
            F.expr("count(*) AS returns"),
            F.expr("avg(daily_return) AS mean_return"),
            F.expr("stddev_samp(daily_return) AS volatility"),
            F.expr("log1p(avg(greatest(turnover, 0))) AS log_turnover"),
        )
    )
    return features_df.filter(f"returns >= {MIN_RETURNS}").drop("returns")


def cluster_styles(
    context: JobContext, features_df: DataFrame, num_clusters: int = 5, seed: int = 11
) -> DataFrame:
    """Add a ``cluster_id`` and the ``distance`` to its centroid in standardized feature space, and save the model.

    Produces ``num_clusters`` non-empty clusters, or one per distinct point if there are fewer distinct points.
    """
    features_df = materialize(features_df)
    stats_exprs = [
        f"struct(avg({feature}), IF(min({feature}) < max({feature}), stddev_samp({feature}), NULL))"
        for feature in STYLE_FEATURES
    ]
    row_count, *feature_stats = features_df.selectExpr("count(*)", *stats_exprs).first()
    if not row_count:
        return features_df.selectExpr("*", "0 AS cluster_id", "0D AS distance")
    scaling_rows = [
        (feature, mean, stddev)
        for feature, (mean, stddev) in zip(STYLE_FEATURES, feature_stats)
    ]
    zscore_exprs = [
        f"({feature} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for feature, mean, stddev in scaling_rows
    ]
    # K-means initialization samples by row position. Deriving the partitioning and sort order from the data alone
    # makes results reproducible on any Spark cluster.
    vectorized_df = (
        features_df.repartition(
            max(_MIN_TASKS, row_count // _POINTS_PER_TASK), "instrument_id"
        )
        .sortWithinPartitions("instrument_id")
        .selectExpr("*", f"array({', '.join(zscore_exprs)}) AS point")
        .withColumn("features", array_to_vector(F.col("point")))
    )
    model = KMeans(
        k=num_clusters, seed=seed, initSteps=3, tol=0.01, predictionCol="cluster_id"
    ).fit(vectorized_df)
    centroids_df, clustered_df = _fill_empty_clusters(
        model.transform(vectorized_df), num_clusters
    )
    context.warehouse.overwrite(
        STYLE_SCALING,
        create_local_df(context.spark, scaling_rows, STYLE_SCALING.columns).coalesce(1),
    )
    context.warehouse.overwrite(STYLE_CENTRES, centroids_df.coalesce(1))
    return clustered_df.selectExpr(
        "instrument_id", *STYLE_FEATURES, "cluster_id", "distance"
    )


def _fill_empty_clusters(
    assignments_df: DataFrame, num_clusters: int
) -> tuple[DataFrame, DataFrame]:
    """Fill each empty cluster with the point farthest from its current centroid.

    Returns the centroids, and the points with their ``distance`` to the assigned centroid.
    """
    centroid_aggs = [
        F.expr(f"avg(point[{axis}])") for axis in range(len(STYLE_FEATURES))
    ]
    squared_distance = " + ".join(
        f"power(point[{axis}] - {feature}_centre, 2)"
        for axis, feature in enumerate(STYLE_FEATURES)
    )
    while True:
        centroid_rows = (
            assignments_df.groupBy("cluster_id")
            .agg(F.count("*"), *centroid_aggs)
            .collect()
        )
        centroids_df = create_local_df(
            assignments_df.sparkSession, centroid_rows, STYLE_CENTRES.columns
        )
        clustered_df = assignments_df.join(
            F.broadcast(centroids_df), "cluster_id"
        ).selectExpr("*", f"sqrt({squared_distance}) AS distance")
        empty_cluster_ids = set(range(num_clusters)) - {
            row.cluster_id for row in centroid_rows
        }
        farthest = (
            clustered_df.selectExpr("max(struct(distance, point))").first()[0]
            if empty_cluster_ids
            else None
        )
        if farthest is None or farthest.distance < EPSILON:
            return centroids_df, clustered_df
        new_cluster_id = F.when(
            F.col("point") == F.lit(farthest.point), min(empty_cluster_ids)
        ).otherwise(F.col("cluster_id"))
        assignments_df = assignments_df.withColumn("cluster_id", new_cluster_id)
