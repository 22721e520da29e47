"""K-means clustering of daily province traffic profiles, with distances to the nearest centroid."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from topupwatch.session import materialize
from topupwatch.sources.tables import read_facts

_MAX_ITERATIONS = 1000
_SEEDS = range(20)


def build_daily_profiles(facts: DataFrame, min_orders: int) -> DataFrame:
    """Build a ``profile`` of 24 hourly shares per day and province with at least ``min_orders``."""
    return (
        facts.groupBy("day", "province_code", expr("int(hour) AS hour"))
        .count()
        .groupBy("day", "province_code")
        .agg(
            expr("sum(count) AS total"),
            expr("map_from_entries(collect_list(struct(hour, count))) AS hours"),
        )
        .filter(col("total") >= min_orders)
        .selectExpr(
            "* EXCEPT (hours)",
            "transform(sequence(0, 23), hour -> coalesce(hours[hour], 0) / total) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` to its centroid to materialized ``profiles``."""
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.selectExpr("*", "0 AS cluster_no", "0D AS distance")
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    model = _fit_without_empty_cluster(features_df, num_clusters)
    centroids = array(*(lit(centroid) for centroid in model.clusterCenters()))
    squared_diffs = "zip_with(profile, centre, (share, usual) -> pow(share - usual, 2))"
    return (
        model.transform(features_df)
        .withColumn("centre", centroids[col("cluster_no")])
        .selectExpr(
            *profiles.columns,
            "cluster_no",
            f"sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square)) AS distance",
        )
    )


def province_traffic_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 3, min_orders: int = 5
) -> DataFrame:
    """Cluster province-day pairs by their hourly traffic distribution."""
    profiles = materialize(
        build_daily_profiles(read_facts(spark, data_dir), min_orders), "profiles"
    )
    return cluster_profiles(profiles, num_clusters).drop("profile")


def _fit_without_empty_cluster(
    features_df: DataFrame, num_clusters: int
) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=1e-9,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster_no",
        ).fit(features_df)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"the centres still moved after {_MAX_ITERATIONS} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"no start gave {num_clusters} non-empty clusters")
