"""Segment users by clustering their factor vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from reelwise import defaults
from reelwise.functions.vectors import distance


def cluster_users(
    users: DataFrame,
    n_clusters: int = 12,
    max_iter: int = 20,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Run k-means and return ``user_id, cluster_id, distance``, using centroids computed from the final assignments."""
    points = users.select(
        "user_id", "features", array_to_vector("features").alias("point")
    )
    if points.isEmpty():
        assigned = points.withColumn("cluster_id", lit(0))
    else:
        k_means = KMeans(
            k=n_clusters,
            maxIter=max_iter,
            seed=seed,
            featuresCol="point",
            predictionCol="cluster_id",
        )
        assigned = k_means.fit(points).transform(points)
    # Safe to broadcast: one row per cluster, regardless of the number of users.
    centroids = assigned.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(col("point"))).alias("mean")
    )
    with_centroid = assigned.join(broadcast(centroids), "cluster_id")
    return with_centroid.select(
        "user_id", "cluster_id", distance("features", "mean").alias("distance")
    )
