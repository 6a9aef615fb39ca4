"""K-means clustering of articles by their L2-normalized vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from newsloom.functions.vectors import is_nonzero, l2_normalize
from newsloom.sources.scratch import materialize


def squared_distance_sql(left: str, right: str) -> str:
    """Return a SQL expression for the squared Euclidean distance between two vectors."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap)"


def fit(
    vectors: DataFrame, k: int = 12, iterations: int = 30, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the L2-normalized `vector`. Return each article's `cluster` and each cluster's `centre`."""
    points = materialize(
        _normalize_vectors(vectors),
        dimensions="coalesce(max(size(vector)), 1)",
        varied="min(xxhash64(vector)) < max(xxhash64(vector))",
    )
    assignments = points.frame.withColumn("cluster", lit(0))
    if points.totals["varied"]:
        features = points.frame.withColumn("features", array_to_vector("vector"))
        kmeans = KMeans(
            k=k, maxIter=iterations, tol=1e-3, seed=seed, predictionCol="cluster"
        )
        assignments = kmeans.fit(features).transform(features)
    means_sql = ", ".join(
        f"avg(vector[{dim}])" for dim in range(points.totals["dimensions"])
    )
    return assignments, assignments.groupBy("cluster").agg(
        expr(f"array({means_sql}) AS centre"), expr("count(*) AS articles")
    )


def assign_clusters(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each nonzero vector to the nearest of a small set of centroids, returning cluster, centre and distance."""
    centroid_array = centroids.agg(
        expr("collect_list(struct(cluster, centre))")
    ).scalar()
    distance_sql = squared_distance_sql("vector", "one.centre")
    candidate_sql = f"named_struct('distance', {distance_sql}, 'cluster', one.cluster, 'centre', one.centre)"
    with_centroids = _normalize_vectors(vectors).withColumn("centres", centroid_array)
    nearest = with_centroids.selectExpr(
        "news_id",
        f"inline(array(array_min(transform(centres, one -> {candidate_sql}))))",
    )
    return nearest.select("news_id", "cluster", "centre", "distance")


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(is_nonzero("vector")).select(
        "news_id", l2_normalize("vector").alias("vector")
    )
