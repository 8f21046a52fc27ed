"""K-means clustering of driver careers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, get, lit, stddev_pop

from pitwall.functions.scoring import in_scoring_places
from pitwall.plans.standings.results import distinct_results
from pitwall.session import materialize_with, run_concurrently

FEATURE_COLUMNS = ("mean_grid", "finish_rate", "top_ten_rate")
KMEANS_RESTARTS = 4


def build_career_features(results: DataFrame, min_starts: int) -> DataFrame:
    """Build career features for each driver with at least ``min_starts`` grid starts."""
    grid_starts = results.filter(col("driver_id").isNotNull() & (col("grid") > 0))
    return (
        distinct_results(grid_starts, "driver_id", "grid", "position")
        .groupBy("driver_id")
        .agg(
            count("*").alias("starts"),
            avg("grid").alias("mean_grid"),
            (count("position") / count("*")).alias("finish_rate"),
            (count_if(in_scoring_places()) / count("*")).alias("top_ten_rate"),
        )
        .filter(col("starts") >= min_starts)
        .drop("starts")
    )


def with_cluster(careers: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` label to each career, numbered by ascending mean grid position.

    Features are scaled to unit standard deviation. K-means can converge to a poor local optimum,
    so it is fitted with several seeds and the lowest-cost model is used.
    """
    careers, stddevs = materialize_with(
        careers, **{name: stddev_pop(name) for name in FEATURE_COLUMNS}
    )
    scaled_features = [
        col(name) / stddevs[name]
        for name in FEATURE_COLUMNS
        if (stddevs[name] or 0) > 1e-12
    ]
    if not scaled_features:
        return careers.withColumn("cluster", lit(0))
    features_df = careers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    def fit_model(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01).fit(features_df)

    models = run_concurrently(careers.sparkSession, fit_model, range(KMEANS_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_labels = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster = get(cluster_labels, col("prediction")).alias("cluster")
    return best_model.transform(features_df).select(*careers.columns, cluster)
