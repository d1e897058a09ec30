"""Clustering of stations by diurnal profile to distinguish traffic sites from background sites."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_size,
    avg,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from airstrata.functions.clock import HOURS_PER_DAY, LOCAL_ZONE, local_hour
from airstrata.functions.numeric import comparable
from airstrata.storage.scratch import materialize

MAX_STARTS = 10
MAX_ITERATIONS = 500
# Centroids that move less than this have converged. Profile values are around 1.
TOLERANCE = 1e-6


def daily_profiles(
    silver: DataFrame, pollutant: str, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute each station's 24 local-hour means, normalized to average 1, and its ``peak_hour``.

    Stations with a missing hour or only zero readings have no defined profile and are excluded.
    """
    curve, profile = col("curve"), col("profile")
    hourly_means = sort_array(collect_list(struct("hour", "mean")))["mean"]
    normalized = transform(curve, lambda mean: mean / col("level"))
    rounded = transform(profile, comparable)
    return (
        silver.where(col("pollutant") == pollutant)
        .groupBy("location_id", local_hour("hour_utc", timezone).alias("hour"))
        .agg(avg("value").alias("mean"))
        .groupBy("location_id")
        .agg(hourly_means.alias("curve"), avg("mean").alias("level"))
        .where((array_size(curve) == HOURS_PER_DAY) & (col("level") > 0))
        .select("location_id", normalized.alias("profile"))
        .withColumn(
            "peak_hour", (array_position(rounded, array_max(rounded)) - 1).cast("int")
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Add the k-means ``cluster_no`` and the ``distance`` to that cluster's centroid.

    Fewer than ``num_clusters`` clusters are used only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles, "profiles")
    effective_k = profiles.select("profile").distinct().limit(num_clusters).count()
    for seed in range(MAX_STARTS):
        clustered = _assign_clusters(profiles, effective_k, seed)
        centroids = _compute_centroids(clustered)
        # A poor initialization can leave a cluster empty.
        if len(centroids) == effective_k:
            centroid = get(lit(centroids).cast("array<array<double>>"), "cluster_no")
            return clustered.withColumn(
                "distance", _euclidean_distance(col("profile"), centroid)
            )
    raise RuntimeError(f"k-means left a cluster empty in each of {MAX_STARTS} starts")


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if num_clusters < 2:
        return profiles.withColumn("cluster_no", lit(0))
    k_means = KMeans(
        predictionCol="cluster_no",
        k=num_clusters,
        seed=seed,
        initSteps=2 + seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    return k_means.fit(vectors).transform(vectors).drop("features")


def _compute_centroids(clustered: DataFrame) -> list[list[float]]:
    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    return [
        centroid
        for _, centroid in sorted(
            clustered.groupBy("cluster_no").agg(mean_profile).collect()
        )
    ]


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
