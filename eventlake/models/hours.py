"""Cluster actors by hourly push activity to distinguish time zones and bots."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.times import hour_of_day
from eventlake.session import materialize

HOURS_PER_DAY = 24

Centroids = list[list[float]]


def build_hour_profiles(push: DataFrame, min_pushes: int = 20) -> DataFrame:
    """Compute ``profile``, the share of pushes by hour, for actors with at least ``min_pushes``."""
    hours = push.select("actor_id", hour_of_day("created_at").alias("hour"))
    shares = [
        F.count_if(F.col("hour") == hour) / F.count("*")
        for hour in range(HOURS_PER_DAY)
    ]
    actors = hours.groupBy("actor_id").agg(
        F.count("*").alias("pushes"), F.array(*shares).alias("profile")
    )
    return actors.filter(F.col("pushes") >= min_pushes)


def cluster_actor_hours(
    push: DataFrame, k: int = 4, min_pushes: int = 20, seed: int = 1
) -> DataFrame:
    """Assign each actor with at least ``min_pushes`` to the nearest of ``k`` cluster centroids.

    K-means can converge to a poor local optimum, so its centroids are compared with a baseline:
    the mean profiles of actors in ``k`` peak-hour buckets. The set with the lower cost is used.
    """
    profiles = materialize(build_hour_profiles(push, min_pushes), "profiles")
    # KMeans fails if initialisation finds fewer than k distinct points. Each init step adds more.
    k = profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles.select("actor_id", "pushes", F.lit(0).alias("cluster"))

    features = profiles.select(array_to_vector("profile").alias("features"))
    model = KMeans(k=k, initSteps=k, seed=seed).fit(features)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    candidates = [
        _squared_distances(centroids),
        _squared_distances(_init_centroids_by_peak_hour(profiles, k)),
    ]
    costs = list(
        profiles.agg(
            *[F.sum(F.array_min(candidate)) for candidate in candidates]
        ).first()
    )
    distances = candidates[costs.index(min(costs))]
    cluster = F.array_position(distances, F.array_min(distances)) - 1
    return profiles.select("actor_id", "pushes", cluster.cast("int").alias("cluster"))


def _init_centroids_by_peak_hour(profiles: DataFrame, k: int) -> Centroids:
    peak_hour = F.array_position("profile", F.array_max("profile")) - 1
    mean_profile = F.array(
        *[F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY)]
    )
    buckets = profiles.groupBy(F.floor(peak_hour * k / HOURS_PER_DAY)).agg(mean_profile)
    return [centroid for _, centroid in sorted(buckets.collect())]


def _squared_distances(centroids: Centroids) -> Column:
    """Return the squared Euclidean distance from ``profile`` to each centroid."""

    def squared_distance(centroid: list[float]) -> Column:
        squared_diffs = F.zip_with(
            "profile", F.lit(centroid), lambda a, b: (a - b) * (a - b)
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.array(*map(squared_distance, centroids))
