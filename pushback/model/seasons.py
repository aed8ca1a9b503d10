"""Clustering of routes by their seasonal delay profile."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushback.functions.numeric import smoothed_mean
from pushback.model.log_odds import STRENGTH
from pushback.operators.cleaning import with_month
from pushback.operators.grouping import DELAY_COUNT_MEASURES, sum_by
from pushback.schema import ROUTE_KEYS
from pushback.sources.scratch import materialize, materialized

Centroids = list[list[float]]

# Clustering has converged when at most this fraction of routes would still be reassigned.
_MAX_MISASSIGNED_FRACTION = 0.005
# Well above the floating-point error introduced by averaging identical profiles.
_PROFILE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 300


def route_profiles(flights: DataFrame, strength: float = STRENGTH) -> DataFrame:
    """Materialize each route's `total_flights` and its `profile` of twelve smoothed monthly delay rates."""
    with materialized(
        sum_by(with_month(flights), [*ROUTE_KEYS, "month"], DELAY_COUNT_MEASURES)
    ) as monthly_counts:
        prior_rate = monthly_counts.selectExpr(
            "coalesce(sum(delayed_flights) / sum(flights), 0D)"
        ).first()[0]
        rates = ", ".join(
            f"coalesce(max(rate) FILTER (WHERE month = {month}), {prior_rate!r}D)"
            for month in range(1, 13)
        )
        return materialize(
            monthly_counts.withColumn(
                "rate",
                smoothed_mean("delayed_flights", "flights", prior_rate, strength),
            )
            .groupBy(*ROUTE_KEYS)
            .agg(
                F.sum("flights").alias("total_flights"),
                F.expr(f"array({rates}) AS profile"),
            )
        )


def _with_distances(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the Euclidean `distances` to all centroids and the 1-based index of the `nearest` one."""
    centroid_array = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda rate, mean: (rate - mean) ** 2
        )
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    nearest = F.expr("int(array_position(distances, array_min(distances)))")
    return profiles.withColumn(
        "distances", F.transform(centroid_array, euclidean_distance)
    ).withColumn("nearest", nearest)


def _fit_k_means_centroids(
    profiles: DataFrame, n_clusters: int, seed: int
) -> Centroids:
    """Fit k-means with one initialization step per cluster, since MLlib fails with too few initial centroids."""
    distinct_profiles = [
        profile
        for (profile,) in profiles.select("profile").distinct().take(n_clusters + 1)
    ]
    if len(distinct_profiles) <= n_clusters:
        return distinct_profiles
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    k_means = KMeans(k=n_clusters, seed=seed, initSteps=n_clusters, maxIter=100)
    return [centroid.tolist() for centroid in k_means.fit(vectors).clusterCenters()]


def refine_clusters(
    profiles: DataFrame, centroids: Centroids, n_clusters: int
) -> DataFrame:
    """Assign profiles to the given centroids, then update and add centroids until convergence.

    Clustering converges when nearly every route is closest to its own centroid and there are `n_clusters` clusters,
    or when no cluster contains two different profiles. Clusters are numbered by ascending delay risk.
    """
    mean_profile = F.array(
        *(F.expr(f"avg(profile[{month}])") for month in range(12))
    ).alias("mean")
    for _ in range(_MAX_ITERATIONS):
        assigned = _with_distances(profiles, centroids).withColumnRenamed(
            "nearest", "centre"
        )
        means = sorted(
            assigned.groupBy("centre").agg(mean_profile).collect(),
            key=lambda row: (sum(row.mean), row.mean),
        )
        ids_by_risk = ", ".join(str(row.centre) for row in means)
        centroids = [row.mean for row in means]
        clustered = (
            _with_distances(assigned, centroids)
            .withColumn(
                "cluster",
                F.expr(
                    f"int(array_position(array({ids_by_risk})::array<int>, centre))"
                ),
            )
            .withColumn("centre_distance", F.expr("distances[cluster - 1]"))
        )
        needs_reassignment, has_mixed_cluster, farthest_profile = clustered.selectExpr(
            f"count_if(nearest != cluster) > {_MAX_MISASSIGNED_FRACTION} * count(*)",
            f"max(centre_distance) > {_PROFILE_TOLERANCE}",
            "max_by(profile, centre_distance)",
        ).first()
        if has_mixed_cluster and len(centroids) < n_clusters:
            centroids.append(farthest_profile)
        elif not (needs_reassignment and has_mixed_cluster):
            return clustered.select(
                *ROUTE_KEYS, "total_flights", "cluster", "centre_distance"
            )
    raise ArithmeticError(f"The groups did not settle in {_MAX_ITERATIONS} steps")


def cluster_routes(
    flights: DataFrame, n_clusters: int = 6, seed: int = 42
) -> DataFrame:
    """Cluster the routes of clean flights by their twelve monthly delay rates using k-means."""
    profiles = route_profiles(flights)
    return refine_clusters(
        profiles, _fit_k_means_centroids(profiles, n_clusters, seed), n_clusters
    )
