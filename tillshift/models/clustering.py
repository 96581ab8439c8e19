"""K-means clustering of regions by their post-event sales profile."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.operators.periods import EventWindow, when_before
from tillshift.operators.ranking import with_row_index
from tillshift.operators.series import aggregate_observed_weeks

# K-means has converged once at most this fraction of the regions would be reassigned to another cluster.
SETTLED_SHARE = 0.02


def build_response_profiles(clean_sales: DataFrame, window: EventWindow) -> DataFrame:
    """Return each region's post-event weekly sales as ratios to its pre-event average, and the mean of those ratios.

    Only regions with positive sales in every week of the window get a `profile`.
    """
    offset = F.col("week_offset")
    baseline = F.sum(when_before("total_sales")) / window.weeks
    profile = [
        F.max(F.when(offset == week, F.col("total_sales"))) / baseline
        for week in range(window.weeks)
    ]
    return (
        aggregate_observed_weeks(clean_sales, window, ["region"])
        .filter("total_sales > 0")
        .groupBy("region")
        .agg(F.count("*").alias("weeks"), F.array(*profile).alias("profile"))
        .filter(F.col("weeks") == 2 * window.weeks)
        .withColumn(
            "profile_mean",
            F.reduce("profile", F.lit(0.0), lambda acc, x: acc + x) / window.weeks,
        )
        .drop("weeks")
    )


def cluster_regions(
    clean_sales: DataFrame, window: EventWindow, num_clusters: int
) -> DataFrame:
    """Cluster the region profiles with k-means, adding `cluster_id` and the distance to the cluster centroid.

    Clusters are initialized as equal-sized buckets ordered by `profile_mean`, so the result is deterministic,
    can only improve on that bucketing, and tends to put the worst-affected regions in cluster 0.
    Each iteration runs one aggregation, collects only the centroids and moves closer to convergence.
    Raises `ArithmeticError` if rounding ever causes the centroids to cycle.
    """
    profiles = with_row_index(
        build_response_profiles(clean_sales, window),
        ["profile_mean", "region"],
        "position",
    )
    num_regions = profiles.count()
    assignment = _assign_bucket(F.col("position"), num_regions, num_clusters)
    centroids, _ = _update_centroids(profiles, assignment, assignment, window.weeks)
    seen_centroids = []
    while True:
        if centroids in seen_centroids:
            raise ArithmeticError("The grouping of the regions does not settle.")
        seen_centroids.append(centroids)
        next_assignment = _find_nearest_centroid(centroids)
        next_centroids, num_reassigned = _update_centroids(
            profiles, assignment, next_assignment, window.weeks
        )
        if num_reassigned <= SETTLED_SHARE * num_regions:
            break
        assignment, centroids = next_assignment, next_centroids
    squared_distances = [
        F.when(F.col("cluster_id") == cluster, _squared_distance(centroid))
        for cluster, centroid in centroids.items()
    ]
    distance = F.sqrt(F.coalesce(*squared_distances, F.lit(None)))
    return (
        profiles.withColumn("cluster_id", assignment)
        .withColumn("centre_distance", distance)
        .drop("position")
    )


def compute_cluster_curves(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's response curve: its mean relative sales per week."""
    weekly = clustered.select(
        "cluster_id", F.posexplode("profile").alias("week_offset", "relative_sales")
    )
    return weekly.groupBy("cluster_id", "week_offset").agg(
        F.count("*").alias("region_count"),
        F.avg("relative_sales").alias("relative_sales"),
    )


def _assign_bucket(position: Column, count: int, num_buckets: int) -> Column:
    """Map `position` to one of `num_buckets` contiguous, near-equal buckets. Earlier buckets take the remainder."""
    size, remainder = divmod(count, num_buckets)
    return sum(
        (
            (position >= i * size + min(i, remainder)).cast("int")
            for i in range(1, num_buckets)
        ),
        F.lit(0),
    )


def _update_centroids(
    profiles: DataFrame, old: Column, new: Column, weeks: int
) -> tuple[dict[int, list[float]], int]:
    """Return the centroids of the `new` assignment and the number of regions reassigned since `old`."""
    means = F.array(*(F.avg(F.get("profile", week)) for week in range(weeks)))
    cluster_stats = (
        profiles.withColumns({"old": old, "new": new})
        .groupBy("new")
        .agg(
            means.alias("centre"),
            F.count_if(F.col("old") != F.col("new")).alias("moved"),
        )
        .collect()
    )
    return {row.new: row.centre for row in cluster_stats}, sum(
        row.moved for row in cluster_stats
    )


def _find_nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    """Return the cluster id of the nearest centroid.

    Centroids are rounded to float32 first so that floating-point summation order cannot decide near-ties.
    """
    if len(centroids) < 2:
        return F.lit(min(centroids, default=0))
    candidates = [
        F.struct(
            _squared_distance(np.float32(centroid).tolist()).alias("distance"),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, centroid in centroids.items()
    ]
    return F.least(*candidates)["cluster"]


def _squared_distance(centroid: list[float]) -> Column:
    values = ", ".join(f"{value!r}D" for value in centroid)
    return F.expr(
        f"reduce(zip_with(profile, array({values}), (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap)"
    )
