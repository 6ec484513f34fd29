"""Cluster devices by their hourly usage profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import has_device, is_usage_event
from fleettrail.functions.times import utc_hour
from fleettrail.scratch import materialize

_HOURS = range(24)


def hourly_profiles(events: DataFrame) -> DataFrame:
    """Compute each device's `event_count` and `profile`, its usage distribution by UTC hour."""
    hourly_counts = F.array(*(F.count_if(F.col("hour") == hour) for hour in _HOURS))
    return (
        events.filter(is_usage_event() & has_device())
        .withColumn("hour", utc_hour("event_time"))
        .groupBy("directory_device_id")
        .agg(F.count("*").alias("event_count"), hourly_counts.alias("profile"))
        .withColumn(
            "profile",
            F.transform("profile", lambda count: count / F.col("event_count")),
        )
    )


def cluster_profiles(profiles: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Add `cluster` using k-means, with `k` clusters unless there are fewer distinct profiles."""
    profiles = materialize(profiles)
    profile_counts = profiles.groupBy("profile").count()
    sample = [row.profile for row in profile_counts.orderBy("profile").take(k + 1)]
    if len(sample) <= k:
        return profiles.withColumn(
            "cluster", _category_index("profile", sample, "array<double>")
        )

    # One initialization step per cluster yields enough distinct centroids even on skewed data.
    kmeans = KMeans(k=k, initSteps=k, maxIter=100, seed=seed, weightCol="count")
    model = kmeans.fit(
        profile_counts.withColumn("features", array_to_vector("profile"))
    )
    nonempty_ids = [
        index for index, size in enumerate(model.summary.clusterSizes) if size
    ]
    clustered = model.transform(
        profiles.withColumn("features", array_to_vector("profile"))
    ).select(
        *profiles.columns,
        _category_index("prediction", nonempty_ids, "int").alias("cluster"),
    )
    for empty_id in range(len(nonempty_ids), k):
        clustered = _reseed_empty_cluster(clustered, empty_id)
    return clustered


def _category_index(col_name: str, values: list, value_type: str) -> Column:
    categories = F.lit(values).cast(f"array<{value_type}>")
    return F.array_position(categories, F.col(col_name)).cast("int") - 1


def _reseed_empty_cluster(clustered: DataFrame, empty_id: int) -> DataFrame:
    """Reassign the profile farthest from its centroid to an empty cluster, lowering the cost."""
    distances = with_distances(clustered, compute_centroids(clustered))
    farthest = distances.orderBy(F.desc("distance"), "profile").first().profile
    new_cluster = F.when(F.col("profile") == F.lit(farthest), empty_id).otherwise(
        F.col("cluster")
    )
    return materialize(clustered.withColumn("cluster", new_cluster))


def compute_centroids(clustered: DataFrame) -> DataFrame:
    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("device_count"), centroid.alias("mean_profile")
    )


def with_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each profile's Euclidean `distance` from its cluster centroid."""
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # The centroids are safe to broadcast: there is only one row per cluster.
    return clustered.join(F.broadcast(centroids), "cluster").select(
        *clustered.columns, distance.alias("distance")
    )
