"""Clustering of hosts by logging behavior, without using the host inventory."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.tags import EVENT_TYPES, SEVERITIES, has_severity, has_type
from fleetlog.sources import scratch

_DAY_QUARTERS = 4
_DIMENSIONS = len(SEVERITIES) + len(EVENT_TYPES) + _DAY_QUARTERS


def build_host_profiles(events_df: DataFrame, min_events: int = 50) -> DataFrame:
    """Build a feature vector per host: event shares by severity, type and quarter of the day."""
    quarter = F.floor(F.hour("ts") * _DAY_QUARTERS / 24)
    conditions = [
        *map(has_severity, SEVERITIES),
        *map(has_type, EVENT_TYPES),
        *(quarter == index for index in range(_DAY_QUARTERS)),
    ]
    profile = F.array(
        *(F.count_if(condition) / F.count("*") for condition in conditions)
    )
    return (
        events_df.groupBy("host")
        .agg(F.count("*").alias("events"), profile.alias("profile"))
        .where(F.col("events") >= min_events)
    )


def cluster_hosts(
    events_df: DataFrame, num_clusters: int = 4, min_events: int = 50, num_runs: int = 3
) -> DataFrame:
    """Return each host's cluster (``group_id``) and its ``distance`` to the cluster centroid.

    k-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is used.
    There are fewer than ``num_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles_df = scratch.checkpoint(build_host_profiles(events_df, min_events))
    clustered_df = _assign_clusters(
        profiles_df.withColumn("features", array_to_vector("profile")),
        num_clusters,
        num_runs,
    )
    centroid = F.array(
        *(F.avg(F.col("profile")[index]) for index in range(_DIMENSIONS))
    )
    centroids_df = clustered_df.groupBy("group_id").agg(centroid.alias("mean"))
    # There is one centroid per cluster, so the broadcast has at most `num_clusters` rows.
    return clustered_df.join(F.broadcast(centroids_df), "group_id").select(
        "host",
        "events",
        "group_id",
        _euclidean_distance(F.col("profile"), F.col("mean")).alias("distance"),
    )


def _assign_clusters(
    profiles_df: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    num_clusters = profiles_df.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles_df.withColumn("group_id", F.lit(0))
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="group_id",
        initSteps=num_clusters,
        maxIter=100,
        tol=1e-5,
    )
    models = [kmeans.setSeed(seed).fit(profiles_df) for seed in range(num_runs)]
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        profiles_df
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
