"""Cluster temperature sensors by their daily temperature profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.times import hour_of_day
from roomtide.learning.training import repartition_deterministically
from roomtide.operators.selection import plausible
from roomtide.operators.trends import compute_average
from roomtide.session import materialize
from roomtide.sources.lake import Lake

HOURS_PER_DAY = 24


def build_daily_profiles(temperatures: DataFrame) -> DataFrame:
    """Build a mean-centred profile of 24 hourly means for each sensor with readings in every hour of day."""
    hourly_df = compute_average(
        plausible(temperatures), "sensor_id", hour_of_day().alias("hour")
    )
    hourly_means = F.sort_array(F.collect_list(F.struct("hour", "avg_value")))[
        "avg_value"
    ]
    return (
        hourly_df.groupBy("sensor_id")
        .agg(F.sum("reading_count").alias("reading_count"), hourly_means.alias("means"))
        .filter(F.size("means") == HOURS_PER_DAY)
        .withColumn(
            "level",
            F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x) / HOURS_PER_DAY,
        )
        .withColumn("profile", F.transform("means", lambda mean: mean - F.col("level")))
        .select("sensor_id", "reading_count", "profile")
    )


def cluster_profiles(
    temperatures: DataFrame, lake: Lake, num_clusters: int = 4
) -> DataFrame:
    """Return each sensor's k-means ``cluster`` and ``distance`` to its centroid, and publish ``profile_centres``."""
    profiles_df = materialize(build_daily_profiles(temperatures))
    has_distinct_profiles = profiles_df.agg(
        F.min("profile") != F.max("profile")
    ).first()[0]
    # K-means needs at least two distinct points.
    if has_distinct_profiles:
        features_df = profiles_df.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            k=num_clusters, predictionCol="cluster", seed=1, maxIter=100, tol=1e-6
        )
        clustered_df = kmeans.fit(
            repartition_deterministically(features_df, "sensor_id")
        ).transform(features_df)
    else:
        clustered_df = profiles_df.withColumn("cluster", F.lit(0))
    mean_profile = F.array(
        *[F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY)]
    )
    centroids_df = lake.publish(
        "profile_centres",
        clustered_df.groupBy("cluster").agg(
            F.count("*").alias("sensors"), mean_profile.alias("centre")
        ),
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, centre: (value - centre) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # The centroids are safe to broadcast: there is only one row per cluster.
    return clustered_df.join(F.broadcast(centroids_df), "cluster").select(
        "sensor_id", "reading_count", "cluster", distance.alias("distance")
    )
