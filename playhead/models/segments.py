"""K-means segmentation of devices by time-of-day usage."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt, when

from playhead.functions.clock import day_part
from playhead.functions.columns import all_not_null
from playhead.runtime import run_concurrently, materialize

DAY_PARTS = ("night", "morning", "afternoon", "evening")


def device_profiles(sessions: DataFrame) -> DataFrame:
    """Compute each device's share of watch time per quarter of the day, by session start."""
    seconds = col("watch_time_seconds")
    shares = [
        (
            F.sum(when(day_part("session_start") == i, seconds).otherwise(0))
            / F.sum(seconds)
        ).alias(name)
        for i, name in enumerate(DAY_PARTS)
    ]
    return (
        sessions.filter(all_not_null("device_name") & (seconds > 0))
        .groupBy("device_name")
        .agg(*shares)
    )


def segment_devices(
    sessions: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each device's profile with its k-means ``segment`` and ``distance`` to the centroid.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` initializations is used.
    """
    profiles = materialize(device_profiles(sessions))
    if profiles.isEmpty():
        return profiles.withColumns({"segment": lit(0), "distance": lit(0.0)})
    features_df = profiles.withColumn("features", array_to_vector(array(*DAY_PARTS)))
    # The block solver fails when there are fewer distinct profiles than segments.
    estimators = [
        KMeans(k=num_segments, seed=n, solver="row", predictionCol="segment")
        for n in range(num_runs)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        *[partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )

    # Safe to broadcast: one row per segment.
    centroids = broadcast(
        assignments.groupBy("segment").agg(
            *[avg(p).alias(f"mean_{p}") for p in DAY_PARTS]
        )
    )
    distance = sqrt(sum((col(part) - col(f"mean_{part}")) ** 2 for part in DAY_PARTS))
    return assignments.join(centroids, "segment").select(
        *profiles.columns, "segment", distance.alias("distance")
    )
