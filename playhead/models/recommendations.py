"""Artist recommendations using cluster-based collaborative filtering.

Users are clustered by listening history, and artists are ranked within each cluster. Each user is
recommended the top-ranked artists in their cluster that they have not heard. A user who has heard
``h`` artists needs only the top ``h + limit`` candidates, which avoids a user-artist cross join.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playhead.functions.clock import timestamp_ntz_literal
from playhead.operators.keyed import join_on, union_by_name, top_per_key
from playhead.operators.listening import filter_listens
from playhead.operators.timeline import with_row_number
from playhead.runtime import materialize

# Sentinel cluster ID for the ranking over all users, the fallback when a cluster has too few candidates.
GLOBAL_CLUSTER = -1


@dataclass(frozen=True)
class RecommenderSettings:
    """Hyperparameters for feature hashing and user clustering.

    Artists are hashed into ``dimensions`` buckets. The cluster count is the square root of the user
    count, capped at ``max_clusters`` because every task holds all centroids in memory. Clustering
    stops when no centroid moves by more than ``tolerance``, or after ``max_iterations``.
    """

    dimensions: int = 8192
    max_clusters: int = 1024
    tolerance: float = 0.01
    max_iterations: int = 100


def recommend_artists(
    plays: DataFrame,
    cutoff: date,
    limit: int = 10,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Recommend up to ``limit`` unheard artists per user, based on listens before ``cutoff``.

    ``score`` estimates the fraction of users in the same cluster who play the artist.
    """
    history = filter_listens(plays).filter(col("ts") < timestamp_ntz_literal(cutoff))
    user_artists = materialize(history.select("user_name", "artist").distinct())
    profiles = materialize(_build_user_profiles(user_artists, settings.dimensions))
    num_users = profiles.count()
    user_clusters = _cluster_users(profiles, num_users, settings)

    candidate_ranks = user_clusters.select(
        "user_name",
        "cluster",
        "num_heard",
        explode(array("cluster", lit(GLOBAL_CLUSTER))).alias("chart"),
    ).withColumn("place", explode(sequence(lit(1), col("num_heard") + limit)))
    cluster_sizes = user_clusters.groupBy("cluster").agg(count("*").alias("members"))
    scored_df = (
        join_on(
            candidate_ranks,
            _score_artists_by_cluster(user_artists, user_clusters, num_users),
            ["chart", "place"],
        )
        .groupBy("user_name", "artist")
        .agg(F.max("support").alias("support"), F.max("cluster").alias("cluster"))
        .join(user_artists, ["user_name", "artist"], "left_anti")
        .transform(join_on, cluster_sizes, ["cluster"])
        .withColumn("score", col("support") / (col("members") + 1))
    )
    ranked_df = top_per_key(scored_df, ["user_name"], [desc("score"), "artist"], limit)
    return ranked_df.select("user_name", "rank", "artist", "score")


def _build_user_profiles(user_artists: DataFrame, dimensions: int) -> DataFrame:
    """Hash each user's artists into a set of at most ``dimensions`` feature indices."""
    feature_index = pmod(xxhash64("artist"), lit(dimensions)).cast("string")
    return user_artists.groupBy("user_name").agg(
        collect_set(feature_index).alias("taste"), count("*").alias("num_heard")
    )


def _cluster_users(
    profiles: DataFrame, num_users: int, settings: RecommenderSettings
) -> DataFrame:
    if not num_users:
        return profiles.select("user_name", "num_heard", lit(0).alias("cluster"))
    vocabulary = list(map(str, range(settings.dimensions)))
    features_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "taste", "features"
    ).transform(profiles)
    estimator = KMeans(
        k=max(2, min(math.isqrt(num_users), settings.max_clusters)),
        distanceMeasure="cosine",
        solver="row",
        tol=settings.tolerance,
        maxIter=settings.max_iterations,
        seed=0,
    )
    assignments = estimator.fit(features_df).transform(features_df)
    return materialize(
        assignments.select("user_name", "num_heard", col("prediction").alias("cluster"))
    )


def _score_artists_by_cluster(
    user_artists: DataFrame, user_clusters: DataFrame, num_users: int
) -> DataFrame:
    """Rank artists by ``support``: listeners in the cluster, plus the global listener share as a prior."""
    global_support = user_artists.groupBy("artist").agg(
        (count("*") / max(num_users, 1)).alias("support")
    )
    cluster_support = (
        join_on(user_artists, user_clusters, ["user_name"])
        .groupBy(col("cluster").alias("chart"), "artist")
        .count()
        .transform(join_on, global_support, ["artist"])
        .select("chart", "artist", (col("count") + col("support")).alias("support"))
    )
    scores = materialize(
        union_by_name(
            [cluster_support, global_support.withColumn("chart", lit(GLOBAL_CLUSTER))]
        )
    )
    return with_row_number(scores, ["chart"], [-col("support"), "artist"])
