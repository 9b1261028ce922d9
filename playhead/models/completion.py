"""Prediction, at session start, of whether a video will be watched to completion."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from playhead.functions.clock import day_part, timestamp_ntz_literal
from playhead.functions.columns import all_not_null
from playhead.models.logistic import (
    LogisticSettings,
    fit_logistic,
    log_bucket,
    categorical_features,
    with_probability,
)
from playhead.runtime import materialize
from playhead.schemas import MEDIA_KEY


def predict_completion(
    sessions: DataFrame,
    cutoff: date,
    completed_pct: float = 90,
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """Train on video sessions before ``cutoff`` and predict ``p_completed`` for the remaining ones.

    Only features available at session start are used.
    """
    key_cols = (*MEDIA_KEY, "session_id", "session_start")
    completed = (col("completion_pct") >= completed_pct).alias("completed")
    videos = sessions.filter(
        (col("media_type") == "Video") & all_not_null("completion_pct")
    )
    videos = materialize(
        videos.select(*key_cols, "app", "device_model", "media_duration", completed)
    )

    video_type = (
        when(all_not_null("series_name"), "episode")
        .when(all_not_null("artist"), "clip")
        .otherwise("film")
    )
    duration_bucket = log_bucket("media_duration")
    features = categorical_features(
        app="app",
        model="device_model",
        kind=video_type,
        length=duration_bucket,
        length_of_kind=concat_ws("/", video_type, duration_bucket),
        opener=col("episode") == 1,
        day_part=day_part("session_start"),
    )
    is_train = col("session_start") < timestamp_ntz_literal(cutoff)
    model = fit_logistic(videos.filter(is_train), features, col("completed"), settings)
    scored = with_probability(videos.filter(~is_train), model, features, "p_completed")
    return scored.select(*key_cols, "completed", "p_completed")
