"""Classify samples as music or video from their app, device and metadata."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, when

from playhead.functions.clock import timestamp_ntz_literal
from playhead.functions.columns import all_not_null
from playhead.models.logistic import (
    LogisticSettings,
    fit_logistic,
    log_bucket,
    categorical_features,
    with_probability,
)


def train_media_classifier(
    plays: DataFrame, cutoff: date, settings: LogisticSettings = LogisticSettings()
) -> LogisticRegressionModel:
    """Train a classifier on the labelled samples before ``cutoff``, with music as the positive class."""
    train_df = plays.filter(
        _is_labelled() & (col("ts") < timestamp_ntz_literal(cutoff))
    )
    return fit_logistic(train_df, _features(), col("media_type") == "Music", settings)


def propose_media_types(
    plays: DataFrame, model: LogisticRegressionModel, cutoff: date
) -> DataFrame:
    """Score samples without a type (``unlabelled``) and labelled samples on or after ``cutoff`` (``test``)."""
    is_unlabelled = isnull("media_type") | (col("media_type") == "Unknown")
    is_holdout = _is_labelled() & (col("ts") >= timestamp_ntz_literal(cutoff))
    return with_probability(
        plays.filter(is_unlabelled | is_holdout), model, _features(), "p_music"
    ).select(
        "seq",
        when(is_unlabelled, "unlabelled").otherwise("test").alias("role"),
        "media_type",
        when(col("p_music") >= 0.5, "Music").otherwise("Video").alias("predicted_type"),
        "p_music",
    )


def _is_labelled() -> Column:
    return col("media_type").isin("Music", "Video")


def _features() -> Column:
    return categorical_features(
        app="app",
        model="device_model",
        app_on_model=concat_ws("/", "app", "device_model"),
        length=log_bucket("duration"),
        **{
            f"has_{name}": all_not_null(name)
            for name in ("artist", "album", "series_name", "user_name")
        },
    )
