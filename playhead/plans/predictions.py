"""Machine learning jobs. Those with a ``cutoff`` (default: today) train only on data from before it."""

import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from playhead.models import (
    anomalies,
    attribution,
    completion,
    forecast,
    media_type,
    poll_failure,
    recommendations,
    segments,
)
from playhead.models.logistic import LogisticSettings
from playhead.models.recommendations import RecommenderSettings
from playhead.plans._inputs import load_current_sessions
from playhead.sources.landed import read_landed
from playhead.sources.warehouse import Warehouse


def classify_media_type(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date | None = None,
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """Classify unlabelled samples as music or video, and save the trained model for reuse.

    Labelled samples on or after the cutoff are also scored, as a holdout set for evaluation.
    """
    plays = read_landed(spark, data_dir, "plays")
    cutoff = cutoff or date.today()
    model_path = Warehouse(spark, work_dir).path(
        f"models/media_type/{cutoff}-{uuid.uuid4().hex[:12]}"
    )
    media_type.train_media_classifier(plays, cutoff, settings).save(model_path)
    return media_type.propose_media_types(
        plays, LogisticRegressionModel.load(model_path), cutoff
    )


def predict_session_completion(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date | None = None,
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """Predict each video session's completion probability from features known at session start.

    A session counts as completed if playback reached at least 90%.
    """
    sessions = load_current_sessions(spark, data_dir, work_dir)
    return completion.predict_completion(
        sessions, cutoff or date.today(), settings=settings
    )


def predict_poll_failure(
    spark: SparkSession, data_dir: str, cutoff: date | None = None, long_streak: int = 6
) -> DataFrame:
    """Predict each poll's failure probability from its device's prior outcomes."""
    outcomes = read_landed(spark, data_dir, "poll_outcomes")
    return poll_failure.predict_failures(outcomes, cutoff or date.today(), long_streak)


def forecast_daily_hours(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date | None = None,
    days: int = 7,
) -> DataFrame:
    """Forecast daily hours per media type for ``days`` days from the cutoff, alongside the actuals."""
    return forecast.forecast_hours(
        load_current_sessions(spark, data_dir, work_dir), cutoff or date.today(), days
    )


def recommend_artists(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | None = None,
    limit: int = 10,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Recommend artists that each user has not played, using collaborative filtering."""
    plays = read_landed(spark, data_dir, "plays")
    return recommendations.recommend_artists(
        plays, cutoff or date.today(), limit, settings
    )


def segment_devices(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    num_segments: int = 4,
) -> DataFrame:
    """Cluster devices by daily usage pattern, such as morning speakers and evening TVs."""
    return segments.segment_devices(
        load_current_sessions(spark, data_dir, work_dir), num_segments
    )


def unusual_device_days(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    min_score: float = 3.5,
    min_days: int = 7,
) -> DataFrame:
    """Detect days on which a device's usage was anomalously high, low or late relative to its baseline.

    The typical cause is a TV or speaker left on. Devices with fewer than ``min_days`` days of usage fall back
    to the baseline across all devices.
    """
    return anomalies.detect_anomalous_days(
        load_current_sessions(spark, data_dir, work_dir), min_score, min_days
    )


def attribute_device_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Attribute each session without a user to its most likely user.

    Candidates are limited to users in the session's home. Each attribution includes its confidence and
    evidence type.
    """
    sessions = load_current_sessions(spark, data_dir, work_dir)
    return attribution.attribute_sessions(
        sessions, read_landed(spark, data_dir, "homes")
    )
