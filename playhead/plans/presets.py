"""Reproducible presets for jobs that depend on the current time, pinned to the end of Q1 2024.

The SQL statements in ``playhead.plans.sql`` correspond to these presets.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from playhead.plans import erasure, predictions, reports

REPORT_DATE = date(2024, 3, 30)
QUARTER_END = datetime(2024, 4, 1, tzinfo=UTC)
WEEK_AFTER_QUARTER_END = datetime(2024, 4, 8, tzinfo=UTC)
LAST_FORTNIGHT = date(2024, 3, 18)
LAST_WEEK = date(2024, 3, 25)
LAST_POLL_DAYS = date(2024, 4, 6)
PLACEHOLDER_USERS = ("Default", "")


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage starting one week before the report date."""
    return reports.daily_usage(spark, data_dir, as_of=REPORT_DATE)


def publish_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sessions with the end of the quarter as the generation timestamp."""
    return reports.publish_sessions(spark, data_dir, generated_at=QUARTER_END)


def publish_session_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the changes that one more week of polls makes to the quarter-end sessions."""
    return reports.publish_session_changes(
        spark,
        data_dir,
        first_generated_at=QUARTER_END,
        generated_at=WEEK_AFTER_QUARTER_END,
    )


def session_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session analysis as of the report date."""
    return reports.session_analysis_run(spark, data_dir, as_of=REPORT_DATE)


def stored_session_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports as of the report date from the collected and repaired play log."""
    return reports.stored_session_reports(spark, data_dir, as_of=REPORT_DATE)


def erase_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the history of users with placeholder names."""
    return erasure.erase_user_history(spark, data_dir, users=PLACEHOLDER_USERS)


def classify_media_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify media types, holding out the quarter's last two weeks from training."""
    return predictions.classify_media_type(spark, data_dir, cutoff=LAST_FORTNIGHT)


def predict_session_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict completion probability for video sessions in the quarter's last two weeks."""
    return predictions.predict_session_completion(
        spark, data_dir, cutoff=LAST_FORTNIGHT
    )


def predict_poll_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure probability for polls at the end of the week after the quarter."""
    return predictions.predict_poll_failure(spark, data_dir, cutoff=LAST_POLL_DAYS)


def forecast_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily hours for the quarter's last week."""
    return predictions.forecast_daily_hours(spark, data_dir, cutoff=LAST_WEEK)


def recommend_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend artists for the quarter's last two weeks."""
    return predictions.recommend_artists(spark, data_dir, cutoff=LAST_FORTNIGHT)
