"""Test model accuracy on held-out data and handling of edge-case rows."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, to_date, when

from playhead.functions.text import network_prefix
from playhead.models.anomalies import detect_anomalous_days
from playhead.models.attribution import attribute_sessions
from playhead.models.completion import predict_completion
from playhead.models.forecast import forecast_hours
from playhead.models.poll_failure import predict_failures
from playhead.models.recommendations import recommend_artists
from playhead.models.segments import DAY_PARTS, segment_devices
from playhead.plans import presets
from playhead.plans.sessions import rebuild_sessions
from playhead.schemas import HOMES, POLL_OUTCOMES, SESSIONS
from playhead.sources.landed import read_landed
from tests.builders import make_df, write_landed_tables, outcome, play, session
from tests.comparison import connect_duckdb, collect_rows

MINUTES_PER_DAY = 24 * 60
MIDNIGHT_OFFSET_MINUTES = -90


@pytest.fixture(scope="module")
def sessions(spark, sample_tables):
    return rebuild_sessions(spark, sample_tables("0.1"))


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_media_classifier_halves_error_rate_of_always_music_baseline(
    spark, sample_tables
):
    predictions = to_pandas(presets.classify_media_type(spark, sample_tables("0.01")))
    held_out = predictions[predictions.role == "test"]
    assert predictions.seq.is_unique and predictions.p_music.between(0, 1).all()
    assert (held_out.predicted_type != held_out.media_type).mean() <= (
        held_out.media_type != "Music"
    ).mean() / 2


def test_media_classifier_handles_single_class_and_unseen_values(spark, tmp_path):
    holdout_minute = 30 * MINUTES_PER_DAY
    plays = [
        *[play(0)] * 5,
        play(holdout_minute, app="new", duration=-1.0),
        play(0, media_type=None),
        play(0, media_type="TV"),
    ]
    predictions_df = presets.classify_media_type(
        spark, write_landed_tables(tmp_path, plays=plays)
    )
    actual = sorted(collect_rows(predictions_df, "seq", "role", "predicted_type"))
    assert actual == [(6, "test", "Music"), (7, "unlabelled", "Music")]


def test_completion_model_meets_minimum_auc(sessions):
    predictions = to_pandas(predict_completion(sessions, date(2024, 3, 18)))
    completed_scores = predictions.p_completed[predictions.completed].values
    abandoned_scores = predictions.p_completed[~predictions.completed].values
    assert len(predictions) >= 1000 and predictions.p_completed.between(0, 1).all()
    assert (
        np.sign(completed_scores[:, None] - abandoned_scores).mean() + 1
    ) / 2 >= 0.62


def test_failure_model_beats_base_rate_brier_score(spark, sample_tables):
    predictions = to_pandas(presets.predict_poll_failure(spark, sample_tables("0.01")))
    assert predictions.seq.is_unique
    assert (
        (predictions.p_failure - predictions.failed) ** 2
    ).mean() <= 0.8 * predictions.failed.var(ddof=0)


def test_failure_prediction_does_not_leak_current_or_future_outcomes(spark):
    def predict_first_holdout_poll(future_ok):
        history = [outcome(minute, minute % 5 < 2) for minute in range(50)]
        future = [outcome(MINUTES_PER_DAY + minute, future_ok) for minute in range(20)]
        predictions_df = predict_failures(
            make_df(spark, history + future, POLL_OUTCOMES), date(2024, 3, 11)
        )
        return min(collect_rows(predictions_df, "seq", "p_failure"))

    assert predict_first_holdout_poll(True) == predict_first_holdout_poll(False)


def test_forecast_beats_trailing_mean_baseline(sessions):
    cutoff = date(2024, 3, 25)
    music_forecast = to_pandas(
        forecast_hours(sessions, cutoff).where("media_type = 'Music'")
    )
    is_recent = to_date("session_start").between(
        cutoff - timedelta(28), cutoff - timedelta(1)
    )
    [(total_seconds,)] = collect_rows(
        sessions.where(is_recent)
        .where("media_type = 'Music'")
        .agg(F.sum("watch_time_seconds"))
    )
    baseline_mae = (
        (music_forecast.actual_hours - total_seconds / 3600 / 28).abs().mean()
    )
    assert (
        len(music_forecast) == 7
        and (music_forecast.actual_hours - music_forecast.forecast_hours).abs().mean()
        < baseline_mae / 2
    )


def test_forecast_zero_fills_inactive_days_and_does_not_leak_future_data(spark):
    rows = [
        session(0),
        session(2 * MINUTES_PER_DAY, watch_time_seconds=36000.0),
        session(2 * MINUTES_PER_DAY, media_type="New"),
    ]
    forecast_df = forecast_hours(
        make_df(spark, rows, SESSIONS), date(2024, 3, 12), half_life_days=float("inf")
    )
    assert collect_rows(
        forecast_df.orderBy("date"), "actual_hours", "forecast_hours"
    ) == [
        (10, 0.5),
        *[(0, 0.5)] * 4,
        (0, 1),
        (0, 0),
    ]


def test_segments_explain_at_least_half_of_variance(sessions):
    devices = to_pandas(segment_devices(sessions))
    profiles = devices[list(DAY_PARTS)]
    residuals = profiles - profiles.groupby(devices.segment).transform("mean")
    assert np.allclose(profiles.sum(axis=1), 1) and set(devices.segment) <= {0, 1, 2, 3}
    assert np.allclose(devices.distance, np.linalg.norm(residuals, axis=1))
    assert (devices.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).values.sum() / 2


def test_identical_profiles_share_segment(spark):
    rows = [session(0, device_name=name) for name in ("a", "b", None)]
    assert set(
        collect_rows(
            segment_devices(make_df(spark, rows, SESSIONS)),
            "night",
            "segment",
            "distance",
        )
    ) == {(1, 0, 0)}


def test_recommendations_beat_popularity_baseline(spark, sample_tables):
    data_dir = sample_tables("0.1")
    listens = connect_duckdb(data_dir).execute("""
        SELECT DISTINCT user_name, artist, ts >= '2024-03-18' AS later FROM plays
        WHERE state IN ('Playing', 'Paused') AND user_name IS NOT NULL AND artist IS NOT NULL
    """).df()
    training = listens[~listens.later]
    artists_by_user = training.groupby("user_name").artist.agg(set)
    holdout_pairs = set(
        zip(
            listens[listens.later].user_name, listens[listens.later].artist, strict=True
        )
    )
    artists_by_popularity = list(
        training.groupby("artist")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_pairs = {
        (user, artist)
        for user, known_artists in artists_by_user.items()
        for artist in [a for a in artists_by_popularity if a not in known_artists][:10]
    }

    recommendations = to_pandas(presets.recommend_artists(spark, data_dir)).sort_values(
        "rank"
    )
    assert set(recommendations.user_name) == set(artists_by_user.index)
    for user, user_recs in recommendations.groupby("user_name"):
        assert (
            list(user_recs["rank"]) == list(range(1, 11))
            and user_recs.score.is_monotonic_decreasing
        )
        assert len(set(user_recs.artist) - artists_by_user[user]) == 10
    assert len(
        set(zip(recommendations.user_name, recommendations.artist, strict=True))
        & holdout_pairs
    ) > 2 * len(baseline_pairs & holdout_pairs)


def test_recommends_all_unplayed_artists_from_small_catalogue(spark):
    artists_by_user = {"Ada": "PQR", "Bo": "P", "Cy": "P", "Di": "R", "": "PQ"}
    plays = [
        play(0, user_name=user, artist=artist)
        for user, artists in artists_by_user.items()
        for artist in artists
    ]
    plays.append(play(5 * MINUTES_PER_DAY, user_name="Ed", artist="Z"))
    actual = collect_rows(
        recommend_artists(make_df(spark, plays), date(2024, 3, 11)),
        "user_name",
        "artist",
    )
    assert sorted(actual) == sorted(
        (user, a)
        for user, artists in artists_by_user.items()
        for a in set("PQR") - set(artists)
    )


def test_anomaly_detection_uses_per_device_baseline(spark):
    def make_session(device, day, start_hour, duration_hours):
        start = MIDNIGHT_OFFSET_MINUTES + day * MINUTES_PER_DAY + start_hour * 60
        return session(start, start + duration_hours * 60 - 3, device_name=device)

    rows = [make_session("Den", day, 20, 1 + day % 2 / 2) for day in range(14)]
    rows += [make_session("Nursery", day, 0, 7) for day in range(14)]
    rows += [
        make_session("Den", 4, 23, 6),
        make_session("Den", 9, 8, 9),
        make_session("Nursery", 14, 0, 1),
        make_session("New", 0, 0, 20),
    ]
    rows.append(make_session("Modest", 0, 20, 2))
    anomalies = collect_rows(
        detect_anomalous_days(make_df(spark, rows, SESSIONS)),
        "device_name",
        "date",
        "baseline",
        "reason",
    )
    assert sorted(row for row in anomalies if row[2] == "own") == [
        ("Den", date(2024, 3, 15), "own", "overnight"),
        ("Den", date(2024, 3, 19), "own", "heavy_use"),
        ("Nursery", date(2024, 3, 24), "own", "light_use"),
    ]
    without_nursery_df = make_df(
        spark, [row for row in rows if row["device_name"] != "Nursery"], SESSIONS
    )
    assert collect_rows(
        detect_anomalous_days(without_nursery_df).where("baseline = 'all_devices'"),
        "device_name",
    ) == [("New",)]


def test_attribution_uses_most_specific_evidence(spark):
    home = {"address": "192.0.2.7"}
    labelled = [
        session(0, user_name="Bo", artist="P"),
        *[session(day * MINUTES_PER_DAY + 600, user_name="Ada") for day in (1, 2)],
    ]
    expected = [
        (session(1, **home), "Bo", "same_playback"),
        (session(2, title="B"), "Bo", "same_hour"),
        (session(5 * MINUTES_PER_DAY + 600, artist="P"), "Bo", "same_artist"),
        (session(6 * MINUTES_PER_DAY), "Bo", "same_time_of_day"),
        (session(6 * MINUTES_PER_DAY + 1200), "Ada", "same_device"),
        (
            session(7 * MINUTES_PER_DAY, device_name="TV", address="192.0.2.8"),
            "Ada",
            "same_home",
        ),
        (
            session(8 * MINUTES_PER_DAY, device_name=None, address="198.51.100.1"),
            None,
            None,
        ),
        (
            session(
                9 * MINUTES_PER_DAY, device_name="Spotify (Cy): Porch", app="Spotify"
            ),
            "Cy",
            "legacy_name",
        ),
        (session(10 * MINUTES_PER_DAY, device_name="Porch"), "Cy", "same_time_of_day"),
        (
            session(
                11 * MINUTES_PER_DAY, device_name="Spotify (): Shed", app="Spotify"
            ),
            None,
            None,
        ),
    ]
    attributed_df = attribute_sessions(
        make_df(spark, labelled + [row for row, *_ in expected], SESSIONS)
    )
    assert collect_rows(
        attributed_df.orderBy("session_start"), "likely_user", "evidence"
    ) == [row[1:] for row in expected]


def test_attribution_recovers_masked_users(sessions):
    labelled_df = sessions.where("user_name IS NOT NULL")
    is_holdout = col("session_start") >= date(2024, 3, 18)
    masked_df = labelled_df.withColumns(
        {"album": col("user_name"), "user_name": when(~is_holdout, col("user_name"))}
    )
    attributed = to_pandas(attribute_sessions(masked_df)).dropna(subset="likely_user")
    is_correct = attributed.likely_user == attributed.album
    assert len(attributed) > 5000 and is_correct.mean() > 0.75
    assert is_correct[attributed.confidence >= 0.8].mean() > 0.95


def test_attribution_separates_homes_with_same_device_name(spark):
    homes = [
        {"network": f"2001:db8:{n}::", "user_names": [user, "Default"]}
        for n, user in enumerate(["Ada", "Bo"])
    ]
    labelled = [session(0, user_name="Ada")] * 5 + [
        session(9 * MINUTES_PER_DAY, user_name="Bo"),
        session(0, user_name="Default"),
    ]
    unlabelled = [session(0, address=f"2001:db8:{n}::7") for n in range(3)]
    attributed_df = attribute_sessions(
        make_df(spark, labelled + unlabelled, SESSIONS), make_df(spark, homes, HOMES)
    )
    assert collect_rows(attributed_df.orderBy("network"), "likely_user") == [
        ("Ada",),
        ("Bo",),
        (None,),
    ]


def test_device_sessions_are_attributed_to_residents_without_homes_table(
    spark, sample_tables, sessions
):
    homes_df = read_landed(spark, sample_tables("0.1"), "homes").withColumn(
        "network", network_prefix("network")
    )
    attributed_df = (
        attribute_sessions(sessions)
        .where("evidence <> 'legacy_name'")
        .join(homes_df, "network")
    )
    resident_matches = to_pandas(
        attributed_df.select(
            array_contains("user_names", col("likely_user")).alias("right")
        )
    ).dropna()
    assert len(resident_matches) > 1000 and resident_matches.right.mean() > 0.97
