import itertools
from datetime import date

from pyspark.sql.functions import lit

from playhead.functions.numbers import round_half_away
from playhead.operators import reports, usage, viewing
from playhead.schemas import SESSIONS
from tests.builders import MICROSECOND, at_minute, make_df, session
from tests.comparison import collect_rows

MINUTES_PER_DAY = 24 * 60
MIDNIGHT_OFFSET_MINUTES = -90


def episode_session(start, end, episode, **fields):
    return session(start, end, series_name="S", season=1, episode=episode, **fields)


def test_rounding_uses_binary_float_value(spark):
    rounded_cols = [
        round_half_away(lit(value), digits)
        for value, digits in ((522 / 3600, 2), (0.25, 1), (-0.25, 1))
    ]
    assert tuple(spark.range(1).select(*rounded_cols).first()) == (0.14, 0.3, -0.3)


def test_total_at_rounding_boundary_is_independent_of_summation_order(spark):
    orderings = list(itertools.permutations([30.1, 30.2, 30.3, 32.4]))
    assert len({((a + b) + c) + d for a, b, c, d in orderings}) > 1
    rows = [
        session(0, artist=str(ordering), watch_time_seconds=seconds)
        for ordering in orderings
        for seconds in ordering
    ]
    songs_df = reports.top_songs(
        make_df(spark, rows, SESSIONS).coalesce(1), limit=len(orderings)
    )
    assert set(collect_rows(songs_df, "total_minutes")) == {(2.1,)}


def test_recent_sessions_are_newest_first_with_display_titles(spark):
    sessions = [
        session(0),
        session(1, artist="P"),
        session(2, artist="P", title=None),
        episode_session(3, 3, 2, device_name=None),
        episode_session(3, 3, None, artist="P"),
    ]
    recent_df = reports.recent_sessions(make_df(spark, sessions, SESSIONS))
    assert [title for (title,) in collect_rows(recent_df, "display_title")] == [
        None,
        "S S1E2",
        None,
        "P - A",
        "A",
    ]


def test_hours_reports_are_sorted_and_keep_null_devices_but_drop_null_media_types(
    spark,
):
    sessions_df = make_df(
        spark,
        [session(0), *[session(0, device_name=None, media_type=None)] * 2],
        SESSIONS,
    )
    assert collect_rows(reports.hours_by_device(sessions_df)) == [
        (None, 2.0, 2),
        ("Den", 1.0, 1),
    ]
    assert collect_rows(reports.hours_by_media_type(sessions_df)) == [("Music", 1.0, 1)]


def test_null_episodes_count_toward_hours_but_not_episode_count(spark):
    sessions_df = make_df(
        spark, [episode_session(0, 0, episode) for episode in (1, 1, None)], SESSIONS
    )
    assert collect_rows(reports.top_series(sessions_df)) == [("S", 1, 3.0, 3)]


def test_daily_usage_starts_at_midnight_and_has_no_upper_bound(spark):
    starts = (
        MIDNIGHT_OFFSET_MINUTES - MICROSECOND,
        MIDNIGHT_OFFSET_MINUTES,
        MIDNIGHT_OFFSET_MINUTES + 9 * MINUTES_PER_DAY,
    )
    daily_df = reports.daily_usage(
        make_df(spark, list(map(session, starts)), SESSIONS), 7, date(2024, 3, 17)
    )
    assert collect_rows(daily_df, "date", "num_sessions") == [
        (date(2024, 3, 19), 1),
        (date(2024, 3, 10), 1),
    ]


def test_watch_time_is_prorated_across_hourly_buckets(spark):
    sessions_df = make_df(
        spark, [session(0, 90, watch_time_seconds=3 * 3600.0), session(150)], SESSIONS
    )
    hourly_usage = collect_rows(
        usage.hour_of_week_usage(sessions_df), "weekday", "hour", "total_hours"
    )
    assert sorted(hourly_usage) == [(7, 1, 1.0), (7, 2, 2.0), (7, 4, 1.0)]


def test_busy_periods_merge_overlapping_and_adjacent_sessions(spark):
    sessions_df = make_df(
        spark,
        [session(0, 60), session(5, 6), session(63), session(66 + MICROSECOND)],
        SESSIONS,
    )
    periods = collect_rows(
        usage.busy_periods(sessions_df), "period_start", "num_sessions", "busy_seconds"
    )
    assert sorted(periods) == [
        (at_minute(0), 3, 66 * 60),
        (at_minute(66 + MICROSECOND), 1, 180),
    ]


def test_peak_concurrency_counts_sessions_spanning_midnight(spark):
    sessions = [
        session(
            MIDNIGHT_OFFSET_MINUTES - 10,
            MIDNIGHT_OFFSET_MINUTES + 2 * MINUTES_PER_DAY - 3,
        ),
        session(0),
        session(3),
        session(5),
    ]
    assert sorted(
        collect_rows(usage.peak_concurrency(make_df(spark, sessions, SESSIONS)))
    ) == [
        (date(2024, 3, 9), 1, at_minute(MIDNIGHT_OFFSET_MINUTES - 10)),
        (date(2024, 3, 10), 3, at_minute(5)),
        (date(2024, 3, 11), 1, at_minute(MIDNIGHT_OFFSET_MINUTES + MINUTES_PER_DAY)),
    ]


def test_binge_gap_is_measured_from_running_max_session_end(spark):
    sessions = [
        episode_session(0, 100, 1),
        episode_session(5, 6, 2),
        episode_session(130, 140, 3),
        episode_session(170 + MICROSECOND, 180, 4),
    ]
    runs_df = viewing.find_binge_runs(make_df(spark, sessions, SESSIONS))
    assert collect_rows(runs_df, "run_start", "run_end", "num_episodes") == [
        (at_minute(0), at_minute(140), 3)
    ]


def test_retention_excludes_devices_that_skip_the_next_episode(spark):
    sessions = [
        *[episode_session(episode, episode, episode) for episode in (1, 3)],
        *[
            episode_session(episode, episode, episode, device_name="Shed")
            for episode in (2, 3)
        ],
    ]
    retention_df = viewing.episode_retention(make_df(spark, sessions, SESSIONS))
    assert sorted(
        collect_rows(retention_df, "episode", "num_devices", "num_continued")
    ) == [(1, 1, 0), (2, 1, 1), (3, 2, None)]
