from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from playhead.operators.sessions import (
    SessionRules,
    session_fragments,
    sessionize,
    sweep_session_gaps,
    tag_sessions,
)
from playhead.sources.landed import read_landed
from tests.builders import MICROSECOND, at_minute, make_df, pause, play
from tests.comparison import collect_rows

LIVE_STREAM_FIELDS = {
    "app": "YouTube TV",
    "media_type": "Video",
    "position": None,
    "duration": None,
}

# Input samples and expected sessions, as (session_id, num_entries, watch_time_seconds, completion_pct).
SESSION_CASES = {
    "gap on the threshold": ([play(0), play(10)], [(1, 2, 600, 15.0)]),
    "gap a microsecond over": (
        [play(0), play(10 + MICROSECOND)],
        [(1, 1, 4000, 0.0), (2, 1, 4000, 15.0)],
    ),
    "video threshold": (
        [play(minute, media_type="Video") for minute in (0, 30, 61)],
        [(1, 2, 1800, 45.0), (2, 1, 4000, 91.5)],
    ),
    "live tv across the clock change": (
        [play(minute, **LIVE_STREAM_FIELDS) for minute in (0, 45, 91)],
        [(1, 2, 2700, None)],
    ),
    "later sample widens the gap": (
        [play(0), play(20, app="YouTube TV")],
        [(1, 2, 1200, 30.0)],
    ),
    "later sample narrows the gap": (
        [play(0, app="YouTube TV"), play(20)],
        [(1, 1, 4000, 0.0), (2, 1, 4000, 30.0)],
    ),
    "first of tied samples sets the gap": (
        [
            play(0),
            play(20, app="YouTube TV"),
            play(20),
            play(40),
            play(40, app="YouTube TV", position=0.0),
        ],
        [(1, 3, 1200, 30.0), (2, 2, 2400, 60.0)],
    ),
    "other media in between": (
        [play(0), play(3, title="B"), play(6)],
        [(1, 1, 4000, 4.5), (1, 2, 360, 9.0)],
    ),
    "other type bridges a gap": (
        [play(0), play(8, media_type="Unknown"), play(16)],
        [(1, 1, 4000, 12.0), (1, 2, 960, 24.0)],
    ),
    "just long enough": ([play(0), play(3, position=30.0)], [(1, 2, 30, 0.8)]),
    "just too short": ([play(0), play(3, position=29.9)], []),
    "dropped session leaves a hole": (
        [play(0), play(3, position=5.0), play(60)],
        [(2, 1, 4000, 90.0)],
    ),
    "lone position": ([play(0, position=None), play(3)], []),
    "rewind": (
        [play(0, position=500.0), play(3, position=100.0), play(6, position=200.0)],
        [(1, 3, 400, 12.5)],
    ),
    "position past the end": (
        [pause(0, position=150.0, duration=100.0)],
        [(1, 1, 100, 150.0)],
    ),
    "zero duration": (
        [play(0, duration=0.0), play(3, duration=0.0)],
        [(1, 2, 180, None)],
    ),
    "idle sample bridges nothing": (
        [play(0), play(8, state="Idle"), play(16)],
        [(1, 1, 4000, 0.0), (2, 1, 4000, 24.0)],
    ),
}


@pytest.fixture(scope="module")
def sessions_by_case(spark):
    plays = [
        row | {"device_name": case}
        for case, (rows, _) in SESSION_CASES.items()
        for row in rows
    ]
    columns = (
        "device_name",
        "session_id",
        "num_entries",
        "watch_time_seconds",
        "completion_pct",
    )
    results = defaultdict(list)
    for case, *metrics in collect_rows(sessionize(make_df(spark, plays)), *columns):
        results[case].append(tuple(metrics))
    return results


@pytest.mark.parametrize("case", SESSION_CASES)
def test_session_rules(sessions_by_case, case):
    assert sorted(sessions_by_case[case]) == SESSION_CASES[case][1]


def test_each_attribute_uses_its_last_non_null_value(spark):
    plays = [
        play(0, app="X", user_name="Ada"),
        play(9, app="Z"),
        play(9, app="Y"),
        play(18, address="a"),
    ]
    sessions_df = sessionize(make_df(spark, plays))
    assert collect_rows(sessions_df, "app", "user_name", "address", "device_model") == [
        ("Y", "Ada", "a", None)
    ]
    assert collect_rows(sessions_df, "session_start", "session_end") == [
        (at_minute(0), at_minute(18))
    ]


def test_scope_separates_devices_with_the_same_name(spark):
    plays_df = make_df(spark, [play(minute) for minute in range(4)]).withColumn(
        "home", col("seq") % 2
    )
    sessions_df = sessionize(plays_df, SessionRules(scope=("home",)))
    assert sorted(collect_rows(sessions_df, "home", "num_entries")) == [(0, 2), (1, 2)]


def test_thresholds_can_be_below_the_default_gap(spark):
    rules = SessionRules(app_gaps={"Radio": 2}, media_gaps={})
    sessions_df = sessionize(
        make_df(spark, [play(minute, app="Radio") for minute in (0, 2, 5)]), rules
    )
    assert sorted(collect_rows(sessions_df, "session_id", "num_entries")) == [
        (1, 2),
        (2, 1),
    ]
    with pytest.raises(ValueError):
        SessionRules(gap_minutes=0)


def test_hot_key_is_aggregated_to_one_fragment_per_time_bucket(spark):
    hot_key_df = make_df(spark, [play(index % 60) for index in range(6000)])
    assert session_fragments(hot_key_df).count() == 6


def test_tag_sessions_matches_sessionize(spark, awkward_tables):
    plays_df = read_landed(spark, awkward_tables, "plays")
    keep_all_rules = SessionRules(min_watch_seconds=float("-inf"))
    key_columns = [*keep_all_rules.key, "media_type", "session_id"]
    counts_df = tag_sessions(plays_df).groupBy(*key_columns).count()
    assert set(collect_rows(counts_df)) == set(
        collect_rows(sessionize(plays_df, keep_all_rules), *key_columns, "num_entries")
    )


def test_sweep_returns_one_row_per_gap_for_empty_input(spark):
    assert sorted(collect_rows(sweep_session_gaps(make_df(spark, []), [5, 60]))) == [
        (5, 0, 0, 0.0),
        (60, 0, 0, 0.0),
    ]
