"""Boundary-case tests for each job, with hand-computed expected results. Error messages are synthetic."""

from datetime import date

import pytest

from playhead.catalog import JOBS
from playhead.operators.quality import cross_feed_duplicates, drop_cross_feed_duplicates
from tests.builders import (
    MICROSECOND,
    at_minute,
    make_df,
    write_landed_tables,
    with_seq,
    outcome,
    pause,
    play,
    reply,
    scan,
    snapshot,
)
from tests.comparison import assert_same_rows, collect_rows

MINUTES_PER_DAY = 24 * 60
SUNDAY = date(2024, 3, 10)
SPEAKER_FIELDS = {"address": "192.0.2.7"}


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that writes input tables, runs a job and collects the selected columns."""
    return lambda job, columns="", **tables: collect_rows(
        JOBS[job](spark, write_landed_tables(tmp_path, **tables)), *columns.split()
    )


def make_one_hour_sample(minute, **fields):
    """Build a single play sample that produces a one-hour session."""
    return play(minute, **{"position": 0.0, "duration": 3600.0, **fields})


def test_poll_joins_to_latest_play_for_its_device_or_user(result):
    phone_fields = {"device_name": "iPhone (Ada)"}
    plays = [play(9), play(9, state="Idle"), play(5)]
    plays += [
        play(1, user_name="Ada", **phone_fields),
        play(2, user_name="Bo", **phone_fields),
    ]
    phone_payload = {"item": {"name": "T"}, "device": {"name": "iPhone"}}
    actual = result(
        "attach_last_play",
        "source seq last_seq",
        plays=[*plays, play(0, device_name=None)],
        device_polls=[snapshot(0), snapshot(0, name=None), snapshot(0, "Idle")],
        account_polls=[reply(0, phone_payload), reply(0, phone_payload, None)],
    )
    assert_same_rows(
        actual,
        [
            ("device", 1, 2),
            ("device", 2, None),
            ("account", 1, 4),
            ("account", 2, None),
        ],
    )


def test_forward_seek_must_exceed_elapsed_time_by_more_than_thirty_seconds(result):
    plays = [
        play(0),
        play(1, position=90.0),
        play(2, position=180.5),
        pause(3, position=100.0),
    ]
    plays += [play(13, position=None), pause(23 + MICROSECOND, position=0.0)]
    actual = result("pauses_and_seeks_by_app", plays=plays)
    assert actual == [(None, "Music", 4, 1, 600, 1, 1)]


def test_session_gap_threshold_is_inclusive(result):
    actual = result(
        "session_gap_sweep", plays=[play(0), play(1), play(16), play(16.25)]
    )
    merged_rows = [(gap, 1, 0, 16.25 / 60) for gap in (15, 30, 60)]
    assert_same_rows(actual, [(5, 1, 1, 1 / 60), (10, 1, 1, 1 / 60), *merged_rows])


def test_repairs_can_merge_sessions_across_schema_generations(result):
    legacy_play = play(
        0,
        device_name="Spotify (Ada): Den",
        app="Spotify",
        media_type="Unknown",
        artist="P",
        duration=3600.0,
    )
    actual = result(
        "repair_session_impact",
        plays_v2=[legacy_play],
        plays=[play(6, artist="P", duration=3600.0)],
    )
    assert_same_rows(actual, [("Unknown", 1, 0, 1.0, 0.0), ("Music", 1, 1, 1.0, 0.1)])


def test_recent_plays_break_ties_by_generation_then_seq(result):
    legacy_play = play(5, app="Spotify", device_name="Spotify (Ada): Den", seq=9)
    plays = [play(minute, app="Spotify") for minute in (5, 5, 1, 6, 0)] + [
        play(7, app="spotify")
    ]
    actual = result(
        "recent_app_plays",
        "generation seq user_name",
        plays=plays,
        plays_v2=[legacy_play],
    )
    assert actual == [
        (3, 4, None),
        (3, 2, None),
        (3, 1, None),
        (2, 9, "Ada"),
        (3, 3, None),
    ]


def test_backfill_audits_include_already_correct_rows(result):
    plays = [
        play(0, device_name="HomePod", media_type="Unknown", artist=""),
        play(0, artist="P", state="Idle"),
        play(0, media_type="Unknown", series_name="S"),
        play(0, device_name=None, device_model="homepod", media_type=None, artist="P"),
        play(0, device_name=None, device_model="homepod"),
        play(0, media_type="Unknown", series_name="S", artist="P"),
    ]
    assert result("media_repair_audit", plays=plays) == [(1, 3, 1)]
    assert_same_rows(
        result("media_type_share"),
        [("Music", 4, 66.67), ("Video", 1, 16.67), (None, 1, 16.67)],
    )
    assert result("media_by_device") == [
        ("Den", None, "Music", 2),
        ("Den", None, "Video", 1),
        ("HomePod", "HomePodMini", "Music", 1),
        (None, "homepod", "Music", 1),
        (None, "homepod", None, 1),
    ]


def test_row_is_very_late_only_when_delay_exceeds_max_session_gap(result):
    plays = [
        play(100),
        play(100),
        play(55),
        play(54.5, device_name=None),
        play(MINUTES_PER_DAY),
    ]
    assert sorted(result("late_play_audit", plays=plays)) == [
        (SUNDAY, 4, 2, 1, 2730),
        (date(2024, 3, 11), 1, 0, 0, 0),
    ]


def test_cross_feed_duplicate_is_nearest_device_sample_within_three_minutes(result):
    account_plays = [play(minute, user_name="Ada") for minute in (10, 30, 50)]
    device_plays = [
        play(minute, **SPEAKER_FIELDS) for minute in (13, 7, 33 + MICROSECOND, 48, 51)
    ] + [play(50)]
    actual = result(
        "cross_feed_duplicates",
        "seq device_seq offset_seconds",
        plays=account_plays + device_plays,
    )
    assert sorted(actual) == [(1, 4, 180), (3, 8, 60)]


def test_removes_all_cross_feed_duplicates_of_account_sample(spark, result):
    plays = [
        play(3, user_name="Ada", duration=1800.0),
        *(play(minute, **SPEAKER_FIELDS) for minute in (0, 2, 2, 6)),
    ]
    assert_same_rows(
        result("double_logging_impact", plays=plays), [("Music", 1, 1, 0.1, 0.5)]
    )
    deduplicated_df = drop_cross_feed_duplicates(
        make_df(spark, [*plays, play(6 + MICROSECOND, **SPEAKER_FIELDS)])
    )
    assert (
        sorted(collect_rows(deduplicated_df, "seq")) == [(1,), (6,)]
        and cross_feed_duplicates(deduplicated_df).isEmpty()
    )


def test_alert_messages_include_timestamp_failure_count_and_error(result):
    failures = [
        outcome(minute, False, error=f"timeout {minute}") for minute in (0, 3, 6, 9)
    ]
    actual = result(
        "alert_messages",
        "subject body",
        poll_outcomes=failures,
        script_errors=[{"ts": at_minute(0), "error": ""}],
    )
    assert sorted((subject, *body.split("\n")[:2]) for subject, body in actual) == [
        (
            "Device Error: Den",
            "At 2024-03-10 01:36:00 the device had failed 3 polls in a row.",
            "Error: timeout 6",
        ),
        (
            "Script Error: None",
            "At 2024-03-10 01:30:00 the job stopped.",
            "Error: none given",
        ),
    ]


def test_polling_gaps_are_measured_within_each_day(result):
    outcomes = [
        outcome(0, True),
        outcome(0, False),
        outcome(50, None),
        outcome(90.5, True),
        outcome(MINUTES_PER_DAY, False),
    ]
    actual = result("device_availability", poll_outcomes=with_seq(outcomes) * 2)
    assert_same_rows(
        actual,
        [
            ("Den", SUNDAY, 3, 1, 2 / 3, 5430.0),
            ("Den", date(2024, 3, 11), 1, 1, 0.0, None),
        ],
    )


def test_errors_are_grouped_by_normalized_first_line(result):
    errors = [
        ("Den", " Timeout 12.5s \nat x"),
        (None, "TIMEOUT 3.0s"),
        ("Den", "Échec\t"),
        ("Shed", None),
    ]
    outcomes = [
        outcome(minute, False, device, error=error)
        for minute, (device, error) in enumerate(errors)
    ]
    actual = result(
        "error_signatures",
        "source signature num_errors num_origins last_seen",
        poll_outcomes=[*outcomes, outcome(9, True, error="timeout 1.1s")],
        script_errors=with_seq([{"ts": at_minute(7), "error": "timeout 1.1s"}]) * 2,
    )
    device_signatures = [
        ("timeout #.#s", 2, 1, at_minute(1)),
        ("Échec\t", 1, 1, at_minute(2)),
        (None, 1, 1, at_minute(3)),
    ]
    assert_same_rows(
        actual,
        [
            ("script", "timeout #.#s", 1, 0, at_minute(7)),
            *(("device", *row) for row in device_signatures),
        ],
    )


def test_known_devices_require_model_but_inventory_lists_all_hosts(result):
    hosts = [("", "a.b.Gen4"), (" ", "DeviceModel.Unknown"), (None, "DeviceModel.")]
    hosts += [("TV", "unknown"), ("PC", ""), ("Pi", None)]
    scans = with_seq([scan(0, name, None, model) for name, model in hosts]) * 2
    assert sorted(result("known_devices", "name model", device_scans=scans)) == [
        ("", "Gen4"),
        ("TV", "unknown"),
    ]
    assert [
        row[1:] for row in sorted(result("device_inventory", "seq name model"))
    ] == [
        ("Unknown", "a.b.Gen4"),
        (" ", "DeviceModel.Unknown"),
        ("Unknown", "DeviceModel."),
        ("TV", "unknown"),
        ("PC", "None"),
        ("Pi", "None"),
    ]


def test_polling_coverage_evaluates_only_period_with_outcomes(result):
    scan_minutes = {
        "retired": -MICROSECOND,
        "never_polled": 0,
        "too_new": 3 * MINUTES_PER_DAY,
        "not_polled": MINUTES_PER_DAY,
        "ok": 5 * MINUTES_PER_DAY,
    }
    scan_minutes |= {"not_found": MINUTES_PER_DAY, "never_answered": 0}
    outcomes = [outcome(0, True, "not_polled"), outcome(0, False, "never_answered")]
    outcomes += [
        outcome(2 * MINUTES_PER_DAY, True, name) for name in ("ok", "not_found")
    ]
    scans = [scan(minute, name, None) for name, minute in scan_minutes.items()]
    actual = result(
        "polling_coverage",
        "device_name status",
        device_scans=scans,
        poll_outcomes=outcomes,
    )
    assert sorted(actual) == [(name, name) for name in sorted(scan_minutes)]


def test_address_reassigned_to_previous_device_creates_new_version(result):
    assignments = [
        (0, "Den"),
        (9 * MINUTES_PER_DAY, "Den"),
        (10 * MINUTES_PER_DAY, None),
        (10 * MINUTES_PER_DAY, ""),
        (11 * MINUTES_PER_DAY, "Den"),
    ]
    scans = [scan(minute, name, "a") for minute, name in assignments] + [
        scan(MINUTES_PER_DAY, "Printer", "a", "Unknown")
    ]
    assert sorted(
        result(
            "address_history",
            "version name valid_from valid_to num_records",
            device_scans=scans,
        )
    ) == [
        (1, "Den", at_minute(0), at_minute(10 * MINUTES_PER_DAY), 2),
        (2, None, at_minute(10 * MINUTES_PER_DAY), at_minute(10 * MINUTES_PER_DAY), 1),
        (3, "", at_minute(10 * MINUTES_PER_DAY), at_minute(11 * MINUTES_PER_DAY), 1),
        (4, "Den", at_minute(11 * MINUTES_PER_DAY), None, 1),
    ]


def test_missing_week_counts_as_zero_hours(result):
    plays = [
        make_one_hour_sample(day * MINUTES_PER_DAY, user_name="")
        for day in (0, 1, 7, 15)
    ] + [make_one_hour_sample(0, device_name="Shed")]
    actual = result(
        "user_weekly_usage", "week total_hours prev_week_hours", plays=plays
    )
    assert sorted(actual) == [
        (date(2024, 3, 4), 1, 0),
        (date(2024, 3, 11), 2, 1),
        (date(2024, 3, 25), 1, 0),
    ]


def test_every_sample_is_attributed_to_a_home_or_null(result):
    plays = [
        make_one_hour_sample(0, address="2001:db8:1::5"),
        make_one_hour_sample(0, address="2001:db8:2::5"),
    ]
    plays += [
        make_one_hour_sample(0, device_name="Porch", address="2001:db8:2::6"),
        make_one_hour_sample(MINUTES_PER_DAY, device_name="Porch", user_name="Bo"),
    ]
    plays += [
        make_one_hour_sample(day * MINUTES_PER_DAY, user_name=user)
        for day, user in enumerate(["Ada", "Bo", "Default", None], 2)
    ]
    users_by_network = {"2001:db8:1::": ["Ada", "Default"], "2001:db8:2::": ["Default"]}
    homes = [
        {"network": network, "user_names": users}
        for network, users in users_by_network.items()
    ]
    actual = result("hours_by_home", plays=plays, homes=homes)
    assert_same_rows(
        actual,
        [("2001:db8:1", 2, 2.0, 1), ("2001:db8:2", 4, 4.0, 2), (None, 2, 2.0, 1)],
    )


def test_usage_cube_distinguishes_null_app_from_subtotal(result):
    plays = [
        make_one_hour_sample(0),
        make_one_hour_sample(MINUTES_PER_DAY, app="Radio"),
        make_one_hour_sample(30 * MINUTES_PER_DAY, app="Radio", device_name=None),
    ]
    actual = result(
        "usage_cube",
        "all_months all_media_types app all_apps num_sessions num_devices",
        plays=plays,
    )
    assert len(actual) == 16
    by_app = [row[2:] for row in actual if row[0] and row[1]]
    assert_same_rows(
        by_app, [(None, False, 1, 1), ("Radio", False, 2, 1), (None, True, 3, 1)]
    )


def test_rolling_windows_span_seven_and_twenty_eight_days(result):
    device_activity = [(0, "a"), (6, "b"), (7, "b"), (27, "c"), (28, "c"), (29, None)]
    actual = sorted(
        result(
            "rolling_active_devices",
            plays=[
                make_one_hour_sample(day * MINUTES_PER_DAY, device_name=name)
                for day, name in device_activity
            ],
        )
    )
    assert [row[1:] for row in actual] == [
        (1, 1, 1, 1),
        (1, 2, 2, 1),
        (1, 1, 2, 0),
        (1, 1, 3, 1),
        (1, 1, 2, 0),
    ]


def test_continue_watching_uses_latest_session_not_highest_episode(result):
    watch_history = [
        (0, 3, 9),
        (MINUTES_PER_DAY, 1, 5),
        (MINUTES_PER_DAY, 2, 1),
        (-MINUTES_PER_DAY, 1, 5),
        (2 * MINUTES_PER_DAY, None, 1),
    ]
    plays = [
        make_one_hour_sample(
            minute, series_name="S", season=s, episode=e, position=900.0
        )
        for minute, s, e in watch_history
    ]
    assert result("continue_watching", plays=plays) == [
        ("Den", "S", at_minute(MINUTES_PER_DAY), 2, 1, 900, 25, 3)
    ]


def test_share_denominator_includes_artists_outside_top_five(result):
    plays = [
        make_one_hour_sample(day * MINUTES_PER_DAY, user_name="Ada", artist=artist)
        for day, artist in enumerate("zzzaBCDE")
    ]
    plays += [
        make_one_hour_sample(0, user_name="Ada", artist="V", media_type="Video"),
        make_one_hour_sample(0, user_name="Ada"),
    ]
    actual = sorted(result("top_artists_per_user", "rank artist share", plays=plays))
    assert actual == [
        (1, "z", 3 / 8),
        *((rank, artist, 1 / 8) for rank, artist in enumerate("BCDE", 2)),
    ]


def test_song_transition_allows_gap_of_up_to_ten_minutes(result):
    songs = [
        (0, "A"),
        (10, "B"),
        (20 + MICROSECOND, "A"),
        (21, "C"),
        (40, "A"),
        (45, "B"),
        (MINUTES_PER_DAY, "A"),
    ]
    plays = [
        make_one_hour_sample(minute, artist="P", title=title) for minute, title in songs
    ] + [make_one_hour_sample(MINUTES_PER_DAY + 1, artist="P", album="X")]
    actual = result(
        "song_transitions", "title next_title num_transitions probability", plays=plays
    )
    assert_same_rows(actual, [("A", "B", 2, 2 / 3), ("A", "C", 1, 1 / 3)])


def test_device_handoff_allows_gap_of_up_to_ten_minutes(result):
    events = [
        (0, "iPhone", "A"),
        (5, None, "A"),
        (10, "Den", "A"),
        (10, "Shed", "B"),
        (20 + MICROSECOND, "Den", "B"),
    ]
    plays = [
        play(minute, user_name="Ada", device_name=device, title=title)
        for minute, device, title in events
    ]
    actual = result(
        "device_handoffs", "from_device to_device gap_seconds same_track", plays=plays
    )
    assert sorted(actual) == [
        ("Den", "Shed", 0, False),
        ("iPhone (Ada)", "Den", 600, True),
    ]
