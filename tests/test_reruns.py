"""Tests for failure recovery, idempotent reruns and incremental loads in jobs that persist tables."""

from pathlib import Path

import pytest

from playhead.plans import (
    collection,
    discovery,
    health,
    quality,
    repairs,
    reports,
    sessions,
)
from playhead.plans.sql import get_job_sql
from tests.builders import (
    at_minute,
    write_landed_tables,
    with_seq,
    outcome,
    pause,
    play,
    reply,
    scan,
    snapshot,
    stopping_before_commit_of,
)
from tests.comparison import assert_matches_sql, collect_rows

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Return a function that appends rows to the landed tables, then runs a job against the test warehouse."""
    return lambda job, **tables: job(
        spark, write_landed_tables(tmp_path, **tables), warehouse.work_dir
    )


def test_collection_appends_only_new_rows(run, warehouse):
    paused_payload = {"item": {"name": "T"}, "device": {"name": "Phone"}}
    run(
        collection.collection_run,
        plays=[pause(0, media_type=None)],
        device_polls=[snapshot(3, "Paused"), snapshot(6), snapshot(9, "Paused")],
        # The malformed payload is synthetic.
        account_polls=[reply(3, paused_payload), reply(4, "{broken")],
    )
    log_df = run(
        collection.collection_run,
        device_polls=with_seq(
            [snapshot(9, "Paused"), snapshot(12, "Paused"), snapshot(15)], 3
        ),
        account_polls=with_seq([reply(4, "{broken"), reply(6, paused_payload)], 2),
    )
    expected = [
        ("account", 1),
        ("device", 2),
        ("device", 3),
        ("device", 5),
        ("stored", 1),
    ]
    assert sorted(collect_rows(log_df, "source", "seq")) == expected
    assert (
        sorted(collect_rows(run(collection.collection_run), "source", "seq"))
        == expected
    )
    assert collect_rows(warehouse.table("malformed_polls").read(), "payload") == [
        ("{broken",)
    ]
    heartbeats = list(Path(warehouse.path("heartbeat")).rglob("latest.json"))
    assert (warehouse.table("play_log").version, len(heartbeats)) == (2, 3)


def test_single_device_collector_suppresses_repeated_pauses_across_runs(run):
    assert run(collection.collect_single_device, device_polls=[snapshot(0)]).isEmpty()
    for seq, state in enumerate(["Paused", "Paused", "Playing"], 2):
        log_df = run(
            collection.collect_single_device,
            device_polls=with_seq([snapshot(seq, state, "Living Room")], seq),
        )
    assert sorted(collect_rows(log_df, "seq")) == [(2,), (4,)]


def test_failure_between_collection_and_rebuild_creates_no_duplicates(run):
    with stopping_before_commit_of("viewing_sessions"):
        run(
            sessions.polls_to_sessions,
            plays=[play(0, media_type=None)],
            device_polls=[snapshot(3, position=180.0)],
        )
    assert collect_rows(
        run(sessions.polls_to_sessions), "num_entries", "watch_time_seconds"
    ) == [(2, 180)]


def test_jobs_sharing_a_warehouse_read_upstream_output(run, warehouse):
    legacy_play = play(0, device_name="Spotify (Ada): iPad", app="Spotify")
    run(
        collection.collect_device_plays,
        plays_v2=[legacy_play],
        plays=[legacy_play | {"ts": at_minute(3)}],
        device_polls=[snapshot(0)],
    )
    run(repairs.migrate_generic_device_names)
    assert warehouse.table("play_log").version == 1

    with stopping_before_commit_of("play_log"):
        run(repairs.migrate_user_names)
    run(repairs.migrate_user_names)
    migrated_df = run(repairs.migrate_generic_device_names)
    assert sorted(collect_rows(migrated_df, "device_name")) == [
        ("Den",),
        ("iPad (Ada)",),
        ("iPad (Ada)",),
    ]
    assert collect_rows(warehouse.table("reports/legacy_migration_audit").read()) == [
        (2, 2, 0)
    ]
    assert collect_rows(warehouse.table("reports/generic_devices_before").read()) == [
        ("iPad", "Ada", 2)
    ]
    assert collect_rows(warehouse.table("reports/generic_devices_after").read()) == [
        ("iPad (Ada)", "Ada", 2)
    ]

    history_df = run(repairs.repair_history, plays_v1=[play(0, device_name="HomePod")])
    assert sorted(collect_rows(history_df, "generation", "changed")) == [
        (1, True),
        (2, False),
        (3, False),
        (3, False),
    ]


def test_play_log_includes_rows_landed_after_compaction(run):
    assert run(quality.compact_play_log, plays=[play(0), play(0)]).count() == 1
    sessions_df = run(sessions.rebuild_sessions, plays=with_seq([play(3)], 3))
    assert collect_rows(sessions_df, "num_entries") == [(2,)]


def test_validation_routes_every_row_to_clean_or_quarantine(run, warehouse):
    run(
        quality.validate_play_log,
        plays=[play(1), play(1), play(2, state=None, device_name="")],
    )
    assert collect_rows(warehouse.table("clean_plays").read(), "seq") == [(1,)]
    quarantined = collect_rows(
        warehouse.table("quarantined_plays").read(), "seq", "problems"
    )
    assert sorted(quarantined) == [(2, ["repeated"]), (3, ["bad_state", "no_device"])]


def test_late_arriving_rows_merge_split_and_delete_sessions(spark, tmp_path, warehouse):
    def refresh(**tables):
        return sessions.refresh_sessions_incremental(
            spark, write_landed_tables(tmp_path, **tables), warehouse.work_dir, loads=1
        )

    merge_plays = [
        play(minute, title="joined") for minute in (0, 16, 2 * MINUTES_PER_DAY, 8)
    ]
    split_plays = [
        play(0, title="split"),
        play(40, title="split", app="YouTube TV"),
        play(20, title="split"),
    ]
    delete_plays = [
        play(3 * MINUTES_PER_DAY + minute, title="removed", position=1.0)
        for minute in (0, 1)
    ]
    refresh(
        plays=[
            *merge_plays[:-1],
            *split_plays[:-1],
            *delete_plays[:-1],
            play(9 * MINUTES_PER_DAY, title="untouched"),
        ]
    )
    unchanged_partition = max(warehouse.table("live_sessions/sessions").folders)

    with stopping_before_commit_of("live_sessions/sessions"):
        refresh(plays=with_seq([merge_plays[-1], delete_plays[-1]], 100))
    result_df = refresh(plays=with_seq([split_plays[-1]], 200))
    assert_matches_sql(result_df, get_job_sql("rebuild_sessions"), tmp_path)
    refresh()
    table = warehouse.table("live_sessions/sessions")
    assert table.version == 2 and unchanged_partition in table.folders


def test_alerts_resume_from_stored_state(run, warehouse):
    assert run(
        health.device_alerts, poll_outcomes=[outcome(0, False), outcome(3, False)]
    ).isEmpty()
    with stopping_before_commit_of("alert_state"):
        run(
            health.device_alerts,
            poll_outcomes=with_seq([outcome(3, False), outcome(6, False)], 2),
        )
    run(health.device_alerts, poll_outcomes=with_seq([outcome(9, False)], 4))
    run(
        health.device_alerts,
        poll_outcomes=with_seq(
            [outcome(65, False), outcome(66, False), outcome(67, True)], 5
        ),
    )
    assert sorted(
        collect_rows(run(health.device_alerts), "ts", "consecutive_failures")
    ) == [(at_minute(6), 3), (at_minute(66), 6)]
    assert collect_rows(warehouse.table("alert_state").read().drop("bucket")) == [
        ("Den", 0, at_minute(66))
    ]


def test_script_alerts_are_sent_once(run):
    errors = with_seq(
        [{"ts": at_minute(0), "script_name": "collect"}, {"ts": at_minute(0)}]
    )
    run(health.script_alerts, script_errors=errors[:1])
    outbox_df = run(health.script_alerts, script_errors=errors)
    assert sorted(collect_rows(outbox_df, "subject")) == [
        ("Script Error: None",),
        ("Script Error: collect",),
    ]


def test_registry_upsert_keeps_latest_attributes_and_skips_batches_without_devices(
    run, warehouse
):
    run(discovery.upsert_device_registry, device_scans=[scan(10, "Den", None)])
    run(
        discovery.upsert_device_registry,
        device_scans=with_seq([scan(20, "Printer", "b", "Unknown")], 2),
    )
    assert warehouse.table("device_registry").version == 1
    registry_df = run(
        discovery.upsert_device_registry,
        device_scans=with_seq([scan(0, "Den", "a", "Old")], 3),
    )
    assert collect_rows(registry_df) == [
        ("Den", None, "Gen4", at_minute(0), at_minute(10), 2)
    ]


def test_failed_analysis_does_not_update_publish_marker(run, warehouse):
    first_result = dict(
        collect_rows(run(reports.session_analysis_run, plays=[play(0)]))
    )
    marker_path = Path(warehouse.path("published/latest.json"))
    original_marker = marker_path.read_text()
    with stopping_before_commit_of("reports/top_songs"):
        run(reports.session_analysis_run)
    assert marker_path.read_text() == original_marker
    assert dict(collect_rows(run(reports.session_analysis_run))) == first_result


def test_jobs_do_not_delete_files(run, tmp_path):
    run(repairs.backfill_models_and_types, plays=[play(0)])
    files_before = set(Path(tmp_path).rglob("*"))
    run(quality.compact_play_log)
    assert files_before <= set(Path(tmp_path).rglob("*"))
