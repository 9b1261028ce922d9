"""Tests for streaming jobs, restarting the query for each batch and injecting failures between writes."""

import pytest

from playhead.plans.collection import collect_device_plays
from playhead.plans.sql import get_job_sql
from playhead.plans.streams import stream_hourly_activity
from playhead.sources.landed import stream_feed
from playhead.streaming.activity import HourlyActivityStream, LatestPlayStream
from playhead.streaming.collection import IngestStream, PauseSuppressingStream
from playhead.streaming.health import AlertStream, InterruptionStream
from playhead.streaming.sessions import SessionStream
from tests.builders import (
    MICROSECOND,
    at_minute,
    write_landed_tables,
    with_seq,
    outcome,
    play,
    reply,
    snapshot,
    stopping_before_commit_of,
)
from tests.comparison import assert_matches_sql, collect_rows


@pytest.fixture
def feeder(spark, tmp_path, warehouse):
    """Return a factory for runners that write input rows and run a streaming job on all available data."""

    def make_runner(job_class, *input_names, **options):
        def run_batch(**tables):
            input_dir = write_landed_tables(tmp_path, **tables)
            job = job_class(warehouse, **options)
            job.start(
                *[
                    stream_feed(spark, f"{input_dir}/{name}.parquet", name)
                    for name in input_names
                ]
            ).awaitTermination()
            return job

        return run_batch

    return make_runner


def test_ingest_processes_redelivered_and_late_polls_exactly_once(feeder, warehouse):
    run_batch = feeder(IngestStream, "device_polls", "account_polls")
    snapshots = with_seq(
        [snapshot(5, "Paused"), snapshot(6, "Idle"), snapshot(-9999, "Paused")]
    )
    # The malformed payload is synthetic test data.
    replies = [reply(0, {"item": {"name": "T"}}), reply(1, "<html>")]
    with stopping_before_commit_of("malformed_polls"):
        run_batch(device_polls=snapshots[:2], account_polls=replies)
    job = run_batch(device_polls=snapshots, account_polls=replies)
    assert sorted(collect_rows(job.result(), "source", "seq")) == [
        ("account", 1),
        ("device", 1),
        ("device", 3),
    ]
    assert collect_rows(warehouse.table("malformed_polls").read(), "payload") == [
        ("<html>",)
    ]


def test_pause_suppression_recovers_state_after_failure(feeder):
    run_batch = feeder(PauseSuppressingStream, "device_polls", "account_polls")
    snapshots = with_seq(
        [snapshot(0), snapshot(3, "Paused"), snapshot(9999, "Paused"), snapshot(1)]
    )
    with stopping_before_commit_of("last_kept"):
        run_batch(device_polls=snapshots[:2])
    assert sorted(collect_rows(run_batch(device_polls=snapshots).result(), "seq")) == [
        (1,),
        (2,),
        (4,),
    ]


def test_pause_is_compared_with_preceding_late_sample(feeder):
    run_batch = feeder(PauseSuppressingStream, "device_polls", "account_polls")
    snapshots = with_seq(
        [
            snapshot(0, "Paused"),
            snapshot(9, name="Shed"),
            snapshot(3),
            snapshot(12, "Paused"),
        ]
    )
    run_batch(device_polls=snapshots[:2])
    assert run_batch(device_polls=snapshots[2:]).result().count() == 4


def test_batch_collection_resumes_from_stream_output(
    spark, feeder, tmp_path, warehouse
):
    feeder(IngestStream, "device_polls", "account_polls")(device_polls=[snapshot(0)])
    plays_df = collect_device_plays(
        spark,
        write_landed_tables(tmp_path, device_polls=with_seq([snapshot(3)], 2)),
        warehouse.work_dir,
    )
    assert sorted(collect_rows(plays_df, "seq")) == [(1,), (2,)]


def test_session_is_emitted_exactly_once_after_it_closes(feeder, warehouse):
    run_batch = feeder(SessionStream, "plays")
    assert run_batch(plays=[play(0), play(5), play(50, title="B")]).result().isEmpty()
    with stopping_before_commit_of("session_fragments"):
        run_batch(plays=with_seq([play(50 + MICROSECOND, title="B")], 10))
    job = run_batch(plays=with_seq([play(58, title="B"), play(7)], 20))
    assert collect_rows(job.result(), "title", "num_entries") == [("A", 2)]
    assert collect_rows(warehouse.table("late_plays").read(), "ts") == [(at_minute(7),)]
    job.finish()
    assert sorted(collect_rows(job.finish(), "title", "num_entries")) == [
        ("A", 3),
        ("B", 3),
    ]


def test_sample_within_allowed_lateness_merges_two_sessions(feeder):
    run_batch = feeder(SessionStream, "plays", lateness_minutes=120)
    run_batch(plays=[play(0), play(16), play(100, title="B")])
    job = run_batch(plays=with_seq([play(8), play(190, title="B")], 10))
    assert collect_rows(job.result(), "title", "num_entries") == [("A", 3)]


def test_late_row_does_not_overwrite_newer_row(feeder):
    run_batch = feeder(LatestPlayStream, "plays")
    run_batch(plays=[play(10)])
    job = run_batch(plays=with_seq([play(0), play(0, device_name="Shed")], 2))
    assert sorted(collect_rows(job.result(), "device_name", "seq")) == [
        ("Den", 1),
        ("Shed", 3),
    ]


def test_running_query_picks_up_new_files(spark, tmp_path, warehouse):
    job = LatestPlayStream(warehouse)
    query = job.start(
        stream_feed(spark, f"{write_landed_tables(tmp_path)}/plays.parquet", "plays"),
        every="1 second",
    )
    try:
        for seq in (1, 2):
            write_landed_tables(tmp_path, plays=[play(seq, seq=seq)])
            query.processAllAvailable()
            assert collect_rows(job.result(), "seq") == [(seq,)]
    finally:
        query.stop()


def test_resume_without_checkpoint_raises(spark, feeder, warehouse):
    warehouse.table("latest_play").replace(spark.range(1), {"latest_play": 7})
    with pytest.raises(FileNotFoundError, match="progress"):
        feeder(LatestPlayStream, "plays")(plays=[play(0)])


def test_hourly_counts_include_late_rows_without_double_counting(feeder):
    run_batch = feeder(HourlyActivityStream, "plays")
    run_batch(plays=[play(30), play(2000)])
    with stopping_before_commit_of("hourly_activity"):
        run_batch(
            plays=with_seq([play(31, state="Paused"), play(32, device_name="Shed")], 3)
        )
    counts = collect_rows(
        run_batch().result(), "hour_start", "num_samples", "num_playing", "num_devices"
    )
    assert sorted(counts) == [(at_minute(30), 3, 2, 2), (at_minute(1950), 1, 1, 1)]


def test_failure_streaks_and_cooldowns_survive_restarts_and_redelivery(feeder):
    run_batch = feeder(AlertStream, "poll_outcomes")
    failures = with_seq([outcome(minute, False) for minute in (0, 3, 6, 65, 66)])
    with stopping_before_commit_of("seen_outcomes"):
        run_batch(poll_outcomes=failures[:2])
    with stopping_before_commit_of("alert_state"):
        run_batch(poll_outcomes=failures[:3])
    alerts_df = run_batch(poll_outcomes=failures).result()
    assert sorted(collect_rows(alerts_df, "ts", "consecutive_failures")) == [
        (at_minute(6), 3),
        (at_minute(66), 5),
    ]


@pytest.mark.parametrize("first", ["device_polls", "poll_outcomes"])
def test_interruptions_are_detected_regardless_of_stream_arrival_order(feeder, first):
    run_batch = feeder(InterruptionStream, "device_polls", "poll_outcomes")
    tables = {
        "device_polls": [snapshot(0), snapshot(20, "Paused"), snapshot(500, title="B")],
        "poll_outcomes": [
            outcome(minute, False) for minute in (10, 10 + MICROSECOND, 21, 505)
        ],
    }
    run_batch(**{first: tables.pop(first)})
    assert sorted(collect_rows(run_batch(**tables).finish(), "ts", "title")) == [
        (at_minute(10), "A"),
        (at_minute(505), "B"),
    ]


def test_replay_resumes_after_failure_and_is_independent_of_batch_boundaries(
    spark, awkward_tables, warehouse
):
    def replay():
        return stream_hourly_activity(
            spark, awkward_tables, warehouse.work_dir, batches=5
        )

    with stopping_before_commit_of("hourly_activity"):
        replay()
    replay()
    assert_matches_sql(replay(), get_job_sql("stream_hourly_activity"), awkward_tables)
    assert warehouse.table("hourly_activity").version == 5
