"""Test that late and out-of-order files are ingested exactly once, at a cost proportional to their size."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playhead.plans import collection, discovery, health, quality, sessions, streams
from playhead.plans.sql import get_job_sql
from playhead.sources.loads import LandedTable
from playhead.sources.play_log import PlayLog
from playhead.sources.tables import FOLDERS_PER_TIER, Table
from playhead.streaming.activity import LatestPlayStream
from playhead.streaming.sessions import SessionStream
from tests.builders import (
    at_minute,
    make_df,
    write_landed_tables,
    with_seq,
    outcome,
    play,
    reply,
    scan,
    snapshot,
    stopping_before_commit_of,
)
from tests.comparison import assert_matches_sql, collect_rows

MINUTES_PER_DAY = 24 * 60
DEVICE_NAME = "Living Room"


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Return a function that appends rows to the landed tables and runs a job in the test warehouse.

    Streaming jobs process the new rows as a single micro-batch.
    """

    def run_job(job, **tables):
        options = {"batches": 1} if job.__module__ == streams.__name__ else {}
        return job(
            spark,
            write_landed_tables(tmp_path, **tables),
            warehouse.work_dir,
            **options,
        )

    return run_job


@pytest.fixture
def partitions_read(monkeypatch):
    """Return the list of scanned paths and a function that gets a table's partition values from it.

    Clear the list to reset tracking.
    """
    scanned_paths, original_scan = [], Table._scan

    def scan_spy(table, names, schema=None):
        scanned_paths.extend(table._root / name for name in names)
        return original_scan(table, names, schema)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    return scanned_paths, lambda table: {
        path.rpartition("=")[2] for path in scanned_paths if f"/work/{table}/" in path
    }


@pytest.mark.parametrize(
    "job, table, row",
    [
        (collection.collection_run, "device_polls", snapshot(0)),
        (
            collection.collect_account_plays,
            "account_polls",
            reply(0, {"item": {"name": "T"}, "is_playing": True}),
        ),
        (
            collection.collect_single_device,
            "device_polls",
            snapshot(0, name=DEVICE_NAME),
        ),
        (health.script_alerts, "script_errors", {"ts": at_minute(0)}),
    ],
)
def test_late_file_with_lower_seq_is_ingested_once(run, job, table, row):
    run(job, **{table: with_seq([row] * 2, 10)})
    run(job, **{table: [{**row, "seq": seq} for seq in (1, 2, 10)]})
    assert sorted(collect_rows(run(job), "seq")) == [(1,), (2,), (10,), (11,)]


def test_alerts_count_late_failures_and_ignore_duplicates(run):
    run(health.device_alerts, poll_outcomes=[outcome(0, False, seq=10)])
    assert run(
        health.device_alerts,
        poll_outcomes=[outcome(0, False, seq=10), outcome(3, False, seq=1)],
    ).isEmpty()
    assert collect_rows(
        run(health.device_alerts, poll_outcomes=[outcome(6, False, seq=2)]), "seq"
    ) == [(2,)]


def test_registry_and_compacted_log_include_late_files(run, tmp_path, warehouse):
    for seq in (10, 1):
        registry_df = run(
            discovery.upsert_device_registry,
            device_scans=with_seq([scan(seq, "Den", "a")], seq),
        )
    assert collect_rows(registry_df, "num_records") == [(2,)]
    run(quality.compact_play_log, plays=[play(0, seq=10)])
    log = PlayLog.over(warehouse, write_landed_tables(tmp_path, plays=[play(3, seq=1)]))
    assert sorted(collect_rows(log.read(), "seq")) == [(1,), (10,)]


def test_raises_when_table_checkpoint_is_ahead_of_ledger(spark, run, warehouse):
    warehouse.table("play_log").append(spark.range(1), {"device_polls": 500})
    with pytest.raises(FileNotFoundError, match="ledger"):
        run(collection.collect_device_plays, device_polls=[snapshot(0)])


def test_overwritten_single_file_ingests_only_new_rows(spark, tmp_path, warehouse):
    table = warehouse.table("t")
    for seqs in ([5, 6], [5, 6, 7, 8]):
        pq.write_table(pa.table({"seq": seqs}), tmp_path / "script_errors.parquet")
        load = LandedTable(warehouse, tmp_path, "script_errors").load()
        table.append(load.unseen_by(table), load.mark)
    assert sorted(collect_rows(table.read(), "seq")) == [(5,), (6,), (7,), (8,)]


@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if name.startswith("stream_")]
)
def test_second_replay_ingests_newly_landed_files(run, tmp_path, name):
    for first_seq in (10, 1):
        minutes = [0, 3] if first_seq == 10 else [6, 9, 70]
        result_df = run(
            getattr(streams, name),
            plays=with_seq([play(minute) for minute in minutes], first_seq),
            device_polls=with_seq(
                [snapshot(n, "Paused" if n % 9 else "Playing") for n in minutes],
                first_seq,
            ),
            poll_outcomes=with_seq(
                [outcome(minute, False) for minute in minutes], first_seq
            ),
        )
    assert_matches_sql(result_df, get_job_sql(name), tmp_path)


def test_batch_and_stream_collection_do_not_duplicate_log_rows(run, warehouse):
    # The malformed payload is synthetic.
    run(
        collection.collect_account_plays,
        account_polls=[reply(0, {"item": {"name": "T"}}), reply(1, "{")],
    )
    run(
        collection.collect_device_plays,
        device_polls=[snapshot(0), snapshot(3, "Paused"), snapshot(6, "Paused")],
    )
    expected = [("account", 1), ("device", 1), ("device", 2), ("device", 5)]
    new_polls = with_seq([snapshot(9, "Paused"), snapshot(12)], 4)
    assert (
        sorted(
            collect_rows(
                run(streams.stream_suppress_pauses, device_polls=new_polls),
                "source",
                "seq",
            )
        )
        == expected
    )
    assert (
        sorted(collect_rows(run(collection.collection_run), "source", "seq"))
        == expected
    )
    expected_with_pauses = sorted([*expected, ("device", 3), ("device", 4)])
    assert (
        sorted(collect_rows(run(streams.stream_ingest), "source", "seq"))
        == expected_with_pauses
    )
    assert warehouse.table("malformed_polls").read().count() == 1


def test_late_samples_are_merged_into_sessions(spark, warehouse):
    batches = [
        [play(0), play(16), play(99, title="B")],
        [play(8), play(1, title="C")],
        [play(102, title="B")],
    ]
    for batch_id, rows in enumerate(batches):
        SessionStream(warehouse).process(
            make_df(spark, with_seq(rows, 10 * batch_id)), {"sessions": batch_id}
        )
    assert sorted(
        collect_rows(SessionStream(warehouse).result(), "title", "num_entries")
    ) == [("A", 1), ("A", 1), ("C", 1)]
    with stopping_before_commit_of("closed_sessions"):
        SessionStream(warehouse).settle()
    SessionStream(warehouse).settle()
    assert sorted(
        collect_rows(SessionStream(warehouse).result(), "title", "num_entries")
    ) == [("A", 3), ("C", 1)]
    assert sorted(
        collect_rows(SessionStream(warehouse).finish(), "title", "num_entries")
    ) == [("A", 3), ("B", 2), ("C", 1)]


def test_clock_skew_on_one_device_does_not_mark_others_late(spark, warehouse):
    job = SessionStream(warehouse)
    future_play = play(365 * MINUTES_PER_DAY, device_name="Shed")
    for batch_id, rows in enumerate([[play(0), future_play], [future_play], [play(3)]]):
        job.process(
            make_df(spark, with_seq(rows, 10 * batch_id)), {"sessions": batch_id}
        )
    assert job.result().isEmpty() and not job.late.exists
    assert collect_rows(job.finish().filter("device_name = 'Den'"), "num_entries") == [
        (2,)
    ]


def test_incremental_poll_load_reads_only_partitions_near_backlog(run, partitions_read):
    scanned_paths, get_scanned_partitions = partitions_read
    history = [
        snapshot(day * MINUTES_PER_DAY, "Paused" if day % 2 else "Playing")
        for day in (0, 1, 2, 3, 6, 7)
    ]
    run(
        collection.collect_device_plays,
        device_polls=[*history, snapshot(0, "Paused", "Shed")],
    )
    run(
        collection.collect_device_plays,
        device_polls=with_seq([snapshot(8 * MINUTES_PER_DAY)], 10),
    )
    scanned_paths.clear()
    repeated_pauses = [
        snapshot(5 * MINUTES_PER_DAY, "Paused"),
        snapshot(9 * MINUTES_PER_DAY, "Paused", "Shed"),
    ]
    with stopping_before_commit_of("play_log"):
        run(
            collection.collect_device_plays,
            device_polls=with_seq(
                [*repeated_pauses, snapshot(9 * MINUTES_PER_DAY, "Paused", "New")], 20
            ),
        )
    assert get_scanned_partitions("play_log") == {"2024-03-13", "2024-03-18"}
    assert collect_rows(
        run(collection.collect_device_plays).filter("seq >= 20"), "device_name"
    ) == [("New",)]


def test_incremental_play_load_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, warehouse, partitions_read
):
    def refresh(days, first_seq):
        data_dir = write_landed_tables(
            tmp_path,
            plays=with_seq(
                [play(day * MINUTES_PER_DAY + first_seq) for day in days], first_seq
            ),
        )
        return sessions.refresh_sessions_incremental(
            spark, data_dir, warehouse.work_dir, loads=1
        )

    scanned_paths, get_scanned_partitions = partitions_read
    refresh(range(5), 1)
    refresh([5], 6)
    folders_before = set(warehouse.table("live_sessions/sessions").folders)
    scanned_paths.clear()
    with stopping_before_commit_of("live_sessions/sessions"):
        refresh([5, 6], 7)
    assert get_scanned_partitions("live_sessions/log") | get_scanned_partitions(
        "live_sessions/sessions"
    ) == {"2024-03-15", "2024-03-16"}
    assert_matches_sql(refresh([], 9), get_job_sql("rebuild_sessions"), tmp_path)
    assert (
        len(folders_before - set(warehouse.table("live_sessions/sessions").folders))
        == 1
    )


def test_out_of_order_loads_match_full_session_rebuild(spark, tmp_path):
    rng = random.Random(0)
    plays = [
        play(
            rng.randrange(1200, 1500) + MINUTES_PER_DAY * rng.randrange(3),
            title=str(rng.randrange(12)),
            media_type=media_type,
        )
        for media_type in rng.choices(["Music", "Video"], k=500)
    ]
    result_df = sessions.refresh_sessions_incremental(
        spark, write_landed_tables(tmp_path, plays=plays), loads=3
    )
    assert_matches_sql(result_df, get_job_sql("rebuild_sessions"), tmp_path)


def test_batch_reads_and_rewrites_only_affected_device_buckets(
    spark, warehouse, partitions_read
):
    job, (scanned_paths, get_scanned_partitions) = (
        LatestPlayStream(warehouse),
        partitions_read,
    )
    job.process(
        make_df(spark, [play(0, device_name=str(device)) for device in range(100)]),
        {"latest_play": 0},
    )
    folders_before = set(job.output.folders)
    job.process(make_df(spark, [play(5, device_name="7")]), {"latest_play": 1})
    assert (
        len(folders_before) == 8
        and len(folders_before - set(job.output.folders))
        == len(get_scanned_partitions("latest_play"))
        == 1
    )
    assert job.result().count() == 100


def test_compaction_bounds_folder_count_across_appends(spark, warehouse):
    for batch_id in range(20):
        table = warehouse.table("t")
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), {"batch": batch_id}
        )
        assert (
            table.version == batch_id + 1 and len(table.folders) <= FOLDERS_PER_TIER + 1
        )
    assert sorted(collect_rows(table.read())) == [(batch_id,) for batch_id in range(20)]
    assert collect_rows(table.read_last_write()) == [(19,)]
