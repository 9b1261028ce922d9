"""Tests that reports, exports and erasure use the collected and repaired data stored in the warehouse."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pytest

from playhead.plans import collection, erasure, quality, reports, sessions
from tests.builders import write_landed_tables, with_seq, play, reply, snapshot
from tests.comparison import collect_rows


@pytest.fixture
def collected(spark, tmp_path, warehouse):
    """Return job arguments for a warehouse with one session from landed plays and one from collected polls."""
    input_dir = write_landed_tables(
        tmp_path,
        plays=[play(0)],
        device_polls=[snapshot(0, name="Shed", total_time=1800.0, position=-1.0)],
    )
    sessions.polls_to_sessions(spark, input_dir, warehouse.work_dir)
    return spark, input_dir, warehouse.work_dir


def test_spark_and_duckdb_read_only_current_sessions_from_stable_paths(
    spark, collected, warehouse
):
    for _ in range(2):
        reports.publish_sessions(*collected)
        reports.export_sessions_csv(*collected)
    parquet_path = warehouse.path("published/viewing_sessions.parquet")
    csv_path = warehouse.path("exports/viewing_sessions.csv")
    for actual in (
        collect_rows(spark.read.parquet(parquet_path), "device_name"),
        collect_rows(spark.read.csv(csv_path, header=True), "device_name"),
        duckdb.connect()
        .sql(f"SELECT device_name FROM '{parquet_path}/**/*.parquet'")
        .fetchall(),
        duckdb.connect()
        .sql(f"SELECT device_name FROM '{csv_path}/**/*.csv'")
        .fetchall(),
    ):
        assert sorted(actual) == [("Den",), ("Shed",)]
    marker = json.loads(Path(warehouse.path("published/latest.json")).read_text())
    assert datetime.now(UTC) - datetime.fromisoformat(
        marker["generated_at"]
    ) < timedelta(minutes=10)


def test_reports_read_only_the_stored_table_unless_stale(
    spark, tmp_path, collected, warehouse
):
    for job in (
        reports.hours_by_device,
        reports.recent_sessions,
        reports.sql_newest_sessions,
    ):
        report_df = job(*collected)
        assert report_df.count() == 2 and all(
            "/work/viewing_sessions/" in path for path in report_df.inputFiles()
        )
    assert (
        reports.hours_by_device(spark, f"{tmp_path}/gone", warehouse.work_dir).count()
        == 2
    )

    write_landed_tables(tmp_path, plays=[play(0, seq=2, device_name="Porch")])
    assert reports.hours_by_device(*collected).count() == 3
    sessions.rebuild_sessions(*collected)
    write_landed_tables(
        tmp_path, device_polls=with_seq([snapshot(0, name="Attic", total_time=60.0)], 2)
    )
    collection.collection_run(*collected)
    assert reports.hours_by_device(*collected).count() == 4


def test_validation_covers_collected_rows(collected, warehouse):
    violations_df = quality.validate_play_log(*collected)
    assert collect_rows(violations_df, "source", "seq", "problem") == [
        ("device", 1, "negative_position")
    ]
    assert collect_rows(warehouse.table("clean_plays").read(), "source", "seq") == [
        ("stored", 1)
    ]


def test_change_feed_lists_inserts_updates_and_deletes(spark, tmp_path, warehouse):
    def publish_changes(**tables):
        changes_df = reports.publish_session_changes(
            spark, write_landed_tables(tmp_path, **tables), warehouse.work_dir
        )
        return sorted(collect_rows(changes_df, "change", "title", "num_entries"))

    plays = [
        play(0, title=title, media_type=None)
        for title in ("longer", "too short", "same")
    ]
    polls = [
        snapshot(3, title="longer", position=180.0),
        snapshot(3, title="too short", position=1.0),
    ]
    actual = publish_changes(
        plays=plays, device_polls=[*polls, snapshot(3, title="new", total_time=60.0)]
    )
    assert actual == [
        ("delete", "too short", 1),
        ("insert", "new", 1),
        ("update", "longer", 2),
    ]
    assert publish_changes() == []


def test_erasure_matches_user_name_and_legacy_device_name(spark, tmp_path, warehouse):
    user_device_pairs = [
        ("Ada", "Den"),
        (None, "Spotify (Ada):Den"),
        ("Bo", "Spotify (Ada): Den"),
        ("ada", "Shed"),
        (None, None),
    ]
    plays = [
        play(0, user_name=user, device_name=device)
        for user, device in user_device_pairs
    ]
    input_dir = write_landed_tables(
        tmp_path,
        plays=plays,
        plays_v2=plays[1:2],
        account_polls=[reply(0, None), reply(0, None, "Bo")],
    )
    for _ in range(2):
        remaining_df = erasure.erase_user_history(
            spark, input_dir, warehouse.work_dir, ["Ada", "nobody"]
        )
        assert sorted(collect_rows(remaining_df, "source", "seq")) == [
            ("account_polls", 2),
            *(("plays", seq) for seq in (3, 4, 5)),
        ]
    assert (
        spark.read.parquet(warehouse.path("published/viewing_sessions.parquet")).count()
        == 3
    )


def test_erasure_reports_old_versions_that_still_contain_user_data(
    spark, tmp_path, warehouse
):
    job_args = (
        spark,
        write_landed_tables(tmp_path, plays=[play(0, user_name="Ada")]),
        warehouse.work_dir,
    )
    reports.publish_sessions(*job_args)
    with pytest.raises(erasure.IncompleteErasureError) as exc_info:
        erasure.erase_user_history(*job_args, ["Ada"])
    path_prefixes = [
        Path(folder).relative_to(warehouse.work_dir).parts[:2]
        for folder in exc_info.value.folders
    ]
    assert path_prefixes == [("viewing_sessions", "data"), ("published", "_previous")]
    assert reports.hours_by_device(*job_args).isEmpty()
