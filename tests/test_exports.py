import csv
import itertools
import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from playhead.schemas import SESSIONS
from playhead.sources import exports
from tests.builders import MICROSECOND, make_df, session, stopping_before_commit_of
from tests.comparison import collect_rows

# Synthetic strings covering CSV quoting, escaping and encoding edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " x ",
    '"',
    '""',
    '"a"',
    "a,b",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
]
EDGE_CASE_TEXTS += [
    "\t",
    "#",
    "null",
    "\\N",
    "居間 🎧",
    "\ufeffmark",
    "nul\0byte",
    "long " * 2000,
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        session(
            45 + index * MICROSECOND,
            device_name=text,
            title=text,
            completion_pct=1e-7 / 3,
            session_id=index,
        )
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    sessions_df = make_df(spark, rows, SESSIONS)
    exports.export_csv(sessions_df, tmp_path)
    assert collect_rows(
        exports.read_csv_export(spark, tmp_path).orderBy("session_id")
    ) == collect_rows(sessions_df)


def test_special_characters_round_trip_with_spark_and_stdlib_csv_readers(
    spark, tmp_path
):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product('",\\\r\n a', repeat=length)
    ]
    rows = [
        session(0, device_name=text, title=text, session_id=index)
        for index, text in enumerate(texts)
    ]
    exports.export_csv(make_df(spark, rows, SESSIONS), tmp_path)
    expected = {(index, text, text) for index, text in enumerate(texts)}
    assert (
        set(
            collect_rows(
                exports.read_csv_export(spark, tmp_path),
                "session_id",
                "device_name",
                "title",
            )
        )
        == expected
    )

    stdlib_rows = set()
    for path in (tmp_path / exports.CSV).glob("*.csv"):
        with path.open(newline="") as csv_file:
            stdlib_rows |= {
                (int(r["session_id"]), r["device_name"], r["title"])
                for r in csv.DictReader(csv_file)
            }
    assert stdlib_rows == expected


def test_csv_files_have_headers_and_are_sorted_newest_first(spark, tmp_path):
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    exports.export_csv(make_df(spark, [session(9999)], SESSIONS), tmp_path)
    exports.export_csv(
        make_df(
            no_coalesce_spark, [session(7 * n % 200) for n in range(200)], SESSIONS
        ),
        tmp_path,
    )

    export_dir = tmp_path / exports.CSV
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(export_dir.glob("*.csv"))
    ]
    assert len(files) > 1 and all(header == SESSIONS.names for header, *_ in files)
    start_times = [
        row[SESSIONS.names.index("session_start")] for _, *rows in files for row in rows
    ]
    assert len(start_times) == 200 and start_times == sorted(start_times, reverse=True)


def test_failed_publish_preserves_previous_snapshot_and_marker(spark, warehouse):
    destination = Path(warehouse.path("published"))

    def publish(title, day):
        sessions_df = make_df(spark, [session(0, title=title)], SESSIONS)
        sessions_df = sessions_df.filter(
            assert_true(col("title") != "unwritable", "broken row").isNull()
        )
        exports.publish_snapshot(
            sessions_df, destination.as_uri(), datetime(2024, 4, day, tzinfo=UTC)
        )

    def read_published_rows():
        return collect_rows(
            exports.read_published(spark, destination.as_uri()), "title", "generated_at"
        )

    publish("first", 1)
    with pytest.raises(Exception, match="broken row"):
        publish("unwritable", 2)
    assert read_published_rows() == [("first", datetime(2024, 4, 1))]
    with stopping_before_commit_of("published"):
        publish("lost", 2)
    assert read_published_rows() == [("first", datetime(2024, 4, 1))]
    publish("second", 3)
    assert read_published_rows() == [("second", datetime(2024, 4, 3))]

    marker_path = destination / "latest.json"
    assert json.loads(marker_path.read_text()) == {
        "generated_at": "2024-04-03T00:00:00.000000Z"
    }


def test_parquet_export_replaces_and_retains_previous_version(spark, tmp_path):
    for title in ("first", "second"):
        exports.export_parquet(
            make_df(spark, [session(0, title=title)], SESSIONS), tmp_path
        )
    [previous_df] = exports.read_superseded_exports(spark, tmp_path).values()
    assert collect_rows(exports.read_parquet_export(spark, tmp_path), "title") == [
        ("second",)
    ]
    assert collect_rows(previous_df, "title") == [("first",)]
