import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructField, StructType

from playhead.operators.pauses import (
    ACCOUNT_RULE,
    DEVICE_RULE,
    merge_sources,
    pause_history,
    pause_spans,
)
from playhead.operators.quality import compact_plays
from playhead.schemas import PLAYS, STRING
from playhead.sources.landed import read_landed
from tests.builders import make_df, with_seq, pause, play
from tests.comparison import assert_same_rows, collect_rows

PLAYS_WITH_SOURCE_SCHEMA = StructType([StructField("source", STRING), *PLAYS])
SOURCES = ["stored", "device", "account"]
DEVICE = {"source": "device"}
ACCOUNT = {"source": "account", "user_name": "Ada"}
STORED = {"source": "stored"}

# Case name -> (one device's rows in time order, indices of the new rows retained after deduplication).
PAUSE_CASES = {
    "run of pauses": (
        [
            play(0, **DEVICE),
            pause(1, **DEVICE),
            pause(2, **DEVICE),
            pause(9999, **DEVICE),
        ],
        [0, 1],
    ),
    "nulls compare equal": (
        [pause(minute, title=None, media_type=None, **DEVICE) for minute in (0, 1)],
        [0],
    ),
    "device rule ignores the artist": (
        [pause(0, artist="P", **DEVICE), pause(1, artist="Q", **DEVICE)],
        [0],
    ),
    "account rule compares it": (
        [pause(0, artist="P", **ACCOUNT), pause(1, artist="Q", **ACCOUNT)],
        [0, 1],
    ),
    "users are apart": (
        [pause(0, **ACCOUNT), pause(1, **ACCOUNT | {"user_name": "Bo"})],
        [0, 1],
    ),
    "account without a user": (
        [pause(0, source="account"), pause(1, source="account")],
        [0, 1],
    ),
    "device sees accounts": (
        [pause(0, **DEVICE), play(1, **ACCOUNT), pause(2, **DEVICE)],
        [0, 1, 2],
    ),
    "account does not see devices": (
        [pause(0, **ACCOUNT), play(1, **DEVICE), pause(2, **ACCOUNT)],
        [0, 1],
    ),
    "still paused since the stored log": (
        [pause(0, **STORED), pause(500, **DEVICE)],
        [],
    ),
    "stored row wins a tie": ([pause(0, **DEVICE), pause(0, **STORED)], []),
    "idle stored row counts": (
        [pause(0, **DEVICE), play(1, state="Idle", **STORED), pause(2, **DEVICE)],
        [0, 2],
    ),
}


def dedupe_with_spark(spark, rows):
    df = make_df(spark, rows, PLAYS_WITH_SOURCE_SCHEMA)
    history_df = pause_history(
        df.filter("source = 'stored'"), pause_spans(df.filter("source <> 'stored'"))
    )
    return sorted(
        seq
        for (seq,) in collect_rows(
            merge_sources(df.filter("source <> 'stored'"), history_df), "seq"
        )
    )


def dedupe_sequentially(rows):
    """Sequential reference implementation: compare each row with the last retained row for its key."""
    last_row_by_key, retained_rows = {}, []
    for row in sorted(
        rows, key=lambda row: (row["ts"], SOURCES.index(row["source"]), row["seq"])
    ):
        rule = ACCOUNT_RULE if row["source"] == "account" else DEVICE_RULE
        key = tuple(row.get(name) for name in rule.keys)
        previous_row = None if None in key else last_row_by_key.get(key)
        is_unchanged = previous_row and all(
            previous_row.get(name) == row.get(name)
            for name in ("state", *rule.compared)
        )
        if row["source"] == "stored" or not (is_unchanged and row["state"] == "Paused"):
            last_row_by_key[row["device_name"],] = last_row_by_key[
                row["device_name"], row.get("user_name")
            ] = row
            retained_rows.append(row)
    return sorted(row["seq"] for row in retained_rows if row["source"] != "stored")


@pytest.fixture(scope="module")
def kept_by_case(spark):
    rows = [
        row | {"device_name": case, "place": index}
        for case, (case_rows, _) in PAUSE_CASES.items()
        for index, row in enumerate(case_rows)
    ]
    return [rows[seq - 1] for seq in dedupe_with_spark(spark, rows)]


@pytest.mark.parametrize("case", PAUSE_CASES)
def test_pause_deduplication_rules(kept_by_case, case):
    assert [
        row["place"] for row in kept_by_case if row["device_name"] == case
    ] == PAUSE_CASES[case][1]


def test_all_four_row_sequences_match_sequential_reference(spark):
    variants = [
        source_fields | playback_fields
        for source_fields in (DEVICE, ACCOUNT, STORED | {"user_name": "Ada"})
        for playback_fields in (
            {"state": "Playing"},
            {"state": "Paused"},
            {"state": "Paused", "title": "B"},
        )
    ]
    rows = with_seq(
        [
            play(minute, device_name=f"device {device_index}", **variant)
            for device_index, sequence in enumerate(
                itertools.product(variants, repeat=4)
            )
            for minute, variant in enumerate(sequence)
        ]
    )
    assert dedupe_with_spark(spark, rows) == dedupe_sequentially(rows)


play_row_strategy = st.builds(
    play,
    st.integers(0, 30),
    source=st.sampled_from(SOURCES),
    device_name=st.sampled_from(["Den", "Den", "Den", None]),
    user_name=st.sampled_from(["Ada", "Ada", "Bo", None]),
    state=st.sampled_from(["Paused", "Paused", "Playing"]),
    title=st.sampled_from(["A", None]),
    artist=st.sampled_from(["P", None]),
)


@settings(max_examples=4, deadline=None, derandomize=True)
@given(rows=st.lists(play_row_strategy, min_size=30, max_size=40))
def test_deduplication_matches_sequential_reference_on_hot_key(spark, rows):
    rows = with_seq(rows * 10)
    assert dedupe_with_spark(spark, rows) == dedupe_sequentially(rows)


def test_compaction_is_idempotent(spark, awkward_tables, warehouse):
    compacted_df = warehouse.save(
        "once", compact_plays(read_landed(spark, awkward_tables, "plays"))
    )
    assert_same_rows(
        collect_rows(compact_plays(compacted_df)), collect_rows(compacted_df)
    )
