import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from playhead.operators.timeline import (
    with_window_measures,
    count_before,
    first_after,
    join_as_of,
    last_before,
    max_before,
)
from tests.builders import make_df, with_seq, play
from tests.comparison import collect_rows


def compute_expected_scan_results(rows):
    """Return each row's previous and next non-null episode, and the max, sum and sum of sums over preceding rows."""
    expected = {}
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row["device_name"]), row["ts"], row["seq"])
    )
    for _, group_rows in groupby(sorted_rows, key=lambda row: row["device_name"]):
        group_rows, sum_of_sums = list(group_rows), 0
        for index, row in enumerate(group_rows):
            preceding = [
                other["episode"]
                for other in group_rows[:index]
                if other["episode"] is not None
            ]
            following = [
                other["episode"]
                for other in group_rows[index + 1 :]
                if other["episode"] is not None
            ]
            neighbors = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            expected[row["seq"]] = (
                *neighbors,
                max(preceding, default=None),
                sum(preceding),
                sum_of_sums,
            )
            sum_of_sums += sum(preceding)
    return expected


@pytest.mark.parametrize(
    "devices, minutes",
    [
        pytest.param([f"d{i}" for i in range(200)], 50, id="no busy key"),
        pytest.param(
            ["a"] * 5 + [None] * 3 + list("bcdefghijklm"),
            50,
            id="busy keys, one of them null",
        ),
        pytest.param(["a"], 1, id="one key at one instant"),
    ],
)
def test_window_measures_match_sequential_scan(spark, devices, minutes):
    rng = random.Random(1)
    rows = with_seq(
        [
            play(
                rng.randrange(minutes),
                device_name=rng.choice(devices),
                episode=rng.choice([None] * 15 + [rng.randrange(100)]),
            )
            for _ in range(900)
        ]
    )
    result_df = with_window_measures(
        make_df(spark, rows),
        ["device_name"],
        ["ts", "seq"],
        {
            "before": last_before("episode"),
            "after": first_after("episode"),
            "greatest": max_before("episode"),
            "total": count_before("episode"),
        },
        {"totals": count_before("total")},
    )
    actual = collect_rows(
        result_df, "seq", "before", "after", "greatest", "total", "totals"
    )
    assert len(actual) == len(rows)
    assert {
        seq: tuple(measures) for seq, *measures in actual
    } == compute_expected_scan_results(rows)


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plays_df = make_df(session, [play(0)] * 4000)
    result_df = with_window_measures(
        plays_df, ["device_name"], ["ts", "seq"], {"previous": last_before("seq")}
    )
    partition_sizes_df = result_df.groupBy(spark_partition_id()).agg(count("previous"))
    assert max(size for _, size in collect_rows(partition_sizes_df)) < 4000 / 3


def test_as_of_join_matches_latest_fact_at_or_before_event(spark):
    facts = [
        play(0, title="first"),
        play(5, title="tied"),
        play(5, title="winner"),
        play(0, device_name=None),
    ]
    events = [
        play(-1),
        play(0),
        play(4),
        play(5),
        play(9, device_name="Shed"),
        play(9, device_name=None),
    ]
    joined_df = join_as_of(
        make_df(spark, events),
        make_df(spark, facts),
        ["device_name"],
        col("title"),
        "fact",
    )
    matched_facts = [fact for _, fact in sorted(collect_rows(joined_df, "seq", "fact"))]
    assert matched_facts == [None, "first", "first", "winner", None, None]
