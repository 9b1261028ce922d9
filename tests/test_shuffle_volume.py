"""Tests that jobs keep shuffle volume close to the minimum. All names and titles are synthetic."""

import csv
import itertools
import random
from functools import partial
from pathlib import Path

import pytest

from playhead.functions.columns import digest, all_not_null
from playhead.operators import keyed
from playhead.operators.pauses import suppress_pauses
from playhead.operators.polls import normalize_feeds
from playhead.operators.quality import compact_plays, drop_cross_feed_duplicates
from playhead.operators.sessions import sessionize
from playhead.operators.taste_overlap import find_similar_listeners
from playhead.plans.erasure import erase_user_history
from playhead.plans.sessions import refresh_sessions_incremental
from playhead.plans.sql import get_job_sql
from playhead.sources.landed import read_landed
from tests.builders import (
    make_df,
    write_landed_tables,
    with_seq,
    pause,
    play,
    reply,
    snapshot,
)
from tests.comparison import assert_matches_sql, collect_rows
from tests.metering import with_shuffled_bytes

# Long random titles dominate the row size, so shuffle bytes show how many times each title was shuffled.
TITLES = [random.Random(seed).randbytes(1000).hex() for seed in range(300)]
TITLE_BYTES = sum(map(len, TITLES))


def make_playback_sample(make_row=play):
    """Return four samples per title in time order, with 100 concurrent titles on each of three days."""
    return [
        make_row(1440 * day + minute, title=title)
        for day in range(3)
        for minute in (0, 9, 18, 27)
        for title in TITLES[day::3]
    ]


@pytest.fixture
def metered(spark, tmp_path_factory):
    return partial(with_shuffled_bytes, spark, tmp_path_factory.mktemp("events"))


def test_similar_listeners_shuffle_scales_linearly_with_user_count(spark, metered):
    def measure_shuffle_bytes(num_users):
        rng = random.Random(0)
        artists_by_user = {
            f"user {user:04}": set(rng.sample(range(40), 6))
            for user in range(num_users)
        }
        plays = [
            play(0, user_name=user, artist=str(artist))
            for user, artists in artists_by_user.items()
            for artist in artists
        ]
        actual, shuffle_bytes = metered(
            lambda: collect_rows(
                find_similar_listeners(make_df(spark, plays)), "user_a", "user_b"
            )
        )
        assert sorted(actual) == [
            (a, b)
            for a, b in itertools.combinations(artists_by_user, 2)
            if len(artists_by_user[a] & artists_by_user[b]) > 3
        ]
        return shuffle_bytes

    assert measure_shuffle_bytes(1600) < 5 * measure_shuffle_bytes(400)


def test_sessionize_shuffles_each_title_once(spark, tmp_path, metered):
    plays_df = read_landed(
        spark, write_landed_tables(tmp_path, plays=make_playback_sample()), "plays"
    )
    actual, shuffle_bytes = metered(
        lambda: collect_rows(sessionize(plays_df), "title", "num_entries")
    )
    assert sorted(actual) == [(title, 4) for title in sorted(TITLES)]
    assert shuffle_bytes < 1.5 * TITLE_BYTES


def test_hot_key_is_aggregated_before_shuffle(spark, tmp_path, metered):
    hot_key_plays = [
        play(index % 3 * 8, address=TITLES[index % 300]) for index in range(1500)
    ]
    plays_df = read_landed(
        spark,
        write_landed_tables(
            tmp_path,
            plays=[*make_playback_sample(), *hot_key_plays, play(17), play(99)],
        ),
        "plays",
    )
    _, shuffle_bytes = metered(lambda: collect_rows(sessionize(plays_df)))
    assert shuffle_bytes < 1.5 * TITLE_BYTES
    assert_matches_sql(sessionize(plays_df), get_job_sql("rebuild_sessions"), tmp_path)


def test_incremental_refresh_does_not_shuffle_titles_for_change_tracking(
    spark, tmp_path, metered
):
    sessions_df, shuffle_bytes = metered(
        lambda: refresh_sessions_incremental(
            spark, write_landed_tables(tmp_path, plays=make_playback_sample())
        )
    )
    assert_matches_sql(sessions_df, get_job_sql("rebuild_sessions"), tmp_path)
    assert shuffle_bytes < 5.5 * TITLE_BYTES


def test_digest_distinguishes_nulls_empty_strings_and_separators(spark):
    pairs = list(
        itertools.product([None, "", "a", ":", "a:", "1:a", "-1", "0:"], repeat=2)
    )
    digests_df = spark.createDataFrame(pairs * 2, "a string, b string").select(
        digest("a", "b")
    )
    assert len(set(collect_rows(digests_df))) == len(pairs)


def test_erasure_shuffles_once_for_sessions_and_once_for_both_csv_exports(
    spark, tmp_path, warehouse, metered
):
    input_dir = write_landed_tables(
        tmp_path, plays=[*make_playback_sample(), play(0, user_name="Ada")]
    )
    _, shuffle_bytes = metered(
        lambda: erase_user_history(spark, input_dir, warehouse.work_dir, ["Ada"])
    )
    assert shuffle_bytes < 2.8 * TITLE_BYTES
    for destination in ("exports", "published"):
        files = sorted(
            Path(warehouse.path(destination)).glob("viewing_sessions.csv/*.csv")
        )
        rows = [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        assert [row["title"] for row in rows] == [
            title for day in (2, 1, 0) for title in sorted(TITLES[day::3])
        ]


def test_poll_deduplication_shuffles_only_redelivered_rows(spark, tmp_path, metered):
    feeds = {
        "device_polls": with_seq([snapshot(0, title=title) for title in TITLES]),
        "account_polls": with_seq(
            [reply(0, {"item": {"name": title}}) for title in TITLES]
        ),
    }
    input_dir = write_landed_tables(
        tmp_path, **{name: polls + polls[:5] for name, polls in feeds.items()}
    )
    feed_dfs = {name: read_landed(spark, input_dir, name) for name in feeds}
    actual, shuffle_bytes = metered(
        lambda: collect_rows(normalize_feeds(**feed_dfs), "source", "title")
    )
    assert sorted(actual) == sorted(itertools.product(["account", "device"], TITLES))
    assert shuffle_bytes < 0.2 * TITLE_BYTES


@pytest.mark.parametrize("max_rows", [0, 100])
def test_merge_duplicates_keeps_distinct_rows_on_hash_collision(
    spark, monkeypatch, max_rows
):
    monkeypatch.setattr(
        keyed,
        "broadcast_if_small",
        partial(keyed.broadcast_if_small, max_rows=max_rows),
    )
    # Spark's hash skips nulls, so the first two rows collide.
    distinct_rows = [("x", None), (None, "x"), ("y", "y"), (None, None)]
    df = spark.createDataFrame([*distinct_rows, (None, None)], "a string, b string")
    merged_df = keyed.merge_duplicates(
        df, ["a", "b"], lambda candidates_df: candidates_df.distinct()
    )
    assert sorted(collect_rows(merged_df), key=repr) == sorted(distinct_rows, key=repr)


def test_cross_feed_deduplication_shuffles_once(spark, tmp_path, metered):
    device_play = partial(play, address="a")
    unrelated_plays = [
        play(0, user_name="Ada"),
        play(0),
        device_play(0, state=None),
        device_play(0, title=None),
    ]
    expected = [*make_playback_sample(device_play), *unrelated_plays]
    plays_df = read_landed(
        spark, write_landed_tables(tmp_path, plays=[*expected, device_play(1)]), "plays"
    )
    actual, shuffle_bytes = metered(
        lambda: collect_rows(drop_cross_feed_duplicates(plays_df), "seq", "title")
    )
    assert sorted(actual) == [(row["seq"], row["title"]) for row in with_seq(expected)]
    assert shuffle_bytes < 1.5 * TITLE_BYTES


def test_pause_suppression_does_not_shuffle_titles_of_non_paused_samples(
    spark, tmp_path, metered
):
    pauses = [pause(-9, user_name="Ada"), pause(-8, title="B")]
    expected = [
        *make_playback_sample(),
        *make_playback_sample(partial(play, user_name="Ada")),
        play(5, state=None),
        *pauses,
    ]
    plays_df = read_landed(
        spark, write_landed_tables(tmp_path, plays=[*expected, *pauses]), "plays"
    )
    has_user = all_not_null("user_name")
    actual, shuffle_bytes = metered(
        lambda: collect_rows(
            suppress_pauses(plays_df, has_user, ~has_user), "seq", "title"
        )
    )
    assert sorted(actual) == [(row["seq"], row["title"]) for row in with_seq(expected)]
    assert shuffle_bytes < 0.5 * TITLE_BYTES


def test_compaction_shuffles_full_rows_only_for_duplicates(spark, tmp_path, metered):
    expected = make_playback_sample()
    plays_df = read_landed(
        spark, write_landed_tables(tmp_path, plays=expected + expected[:5]), "plays"
    )
    actual, shuffle_bytes = metered(
        lambda: collect_rows(compact_plays(plays_df), "seq", "title")
    )
    assert sorted(actual) == [(row["seq"], row["title"]) for row in with_seq(expected)]
    assert shuffle_bytes < 0.5 * TITLE_BYTES
