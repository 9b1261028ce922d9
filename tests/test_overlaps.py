import itertools
import random
from fractions import Fraction

import pytest

from playhead.operators import series_overlap
from playhead.operators.series_overlap import related_series
from playhead.operators.taste_overlap import find_similar_listeners
from playhead.schemas import SESSIONS
from tests.builders import make_df, play, session
from tests.comparison import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "broad_above, wide_above", [(0, 7), (0, 2), (6, 0), (40, 1), (1000, 7)]
)
def test_related_series_matches_brute_force_across_split_thresholds(
    spark, broad_above, wide_above
):
    rng = random.Random(3)
    catalogue = [f"series {i}" for i in range(80)]
    series_counts = [78, 50, 30, 9, *[rng.randint(1, 5) for _ in range(40)]]
    views = [
        (f"device {n}", series)
        for n, size in enumerate(series_counts)
        for series in rng.sample(catalogue, size)
    ]
    devices_by_series = {
        series: {device for device, viewed_series in views if viewed_series == series}
        for series in catalogue
    }

    expected = []
    for series, devices in devices_by_series.items():
        scored = [
            (
                -len(devices & other_devices) / len(devices | other_devices),
                other_series,
                len(devices & other_devices),
            )
            for other_series, other_devices in devices_by_series.items()
            if other_series != series and devices & other_devices
        ]
        top_matches = enumerate(sorted(scored)[:5], 1)
        expected += [
            (series, rank, other_series, num_shared, -score)
            for rank, (score, other_series, num_shared) in top_matches
        ]

    null_key_views = [(None, catalogue[0]), (None, catalogue[1]), ("device 0", None)]
    sessions = [
        session(0, device_name=device, series_name=series)
        for device, series in views * 2 + null_key_views
    ]
    assert_same_rows(
        collect_rows(
            related_series(
                make_df(spark, sessions, SESSIONS), 5, broad_above, wide_above
            )
        ),
        expected,
    )


def test_candidate_count_grows_subquadratically_with_catalogue_size(spark, monkeypatch):
    row_counts = []

    def record_row_count(func):
        return lambda *args: row_counts.append((df := func(*args)).count()) or df

    def count_candidates(num_series):
        rng = random.Random(num_series)
        audiences = [
            rng.sample(range(50), 20 if series < 5 else 4)
            for series in range(num_series)
        ]
        views = [
            (device, series)
            for series, devices in enumerate(audiences)
            for device in devices
        ]
        sessions = [
            session(0, device_name=str(device), series_name=str(series))
            for device, series in views
        ]
        related_series(make_df(spark, sessions, SESSIONS), broad_above=0)
        return sum(row_counts[-2:])

    for name in ("_pairs_through_subsets", "_wide_overlaps"):
        monkeypatch.setattr(
            series_overlap, name, record_row_count(getattr(series_overlap, name))
        )
    assert count_candidates(2000) < 6 * count_candidates(500)


@pytest.mark.parametrize("min_jaccard", [0.4, 0.75])
def test_similar_listeners_matches_brute_force(spark, min_jaccard):
    rng = random.Random(4)
    artists_by_user = {}
    for size in (4, 5, 6, 9, 12, 20, 23, 45, 90, 200) * 2:
        base_artists = rng.sample(range(1, 400), size)
        for _ in range(8):
            sampled_artists = rng.sample(base_artists, rng.randint(size * 2 // 5, size))
            artists_by_user[f"user {len(artists_by_user)}"] = {
                0,
                *sampled_artists,
                *rng.sample(range(400), rng.randint(0, size // 4)),
            }

    expected = [
        (
            user_a,
            user_b,
            len(artists_a & artists_b),
            len(artists_a & artists_b) / len(artists_a | artists_b),
        )
        for (user_a, artists_a), (user_b, artists_b) in itertools.combinations(
            sorted(artists_by_user.items()), 2
        )
        if min(len(artists_a), len(artists_b)) >= 5
        and Fraction(len(artists_a & artists_b), len(artists_a | artists_b))
        >= Fraction(str(min_jaccard))
    ]
    plays = [
        play(0, user_name=user, artist=str(artist))
        for user, artists in artists_by_user.items()
        for artist in artists
    ]
    ignored_plays = [
        play(0, user_name=None, artist="0"),
        play(0, user_name="user 9", artist="other", state="Idle"),
    ]
    assert len(expected) > 20
    assert_same_rows(
        collect_rows(
            find_similar_listeners(
                make_df(spark, plays * 2 + ignored_plays), min_jaccard
            )
        ),
        expected,
    )


def test_similar_listeners_rejects_threshold_met_by_single_shared_artist(spark):
    with pytest.raises(ValueError):
        find_similar_listeners(make_df(spark, []), min_jaccard=0.1)
