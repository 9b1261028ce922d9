from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import expr, lit

from playhead.operators import sketches
from playhead.plans import usage
from playhead.plans.sql import load_sql
from tests.builders import make_df, play
from tests.comparison import connect_duckdb, collect_rows

ACTIVE_PLAYS_SUBQUERY = "(SELECT * FROM plays WHERE state IN ('Playing', 'Paused'))"


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_tables, awkward_tables):
    return sample_tables("0.01") if request.param == "sample" else awkward_tables


def test_audience_estimates_are_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).execute(f"""
        SELECT app, period, period_start, count(DISTINCT device_name), count(DISTINCT title)
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS period,
                   unnest([ts::DATE, date_trunc('week', ts)::DATE, NULL]) AS period_start
            FROM {ACTIVE_PLAYS_SUBQUERY}
        )
        GROUP BY ALL
    """)
    estimates = {
        row[:3]: row[3:] for row in collect_rows(usage.approx_audience(spark, folder))
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.02) for row in exact.fetchall()
    }


def test_audience_estimate_is_zero_for_null_device_names(spark):
    daily_sketches_df = sketches.build_audience_sketches(
        make_df(spark, [play(0, device_name=None, title="")])
    )
    assert (
        collect_rows(
            sketches.estimate_audience(daily_sketches_df),
            "approx_devices",
            "approx_titles",
        )
        == [(0, 1)] * 3
    )


def test_quantile_estimates_are_within_rank_error(spark, folder):
    groups = connect_duckdb(folder).execute(
        f"SELECT app, media_type, list(watch_time_seconds) FROM ({load_sql('rebuild_sessions')}) GROUP BY ALL"
    )
    watch_times = {
        (app, media_type): sorted(seconds)
        for app, media_type, seconds in groups.fetchall()
    }
    actual = collect_rows(usage.approx_watch_time_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(seconds) for group, seconds in watch_times.items()
    }
    for app, media_type, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(watch_times[app, media_type], estimate) + 1,
                bisect_right(watch_times[app, media_type], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def assert_frequent_items(actual, exact_counts, min_support):
    total = sum(exact_counts.values())
    estimates = {row[:3]: row[3] for row in actual}
    assert {
        item for item, count in exact_counts.items() if count >= min_support * total
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert exact_counts[item] >= min_support / 2 * total
        assert abs(estimate - exact_counts[item]) <= min_support / 2 * total


def test_finds_frequent_titles(spark, folder):
    exact = connect_duckdb(folder).execute(
        f"SELECT series_name, artist, title, count(*) FROM {ACTIVE_PLAYS_SUBQUERY} WHERE title IS NOT NULL GROUP BY ALL"
    )
    exact_counts = {row[:3]: row[3] for row in exact.fetchall()}
    assert_frequent_items(
        collect_rows(usage.approx_frequent_titles(spark, folder)), exact_counts, 0.001
    )


def test_finds_frequent_titles_when_long_tail_exceeds_sketch_capacity(spark):
    title_col = expr(
        "if(id % 4 = 0, concat('hit ', floor(sqrt(id div 4 % 400))), concat('rare ', id))"
    )
    null_string = lit(None).cast("string")
    plays_df = spark.range(200_000, numPartitions=20).withColumns(
        {
            "title": title_col,
            "state": lit("Playing"),
            "artist": null_string,
            "series_name": null_string,
        }
    )
    exact_counts = {
        row[:3]: row[3]
        for row in collect_rows(
            plays_df.groupBy("series_name", "artist", "title").count()
        )
    }
    assert_frequent_items(
        collect_rows(sketches.frequent_titles(plays_df, 0.01)), exact_counts, 0.01
    )
