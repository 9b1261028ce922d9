import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from playhead.functions.clock import timestamp_ntz_literal, minutes_interval
from playhead.operators import alerts, cooldown
from playhead.operators.cooldown import rate_limit
from playhead.schemas import POLL_OUTCOMES
from tests.builders import MICROSECOND, at_minute, make_df, with_seq, outcome
from tests.comparison import collect_rows

# Device name -> (failure minutes, success minutes, expected alerts as (minute, streak), final failure streak).
ALERT_CASES = {
    "blips": ([0, 3, 9, 12], [6], [], 2),
    "cooldown ends exactly": (
        [0, 3, 6, 9, 66 - MICROSECOND, 66],
        [],
        [(6, 3), (66, 6)],
        6,
    ),
    "success keeps the cooldown": (
        [0, 3, 6, 12, 15, 18, 70],
        [9],
        [(6, 3), (70, 4)],
        4,
    ),
    "suppressed failures do not prolong it": (
        [0, 1, 2, 50, 62, 110, 122],
        [],
        [(2, 3), (62, 5), (122, 7)],
        7,
    ),
    "recovered": ([0, 3, 6], [9, 12], [(6, 3)], 0),
    None: ([0, 1, 2], [], [(2, 3)], 3),
}


@pytest.fixture(scope="module")
def trouble(spark):
    rows = [outcome(0, True, "healthy"), outcome(1, None, "blips")]
    for device, (failures, successes, *_) in ALERT_CASES.items():
        rows += [outcome(minute, False, device) for minute in failures]
        rows += [outcome(minute, True, device) for minute in successes]
    return alerts.build_incident_log(make_df(spark, with_seq(rows) * 2, POLL_OUTCOMES))


def test_device_alerts_respect_failure_threshold_and_cooldown(trouble):
    actual = collect_rows(
        alerts.device_alerts(trouble), "subject", "ts", "consecutive_failures"
    )
    assert sorted(actual) == sorted(
        (f"Device Error: {device}", at_minute(minute), streak)
        for device, (_, _, expected, _) in ALERT_CASES.items()
        for minute, streak in expected
    )


def test_alert_state_includes_only_devices_with_failures(trouble):
    assert set(collect_rows(alerts.alert_state(trouble))) == {
        (device, streak, at_minute(expected[-1][0]) if expected else None)
        for device, (_, _, expected, streak) in ALERT_CASES.items()
    }


def test_outages_end_at_first_success(trouble):
    outages_df = alerts.device_outages(trouble).filter(
        "device_name = 'success keeps the cooldown'"
    )
    columns = (
        "outage_start",
        "last_failure",
        "recovered_at",
        "num_failures",
        "num_alerts",
    )
    assert sorted(collect_rows(outages_df, *columns)) == [
        (at_minute(0), at_minute(6), at_minute(9), 3, 1),
        (at_minute(12), at_minute(70), None, 4, 1),
    ]


@pytest.mark.parametrize(
    "lookahead, cooldown_minutes, block",
    [(500, 60, 1000), (12, 60, 1000), (1, 240, 1000), (500, 0, 1000), (500, 60, 4)],
)
def test_rate_limit_matches_sequential_reference_on_hot_key(
    spark, monkeypatch, lookahead, cooldown_minutes, block
):
    monkeypatch.setattr(cooldown, "PERIODS_PER_BLOCK", block)
    rng = random.Random(lookahead)
    bursts = [(0, 300), (337, 345), (400, 720)]
    events = with_seq(
        [
            outcome(
                round(rng.uniform(*rng.choice(bursts)), 1),
                False,
                rng.choice(["a"] * 30 + ["b", None]),
            )
            for _ in range(2500)
        ]
    )
    next_allowed_ts, expected = {}, []
    for event in sorted(events, key=lambda event: (event["ts"], event["seq"])):
        if event["ts"] >= next_allowed_ts.get(event["device_name"], event["ts"]):
            next_allowed_ts[event["device_name"]] = event["ts"] + timedelta(
                minutes=cooldown_minutes
            )
            expected.append((event["seq"],))
    allowed_df = rate_limit(
        make_df(spark, events, POLL_OUTCOMES),
        ["device_name"],
        cooldown_minutes,
        lookahead=lookahead,
    )
    assert Counter(collect_rows(allowed_df)) == Counter(expected)


def test_year_long_outage_alerts_hourly(spark):
    poll_ts = timestamp_ntz_literal(at_minute(0)) + minutes_interval(3 * col("id"))
    events_df = spark.range(365 * 480).select(
        col("id").alias("seq"), poll_ts.alias("ts"), lit("Den").alias("key")
    )
    assert sorted(collect_rows(rate_limit(events_df, ["key"], 60))) == [
        (20 * hour,) for hour in range(365 * 24)
    ]
