"""Tests for poll parsing. All payloads are synthetic, including the malformed ones."""

import json
import random

from playhead.operators import polls
from playhead.schemas import ACCOUNT_POLLS
from playhead.sources.landed import read_feed
from tests.builders import make_df, play, reply
from tests.comparison import collect_rows

PAYLOAD_CLASSES = {
    None: "idle",
    "": "idle",
    " \t\r\n": "idle",
    " null ": "idle",
    "{}": "idle",
    '{"item": null}': "idle",
    '{"item": { }}': "idle",
    '{"item": ["A"]}': "idle",
    '{"Item": {"name": "A"}}': "idle",
    '{"error": {"status": 429}}': "idle",
    '{"item": {"other": null}}': "usable",
    '\n{ "item" : { "name" : "\\u00e9" } }\n': "usable",
    '{"item": {"name": "A"}': "malformed",
    '{"item": {"name": "A"}}}': "malformed",
    '{"item": {"name": "A"}}]': "malformed",
    '{"item": {"name": "A"}}, {}': "malformed",
    '{"item": {"name": "A"}} <br>': "malformed",
    "{'item': {'name': 'A'}}": "malformed",
    '[{"item": {"name": "A"}}]': "malformed",
    '{"item": {"name": "A"}}, "more": 1': "malformed",
    '{"item": {"name": "A"}, "volume": NaN}': "malformed",
    '{"item": {"name": "A", "other": [1, }}': "malformed",
    '{"item": {"name": "A"}, "progress_ms": tru}': "malformed",
    '{"item": {"name": "A", "album": {"name": "bad \\x escape"}}}': "malformed",
    '{"item": {"name": "x"}}], "k": [1': "malformed",
    '{"item": {"name": "x"}}], "k": [{}': "malformed",
    '{"item": {"name": "y"}}], "complete": true} junk': "malformed",
    '{"item": {"name": "y"}}}] junk': "malformed",
    "[]": "malformed",
    "<html>": "malformed",
    "12": "malformed",
    "true": "malformed",
    '"null"': "malformed",
}


def test_payload_classification(spark):
    polls_df = make_df(
        spark, [reply(0, payload) for payload in PAYLOAD_CLASSES], ACCOUNT_POLLS
    )
    actual = collect_rows(
        polls.classify_payloads(polls_df).orderBy("seq"), "payload_class"
    )
    assert {
        payload: label
        for payload, (label,) in zip(PAYLOAD_CLASSES, actual, strict=True)
    } == PAYLOAD_CLASSES

    normalized_df = polls.normalize_feeds(account_polls=polls_df)
    malformed = {
        payload
        for (payload,) in collect_rows(polls.malformed_polls(normalized_df), "payload")
    }
    assert malformed == {
        payload for payload, label in PAYLOAD_CLASSES.items() if label == "malformed"
    }
    assert (
        polls.parse_account_polls(polls_df).count()
        == polls.get_candidate_plays(normalized_df).count()
        == 2
    )


def classify_with_strict_parser(payload):
    try:
        value = json.loads(payload) if payload.strip() else None
    except ValueError:
        return "malformed"
    if not isinstance(value, dict):
        return "idle" if value is None else "malformed"
    return "usable" if isinstance(value.get("item"), dict) and value["item"] else "idle"


def test_classification_matches_strict_parser_on_truncated_and_corrupt_payloads(spark):
    item = {
        "name": 'é"',
        "artists": [{"name": "P"}, {"id": 1}],
        "album": {"name": None},
        "more": [[1], {}],
    }
    valid_json = json.dumps(
        {
            "device": {"name": "D", "x": [2]},
            "item": item,
            "progress_ms": 10,
            "is_playing": True,
        }
    )
    offsets = range(len(valid_json))
    payloads = (
        [valid_json[:i] for i in offsets]
        + [valid_json[i:] for i in offsets]
        + [valid_json[:i] + valid_json[i + 1 :] for i in offsets]
    )
    payloads += [
        valid_json[:i] + char + valid_json[i + skip :]
        for i in offsets
        for char in '{}[],:"\\x'
        for skip in (0, 1)
    ]
    rng = random.Random(5)
    payloads += [
        valid_json[: rng.choice(offsets)] + valid_json[rng.choice(offsets) :]
        for _ in range(2000)
    ]

    polls_df = make_df(
        spark, [reply(0, payload) for payload in payloads], ACCOUNT_POLLS
    )
    actual = {
        payloads[seq - 1]: label
        for seq, label in collect_rows(
            polls.classify_payloads(polls_df), "seq", "payload_class"
        )
    }
    assert [
        (payload, label)
        for payload, label in actual.items()
        if label != classify_with_strict_parser(payload)
    ] == []


def test_parses_account_poll_fields(spark):
    item = {
        "name": "T",
        "artists": [{"name": "P"}, {"name": None}, {"name": "Q"}],
        "duration_ms": 200_000,
    }
    payloads = [
        {"item": {"name": "T"}},
        {
            "item": item,
            "is_playing": True,
            "progress_ms": 1500,
            "device": {"name": "iPhone", "type": "Phone"},
        },
        {"item": {"artists": []}, "progress_ms": 0, "device": {"name": None}},
    ]
    polls_df = make_df(
        spark, [reply(0, payload) for payload in payloads], ACCOUNT_POLLS
    )
    parsed_df = polls.get_candidate_plays(polls.normalize_feeds(account_polls=polls_df))
    columns = (
        "seq",
        "device_name",
        "device_model",
        "state",
        "artist",
        "position",
        "duration",
    )
    assert sorted(collect_rows(parsed_df, *columns)) == [
        (1, "Unknown Device", "Unknown", "Paused", None, None, None),
        (2, "iPhone (Ada)", "Phone", "Playing", "P, Q", 1.5, 200.0),
        (3, None, "Unknown", "Paused", None, None, None),
    ]


def test_each_payload_is_parsed_once(spark, awkward_tables, capsys):
    polls.parse_account_polls(
        read_feed(spark, f"{awkward_tables}/account_polls.parquet", "account_polls")
    ).explain()
    assert capsys.readouterr().out.count("from_json") == 1


def test_media_type_is_inferred_only_when_null_or_unknown(spark):
    cases = [
        (None, "HomePodMini", "Music"),
        ("Unknown", "AppleTV4K", "Video"),
        ("Unknown", "AppleTV HomePod", "Music"),
        ("Unknown", "Gen4", "Unknown"),
        (None, None, None),
        ("TV", "HomePod", "TV"),
    ]
    plays_df = make_df(
        spark,
        [
            play(0, media_type=media_type, device_model=model)
            for media_type, model, _ in cases
        ],
    )
    assert collect_rows(polls.infer_media_type(plays_df), "media_type") == [
        (expected,) for *_, expected in cases
    ]


def test_reads_device_polls_from_json(spark, tmp_path):
    record = {
        "seq": 1,
        "ts": "2024-03-10T02:30:00.000001",
        "playing": {"device_state": "DeviceState.Idle"},
    }
    (tmp_path / "polls.json").write_text(f"{json.dumps(record)}\n" * 2)
    parsed_df = polls.parse_device_polls(
        read_feed(spark, tmp_path, "device_polls", "json")
    )
    [(ts, state, app)] = collect_rows(parsed_df, "ts", "state", "app")
    assert (ts.isoformat(), state, app) == (record["ts"], "Idle", None)
