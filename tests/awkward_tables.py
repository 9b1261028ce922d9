"""Generate landed tables with the edge cases that their data contracts allow.

All names, payloads and error messages are synthetic test data, including the corrupt ones.
The data is skewed (one device has half of the rows), timestamps tie and fall exactly on every
threshold, and any field may be null.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import write_landed_tables

EDGE_CASE_TITLES = [
    "A",
    "a",
    " A ",
    "",
    None,
    'say "hi", \\ ok\\',
    "two\nlines",
    "tab\tcr\r\nend\r",
    "居間 🎧",
    "ﬁn",
]
DEVICE_NAMES = [
    "living room",
    "Den HomePod",
    "Basement",
    "iPhone",
    "iPad",
    "iPhone (Ada)",
    "Spotify (Ada): iPhone",
    "Spotify (Bo):Desk",
    "Spotify (): TV",
    "Spotify (a)b): Spotify (c): iPad",
    "Spotify (two\nlines): iPad",
    "",
    None,
]
DEVICE_MODELS = [
    "HomePodMini",
    "AppleTV4K",
    "Gen4",
    "Unknown",
    "Spotify-Spotify-Tablet",
    "",
    None,
]
USERS = ["Ada", "Ada", "Ada", "Bo", "", None]
APPS = ["Spotify", "Spotify", "Spotify", "YouTube TV", "youtube tv", None]
MEDIA_TYPES = ["Music", "Music", "Music", "Video", "Video", "Unknown", "", None]
STATES = ["Playing", "Playing", "Paused", "Paused", "Paused", "Idle", "paused", None]
ERRORS = [
    "no answer in 12 ms",
    " No Answer in 345 ms ",
    "ÜBER 1.5\r\nline 2",
    "\ttab",
    "",
    None,
]
STEPS_IN_MINUTES = [0, 0, 0, 1, 1, 3, 3, 3, 5, 10, 10, 15, 30, 45]
UNUSABLE_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    "{}",
    "[]",
    "12",
    '"text"',
    '{"item": {}}',
    '{"item": null}',
    '{"error": {"status": 429}}',
    '{"item": {"name": "cut off',
    '{"item": {"name": "A"}} trailing',
    "{'item': {'name': 'A'}}",
    '[{"item": {"name": "A"}}]',
    "<html></html>",
]


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def table(
        self, make_row, num_rows: int, *start_times: datetime, time: str = "ts"
    ) -> list[dict]:
        """Generate a burst of rows from each start time, with ``seq`` in arrival order and some rows arriving late."""
        rows = []
        for event_time in start_times:
            for _ in range(num_rows // len(start_times)):
                event_time += timedelta(minutes=self.pick(STEPS_IN_MINUTES))
                rows.append(
                    {
                        time: event_time
                        + timedelta(microseconds=self.pick([0, 0, 0, 1])),
                        **make_row(),
                    }
                )
        arrival_order = sorted(
            range(len(rows)), key=lambda index: index + self.pick([0] * 8 + [7, 400])
        )
        return [
            {"seq": 3 * position, **rows[index]}
            for position, index in enumerate(arrival_order)
        ]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [self.pick(rows)] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))

    def device(self) -> str | None:
        return self.pick(["Living Room", self.pick(DEVICE_NAMES)])

    def media(self) -> dict:
        song = {
            "title": self.pick(EDGE_CASE_TITLES),
            "artist": self.pick("PQRSTUVW"),
            "album": self.pick(["X", None]),
        }
        episode = {
            "series_name": self.pick(["S", "S", "S", *"TUVWXYZ", ""]),
            "season": self.pick([1, 1, 2, None]),
            "episode": self.pick([1, 2, 3, 10, None]),
        }
        return self.pick(
            [{"title": "A", "artist": "P"}] * 2
            + [{"title": "A"}, {}, song, episode, episode]
        )

    def play(self) -> dict:
        return {
            "device_name": self.device(),
            "address": self.pick(["192.0.2.1", "192.0.2.2", None]),
            "device_model": self.pick(DEVICE_MODELS),
            "state": self.pick(STATES),
            "app": self.pick(APPS),
            "media_type": self.pick(MEDIA_TYPES),
            "position": self.pick([None, -1.0, 0.0, 29.0, 30.0, 210.5, 5000.0]),
            "duration": self.pick([None, -5.0, 0.0, 29.5, 30.0, 200.0, 4000.0]),
            "user_name": self.pick([None, self.pick(USERS)]),
            **self.media(),
        }

    def snapshot(self) -> dict:
        play = self.play()
        playing = {
            **play,
            "device_state": play["state"]
            and self.pick(["DeviceState.", "a.b.", ""]) + play["state"],
            "media_type": self.pick(
                ["MediaType.Music", "Music", "MediaType.Unknown", None]
            ),
            "season_number": play.get("season"),
            "episode_number": play.get("episode"),
            "total_time": play["duration"],
        }
        return {
            "name": play["device_name"],
            "address": play["address"],
            "model": self.model(),
            "app": self.pick([{"name": play["app"]}] * 9 + [None]),
            "playing": self.pick([playing] * 19 + [None]),
        }

    def reply(self) -> dict:
        artists = [[{"name": "P"}]] * 8 + [
            [{"name": "P"}, None, {}, {"name": "Q"}],
            [{"name": ""}],
            [{}],
            [],
            None,
        ]
        item = {
            "name": self.pick(["A"] * 20 + EDGE_CASE_TITLES),
            "artists": self.pick(artists),
            "album": self.pick([None, {}, {"name": None}, None, {"name": "X"}]),
            "duration_ms": self.pick([None, 0, 200_001]),
        }
        device = {"name": self.device(), "type": self.pick(["Speaker", None])}
        payload = {
            "item": self.pick([item] * 19 + [{"other": None}]),
            "device": self.pick([device] * 8 + [{}, None]),
            "is_playing": self.pick([True, False, False, None]),
            "progress_ms": self.pick([None, 0, 1500, 90_250]),
        }
        payload_json = json.dumps(
            payload, indent=self.pick([None, 1]), ensure_ascii=self.pick([True, False])
        )
        return {
            "user_name": self.pick(USERS),
            "payload": self.pick([payload_json] * 5 + [self.pick(UNUSABLE_PAYLOADS)]),
        }

    def outcome(self) -> dict:
        ok = self.pick([False] * 7 + [True, True, None])
        return {"device_name": self.device(), "ok": ok, "error": self.pick(ERRORS)}

    def model(self) -> str | None:
        model = self.pick(DEVICE_MODELS)
        return model and self.pick(["DeviceModel.", ""]) + model

    def scan(self) -> dict:
        chain_index = self.random.randrange(60)
        skewed_scan = {
            "name": self.device(),
            "address": self.pick(["192.0.2.1"] * 5 + ["", None]),
        }
        chained_scan = {
            "name": f"box {chain_index + self.pick([0, 1])}",
            "address": f"198.51.100.{chain_index}",
        }
        return {
            **self.pick([skewed_scan, chained_scan]),
            "model": self.pick(["Gen4", self.model()]),
        }

    def script_error(self) -> dict:
        return {
            "script_name": self.pick(["collect", "", None]),
            "error": self.pick(ERRORS),
        }


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all landed tables to ``data_dir`` and return its path."""
    generator = _TableGenerator(seed)
    early_start = datetime(2024, 3, 9, 22)
    late_start = datetime(2024, 3, 24, 23)
    plays = generator.table(generator.play, 1500, early_start, late_start)
    duplicates = (
        generator.random.sample(plays, 40)
        + [generator.pick(plays) | {"state": "Paused"}] * 150
    )
    plays += [row | {"seq": 3 * index + 1} for index, row in enumerate(duplicates, 600)]
    overrides = {
        "Basement": "AppleTV",
        "Den HomePod": "Other",
        "Attic HomePod": "HomePod",
        "Shed": "Gen4",
    }
    return write_landed_tables(
        data_dir,
        plays=plays,
        plays_v2=generator.table(generator.play, 300, early_start),
        plays_v1=generator.table(generator.play, 200, early_start),
        device_polls=generator.redelivered(
            generator.table(generator.snapshot, 900, late_start)
        ),
        account_polls=generator.redelivered(
            generator.table(generator.reply, 700, late_start)
        ),
        poll_outcomes=generator.redelivered(
            generator.table(generator.outcome, 1000, late_start, datetime(2024, 4, 5))
        ),
        device_scans=generator.redelivered(
            generator.table(generator.scan, 600, early_start, time="scan_ts")
        ),
        script_errors=generator.redelivered(
            generator.table(generator.script_error, 30, early_start)
        ),
        model_overrides=[
            {"device_name": name, "device_model": model}
            for name, model in overrides.items()
        ],
        homes=[
            {"home_id": 1, "network": "192.0.2.", "user_names": ["Ada", "Ada", ""]},
            {"home_id": 2, "network": "2001:db8:1::", "user_names": ["", None, "Zed"]},
            {"home_id": 3, "network": None, "user_names": ["Ada"]},
            {"home_id": 4, "network": "2001:db8:2::", "user_names": None},
        ],
    )
