"""Builders for small in-memory test tables. Times are minute offsets from ``BASE_TIME``."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playhead.schemas import LANDED_SCHEMAS, PLAYS
from playhead.sources.folders import Folder

# Half an hour before daylight saving time starts in the test session's time zone.
BASE_TIME = datetime(2024, 3, 10, 1, 30)
MICROSECOND = 1 / 60e6


def at_minute(minute: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minute)


def play(minute: float, **fields) -> dict:
    defaults = {
        "device_name": "Den",
        "state": "Playing",
        "title": "A",
        "media_type": "Music",
    }
    return {
        "ts": at_minute(minute),
        **defaults,
        "position": 60.0 * minute,
        "duration": 4000.0,
        **fields,
    }


def pause(minute: float, **fields) -> dict:
    return play(minute, state="Paused", **fields)


def session(start: float, end: float | None = None, **fields) -> dict:
    defaults = {
        "device_name": "Den",
        "title": "A",
        "media_type": "Music",
        "watch_time_seconds": 3600.0,
    }
    return {
        "session_start": at_minute(start),
        "session_end": at_minute(start if end is None else end),
        **defaults,
        **fields,
    }


def snapshot(
    minute: float, state: str = "Playing", name: str | None = "Den", **playing
) -> dict:
    playing = {"device_state": f"DeviceState.{state}", "title": "A", **playing}
    return {"ts": at_minute(minute), "name": name, "playing": playing}


def reply(minute: float, payload: object, user_name: str | None = "Ada") -> dict:
    raw_payload = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"ts": at_minute(minute), "user_name": user_name, "payload": raw_payload}


def outcome(
    minute: float, ok: bool | None, device_name: str | None = "Den", **fields
) -> dict:
    return {"ts": at_minute(minute), "device_name": device_name, "ok": ok, **fields}


def scan(
    minute: float,
    name: str | None,
    address: str | None,
    model: str = "DeviceModel.Gen4",
) -> dict:
    return {
        "scan_ts": at_minute(minute),
        "name": name,
        "address": address,
        "model": model,
    }


def with_seq(rows: list[dict], first_seq: int = 1) -> list[dict]:
    """Add a ``seq`` in list order to each row that does not already have one."""
    return [{"seq": seq, **row} for seq, row in enumerate(rows, first_seq)]


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = PLAYS
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_landed_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given landed table, and create any other missing tables empty."""
    for name, schema in LANDED_SCHEMAS.items():
        path = data_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                _to_arrow_table(tables.get(name, []), schema), data_dir / "draft"
            )
            (data_dir / "draft").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


@contextmanager
def stopping_before_commit_of(table: str) -> Iterator[None]:
    """Inject a failure between the write and commit of a test warehouse table, and assert that the block raises it."""
    original_move = Folder.move

    def failing_move(folder: Folder, name: str, new_name: str) -> None:
        if folder.path.endswith(f"/work/{table}") and name.startswith(
            ("versions/", "_drafts/")
        ):
            raise OSError("stopped by the test")
        original_move(folder, name, new_name)

    with patch.object(Folder, "move", failing_move), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(with_seq(rows), to_arrow_schema(schema))
