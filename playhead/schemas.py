"""Schema definitions for the landed tables, the play log and the session table."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOL = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def make_struct(**fields: DataType) -> StructType:
    """Build a StructType with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _drop_field(schema: StructType, name: str) -> StructType:
    return StructType([field for field in schema if field.name != name])


PLAYS = make_struct(
    seq=LONG,
    ts=TIMESTAMP_NTZ,
    device_name=STRING,
    address=STRING,
    device_model=STRING,
    state=STRING,
    app=STRING,
    title=STRING,
    artist=STRING,
    album=STRING,
    series_name=STRING,
    season=INT,
    episode=INT,
    media_type=STRING,
    position=DOUBLE,
    duration=DOUBLE,
    user_name=STRING,
)
PLAYS_V2 = _drop_field(PLAYS, "user_name")
PLAYS_V1 = _drop_field(PLAYS_V2, "device_model")
PLAY_COLUMNS = tuple(PLAYS.names)

DEVICE_POLLS = make_struct(
    seq=LONG,
    ts=TIMESTAMP_NTZ,
    name=STRING,
    address=STRING,
    model=STRING,
    app=make_struct(name=STRING, identifier=STRING),
    playing=make_struct(
        device_state=STRING,
        media_type=STRING,
        title=STRING,
        artist=STRING,
        album=STRING,
        series_name=STRING,
        season_number=INT,
        episode_number=INT,
        position=DOUBLE,
        total_time=DOUBLE,
    ),
)
ACCOUNT_POLLS = make_struct(
    seq=LONG, ts=TIMESTAMP_NTZ, user_name=STRING, payload=STRING
)
# Schema of an account poll's payload. `device` is a map so that a missing key can be distinguished from a null value.
ACCOUNT_REPLY = make_struct(
    is_playing=BOOL,
    progress_ms=DOUBLE,
    device=MapType(STRING, STRING),
    item=make_struct(
        name=STRING,
        duration_ms=DOUBLE,
        artists=ArrayType(make_struct(name=STRING)),
        album=make_struct(name=STRING),
    ),
)
POLL_OUTCOMES = make_struct(
    seq=LONG, ts=TIMESTAMP_NTZ, device_name=STRING, ok=BOOL, error=STRING
)
DEVICE_SCANS = make_struct(
    seq=LONG, scan_ts=TIMESTAMP_NTZ, name=STRING, address=STRING, model=STRING
)
SCRIPT_ERRORS = make_struct(
    seq=LONG, ts=TIMESTAMP_NTZ, script_name=STRING, error=STRING
)
MODEL_OVERRIDES = make_struct(device_name=STRING, device_model=STRING)
HOMES = make_struct(home_id=LONG, network=STRING, user_names=ArrayType(STRING))

LANDED_SCHEMAS = {
    "plays": PLAYS,
    "plays_v2": PLAYS_V2,
    "plays_v1": PLAYS_V1,
    "device_polls": DEVICE_POLLS,
    "account_polls": ACCOUNT_POLLS,
    "poll_outcomes": POLL_OUTCOMES,
    "device_scans": DEVICE_SCANS,
    "script_errors": SCRIPT_ERRORS,
    "model_overrides": MODEL_OVERRIDES,
    "homes": HOMES,
}

SESSIONS = make_struct(
    device_name=STRING,
    title=STRING,
    artist=STRING,
    album=STRING,
    series_name=STRING,
    season=INT,
    episode=INT,
    media_type=STRING,
    app=STRING,
    user_name=STRING,
    address=STRING,
    device_model=STRING,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    max_position_reached=DOUBLE,
    media_duration=DOUBLE,
    watch_time_seconds=DOUBLE,
    completion_pct=DOUBLE,
    num_entries=LONG,
    session_id=LONG,
)

# Identifies one media item on one device. Sessionization and session numbering are partitioned by this key.
MEDIA_KEY = (
    "device_name",
    "title",
    "series_name",
    "season",
    "episode",
    "artist",
    "album",
)
