"""Parsing of raw device snapshots and account replies into play log rows.

The feeds have at-least-once delivery. Duplicates are identical in every column, so ``distinct``
removes them, starting on the map side and before any payload is parsed. Collectors shuffle only
the polls with a duplicate ``seq`` for this step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    from_json,
    get,
    get_json_object,
    isnull,
    json_array_length,
    json_object_keys,
    lit,
    map_contains_key,
    nullifzero,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from playhead.functions.clock import calendar_date
from playhead.functions.columns import all_not_null
from playhead.functions.text import enum_name
from playhead.operators.keyed import merge_duplicates, union_by_name
from playhead.operators.repairs import (
    ACCOUNT_APP,
    TV_BOX_KEYWORD,
    is_speaker,
    qualify_generic_devices,
)
from playhead.operators.samples import filter_active_plays, align_plays_schema
from playhead.schemas import ACCOUNT_REPLY, BOOL, make_struct

# Defaults for replies that omit the device name or type.
UNNAMED_DEVICE = "Unknown Device"
UNTYPED_DEVICE = "Unknown"

PAYLOAD_CLASSES = ("usable", "idle", "malformed")

_FRAME_SCHEMA = make_struct(replies=ArrayType(ACCOUNT_REPLY), complete=BOOL)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def flatten_snapshots(polls: DataFrame) -> DataFrame:
    """Flatten device snapshots into the log schema without deduplicating. Supports streaming DataFrames."""
    flattened = polls.select(
        "seq",
        "ts",
        "address",
        col("name").alias("device_name"),
        enum_name("model").alias("device_model"),
        col("app.name").alias("app"),
        enum_name("playing.device_state").alias("state"),
        enum_name("playing.media_type").alias("media_type"),
        "playing.title",
        "playing.artist",
        "playing.album",
        "playing.series_name",
        col("playing.season_number").alias("season"),
        col("playing.episode_number").alias("episode"),
        "playing.position",
        col("playing.total_time").alias("duration"),
    )
    return align_plays_schema(flattened)


def parse_device_polls(polls: DataFrame) -> DataFrame:
    """Return one log row per distinct device snapshot, without filtering by state or inferring values."""
    return flatten_snapshots(polls).distinct()


def parse_account_polls(polls: DataFrame) -> DataFrame:
    """Return one log row per distinct account reply that contains an item, dropping all other replies."""
    usable_polls = _parse_and_classify(polls.distinct()).filter(
        col("payload_class") == "usable"
    )
    return _flatten_replies(usable_polls).drop("malformed_payload")


def infer_media_type(plays: DataFrame) -> DataFrame:
    """Default a null or ``Unknown`` media type to music on speakers and video on TV boxes."""
    reported_type = col("media_type")
    inferred_type = when(is_speaker("device_model"), "Music").when(
        col("device_model").contains(TV_BOX_KEYWORD), "Video"
    )
    is_unknown = reported_type.isNull() | (reported_type == "Unknown")
    return plays.withColumn(
        "media_type", coalesce(when(is_unknown, inferred_type), reported_type)
    )


def normalize_feeds(
    device_polls: DataFrame | None = None, account_polls: DataFrame | None = None
) -> DataFrame:
    """Normalize one or both feeds into a single DataFrame, so that each payload is parsed only once.

    Split the result with :func:`get_candidate_plays` and :func:`malformed_polls`. Calling this
    triggers one Spark job per feed to detect duplicates.
    """
    device_plays = account_plays = None
    if device_polls is not None:
        plays = infer_media_type(
            _deduplicate_polls(filter_active_plays(flatten_snapshots(device_polls)))
        )
        device_plays = plays.withColumns(
            {"source": lit("device"), "malformed_payload": lit(None).cast("string")}
        )
    if account_polls is not None:
        replies = _parse_and_classify(_deduplicate_polls(account_polls)).filter(
            col("payload_class") != "idle"
        )
        plays = qualify_generic_devices(_flatten_replies(replies))
        account_plays = plays.withColumn("source", lit("account"))
    return align_plays_schema(union_by_name([device_plays, account_plays]))


def get_candidate_plays(normalized: DataFrame) -> DataFrame:
    """Return the active samples with their ``source``, before pause deduplication."""
    return normalized.filter(isnull("malformed_payload")).drop("malformed_payload")


def malformed_polls(polls: DataFrame) -> DataFrame:
    """Return the normalized or classified polls that failed to parse, with their raw payload."""
    payload = col("malformed_payload")
    return polls.filter(all_not_null(payload)).select(
        "seq", "ts", "user_name", payload.alias("payload")
    )


def classify_payloads(polls: DataFrame) -> DataFrame:
    """Deduplicate polls and add ``payload_class`` and, for malformed polls, ``malformed_payload``.

    A payload is usable if it contains an item, and idle if it is blank, null or any other JSON object.
    """
    return _parse_and_classify(polls.distinct()).drop("reply")


def payload_audit(classified: DataFrame) -> DataFrame:
    """Count the polls in each payload class per user and day."""
    class_counts = [
        count_if(col("payload_class") == name).alias(f"num_{name}")
        for name in PAYLOAD_CLASSES
    ]
    by_user_and_date = classified.groupBy(
        "user_name", calendar_date("ts").alias("date")
    )
    return by_user_and_date.agg(count("*").alias("num_polls"), *class_counts)


def _deduplicate_polls(polls: DataFrame) -> DataFrame:
    return merge_duplicates(polls, ["seq"], lambda df: df.distinct())


def _parse_and_classify(polls: DataFrame) -> DataFrame:
    # Spark's JSON parser ignores trailing content, returns partial results for truncated input and
    # continues after errors. To validate strictly, wrap the payload in both an array and an object.
    # A payload that closes one wrapper early breaks the other, so only a single complete value passes.
    wrapped_payload = concat(
        lit('{"replies": ['), "payload", lit('], "complete": true}')
    )
    is_well_formed = (
        json_array_length(concat(lit('[{"reply": '), "payload", lit("}]"))) == 1
    )
    is_object = (
        col("frame.complete")
        & (size("frame.replies") == 1)
        & all_not_null("reply")
        & is_well_formed
    )
    is_blank = isnull("payload") | col("payload").rlike(r"\A\s*(null)?\s*\z")
    payload_class = (
        when(is_object & _has_item(), "usable")
        .when(is_object | is_blank, "idle")
        .otherwise("malformed")
    )
    return (
        polls.withColumn(
            "frame",
            _evaluate_once(
                from_json(wrapped_payload, _FRAME_SCHEMA, _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn("reply", get("frame.replies", 0))
        .withColumn("payload_class", _evaluate_once(payload_class))
        .withColumn(
            "malformed_payload",
            when(col("payload_class") == "malformed", col("payload")),
        )
        .drop("frame", "payload")
    )


def _evaluate_once(column: Column) -> Column:
    """Wrap ``column`` in a single-element explode so that predicate pushdown cannot re-evaluate it."""
    return explode_outer(array(column))


def _has_item() -> Column:
    """True if the item is a non-empty object. The payload is re-parsed only when the item has no name."""
    item_keys = json_object_keys(get_json_object("payload", "$.item"))
    return all_not_null("reply.item") & (
        all_not_null("reply.item.name") | (size(item_keys) > 0)
    )


def _flatten_replies(replies: DataFrame) -> DataFrame:
    artists = col("reply.item.artists.name")
    flattened = replies.select(
        "malformed_payload",
        "seq",
        "ts",
        "user_name",
        _device_field("name", UNNAMED_DEVICE).alias("device_name"),
        _device_field("type", UNTYPED_DEVICE).alias("device_model"),
        when(col("reply.is_playing"), "Playing").otherwise("Paused").alias("state"),
        lit(ACCOUNT_APP).alias("app"),
        lit("Music").alias("media_type"),
        col("reply.item.name").alias("title"),
        when(all_not_null(array_max(artists)), array_join(artists, ", ")).alias(
            "artist"
        ),
        col("reply.item.album.name").alias("album"),
        _millis_to_seconds("reply.progress_ms").alias("position"),
        _millis_to_seconds("reply.item.duration_ms").alias("duration"),
    )
    return align_plays_schema(flattened)


def _device_field(key: str, default: str) -> Column:
    device = col("reply.device")
    return when(map_contains_key(device, key), device[key]).otherwise(default)


def _millis_to_seconds(column_name: str) -> Column:
    """Convert milliseconds to seconds. Zero becomes null because the service sends it for unknown values."""
    return nullifzero(column_name) / 1000
