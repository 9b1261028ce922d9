"""Attribution of anonymous sessions to the most likely user.

Each session with a known user counts as a vote for that user in several *contexts*, from the most to
the least specific. An anonymous session gets the top user of the most specific context that has votes.
Contexts are aggregated to their top user before the join, which avoids a fan-out to every candidate.
Contexts are scoped to one home, so devices with the same name in different homes do not share votes.
Only sessions whose home is unknown use the votes from all homes.

Sessions with a legacy device name skip voting, because the name already identifies the user.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    struct,
    when,
    xxhash64,
)

from playhead.functions.clock import day_part, time_slot_index
from playhead.functions.columns import ColumnOrName, all_not_null
from playhead.operators.homes import with_home
from playhead.operators.keyed import join_on
from playhead.operators.repairs import extract_legacy_user, strip_device_prefix
from playhead.runtime import materialize
from playhead.schemas import MEDIA_KEY

# Context types, most specific first. All but the last are scoped to the session's device.
EVIDENCE_TYPES = (
    "same_playback",
    "same_hour",
    "same_artist",
    "same_time_of_day",
    "same_device",
    "same_home",
)

_SESSION_KEY = (
    *MEDIA_KEY,
    "media_type",
    "session_id",
    "session_start",
    "watch_time_seconds",
)


def attribute_sessions(
    sessions: DataFrame, homes: DataFrame | None = None
) -> DataFrame:
    """Return every anonymous session with its ``likely_user``, a ``confidence`` and the ``evidence``.

    The confidence is the top user's vote share, smoothed with one extra vote for an unseen user.
    All three are null if there is no evidence. ``homes`` helps resolve each user's home.
    """
    original_key = when(isnull("user_name"), struct(*_SESSION_KEY))
    migrated = strip_device_prefix(
        extract_legacy_user(sessions.withColumn("uncredited", original_key))
    )
    # A malformed legacy name yields an empty user name, which is treated as unknown.
    user = nullif("user_name", lit("")).alias("user_name")
    input_cols = (
        "uncredited",
        "device_name",
        "address",
        "title",
        "artist",
        "session_start",
    )
    indexed = materialize(
        migrated.select(monotonically_increasing_id().alias("row"), user, *input_cols)
    )
    enriched = with_home(indexed, homes)
    identified = enriched.filter(all_not_null("user_name"))
    anonymous = enriched.filter(isnull("user_name"))

    contexts = posexplode(_context_keys()).alias("level", "context")
    best_matches = (
        anonymous.select("row", contexts)
        .filter(all_not_null("context"))
        .transform(join_on, _top_user_per_context(identified), ["context"])
        .groupBy("row")
        .agg(F.min(struct("level", "likely_user", "confidence")).alias("best"))
    )
    has_user = all_not_null("user_name")
    return (
        enriched.filter(all_not_null("uncredited"))
        .join(best_matches, "row", "left")
        .select(
            "uncredited.*",
            "network",
            coalesce("user_name", "best.likely_user").alias("likely_user"),
            when(has_user, 1.0).otherwise(col("best.confidence")).alias("confidence"),
            when(has_user, "legacy_name")
            .otherwise(get(lit(list(EVIDENCE_TYPES)), "best.level"))
            .alias("evidence"),
        )
    )


def _top_user_per_context(identified: DataFrame) -> DataFrame:
    home_and_global_scopes = explode(array_distinct(array("network", lit(None))))
    return (
        identified.withColumn("network", home_and_global_scopes)
        .select(explode(_context_keys()).alias("context"), "user_name")
        .filter(all_not_null("context"))
        .groupBy("context", "user_name")
        .agg(count("*").alias("votes"))
        .groupBy("context")
        .agg(
            min_by("user_name", struct(-col("votes"), "user_name")).alias(
                "likely_user"
            ),
            (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
        )
    )


def _context_key(evidence_type: str, *key_cols: ColumnOrName) -> Column:
    """Return a hashed join key for the context, scoped to its home, or null if any of ``key_cols`` is null."""
    return when(
        all_not_null(*key_cols), xxhash64("network", lit(evidence_type), *key_cols)
    )


def _context_keys() -> Column:
    hour = time_slot_index("session_start", 60)
    return array(
        _context_key("same_playback", "device_name", hour, "title"),
        _context_key("same_hour", "device_name", hour),
        _context_key("same_artist", "device_name", "artist"),
        _context_key("same_time_of_day", "device_name", day_part("session_start")),
        _context_key("same_device", "device_name"),
        _context_key("same_home", "network"),
    )
