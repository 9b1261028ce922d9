"""Core play log helpers: schema alignment, sort order and latest-row lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from playhead.functions.columns import all_not_null
from playhead.operators.keyed import broadcast_if_small, join_on, last_per_key
from playhead.runtime import materialize
from playhead.schemas import PLAY_COLUMNS, PLAYS

ACTIVE_STATES = ("Playing", "Paused")
# Sources of log rows, in the order used to break timestamp ties.
SOURCES = ("stored", "device", "account")


def is_active() -> Column:
    """True for samples in the playing or paused state."""
    return col("state").isin(*ACTIVE_STATES)


def filter_active_plays(plays: DataFrame) -> DataFrame:
    """Return only the playing and paused samples."""
    return plays.filter(is_active())


def align_plays_schema(plays: DataFrame) -> DataFrame:
    """Align columns to the current log schema by name, adding missing ones as null and placing extra ones first."""
    existing_columns = plays.columns
    missing_columns = {
        f.name: lit(None).cast(f.dataType)
        for f in PLAYS
        if f.name not in existing_columns
    }
    extra_columns = [name for name in existing_columns if name not in PLAY_COLUMNS]
    return plays.withColumns(missing_columns).select(*extra_columns, *PLAY_COLUMNS)


def row_key_columns(plays: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a log row."""
    return [name for name in ("generation", "source", "seq") if name in plays.columns]


def log_sort_columns(plays: DataFrame) -> list[Column]:
    """Return the log's total ordering: timestamp, then generation and source if present, then arrival sequence."""
    sort_columns = [col("ts")]
    if "generation" in plays.columns:
        sort_columns.append(col("generation"))
    if "source" in plays.columns:
        sort_columns.append(
            array_position(lit(list(SOURCES)), col("source")).alias("source_rank")
        )
    return [*sort_columns, col("seq")]


def latest_play(plays: DataFrame, keys: Sequence[str] = ("device_name",)) -> DataFrame:
    """Return the latest row for each key, regardless of state. Rows with a null key are excluded."""
    return last_per_key(
        plays.filter(all_not_null(*keys)), keys, log_sort_columns(plays)
    )


def attach_last_play(
    incoming: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the ``seq``, ``ts``, ``state`` and ``title`` of each key's latest stored row as ``last_*`` columns."""
    lookup_columns = ("seq", "ts", "state", "title")
    required_columns = {*keys, *lookup_columns, "generation", "source"}
    latest_plays = latest_play(
        history.select(*[name for name in history.columns if name in required_columns]),
        keys,
    )
    lookup = latest_plays.select(
        *keys, *[col(name).alias(f"last_{name}") for name in lookup_columns]
    )
    return join_on(incoming, broadcast_if_small(materialize(lookup)), keys, "left")
