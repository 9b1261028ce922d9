"""Exports of the session table to fixed paths for external tools, and views for ad-hoc SQL.

Each export is staged under ``_drafts`` and then renamed into place, so readers never see a partial
write. The export it replaces is archived under ``_previous``.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from playhead.operators.keyed import scalar_aggregate
from playhead.runtime import run_concurrently
from playhead.schemas import MEDIA_KEY, SESSIONS
from playhead.sources.folders import Folder

PARQUET = "viewing_sessions.parquet"
CSV = "viewing_sessions.csv"
MARKER = "latest.json"

# RFC 4180 quoting with full precision. Spark's defaults would trim whitespace and truncate microseconds.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(sessions: DataFrame, destination: str) -> None:
    """Replace ``viewing_sessions.csv``. Read in name order, its files run from newest session to oldest.

    Null is an empty field and empty text is ``""``.
    """
    _replace_exports(sessions, destination, [CSV])


def export_parquet(sessions: DataFrame, destination: str) -> None:
    """Replace ``viewing_sessions.parquet``."""
    _replace_exports(sessions, destination, [PARQUET])


def write_freshness_marker(
    spark: SparkSession, destination: str, generated_at: datetime | None = None
) -> None:
    """Write ``generated_at`` (default: now) to ``latest.json``. A naive datetime is treated as UTC."""
    timestamp = generated_at or datetime.now(UTC)
    timestamp = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
    root = Folder(spark, destination)
    staging_id = _generate_unique_name()
    root.write_text(
        f"_drafts/{staging_id}/{MARKER}",
        f'{{"generated_at": "{timestamp:%Y-%m-%dT%H:%M:%S.%fZ}"}}\n',
    )
    _promote_staged_export(root, staging_id, MARKER)


def publish_snapshot(
    sessions: DataFrame,
    destination: str,
    generated_at: datetime | None = None,
    exports: Sequence[str] = (PARQUET,),
) -> None:
    """Stage all ``exports``, move them into place, and update the freshness marker last."""
    _replace_exports(sessions, destination, exports)
    write_freshness_marker(sessions.sparkSession, destination, generated_at)


def publish_to_destinations(sessions: DataFrame, destinations: Sequence[str]) -> None:
    """Publish both export formats to each destination in turn, sorting the sessions only once."""
    sorted_df = _sort_newest_first(sessions).persist()
    try:
        # Each CSV export's sort matches the cached plan, so Spark reuses the cached result.
        for destination in destinations:
            publish_snapshot(sessions, destination, exports=[PARQUET, CSV])
    finally:
        sorted_df.unpersist()


def read_csv_export(spark: SparkSession, destination: str) -> DataFrame:
    """Read the CSV export with the declared session schema."""
    # Spark reads an empty field as `nullValue`, so empty strings are preserved only if that is not "".
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
    }
    return (
        spark.read.schema(SESSIONS)
        .options(**options, mode="FAILFAST")
        .csv(f"{destination}/{CSV}")
    )


def read_parquet_export(spark: SparkSession, destination: str) -> DataFrame:
    """Read the Parquet export."""
    return spark.read.schema(SESSIONS).parquet(f"{destination}/{PARQUET}")


def read_freshness_marker(spark: SparkSession, destination: str) -> DataFrame:
    """Read the freshness marker as a single-row DataFrame."""
    return spark.read.schema("generated_at timestamp").json(f"{destination}/{MARKER}")


def with_generated_at(df: DataFrame, destination: str) -> DataFrame:
    """Add the freshness marker's ``generated_at`` to every row."""
    return df.withColumn(
        "generated_at",
        scalar_aggregate(
            read_freshness_marker(df.sparkSession, destination), F.max("generated_at")
        ),
    )


def read_published(spark: SparkSession, destination: str) -> DataFrame:
    """Read the published sessions with the freshness marker's ``generated_at`` column."""
    return with_generated_at(read_parquet_export(spark, destination), destination)


def read_superseded_exports(
    spark: SparkSession, destination: str
) -> dict[str, DataFrame]:
    """Read the archived data exports, keyed by directory path, oldest first."""
    archive_dir = Folder(spark, f"{destination}/_previous")
    return {
        archive_dir / folder: read_fn(spark, archive_dir / folder)
        for folder in archive_dir.names_in("")
        for name, read_fn in ((CSV, read_csv_export), (PARQUET, read_parquet_export))
        if archive_dir.has(f"{folder}/{name}")
    }


def register_views(plays: DataFrame, sessions: DataFrame) -> None:
    """Register the play log as the temp view ``now_playing`` and the sessions as ``viewing_sessions``."""
    plays.createOrReplaceTempView("now_playing")
    sessions.createOrReplaceTempView("viewing_sessions")


def _sort_newest_first(sessions: DataFrame) -> DataFrame:
    return sessions.select(*SESSIONS.names).orderBy(desc("session_start"), *MEDIA_KEY)


def _write_csv(sessions: DataFrame, path: str) -> None:
    _sort_newest_first(sessions).write.options(**CSV_OPTIONS).csv(path)


def _write_parquet(sessions: DataFrame, path: str) -> None:
    sessions.write.parquet(path)


_WRITERS: Mapping[str, Callable[[DataFrame, str], None]] = {
    CSV: _write_csv,
    PARQUET: _write_parquet,
}


def _replace_exports(
    sessions: DataFrame, destination: str, exports: Sequence[str]
) -> None:
    root = Folder(sessions.sparkSession, destination)
    staging_id = _generate_unique_name()
    write_tasks = [
        partial(_WRITERS[name], sessions, root / f"_drafts/{staging_id}/{name}")
        for name in exports
    ]
    run_concurrently(sessions.sparkSession, *write_tasks)
    for name in exports:
        _promote_staged_export(root, staging_id, name)


def _promote_staged_export(root: Folder, staging_id: str, name: str) -> None:
    archive_path = f"_previous/{staging_id}/{name}"
    if root.has(name):
        root.make(f"_previous/{staging_id}")
        root.move(name, archive_path)
    try:
        root.move(f"_drafts/{staging_id}/{name}", name)
    finally:
        if root.has(archive_path) and not root.has(name):
            root.move(archive_path, name)


def _generate_unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
