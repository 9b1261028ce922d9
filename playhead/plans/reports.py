"""Jobs for the six standard reports, the exports, and the end-to-end pipelines that produce them.

Given a ``work_dir``, a report reads the stored session table unless it is stale relative to the log.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playhead.operators import reports
from playhead.operators.keyed import union_by_name
from playhead.operators.repairs import repair_history
from playhead.operators.sessions import diff_sessions
from playhead.plans._inputs import load_current_plays, load_current_sessions
from playhead.plans.collection import collection_run
from playhead.plans.sessions import polls_to_sessions, rebuild_sessions
from playhead.runtime import run_concurrently
from playhead.sources import exports
from playhead.sources.folders import Folder
from playhead.sources.landed import read_landed
from playhead.sources.play_log import PlayLog
from playhead.sources.session_table import SessionTable
from playhead.sources.warehouse import Warehouse

SESSIONS_PER_USER_SQL = "SELECT user_name, count(*) AS num_sessions FROM viewing_sessions GROUP BY user_name"
LATEST_SESSIONS_SQL = """
    SELECT * FROM viewing_sessions
    ORDER BY session_start DESC, device_name NULLS LAST, title NULLS LAST, series_name NULLS LAST,
             season NULLS LAST, episode NULLS LAST, artist NULLS LAST, album NULLS LAST,
             media_type NULLS LAST
    LIMIT 10
"""

# Column order for the union of all reports: dimensions first, then measures.
_REPORT_COLUMNS = (
    *(
        "report",
        "device_name",
        "media_type",
        "series_name",
        "artist",
        "title",
        "date",
        "user_name",
    ),
    *(
        "num_sessions",
        "total_hours",
        "num_episodes",
        "play_count",
        "total_minutes",
        "num_devices_used",
    ),
)


def recent_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, limit: int = 20
) -> DataFrame:
    """List the most recent sessions in a human-readable format.

    Episodes appear as ``Series S1E2`` and songs as ``Artist - Title``.
    """
    return reports.recent_sessions(
        load_current_sessions(spark, data_dir, work_dir), limit
    )


def hours_by_device(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank devices by hours played.

    Overlapping sessions on a device each count in full; use ``device_busy_periods`` for wall-clock time.
    """
    return reports.hours_by_device(load_current_sessions(spark, data_dir, work_dir))


def hours_by_media_type(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank media types by hours played.

    Sessions with a null media type are excluded; ``Unknown`` is treated as a regular type.
    """
    return reports.hours_by_media_type(load_current_sessions(spark, data_dir, work_dir))


def top_series(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the top series by watch time.

    Sessions without a season or episode number count towards hours but not the episode count.
    """
    return reports.top_series(load_current_sessions(spark, data_dir, work_dir), limit)


def top_songs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the top songs by session count.

    Songs are grouped by exact artist and title, regardless of album.
    """
    return reports.top_songs(load_current_sessions(spark, data_dir, work_dir), limit)


def daily_usage(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    days: int = 7,
    as_of: date | None = None,
) -> DataFrame:
    """Aggregate usage by day, starting ``days`` days before ``as_of`` (today by default).

    Each session is attributed entirely to its start date.
    """
    return reports.daily_usage(
        load_current_sessions(spark, data_dir, work_dir), days, as_of
    )


def sql_newest_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    sql: str = LATEST_SESSIONS_SQL,
) -> DataFrame:
    """Run an ad hoc SQL query against the play log or the sessions.

    They are registered as the views ``now_playing`` and ``viewing_sessions``. The default query returns the ten
    latest sessions.
    """
    exports.register_views(
        load_current_plays(spark, data_dir, work_dir),
        load_current_sessions(spark, data_dir, work_dir),
    )
    return spark.sql(sql)


def export_sessions_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the sessions as CSV for spreadsheets and other tools, and read the export back.

    The files in ``exports/viewing_sessions.csv`` are sorted newest first and preserve microseconds, line breaks, and
    the distinction between nulls and empty strings.
    """
    warehouse = Warehouse(spark, work_dir)
    exports.export_csv(
        SessionTable(warehouse, data_dir).refreshed(), warehouse.path("exports")
    )
    return exports.read_csv_export(spark, warehouse.path("exports"))


def publish_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    destination: str | None = None,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Publish the sessions as Parquet for downstream consumers, and return the published snapshot.

    Writes ``viewing_sessions.parquet`` and the freshness marker ``latest.json`` to the destination. The marker is
    written last, so it never refers to missing data.
    """
    warehouse = Warehouse(spark, work_dir)
    destination = destination or warehouse.path("published")
    exports.publish_snapshot(
        SessionTable(warehouse, data_dir).refreshed(), destination, generated_at
    )
    return exports.read_published(spark, destination)


def publish_session_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    destination: str | None = None,
    generated_at: datetime | None = None,
    first_generated_at: datetime | None = None,
) -> DataFrame:
    """Ingest new polls, publish the sessions as Parquet and CSV, and return the changes since the last snapshot.

    If the destination has no freshness marker, a baseline snapshot is published before ingestion. The inserts, updates
    and deletes are saved to ``session_changes`` before the new snapshot is published.
    """
    warehouse = Warehouse(spark, work_dir)
    formats = [exports.PARQUET, exports.CSV]
    destination = destination or warehouse.path("published")
    if not Folder(spark, destination).has(exports.MARKER):
        exports.publish_snapshot(
            SessionTable(warehouse, data_dir).refreshed(),
            destination,
            first_generated_at,
            formats,
        )
    sessions = polls_to_sessions(spark, data_dir, warehouse.work_dir)
    changes = diff_sessions(exports.read_parquet_export(spark, destination), sessions)
    changes = warehouse.save("session_changes", changes)
    exports.publish_snapshot(sessions, destination, generated_at, formats)
    return exports.with_generated_at(changes, destination)


def session_analysis_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    destination: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build the session table, the six reports and the exports, publish, and return each output's row count.

    All outputs use the same version of the sessions. Publishing runs last, so a failure in any step leaves the
    published freshness marker unchanged.
    """
    warehouse = Warehouse(spark, work_dir)
    export_dir = warehouse.path("exports")
    destination = destination or warehouse.path("published")
    sessions = rebuild_sessions(spark, data_dir, warehouse.work_dir)
    generated_at = datetime.now(UTC)

    saved_reports, _ = run_concurrently(
        spark,
        lambda: warehouse.save_reports(
            recent_sessions=reports.recent_sessions(sessions),
            **_build_aggregate_reports(sessions, as_of)
        ),
        lambda: exports.publish_snapshot(
            sessions, export_dir, generated_at, [exports.PARQUET, exports.CSV]
        ),
    )
    exports.publish_snapshot(sessions, destination, generated_at)

    outputs = {
        "sessions": sessions,
        **saved_reports,
        "csv_export": exports.read_csv_export(spark, export_dir),
        "parquet_export": exports.read_parquet_export(spark, export_dir),
        "published": exports.read_parquet_export(spark, destination),
        "manifest": exports.read_freshness_marker(spark, destination),
    }
    return union_by_name(
        df.agg(lit(name).alias("output"), count("*").alias("num_rows"))
        for name, df in outputs.items()
    )


def stored_session_reports(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    sql: str = SESSIONS_PER_USER_SQL,
    as_of: date | None = None,
) -> DataFrame:
    """Ingest polls, repair the log and store the sessions once, then run five reports and a SQL query on them.

    The ``report`` column identifies each row's report. Any report can be rerun later from the same ``work_dir``
    without the log.
    """
    warehouse = Warehouse(spark, work_dir)
    collection_run(spark, data_dir, warehouse.work_dir)
    log = PlayLog.over(warehouse, data_dir)
    log.rewrite(
        repair_history(log.read(), read_landed(spark, data_dir, "model_overrides"))
    )
    results = _build_aggregate_reports(
        rebuild_sessions(spark, data_dir, warehouse.work_dir), as_of
    )
    results["sql"] = sql_newest_sessions(spark, data_dir, warehouse.work_dir, sql)
    combined = union_by_name(
        df.withColumn("report", lit(name)) for name, df in results.items()
    )
    return combined.select(
        *dict.fromkeys(
            name
            for name in (*_REPORT_COLUMNS, *combined.columns)
            if name in combined.columns
        )
    )


def _build_aggregate_reports(
    sessions: DataFrame, as_of: date | None
) -> dict[str, DataFrame]:
    return {
        "hours_by_device": reports.hours_by_device(sessions),
        "hours_by_media_type": reports.hours_by_media_type(sessions),
        "top_series": reports.top_series(sessions),
        "top_songs": reports.top_songs(sessions),
        "daily_usage": reports.daily_usage(sessions, as_of=as_of),
    }
