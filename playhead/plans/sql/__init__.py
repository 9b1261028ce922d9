"""Single-node reference queries for the jobs, written in DuckDB SQL.

The queries read the landed tables by name and are not designed to scale. Tests use them to verify
each job against an independent implementation. ``{{name}}`` expands to the query in ``name.sql``.
"""

import re
from importlib.resources import files

# Maps a job to its reference query when their names differ.
_SQL_ALIASES = {
    "export_sessions_csv": "rebuild_sessions",
    "refresh_sessions_incremental": "rebuild_sessions",
    "stream_device_alerts": "device_alerts",
    "stream_hourly_activity": "hourly_activity",
    "stream_ingest": "offered_plays",
    "stream_interrupted_playback": "interrupted_playback",
    "stream_latest_play": "latest_play",
    "stream_sessions": "unnumbered_sessions",
    "stream_suppress_pauses": "both_feeds_collected",
    "upsert_device_registry": "device_registry",
}


def get_job_sql(job: str) -> str | None:
    """Return the reference query for a job with its default or preset parameters, or None if it has none."""
    name = _SQL_ALIASES.get(job, job)
    return (
        load_sql(name) if files(__package__).joinpath(f"{name}.sql").is_file() else None
    )


def load_sql(name: str) -> str:
    """Load ``name.sql`` and recursively inline the queries it references as subqueries."""
    template = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
