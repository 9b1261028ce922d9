"""The materialized session table, which records the play log state it was built from."""

from pyspark.sql import DataFrame

from playhead.operators.sessions import DEFAULT_RULES, SessionRules, sessionize
from playhead.sources.play_log import PlayLog
from playhead.sources.warehouse import Warehouse


class SessionTable:
    """A warehouse's ``viewing_sessions`` table, built from its play log and the landed plays in ``data_dir``."""

    def __init__(self, warehouse: Warehouse, data_dir: str) -> None:
        self.log = PlayLog.over(warehouse, data_dir)
        self.table = warehouse.table("viewing_sessions")

    @property
    def is_current(self) -> bool:
        """Whether the table exists and no plays have been landed, collected or repaired since the last rebuild."""
        return self.table.exists and self.log.state.items() <= self.table.marks.items()

    def rebuild(self, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
        """Sessionize the full play log, overwrite the table, and read it back."""
        self.table.replace(
            sessionize(self.log.samples(), rules),
            {**self.log.state, "build": self.table.version + 1},
        )
        return self.table.read()

    def refreshed(self) -> DataFrame:
        """Return the stored sessions, rebuilding the table first if it is stale."""
        return self.table.read() if self.is_current else self.rebuild()

    def current(self) -> DataFrame:
        """Return the stored sessions if they are up to date, otherwise recompute them without writing."""
        return self.table.read() if self.is_current else sessionize(self.log.samples())
