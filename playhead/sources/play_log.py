"""The play log: its landed schema generations, and the working copy that jobs append to and rewrite."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from playhead.functions.clock import calendar_date
from playhead.operators.keyed import cluster_by_key, union_by_name
from playhead.operators.samples import align_plays_schema
from playhead.schemas import PLAY_COLUMNS, PLAYS
from playhead.sources.landed import drop_seen_rows
from playhead.sources.loads import LandedTable
from playhead.sources.tables import CommitMarkers, Table, expect_row_count
from playhead.sources.warehouse import Warehouse

# Landed table name for each schema generation.
GENERATION_TABLES = {1: "plays_v1", 2: "plays_v2", 3: "plays"}
CURRENT_GENERATION = 3

LOG_COLUMNS = ("generation", "source", *PLAY_COLUMNS)


def read_plays(spark: SparkSession, path: str) -> DataFrame:
    """Read play log files of any generation with the current schema. Missing columns are null."""
    return spark.read.schema(PLAYS).parquet(str(path))


def read_generations(
    spark: SparkSession,
    data_dir: str,
    generations: Sequence[int] = tuple(GENERATION_TABLES),
) -> DataFrame:
    """Union the landed schema generations, adding a leading ``generation`` column."""
    return union_by_name(
        read_plays(spark, f"{data_dir}/{GENERATION_TABLES[generation]}.parquet").select(
            lit(generation).alias("generation"), "*"
        )
        for generation in generations
    )


def import_plays(plays: DataFrame, data_dir: str) -> None:
    """Import an external play log as a new landed ``plays`` table, generating its missing ``seq`` values."""
    typed_df = align_plays_schema(plays).select(
        *[col(field.name).cast(field.dataType) for field in PLAYS]
    )
    # Sort by every column so that the generated IDs are deterministic across task retries.
    sequenced_df = typed_df.orderBy(*PLAY_COLUMNS[1:]).withColumn(
        "seq", monotonically_increasing_id()
    )
    sequenced_df.write.parquet(
        f"{data_dir}/{GENERATION_TABLES[CURRENT_GENERATION]}.parquet"
    )


def append_plays(
    table: Table, plays: DataFrame, markers: CommitMarkers | None = None
) -> None:
    """Append play log rows to a table partitioned by ``play_date``."""
    table.append(_with_play_date(_cluster_by_player(plays)), markers)


class PlayLog:
    """A writable working copy of the play log, layered over read-only landed generations.

    Appends write only the new rows. A rewrite ingests all rows landed so far, after which only rows
    that land later are read from the landed tables.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landed_tables: Mapping[int, LandedTable] | None = None,
    ) -> None:
        self.table = warehouse.table("play_log", partition_by="play_date")
        self._landed = dict(landed_tables or {})

    @classmethod
    def over(
        cls,
        warehouse: Warehouse,
        data_dir: str,
        generations: Sequence[int] = (CURRENT_GENERATION,),
    ) -> "PlayLog":
        """Open the warehouse's play log on top of the given generations in ``data_dir``."""
        return cls(
            warehouse,
            {
                n: LandedTable(warehouse, data_dir, GENERATION_TABLES[n])
                for n in generations
            },
        )

    @property
    def landed_names(self) -> list[str]:
        """The names of the underlying landed tables."""
        return [landed.name for landed in self._landed.values()]

    @property
    def state(self) -> dict[str, int | str]:
        """Commit markers that change whenever the log changes, for derived tables to record."""
        signatures = {
            landed.name: landed.signature
            for landed in self._landed.values()
            if landed.exists
        }
        return {"play_log": self.table.version, **signatures}

    def is_one_append_after(self, markers: CommitMarkers) -> bool:
        """Return whether a single append is the only change since the :attr:`state` recorded in ``markers``."""
        previous_state = {**self.state, "play_log": self.table.version - 1}
        return (
            previous_state.items() <= markers.items()
            and self.table.marks.get("rewritten_as_version") != self.table.version
        )

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the log, optionally filtered to ``dates``. Rows are identified by ``generation``, ``source`` and ``seq``."""
        dfs = []
        for generation, landed in self._landed.items():
            landed_df = (
                landed.load().unseen_by(self.table)
                if landed.name in self.table.marks
                else landed.rows
            )
            landed_df = (
                landed_df
                if dates is None
                else landed_df.filter(calendar_date("ts").isin(dates))
            )
            dfs.append(
                align_plays_schema(landed_df).withColumns(
                    {"generation": lit(generation), "source": lit("stored")}
                )
            )
        if self.table.exists or not dfs:
            dfs.append(self.table.read(dates))
        return union_by_name(df.select(*LOG_COLUMNS) for df in dfs)

    def samples(self) -> DataFrame:
        """Like :meth:`read`, but omit ``generation`` and ``source`` if the current landed table is the only source."""
        is_landed_only = not self.table.exists and list(self._landed) == [
            CURRENT_GENERATION
        ]
        return self._landed[CURRENT_GENERATION].rows if is_landed_only else self.read()

    def read_last_append(self) -> DataFrame:
        """Read the rows added by the latest write."""
        return self.table.read_last_write().select(*LOG_COLUMNS)

    def read_if_exists(self) -> DataFrame | None:
        """Read all rows, or return None if there are no landed tables and no working copy."""
        return self.read() if self._landed or self.table.exists else None

    def not_yet_appended(self, plays: DataFrame) -> DataFrame:
        """Deduplicate collected rows against the working copy on ``source`` and ``seq``."""
        return drop_seen_rows(plays, self.table, ("source", "seq"))

    def append(self, plays: DataFrame, markers: CommitMarkers | None = None) -> None:
        """Append collected rows, matching columns by name. ``plays`` must have a ``source`` column."""
        aligned_df = align_plays_schema(plays).withColumn(
            "generation", lit(CURRENT_GENERATION)
        )
        append_plays(self.table, aligned_df.select(*LOG_COLUMNS), markers)

    def rewrite(
        self, plays: DataFrame, same_row_count: bool = True, gather: bool = False
    ) -> DataFrame:
        """Overwrite the log with ``plays`` and read it back. ``same_row_count`` aborts the commit if the count changes.

        By default there is no shuffle and each task writes one file per date, which suits rows that were only filtered
        or updated. ``gather`` first rebalances by date, which suits input that an upstream shuffle has redistributed.
        """
        row_count_check = (
            partial(expect_row_count, self.read().count()) if same_row_count else None
        )
        markers = {"rewritten_as_version": self.table.version + 1}
        for landed in self._landed.values():
            markers |= landed.load().mark
        self.table.replace(
            _with_play_date(_cluster_by_player(plays) if gather else plays),
            markers,
            row_count_check,
            gather,
        )
        return self.table.read().drop("play_date")


def _cluster_by_player(plays: DataFrame) -> DataFrame:
    player_columns = [
        name
        for name in ("device_name", "address", "user_name")
        if name in plays.columns
    ]
    return cluster_by_key(plays, player_columns, then_by=["title"])


def _with_play_date(plays: DataFrame) -> DataFrame:
    return plays.withColumn("play_date", calendar_date("ts"))
