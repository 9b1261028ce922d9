"""Versioned output tables with atomic commits.

Every write goes to a new directory under ``data/``. It is committed when a small numbered manifest
listing the live directories is written under ``versions/``. An interrupted run therefore leaves the
previous version readable, and nothing is ever overwritten or deleted.

The manifest also stores *commit markers*, such as the last ingested file batch or streaming
micro-batch. They are committed atomically with the data, so a replayed load is detected and skipped.

Tiered compaction keeps small writes from accumulating directories. When a partition has eight
directories in one *tier*, the next write first compacts them into a single directory in the next
tier. Both the directory count and write amplification grow logarithmically with the number of writes.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from playhead.sources.folders import Folder
from playhead.sources.versions import get_latest_version, read_version, write_version

logger = logging.getLogger(__name__)

CommitMarkers = Mapping[str, int | str]

FOLDERS_PER_TIER = 8
COMPRESSION = "zstd"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    marks: dict = field(default_factory=dict)


class Table:
    """A table handle pinned to the latest version when opened, and advanced only by its own writes.

    Concurrency is optimistic: a write fails if another writer has committed in the meantime.
    Write methods accept optional, monotonically increasing ``markers`` for idempotency, and do
    nothing if the table has already reached them.

    Writes rebalance by the partition column to avoid small files. ``gather=False`` skips that
    shuffle, which suits tables with only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        gather: bool = True,
    ) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self._gather = gather
        self._manifest = _Manifest(
            **read_version(self._root, get_latest_version(self._root))
        )
        self.partition_by = self._manifest.partition_by if self.exists else partition_by

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest.version

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    @property
    def marks(self) -> CommitMarkers:
        """The latest value of each commit marker."""
        return self._manifest.marks

    @property
    def folders(self) -> list[str]:
        """The data directories of the current version, for external readers."""
        return [self._root / name for name in self._manifest.folders]

    def superseded_folders(self) -> list[str]:
        """List data directories left by earlier versions and interrupted runs, for a retention policy to expire."""
        live_folders = {name.split("/")[1] for name in self._manifest.folders}
        candidate_folders = [
            name
            for name in self._root.names_in("data")
            if name < f"{self.version + 1:08d}"
        ]
        return [
            self._root / f"data/{name}"
            for name in candidate_folders
            if name not in live_folders
        ]

    def read_superseded(self) -> dict[str, DataFrame]:
        """Read each of the :meth:`superseded_folders`, keyed by path."""
        schema = StructType.fromJson(self._manifest.schema)
        return {
            folder: self.spark.read.schema(schema).parquet(folder)
            for folder in self.superseded_folders()
        }

    def has(self, markers: CommitMarkers | None) -> bool:
        """Return whether ``markers`` is non-empty and the table has reached all of them."""
        return bool(markers) and all(
            k in self.marks and self.marks[k] >= v for k, v in markers.items()
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given partition values."""
        folders = self._manifest.folders
        return self._scan(folders if partitions is None else self._within(partitions))

    def read_if_exists(self) -> DataFrame | None:
        """Read the current version, or return None before the first write."""
        return self.read() if self.exists else None

    def read_last_write(self) -> DataFrame:
        """Read only the rows added by the latest write."""
        return self._scan(self._manifest.added)

    def append(self, rows: DataFrame, markers: CommitMarkers | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        if not self.has(markers):
            self._commit(
                rows.schema,
                self._merged(self._manifest.folders),
                self._write(rows),
                markers,
            )

    def replace(
        self,
        rows: DataFrame,
        markers: CommitMarkers | None = None,
        check: Callable[[DataFrame], None] | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the table. ``check`` receives the written rows and may raise to abort the commit.

        ``gather=False`` skips the rebalance, so each task writes one file per partition value it holds.
        """
        if self.has(markers):
            return
        new_folders = self._write(rows, gather=gather)
        if check is not None:
            check(self._scan(new_folders, rows.schema))
        self._commit(rows.schema, [], new_folders, markers)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[object],
        markers: CommitMarkers | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``, preserving the data in all other partitions."""
        if not self.has(markers):
            replaced_folders = set(self._within(partitions))
            retained_folders = [
                name for name in self._manifest.folders if name not in replaced_folders
            ]
            self._commit(
                rows.schema, self._merged(retained_folders), self._write(rows), markers
            )

    def consolidate(self) -> None:
        """Compact data that appends have spread over multiple directories, preserving rows and commit markers."""
        if self.partition_by:
            folder_counts = Counter(
                name.rpartition("=")[2] for name in self._manifest.folders
            )
            if fragmented_partitions := [
                value for value, num_folders in folder_counts.items() if num_folders > 1
            ]:
                self.replace_partitions(
                    self.read(fragmented_partitions), fragmented_partitions
                )
        elif len(self._manifest.folders) > 1:
            self.replace(self.read())

    def _merged(self, folders: list[str]) -> list[str]:
        """Compact each full tier of a partition into one directory in the next tier, and return the updated list."""
        for tier in count():
            tier_folders = [name for name in folders if _parse_tier(name) == tier]
            folder_counts = Counter(name.partition("=")[2] for name in tier_folders)
            to_compact = {
                name
                for name in tier_folders
                if folder_counts[name.partition("=")[2]] >= FOLDERS_PER_TIER
            }
            if not to_compact:
                return folders
            folders = [
                name for name in folders if name not in to_compact
            ] + self._write(self._scan(sorted(to_compact)), tier + 1)

    def _within(self, partitions: Iterable[object]) -> list[str]:
        partition_dirs = {f"{self.partition_by}={value}" for value in partitions}
        return [
            name
            for name in self._manifest.folders
            if name.rpartition("/")[2] in partition_dirs
        ]

    def _scan(self, folders: list[str], schema: StructType | None = None) -> DataFrame:
        if schema is None:
            if not self.exists:
                raise FileNotFoundError(
                    f"no table has been written to {self._root.path}"
                )
            schema = StructType.fromJson(self._manifest.schema)
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if self.partition_by:
            reader = reader.options(
                basePath=self._root / "data", ignoreInvalidPartitionPaths=True
            )
        return reader.parquet(*[self._root / name for name in folders]).select(
            *schema.names
        )

    def _write(self, rows: DataFrame, tier: int = 0, gather: bool = True) -> list[str]:
        folder = f"data/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}-tier{tier}"
        if not self.partition_by:
            rows.write.parquet(self._root / folder, compression=COMPRESSION)
            return [folder]
        # Rebalancing avoids small files and splits skewed partitions across tasks.
        output_df = (
            rows.hint("rebalance", self.partition_by)
            if self._gather and gather
            else rows
        )
        output_df.write.parquet(
            self._root / folder, partitionBy=self.partition_by, compression=COMPRESSION
        )
        return [
            f"{folder}/{name}" for name in self._root.names_in(folder) if "=" in name
        ]

    def _commit(
        self,
        schema: StructType,
        retained_folders: list[str],
        new_folders: list[str],
        markers: CommitMarkers | None,
    ) -> None:
        merged_markers = {**self.marks, **(markers or {})}
        manifest = _Manifest(
            self.version + 1,
            schema.jsonValue(),
            self.partition_by,
            retained_folders + new_folders,
            new_folders,
            merged_markers,
        )
        write_version(self._root, manifest.version, asdict(manifest))
        self._manifest = manifest
        logger.info(
            "committed version %d of %s with marks %s",
            manifest.version,
            self._root.path,
            merged_markers,
        )


def expect_row_count(expected: int, written: DataFrame) -> None:
    """Raise unless exactly ``expected`` rows were written. Used as a ``check`` for :meth:`Table.replace`."""
    actual = written.count()
    if actual != expected:
        raise RuntimeError(f"wrote {actual} rows where {expected} were expected")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .limit(0)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
    )


def _parse_tier(folder: str) -> int:
    return int(folder.split("/")[1].partition("-tier")[2] or 0)
