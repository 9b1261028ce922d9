"""Incremental ingestion of landed rows, regardless of the order in which their files become visible.

The warehouse keeps an ingestion ledger for each landed table. Newly discovered files are registered
as the next numbered *batch*, and each output table records the last batch number it has ingested.
"""

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, percentile_approx

from playhead.operators.keyed import union_by_name
from playhead.schemas import LANDED_SCHEMAS
from playhead.sources.folders import Folder
from playhead.sources.landed import read_landed
from playhead.sources.tables import CommitMarkers, Table, empty_dataframe
from playhead.sources.versions import get_latest_version, read_version, write_version
from playhead.sources.warehouse import Warehouse

_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


class FileBatch(NamedTuple):
    """A ``seq`` range within a set of files. ``stamps`` maps each file to a fingerprint that detects replacement."""

    number: int
    stamps: dict[str, str]
    first_seq: int
    last_seq: int


class LandedTable:
    """A snapshot of a landed table's current files."""

    def __init__(self, warehouse: Warehouse, data_dir: str, name: str) -> None:
        self.name, self.spark = name, warehouse.spark
        self._data_dir = Folder(self.spark, data_dir)
        self._ledger = Folder(self.spark, warehouse.path(f"deliveries/{name}"))

    @property
    def exists(self) -> bool:
        """Whether the table's file or directory exists."""
        return self._data_dir.has(f"{self.name}.parquet")

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, including duplicates."""
        return read_landed(self.spark, self._data_dir.path, self.name)

    @cached_property
    def signature(self) -> str:
        """A hash that changes whenever the table's files change."""
        return hashlib.sha256(repr(sorted(self._stamps.items())).encode()).hexdigest()

    def load(self) -> "Load":
        """Register any new files and return a load covering all landed data."""
        return self.loads(1)[-1]

    def loads(self, num_batches: int) -> list["Load"]:
        """Register new files as up to ``num_batches`` consecutive ``seq`` ranges and return a cumulative load for each.

        If there are no new files, return a single load covering all landed data.
        """
        version = get_latest_version(self._ledger)
        ledger = read_version(self._ledger, version)
        last_batch_number, known_batches = ledger.get("last", 0), [
            FileBatch(*entry) for entry in ledger.get("deliveries", [])
        ]
        known_batches = [
            batch
            for batch in known_batches
            if batch.stamps.keys() & self._stamps.keys()
        ]
        new_files = dict(
            self._stamps.items()
            - {entry for batch in known_batches for entry in batch.stamps.items()}
        )
        if not new_files:
            return [Load(self, self.name, tuple(known_batches), last_batch_number)]
        quantiles = (
            percentile_approx("seq", [i / num_batches for i in range(1, num_batches)])
            if num_batches > 1
            else array()
        )
        min_seq, split_points, max_seq = (
            self.read_files(new_files)
            .agg(F.min("seq"), quantiles, F.max("seq"))
            .first()
        )
        upper_bounds = (
            [0]
            if max_seq is None
            else sorted({*(min(point, max_seq) for point in split_points), max_seq})
        )
        seq_ranges = zip(
            [min_seq or 0, *(bound + 1 for bound in upper_bounds)], upper_bounds
        )
        new_batches = [
            FileBatch(number, new_files, *bounds)
            for number, bounds in enumerate(seq_ranges, last_batch_number + 1)
        ]
        write_version(
            self._ledger,
            version + 1,
            {"last": new_batches[-1].number, "deliveries": known_batches + new_batches},
        )
        return [
            Load(self, self.name, (*known_batches, *new_batches), batch.number)
            for batch in new_batches
        ]

    def read_files(self, file_names: Iterable[str]) -> DataFrame:
        """Read the given files, skipping any that no longer exist."""
        existing_files = sorted(self._stamps.keys() & file_names)
        if len(existing_files) == len(self._stamps):
            return self.rows
        paths = [
            _GLOB_CHAR_PATTERN.sub(
                r"\\\g<0>", self._data_dir / f"{self.name}.parquet{name}"
            )
            for name in existing_files
        ]
        schema = LANDED_SCHEMAS[self.name]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    @cached_property
    def _stamps(self) -> dict[str, str]:
        """Fingerprints by file name.

        Files in a directory are immutable, so their fingerprints are empty. A single-file table needs
        one because it can only grow by being replaced.
        """
        if fingerprint := self._data_dir.file_stamp(f"{self.name}.parquet"):
            return {"": fingerprint}
        table_path = (
            unquote(urlsplit(self._data_dir.uri).path).rstrip("/")
            + f"/{self.name}.parquet"
        )
        return {
            unquote(urlsplit(uri).path).removeprefix(table_path): ""
            for uri in self.rows.inputFiles()
        }


@dataclass(frozen=True)
class Load:
    """A landed table up to batch ``number``. Output tables commit that under ``name`` to ingest each row exactly once."""

    landed: LandedTable
    name: str
    deliveries: tuple[FileBatch, ...]
    number: int

    @property
    def mark(self) -> CommitMarkers:
        """The commit marker that a table records when it ingests this load."""
        return {self.name: self.number}

    def as_far_as(self, table: Table) -> "Load":
        """Return this load limited to the batches that ``table`` has already ingested."""
        last_ingested = table.marks.get(self.name, 0)
        if last_ingested > max(
            self.number, *(batch.number for batch in self.deliveries), 0
        ):
            # The ledger is behind the table, so new batches would be skipped as already ingested.
            raise FileNotFoundError(
                f"the ledger of {self.name} lacks delivery {last_ingested}, which a table has taken in"
            )
        return replace(self, number=min(self.number, last_ingested))

    def unseen_by(self, table: Table) -> DataFrame:
        """Return the rows that ``table`` has not ingested yet."""
        return self.after(self.as_far_as(table).number)

    def after(self, last_ingested: int) -> DataFrame:
        """Return the rows of the batches after ``last_ingested``, deduplicated against earlier batches.

        An earlier batch is read only if its ``seq`` range overlaps that of the new batches.
        """
        new_batches = [
            batch
            for batch in self.deliveries
            if last_ingested < batch.number <= self.number
        ]
        if not new_batches:
            return self.landed.read_files([])
        min_seq = min(batch.first_seq for batch in new_batches)
        max_seq = max(batch.last_seq for batch in new_batches)
        overlapping_batches = [
            batch
            for batch in self.deliveries
            if batch.number <= last_ingested
            and batch.first_seq <= max_seq
            and min_seq <= batch.last_seq
        ]
        if not overlapping_batches:
            return self._rows(new_batches)
        ingested_seqs = (
            self._rows(overlapping_batches)
            .select("seq")
            .filter(col("seq").between(min_seq, max_seq))
        )
        return (
            self._rows(new_batches)
            .distinct()
            .join(ingested_seqs.distinct(), "seq", "left_anti")
        )

    def _rows(self, batches: list[FileBatch]) -> DataFrame:
        """Read the files exclusive to ``batches`` in one scan, and filter files shared with other batches by ``seq``."""
        batch_numbers = {batch.number for batch in batches}
        shared_files = {
            name
            for other in self.deliveries
            if other.number not in batch_numbers
            for name in other.stamps
        }
        exclusive_files = {
            name for batch in batches for name in batch.stamps
        } - shared_files
        range_scans = [
            self.landed.read_files(file_names).filter(
                col("seq").between(batch.first_seq, batch.last_seq)
            )
            for batch in batches
            if (file_names := batch.stamps.keys() & shared_files)
        ]
        return union_by_name(
            [
                self.landed.read_files(exclusive_files) if exclusive_files else None,
                *range_scans,
            ]
        )
