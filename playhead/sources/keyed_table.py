"""Keyed state with a few rows per key, hash-bucketed so that a load reads and rewrites only affected buckets."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from playhead.operators.keyed import union_by_name
from playhead.runtime import get_shuffle_partitions
from playhead.sources.tables import CommitMarkers
from playhead.sources.warehouse import Warehouse

MAX_BUCKETS = 1024

# A list of bucket IDs, or None for all buckets.
Buckets = list[int] | None


class BucketedTable:
    """A hash-bucketed table. The first write fixes the bucket count at the shuffle partition count, up to ``MAX_BUCKETS``."""

    def __init__(
        self, warehouse: Warehouse, name: str, keys: Sequence[str] = ("device_name",)
    ) -> None:
        self.table = warehouse.table(name, partition_by="bucket")
        self._count = self.table.marks.get(
            "buckets", min(get_shuffle_partitions(warehouse.spark), MAX_BUCKETS)
        )
        self._bucket = pmod(xxhash64(*keys), lit(self._count))

    def buckets_of(self, rows: DataFrame) -> Buckets:
        """Return the buckets that the keys in ``rows`` hash to, or None (all buckets) before the first write."""
        return (
            rows.agg(collect_set(self._bucket)).first()[0]
            if self.table.exists
            else None
        )

    def read(self, buckets: Buckets = None) -> DataFrame | None:
        """Return the rows in ``buckets``, or None before the first write."""
        return self.table.read(buckets).drop("bucket") if self.table.exists else None

    def replace(
        self, rows: DataFrame, buckets: Buckets, markers: CommitMarkers
    ) -> None:
        """Overwrite ``buckets`` with ``rows``."""
        target_buckets = range(self._count) if buckets is None else buckets
        bucketed_df = rows.withColumn("bucket", self._bucket)
        self.table.replace_partitions(
            bucketed_df, target_buckets, {**markers, "buckets": self._count}
        )

    def upsert(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        markers: CommitMarkers,
    ) -> None:
        """Union ``rows`` with the existing rows in their buckets, apply ``merge_fn``, and write the result back."""
        if not self.table.has(markers):
            buckets = self.buckets_of(rows)
            self.replace(
                merge_fn(union_by_name([rows, self.read(buckets)])), buckets, markers
            )
