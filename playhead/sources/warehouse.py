"""The warehouse directory in which jobs store their tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playhead.runtime import run_concurrently, new_work_dir
from playhead.sources.tables import Table


class Warehouse:
    """Named tables stored under ``work_dir``, which defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, work_dir: str | None = None) -> None:
        self.spark = spark
        self.work_dir = str(work_dir or new_work_dir(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table or directory."""
        return f"{self.work_dir}/{name}"

    def table(
        self, name: str, partition_by: str | None = None, gather: bool = True
    ) -> Table:
        """Open the named Parquet table at its latest version."""
        return Table(
            self.spark, self.path(name), partition_by=partition_by, gather=gather
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and return a DataFrame that reads from it."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def save_reports(self, **reports: DataFrame) -> dict[str, DataFrame]:
        """Save the reports concurrently as ``reports/<name>`` and return DataFrames that read from them."""
        save_tasks = [
            partial(self.save, f"reports/{name}", df) for name, df in reports.items()
        ]
        return dict(
            zip(reports, run_concurrently(self.spark, *save_tasks), strict=True)
        )
