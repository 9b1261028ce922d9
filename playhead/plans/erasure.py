"""Job that erases a user's history from the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from playhead.operators.keyed import union_by_name
from playhead.operators.repairs import belongs_to_users
from playhead.operators.samples import align_plays_schema
from playhead.sources import exports
from playhead.sources.collector import Collector
from playhead.sources.loads import LandedTable
from playhead.sources.play_log import GENERATION_TABLES, PlayLog
from playhead.sources.session_table import SessionTable
from playhead.sources.warehouse import Warehouse


class IncompleteErasureError(RuntimeError):
    """Raised when rows erased from the current tables still exist in the superseded ``folders``."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            "expire these superseded folders, then run the job again:\n"
            + "\n".join(folders)
        )
        self.folders = folders


def erase_user_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    users: Sequence[str] = (),
    destination: str | None = None,
) -> DataFrame:
    """Rewrite the play log, the account feed's working copy, the sessions and their exports without ``users``.

    Returns the remaining log and feed rows. Jobs never delete files, so this raises ``IncompleteErasureError``
    listing the superseded versions that still contain the users' rows, and succeeds only once those are removed.
    Landed files are not modified.
    """
    warehouse = Warehouse(spark, work_dir)
    is_erased_user = belongs_to_users(users)

    def exclude_users(df: DataFrame) -> DataFrame:
        return align_plays_schema(df).filter(~is_erased_user).select(*df.columns)

    play_log = PlayLog.over(warehouse, data_dir, tuple(GENERATION_TABLES))
    plays = play_log.rewrite(exclude_users(play_log.read()), same_row_count=False)
    feed_table = warehouse.table("account_polls")
    batch = LandedTable(warehouse, data_dir, "account_polls").load()
    polls = union_by_name([batch.unseen_by(feed_table), feed_table.read_if_exists()])
    feed_table.replace(
        exclude_users(polls), {**batch.mark, "erasure": feed_table.version + 1}
    )

    session_table = SessionTable(warehouse, data_dir)
    tables = [play_log.table, feed_table, session_table.table]
    remaining_sessions = session_table.rebuild()
    for table in map(
        warehouse.table, ("malformed_polls", "clean_plays", "quarantined_plays")
    ):
        if table.exists:
            table.replace(exclude_users(table.read()))
            tables.append(table)
    superseded = {
        folder: df for table in tables for folder, df in table.read_superseded().items()
    }
    for collector in (
        Collector(warehouse, log_view)
        for log_view in (PlayLog(warehouse), session_table.log)
    ):
        if (index_table := collector.last_kept.table).exists:
            collector.update_index()
            superseded |= {
                folder: df.select("last.*")
                for folder, df in index_table.read_superseded().items()
            }
    destinations = (
        warehouse.path("exports"),
        destination or warehouse.path("published"),
    )
    exports.publish_to_destinations(remaining_sessions, destinations)
    for folder in destinations:
        superseded |= exports.read_superseded_exports(spark, folder)

    if folders_to_expire := [
        folder
        for folder, df in superseded.items()
        if not align_plays_schema(df).filter(is_erased_user).isEmpty()
    ]:
        raise IncompleteErasureError(folders_to_expire)
    landed_table_name = get(
        lit(list(GENERATION_TABLES.values())), col("generation") - 1
    )
    plays = plays.withColumn(
        "source",
        when(col("source") == "stored", landed_table_name).otherwise(col("source")),
    )
    polls = (
        feed_table.read()
        .select(lit("account_polls").alias("source"), "seq", "ts", "user_name")
        .distinct()
    )
    return union_by_name(
        [
            plays.select("source", "seq", "ts", "device_name", "user_name", "title"),
            polls,
        ]
    )
