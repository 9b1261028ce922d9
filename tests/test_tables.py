from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, expr

from playhead.runtime import run_concurrently, materialize, get_shared_dir
from playhead.sources.tables import expect_row_count
from tests.builders import stopping_before_commit_of
from tests.comparison import collect_rows


def read_sorted_ids(table):
    return sorted(row_id for (row_id,) in collect_rows(table.read(), "id"))


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.save("t", spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        warehouse.save(
            "t",
            spark.range(9).filter(assert_true(col("id") < 8, "broken row").isNull()),
        )
    with stopping_before_commit_of("t"):
        warehouse.save("t", spark.range(5))
    with pytest.raises(RuntimeError, match="5 rows where 2"):
        warehouse.table("t").replace(spark.range(5), check=partial(expect_row_count, 2))
    assert read_sorted_ids(warehouse.table("t")) == [0, 1]
    warehouse.save("t", spark.range(7, 8))
    table = warehouse.table("t")
    assert read_sorted_ids(table) == [7]
    assert len(table.superseded_folders()) == 4 and not set(
        table.superseded_folders()
    ) & set(table.folders)


def test_append_is_idempotent_per_batch(spark, warehouse):
    for batch_id in (0, 1, 1, 0):
        warehouse.table("t").append(
            spark.range(batch_id, batch_id + 1), {"batch": batch_id}
        )
    assert read_sorted_ids(warehouse.table("t")) == [0, 1]


def test_stale_writer_cannot_overwrite_newer_commit(spark, warehouse):
    warehouse.save("t", spark.range(1))
    stale_table = warehouse.table("t")
    warehouse.table("t").append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        stale_table.replace(stale_table.read())
    assert read_sorted_ids(warehouse.table("t")) == [0, 1]


def test_replace_partitions_can_clear_a_partition_and_preserves_others(
    spark, warehouse
):
    table = warehouse.table("t", partition_by="part")
    table.replace(spark.range(6).withColumn("part", col("id") % 3))
    [untouched_folder] = [
        folder for folder in table.folders if folder.endswith("part=2")
    ]
    table.replace_partitions(
        spark.range(9, 10).withColumn("part", col("id") % 3), [0, 1]
    )
    assert sorted(collect_rows(warehouse.table("t").read())) == [(2, 2), (5, 2), (9, 0)]
    assert untouched_folder in table.folders


@pytest.mark.parametrize("partition_by, folders", [(None, 1), ("part", 2)])
def test_compaction_preserves_rows_and_high_water_marks(
    spark, warehouse, partition_by, folders
):
    table = warehouse.table("t", partition_by)
    for batch_id in range(3):
        table.append(
            spark.range(batch_id, batch_id + 1).withColumn("part", col("id") % 2),
            {"batch": batch_id},
        )
    table.consolidate()
    assert (read_sorted_ids(table), len(table.folders), table.marks) == (
        [0, 1, 2],
        folders,
        {"batch": 2},
    )


def test_reading_missing_table_raises(warehouse):
    assert warehouse.table("t").read_if_exists() is None
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_materialized_rows_are_not_recomputed(spark):
    uuids_df = materialize(
        spark.range(5).select(expr("reflect('java.util.UUID', 'randomUUID')"))
    )
    assert collect_rows(uuids_df) == collect_rows(uuids_df.select("*"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/x"}
            )
        )
        == "hdfs:/x"
    )


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "done") == [3, "done"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
