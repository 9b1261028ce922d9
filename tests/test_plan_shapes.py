"""Test the physical plan properties that scalability depends on: shuffles, pushdown, skew handling and broadcasts."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, repeat, spark_partition_id, struct

from playhead.operators.keyed import broadcast_if_small, join_on, salted_join
from playhead.operators.sessions import sessionize
from playhead.operators.timeline import with_window_measures, count_before
from playhead.plans import quality, reports
from playhead.sources.landed import read_landed
from playhead.sources.loads import LandedTable
from tests.builders import make_df, write_landed_tables, with_seq, outcome, play
from tests.comparison import collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_sessionize_uses_two_shuffles_partial_aggregation_and_no_python_udfs(
    spark, awkward_tables, plan_of
):
    plan = plan_of(sessionize(read_landed(spark, awkward_tables, "plays")))
    assert plan.count("Exchange") == 2 and "Python" not in plan
    assert "partial_count" in plan.rpartition("Exchange")[2]


def test_report_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_tables, plan_of
):
    plan = plan_of(reports.top_series(spark, awkward_tables), "formatted")
    pushed_filters, read_schema = (
        re.search(rf"{label}: (.*)", plan)[1]
        for label in ("PushedFilters", "ReadSchema")
    )
    assert "In(state" in pushed_filters and "IsNotNull(series_name)" in pushed_filters
    assert not any(
        name in read_schema for name in ("address", "user_name", "device_model")
    )
    assert "TakeOrderedAndProject" in plan


def test_rerun_skips_already_ingested_files(spark, tmp_path, warehouse):
    def write_and_load(first_seq):
        data_dir = write_landed_tables(
            tmp_path, poll_outcomes=with_seq([outcome(0, True)] * 3, first_seq)
        )
        return LandedTable(warehouse, data_dir, "poll_outcomes").load()

    table = warehouse.table("t")
    table.append(spark.range(1), write_and_load(30).mark)
    unprocessed_df = write_and_load(33).unseen_by(table)
    assert len(unprocessed_df.inputFiles()) == 1 and sorted(
        collect_rows(unprocessed_df, "seq")
    ) == [(33,), (34,), (35,)]


def test_extra_window_passes_on_hot_key_do_not_add_scans(spark, plan_of):
    def count_scans(num_passes):
        measures = [{f"sum{n + 1}": count_before(f"sum{n}")} for n in range(num_passes)]
        df = make_df(spark, [play(0)] * 1000).withColumn("sum0", lit(1))
        plan = plan_of(with_window_measures(df, ["device_name"], ["seq"], *measures))
        assert "_slice" in plan
        return plan.count("Scan")

    assert count_scans(3) <= count_scans(1)


def test_join_with_per_key_aggregate_uses_aqe_skew_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(50_000).withColumn(
        "key", expr("if(id % 10 = 0, id, null)")
    )
    joined_df = join_on(skewed_df, skewed_df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark):
    left_df = spark.range(3000).withColumn("key", expr("if(id < 2000, 0, id)"))
    right_df = spark.range(0, 3000, 100).select(
        expr("if(id < 2000, 0, id) AS key"), col("id").alias("other")
    )
    joined_rows = collect_rows(
        salted_join(left_df, right_df, ["key"], 50).withColumn(
            "task", spark_partition_id()
        )
    )
    assert sorted(row[:-1] for row in joined_rows) == sorted(
        collect_rows(left_df.join(right_df, "key"))
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < len(joined_rows) / 3


def test_broadcast_if_small_respects_max_rows(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for num_rows, expected in ((10, True), (11, False)):
        joined_df = session.range(100).join(
            broadcast_if_small(session.range(num_rows), max_rows=10), "id"
        )
        assert ("Broadcast" in plan_of(joined_df)) == expected


def test_broadcast_if_small_respects_max_bytes(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for length, expected in ((10, True), (1000, False)):
        text_df = session.range(5).withColumn("last", struct(repeat(lit("x"), length)))
        joined_df = session.range(9).join(
            broadcast_if_small(text_df, max_bytes=1000), "id"
        )
        assert ("Broadcast" in plan_of(joined_df)) == expected


def test_global_window_avoids_single_partition_and_nested_loop_join(
    spark, awkward_tables, plan_of
):
    plan = plan_of(quality.late_play_audit(spark, awkward_tables))
    assert (
        "_slice" in plan and "SinglePartition" not in plan and "NestedLoop" not in plan
    )
