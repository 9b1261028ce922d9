"""Measure an action's shuffle write bytes from a Spark event log recorded while it runs."""

import json
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

_LABEL = "playhead.metered"


def with_shuffled_bytes(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> tuple[object, int]:
    """Run ``action`` and return its result and shuffle write bytes, excluding jobs from other threads."""
    sc, run_id = spark.sparkContext, uuid.uuid4().hex
    jvm, scala_sc = sc._jvm, sc._jsc.sc()
    conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        run_id,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        scala_sc.hadoopConfiguration(),
    )
    listener.start()
    scala_sc.addSparkListener(listener)
    sc.setLocalProperty(_LABEL, run_id)
    try:
        result = action()
        scala_sc.listenerBus().waitUntilEmpty(120_000)
    finally:
        sc.setLocalProperty(_LABEL, None)
        scala_sc.removeSparkListener(listener)
        listener.stop()

    stage_ids, shuffle_bytes = set(), 0
    with (folder / run_id).open(encoding="utf-8") as event_log:
        for event in map(json.loads, event_log):
            if (
                event["Event"] == "SparkListenerStageSubmitted"
                and event["Properties"].get(_LABEL) == run_id
            ):
                stage_ids.add(event["Stage Info"]["Stage ID"])
            elif (
                event["Event"] == "SparkListenerTaskEnd"
                and event["Stage ID"] in stage_ids
                and "Task Metrics" in event
            ):
                shuffle_bytes += event["Task Metrics"]["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
    assert stage_ids
    return result, shuffle_bytes
