"""Collect metrics and query plans for a block of code from the Spark event log."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass, field


@dataclass
class EventLogMetrics:
    """Task metrics and physical plans parsed from an event log.

    ``shuffled_bytes`` is keyed by the number of queries started so far (1 for the first query).
    """

    shuffled_rows: int = 0
    written_rows: int = 0
    peak_memory: int = 0
    most_rows_fetched: int = 0
    plans: list[str] = field(default_factory=list)
    shuffled_bytes: Counter[int] = field(default_factory=Counter)


@contextmanager
def recorded(spark, folder):
    """Log Spark events to ``folder`` and yield metrics that are populated when the context exits."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = spark_context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    metrics = EventLogMetrics()
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open(errors="replace") as log_file:
        for event in map(json.loads, log_file):
            if task_metrics := event.get("Task Metrics"):
                shuffle_write = task_metrics["Shuffle Write Metrics"]
                metrics.shuffled_rows += shuffle_write["Shuffle Records Written"]
                metrics.shuffled_bytes[len(metrics.plans)] += shuffle_write[
                    "Shuffle Bytes Written"
                ]
                metrics.written_rows += task_metrics["Output Metrics"][
                    "Records Written"
                ]
                metrics.peak_memory = max(
                    metrics.peak_memory, task_metrics["Peak Execution Memory"]
                )
                shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.most_rows_fetched = max(
                    metrics.most_rows_fetched, shuffle_rows_read
                )
            elif event["Event"].endswith("SQLExecutionStart"):
                metrics.plans.append(event["physicalPlanDescription"])
