"""Context managers for temporarily overriding session settings and collecting Spark task metrics."""

import json
import re
import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def counted_work(spark, folder):
    """Yield a Counter of Spark metrics, populated from an event log after the block exits.

    ``shuffled`` and ``written`` are total row counts; ``busiest`` is the most shuffle rows read by a single task.
    ``sorts by <column>`` counts the planned sorts with that leading column. Automatic broadcast joins are disabled.
    """
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    metrics = Counter()
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open(encoding="utf-8") as log:
        for task_metrics in filter(
            None, (json.loads(line).get("Task Metrics") for line in log)
        ):
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
            metrics["busiest"] = max(
                metrics["busiest"],
                task_metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
    sort_columns = re.findall(
        r'"Sort \[(\w+)#', (folder / log_name).read_text(encoding="utf-8")
    )
    metrics.update(f"sorts by {column}" for column in sort_columns)
