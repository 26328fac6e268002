"""SparkSession factory with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One default location name can account for a third of a table, so handling the skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of small cached results, reducing the number of output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming and iterative jobs rerun plans that exceed the default codegen cache size of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # One job owns the session, so its streaming queries can share generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    # Keep streaming state off-heap, since it grows with the number of locations and responses.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the call site of every column costs more than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Without ``local_cores``, master and sizing are left to ``spark-submit``."""
    config = dict(RECOMMENDED_SETTINGS)
    if local_cores is not None:
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Local files are cheap to open, so even small ones are worth splitting across cores.
            "spark.sql.files.openCostInBytes": "256k",
            "spark.ui.showConsoleProgress": "false",
        }
    config.update(settings or {})
    return SparkSession.builder.appName("gaugebook").config(map=config).getOrCreate()
