"""SparkSession setup and configuration tuned for this project's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A release generates more classes than the default codegen cache holds, and streams reuse them in each micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Additional startup settings for local mode.
LOCAL_SETTINGS = {
    # With all tasks sharing one large heap, Spark would zero a 64 MB memory page for every sort, however small.
    "spark.buffer.pageSize": "2m",
    # Even a few megabytes of compressed JSON benefit from being read in parallel.
    "spark.sql.files.openCostInBytes": "512k",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # One source can hold a third of the rows, so splitting its skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can hold a whole page or file, so the default of 4096 rows per batch uses too much memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Unlike legacy INT96, this encoding has the statistics needed for predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Cluster-only defaults. RocksDB keeps streaming state from being limited by the executor heap size.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").startswith("local")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("tallyroll").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    local_shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    defaults = DEFAULT_SETTINGS | (
        local_shuffle_settings if is_local(spark) else CLUSTER_SETTINGS
    )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
