"""Spark session configuration required by the jobs."""

from pyspark.sql import SparkSession

# Defaults for any session that runs the jobs.
JOB_SETTINGS = {
    # Accept JSON objects with duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions aggressively, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Streaming state has one row per job or message, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Only for sessions this library creates: these settings are fixed at startup or would affect other code's output.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prevent long-running streams from accumulating checkpointed results from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A cycle generates far more classes than the default 100-entry cache holds, so each cycle would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream runs in its own session. A shared class loader lets them reuse the compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` to the session without overriding explicitly set values."""
    settings = dict(JOB_SETTINGS)
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("jobflow").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
