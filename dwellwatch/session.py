"""Recommended Spark configuration for these jobs. None of the settings affect results."""

from pyspark.sql import SparkSession

# Target number of rows per task for stages that sort or fan out rows.
TASK_ROWS_SETTING = "spark.dwellwatch.taskRows"
_TASK_ROWS = 1_000_000

_RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split join partitions skewed by a very large home, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, TIMESTAMP_MICROS has column statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming queries reuse the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Streams list dozens of directories several times per micro-batch; a parallel listing job costs more than it saves.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str = "dwellwatch") -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving the master and resource sizing to the caller."""
    return SparkSession.builder.appName(app_name).config(map=_RECOMMENDED_CONFIG)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Estimate the task count for a stage that buffers or sorts `n_rows` rows, keeping rows per task bounded."""
    return max(
        get_parallelism(spark),
        -(-n_rows // int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))),
    )
