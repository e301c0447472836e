"""Builds a SparkSession tuned for these jobs. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hyperparameter search fits run concurrently in separate scheduler pools and leave checkpoints behind.
    "spark.scheduler.mode": "FAIR",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single feature run generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Share one class loader across sessions so that streaming queries reuse previously compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
)


def _local_mode_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": f"{1536 * cores}m",
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        # Small, well-compressed files would otherwise be read by a single task.
        "spark.sql.files.openCostInBytes": "256k",
    }


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session with ``local_cores`` threads, or use the ``spark-submit`` cluster if it is not set."""
    local_settings = _local_mode_settings(local_cores) if local_cores else {}
    conf = {**_DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    return SparkSession.builder.appName("matchform").config(map=conf).getOrCreate()
