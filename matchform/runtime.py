"""Runtime utilities for jobs: shared scratch storage, size estimates and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ALL_COMPLETED, FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.sources import files

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark's default minimum file split size.
_MIN_BYTES_PER_TASK = 4 * 1024 * 1024

_scratch_parent: ContextVar[str | None] = ContextVar("scratch_parent", default=None)

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20
_holders = Counter()
_holders_lock = threading.Lock()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors and ensure MLlib has a checkpoint directory.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="matchform-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared scratch directory, deleted when the application or enclosing ``short_lived_scratch`` exits."""
    return files.create_temp_dir(
        spark, _scratch_parent.get() or ensure_shared_dir(spark)
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block, so streams don't accumulate them."""
    with files.temporary_folder(spark, ensure_shared_dir(spark)) as parent:
        token = _scratch_parent.set(parent)
        try:
            yield
        finally:
            _scratch_parent.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads the result.

    Unlike a cache, the copy survives executor loss and gives Spark accurate size statistics for planning joins.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Set a config value until the last thread using it exits. An existing session value is not overridden."""
    ref_key = spark._jsparkSession.sessionUUID(), name
    with _holders_lock:
        is_managed = _holders[ref_key] > 0 or spark.conf.get(name, None) is None
        if is_managed:
            spark.conf.set(name, value)
            _holders[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _holders_lock:
                _holders[ref_key] -= 1
                if not _holders[ref_key]:
                    del _holders[ref_key]
                    spark.conf.unset(name)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers within the block, so each write task keeps one file open per partition.

    Otherwise each task first sorts its rows by partition, spilling several times as much data as it writes.
    """
    return _temporary_conf(spark, _OPEN_FILES_SETTING, OPEN_FILES)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches at about 1 MB within the block, so Python workers don't get thousands of large rows at once."""
    return _temporary_conf(spark, _BATCH_BYTES_SETTING, _BATCH_BYTES)


def create_small_df(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records. Using Arrow means later scans need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    rows = [dict(zip(spark_schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on its input files, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame, multiplier: int = 1) -> bool:
    """Return whether the estimated size of ``rows`` is at most ``multiplier`` times the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= multiplier * threshold


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition ``rows`` across all cores for expensive per-row work if the input is too small for Spark to do so."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(rows) >= parallelism * _MIN_BYTES_PER_TASK:
        return rows
    # Hash the key: after a groupBy on the same key, Spark would drop the repartition and coalesce small partitions.
    return rows.repartition(parallelism, xxhash64(*key_cols))


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = 8,
    pools: str | None = None,
) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle.

    ``actions`` is consumed lazily as threads become free, so it can be a long generator. If ``pools`` is set, each
    thread uses its own scheduler pool with that name prefix and gets an equal share under fair scheduling.
    """
    results, future_to_index = [], {}

    def run_action(action: Callable[[], T]) -> T:
        if pools:
            spark.sparkContext.setLocalProperty(
                "spark.scheduler.pool", threading.current_thread().name
            )
        return action()

    def collect_results(return_when: str) -> None:
        for future in wait(future_to_index, return_when=return_when).done:
            results[future_to_index.pop(future)] = future.result()

    with ThreadPoolExecutor(max_workers, pools or "") as thread_pool:
        for index, action in enumerate(actions):
            results.append(None)
            future_to_index[
                thread_pool.submit(inheritable_thread_target(spark)(run_action), action)
            ] = index
            if len(future_to_index) == max_workers:
                collect_results(FIRST_COMPLETED)
        collect_results(ALL_COMPLETED)
    return results
