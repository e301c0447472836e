"""Utilities for streaming file sources and processing micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchform.runtime import create_small_df
from matchform.sources.schemas import SCHEMAS
from matchform.sources.stored import estimate_shard_count

# How often to compact the partitions a batch appends to, dropping superseded versions and merging small files.
BATCHES_PER_COMPACTION = 20

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamConfig:
    """Source directory, checkpoint location, rate limit and trigger interval for a Parquet file stream.

    Without an ``interval`` such as ``30 seconds``, the stream processes all available files and then stops.
    """

    source_dir: str
    progress_dir: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a streaming DataFrame over the source files, with the declared schema of ``table``."""
        reader = spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark ignores files more than a week older than the latest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(self.source_dir)

    def shards(self, spark: SparkSession, table: str) -> int:
        """Estimate a shard count from the files currently in the source directory."""
        return estimate_shard_count(
            spark.read.schema(SCHEMAS[table]).parquet(self.source_dir)
        )

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch. It must be idempotent: a restart replays the unfinished batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.progress_dir
        )
        conf = stream_df.sparkSession.conf
        if conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return writer.trigger(**trigger).start()
        # State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.trigger(**trigger).start()
        finally:
            conf.unset(_STATE_STORE_PROVIDER_KEY)


def is_compaction_due(batch_id: int) -> bool:
    """Return whether this batch should compact its target partitions rather than only append to them."""
    return (batch_id + 1) % BATCHES_PER_COMPACTION == 0


def empty_batch(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the schema of ``table``, used to derive a stream's output schemas."""
    return create_small_df(spark, [], SCHEMAS[table])


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to its own partition of the table at ``path``, so that replaying it is idempotent."""
    batch_df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
