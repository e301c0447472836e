"""Streaming queries over prediction requests, using a model snapshot loaded at start-up.

A request may be redelivered at any time, so seen request ids are kept in streaming state indefinitely.
Each micro-batch is cached so that the state is updated only once, however often the batch is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64, year
from pyspark.sql.streaming import StreamingQuery

from matchform.models.answers import answer_requests
from matchform.models.store import load_snapshot
from matchform.operators.requests import (
    FIXTURE_ID_COLUMNS,
    validate_fields,
    deduplicate_requests,
    hourly_counts,
    with_fixture,
)
from matchform.plans.inputs import load_fixture_index
from matchform.runtime import cached, short_lived_scratch, shuffle_partitions
from matchform.sources.stored import StoredTable
from matchform.sources.tables import table_path
from matchform.streaming.arrivals import StreamConfig, append_batch, empty_batch

SALTS_PER_TASK = 4


def with_salt(df: DataFrame) -> DataFrame:
    """Add the salt column ``lane``, hashed from the file path and row index so it is stable across task retries."""
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    return df.withColumn(
        "lane",
        pmod(row_hash, lit(SALTS_PER_TASK * shuffle_partitions(df.sparkSession))),
    )


def deduplicate_request_stream(requests: DataFrame) -> DataFrame:
    """Deduplicate a file stream of requests, regardless of how often or how late they are redelivered.

    Streaming deduplication has no map-side aggregation, so all duplicates of a request would go to one task.
    To avoid this skew, deduplicate on a salted key first: that task then gets at most one copy per salt value
    over the lifetime of the stream.
    """
    return deduplicate_requests(
        with_salt(requests).dropDuplicates(["request_id", "lane"]).drop("lane")
    )


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    feed: StreamConfig,
    model_path: str,
    features_path: str | None = None,
) -> StreamingQuery:
    """Score each distinct request as it arrives and append the results to ``answer_batches``."""
    index = load_fixture_index(spark, data_dir, features_path)
    model = None if index.isEmpty() else load_snapshot(spark, model_path)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), short_lived_scratch(spark):
            append_batch(
                answer_requests(batch, index, model),
                table_path(output_dir, "answer_batches"),
                batch_id,
            )

    return feed.start(
        deduplicate_request_stream(feed.read(spark, "predict_requests")), score_batch
    )


def _merge_counts_idempotently(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a batch's counts to the stored totals, skipping rows that ``last_batch`` marks as already merged."""
    keys = ["month", "hour_start", "status"]
    unmerged = counts.join(stored, [*keys, "last_batch"], "left_anti")
    aggregations = [
        F.sum("n_requests").alias("n_requests"),
        F.max("last_batch").alias("last_batch"),
    ]
    return stored.unionByName(unmerged).groupBy(keys).agg(*aggregations)


def stream_request_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    feed: StreamConfig,
    features_path: str | None = None,
) -> StreamingQuery:
    """Maintain ``request_counts`` by clock hour and status. Late requests count towards their event-time hour."""
    index = load_fixture_index(spark, data_dir, features_path, FIXTURE_ID_COLUMNS)

    def count_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        counts = hourly_counts(with_fixture(validate_fields(batch), index))
        month = year("hour_start") * 100 + F.month("hour_start")
        return counts.withColumns(
            {"month": month, "last_batch": lit(batch_id).cast("bigint")}
        )

    path = table_path(output_dir, "request_counts")
    empty = count_batch(empty_batch(spark, "predict_requests"), 0)
    table = StoredTable.open(spark, path) or StoredTable.create(
        empty, path, 1, "month", "status"
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(count_batch(batch, batch_id)) as counts:
            table.rewrite(
                table.partitions_of(counts),
                lambda stored: _merge_counts_idempotently(stored, counts),
            )

    return feed.start(
        deduplicate_request_stream(feed.read(spark, "predict_requests")), merge_batch
    )
