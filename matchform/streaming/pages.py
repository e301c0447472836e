"""Streaming fixture extraction from the pages of a running crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from matchform.operators.keyed import latest_per_key
from matchform.operators.page_buckets import FETCH_ORDER
from matchform.operators.page_tables import FIXTURES, table_rows, with_tables
from matchform.runtime import cached
from matchform.sources.stored import StoredTable
from matchform.sources.tables import table_path
from matchform.streaming.arrivals import StreamConfig, is_compaction_due, empty_batch


def _extract_fixtures(pages: DataFrame) -> DataFrame:
    return with_tables(pages, fixtures=FIXTURES).drop("links", "tables")


def _filter_newer_fetches(fetches: DataFrame, table: StoredTable) -> DataFrame:
    """Return each URL's latest fetch with HTML, if new or newer than the stored one. ``replaces`` flags updates."""
    version = struct(*FETCH_ORDER)
    existing = table.read(table.partitions_of(fetches)).select(
        "url", version.alias("stored")
    )
    candidates = latest_per_key(
        fetches.filter(isnotnull("html")), ["url"], FETCH_ORDER
    ).join(existing, "url", "left")
    newer = candidates.filter(isnull("stored") | (version > col("stored")))
    return newer.select(*fetches.columns, isnotnull("stored").alias("replaces"))


def stream_page_fixtures(
    spark: SparkSession,
    output_dir: str,
    *,
    feed: StreamConfig,
    shards: int | None = None,
) -> StreamingQuery:
    """Upsert into ``page_fixtures`` as page files arrive. Use ``fixture_rows`` to get its typed rows.

    The table has one row per URL, including pages without fixtures, so that a late-arriving older fetch is
    detected and never parsed. URLs are hash-partitioned into a fixed number of ``shards``. New pages are appended,
    and a shard is rewritten only when one of its pages is refetched, or during periodic compaction.
    """
    path = table_path(output_dir, "page_fixtures")
    empty = _extract_fixtures(empty_batch(spark, "site_pages")).limit(0)
    shards = shards or feed.shards(spark, "site_pages")
    table = StoredTable.open(spark, path) or StoredTable.create(
        empty, path, shards, period=None, shard_by="url"
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_extract_fixtures(_filter_newer_fetches(batch, table))) as newer:
            affected = table.partitions_of(newer)
            rewrite_shards = (
                affected
                if is_compaction_due(batch_id)
                else table.partitions_of(newer.filter("replaces"))
            )
            append_shards = sorted(set(affected) - set(rewrite_shards))
            upserts = table.within(newer.drop("replaces"), rewrite_shards)
            table.rewrite(
                rewrite_shards,
                lambda stored: stored.join(upserts, "url", "left_anti").unionByName(
                    upserts
                ),
            )
            if append_shards:
                table.append(table.within(newer, append_shards))

    return feed.start(feed.read(spark, "site_pages"), upsert_batch)


def fixture_rows(pages: DataFrame) -> DataFrame:
    """Return the typed fixture rows of ``page_fixtures``, each with the ``fetch_id`` of its page."""
    rows = table_rows(pages, FIXTURES, "fixtures", keep=["url", "fetch_id"])
    return rows.select("url", "row_no", "fetch_id", *FIXTURES.columns)
