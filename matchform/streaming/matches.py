"""Streaming jobs for scraped match rows.

Corrections can arrive arbitrarily late, so no watermark could safely evict rows from streaming state. Matches are
stored in a partitioned table instead, and each micro-batch recomputes only the affected keys. The number of
``shards`` per season is fixed on the first run and defaults to an estimate based on the existing data size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchform.columns import LEAGUE_SEASON, MATCH_GROUP, TEAM_SEASON
from matchform.operators.cleaning import SCRAPE_ORDER, get_rejected_rows, get_valid_rows
from matchform.operators.form import current_form
from matchform.operators.keyed import semi_join, latest_per_key, sieve
from matchform.operators.pairing import home_pairs
from matchform.operators.seasons import partition_by_season, split_large_seasons
from matchform.operators.updates import (
    UPDATE_ORDER,
    upsert_updates,
    match_versions,
    quarantine,
)
from matchform.plans.updates import open_stored_log
from matchform.runtime import cached, materialize, run_concurrently, short_lived_scratch
from matchform.sources.stored import StoredTable
from matchform.sources.tables import OutputFolder, read_table, table_path
from matchform.streaming.arrivals import StreamConfig, is_compaction_due, empty_batch


def stream_match_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    feed: StreamConfig,
    shards: int | None = None,
) -> StreamingQuery:
    """Upsert incoming update files into ``stored_log`` and quarantine invalid updates in ``rejected_updates``."""
    output = OutputFolder(spark, output_dir)
    log_table = open_stored_log(data_dir, output, shards)
    aliases_df = read_table(spark, data_dir, "team_aliases")
    quarantine_shards = feed.shards(spark, "match_updates")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        actions = [
            lambda: upsert_updates(
                log_table, get_valid_rows(batch_df, aliases_df, UPDATE_ORDER)
            ),
            lambda: quarantine(
                get_rejected_rows(batch_df),
                output.table_path("rejected_updates"),
                quarantine_shards,
            ),
        ]
        run_concurrently(batch_df.sparkSession, actions)

    return feed.start(feed.read(spark, "match_updates"), upsert_batch)


@dataclass(frozen=True)
class _MaterializedView:
    """An incrementally maintained table derived from a stream's valid rows.

    ``derive`` must process each ``scope`` key independently, so that unaffected keys need no recomputation.
    """

    name: str
    source: str
    precedence: Sequence[str]
    scope: list[str]
    derive: Callable[[DataFrame], DataFrame]

    def newest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, MATCH_GROUP, self.precedence)


_TEAM_FORM_VIEW = _MaterializedView(
    "team_form", "match_log", SCRAPE_ORDER, TEAM_SEASON, current_form
)

# A correction can change a row's opponent, so pairs are recomputed for the entire match date.
_FIXTURE_PAIRS_VIEW = _MaterializedView(
    "fixture_pairs",
    "match_updates",
    UPDATE_ORDER,
    [*LEAGUE_SEASON, "match_date"],
    partial(
        home_pairs, own=["match_result", "gf", "ga"], both=["sh", "sot", "update_id"]
    ),
)


def _maintain_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    feed: StreamConfig,
    shards: int | None,
    view: _MaterializedView,
) -> StreamingQuery:
    """Append each batch to ``<name>_versions``, then recompute the affected keys from their latest versions."""
    aliases_df = read_table(spark, data_dir, "team_aliases")
    empty_df = get_valid_rows(
        empty_batch(spark, view.source), aliases_df, view.precedence
    )
    versions_path = table_path(output_dir, f"{view.name}_versions")
    view_path = table_path(output_dir, view.name)
    layout = {
        "shards": shards or feed.shards(spark, view.source),
        "split_by": view.scope[-1],
    }
    versions_table = StoredTable.open(spark, versions_path) or StoredTable.create(
        empty_df, versions_path, **layout
    )
    view_table = StoredTable.open(spark, view_path) or StoredTable.create(
        view.derive(empty_df), view_path, **layout
    )

    def refresh_view(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            get_valid_rows(batch_df, aliases_df, view.precedence)
        ) as valid_df, short_lived_scratch(spark):
            affected_keys_df = materialize(valid_df.select(view.scope).distinct())
            partitions = versions_table.partitions_of(affected_keys_df)
            versions_table.append(
                match_versions(split_large_seasons(valid_df), view.precedence)
            )
            if is_compaction_due(batch_id):
                versions_table.rewrite(partitions, view.newest)
            candidates_df, _ = sieve(versions_table.read(partitions), affected_keys_df)
            recomputed_df = materialize(
                partition_by_season(candidates_df)
                .map(view.newest)
                .map(view.derive)
                .rows()
            )
            view_table.replace(
                affected_keys_df, semi_join(recomputed_df, affected_keys_df)
            )

    return feed.start(feed.read(spark, view.source), refresh_view)


def stream_team_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    feed: StreamConfig,
    shards: int | None = None,
) -> StreamingQuery:
    """Update ``team_form`` (each team's form and unbeaten streak before its next match) as log files arrive."""
    return _maintain_view(spark, data_dir, output_dir, feed, shards, _TEAM_FORM_VIEW)


def stream_fixture_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    feed: StreamConfig,
    shards: int | None = None,
) -> StreamingQuery:
    """Update ``fixture_pairs`` as each fixture's home and away rows arrive separately in update files."""
    return _maintain_view(
        spark, data_dir, output_dir, feed, shards, _FIXTURE_PAIRS_VIEW
    )
