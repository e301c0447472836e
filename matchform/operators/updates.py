"""Upsert new scrapes into the stored clean log and incrementally refresh the stored model table.

Every step is idempotent, so an interrupted run can be resumed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, when, year

from matchform.columns import (
    CLEAN_LOG_COLUMNS,
    LEAGUE_SEASON,
    MATCH_GROUP,
    MATCH_KEY,
    TEAM_SEASON,
)
from matchform.operators.cleaning import (
    SCRAPE_ORDER,
    split_possible_duplicates,
    get_valid_rows,
)
from matchform.operators.features import (
    build_season_features,
    select_model_rows,
    get_paired_teams,
)
from matchform.operators.keyed import semi_join, latest_per_key, anti_join
from matchform.operators.packing import partition_by_season_packed
from matchform.operators.ranks import alphabetical_ranks
from matchform.operators.seasons import SeasonPartitions, split_large_seasons
from matchform.runtime import materialize
from matchform.sources.stored import (
    StoredTable,
    VersionedRows,
    max_direct_write_tasks,
    mark_direct_write,
)

# The latest scrape takes precedence. Original log rows have a null update_id, so ties resolve to the update.
UPDATE_ORDER = ("scraped_at", "update_id")

MERGED_LOG_COLUMNS = [*CLEAN_LOG_COLUMNS, "origin", "update_id"]


def match_versions(
    valid_seasons: SeasonPartitions, order_by: Sequence[str]
) -> VersionedRows:
    """Wrap valid rows so that they are deduplicated by match on write.

    Only large seasons can contain many duplicates, so those are deduplicated up front.
    """
    reduced = valid_seasons.map(
        lambda df: df, if_large=lambda df: latest_per_key(df, MATCH_GROUP, order_by)
    )
    return VersionedRows(reduced.rows(), MATCH_GROUP, order_by, valid_seasons.tasks)


def log_versions(log: DataFrame, aliases: DataFrame, shards: int) -> VersionedRows:
    """Return the ``match_versions`` of a raw log scan.

    If a direct write is possible, only potential duplicates are shuffled.
    """
    write_tasks = max_direct_write_tasks(log, shards)
    if not write_tasks:
        return match_versions(
            split_large_seasons(log).map(lambda df: get_valid_rows(df, aliases)),
            SCRAPE_ORDER,
        )
    possible_duplicates, unique_rows = split_possible_duplicates(log, aliases)
    return replace(
        match_versions(split_large_seasons(possible_duplicates), SCRAPE_ORDER),
        single=unique_rows.coalesce(write_tasks),
    )


def to_initial_versions(log: VersionedRows) -> VersionedRows:
    """Project the log onto the schema used for storage and merging."""
    null_update_id = lit(None).cast("bigint").alias("update_id")
    columns = [
        *CLEAN_LOG_COLUMNS,
        "scraped_at",
        null_update_id,
        lit("kept").alias("origin"),
        "log_id",
    ]
    unique_rows = None if log.single is None else log.single.select(columns)
    return replace(
        log, rows=log.rows.select(columns), single=unique_rows, unstored=["log_id"]
    )


def merge_versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version of each match. ``origin`` is relative to the original log, before any updates."""
    versions = existing.unionByName(updates.withColumn("origin", lit("inserted")))
    in_original_log = bool_or(col("origin") != "inserted").alias("_original")
    origin = (
        when(isnull("update_id"), "kept")
        .when(col("_original"), "updated")
        .otherwise("inserted")
    )
    merged = latest_per_key(versions, MATCH_GROUP, UPDATE_ORDER, in_original_log)
    return merged.withColumn("origin", origin).drop("_original")


def upsert_updates(log: StoredTable, updates: DataFrame) -> None:
    """Upsert valid updates into the stored log, rewriting only the affected partitions."""
    log.rewrite(
        log.partitions_of(updates),
        lambda existing: merge_versions(existing, updates),
        updates.select(MATCH_KEY),
    )


def quarantine(rejected: DataFrame, path: str, shards: int) -> None:
    """Append rejected updates to the table at ``path``, deduplicating redeliveries by ``update_id``.

    Duplicates of an update share a scrape month, so only the ids in those months' partitions are read.
    """
    month = coalesce(year("scraped_at") * 100 + F.month("scraped_at"), lit(0))
    deduplicated = rejected.dropDuplicates(["update_id"]).withColumn("month", month)
    table = StoredTable.open(deduplicated.sparkSession, path)
    if table is None:
        StoredTable.create(deduplicated, path, shards, "month")
        return
    if partitions := table.partitions_of(deduplicated):
        table.append(
            deduplicated.join(table.read(partitions), "update_id", "left_anti")
        )


def build_initial_features(
    log: StoredTable, prior_ranks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build and materialize the ranks and the model table from the full stored log."""
    seasons = partition_by_season_packed(log.read())
    ranks = materialize(
        alphabetical_ranks(materialize(get_paired_teams(seasons)), prior_ranks)
    )
    return ranks, materialize(select_model_rows(build_season_features(seasons), ranks))


def refresh_features(
    log: StoredTable,
    ranks: StoredTable,
    model_table: StoredTable,
    updates: DataFrame,
    prior_ranks: DataFrame,
) -> None:
    """Incrementally refresh the stored model table after ``updates`` have been upserted into the log.

    Form and streaks are recomputed only for league seasons where an update is the latest version of a match. Other
    seasons of those leagues can be affected only through team ranks, so only their rank features are updated.
    Ranks are written last so that a rerun after an interruption can still detect which ones changed.
    """
    applied_updates = log.matching(updates.select(*MATCH_KEY, "update_id"))
    updated_seasons = materialize(applied_updates.select(LEAGUE_SEASON).distinct())
    seasons = partition_by_season_packed(log.matching(updated_seasons))

    old_ranks = semi_join(ranks.read(), updated_seasons.select("comp"))
    teams = (
        anti_join(old_ranks, updated_seasons)
        .select(TEAM_SEASON)
        .union(get_paired_teams(seasons))
    )
    new_ranks = materialize(alphabetical_ranks(materialize(teams), prior_ranks))
    reranked_seasons = new_ranks.join(old_ranks, new_ranks.columns, "left_anti").select(
        LEAGUE_SEASON
    )
    affected_seasons = materialize(reranked_seasons.union(updated_seasons).distinct())

    rows_to_rerank = model_table.matching(
        affected_seasons.join(updated_seasons, LEAGUE_SEASON, "left_anti")
    )
    refreshed_rows = select_model_rows(
        build_season_features(seasons), new_ranks
    ).unionByName(select_model_rows(rows_to_rerank, new_ranks))
    model_table.replace(
        affected_seasons,
        mark_direct_write(materialize(refreshed_rows), model_table.shards),
    )
    ranks.replace(affected_seasons, semi_join(new_ranks, affected_seasons))
