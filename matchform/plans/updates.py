"""Jobs that upsert new scrapes into stored tables. The first run in an output directory creates those tables.

That run also sets the number of ``shards`` per season, which by default is estimated from the size of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.operators.cleaning import clean_log, get_rejected_rows
from matchform.operators.updates import (
    MERGED_LOG_COLUMNS,
    UPDATE_ORDER,
    upsert_updates,
    to_initial_versions,
    build_initial_features,
    log_versions,
    quarantine,
    refresh_features,
)
from matchform.runtime import materialize, run_concurrently
from matchform.sources.stored import (
    StoredTable,
    estimate_shard_count,
    mark_direct_write,
)
from matchform.sources.tables import OutputFolder, read_table


def open_stored_log(
    data_dir: str, out: OutputFolder, shards: int | None = None
) -> StoredTable:
    """Open ``stored_log`` in the output directory, creating it from the cleaned ``match_log`` if it is missing."""
    path = out.table_path("stored_log")
    if existing_table := StoredTable.open(out.spark, path):
        return existing_table
    log, aliases = (
        read_table(out.spark, data_dir, name) for name in ("match_log", "team_aliases")
    )
    shards = shards or estimate_shard_count(log)
    return StoredTable.create(
        to_initial_versions(log_versions(log, aliases, shards)),
        path,
        shards,
        split_by="team",
    )


def _open_stored_features(
    log: StoredTable, prior_ranks: DataFrame, out: OutputFolder
) -> list[StoredTable]:
    """Open ``stored_ranks`` and ``stored_features``, creating both from the stored log if either is missing."""
    ranks_path = out.table_path("stored_ranks")
    features_path = out.table_path("stored_features")
    existing_tables = [
        StoredTable.open(out.spark, path) for path in (ranks_path, features_path)
    ]
    if all(existing_tables):
        return existing_tables
    ranks, model_table = build_initial_features(log, prior_ranks)
    steps = [
        lambda: StoredTable.create(ranks, ranks_path, log.shards),
        lambda: StoredTable.create(
            mark_direct_write(model_table, log.shards), features_path, log.shards
        ),
    ]
    return run_concurrently(out.spark, steps)


def initialize_stored_features(
    data_dir: str, out: OutputFolder, shards: int | None = None
) -> str | None:
    """Create the stored tables in a new output directory and return the path of the initial model table.

    Return None if the stored log or features already exist, since updates may have been applied to them.
    """
    if any(
        StoredTable.open(out.spark, out.table_path(name))
        for name in ("stored_log", "stored_features")
    ):
        return None
    _open_stored_features(
        open_stored_log(data_dir, out, shards),
        read_table(out.spark, data_dir, "prior_ranks"),
        out,
    )
    return out.table_path("stored_features")


def _prepare_upsert(
    data_dir: str, out: OutputFolder, updates_path: str | None, shards: int | None
) -> tuple[StoredTable, DataFrame]:
    """Return the stored log and the latest valid update for each match, quarantining invalid updates."""
    raw_updates = read_table(out.spark, data_dir, "match_updates", updates_path)
    aliases = read_table(out.spark, data_dir, "team_aliases")
    steps = [
        lambda: open_stored_log(data_dir, out, shards),
        lambda: materialize(clean_log(raw_updates, aliases, UPDATE_ORDER)),
        lambda: quarantine(
            get_rejected_rows(raw_updates),
            out.table_path("rejected_updates"),
            estimate_shard_count(raw_updates),
        ),
    ]
    log, updates, _ = run_concurrently(out.spark, steps)
    return log, updates


def upsert_match_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    updates_path: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Upsert new results, corrections and late-arriving matches into ``stored_log``, and return that table.

    Updates are read from ``updates_path`` or ``match_updates``. Invalid rows are quarantined in ``rejected_updates``.
    """
    log, updates = _prepare_upsert(
        data_dir, OutputFolder(spark, output_dir), updates_path, shards
    )
    upsert_updates(log, updates)
    return log.read().select(MERGED_LOG_COLUMNS)


def refresh_match_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    updates_path: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Upsert updates as in ``upsert_match_log``, then incrementally refresh ``stored_features``.

    Updates that another job has already merged into ``stored_log`` are applied to the model table once they are
    passed to this job.
    """
    out = OutputFolder(spark, output_dir)
    prior_ranks = read_table(spark, data_dir, "prior_ranks")
    log, updates = _prepare_upsert(data_dir, out, updates_path, shards)
    ranks, model_table = _open_stored_features(log, prior_ranks, out)
    upsert_updates(log, updates)
    refresh_features(log, ranks, model_table, updates, prior_ranks)
    return model_table.read()
