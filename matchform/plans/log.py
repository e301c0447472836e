"""Jobs that write, clean and sort the match log. If set, ``log_path`` overrides the ``match_log`` input."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchform.columns import CLEAN_LOG_COLUMNS, MATCH_KEY, TEAM_SEASON
from matchform.operators.cleaning import (
    dropped_rows,
    raise_if_not_empty,
    materialize_clean_log,
    get_rejected_rows,
    without_nan,
)
from matchform.operators.ordering import with_category_code, with_dense_index
from matchform.plans.inputs import load_clean_log
from matchform.runtime import materialize
from matchform.sources import log_files
from matchform.sources.tables import OutputFolder, check_schema, read_table


def write_match_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    log_path: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Write the raw log partitioned by season, replacing NaN with null, and return the stored table.

    Only partitions present in the input are overwritten, limited to ``season`` if it is set.
    """
    check_schema(spark, data_dir, "match_log", log_path)
    log = without_nan(read_table(spark, data_dir, "match_log", log_path))
    path = OutputFolder(spark, output_dir).table_path("match_log_by_season")
    log_files.write_seasons(
        log if season is None else log.filter(col("season") == season), path
    )
    return log_files.read_seasons(spark, path)


def match_log_csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    log_path: str | None = None,
) -> DataFrame:
    """Export the raw log as CSV files for spreadsheet users, then read them back and return the result."""
    path = OutputFolder(spark, output_dir).path("match_log.csv")
    log_files.write_csv(
        without_nan(read_table(spark, data_dir, "match_log", log_path)), path
    )
    return log_files.read_csv(spark, path)


def match_log_preview(
    spark: SparkSession, data_dir: str, *, rows: int = 5
) -> DataFrame:
    """Return the first rows of the raw log in insertion order."""
    columns = [
        "log_id",
        *TEAM_SEASON,
        "opponent",
        "match_date",
        "round_label",
        "venue",
        "match_result",
        "gf",
        "ga",
    ]
    return (
        read_table(spark, data_dir, "match_log")
        .select(columns)
        .orderBy("log_id")
        .limit(rows)
    )


def clean_match_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    log_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the log, normalize team names and deduplicate to one row per team and match.

    Writes the result to ``clean_log`` and all dropped rows to ``rejected_rows``. With ``strict``, an invalid row
    fails the job before anything is written; a duplicate superseded by a later scrape does not.
    """
    log = read_table(spark, data_dir, "match_log", log_path)
    aliases = read_table(spark, data_dir, "team_aliases")
    if strict:
        raise_if_not_empty(get_rejected_rows(log), "The match log has unreadable rows")
    out = OutputFolder(spark, output_dir)
    cleaning_result = materialize_clean_log(
        log, aliases, store=partial(out.write, "clean_log")
    )
    out.write("rejected_rows", cleaning_result.dropped_rows())
    return cleaning_result.clean.select(*CLEAN_LOG_COLUMNS, "log_id")


def match_log_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rejection reason for each row dropped by cleaning. Writes the full rows to ``rejected_rows``."""
    dropped = dropped_rows(
        read_table(spark, data_dir, "match_log"),
        read_table(spark, data_dir, "team_aliases"),
    )
    rejected_rows = OutputFolder(spark, output_dir).write("rejected_rows", dropped)
    return rejected_rows.select("log_id", *TEAM_SEASON, "reason", "kept_log_id")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each clean row's venue and opponent as dense integer codes in sorted order, with -1 for null."""
    df = materialize(
        load_clean_log(spark, data_dir, ["venue", "opponent"]).select(
            *MATCH_KEY, "venue", "opponent"
        )
    )
    encoded = with_category_code(df, "venue", "venue_code", MATCH_KEY)
    encoded = with_category_code(encoded, "opponent", "opp_code", MATCH_KEY, among=df)
    return encoded.select(*df.columns, "venue_code", "opp_code")


def ordered_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean row a global index, ordered by team, season, date and league."""
    df = load_clean_log(spark, data_dir, ["log_id"]).select(*MATCH_KEY, "log_id")
    return with_dense_index(df, ["team", "season", "match_date", "comp"], "row_index")
