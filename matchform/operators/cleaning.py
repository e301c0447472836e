"""Parse and deduplicate the scraped log to one row per team and match, with a reason for every dropped row."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    struct,
    weekday,
    when,
    xxhash64,
)

from matchform.columns import (
    CLEAN_LOG_COLUMNS,
    MATCH_GROUP,
    MATCH_KEY,
    MATCH_STAT_COLUMNS,
    TEAM_SEASON,
)
from matchform.functions.numbers import all_not_null, finite, nan_to_null
from matchform.functions.parsing import (
    parse_iso_date,
    parse_kickoff_hour,
    parse_round_number,
)
from matchform.operators.keyed import (
    latest_per_key,
    lookup_join,
    sieve,
    with_bloom_filter_flag,
)
from matchform.operators.seasons import SeasonPartitions, split_large_seasons
from matchform.runtime import is_broadcastable, materialize

# Deduplication keeps the latest scrape of a match, breaking ties by the last appended row.
SCRAPE_ORDER = ("scraped_at", "log_id")

# A club has one alias and hundreds of rows, so aliases are worth broadcasting at several times the usual threshold.
_ALIAS_BROADCAST_MULTIPLIER = 4


class DataQualityError(ValueError):
    """Raised in strict mode for input that the job would otherwise drop."""


def raise_if_not_empty(df: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with an example row if ``df`` is not empty."""
    example = df.first()
    if example is not None:
        raise DataQualityError(f"{message}, for example {example.asDict()}")


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    return df.withColumns(
        {name: nan_to_null(col(name)) for name, dtype in df.dtypes if dtype == "double"}
    )


def resolve_aliases(
    df: DataFrame, aliases: DataFrame, column: str, id_columns: Sequence[str]
) -> DataFrame:
    """Replace each name in ``column`` with its short name, non-recursively. Names without an alias are unchanged."""
    lookup = aliases.select(
        col("long_name").alias(column), col("short_name").alias("_short_name")
    )
    if is_broadcastable(lookup, _ALIAS_BROADCAST_MULTIPLIER):
        joined = df.join(broadcast(lookup), column, "left")
    else:
        joined = lookup_join(df, lookup, [column], id_columns)
    return joined.withColumn(column, coalesce("_short_name", column)).select(df.columns)


def _with_parsed(log: DataFrame) -> DataFrame:
    """Add the ``parsed`` struct and a rejection ``reason``, which is null for valid rows."""
    parsed = struct(
        parse_iso_date(col("match_date")).alias("match_date"),
        parse_round_number(col("round_label")).alias("round_no"),
        parse_kickoff_hour(col("kickoff")).alias("kickoff_hour"),
    )
    reason = (
        when(isnull("comp") | isnull("season") | isnull("team"), "missing_key")
        .when(isnull("parsed.match_date"), "bad_date")
        .when(isnull("parsed.round_no"), "bad_round")
        .when(isnull("parsed.kickoff_hour"), "bad_kickoff")
        .when(isnull("opponent"), "no_opponent")
    )
    # explode blocks predicate pushdown, so each regex is evaluated once rather than again in the filter.
    return log.withColumn("parsed", explode(array(parsed))).withColumn("reason", reason)


def _typed_rows(log: DataFrame, precedence: Sequence[str]) -> DataFrame:
    typed: dict[str, Column] = {
        name: col("parsed")[name] for name in ("match_date", "round_no", "kickoff_hour")
    }
    typed["day_code"] = weekday("parsed.match_date")
    typed.update(
        {
            name: finite(col(name))
            for name, dtype in log.dtypes
            if name in MATCH_STAT_COLUMNS and dtype == "double"
        }
    )
    valid = _with_parsed(log).filter(isnull("reason"))
    columns = [
        typed[name].alias(name) if name in typed else name
        for name in (*CLEAN_LOG_COLUMNS, *precedence)
    ]
    # Keys are already non-null. The explicit filter stops later joins from adding null checks to only one branch
    # of the plan, which would prevent Spark from reusing the scan and shuffle across branches.
    return valid.select(columns).filter(all_not_null(MATCH_KEY))


def get_valid_rows(
    log: DataFrame, aliases: DataFrame, precedence: Sequence[str] = SCRAPE_ORDER
) -> DataFrame:
    """Return the valid rows, typed and with team aliases resolved. The result may still contain duplicates."""
    return _typed_rows(resolve_aliases(log, aliases, "team", precedence), precedence)


def split_possible_duplicates(
    log: DataFrame, aliases: DataFrame, precedence: Sequence[str] = SCRAPE_ORDER
) -> tuple[DataFrame, DataFrame]:
    """Split the rows of ``get_valid_rows`` into possible duplicates (materialized) and rows known to be unique.

    Only key hashes are shuffled. A valid date has a single string representation, so it can be hashed unparsed.
    """
    resolved = resolve_aliases(log, aliases, "team", precedence)
    if not is_broadcastable(aliases, _ALIAS_BROADCAST_MULTIPLIER):
        resolved = materialize(resolved)
    hashed = resolved.withColumn("_match", xxhash64(*MATCH_KEY))
    duplicate_hashes = materialize(
        hashed.groupBy("_match").count().filter("count > 1").select("_match")
    )
    possible_duplicates, unique = sieve(hashed, duplicate_hashes)
    return materialize(_typed_rows(possible_duplicates, precedence)), _typed_rows(
        unique, precedence
    )


def clean_log(
    log: DataFrame,
    aliases: DataFrame,
    precedence: Sequence[str] = SCRAPE_ORDER,
    columns: Sequence[str] = CLEAN_LOG_COLUMNS,
) -> DataFrame:
    """Return the latest valid row per team and match, as determined by the ``precedence`` columns.

    Only the key, the ``precedence`` columns and the given ``columns`` are read and shuffled.
    """
    selected_columns = list(dict.fromkeys([*MATCH_KEY, *columns, *precedence]))
    return latest_per_key(
        get_valid_rows(log, aliases, precedence).select(selected_columns),
        MATCH_GROUP,
        precedence,
    )


def get_rejected_rows(log: DataFrame) -> DataFrame:
    """Return the invalid rows with all their original values and a rejection ``reason``."""
    return _with_parsed(log).filter(isnotnull("reason")).drop("parsed")


def _get_drop_reasons(
    log: DataFrame, aliases: DataFrame, precedence: Sequence[str], clean: DataFrame
) -> DataFrame:
    """Return dropped rows with a reason. ``clean`` must have the key, the ``precedence`` columns and ``n_versions``."""
    join_key = ["comp", "season", "_team", "_date"]
    version = struct(*precedence)
    latest_versions = clean.filter(col("n_versions") > 1).select(
        *MATCH_KEY, version, "n_versions"
    )
    resolved = resolve_aliases(
        log.withColumn("_team", col("team")), aliases, "_team", precedence
    )
    df = _with_parsed(resolved).withColumn(
        "_date", when(isnull("reason"), col("parsed.match_date"))
    )
    latest_versions = materialize(latest_versions.toDF(*join_key, "_kept", "_versions"))
    if not is_broadcastable(latest_versions):
        # Most rows are valid and unique, so prefilter with a Bloom filter to avoid shuffling them.
        flagged = with_bloom_filter_flag(
            df, latest_versions.select(join_key), "_contested"
        )
        df = materialize(
            flagged.filter(isnotnull("reason") | col("_contested")).drop(
                "parsed", "_contested"
            )
        )
    annotated = lookup_join(df, latest_versions, join_key, precedence).withColumn(
        "reason", coalesce("reason", when(version < col("_kept"), "superseded"))
    )
    kept_columns = [col("_kept")[name].alias(f"kept_{name}") for name in precedence]
    return annotated.filter(isnotnull("reason")).select(
        *log.columns, "reason", *kept_columns
    )


def _deduplicate_with_counts(valid: DataFrame, precedence: Sequence[str]) -> DataFrame:
    return latest_per_key(
        valid, MATCH_GROUP, precedence, count("*").alias("n_versions")
    )


def clean_seasons(
    log: DataFrame,
    aliases: DataFrame,
    precedence: Sequence[str] = SCRAPE_ORDER,
    columns: Sequence[str] = CLEAN_LOG_COLUMNS,
) -> SeasonPartitions:
    """Return the ``clean_log`` rows with ``n_versions``, partitioned by season so later steps reuse the shuffle."""
    selected_columns = list(dict.fromkeys([*MATCH_KEY, *columns, *precedence]))
    valid = split_large_seasons(log).map(
        lambda df: get_valid_rows(df, aliases, precedence).select(selected_columns)
    )
    return valid.gather().map(lambda df: _deduplicate_with_counts(df, precedence))


def dropped_rows(
    log: DataFrame, aliases: DataFrame, precedence: Sequence[str] = SCRAPE_ORDER
) -> DataFrame:
    """Return every row that ``clean_log`` drops, with all its original values and a ``reason``.

    For a superseded row, ``kept_<column>`` holds the ``precedence`` columns of the retained row. Together these
    columns must uniquely identify a row.
    """
    return _get_drop_reasons(
        log,
        aliases,
        precedence,
        clean_seasons(log, aliases, precedence, columns=()).rows(),
    )


@dataclass(frozen=True)
class CleanedLog:
    """A raw log and its materialized ``clean`` rows, where ``n_versions`` is each key's count before deduplication."""

    log: DataFrame
    aliases: DataFrame
    precedence: Sequence[str]
    clean: DataFrame

    def dropped_rows(self) -> DataFrame:
        """Return the same rows as the module-level ``dropped_rows``, with only one additional scan of the log."""
        return _get_drop_reasons(self.log, self.aliases, self.precedence, self.clean)


def materialize_clean_log(
    log: DataFrame,
    aliases: DataFrame,
    precedence: Sequence[str] = SCRAPE_ORDER,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> CleanedLog:
    """Clean the log in one scan and persist it with ``store``, for jobs that need both clean and dropped rows."""
    clean = store(
        _deduplicate_with_counts(get_valid_rows(log, aliases, precedence), precedence)
    )
    return CleanedLog(log, aliases, precedence, clean)


def distinct_team_seasons(df: DataFrame) -> DataFrame:
    """Return the distinct teams in each league season."""
    return df.select(*TEAM_SEASON).distinct()
