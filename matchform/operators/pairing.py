"""Pair the two rows of a fixture. A mirror row has the same league, season and date, with team and opponent swapped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from matchform.columns import LEAGUE_SEASON, MATCH_GROUP, MATCH_KEY
from matchform.functions.outcomes import is_home


def with_mirror(clean: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``mirror`` struct with ``columns`` from the opponent's row, or null if there is no mirror row.

    The clean log has at most two rows per date and team pair, so a window pairs them in one shuffle. A self-join
    would compute its input twice. A row whose team equals its opponent is its own mirror.
    """
    team_pair = [least("team", "opponent"), greatest("team", "opponent")]
    fixture_window = Window.partitionBy(
        team_pair[0], "match_date", team_pair[1], *LEAGUE_SEASON
    ).orderBy("team")
    opponent_row = coalesce(
        lag("_own").over(fixture_window), lead("_own").over(fixture_window)
    )
    mirror = when(col("team") == col("opponent"), col("_own")).otherwise(opponent_row)
    other_cols = [name for name in clean.columns if name not in columns]
    return clean.select(*other_cols, struct(*columns).alias("_own")).select(
        *other_cols, "_own.*", mirror.alias("mirror")
    )


def filter_mirrored_rows(clean: DataFrame) -> DataFrame:
    """Return the rows that have a mirror row."""
    paired = with_mirror(clean.withColumn("_present", lit(True)), ["_present"])
    return paired.filter(isnotnull("mirror")).select(clean.columns)


def with_named_flag(clean: DataFrame) -> DataFrame:
    """Add ``named``, true if the team appears as an opponent in any row with the same league, season and date."""
    opponent_keys = (
        clean.withColumn("team", col("opponent")).select(MATCH_GROUP).distinct()
    )
    flagged = clean.join(
        opponent_keys.withColumn("named", lit(True)), MATCH_GROUP, "left"
    )
    return flagged.select(*clean.columns, isnotnull("named").alias("named"))


def with_named_flag_by_day(clean: DataFrame) -> DataFrame:
    """Shuffle-free variant of ``with_named_flag`` for co-located seasons, which have few rows per match date."""
    opponents = collect_set("opponent").over(
        Window.partitionBy("match_date", *LEAGUE_SEASON)
    )
    return clean.withColumn("named", array_contains(opponents, col("team")))


def home_pairs(clean: DataFrame, own: Sequence[str], both: Sequence[str]) -> DataFrame:
    """Return paired home rows with their ``own`` and ``both`` columns, plus the opponent's ``both`` as ``opp_*``."""
    paired = with_mirror(clean, both).filter(is_home() & isnotnull("mirror"))
    opponent_cols = [col("mirror")[name].alias(f"opp_{name}") for name in both]
    return paired.select(*MATCH_KEY, "opponent", *own, *both, *opponent_cols)
