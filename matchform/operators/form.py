"""Rolling averages (form) and unbeaten streaks over each team's previous matches.

All windows run over the clean log, which has one row per team and day. Window partition size is therefore bounded
by the number of days, regardless of duplicate scrapes or league size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from matchform.columns import MATCH_KEY, MATCH_STAT_COLUMNS, TEAM_SEASON
from matchform.functions.outcomes import is_played, is_unbeaten

FORM_COLUMNS = [f"{stat}_form" for stat in MATCH_STAT_COLUMNS]


@dataclass(frozen=True)
class FormRule:
    """Rolling window settings: size in matches, minimum non-null values, and whether it spans seasons."""

    matches: int = 5
    min_values: int = 1
    across_seasons: bool = False


FORM_VARIANTS = {
    "last3": FormRule(matches=3),
    "last10": FormRule(matches=10, min_values=3),
    "last5_carried": FormRule(across_seasons=True),
}


def _team_season_window() -> WindowSpec:
    return Window.partitionBy("team", "comp", "season").orderBy("match_date")


def _form_columns(
    rule: FormRule, stats: Sequence[str] = MATCH_STAT_COLUMNS
) -> dict[str, Column]:
    cross_season_window = Window.partitionBy("team", "comp").orderBy(
        "season", "match_date"
    )
    window = (
        cross_season_window if rule.across_seasons else _team_season_window()
    ).rowsBetween(-rule.matches, -1)

    def rolling_mean(stat: str) -> Column:
        value = avg(stat).over(window)
        return (
            value
            if rule.min_values <= 1
            else when(count(stat).over(window) >= rule.min_values, value)
        )

    return {
        form: rolling_mean(stat)
        for form, stat in zip(FORM_COLUMNS, MATCH_STAT_COLUMNS)
        if stat in stats
    }


def with_form(clean: DataFrame, rule: FormRule = FormRule()) -> DataFrame:
    """Add each stat's rolling mean over previous matches. Nulls count toward the window size but are not averaged."""
    return clean.withColumns(_form_columns(rule))


def compute_form_variants(
    clean: DataFrame, rules: Mapping[str, FormRule] = FORM_VARIANTS
) -> DataFrame:
    """Return one form row per match and rule, identified by ``form_kind``. All rules share one shuffle and one sort."""
    variants = [
        struct(
            lit(name).alias("form_kind"),
            *[value.alias(form) for form, value in _form_columns(rule).items()],
        )
        for name, rule in rules.items()
    ]
    by_team = clean.repartition("team", "comp").select(
        *MATCH_KEY, array(*variants).alias("variants")
    )
    return by_team.select(*MATCH_KEY, inline("variants"))


def _with_streak(
    clean: DataFrame, counts: Column, extra_columns: Mapping[str, Column]
) -> DataFrame:
    """Add ``streak`` (the running match count minus its value at the last reset) and ``extra_columns`` in one pass."""
    window = _team_season_window().rowsBetween(Window.unboundedPreceding, -1)
    counted = clean.withColumn("_counted", count(when(counts, 1)).over(window))
    count_at_last_reset = F.max(
        when(counts & ~is_unbeaten(), col("_counted") + 1)
    ).over(window)
    streak = col("_counted") - coalesce(count_at_last_reset, lit(0))
    return counted.withColumns({**extra_columns, "streak": streak.cast("int")}).drop(
        "_counted"
    )


def with_form_and_streak(
    clean: DataFrame, counts: Column, rule: FormRule = FormRule()
) -> DataFrame:
    """Add the form columns and ``streak``, the count of consecutive unbeaten matches before each match of the season.

    Rows where ``counts`` is not true contribute to form but neither extend nor reset a streak. Stats missing from
    the input get no form column.
    """
    return _with_streak(clean, counts, _form_columns(rule, clean.columns))


def compute_unbeaten_streaks(clean: DataFrame) -> DataFrame:
    """Return each match's unbeaten flag, the previous match's flag, and the pre-match unbeaten streak."""
    return _with_streak(clean, lit(True), {}).select(
        *MATCH_KEY,
        is_unbeaten().alias("unbeaten"),
        lag(is_unbeaten()).over(_team_season_window()).alias("previous_unbeaten"),
        "streak",
    )


def current_form(clean: DataFrame, matches: int = FormRule.matches) -> DataFrame:
    """Return each team's form and unbeaten streak after its last played match of the season, for use in its next one."""
    season_window = _team_season_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    match_no = col("_number")
    last_played = col("_last_played")
    history = (
        clean.withColumn("_number", row_number().over(_team_season_window()))
        .withColumn(
            "_last_played", F.max(when(is_played(), match_no)).over(season_window)
        )
        .filter(match_no <= last_played)
    )
    last_reset = F.max(when(is_unbeaten(), 0).otherwise(match_no))
    return history.groupBy(*TEAM_SEASON).agg(
        F.max("match_date").alias("last_played"),
        F.max(match_no).alias("n_matches"),
        *[
            avg(when(match_no > last_played - matches, col(stat))).alias(form)
            for form, stat in zip(FORM_COLUMNS, MATCH_STAT_COLUMNS)
        ],
        (F.max(match_no) - last_reset).alias("streak"),
    )
