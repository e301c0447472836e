"""Reports on match log data quality and on how many rows reach the model table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from matchform.columns import (
    LABEL,
    LEAGUE_SEASON,
    MATCH_KEY,
    MATCH_STAT_COLUMNS,
    PREDICTORS,
)
from matchform.functions.numbers import finite
from matchform.functions.outcomes import is_home, is_played
from matchform.operators.features import Features
from matchform.operators.keyed import lookup_join
from matchform.operators.ordering import with_dense_index
from matchform.operators.pairing import with_mirror
from matchform.runtime import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# HyperLogLog sketches with 2^14 buckets have a standard error below 1%.
_SKETCH_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000


def count_rounds(log: DataFrame) -> DataFrame:
    """Count rows per round label and rank the labels, with ``place`` 1 for the most frequent."""
    counts = (
        log.filter(isnotnull("round_label"))
        .groupBy("round_label")
        .agg(count("*").alias("n_rows"))
    )
    ranked = with_dense_index(counts, [desc("n_rows"), "round_label"], "place")
    return ranked.withColumn("place", (col("place") + 1).cast("int"))


def _count_names(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count how often each ``name`` appears as the team (``n_team``) and as the opponent (``n_opponent``)."""
    names = df.select(
        *group_by, posexplode(array("team", "opponent")).alias("side", "name")
    )
    return (
        names.filter(isnotnull("name"))
        .groupBy(*group_by, "name")
        .agg(
            count_if(col("side") == 0).alias("n_team"),
            count_if(col("side") == 1).alias("n_opponent"),
        )
    )


def find_one_sided_names(log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find names seen only as a team or only as an opponent, and flag those an alias links to the other column."""
    names = materialize(_count_names(log))
    is_team = col("n_team") > 0
    is_opponent = col("n_opponent") > 0
    matched_aliases = aliases.join(
        names.filter(is_team), col("long_name") == col("name"), "left_semi"
    ).join(names.filter(is_opponent), col("short_name") == col("name"), "left_semi")
    resolved_names = matched_aliases.select(
        explode(array("long_name", "short_name")).alias("linked")
    ).distinct()
    return (
        names.filter(is_team != is_opponent)
        .join(resolved_names, col("name") == col("linked"), "left")
        .select(
            col("name").alias("team_name"),
            when(is_team, "team").otherwise("opponent").alias("seen_as"),
            (col("n_team") + col("n_opponent")).alias("n_rows"),
            isnotnull("linked").alias("resolved"),
        )
    )


def suggest_aliases(clean: DataFrame) -> DataFrame:
    """For each team never listed as an opponent, suggest the unmatched name its opponents most often use for it."""
    df = materialize(clean.select(*MATCH_KEY, "opponent"))
    names = materialize(
        _count_names(df, ["comp"]).filter(
            (col("n_team") == 0) | (col("n_opponent") == 0)
        )
    )
    for side, count_column in (("team", "n_team"), ("opponent", "n_opponent")):
        one_sided = names.filter(col(count_column) > 0).select(
            "comp", col("name").alias(side), count_column
        )
        df = lookup_join(df, one_sided, ["comp", side], MATCH_KEY)
    team_unmatched = isnotnull("n_team")
    opponent_unmatched = isnotnull("n_opponent")
    unmatched = materialize(df.filter(team_unmatched | opponent_unmatched))

    candidates = unmatched.filter(opponent_unmatched).select(
        *LEAGUE_SEASON,
        "match_date",
        col("team").alias("opponent"),
        col("opponent").alias("suggested_name"),
    )
    candidate_counts = (
        lookup_join(
            unmatched.filter(team_unmatched),
            candidates,
            [*LEAGUE_SEASON, "match_date", "opponent"],
            MATCH_KEY,
        )
        .filter(isnotnull("suggested_name"))
        .groupBy("comp", "team", "n_team", "suggested_name")
        .count()
    )
    return candidate_counts.groupBy("comp", "team").agg(
        min_by("suggested_name", struct(-col("count"), "suggested_name")).alias(
            "suggested_name"
        ),
        F.max("count").alias("n_support"),
        F.max("n_team").alias("n_rows"),
    )


def find_mirror_mismatches(clean: DataFrame) -> DataFrame:
    """Return rows whose mirror (the opponent's row) is missing or inconsistent, with the first ``problem`` found."""

    def matches_pair(column: str, first: str | None, second: str | None) -> Column:
        own = col(column)
        mirror = col("mirror")[column]
        return (own.eqNullSafe(first) & mirror.eqNullSafe(second)) | (
            own.eqNullSafe(second) & mirror.eqNullSafe(first)
        )

    scores_agree = col("gf").eqNullSafe(col("mirror.ga")) & col("ga").eqNullSafe(
        col("mirror.gf")
    )
    results_agree = (
        matches_pair("match_result", "W", "L")
        | matches_pair("match_result", "D", "D")
        | matches_pair("match_result", None, None)
    )
    problem = (
        when(isnull("mirror"), "no_mirror")
        .when(~matches_pair("venue", "Home", "Away"), "venue")
        .when(~scores_agree, "score")
        .when(~results_agree, "result")
    )
    paired = with_mirror(clean, ["venue", "gf", "ga", "match_result"])
    return paired.select(*MATCH_KEY, "opponent", problem.alias("problem")).filter(
        isnotnull("problem")
    )


def count_missing_measures(log: DataFrame) -> DataFrame:
    """Count null or non-finite values per league season and match stat, overall and for played matches."""

    def count_missing(stat: str) -> Column:
        is_missing = isnull(finite(col(stat).cast("double")))
        return struct(
            lit(stat).alias("measure"),
            count("*").alias("n_rows"),
            count_if(is_missing).alias("n_missing"),
            count_if(is_missing & is_played()).alias("n_missing_played"),
        )

    counts = log.groupBy(*LEAGUE_SEASON).agg(
        array(*map(count_missing, MATCH_STAT_COLUMNS)).alias("gaps")
    )
    per_stat = counts.select(*LEAGUE_SEASON, inline("gaps"))
    return per_stat.withColumn("missing_share", col("n_missing") / col("n_rows"))


def estimate_coverage(log: DataFrame) -> DataFrame:
    """Estimate distinct teams, opponents and team matches per season, merging the sketches for the ``all`` row."""
    # Hash values first, because an HLL sketch ignores empty strings and accepts only one column.
    hashed_columns = {
        "n_teams": when(isnotnull("team"), xxhash64("team")),
        "n_opponents": when(isnotnull("opponent"), xxhash64("opponent")),
        "n_team_matches": when(isnotnull("match_date"), xxhash64(*MATCH_KEY)),
    }
    seasons = log.groupBy("season").agg(
        count("*").alias("n_rows"),
        *[
            hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in hashed_columns.items()
        ],
    )
    overall = seasons.agg(
        lit("all").alias("season_label"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *[hll_union_agg(name).alias(name) for name in hashed_columns],
    )
    labelled = seasons.select(
        col("season").cast("string").alias("season_label"), "n_rows", *hashed_columns
    )
    return labelled.unionByName(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in hashed_columns}
    )


def count_rows_by_stage(log: DataFrame, features: Features) -> DataFrame:
    """Count the rows remaining after each stage of the feature job, per league season."""
    all_rows = lit(True)
    mirrored = col("mirrored")
    clean_counts = {
        "n_clean": all_rows,
        "n_mirrored": mirrored,
        "n_home": mirrored & is_home(),
    }
    model_counts = {
        "n_model": all_rows,
        "n_unplayed": ~is_played(),
        "n_promoted": col("promoted_matchup") != 0,
    }
    stages = [
        (log, {"n_raw": all_rows}),
        (features.sides, clean_counts),
        (features.model_table, model_counts),
    ]
    report, *later_stages = [
        df.groupBy(*LEAGUE_SEASON).agg(
            *[count_if(condition).alias(name) for name, condition in counts.items()]
        )
        for df, counts in stages
    ]
    for stage in later_stages:
        report = report.join(stage, LEAGUE_SEASON, "left")
    return report.fillna(0, subset=report.columns[len(LEAGUE_SEASON) :])


def class_quantiles(
    model_table: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of each predictor per class. Only fixed-size summaries are shuffled."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(name).alias("predictor"),
            percentile_approx(
                col(name).cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for name in PREDICTORS
    ]
    percentile = lit(list(percentiles))[col("position")]
    return (
        model_table.groupBy(LABEL)
        .agg(count("*").alias("n_rows"), array(*summaries).alias("summaries"))
        .select(LABEL, "n_rows", inline("summaries"))
        .select(
            LABEL,
            "n_rows",
            "predictor",
            posexplode("quantiles").alias("position", "quantile_value"),
        )
        .select(LABEL, "predictor", percentile.alias("pct"), "n_rows", "quantile_value")
    )
