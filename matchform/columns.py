"""Groups of column names shared by all jobs."""

LEAGUE_SEASON = ["comp", "season"]
TEAM_SEASON = [*LEAGUE_SEASON, "team"]

# Unique key for one team's row of a fixture, in the clean log and in every table derived from it.
MATCH_KEY = [*TEAM_SEASON, "match_date"]

# MATCH_KEY reordered for grouping. Sorts compare the first column fastest, so the highest-cardinality one goes first.
MATCH_GROUP = ["team", "match_date", *LEAGUE_SEASON]

# Shots, shots on target, shot distance, goals for and against, expected goals for and against, possession.
MATCH_STAT_COLUMNS = ["sh", "sot", "dist", "gf", "ga", "xg", "xga", "poss"]

# Columns that are only available after the match has been played.
MATCH_OUTCOME_COLUMNS = [
    "match_result",
    "gf",
    "ga",
    "xg",
    "xga",
    "poss",
    "sh",
    "sot",
    "dist",
]

RAW_LOG_COLUMNS = [
    *TEAM_SEASON,
    "opponent",
    "match_date",
    "kickoff",
    "round_label",
    "day_name",
    "venue",
    *MATCH_OUTCOME_COLUMNS,
    "match_report",
]

CLEAN_LOG_COLUMNS = [
    *MATCH_KEY,
    "opponent",
    "round_no",
    "kickoff_hour",
    "day_code",
    "venue",
    *MATCH_OUTCOME_COLUMNS,
]

# A fixture is included in the model table only if all of these are non-null.
REQUIRED_DIFF_COLUMNS = [
    "sh_diff",
    "sot_diff",
    "gf_diff",
    "ga_diff",
    "xg_diff",
    "xga_diff",
    "poss_diff",
]

LABEL = "target"

MODEL_TABLE_COLUMNS = [
    *MATCH_KEY,
    "opponent",
    "round_no",
    "venue",
    "match_result",
    *REQUIRED_DIFF_COLUMNS,
    "unbeaten_streak_diff",
    "rank_diff",
    "promoted_matchup",
    LABEL,
]

# Input features for every model, in feature vector order.
PREDICTORS = [
    "sot_diff",
    "poss_diff",
    "unbeaten_streak_diff",
    "ga_diff",
    "gf_diff",
    "xg_diff",
    "xga_diff",
    "rank_diff",
    "promoted_matchup",
]
