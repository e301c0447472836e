"""Column expressions for interpreting match results, ranks and predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Sentinel for the previous season's rank when a team did not play in the league that season.
PROMOTED = -1


def is_home() -> Column:
    """Return true for the home team's row of a fixture."""
    return col("venue") == "Home"


def is_played() -> Column:
    """Return true if the match has a result."""
    return col("match_result").isNotNull()


def is_unbeaten() -> Column:
    """Return true for a win or a draw, and false otherwise, including for a null result."""
    return coalesce(col("match_result").isin("W", "D"), lit(False))


def win_label() -> Column:
    """Return 1 for a win, and 0 otherwise, including for a null result."""
    return when(col("match_result") == "W", 1).otherwise(0)


def promoted_matchup(team_rank: Column, opponent_rank: Column) -> Column:
    """Return 1 if only the team is newly promoted, -1 if only its opponent is, and 0 otherwise."""
    return (team_rank == PROMOTED).cast("int") - (opponent_rank == PROMOTED).cast("int")


def format_prediction(prediction: Column) -> Column:
    """Map a predicted class to its display label."""
    return when(prediction == 1, "Win").otherwise("Non-Win")
