"""Jobs that join scraped fixture rows with scraped shooting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchform.columns import RAW_LOG_COLUMNS
from matchform.operators import shooting
from matchform.operators.cleaning import without_nan
from matchform.operators.keyed import anti_join
from matchform.sources.tables import OutputFolder, read_table


def _load_scraped_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    row_index = col("_metadata.row_index")
    return [
        without_nan(
            read_table(spark, data_dir, "fixture_rows").withColumn(
                "fixture_row_no", row_index
            )
        ),
        without_nan(
            read_table(spark, data_dir, "shooting_rows").withColumn(
                "shooting_row_no", row_index
            )
        ),
    ]


def join_shooting_left(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    competition: str = shooting.LEAGUE_TEXT,
) -> DataFrame:
    """Left join league fixtures to their shooting stats, keeping unplayed fixtures.

    Team seasons with no shooting rows are excluded and written to ``team_seasons_without_shooting``.
    """
    fixtures, shots = _load_scraped_tables(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    excluded_seasons = out.write(
        "team_seasons_without_shooting",
        shooting.club_seasons_without_shots(fixtures, shots),
    )
    league_fixtures = anti_join(
        shooting.league_rows(fixtures, competition),
        excluded_seasons.select("team", "season"),
    )
    return shooting.with_shots(league_fixtures, shots, owner=["team", "season"]).select(
        RAW_LOG_COLUMNS
    )


def join_shooting_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join fixture and shooting rows on all shared columns, which keeps only played matches."""
    return shooting.agreeing_rows(*_load_scraped_tables(spark, data_dir)).select(
        RAW_LOG_COLUMNS
    )


def shooting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shooting rows that are missing or would cause join fan-out, per team season."""
    return shooting.coverage(*_load_scraped_tables(spark, data_dir))
