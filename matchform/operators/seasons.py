"""Partition by league season so that any number of aggregations, windows and joins share a single shuffle.

Once a league season is co-located in one partition, Spark needs no further shuffle for keys that include league
and season. Seasons that are too large for this, due to many teams or duplicate rows, go through the same
transformations without being co-located. Each transformation then distributes them across all tasks by its own key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, struct, when

from matchform.columns import LEAGUE_SEASON
from matchform.runtime import create_small_df

# League seasons with more rows than this are not co-located in a single partition.
LARGE_SEASON_THRESHOLD = 10_000

# Bounds the size of the broadcast list. Any season left off it holds less than 1/50,000 of the rows.
_MAX_LARGE_SEASONS = 50_000

# Each task should have enough rows to justify its startup overhead, but few enough to sort in memory.
_FEWEST_ROWS_PER_TASK = 5_000
_MOST_ROWS_PER_TASK = 250_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SeasonPartitions:
    """A table split by season size: ``large`` holds the league seasons in ``listed``, and ``ordinary`` the rest."""

    ordinary: DataFrame
    large: DataFrame | None
    listed: DataFrame | None
    tasks: int

    def gather(self) -> SeasonPartitions:
        """Repartition so that the rows of each ordinary season are co-located in one partition."""
        return replace(
            self, ordinary=self.ordinary.repartition(self.tasks, *LEAGUE_SEASON)
        )

    def map(
        self, transform: Transform, if_large: Transform | None = None
    ) -> SeasonPartitions:
        """Apply a per-league-season ``transform``. If given, ``if_large`` is used for the large seasons instead."""
        large = None if self.large is None else (if_large or transform)(self.large)
        return replace(self, ordinary=transform(self.ordinary), large=large)

    def left_join(self, table: DataFrame, column: str) -> SeasonPartitions:
        """Left-join co-located seasons to ``table`` on league, season and ``column``."""
        join_key = [*LEAGUE_SEASON, column]
        right = _split_by_large_seasons(table, self.listed, self.tasks).gather()
        right_names = {name: f"_their_{name}" for name in join_key}
        right_ordinary = right.ordinary.withColumnsRenamed(right_names).hint(
            "shuffle_hash"
        )
        # An equality predicate would make the column a join key, and Spark would shuffle both sides by it.
        same_value = col(column).between(
            col(right_names[column]), col(right_names[column])
        )
        join_condition = [
            *[col(name) == col(right_names[name]) for name in LEAGUE_SEASON],
            same_value,
        ]
        return self.map(
            lambda rows: rows.join(right_ordinary, join_condition, "left").drop(
                *right_names.values()
            ),
            if_large=lambda rows: rows.join(right.large, join_key, "left"),
        )

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and large seasons."""
        return (
            self.ordinary
            if self.large is None
            else self.ordinary.unionByName(self.large)
        )


def _split_by_large_seasons(
    rows: DataFrame, large_keys: DataFrame | None, n_partitions: int
) -> SeasonPartitions:
    if large_keys is None:
        return SeasonPartitions(rows, None, None, n_partitions)
    ordinary, large = (
        rows.join(broadcast(large_keys), LEAGUE_SEASON, how)
        for how in ("left_anti", "left_semi")
    )
    return SeasonPartitions(
        ordinary.select(rows.columns),
        large.select(rows.columns),
        large_keys,
        n_partitions,
    )


def split_large_seasons(rows: DataFrame) -> SeasonPartitions:
    """Separate large seasons from the rest in one pass over the league and season columns, without repartitioning."""
    spark = rows.sparkSession
    large_season_key = when(
        col("count") > LARGE_SEASON_THRESHOLD, struct(*LEAGUE_SEASON)
    )
    sizes = (
        rows.groupBy(LEAGUE_SEASON)
        .count()
        .groupBy(large_season_key.alias("large"))
        .agg(F.sum("count").alias("size"))
    )
    sizes = sizes.orderBy(desc("size")).limit(_MAX_LARGE_SEASONS).collect()
    n_rows = sum(size for _, size in sizes)
    large_seasons = [season for season, _ in sizes if season is not None]

    cores = spark.sparkContext.defaultParallelism
    n_partitions = min(
        cores * math.ceil(n_rows / (cores * _MOST_ROWS_PER_TASK)),
        n_rows // _FEWEST_ROWS_PER_TASK,
    )
    large_keys = (
        create_small_df(spark, large_seasons, rows.select(LEAGUE_SEASON).schema.toDDL())
        if large_seasons
        else None
    )
    return _split_by_large_seasons(rows, large_keys, max(n_partitions, 1))


def partition_by_season(rows: DataFrame | SeasonPartitions) -> SeasonPartitions:
    """Repartition ordinary seasons by league and season. A ``SeasonPartitions`` is assumed to be partitioned already."""
    return (
        rows
        if isinstance(rows, SeasonPartitions)
        else split_large_seasons(rows).gather()
    )
