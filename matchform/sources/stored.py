"""Partitioned Parquet tables with incremental, partition-level updates."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, explode, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from matchform.operators.keyed import semi_join, latest_per_key, anti_join, sieve
from matchform.runtime import (
    OPEN_FILES,
    estimate_size_bytes,
    is_broadcastable,
    shuffle_partitions,
    create_small_df,
    unsorted_writes,
)
from matchform.sources import files

# Target shard size summed over all periods. With ten seasons, each partition is about 100 MB.
_BYTES_PER_SHARD = 1 << 30
_MIN_SHARDS = 4

# Compaction threshold: _SPARE_FILES files per partition, plus one file per _BYTES_WORTH_A_FILE bytes of data.
_SPARE_FILES, _BYTES_WORTH_A_FILE = 8, 1 << 20


def estimate_shard_count(rows: DataFrame) -> int:
    """Estimate a shard count from the size of ``rows``, which should be a plain file scan."""
    return max(_MIN_SHARDS, math.ceil(estimate_size_bytes(rows) / _BYTES_PER_SHARD))


def max_direct_write_tasks(rows: DataFrame, shards: int, period: str = "season") -> int:
    """Return the maximum number of tasks that can write ``rows``, which should be a plain file scan, without a shuffle.

    Each task may write a file to every partition, so this is 0 if the table is small or has more partitions than
    the per-task open file limit. Half of the file budget before compaction is reserved for later updates.
    """
    n_partitions = (
        0 if is_broadcastable(rows) else shards * rows.select(period).distinct().count()
    )
    if not 0 < n_partitions <= OPEN_FILES:
        return 0
    return (
        _SPARE_FILES + estimate_size_bytes(rows) // (n_partitions * _BYTES_WORTH_A_FILE)
    ) // 2


@dataclass(frozen=True)
class DirectWrite:
    """Marks rows to be written directly to their partitions, without a shuffle."""

    rows: DataFrame


def mark_direct_write(rows: DataFrame, shards: int) -> DataFrame | DirectWrite:
    """Coalesce a plain file scan and wrap it in ``DirectWrite`` if ``max_direct_write_tasks`` allows it."""
    n_tasks = max_direct_write_tasks(rows, shards)
    return DirectWrite(rows.coalesce(n_tasks)) if n_tasks else rows


@dataclass(frozen=True)
class VersionedRows:
    """Rows to deduplicate on write, keeping the latest version per ``key`` according to ``order``.

    Deduplication reuses the write's shuffle into ``tasks`` partitions. The key must determine the table partition,
    and all versions of a key must fit in one task. The ``unstored`` columns are used only for deduplication.
    Additional rows whose key has only one version can be passed as ``single`` and are written without a shuffle.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    tasks: int
    unstored: Sequence[str] = ()
    single: DataFrame | None = None


class StoredTable:
    """Writer for a plain Parquet table partitioned as ``<period>=<value>/shard=<hash of the shard columns>``.

    Updates read and write only the affected partitions, using dynamic partition overwrite. That is not atomic, so
    new rows are staged first and the next ``open`` retries an interrupted overwrite. Concurrent writers are not
    supported. Readers only need ``spark.read.parquet``, but must reload the table after an update.
    """

    def __init__(self, spark: SparkSession, path: str, layout: dict):
        self._spark = spark
        self._path = path
        self._layout = layout
        self._schema = StructType.fromJson(layout["schema"])
        self._partition_by = [*filter(None, [layout["period"]]), "shard"]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable | None:
        """Open the table at ``path`` and finish any pending overwrite. Return None if it was never fully created."""
        layout = files.read_json(spark, f"{path}/_layout.json")
        table = layout and cls(spark, path, layout)
        if table:
            table._publish()
        return table

    @classmethod
    def create(
        cls,
        rows: DataFrame | DirectWrite | VersionedRows,
        path: str,
        shards: int,
        period: str | None = "season",
        shard_by: str = "comp",
        split_by: str | None = None,
    ) -> StoredTable:
        """Create a new table from ``rows``.

        If ``split_by`` is set, the rows of each ``shard_by`` value are hashed by that column across a small group of
        shards. A large league then spans several shards, while an update to a small one affects only its group.
        """
        splits = max(math.isqrt(shards // 2), 1) if split_by else 1
        layout = {
            "period": period,
            "shard_by": shard_by,
            "split_by": split_by,
            "shards": shards,
            "splits": splits,
        }
        schema_df = rows if isinstance(rows, DataFrame) else rows.rows
        if isinstance(rows, VersionedRows):
            schema_df = schema_df.drop(*rows.unstored)
        table = cls(
            schema_df.sparkSession,
            path,
            {**layout, "schema": schema_df.schema.jsonValue()},
        )
        table._write(table._laid_out(rows), path, "overwrite")
        files.write_json(table._spark, f"{path}/_layout.json", table._layout)
        return table

    @property
    def shards(self) -> int:
        return self._layout["shards"]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions ``rows`` map to (at most periods * shards). The ``split_by`` column is optional."""
        return [
            row[0]
            for row in self._sharded(rows)
            .select(self._partition())
            .distinct()
            .collect()
        ]

    def within(self, rows: DataFrame, partitions: Sequence[str]) -> DataFrame:
        """Filter ``rows`` to those that map to the given partitions."""
        return (
            self._sharded(rows)
            .filter(self._partition().isin(list(partitions)))
            .drop("shard")
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any other directories."""
        if partitions is None:
            return (
                self._reader(self._path).parquet(self._path).select(self._schema.names)
            )
        paths = [
            path
            for name in partitions
            if files.exists(self._spark, path := f"{self._path}/{name}")
        ]
        if not paths:
            return create_small_df(self._spark, [], self._schema.toNullable().toDDL())
        return self._reader(self._path).parquet(*paths).select(self._schema.names)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys`` on all columns of ``keys``, reading only the relevant partitions."""
        existing_df = self.read(self.partitions_of(keys))
        return semi_join(
            existing_df if is_broadcastable(keys) else sieve(existing_df, keys)[0], keys
        )

    def append(self, rows: DataFrame | VersionedRows) -> None:
        """Append rows to the table. Not idempotent: retrying after an interruption can create duplicates."""
        self._write(self._laid_out(rows), self._path, "append")

    def rewrite(
        self,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        keys: DataFrame | None = None,
        new_rows: DirectWrite | None = None,
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows, plus any ``new_rows``.

        Pass ``keys`` if ``transform`` leaves all rows that match no key unchanged. Such rows may then bypass the
        transform and be copied without a shuffle.
        """
        if not partitions:
            return
        existing_df = self.read(partitions)
        if keys is None or is_broadcastable(existing_df):
            rows = self._laid_out(transform(existing_df))
        else:
            candidates_df, unaffected_df = sieve(existing_df, keys)
            if self._is_fragmented(existing_df, len(partitions)):
                rows = self._laid_out(
                    transform(candidates_df)
                    .select(unaffected_df.columns)
                    .union(unaffected_df)
                )
            else:
                rows = self._laid_out(transform(candidates_df)).unionByName(
                    self._sharded(unaffected_df)
                )
        self._write(
            rows if new_rows is None else self._laid_out(new_rows).unionByName(rows),
            self._staged,
            "overwrite",
        )
        files.write_json(self._spark, f"{self._staged}.json", list(partitions))
        self._publish()

    def replace(self, keys: DataFrame, rows: DataFrame | DirectWrite) -> None:
        """Delete existing rows that match ``keys`` and insert ``rows``. Every inserted row must match a key."""
        if isinstance(rows, DirectWrite):
            self.rewrite(
                self.partitions_of(keys), lambda df: anti_join(df, keys), keys, rows
            )
        else:
            self.rewrite(
                self.partitions_of(keys),
                lambda df: anti_join(df, keys).unionByName(rows),
                keys,
            )

    @staticmethod
    def _is_fragmented(df: DataFrame, n_partitions: int) -> bool:
        return (
            len(df.inputFiles())
            > _SPARE_FILES * n_partitions
            + estimate_size_bytes(df) // _BYTES_WORTH_A_FILE
        )

    @property
    def _staged(self) -> str:
        return f"{self._path}/_staged/partitions"

    def _publish(self) -> None:
        """Commit any fully staged, unpublished partitions by overwriting them in the table."""
        partitions = files.read_json(self._spark, f"{self._staged}.json")
        if not partitions:
            return
        staged_df = self._reader(self._staged).parquet(self._staged)
        self._write(staged_df, self._path, "overwrite", "dynamic")
        # Dynamic overwrite skips partitions that are now empty, so truncate them explicitly.
        for name in partitions:
            if not files.exists(self._spark, f"{self._staged}/{name}"):
                self.read([]).drop(*self._partition_by).write.mode("overwrite").parquet(
                    f"{self._path}/{name}"
                )
        files.write_json(self._spark, f"{self._staged}.json", [])

    def _laid_out(self, rows: DataFrame | DirectWrite | VersionedRows) -> DataFrame:
        if isinstance(rows, DirectWrite):
            return self._sharded(rows.rows.select(self._schema.names))
        if isinstance(rows, VersionedRows):
            range_cols = dict.fromkeys(
                [*self._partition_by, self._layout["shard_by"], *rows.key]
            )
            partitioned_df = self._sharded(rows.rows).repartitionByRange(
                rows.tasks, *range_cols
            )
            latest_df = latest_per_key(partitioned_df, [*rows.key, "shard"], rows.order)
            combined_df = (
                latest_df
                if rows.single is None
                else self._sharded(rows.single).unionByName(latest_df)
            )
            return combined_df.select(*self._schema.names, "shard")
        # Rebalancing produces few files per table partition and splits skewed partitions across tasks. With too few
        # shuffle partitions, several table partitions would hash to the same task.
        n_tasks = max(shuffle_partitions(self._spark), 128)
        return self._sharded(rows.select(self._schema.names)).hint(
            "rebalance", n_tasks, *self._partition_by
        )

    def _write(
        self, rows: DataFrame, path: str, mode: str, overwrite_mode: str = "static"
    ) -> None:
        writer = rows.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        with unsorted_writes(rows.sparkSession):
            writer.partitionBy(*self._partition_by).parquet(path)

    def _reader(self, path: str) -> DataFrameReader:
        return self._spark.read.schema(
            StructType(list(self._schema)).add("shard", "integer")
        ).option("basePath", path)

    def _sharded(self, rows: DataFrame) -> DataFrame:
        split_by = self._layout["split_by"]
        splits = self._layout["splits"]
        if split_by in rows.columns:
            split_id = pmod(xxhash64(split_by), lit(splits))
        else:
            split_id = explode(lit(list(range(splits)))) if splits > 1 else lit(0)
        group_id = pmod(xxhash64(self._layout["shard_by"]), lit(self.shards // splits))
        return rows.withColumn("shard", split_id).withColumn(
            "shard", (group_id * splits + col("shard")).cast("int")
        )

    def _partition(self) -> Column:
        segments = [
            concat(lit(f"{name}="), col(name).cast("string"))
            for name in self._partition_by
        ]
        return concat_ws("/", *segments)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table with its original schema, even if it is empty. Never writes to the table."""
    layout = files.read_json(spark, f"{path}/_layout.json")
    if layout is None:
        raise FileNotFoundError(f"No stored table at {path}")
    return StoredTable(spark, path, layout).read()
