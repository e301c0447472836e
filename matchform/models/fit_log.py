"""Log of completed fits, used to resume an interrupted hyperparameter search."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, localtimestamp, xxhash64
from pyspark.sql.types import StructType

from matchform.operators.leaderboard import fit_attempts
from matchform.sources import files
from matchform.sources.schemas import SCHEMAS


def compute_run_id(df: DataFrame, settings: object) -> int:
    """Hash ``settings`` and the contents of ``df`` into a run ID that is independent of row order."""
    checksum = df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first()
    return (
        int.from_bytes(
            hashlib.sha256(repr((settings, *checksum)).encode()).digest()[:8]
        )
        >> 1
    )


@dataclass(frozen=True)
class FitLog:
    """One search's records in a Parquet table with the ``fold_scores`` schema, partitioned by run and trial.

    A trial is a single fit and the candidates that share it. Each trial writes its own partition, so no locking is
    needed, an interrupted trial leaves no rows, and a rerun overwrites its previous output. Different data or
    settings produce a different ``run_id``, which isolates their scores from this search.
    """

    spark: SparkSession
    path: str
    run_id: int

    def read(self) -> DataFrame:
        """Read the fits logged for this run."""
        files.ensure_dir(self.spark, self._folder)
        schema = StructType.fromDDL(SCHEMAS["fold_scores"])
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(self._folder)
            .select(schema.names)
        )

    def finished(self) -> set[tuple[int, int]]:
        """Return the ``(candidate, fold)`` pairs that can be skipped on resume."""
        return set(
            map(
                tuple,
                fit_attempts(self.read())
                .filter("finished")
                .select("candidate", "fold")
                .collect(),
            )
        )

    def record(self, trial: int, scores_df: DataFrame) -> None:
        """Evaluate ``scores_df`` and overwrite the trial's partition with the timestamped result."""
        timestamped_df = scores_df.withColumn("finished_at", localtimestamp())
        timestamped_df.write.mode("overwrite").parquet(f"{self._folder}/trial={trial}")

    @property
    def _folder(self) -> str:
        return f"{self.path}/run_id={self.run_id}"
