"""Parquet table I/O for declared inputs and job outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchform.runtime import run_concurrently, create_scratch_dir
from matchform.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different data type."""


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``base_dir``. It may be a single file or a directory."""
    return f"{base_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, from ``path`` if given, otherwise from ``data_dir``."""
    schema = StructType.fromDDL(SCHEMAS[name])
    # Spark appends partition columns to the end of the schema, including undeclared ones.
    return (
        spark.read.schema(schema)
        .parquet(path or table_path(data_dir, name))
        .select(schema.names)
    )


def check_schema(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> None:
    """Validate that every declared column exists with its declared type. A plain read treats missing ones as null."""
    actual_types = dict(spark.read.parquet(path or table_path(data_dir, name)).dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


class OutputFolder:
    """A job's output directory. Only the named outputs are overwritten; other contents are preserved."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of a file or subdirectory."""
        return f"{self.folder}/{name}"

    def table_path(self, name: str) -> str:
        """Return the path of a table."""
        return table_path(self.folder, name)

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return self.spark.read.parquet(self.table_path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return a DataFrame that reads the result."""
        path = self.table_path(name)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple independent tables concurrently."""
        write_actions = [
            lambda name=name: self.write(name, tables[name]) for name in tables
        ]
        return dict(zip(tables, run_concurrently(self.spark, write_actions)))
