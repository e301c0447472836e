"""Reads and writes the raw match log as Parquet or CSV, partitioned by season."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchform.sources.schemas import SCHEMAS

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader then drops when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, and spreadsheets are limited to about a million rows.
_CSV_ROWS_PER_FILE = 1_000_000


def _select_in_schema_order(log_df: DataFrame) -> DataFrame:
    return log_df.select(StructType.fromDDL(SCHEMAS["match_log"]).names)


def write_seasons(log_df: DataFrame, path: str) -> None:
    """Overwrite the season partitions present in ``log_df``, leaving all other seasons unchanged."""
    log_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("season").parquet(path)


def read_seasons(spark: SparkSession, path: str) -> DataFrame:
    """Read a log written by ``write_seasons``. Filters on season use partition pruning."""
    return _select_in_schema_order(
        spark.read.schema(SCHEMAS["match_log"]).parquet(path)
    )


def write_csv(log_df: DataFrame, path: str) -> None:
    """Export the log as CSV. Nulls become empty fields and empty strings ``""``; spreadsheets show both as blank."""
    writer = log_df.write.mode("overwrite").partitionBy("season")
    writer.options(
        **_CSV_OPTIONS,
        partitionOverwriteMode="static",
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files exported by ``write_csv``. A header mismatch or malformed record fails the scan."""
    # Spark reads any field equal to nullValue as null. A random sentinel keeps empty strings distinct from nulls.
    reader = spark.read.schema(SCHEMAS["match_log"]).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return _select_in_schema_order(
        reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    )
