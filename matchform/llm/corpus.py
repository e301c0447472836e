"""Corpus table schemas and helpers shared by all document operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from matchform.runtime import materialize
from matchform.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def to_utf8_bytes(column: str | Column = "text") -> Column:
    """Return the result of ``sanitize_text`` as UTF-8 bytes."""
    return sanitize_text(column).cast("binary")


def is_held_out() -> Column:
    """Return true for the 25% of documents held out from model training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def document_key() -> Column:
    """Build the composite key ``doc``, which identifies a document even if its id is null or shared with another text."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash")).alias("doc")


def pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the rest in the struct ``others`` to avoid column name collisions."""
    renamed_df = docs.toDF(*_get_packed_field_names(docs.columns))
    return renamed_df.select(
        "doc_id", "text", struct(*renamed_df.drop("text").columns).alias("others")
    )


def unpack_columns(
    packed_df: DataFrame,
    column_names: Sequence[str],
    new_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Reverse ``pack_columns``, restoring ``column_names``. ``new_columns`` overwrite these by name or are appended."""
    new_columns = dict(new_columns or {})
    original_columns = [
        col(field if field == "text" else f"others.{field}")
        for field in _get_packed_field_names(column_names)
    ]
    columns = [
        new_columns.pop(name.lower(), column).alias(name)
        for name, column in zip(column_names, original_columns)
    ]
    return packed_df.select(
        *columns, *[column.alias(name) for name, column in new_columns.items()]
    )


def _get_packed_field_names(column_names: Sequence[str]) -> list[str]:
    return [
        name.lower() if name.lower() in ("doc_id", "text") else f"c{index}"
        for index, name in enumerate(column_names)
    ]


def join_doc_results(
    docs: DataFrame, results_df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add ``columns`` computed from ``text`` and a left join to ``results_df``, which must be unique on ``doc``."""
    return unpack_columns(
        pack_columns(docs).select("*", document_key()).join(results_df, "doc", "left"),
        docs.columns,
        columns,
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back, letting Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
