"""Pipeline from raw documents to token ids: language filtering, line and near-duplicate removal, decontamination, BPE.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All stages except the
last preserve the input columns, regardless of how extra columns are named. Every stage processes texts of any length
without truncation, accepts null ids, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, length, lit, size

from matchform.llm import bpe, decontamination, language, line_dedup, simhash
from matchform.llm.corpus import (
    is_held_out,
    pack_columns,
    read_corpus_table,
    stage,
    unpack_columns,
    sanitize_text,
)
from matchform.runtime import repartition_for_parallelism

MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a combined target-language share below 50%.

    The language model is fitted on the ``lang`` column of ``docs``. All learned languages are targets unless
    ``languages`` is given. Texts that mix several target languages are kept, and duplicate rows are kept or dropped
    together. If there are no language labels to train on, every text that contains a letter is kept.
    """
    docs = repartition_for_parallelism(docs, "doc_id")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    target_languages = col("languages")
    if languages is not None:
        target_languages = F.filter(
            target_languages, lambda detected: detected["lang"].isin(list(languages))
        )
    target_share = aggregate(
        target_languages["share"], lit(0.0), lambda acc, share: acc + share
    )
    return unpack_columns(
        language.with_language(pack_columns(docs), model).filter(
            target_share >= MIN_LANGUAGE_SHARE
        ),
        docs.columns,
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop texts that are null or blank afterwards, and recompute ``n_chars``.

    A recurring line is kept in the first document that contains it. Otherwise a large cluster of near duplicates
    would lose all of its shared text before the next stage could select a representative. Duplicate rows count as
    one document and are all retained.
    """
    cleaned_df = line_dedup.drop_recurring_lines(
        pack_columns(docs), keep_first=True
    ).filter(col("text").rlike(r"\S"))
    return unpack_columns(
        cleaned_df, docs.columns, {"n_chars": length("text").cast("bigint")}
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Duplicate rows are reduced to one.

    Null and blank texts have no words and form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``, including their duplicate rows.

    Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and whether the ids decode to the text. Null text counts as empty."""
    encoded_df = bpe.with_round_trip(docs.select("doc_id", "text"))
    round_trip = col("decoded") == sanitize_text()
    return encoded_df.select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, languages: Sequence[str] | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, optionally keeping only the given ``languages``.

    The output of each stage is materialized to shared storage and read back.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        if stage_fn is keep_known_languages:
            stage_fn = partial(stage_fn, languages=languages)
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
