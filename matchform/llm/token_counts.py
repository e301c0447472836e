"""Count tokens per document without materializing the document's token ids."""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from matchform.llm.buffers import iter_row_slices
from matchform.llm.corpus import stage, to_utf8_bytes
from matchform.llm.pretokens import split_pretokens
from matchform.llm.vocabulary import Encoder, load_vocabulary
from matchform.operators.keyed import lookup_join

# Together these bound the broadcast side of the join at 20 MB.
MAX_COMMON_PRETOKENS = 250_000
_MAX_COMMON_PRETOKEN_LENGTH = 64


def _frequencies(
    texts: pa.Array, vocabulary: SimpleNamespace
) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Return the text index, pre-token and count for each distinct pre-token of each text, ordered by text index."""
    pretokens, bounds = split_pretokens(texts, vocabulary.classes, vocabulary.specials)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs, counts = np.unique(
        text_indices << 32 | pretokens.indices.to_numpy(), return_counts=True
    )
    return (
        pairs >> 32,
        pa.DictionaryArray.from_arrays(pairs.astype(np.int32), pretokens.dictionary),
        counts,
    )


def _count_pretoken_tokens(texts: DataFrame, vocabulary_bc: Broadcast) -> DataFrame:
    """Return each distinct ``pretoken`` with its document frequency (``n_docs``) and BPE token count (``pieces``)."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                _, pretokens, _ = _frequencies(
                    batch["text"][row_slice], vocabulary_bc.value
                )
                n_docs = np.bincount(pretokens.indices.to_numpy())
                yield pa.record_batch(
                    {"pretoken": pretokens.dictionary, "n_docs": n_docs}
                )

    @arrow_udf("bigint")
    def count_bpe_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary_bc.value)
        for pretokens in batches:
            yield pa.array(
                [
                    len(encoder.encode(pretoken))
                    for pretoken in pretokens.to_numpy(False)
                ],
                pa.int64(),
            )

    partial_counts = texts.select("text").mapInArrow(
        count_documents, "pretoken binary, n_docs bigint"
    )
    doc_frequencies = partial_counts.groupBy("pretoken").agg(
        F.sum("n_docs").alias("n_docs")
    )
    return doc_frequencies.withColumn("pieces", count_bpe_tokens("pretoken"))


def _is_common(pretoken_stats: DataFrame, limit: int) -> Column:
    """Flag the most frequent short pre-tokens. A small histogram sets the cutoff, avoiding a single-task ranking."""
    bucket = floor(8 * log2("n_docs")) * 16 + pmod(xxhash64("pretoken"), lit(16))
    is_short = length("pretoken") <= _MAX_COMMON_PRETOKEN_LENGTH
    for cutoff, count in sorted(
        pretoken_stats.filter(is_short).groupBy(bucket).count().collect(), reverse=True
    ):
        if (limit := limit - count) < 0:
            return is_short & (bucket > cutoff)
    return is_short


def _join_common(
    texts: DataFrame, vocabulary_bc: Broadcast, common_bc: Broadcast
) -> DataFrame:
    """Return each text's token count from common pre-tokens, and the frequencies of the remaining ``rare`` ones."""

    def join_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        text_indices, pretokens, counts = _frequencies(
            rows["text"], vocabulary_bc.value
        )
        matched_counts = common_bc.value["pieces"].take(
            pc.index_in(pretokens.dictionary, common_bc.value["pretoken"])
        )
        token_counts = matched_counts.fill_null(0).to_numpy()[
            pretokens.indices.to_numpy()
        ]
        rare = np.flatnonzero(token_counts == 0)
        entries = pa.StructArray.from_arrays(
            [pretokens.take(rare).dictionary_decode(), counts[rare]],
            ["pretoken", "frequency"],
        )
        columns = {
            "doc_id": rows["doc_id"],
            "n_bytes": pc.binary_length(rows["text"]).cast(pa.int64()),
            "common_tokens": np.bincount(
                text_indices, token_counts * counts, len(rows)
            ).astype(np.int64),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(text_indices[rare], np.arange(len(rows) + 1)), entries
            ),
        }
        return pa.record_batch(columns)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            join_batch(batch[row_slice])
            for batch in batches
            for row_slice in iter_row_slices(batch["text"])
        )

    added_schema = "n_bytes bigint, common_tokens bigint, rare array<struct<pretoken: binary, frequency: bigint>>"
    return texts.mapInArrow(
        join_partition, f"doc_id {dict(texts.dtypes)['doc_id']}, {added_schema}"
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_common_pretokens: int = MAX_COMMON_PRETOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, the number of ids that ``bpe.with_token_ids`` would produce.

    BPE runs once per distinct pre-token in the corpus. The resulting token counts are joined to each document's
    pre-token frequencies and summed. Up to ``max_common_pretokens`` of the most frequent pre-tokens use a map-side
    broadcast join and the rest use a shuffle join; this limit affects performance but not the result.

    Each input row produces one output row, including duplicate rows and rows with a null id. Null and empty texts
    have 0 tokens, long texts are counted in full, and other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary_bc = sc.broadcast(load_vocabulary(tokenizer_path))
    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    pretoken_stats = stage(_count_pretoken_tokens(texts, vocabulary_bc))

    is_common = _is_common(pretoken_stats, max_common_pretokens)
    common_lookup = (
        pretoken_stats.filter(is_common).select("pretoken", "pieces").toArrow()
    )
    joined = _join_common(
        texts, vocabulary_bc, sc.broadcast(common_lookup.combine_chunks())
    )
    partial_counts = stage(joined.withColumn("row_no", monotonically_increasing_id()))

    rare_pretokens = partial_counts.select("row_no", inline("rare"))
    rare_counts = lookup_join(
        rare_pretokens,
        pretoken_stats.filter(~is_common),
        ["pretoken"],
        ["row_no"],
        "n_docs",
    )
    rare_sums = rare_counts.groupBy("row_no").agg(
        F.sum(col("frequency") * col("pieces")).alias("rare_tokens")
    )
    n_tokens = col("common_tokens") + coalesce("rare_tokens", lit(0))
    return partial_counts.join(rare_sums, "row_no", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
