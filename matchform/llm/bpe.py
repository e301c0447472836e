"""Byte-level BPE encoding and decoding of DataFrame columns. Neither requires a shuffle."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from matchform.llm.buffers import (
    build_binary_array,
    gather_and_concat,
    get_list_offsets,
    iter_row_slices,
)
from matchform.llm.corpus import to_utf8_bytes
from matchform.llm.pretokens import split_pretokens
from matchform.llm.vocabulary import Encoder, load_vocabulary

_PRETOKEN_CACHE_SIZE = 200_000
_ID_BYTES = 4


def _encode(
    batches: Iterator[pa.Array], vocabulary: SimpleNamespace
) -> Iterator[pa.Array]:
    """Yield token ids for a task's texts, slice by slice. Each distinct pre-token is encoded at most once per slice."""
    encoder = Encoder(vocabulary)

    @lru_cache(_PRETOKEN_CACHE_SIZE)
    def encode_pretoken(pretoken: bytes) -> bytes:
        return array("i", encoder.encode(pretoken)).tobytes()

    for texts in (
        batch[row_slice] for batch in batches for row_slice in iter_row_slices(batch)
    ):
        pretokens, offsets = split_pretokens(
            texts, vocabulary.classes, vocabulary.specials
        )
        encoded = pa.array(
            list(map(encode_pretoken, pretokens.dictionary.to_numpy(False))),
            pa.binary(),
        )
        id_buffer, byte_offsets = gather_and_concat(encoded, pretokens.indices, offsets)
        yield pa.ListArray.from_arrays(
            byte_offsets // _ID_BYTES, id_buffer.view(np.int32)
        )


def _decode(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    # Viewed as unsigned, negative ids are out of range too, so they are clamped to the table's empty last entry.
    ids = np.minimum(
        id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32),
        len(token_bytes) - 1,
    )
    decoded_bytes = build_binary_array(
        *gather_and_concat(token_bytes, pa.array(ids), get_list_offsets(id_lists))
    )
    return pa.array(
        (text.as_py().decode(errors="replace") for text in decoded_bytes), pa.string()
    )


def with_token_ids(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add an ``ids`` column of token ids, matching the tokenizers library without added special tokens.

    A special token string within a text is encoded as that token. Null and empty texts produce an empty array, and
    texts are never truncated. Rows are encoded independently, including duplicates. An existing ``ids`` column is
    overwritten.
    """
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode(batches, vocabulary_broadcast.value)

    return docs.withColumn("ids", encode(to_utf8_bytes()))


def with_decoded_text(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced
    with U+FFFD. An existing ``decoded`` column is overwritten.
    """
    token_bytes_broadcast = df.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path).token_bytes
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _decode(batch[row_slice], token_bytes_broadcast.value)
            for batch in batches
            for row_slice in iter_row_slices(batch)
        )

    return df.withColumn(
        "decoded", decode(coalesce("ids", F.array()).cast("array<int>"))
    )


def with_round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded_text``, using one Python worker per task instead of two."""
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    @arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode(batches, vocabulary_broadcast.value):
            yield pa.StructArray.from_arrays(
                [ids, _decode(ids, vocabulary_broadcast.value.token_bytes)],
                ["ids", "decoded"],
            )

    result_df = docs.withColumn("ids", encode_and_decode(to_utf8_bytes()))
    return result_df.withColumns(
        {"ids": result_df["ids"]["ids"], "decoded": result_df["ids"]["decoded"]}
    )
