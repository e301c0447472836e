"""Exact substring deduplication across a corpus, using one suffix array per shard.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Texts are partitioned by
content so that sharding loses no matches. Each window of the minimum length has an anchor (minimizer), the minimum
hash of its n-grams, and consecutive windows with the same anchor form a chunk. Identical windows have the same
anchor, so they land in the same shard, whose suffix array finds them by comparing bytes. Hashes are only used for
routing.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
)

from matchform.llm.buffers import iter_row_slices
from matchform.llm.corpus import document_key, stage, to_utf8_bytes, join_doc_results
from matchform.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from matchform.operators.keyed import lookup_join
from matchform.runtime import shuffle_partitions

MIN_LENGTH = 200

# If an anchor's distinct chunks total more bytes than this, they are re-chunked with a longer n-gram.
MAX_ANCHOR_BYTES = 1 << 18

# N-gram sizes as fractions of the window length. Longer n-grams give more chunks, but fewer chunks per anchor.
_GRAM_FRACTIONS = (0.32, 0.85, 1)

_SHARD_BYTES = 1 << 19
_WINDOW_BATCH_SIZE = 1 << 16
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining progressively longer, possibly overlapping ones."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_grams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every byte n-gram with a position-weighted sum followed by bit mixing."""
    factors = (np.uint64(pow(_GOLDEN_RATIO, 2**level, 2**64)) for level in count())
    sums = _sliding_reduce(
        data.astype(np.uint64),
        ngram_size,
        lambda left, right: left * next(factors) + right,
    )
    return ((sums ^ sums >> np.uint64(29)) * np.uint64(_GOLDEN_RATIO)).view(np.int64)


def _chunk_text(text: bytes, min_length: int, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield a text's chunks as four-row arrays: anchor, start, end, and whether the anchor n-gram repeats nearby."""
    data = np.frombuffer(text, np.uint8)
    ngrams_per_window = min_length - ngram_size + 1
    for offset in range(0, len(data) - min_length + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_grams(
            data[offset : offset + _WINDOW_BATCH_SIZE + min_length - 1], ngram_size
        )
        anchors = _sliding_reduce(hashes, ngrams_per_window, np.minimum)
        bounds = np.concatenate(
            ([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)])
        )
        # Periodic text has the same anchor throughout. Split long runs to keep every chunk shorter than two windows.
        for run in np.flatnonzero(bounds[1:] - bounds[:-1] > ngrams_per_window)[::-1]:
            bounds = np.insert(
                bounds,
                run + 1,
                np.arange(bounds[run], bounds[run + 1], ngrams_per_window)[1:],
            )
        anchors = anchors[bounds[:-1]]
        sorted_hashes = np.sort(hashes)
        repeats_nearby = (
            sorted_hashes.searchsorted(anchors, "right")
            - sorted_hashes.searchsorted(anchors)
            > 1
        )
        yield np.array(
            [
                anchors,
                bounds[:-1] + offset,
                bounds[1:] + (offset + min_length - 1),
                repeats_nearby,
            ]
        )


def _compute_chunk_bounds(
    texts: DataFrame, min_length: int, ngram_size: int
) -> DataFrame:
    """Return one row per text, replacing its bytes with the chunk bounds from ``_chunk_text`` as ``pieces``."""

    @arrow_udf("array<struct<anchor: bigint, start: int, end: int, echoes: int>>")
    def chunk_batch(batch: pa.Array) -> pa.Array:
        empty = np.empty((4, 0), np.int64)
        chunks_per_text = [
            np.hstack([empty, *_chunk_text(text.as_py(), min_length, ngram_size)])
            for text in batch
        ]
        fields = np.hstack([empty, *chunks_per_text])
        chunks = pa.StructArray.from_arrays(
            [fields[0], *fields[1:].astype(np.int32)],
            ["anchor", "start", "end", "echoes"],
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *(text_chunks.shape[1] for text_chunks in chunks_per_text)]),
            chunks,
        )

    return texts.select("owner", "copies", chunk_batch("data").alias("pieces"))


def _find_candidate_chunks(
    texts: DataFrame, min_length: int, ngram_size: int
) -> DataFrame:
    """Return the chunks that may contain a duplicate, with their ``data``. Anchors that occur only once are pruned."""
    bounds = stage(_compute_chunk_bounds(texts, min_length, ngram_size)).select(
        "owner", "copies", inline("pieces")
    )
    occurrences = F.sum(col("copies") + col("echoes"))
    anchor_counts = bounds.groupBy("anchor").agg(
        F.count("*").alias("n_pieces"), occurrences.alias("occurrences")
    )
    repeated_anchors = stage(
        anchor_counts.filter(col("occurrences") > 1).drop("occurrences")
    )
    candidates = lookup_join(
        bounds, repeated_anchors, ["anchor"], ["owner", "start"], "n_pieces"
    ).filter(isnotnull("n_pieces"))
    deduplicated = candidates.groupBy("owner", "start", "end", "anchor").agg(
        F.sum("copies").alias("copies")
    )
    chunks = sort_array(collect_list(struct("start", "end", "anchor", "copies")))
    chunks_by_owner = stage(deduplicated.groupBy("owner").agg(chunks.alias("pieces")))

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_row_slices(batch["data"])
        ):
            data, parents = rows["data"].to_pylist(), pc.list_parent_indices(
                rows["pieces"]
            )
            start, end, anchor, copies = rows["pieces"].flatten().flatten()
            ranges = zip(
                *(column.to_numpy().tolist() for column in (parents, start, end))
            )
            chunk_data = pa.array(
                [data[parent][low:high] for parent, low, high in ranges], pa.binary()
            )
            yield pa.record_batch(
                [rows["owner"].take(parents), start, anchor, copies, chunk_data],
                names=schema.names,
            )

    schema = deduplicated.select("owner", "start", "anchor", "copies").schema.add(
        "data", "binary"
    )
    return (
        texts.select("owner", "data")
        .join(chunks_by_owner, "owner")
        .mapInArrow(extract_chunks, schema)
    )


def _search_shard(chunks: Sequence[dict], min_length: int) -> pa.RecordBatch:
    """Return the id (``piece``) and repeated ``spans`` of each chunk in a shard that contains duplicates."""
    sizes = np.array([len(chunk["data"]) for chunk in chunks])
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    # Terminate each chunk with a unique sentinel so that common prefixes cannot cross chunk boundaries.
    symbols = np.frombuffer(
        b"".join(chunk["data"] + b" " for chunk in chunks), np.uint8
    ) + np.int32(len(chunks))
    symbols[ends] = np.arange(len(chunks))[::-1]

    previous, lcp = compute_permuted_lcp(symbols, build_suffix_array(symbols))
    repeated = lcp >= min_length
    repeated[previous[repeated]] = True
    # Identical chunks were deduplicated upstream, so every window of a chunk with multiple copies is a duplicate.
    for chunk, start, end in zip(chunks, starts.tolist(), ends.tolist()):
        if chunk["copies"] > 1:
            repeated[start : end - min_length + 1] = True

    windows = np.flatnonzero(repeated)
    first_windows = windows[np.diff(windows, prepend=-2 * min_length) > min_length]
    last_windows = windows[
        np.diff(windows, append=len(symbols) + min_length) > min_length
    ]
    chunk_indices = ends.searchsorted(first_windows)
    bounds = (
        np.array([first_windows, last_windows + min_length]) - starts[chunk_indices]
    )
    spans = pa.StructArray.from_arrays(list(bounds.astype(np.int32)), ["start", "end"])
    matched_indices, offsets = np.unique(chunk_indices, return_index=True)
    chunk_ids = pa.array(
        [chunks[index]["piece"] for index in matched_indices], pa.binary()
    )
    return pa.record_batch(
        {
            "piece": chunk_ids,
            "spans": pa.ListArray.from_arrays(
                np.append(offsets, len(chunk_indices)), spans
            ),
        }
    )


def _build_full_chunk_spans(chunks: Sequence[dict]) -> pa.RecordBatch:
    """Return one full-length span per chunk, as ``_search_shard`` would when every chunk has multiple copies."""
    ends = np.array([len(chunk["data"]) for chunk in chunks], np.int32)
    spans = pa.StructArray.from_arrays([np.zeros_like(ends), ends], ["start", "end"])
    chunk_ids = pa.array([chunk["piece"] for chunk in chunks], pa.binary())
    return pa.record_batch(
        {
            "piece": chunk_ids,
            "spans": pa.ListArray.from_arrays(np.arange(len(chunks) + 1), spans),
        }
    )


def _search_shards(chunks: DataFrame, min_length: int) -> DataFrame:
    """Repartition distinct chunks by anchor and search them shard by shard, never splitting an anchor across shards.

    Anchors whose chunks all have multiple copies skip the suffix array, since it could not mark any more bytes.
    """

    def process_shard(shard: Sequence[dict], all_duplicated: bool) -> pa.RecordBatch:
        return (
            _build_full_chunk_spans(shard)
            if all_duplicated
            else _search_shard(shard, min_length)
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, sizes = defaultdict(list), Counter()
        for _, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("anchor"),
        ):
            anchor_chunks = list(rows)
            all_duplicated = all(chunk["copies"] > 1 for chunk in anchor_chunks)
            shards[all_duplicated] += anchor_chunks
            sizes[all_duplicated] += sum(len(chunk["data"]) for chunk in anchor_chunks)
            if sizes[all_duplicated] >= _SHARD_BYTES:
                yield process_shard(shards.pop(all_duplicated), all_duplicated)
                del sizes[all_duplicated]
        for all_duplicated, shard in shards.items():
            yield process_shard(shard, all_duplicated)

    partitioned = chunks.repartition(
        shuffle_partitions(chunks.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        search_partition, f"piece binary, spans {_SPANS_SCHEMA}"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``spans`` array per ``owner``."""
    window = Window.partitionBy("owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_ids = spans.withColumn("opens", col("start") > prev_max_end).withColumn(
        "run", count_if("opens").over(window)
    )
    merged = with_run_ids.groupBy("owner", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("owner").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _find_repeated_spans(
    texts: DataFrame, min_length: int, ngram_sizes: Sequence[int], max_anchor_bytes: int
) -> DataFrame:
    """Return the repeated ``spans`` of each owner that has any, given ``owner``, ``data`` and ``copies`` columns.

    A line shared by many distinct texts can skew one anchor with an unbounded number of chunks. Those chunks are
    processed recursively with the next n-gram size. The last size is the full window, leaving one chunk per anchor.
    """
    chunks = stage(
        _find_candidate_chunks(texts, min_length, ngram_sizes[0]).withColumn(
            "piece", unhex(sha2("data", 256))
        )
    )
    distinct_chunks = stage(
        chunks.groupBy("anchor", "piece", "data").agg(F.sum("copies").alias("copies"))
    )

    anchor_sizes = distinct_chunks.groupBy("anchor").agg(
        F.sum(length("data")).alias("n_bytes"), F.count("*").alias("n_pieces")
    )
    skewed_anchors = stage(
        anchor_sizes.filter(
            (col("n_bytes") > max_anchor_bytes) & lit(len(ngram_sizes) > 1)
        ).drop("n_bytes")
    )
    if skewed_anchors.isEmpty():
        chunk_spans = _search_shards(distinct_chunks, min_length)
    else:
        flagged = lookup_join(
            distinct_chunks, skewed_anchors, ["anchor"], ["piece"], "n_pieces"
        )
        skewed_chunks = stage(
            flagged.filter(isnotnull("n_pieces")).select(
                col("piece").alias("owner"), "data", "copies"
            )
        )
        chunk_spans = _search_shards(flagged.filter(isnull("n_pieces")), min_length)
        chunk_spans = chunk_spans.union(
            _find_repeated_spans(
                skewed_chunks, min_length, ngram_sizes[1:], max_anchor_bytes
            )
        )

    chunk_offsets = chunks.select("owner", col("start").alias("offset"), "piece")
    spans = lookup_join(
        chunk_offsets, stage(chunk_spans), ["piece"], ["owner", "offset"]
    ).select("owner", "offset", inline("spans"))
    return _merge_spans(
        spans.selectExpr("owner", "offset + start AS start", "offset + end AS end")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, removed: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in removed for bound in (span["start"], span["end"])),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        (
            remove_from_text(text.as_py(), removed.as_py())
            for text, removed in zip(texts, spans)
        ),
        pa.binary(),
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Add each text's duplicate byte ranges as ``removed`` and its remaining bytes as ``kept``.

    A byte is removed if it lies in a substring of ``min_length`` UTF-8 bytes that also occurs elsewhere, in the same
    row or another; overlapping occurrences count. All occurrences are removed. ``kept`` is binary because removal
    may split a character. ``max_anchor_bytes`` bounds memory per shard and does not affect the result.

    Null and empty texts keep no bytes, and texts shorter than ``min_length`` are kept in full. Identical rows count
    as duplicates of each other. Very long texts are searched in full, chunked across many shards, and empty input
    gives empty output. Ids may be null or non-unique. Existing ``removed`` and ``kept`` columns are replaced.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive.")
    ngram_sizes = sorted(
        {math.ceil(min_length * fraction) for fraction in _GRAM_FRACTIONS}
    )
    texts = docs.select(
        document_key().alias("owner"),
        to_utf8_bytes().alias("data"),
        lit(1).cast("bigint").alias("copies"),
    )
    spans = stage(
        _find_repeated_spans(texts, min_length, ngram_sizes, max_anchor_bytes)
    ).withColumnRenamed("owner", "doc")
    removed = coalesce("spans", array())
    return join_doc_results(
        docs,
        spans,
        {
            "removed": removed,
            "kept": arrow_udf(_remove_spans, "binary")(to_utf8_bytes(), removed),
        },
    )
