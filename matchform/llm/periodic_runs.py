"""Detection of word sequences that repeat with a fixed period, as seen in spam and degenerate model output.

1. Every word in a run occurs at least ``min_repeats`` times in that run. A word that is rarer than that within its
   segment cannot be part of a run, so the segment is split there. The parts are recounted and split again until all
   are stable. Ordinary prose leaves no candidate segments.
2. Each candidate segment is compared with itself at increasing lags. A long enough span of matches is a run, and
   the first lag at which it appears is its smallest period.

Each document is processed within its input partition, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from matchform.llm.corpus import pack_columns, unpack_columns, to_utf8_bytes

MIN_LENGTH = 24
MIN_REPEATS = 3

_WHITESPACE_BYTES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_RESULT_SCHEMA = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: binary>"

Run = tuple[int, int, int]


def find_candidate_segments(
    words: Sequence, min_length: int, min_repeats: int
) -> Iterator[tuple[int, int]]:
    """Yield the bounds of each maximal segment of ``min_length`` or more words, all occurring ``min_repeats``+ times.

    Each segment is scanned from both ends at once, and only the smaller side of a split is recounted. This keeps the
    cost at O(n log n) even when every split removes only one word.
    """
    frequent_words = {
        word for word, count in Counter(words).items() if count >= min_repeats
    }
    frequent_mask = bytes(map(frequent_words.__contains__, words))
    pending = [
        match.span() for match in re.finditer(b"\x01{%d,}" % min_length, frequent_mask)
    ]
    while pending:
        start, end = pending.pop()
        counts, offset = Counter(words[start:end]), 0
        while end - start >= min_length and 2 * offset < end - start:
            left, right = start + offset, end - 1 - offset
            if counts[words[left]] < min_repeats:
                subsegment, start = (start, left), left + 1
            elif counts[words[right]] < min_repeats:
                subsegment, end = (right + 1, end), right
            else:
                offset += 1
                continue
            counts.subtract(words[slice(*subsegment)])
            if offset >= min_length:
                pending.append(subsegment)
            offset = 0
        if end - start >= min_length:
            yield start, end


def _stretches(
    ids: np.ndarray, lag: int, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the spans with period ``lag`` around ``blocks``, each equal to the block after it.

    Checking adjacent blocks is enough: if a span extended a full block further, that block would have matched too.
    """
    nearby_blocks = np.unique(blocks[:, None] + [-lag, 0, lag])
    positions = (nearby_blocks[:, None] + np.arange(lag)).ravel()
    positions = positions[slice(*np.searchsorted(positions, [0, len(ids) - lag]))]
    matches = positions[ids[positions] == ids[lag:][positions]]
    return (
        matches[np.diff(matches, prepend=-2) > 1],
        matches[np.diff(matches, append=len(ids) + 1) > 1] + 1 + lag,
    )


def _find_segment_runs(
    ids: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[Run]:
    """Yield the periodic runs in a segment.

    Comparing at every lag would take quadratic time. However, a run of period q contains two equal q-word blocks
    aligned to multiples of q, and rolling hashes test all such blocks in O(n log n). Words are compared only around
    equal blocks outside known runs, so a long text with many different periods does not need a full pass per period.
    """
    size, seen_spans = len(ids), set()
    powers = np.cumprod(np.full(size, _HASH_BASE))
    prefix_hashes = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(ids.astype(np.uint64) * powers)]
    )
    covered_until = np.zeros(size, np.int64)

    def find_candidate_blocks(lags: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        n_blocks = size // lags - 1
        lag = np.repeat(lags, n_blocks)
        pair_start = (
            np.arange(len(lag)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
        ) * lag
        pair_mid = pair_start + lag
        pair_end = pair_start + 2 * lag
        hashes_match = (prefix_hashes[pair_mid] - prefix_hashes[pair_start]) * powers[
            lag - 1
        ] == prefix_hashes[pair_end] - prefix_hashes[pair_mid]
        is_candidate = hashes_match & (covered_until[pair_start] < pair_end)
        candidate_lags, bounds = np.unique(lag[is_candidate], return_index=True)
        return zip(
            candidate_lags.tolist(), np.split(pair_start[is_candidate], bounds[1:])
        )

    max_lag = size // min_repeats
    for min_lag in (1 << bit for bit in range(max_lag.bit_length())):
        for lag, blocks in find_candidate_blocks(
            np.arange(min_lag, min(2 * min_lag, max_lag + 1))
        ):
            starts, ends = _stretches(ids, lag, blocks)
            long_enough = ends - starts >= max(min_length, min_repeats * lag)
            for start, end in (
                set(zip(starts[long_enough].tolist(), ends[long_enough].tolist()))
                - seen_spans
            ):
                seen_spans.add((start, end))
                covered_until[start:end] = np.maximum(covered_until[start:end], end)
                yield start, end - start, lag


def find_runs(
    words: Sequence, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> list[Run]:
    """Return ``(start, length, period)`` for every run, sorted by start and then by period."""
    runs = []
    for segment_start, segment_end in find_candidate_segments(
        words, min_length, min_repeats
    ):
        vocab = {}
        ids = np.array(
            [
                vocab.setdefault(word, len(vocab))
                for word in words[segment_start:segment_end]
            ],
            np.int32,
        )
        runs += [
            (segment_start + start, length, period)
            for start, length, period in _find_segment_runs(
                ids, min_length, min_repeats
            )
        ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse_runs(text: bytes, runs: Sequence[Run]) -> bytes:
    """Remove the bytes from the end of each run's first period to the end of its last word."""
    data = np.frombuffer(text, np.uint8)
    word_ends = np.flatnonzero(
        np.diff(np.isin(data, _WHITESPACE_BYTES), prepend=True, append=True)
    )[1::2]
    keep_mask = np.ones(len(data), bool)
    for start, length, period in runs:
        keep_mask[word_ends[start + period - 1] : word_ends[start + length - 1]] = False
    return data[keep_mask].tobytes()


def with_periodic_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add ``runs``, each with its ``start``, ``length`` and ``period`` in words, and the ``collapsed`` text.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal periodic span of at least
    ``min_length`` words and ``min_repeats`` periods. Runs may overlap or nest, and are sorted by start, then period.
    The collapsed text omits every word after the first period of any run, along with its preceding whitespace. All
    other whitespace is preserved.

    Texts are searched in full, using about 150 bytes of memory per word. A null or empty text has no runs and is
    returned unchanged as the collapsed text. Duplicate rows each get a result, and empty input gives empty output.
    Existing ``runs`` and ``collapsed`` columns are replaced.
    """
    if min_repeats < 3 or min_length < 1:
        raise ValueError("A run has at least three periods and one word.")
    arrow_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    def process_text(text: pa.Scalar) -> tuple[list[Run], bytes | None]:
        runs = find_runs(text.as_py().split(), min_length, min_repeats)
        return runs, _collapse_runs(text.as_py(), runs) if runs else None

    @arrow_udf(_RESULT_SCHEMA)
    def detect_runs(texts: pa.Array) -> pa.Array:
        return pa.array(map(process_text, texts), arrow_type)

    new_columns = {
        "runs": col("found.runs"),
        "collapsed": coalesce(col("found.collapsed").cast("string"), "text"),
    }
    return unpack_columns(
        pack_columns(docs).withColumn("found", detect_runs(to_utf8_bytes())),
        docs.columns,
        new_columns,
    )
