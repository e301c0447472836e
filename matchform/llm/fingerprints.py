"""Locality-sensitive text fingerprints based on quartile bucket digests. Similar texts get similar digests.

Based on Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013). The digests are not compatible with
TLSH: they use 256 buckets and are defined for texts of any length.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from matchform.llm.corpus import to_utf8_bytes

NUM_BUCKETS = 256

# A triplet is the first byte of a sliding window plus any two of its other bytes.
_WINDOW_SIZE = 5
_TRIPLETS = tuple(combinations(range(1, _WINDOW_SIZE), 2))
_BLOCK_BYTES = 1 << 15

_LENGTH_CODES_PER_DOUBLING = 4
_RATIO_SCALE = 255

# Cost of a bucket whose quartile levels differ by 0, 1, 2 or 3 between two digests, and the expected cost of an
# active bucket when the levels are independent.
_GAP_COSTS = np.array([0, 1, 2, 6])
_UNRELATED_COST = 26 / 15
_COST_PER_DOUBLING = 0.1
_COST_PER_RATIO = 0.1


def count_triplet_buckets(data: bytes) -> np.ndarray:
    """Count the triplets in each hash bucket. A window starts at every byte, and trailing windows are zero-padded."""
    padded = np.frombuffer(data + bytes(_WINDOW_SIZE - 1), np.uint8)
    counts = np.zeros(NUM_BUCKETS, np.int64)
    second_offsets, third_offsets = map(list, zip(*_TRIPLETS))
    salts = np.arange(1, len(_TRIPLETS) + 1, dtype=np.uint32)[:, None] << 24
    for start in range(0, len(data), _BLOCK_BYTES):
        block = padded[start : start + _BLOCK_BYTES + _WINDOW_SIZE - 1].astype(
            np.uint32
        )
        shifted = np.lib.stride_tricks.sliding_window_view(
            block, len(block) - _WINDOW_SIZE + 1
        )
        hashes = (
            salts
            | shifted[0] << 16
            | shifted[second_offsets] << 8
            | shifted[third_offsets]
        ) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        hashes *= np.uint32(0x85EBCA6B)
        counts += np.bincount((hashes >> 24).ravel(), minlength=NUM_BUCKETS)
    return counts


def digest(data: bytes) -> str:
    """Return a digest of 134 hex digits: one log-length byte, two quartile ratio bytes, and two bits per bucket."""
    counts = count_triplet_buckets(data)
    quartiles = np.sort(counts)[NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    lower, median, upper = quartiles.tolist()
    length_code = int(_LENGTH_CODES_PER_DOUBLING * math.log2(len(data) + 1))
    header = bytes(
        [
            length_code,
            _RATIO_SCALE * lower // max(upper, 1),
            _RATIO_SCALE * median // max(upper, 1),
        ]
    )
    levels = np.searchsorted(quartiles, counts).reshape(-1, 4)
    return (header + (levels @ [64, 16, 4, 1]).astype(np.uint8).tobytes()).hex()


def _unpack_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the header bytes and bucket levels, with one row per digest."""
    raw = np.frombuffer(bytes.fromhex("".join(digests.to_pylist())), np.uint8).reshape(
        -1, 3 + NUM_BUCKETS // 4
    )
    levels = raw[:, 3:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3
    return raw[:, :3].astype(np.int16), levels.reshape(-1, NUM_BUCKETS).astype(np.int8)


def _compute_distances(ones: pa.Array, others: pa.Array) -> pa.Array:
    (header, levels), (other_header, other_levels) = _unpack_digests(
        ones
    ), _unpack_digests(others)
    # Ignore buckets at the lowest level in both digests: they carry no signal and dominate when both texts are short.
    n_active = np.maximum(np.count_nonzero(levels | other_levels, axis=1), 1)
    body_cost = _GAP_COSTS[np.abs(levels - other_levels)].sum(axis=1) / (
        _UNRELATED_COST * n_active
    )
    header_diffs = np.abs(header - other_header)
    length_cost = _COST_PER_DOUBLING * header_diffs[:, 0] / _LENGTH_CODES_PER_DOUBLING
    ratio_cost = _COST_PER_RATIO * header_diffs[:, 1:].sum(axis=1) / _RATIO_SCALE
    return pa.array(np.minimum(body_cost + length_cost + ratio_cost, 1.0))


def _compute_digests(texts: pa.Array) -> pa.Array:
    return pa.array([digest(text.as_py()) for text in texts], pa.string())


def fingerprint(text: str | Column) -> Column:
    """Return the digest of the full text. Null and empty texts get an all-zero digest."""
    return arrow_udf(_compute_digests, "string")(to_utf8_bytes(text))


def fingerprint_distance(left: str | Column, right: str | Column) -> Column:
    """Return the distance between two fingerprints, from 0 (equal) to 1. Null is treated as the empty text's digest."""
    empty_digest = lit(digest(b""))
    return arrow_udf(_compute_distances, "double")(
        coalesce(left, empty_digest), coalesce(right, empty_digest)
    )


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the similarity of two fingerprints, from 1 (equal) down to 0 (unrelated texts)."""
    return 1 - fingerprint_distance(left, right)


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle. Identical texts, including duplicate rows, get the same value.

    Long texts are processed in blocks. Document IDs are not used, and an existing ``fingerprint`` column is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))
