"""SimHash fingerprints of sliding word windows and near-duplicate search, using only built-in Spark SQL functions.

A window's fingerprint is the bitwise majority of its word hashes. Short words are hashed together with the next word;
otherwise all windows that repeat "the" and "of" would look alike. Very small windows have too few words for a
meaningful majority and are hashed as a single phrase.

Fingerprints are split into ``radius // 2 + 1`` blocks. Two fingerprints within the Hamming radius differ by at most one
bit in some block, so probing every block and its one-bit variants finds every such pair (Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    collect_set,
    explode,
    get,
    lit,
    octet_length,
    transform,
    when,
    xxhash64,
)

MAX_PHRASE_WORDS = 4
MAX_RADIUS = 15

# Sizes above MAX_PHRASE_WORDS are odd to avoid ties in the majority vote. The last exceeds any possible text length.
WINDOW_SIZES = (
    1,
    2,
    3,
    4,
    5,
    7,
    11,
    15,
    23,
    31,
    47,
    *(2**power - 1 for power in range(6, 31)),
)

_MAX_UNROLLED_SIZE = 63
_SHORT_WORD_BYTES = 3
_FINGERPRINT_BITS = 64

# Maximum number of rows in an index's broadcast filter. A prime number.
_FILTER_SLOTS = 2_097_143


def _with_bitwise_majority(
    df: DataFrame, keep_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and a ``fingerprint`` column holding the bitwise majority of 2**k - 1 SQL expressions.

    All 64 bit positions are counted at once: a full adder turns three values of one weight into one of that weight
    and one of the next. The value left at the highest weight is the top bit of each count, which is the majority.
    """
    exprs_by_weight, alias_ids = {0: list(features)}, count()
    while any(len(exprs) > 1 for exprs in exprs_by_weight.values()):
        results = []
        for weight, exprs in exprs_by_weight.items():
            while len(exprs) >= 3:
                a, b, c, *exprs = exprs
                results += [
                    (weight, f"({a} ^ {b}) ^ {c}"),
                    (weight + 1, f"({a} & {b}) | (({a} ^ {b}) & {c})"),
                ]
            results += [(weight, expr) for expr in exprs]
        exprs_by_weight, columns = defaultdict(list), []
        for weight, expr in results:
            exprs_by_weight[weight].append(f"bits{next(alias_ids)}")
            columns.append(f"{expr} AS {exprs_by_weight[weight][-1]}")
        df = df.selectExpr(*keep_cols, *columns)
    return df.selectExpr(
        *keep_cols, f"{exprs_by_weight[max(exprs_by_weight)][0]} AS fingerprint"
    )


def _long_window_majorities(size: int, stride: int) -> Column:
    """Compute the bitwise majority of each window of 2**k - 1 ``hashes``, using 64 bit-sliced k-bit counters."""
    digits = range(size.bit_length())
    carries = [
        " & ".join(["value", *(f"counts[{lower}]" for lower in range(digit))])
        for digit in digits
    ]
    new_counts = ", ".join(
        f"counts[{digit}] ^ ({carry})" for digit, carry in zip(digits, carries)
    )
    zeros = f"array_repeat(0L, {len(digits)})"
    majority = f"aggregate(slice(hashes, first + 1, {size}), {zeros}, (counts, value) -> array({new_counts}))[{digits[-1]}]"
    return F.expr(
        f"transform(sequence(0, size(hashes) - {size}, {stride}), first -> {majority})"
    )


def compute_window_fingerprints(
    texts: DataFrame, keep_cols: Sequence[str], sizes: Sequence[int], strided: bool
) -> DataFrame:
    """Return the ``size``, ``start`` and ``fingerprint`` of each sliding window over each text's ``words``.

    The ``sizes`` column selects which of the given sizes apply to each text. The stride is ``size // 8 + 1`` words
    if ``strided``, and one word otherwise.
    """

    def hash_word(word: Column, i: Column) -> Column:
        return xxhash64(
            word, when(octet_length(word) <= _SHORT_WORD_BYTES, get("words", i + 1))
        )

    hashed_texts = texts.withColumn("hashes", transform("words", hash_word))
    cases = []
    for size in sizes:
        stride = size // 8 + 1 if strided else 1
        if size <= MAX_PHRASE_WORDS:
            cases.append(
                f"WHEN {size} THEN xxhash64({', '.join(f'words[start + {offset}]' for offset in range(size))})"
            )
        elif size > _MAX_UNROLLED_SIZE:
            is_applicable = array_contains("sizes", size) & (F.size("hashes") >= size)
            hashed_texts = hashed_texts.withColumn(
                f"long{size}",
                when(is_applicable, _long_window_majorities(size, stride)),
            )
            cases.append(f"WHEN {size} THEN long{size}[int(start div {stride})]")

    texts_with_size = hashed_texts.withColumn("size", explode("sizes")).filter(
        "size(hashes) >= size"
    )
    stride_expr = "shiftright(size, 3) + 1" if strided else "1"
    windows = texts_with_size.selectExpr(
        "*", f"explode(sequence(0, size(hashes) - size, {stride_expr})) AS start"
    )
    windows = windows.selectExpr(
        "*", f"CASE size WHEN 0 THEN 0L {' '.join(cases)} END AS known"
    )
    # Pad past the window's end with alternating all-zero and all-one values, which leaves the majority unchanged.
    offsets = range(
        2
        ** max(
            (size for size in sizes if size <= _MAX_UNROLLED_SIZE), default=1
        ).bit_length()
        - 1
    )
    features = [
        f"if({offset} < size, nvl(get(hashes, start + {offset}), 0L), {-(offset % 2)}L)"
        for offset in offsets
    ]
    majorities = _with_bitwise_majority(
        windows, [*keep_cols, "size", "start", "known"], features
    )
    return majorities.selectExpr(
        *keep_cols, "size", "start", "nvl(known, fingerprint) AS fingerprint"
    )


def _block_width(radius: int) -> int:
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be from 0 to {MAX_RADIUS}.")
    return math.ceil(_FINGERPRINT_BITS / max(radius // 2 + 1, 2))


def with_block_key(windows: DataFrame, radius: int) -> DataFrame:
    """Explode fingerprints into blocks, each with a join ``key`` packing its bits, its index and the window size."""
    width = _block_width(radius)
    blocks = windows.withColumn(
        "block", explode(lit(list(range(math.ceil(_FINGERPRINT_BITS / width)))))
    )
    bits = f"shiftrightunsigned(fingerprint, block * {width}) & {(1 << width) - 1}L"
    key = f"shiftleft(bigint(size), {width + 3}) | shiftleft(bigint(block), {width}) | ({bits})"
    return blocks.selectExpr(*windows.columns, f"{key} AS key")


def with_probe_key(windows: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Return one row per ``key`` of ``index`` within one bit of a window's block, plus a few false positives.

    The index stores only exact blocks. A bounded-size broadcast filter lists which bit flips, if any, to probe for
    each block. Like a Bloom filter, it can produce false positives but never false negatives.
    """
    flips = explode(
        lit([0, *(1 << bit for bit in range(_block_width(radius)))]).cast(
            "array<bigint>"
        )
    )
    variants = index.select("key").distinct().withColumn("flip", flips)
    slot = F.expr(f"(key ^ flip) % {_FILTER_SLOTS} AS slot")
    slots = variants.groupBy(slot).agg(collect_set("flip").alias("flips"))
    blocks = with_block_key(windows, radius).join(
        broadcast(slots), F.expr(f"key % {_FILTER_SLOTS} = slot")
    )
    return blocks.selectExpr("*", "explode(flips) AS flip").selectExpr(
        *windows.columns, "key ^ flip AS key"
    )
