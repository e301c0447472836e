"""Near-duplicate detection with SimHash, using meet-in-the-middle ball hashing to find similar fingerprints.

Two fingerprints are within Hamming distance r if and only if some value is within floor(r/2) bits of one and
ceil(r/2) bits of the other. Each distinct fingerprint is therefore exploded into the variants in its Hamming ball,
and fingerprints are matched on shared variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from matchform.llm.components import find_component_roots
from matchform.llm.corpus import (
    document_key,
    pack_columns,
    stage,
    unpack_columns,
    to_utf8_bytes,
)
from matchform.operators.keyed import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16

# Each fingerprint has 65 variants for distances up to 2 and 2,081 up to 4. The next radius would need 43,745.
_MAX_SUPPORTED_DISTANCE = 4


def _hash_shingles(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    for start in range(0, len(words), _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
                for offset in range(width)
            )
        )
        yield np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )


def _simhash(text: bytes, shingle_words: int) -> int:
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for hashes in _hash_shingles(text, shingle_words):
        votes += 2 * np.unpackbits(hashes.view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        ).sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(to_utf8_bytes(text))


def _bit_flip_masks(max_bits: int) -> Column:
    """Return an array literal of all 64-bit masks with at most ``max_bits`` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(max_bits + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), size)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return enough ``(fingerprint, partner)`` edges within ``max_distance`` to preserve the connected components.

    Input fingerprints must be distinct, which bounds the rows per variant by the size of a Hamming ball. Those
    sharing a variant are linked to a hub within ``max_distance // 2`` bits of it, which is therefore within
    ``max_distance`` of all the others.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"Ball hashing takes a distance from 0 to {_MAX_SUPPORTED_DISTANCE}."
        )
    fingerprint = col("fingerprint")
    with_masks = fingerprints.select(
        fingerprint, explode(_bit_flip_masks((max_distance + 1) // 2)).alias("flip")
    )
    variants = with_masks.select(
        fingerprint.bitwiseXOR(col("flip")).alias("variant"), "flip"
    )

    original = col("variant").bitwiseXOR(col("flip"))
    hub = F.min(when(bit_count("flip") <= max_distance // 2, original)).over(
        Window.partitionBy("variant")
    )
    edges = variants.select(original.alias("fingerprint"), hub.alias("partner")).filter(
        fingerprint != col("partner")
    )
    return edges.distinct().filter(
        bit_count(fingerprint.bitwiseXOR(col("partner"))) <= max_distance
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc`` and ``fingerprint``, with the minimum ``doc`` of its component as ``leader``."""
    fingerprinted = stage(
        docs.select(document_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    nulls_last = struct(isnull("doc.doc_id").alias("unnamed"), "doc")
    distinct = stage(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(nulls_last).alias("first"), count("*").alias("copies")
        )
    )

    roots = find_component_roots(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = stage(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    components = with_roots.groupBy("root").agg(
        F.min("first")["doc"].alias("leader"), count("*").alias("members")
    )
    representatives = stage(
        lookup_join(
            with_roots.drop("first"), components, ["root"], ["fingerprint"], "members"
        ).drop("root", "members")
    )
    return lookup_join(
        fingerprinted, representatives, ["fingerprint"], ["doc"], "copies"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, its ``fingerprint`` as a signed integer, and ``component_id`` for every input row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and ``component_id`` is the minimum id
    in the connected component. Fingerprints are deduplicated first, so exact duplicates add only one row to the search.

    Null texts and texts without words share fingerprint 0. Duplicate rows get the same result. ``component_id`` is
    null only if every id in the component is null. Other columns are ignored.
    """
    labeled = _with_representatives(docs, shingle_words, max_distance)
    return labeled.select(
        "doc.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the minimum id is kept. Ties are broken by a hash of the text, and arbitrarily among rows with the
    same id and text.
    """
    labeled = _with_representatives(docs, shingle_words, max_distance)
    representatives = stage(
        labeled.filter(col("doc") == col("leader"))
        .groupBy("doc")
        .agg(count("*").alias("copies"))
    )
    deduplicated = (
        pack_columns(docs).select("*", document_key()).join(representatives, "doc")
    )
    if not representatives.filter(col("copies") > 1).isEmpty():
        deduplicated = deduplicated.dropDuplicates(["doc"])
    return unpack_columns(deduplicated, docs.columns)
