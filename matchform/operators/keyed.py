"""Skew-resistant aggregations, joins and filters by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from matchform.runtime import is_broadcastable, shuffle_partitions

# Keys with more rows than this are salted.
ROWS_PER_SALT = 2_000

# Salt only the most frequent keys to bound the size of the broadcast hot-key list. Any other key holds less than
# 1/50,000 of the rows and is joined without salting.
_MAX_SALTED_KEYS = 50_000

# A Bloom filter has at most 2 ** _BLOOM_WORD_BITS 64-bit words, regardless of the number of keys.
_BLOOM_WORD_BITS = 20


def _select_per_key(
    rows: DataFrame,
    key: Sequence[str],
    agg_func: Callable,
    order: Sequence[str],
    *totals: Column,
) -> DataFrame:
    row_struct = struct(
        *order, *[name for name in rows.columns if name not in (*key, *order)]
    )
    aggregated = rows.groupBy(*key).agg(agg_func(row_struct).alias("_picked"), *totals)
    select_exprs = [name if name in key else f"_picked.{name}" for name in rows.columns]
    return aggregated.selectExpr(*select_exprs, *aggregated.columns[len(key) + 1 :])


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest.

    Uses an aggregation rather than a window, so duplicate keys are reduced in each input partition before the
    shuffle. Spark cannot prune columns through it, so select the required columns first. ``totals`` are additional
    aggregates computed over all rows of the key.
    """
    return _select_per_key(rows, key, F.max, order, *totals)


def earliest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` values for each key."""
    return _select_per_key(rows, key, F.min, order)


def _salts(rows: DataFrame, count: str) -> Column:
    """Return the number of salt buckets for a key with ``count`` rows."""
    n_salts = greatest(ceil(col(count) / ROWS_PER_SALT), lit(1))
    return least(n_salts, lit(4 * shuffle_partitions(rows.sparkSession)))


def _hash_salt(salt_count_col: str, row_id: Sequence[str]) -> Column:
    """Derive the salt from a hash rather than a random number, so task retries partition rows identically."""
    return pmod(xxhash64(*row_id), coalesce(salt_count_col, lit(1)))


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), coalesce(salt_count_col, lit(1)) - 1))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_id: Sequence[str],
    n_rows: str | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``lookup``, which must have at most one row per key.

    ``lookup`` is broadcast if it is within the broadcast threshold. Otherwise hot keys are salted by ``row_id``
    and their lookup rows are replicated once per salt. Detecting hot keys takes a pass over ``rows``, unless
    ``n_rows`` names a column of ``lookup`` holding the approximate row count of each key.
    """
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(key), "left")

    key_hash = xxhash64(*[col(name).cast(rows.schema[name].dataType) for name in key])
    if n_rows is None:
        key_counts = rows.groupBy(key_hash.alias("_key_hash")).count()
    else:
        key_counts = lookup.select(
            key_hash.alias("_key_hash"), col(n_rows).alias("count")
        )
    hot_keys = (
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .groupBy("_key_hash")
        .agg(F.max("count").alias("count"))
        .orderBy(desc("count"), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
        .select("_key_hash", _salts(rows, "count").alias("_salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    salted_rows = with_salt(rows, _hash_salt("_salts", row_id))
    replicated_lookup = with_salt(lookup, _explode_salts("_salts"))
    return salted_rows.join(replicated_lookup, [*key, "_salt"], "left").drop("_salt")


def with_bloom_filter_flag(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add the flag ``name``, true for rows that match ``keys`` on all its columns and for a few false positives.

    The keys are broadcast as a Bloom filter of bounded size, so ``rows`` is not shuffled and only flagged rows
    need a shuffle for an exact check. The false positive rate climbs beyond roughly ten million keys.
    """
    key_hash = xxhash64(
        *[col(column).cast(rows.schema[column].dataType) for column in keys.columns]
    )
    word_index = shiftrightunsigned("_filter_hash", 64 - _BLOOM_WORD_BITS).alias(
        "_word"
    )
    bitmask = expr(
        "shiftleft(1L, int(_filter_hash & 63)) | shiftleft(1L, int(shiftright(_filter_hash, 6) & 63))"
    )
    bloom_filter = (
        keys.select(key_hash.alias("_filter_hash"))
        .groupBy(word_index)
        .agg(bit_or(bitmask).alias("_bits"))
    )
    probed = (
        rows.withColumn("_filter_hash", key_hash)
        .select("*", word_index)
        .join(broadcast(bloom_filter), "_word", "left")
    )
    return probed.select(
        *rows.columns, col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias(name)
    )


def sieve(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches with a Bloom filter of ``keys``. Neither is shuffled."""
    flagged = with_bloom_filter_flag(rows, keys, "_possible")
    return flagged.filter("_possible").drop("_possible"), flagged.filter(
        "NOT _possible"
    ).drop("_possible")


def _filter_by_membership(
    rows: DataFrame, keys: DataFrame, keep_matches: bool
) -> DataFrame:
    flagged = lookup_join(
        rows,
        keys.distinct().withColumn("_listed", lit(True)),
        keys.columns,
        rows.columns,
    )
    return flagged.filter(isnotnull("_listed") == keep_matches).select(rows.columns)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, salting hot keys."""
    return _filter_by_membership(rows, keys, True)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no match in ``keys``, salting hot keys."""
    return _filter_by_membership(rows, keys, False)


def _null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    join_condition = [col(f"l.{name}").eqNullSafe(col(f"r.{name}")) for name in key]
    joined = left.alias("l").join(right.alias("r"), join_condition, how)
    return joined.select(
        "l.*", *[f"r.{name}" for name in right.columns if name not in key]
    )


def _null_safe_hash_input(value: Column, data_type: DataType) -> Column:
    """Add a null indicator. Spark's hash skips nulls, so keys like (x, null) and (null, x) would otherwise collide."""
    return struct(isnull(value), value.cast(data_type))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_id: Sequence[str],
    right_id: Sequence[str],
    how: str,
) -> DataFrame:
    """Perform a null-safe ``inner`` or ``left`` join that handles skewed keys on both sides.

    Unless ``right`` can be broadcast, hot keys get one salt per side. Each row is assigned its own side's salt
    by id and replicated across the other side's salts, so every matching pair is joined exactly once.
    """
    if is_broadcastable(right):
        return _null_safe_join(left, broadcast(right), key, how)

    key_hash = xxhash64(
        *[_null_safe_hash_input(col(name), left.schema[name].dataType) for name in key]
    ).alias("_key_hash")
    all_keys = left.select(key_hash, lit(True).alias("_is_left")).union(
        right.select(key_hash, lit(False))
    )
    max_count = greatest("_n_left", "_n_right")
    hot_keys = (
        all_keys.groupBy("_key_hash")
        .agg(
            count_if("_is_left").alias("_n_left"),
            count_if(~col("_is_left")).alias("_n_right"),
        )
        .filter(max_count > ROWS_PER_SALT)
        .orderBy(max_count.desc(), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
        .select(
            "_key_hash",
            _salts(left, "_n_left").alias("_down"),
            _salts(right, "_n_right").alias("_across"),
        )
    )
    salted_left = (
        left.select("*", key_hash)
        .join(broadcast(hot_keys), "_key_hash", "left")
        .select(
            *left.columns,
            "_across",
            _hash_salt("_down", left_id).alias("_line"),
            _explode_salts("_across").alias("_column"),
        )
    )
    salted_right = (
        right.select("*", key_hash)
        .join(broadcast(hot_keys), "_key_hash", "left")
        .select(
            *right.columns,
            _explode_salts("_down").alias("_line"),
            _hash_salt("_across", right_id).alias("_column"),
        )
    )
    joined = _null_safe_join(
        salted_left,
        salted_right.withColumn("_met", lit(True)),
        [*key, "_line", "_column"],
        how,
    )
    # A left row is replicated only if its key exists on the right, so unmatched replicas are salting artifacts.
    is_replicated = coalesce(col("_across") > 1, lit(False))
    return joined.filter(isnotnull("_met") | ~is_replicated).drop(
        "_across", "_line", "_column", "_met"
    )
