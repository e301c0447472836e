"""Random splits, folds and class balancing with exact sizes.

Randomness comes from a seeded hash of each row's key, so results are deterministic regardless of row order,
partitioning and task retries. Each operation also hashes its own namespace, which keeps operations with the same
seed independent. Keys must be unique and labels must be 0 or 1.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from matchform.columns import LABEL, MATCH_KEY
from matchform.operators.ordering import with_dense_index
from matchform.runtime import materialize, shuffle_partitions

CLASSES = (0, 1)
TEST_FRACTION = 0.2
DEFAULT_FOLDS = 5
DEFAULT_CANDIDATES = 50

# Seeds for hyperparameter searches and for experiments with the fixed-parameter random forest.
SEARCH_SEED = 42
EXPERIMENT_SEED = 1

# The first match date of this season and round is the cutoff for the time-based train/test split.
CUTOFF_SEASON = 2025
CUTOFF_ROUND = 19

_BUCKETS_PER_TASK = 16


def _random_hashes(key: Sequence[str], seed: int, namespace: str) -> dict[str, Column]:
    """Return two independent 64-bit hashes, enough to order even a trillion rows without ties."""
    return {
        name: xxhash64(lit(f"{namespace} {seed} {name}"), *key)
        for name in ("_draw", "_tiebreak")
    }


def _assign_stratified_parts(
    rows: DataFrame,
    hash_cols: Mapping[str, Column],
    stratum: Column,
    get_split_sizes: Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]],
) -> DataFrame:
    """Add the split index ``_part`` by randomly dividing each stratum into splits of exactly the requested sizes.

    The full table is never sorted or shuffled. A histogram of the hashes locates the bucket containing each split
    boundary, and only those buckets are ranked. A row's split index is the number of boundaries at or below its hash.
    """
    bucket_bits = (
        _BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession)
    ).bit_length()
    hashed = rows.withColumns({**hash_cols, "_stratum": stratum})
    bucketed = hashed.select(
        "_stratum", shiftright("_draw", 64 - bucket_bits).alias("_bucket"), *hash_cols
    )

    histograms = defaultdict(dict)
    for stratum_id, bucket, count in sorted(
        bucketed.groupBy("_stratum", "_bucket").count().collect()
    ):
        histograms[stratum_id][bucket] = count
    split_sizes = get_split_sizes(
        {stratum_id: sum(counts.values()) for stratum_id, counts in histograms.items()}
    )

    boundaries = []
    for stratum_id, counts in histograms.items():
        buckets = list(counts)
        offsets = list(accumulate(counts.values(), initial=0))
        for position in accumulate(split_sizes[stratum_id]):
            if position < offsets[-1]:
                index = bisect_right(offsets, position) - 1
                boundaries.append(
                    (stratum_id, buckets[index], position - offsets[index] + 1)
                )

    bucket_window = Window.partitionBy("_stratum", "_bucket").orderBy(*hash_cols)
    boundary_rows = (
        bucketed.filter(col("_bucket").isin([bucket for _, bucket, _ in boundaries]))
        .select(
            array("_stratum", "_bucket", row_number().over(bucket_window)).alias(
                "_cut"
            ),
            *hash_cols,
        )
        .filter(
            col("_cut").isin(
                [lit(list(boundary)).cast("array<bigint>") for boundary in boundaries]
            )
        )
    )
    boundary_hashes = {
        tuple(boundary): hashes for boundary, *hashes in boundary_rows.collect()
    }

    split_index = lit(0)
    for boundary in boundaries:
        primary_hash, tiebreak = boundary_hashes[boundary]
        is_at_or_above = (col("_draw") > primary_hash) | (
            (col("_draw") == primary_hash) & (col("_tiebreak") >= tiebreak)
        )
        split_index += ((col("_stratum") == boundary[0]) & is_at_or_above).cast("int")
    return hashed.select(*rows.columns, split_index.alias("_part"))


def in_subset(name: str) -> Column:
    """Return whether a row belongs to the given subset, ``train`` or ``test``."""
    return col("subset") == name


def _parts_to_subsets(assigned: DataFrame) -> DataFrame:
    return assigned.withColumn(
        "subset", when(col("_part") == 0, "train").otherwise("test")
    ).drop("_part")


def _to_fraction(share: float) -> Fraction:
    if not 0 <= share <= 1:
        raise ValueError(f"A share lies between 0 and 1, not at {share}.")
    return Fraction(str(share))


def allocate_test_sizes(
    class_sizes: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Round the total test size up and allocate it across classes using the largest remainder method."""
    total = sum(class_sizes.values())
    n_test = math.ceil(total * _to_fraction(test_share))
    quotas = {label: n_test * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(n_test * class_sizes[label] % total), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def allocate_fold_sizes(
    class_sizes: Mapping[int, int], folds: int
) -> dict[int, list[int]]:
    """Return balanced fold sizes per class. Remainders are assigned round-robin so fold totals are balanced too."""
    fold_sizes, offset = {}, 0
    for label, size in sorted(class_sizes.items()):
        fold_sizes[label] = [
            size // folds + ((fold - offset) % folds < size % folds)
            for fold in range(folds)
        ]
        offset += size
    return fold_sizes


def with_stratified_subset(
    rows: DataFrame,
    seed: int = SEARCH_SEED,
    test_share: float = TEST_FRACTION,
    key: Sequence[str] = MATCH_KEY,
) -> DataFrame:
    """Add ``subset`` (``train`` or ``test``) using a stratified split that preserves class proportions."""

    def get_split_sizes(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [sizes[label] - quota, quota]
            for label, quota in allocate_test_sizes(sizes, test_share).items()
        }

    return _parts_to_subsets(
        _assign_stratified_parts(
            rows,
            _random_hashes(key, seed, "stratified split"),
            col(LABEL),
            get_split_sizes,
        )
    )


def with_random_subset(
    rows: DataFrame,
    seed: int = EXPERIMENT_SEED,
    test_share: float = TEST_FRACTION,
    key: Sequence[str] = MATCH_KEY,
) -> DataFrame:
    """Add ``subset`` (``train`` or ``test``) without stratifying. The training size is rounded to the nearest row."""

    def get_split_sizes(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        total = sum(sizes.values())
        n_train = round(total * (1 - _to_fraction(test_share)))
        return {0: [n_train, total - n_train]}

    return _parts_to_subsets(
        _assign_stratified_parts(
            rows, _random_hashes(key, seed, "random split"), lit(0), get_split_sizes
        )
    )


def with_sample_flag(
    rows: DataFrame, size: int, seed: int = SEARCH_SEED, key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Add ``sampled``, true for exactly ``size`` random rows, or for all rows if there are fewer."""
    assigned = _assign_stratified_parts(
        rows, _random_hashes(key, seed, "sample"), lit(0), lambda sizes: {0: [size]}
    )
    return assigned.withColumn("sampled", col("_part") == 0).drop("_part")


def with_time_split(
    rows: DataFrame,
    matches: DataFrame,
    season: int = CUTOFF_SEASON,
    round_no: int = CUTOFF_ROUND,
) -> DataFrame:
    """Add ``cutoff``, the first date of the given round in ``matches``, and ``subset``.

    The subset is ``train`` before the cutoff, ``test`` after it and ``neither`` otherwise.
    """
    in_round = (col("season") == season) & (col("round_no") == round_no)
    first_date = (
        matches.filter(in_round).agg(F.min("match_date").cast("string")).first()[0]
    )
    match_date = col("match_date")
    cutoff = lit(first_date).cast("date")
    subset = (
        when(match_date < cutoff, "train")
        .when(match_date > cutoff, "test")
        .otherwise("neither")
    )
    return rows.withColumns({"cutoff": cutoff, "subset": subset})


def with_fold(
    rows: DataFrame,
    seed: int = SEARCH_SEED,
    folds: int = DEFAULT_FOLDS,
    key: Sequence[str] = MATCH_KEY,
) -> DataFrame:
    """Add a zero-based stratified ``fold``. Fold sizes differ by at most one row, overall and within each class."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}.")
    assigned = _assign_stratified_parts(
        rows,
        _random_hashes(key, seed, "folds"),
        col(LABEL),
        lambda sizes: allocate_fold_sizes(sizes, folds),
    )
    return assigned.withColumnRenamed("_part", "fold")


def with_kept_flag(
    rows: DataFrame, seed: int = SEARCH_SEED, key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Add the downsampling flag ``kept``, true for all minority class rows and equally many majority class rows."""

    def get_split_sizes(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        minority_size = min(sizes.get(label, 0) for label in CLASSES)
        return {
            label: [minority_size, size - minority_size]
            for label, size in sizes.items()
        }

    assigned = _assign_stratified_parts(
        rows, _random_hashes(key, seed, "downsample"), col(LABEL), get_split_sizes
    )
    return assigned.withColumn("kept", col("_part") == 0).drop("_part")


def with_copies(
    rows: DataFrame, seed: int = SEARCH_SEED, key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Add ``copies`` by upsampling the minority class with replacement to the majority size. Majority rows get 1."""
    class_sizes = dict(rows.groupBy(LABEL).count().collect())
    if len(set(class_sizes.values())) < 2:
        return rows.withColumn("copies", lit(1))

    minority, majority = sorted(class_sizes, key=class_sizes.get)
    sampled_index = pmod(
        _random_hashes(["id"], seed, "upsample")["_draw"], lit(class_sizes[minority])
    )
    sample_counts = (
        rows.sparkSession.range(class_sizes[majority])
        .groupBy(sampled_index.alias("_index"))
        .count()
    )
    upsampled = (
        with_dense_index(rows.filter(col(LABEL) == minority), key, "_index")
        .join(sample_counts, "_index", "left")
        .select(*rows.columns, coalesce("count", lit(0)).cast("int").alias("copies"))
    )
    # Materialize to avoid recomputing the sampling and join on every later pass over the result.
    return (
        rows.filter(col(LABEL) == majority)
        .withColumn("copies", lit(1))
        .unionByName(materialize(upsampled))
    )


def with_resample_counts(
    rows: DataFrame, method: str, seed: int = SEARCH_SEED
) -> DataFrame:
    """Add ``copies``, the number of times each row occurs after balancing with ``none``, ``down`` or ``up``."""
    if method == "none":
        return rows.withColumn("copies", lit(1))
    if method == "down":
        return (
            with_kept_flag(rows, seed)
            .withColumn("copies", col("kept").cast("int"))
            .drop("kept")
        )
    if method == "up":
        return with_copies(rows, seed)
    raise ValueError(f"Unknown balancing method {method!r}.")


def explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies in ``copy_no``."""
    sampled = rows.filter(col("copies") > 0)
    return sampled.withColumn("copy_no", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def with_random_index(
    rows: DataFrame,
    seed: int = SEARCH_SEED,
    key: Sequence[str] = MATCH_KEY,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``row_index``, a random permutation of 0 to n - 1. Rows with equal ``within`` values are contiguous."""
    return with_dense_index(
        rows, [*within, *_random_hashes(key, seed, "shuffle").values()], "row_index"
    )


def random_order(
    group_id: Column, n_groups: int, seed: int, key: Sequence[str]
) -> list[Column]:
    """Return sort keys that reproduce the ``with_random_index`` order within groups with zero-based IDs.

    Sorts compare the first column fastest, so it packs both the group ID and the high bits of the hash.
    """
    (primary_hash, tiebreak), hash_bits = (
        _random_hashes(key, seed, "shuffle").values(),
        63 - n_groups.bit_length(),
    )
    return [
        shiftleft(group_id.cast("bigint"), hash_bits)
        + shiftright(primary_hash, 64 - hash_bits),
        primary_hash,
        tiebreak,
    ]


def class_distribution(rows: DataFrame) -> DataFrame:
    """Return the row count, proportion and majority/minority role of each class, including empty classes."""
    counts = rows.agg(
        array(*[count_if(col(LABEL) == label) for label in CLASSES]).alias("sizes")
    )
    size = col("n_rows")
    total = col("sizes")[0] + col("sizes")[1]
    role = (
        when(2 * size > total, "majority")
        .when(2 * size < total, "minority")
        .otherwise("tied")
    )
    per_class = counts.select("sizes", posexplode("sizes").alias(LABEL, "n_rows"))
    return per_class.select(
        LABEL,
        size,
        try_divide(size, total).alias("row_share"),
        role.alias("class_role"),
    )
