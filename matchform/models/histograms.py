"""Histogram-based random forest training for large datasets, aggregating class counts in Spark level by level.

The algorithm matches MLlib's: 32 bins, a Poisson bootstrap over all rows, a random predictor subset per node, and
the split with the largest Gini impurity decrease. However, MLlib passes each row through every tree in turn, causing
a CPU cache miss at almost every step, and stores a weight and a node ID per row and tree. Here each row is encoded
as a hash plus one byte per predictor, and a task processes many rows for one tree at a time.

Bootstrap weights are derived from the row hash and counts are integers, so the forest is independent of row order
and partitioning. The result is a standard MLlib model, though not the one MLlib would train from the same seed.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from matchform.columns import LABEL, MATCH_KEY, PREDICTORS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_BINS = 32

# One byte per predictor, encoded as 2 * bin + label.
BIN_CODES_COL = "_codes"

# As in MLlib, bin edges are computed from a random sample of this size. Trees are still trained on all rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000

_FEWEST_ROWS_PER_TASK = 150_000
_MOST_ROWS_PER_TASK = 2_000_000
_ROWS_AT_ONCE = 60_000
_NODES_PER_GROUP = 64

# A row's bin codes are packed into one 64-bit word, using this many bits per code.
_CODE_BITS, _LAST_CODE = 6, 2 * NUM_BINS - 1

# Up to this depth, routing rows with per-node bitsets is cheaper than traversing the tree per row.
_LEVELS_BY_SETS = 6

_COUNTS_SCHEMA = "tree bigint, first bigint, counts binary"
_SPLITS_SCHEMA = """
    tree bigint, node bigint, predictor bigint, last_bin bigint, gain double,
    left_others bigint, left_wins bigint, right_others bigint, right_wins bigint
"""


def compute_bin_edges(values: np.ndarray) -> list[float]:
    """Return quantile bin edges at midpoints between distinct values, or one bin per value at low cardinality."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > NUM_BINS:
        cdf = counts.cumsum()[:-1] / counts.sum()
        midpoints = midpoints[
            abs(cdf[:, None] - np.arange(1, NUM_BINS) / NUM_BINS).argmin(axis=0)
        ]
    return np.unique(midpoints).tolist()


def row_hash(rows: DataFrame, seed: int) -> Column:
    """Return the hash that determines bootstrap weights. Duplicates with distinct ``copy_no`` are sampled independently."""
    predictor_cols = [col(name).cast("double") for name in PREDICTORS]
    copy_cols = [name for name in rows.columns if name == "copy_no"]
    return xxhash64(lit(f"bootstrap {seed}"), *MATCH_KEY, *copy_cols, *predictor_cols)


def build_binned_dataset(
    rows: DataFrame,
    n_rows: int,
    seed: int,
    one_of_many: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode each model-table row as its ``row_hash`` and ``BIN_CODES_COL``, passing through the ``keep`` columns.

    Every task emits a full set of histograms regardless of its row count. Concurrent fits saturate the cluster
    together, so each uses fewer partitions.
    """
    predictor_cols = [col(name).cast("double") for name in PREDICTORS]
    hashed_df = rows.select(
        row_hash(rows, seed).alias("draw"), LABEL, *predictor_cols, *keep
    )
    sample = hashed_df.orderBy("draw").limit(_BIN_EDGE_SAMPLE_ROWS).toArrow()
    bin_edges = [compute_bin_edges(sample[name].to_numpy()) for name in PREDICTORS]

    @arrow_udf("binary")
    def encode(*columns: pa.Array) -> pa.Array:
        labels, *predictors = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("Every label must be 0 or 1.")
        codes = np.column_stack(
            [2 * np.searchsorted(*pair) + labels for pair in zip(bin_edges, predictors)]
        )
        buffers = [None, pa.py_buffer(codes.astype(np.uint8).tobytes())]
        return pa.Array.from_buffers(
            pa.binary(len(bin_edges)), len(labels), buffers
        ).cast(pa.binary())

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_rows_per_task = (
        _MOST_ROWS_PER_TASK // 2 if one_of_many else _FEWEST_ROWS_PER_TASK
    )
    n_partitions = min(
        n_cores * math.ceil(n_rows / (n_cores * _MOST_ROWS_PER_TASK)),
        math.ceil(n_rows / min_rows_per_task),
    )
    codes_col = encode(LABEL, *PREDICTORS).alias(
        BIN_CODES_COL, metadata={"edges": json.dumps(bin_edges)}
    )
    return hashed_df.select("draw", codes_col, *keep).repartition(n_partitions, "draw")


def get_bin_edges(binned_df: DataFrame) -> list[list[float]]:
    """Read each predictor's bin edges from column metadata: the inclusive upper bound of every bin but the last."""
    return json.loads(binned_df.schema[BIN_CODES_COL].metadata["edges"])


@dataclass(frozen=True)
class Trees:
    """Trees stored as arrays indexed by tree and node. The root is node 1, and node n has children 2n and 2n + 1.

    A node with positive ``gain`` routes rows whose ``predictor`` bin is at most ``last_bin`` to its left child.
    ``classes`` holds each node's weighted non-win and win counts, which are 0 for nodes that do not exist.
    """

    predictor: np.ndarray
    last_bin: np.ndarray
    gain: np.ndarray
    classes: np.ndarray

    @classmethod
    def empty(cls, *shape: int) -> Trees:
        """Allocate zero-filled arrays for the given number of trees and nodes."""
        return cls(
            np.zeros(shape, np.uint8),
            np.zeros(shape, np.uint8),
            np.zeros(shape),
            np.zeros((*shape, 2), int),
        )


def prune_redundant_splits(trees: Trees) -> np.ndarray:
    """Return the split mask after bottom-up pruning of splits whose leaves predict the same class, as in MLlib."""
    is_split = trees.gain > 0
    predicts_win = trees.classes[..., 1] > trees.classes[..., 0]
    for level in reversed(range(is_split.shape[1].bit_length() - 2)):
        left, right = (slice((2 << level) + side, 4 << level, 2) for side in (0, 1))
        affects_prediction = (
            is_split[:, left]
            | is_split[:, right]
            | (predicts_win[:, left] != predicts_win[:, right])
        )
        is_split[:, 1 << level : 2 << level] &= affects_prediction
    return is_split


def split_gains(
    n_left: np.ndarray,
    left_wins: np.ndarray,
    n_right: np.ndarray,
    right_wins: np.ndarray,
    min_leaf_size: int,
) -> np.ndarray:
    """Return each split's impurity decrease: exactly 0 if a child is too small or both have the same win rate."""
    n_left = np.maximum(n_left, 0.5)
    n_right = np.maximum(n_right, 0.5)
    gains = (
        2
        * n_left
        * n_right
        * ((left_wins / n_left - right_wins / n_right) / (n_left + n_right)) ** 2
    )
    return gains * (np.minimum(n_left, n_right) >= max(min_leaf_size, 1))


def bootstrap(n_trees: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a Poisson weight lookup table and one hash multiplier per tree.

    A row's weight is looked up using the top 16 bits of the product of its hash and the tree's multiplier.
    """
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    weight_table = np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
        np.uint8
    )
    return weight_table, np.random.default_rng([0, 0, seed]).integers(
        1 << 64, size=n_trees, dtype=np.uint64
    ) | np.uint64(1)


def gini(classes: np.ndarray) -> np.ndarray:
    """Compute Gini impurity from the two weighted class counts along the last axis."""
    win_rate = classes[..., 1] / np.maximum(classes.sum(axis=-1), 1)
    return 2 * win_rate * (1 - win_rate)


def _sample_level_predictors(
    seed: int, tree: int, level: int, n_tried: int
) -> np.ndarray:
    """Sample the candidate split predictors for each node in one level of a tree."""
    rng = np.random.default_rng([level + 1, tree, seed])
    return rng.random((1 << level, len(PREDICTORS))).argsort(axis=1)[:, :n_tried]


def sample_node_predictors(
    seed: int, n_trees: int, depth: int, n_tried: int
) -> np.ndarray:
    """Sample the candidate split predictors for all nodes, indexed by candidate, tree and node."""
    candidates = np.zeros((n_tried, n_trees, 2 << depth), np.uint8)
    for tree, level in np.ndindex(n_trees, depth):
        candidates[:, tree, 1 << level : 2 << level] = _sample_level_predictors(
            seed, tree, level, n_tried
        ).T
    return candidates


def _iter_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row hashes and row-major bin codes in chunks sized for the CPU cache."""
    hashes, codes = [], []
    for batch in batches:
        hashes.append(batch["draw"].to_numpy().view(np.uint64))
        codes.extend(batch[BIN_CODES_COL].to_numpy(zero_copy_only=False))
        if len(codes) >= _ROWS_AT_ONCE:
            yield np.concatenate(hashes), np.frombuffer(b"".join(codes), np.uint8)
            hashes, codes = [], []
    if codes:
        yield np.concatenate(hashes), np.frombuffer(b"".join(codes), np.uint8)


def route_upper_levels(
    right_bitsets: np.ndarray,
    predictor: np.ndarray,
    last_bin: np.ndarray,
    n_levels: int,
) -> np.ndarray:
    """Return each row's node after the first ``n_levels`` levels of a tree.

    ``right_bitsets`` is indexed by predictor and bin, with one bit per row that is set if the row is above that bin.
    """
    node_bitsets = np.full((1, right_bitsets.shape[2]), 255, np.uint8)
    nodes = np.ones(8 * right_bitsets.shape[2], np.uint8)
    for level in range(n_levels):
        goes_right = right_bitsets[
            predictor[1 << level : 2 << level], last_bin[1 << level : 2 << level]
        ]
        goes_right &= node_bitsets
        nodes += nodes
        nodes += np.unpackbits(np.bitwise_or.reduce(goes_right))
        if level + 1 < n_levels:
            node_bitsets ^= goes_right
            node_bitsets = np.concatenate([node_bitsets, goes_right], axis=1).reshape(
                2 << level, -1
            )
    return nodes


def _extract_codes(
    words: np.ndarray, shifts: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Extract a bin code from each row's packed word, using the bit shift for that row's node.

    Node indices are always in range; ``mode="wrap"`` is used only because it is faster.
    """
    codes = shifts.take(nodes, mode="wrap")
    np.right_shift(words, codes, out=codes)
    codes &= _LAST_CODE
    return codes.view(np.int64)


def _build_histograms(
    predictor: np.ndarray,
    last_bin: np.ndarray,
    seed: int,
    level: int,
    n_tried: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's weighted row counts by tree, node in ``level``, candidate predictor, bin and class."""
    n_trees = len(predictor)
    level_width = 1 << level
    n_bitset_levels = min(level, _LEVELS_BY_SETS)
    weight_table, multipliers = bootstrap(n_trees, seed)
    in_bag_threshold = np.count_nonzero(weight_table == 0)
    shifts = _CODE_BITS * np.arange(len(PREDICTORS), dtype=np.uint64)
    max_bin_codes = np.arange(1, 2 * NUM_BINS, 2, np.uint8)
    split_shifts = shifts[predictor]
    candidate_shifts = [
        shifts.take(_sample_level_predictors(seed, tree, level, n_tried).T)
        for tree in range(n_trees)
    ]
    # Adding a node's offset to a bin code leaves the matching child's index in the upper bits.
    child_offsets = (
        (2 * np.arange(predictor.shape[1]) << _CODE_BITS)
        + _LAST_CODE
        - max_bin_codes[last_bin]
    )
    counts = np.zeros((n_trees, n_tried, level_width, 2 * NUM_BINS), np.uint32)

    for hashes, codes in _iter_chunks(batches):
        columns = codes.reshape(len(hashes), -1).T.copy()
        right_bitsets = np.array(
            [np.packbits(column > max_bin_codes[:, None], axis=1) for column in columns]
        )
        all_words = np.bitwise_or.reduce(columns << shifts[:, None])
        for tree in range(n_trees):
            weight_indices = (hashes * multipliers[tree] >> np.uint64(48)).view(
                np.int64
            )
            in_bag_rows = np.flatnonzero(weight_indices >= in_bag_threshold)
            weights = weight_table.take(
                weight_indices[in_bag_rows], mode="wrap"
            ).astype(float)
            words = all_words[in_bag_rows]
            nodes = (
                route_upper_levels(
                    right_bitsets, predictor[tree], last_bin[tree], n_bitset_levels
                )
                .take(in_bag_rows)
                .astype(np.intp)
            )
            for _ in range(n_bitset_levels, level):
                nodes = (
                    child_offsets[tree].take(nodes, mode="wrap")
                    + _extract_codes(words, split_shifts[tree], nodes)
                ) >> _CODE_BITS
            nodes -= level_width
            cell_offsets = nodes << _CODE_BITS
            for histogram, node_shifts in zip(counts[tree], candidate_shifts[tree]):
                cell_indices = _extract_codes(words, node_shifts, nodes)
                cell_indices += cell_offsets
                histogram += (
                    np.bincount(cell_indices, weights, histogram.size)
                    .astype(np.uint32)
                    .reshape(histogram.shape)
                )

    group_starts = list(range(0, level_width, _NODES_PER_GROUP))
    for tree in range(n_trees):
        group_counts = [
            counts[tree, :, start : start + _NODES_PER_GROUP].tobytes()
            for start in group_starts
        ]
        yield pa.record_batch(
            {
                "tree": [tree] * len(group_starts),
                "first": group_starts,
                "counts": group_counts,
            }
        )


def _find_best_splits(
    histograms_df: DataFrame, seed: int, level: int, n_tried: int, min_leaf_size: int
) -> DataFrame:
    """Merge the partial histograms and return each node's best split. Gain is 0 if no valid split reduces impurity."""

    def select_splits(partial_histograms: pa.Table) -> pa.Table:
        tree = partial_histograms["tree"][0].as_py()
        group_start = partial_histograms["first"][0].as_py()
        merged_counts = sum(
            np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
            for counts in partial_histograms["counts"]
        )
        left = (
            merged_counts.reshape(n_tried, -1, NUM_BINS, 2)
            .cumsum(axis=2)
            .swapaxes(0, 1)
            .reshape(-1, n_tried * NUM_BINS, 2)
        )
        right = left[:, -1:] - left
        gains = split_gains(
            left.sum(axis=2),
            left[..., 1],
            right.sum(axis=2),
            right[..., 1],
            min_leaf_size,
        )
        nodes = np.arange(len(gains))
        best_split = gains.argmax(axis=1)
        return pa.table(
            {
                "tree": np.full(len(nodes), tree),
                "node": (1 << level) + group_start + nodes,
                "predictor": _sample_level_predictors(seed, tree, level, n_tried)[
                    group_start + nodes, best_split // NUM_BINS
                ],
                "last_bin": best_split % NUM_BINS,
                "gain": gains[nodes, best_split],
                "left_others": left[nodes, best_split, 0],
                "left_wins": left[nodes, best_split, 1],
                "right_others": right[nodes, best_split, 0],
                "right_wins": right[nodes, best_split, 1],
            }
        )

    return histograms_df.groupBy("tree", "first").applyInArrow(
        select_splits, _SPLITS_SCHEMA
    )


def fit_trees(
    binned_df: DataFrame,
    n_trees: int,
    depth: int,
    n_tried: int,
    min_leaf_size: int,
    seed: int,
) -> Trees:
    """Fit trees on the output of ``build_binned_dataset``, one pass per level, collecting only the best splits."""
    trees = Trees.empty(n_trees, 2 << depth)
    seed = seed % (1 << 64)
    for level in range(depth):
        ancestor_splits = (
            trees.predictor[:, : 1 << level],
            trees.last_bin[:, : 1 << level],
        )
        histograms_df = binned_df.mapInArrow(
            partial(_build_histograms, *ancestor_splits, seed, level, n_tried),
            _COUNTS_SCHEMA,
        )
        splits = _find_best_splits(
            histograms_df, seed, level, n_tried, min_leaf_size
        ).toArrow()
        if level:
            splits = splits.filter(
                trees.gain[splits["tree"].to_numpy(), splits["node"].to_numpy() // 2]
                > 0
            )
        tree, node, predictor, last_bin, gain, *class_counts = (
            column.to_numpy() for column in splits.columns
        )
        left = np.column_stack(class_counts[:2])
        right = np.column_stack(class_counts[2:])
        is_split = gain[:, None] > 0
        (
            trees.predictor[tree, node],
            trees.last_bin[tree, node],
            trees.gain[tree, node],
        ) = (predictor, last_bin, gain)
        trees.classes[tree, node] = left + right
        trees.classes[tree, 2 * node], trees.classes[tree, 2 * node + 1] = (
            left * is_split,
            right * is_split,
        )
        if not is_split.any():
            break
    return trees
