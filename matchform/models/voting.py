"""Vectorized batch inference for random forests.

MLlib traverses the node objects of all trees one row at a time, causing a CPU cache miss at almost every step.
This module stores nodes in flat arrays and evaluates one tree at a time on many rows. It reaches the same leaves
and sums them in the same order, so the votes are bit-identical to MLlib's.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_AT_ONCE, _LEVELS_AT_ONCE = 40_000, 3
_BIN_BITS = 24
_BIN_MASK = (1 << _BIN_BITS) - 1

# An exit index must fit in one byte.
_MAX_EXITS = 256

# Approximate voting quantizes each tree's margin to this many steps on either side of zero, to fit in one byte.
_QUANTIZATION_STEPS = 127

# Approximate votes use less memory, so chunks are larger by this factor.
_APPROX_CHUNK_MULTIPLIER = 4


@dataclass(frozen=True)
class FlatForest:
    """A forest stored as arrays indexed by node. Roots come first, siblings are adjacent, and a leaf points to itself.

    A value's bin is the count of its predictor's ``thresholds`` below it. Adding the bin to a node's ``jump`` gives the
    next node in the upper bits. ``shares`` holds the non-win fraction (real part) and win fraction (imaginary part).

    Each tree's most visited splits are evaluated on row bitsets and lead to its ``exits`` nodes. All rows start at
    exit 0. The n-th of its ``steps`` holds an exit index and a threshold index (global across predictors):
    rows at that exit that exceed the threshold move to exit n.
    """

    thresholds: list[np.ndarray]
    predictor: np.ndarray
    jump: np.ndarray
    is_split: np.ndarray
    shares: np.ndarray
    exits: list[np.ndarray]
    steps: list[np.ndarray]


def _build_shortcuts(
    threshold_idx: np.ndarray,
    child: np.ndarray,
    sample_counts: np.ndarray,
    n_trees: int,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Build ``exits`` and ``steps`` by greedily expanding each tree's most visited exit. Leaves have sample count -1."""
    trees, n_steps = np.arange(n_trees), np.zeros(n_trees, int)
    nodes = np.repeat(trees[:, None], _MAX_EXITS, axis=1)
    steps = np.zeros((n_trees, _MAX_EXITS - 1, 2), np.int32)
    for new_exit in range(1, _MAX_EXITS):
        parent_exit = sample_counts[nodes[:, :new_exit]].argmax(axis=1)
        node = nodes[trees, parent_exit]
        is_split = sample_counts[node] >= 0
        if not is_split.any():
            break
        steps[:, new_exit - 1] = np.column_stack([parent_exit, threshold_idx[node]])
        nodes[trees, parent_exit], nodes[:, new_exit] = (
            child[node],
            child[node] + is_split,
        )
        n_steps += is_split
    return [tree_nodes[: n + 1] for tree_nodes, n in zip(nodes, n_steps)], [
        tree_steps[:n] for tree_steps, n in zip(steps, n_steps)
    ]


def flatten(saved_nodes: DataFrame, n_predictors: int) -> FlatForest:
    """Build a ``FlatForest`` from the node table of a saved MLlib model. All predictors must be continuous."""
    nodes = saved_nodes.select("treeID", "nodeData.*").selectExpr(
        *["treeID", "id", "leftChild", "rightChild", "rawCount", "split.featureIndex"],
        *[
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0d)",
            "impurityStats[0]",
            "impurityStats[1]",
        ],
    )
    columns = (
        nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")]).columns
    )
    (
        tree,
        node_id,
        left,
        right,
        sample_counts,
        split_predictor,
        threshold,
        non_wins,
        wins,
    ) = (column.to_numpy() for column in columns)

    roots = np.flatnonzero(node_id == 0)
    is_split = left >= 0
    thresholds = [
        np.unique(threshold[split_predictor == predictor])
        for predictor in range(n_predictors)
    ]
    last_bin = np.full(len(tree), _BIN_MASK)
    for predictor, edges in enumerate(thresholds):
        last_bin[split_predictor == predictor] = edges.searchsorted(
            threshold[split_predictor == predictor]
        )
    total = np.where(non_wins + wins == 0, 1, non_wins + wins)
    shares = non_wins / total + 1j * (wins / total)

    order = np.concatenate(
        [roots, (np.column_stack([left, right]) + roots[tree, None])[is_split].ravel()]
    )
    child = np.where(
        is_split[order],
        len(roots) + 2 * (is_split.cumsum()[order] - 1),
        np.arange(len(order)),
    )
    predictor, last_bin, is_split = (
        np.maximum(split_predictor[order], 0).astype(np.intp),
        last_bin[order],
        is_split[order],
    )
    threshold_idx = np.cumsum([0, *map(len, thresholds)])[predictor] + last_bin
    shortcuts = _build_shortcuts(
        threshold_idx, child, np.where(is_split, sample_counts[order], -1), len(roots)
    )
    jump = (child << _BIN_BITS) + _BIN_MASK - last_bin
    return FlatForest(thresholds, predictor, jump, is_split, shares[order], *shortcuts)


def _compute_exit_indices(bitsets: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the index of the bitset containing each row. Merges the halves of ``bitsets`` in place for each index bit."""
    indices = np.zeros(n_rows, np.uint8)
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        upper = bitsets[1 << bit : 2 << bit]
        indices += indices
        indices += np.unpackbits(np.bitwise_or.reduce(upper), count=n_rows)
        bitsets[: len(upper)] |= upper
    return indices


def _find_leaves(
    forest: FlatForest, bins: np.ndarray, rows: np.ndarray, start_nodes: np.ndarray
) -> np.ndarray:
    """Return the leaves that ``rows`` reach from ``start_nodes``. ``bins`` is indexed by (predictor, row)."""
    leaves = start_nodes.copy()
    pending = np.arange(len(rows))
    while len(pending):
        nodes = leaves.take(pending)
        active_rows = rows.take(pending)
        for _ in range(_LEVELS_AT_ONCE):
            values = bins.take(
                forest.predictor.take(nodes) * bins.shape[1] + active_rows
            )
            nodes = (forest.jump.take(nodes) + values) >> _BIN_BITS
        leaves[pending] = nodes
        pending = pending.take(np.flatnonzero(forest.is_split.take(nodes)))
    return leaves


def _lookup_entries(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the entries of ``table`` at the uint8 ``indices``, without upcasting them if the table is also uint8."""
    if table.dtype == np.uint8:
        return np.frombuffer(
            bytearray(indices).translate(table.tobytes().ljust(256)), np.uint8
        )
    return table.take(indices)


def _votes(
    forest: FlatForest, values: np.ndarray, node_votes: np.ndarray
) -> Iterator[np.ndarray]:
    """For each tree, yield the ``node_votes`` entry of each row's leaf. ``values`` is indexed by (predictor, row)."""
    threshold_masks = []
    bins = np.zeros(values.shape, np.min_scalar_type(max(map(len, forest.thresholds))))
    for edges, column, column_bins in zip(forest.thresholds, values, bins):
        for threshold in edges:
            # As in MLlib, NaN is treated as greater than every threshold.
            is_above = ~(column <= threshold)
            column_bins += is_above.view(np.uint8)
            threshold_masks.append(np.packbits(is_above))

    bitsets = np.empty((_MAX_EXITS, (values.shape[1] + 7) // 8), np.uint8)
    bitset_views = list(bitsets)
    for exits, steps in zip(forest.exits, forest.steps):
        bitset_views[0].fill(255)
        for new_exit, (parent_exit, threshold_idx) in enumerate(steps.tolist(), 1):
            bitset_views[parent_exit] ^= np.bitwise_and(
                bitset_views[parent_exit],
                threshold_masks[threshold_idx],
                bitset_views[new_exit],
            )
        exit_idx = _compute_exit_indices(bitsets[: len(exits)], values.shape[1])
        votes = _lookup_entries(node_votes.take(exits), exit_idx)
        is_split = forest.is_split.take(exits)
        if is_split.any():
            rows = np.flatnonzero(
                _lookup_entries(is_split.view(np.uint8), exit_idx).view(bool)
            )
            votes[rows] = node_votes.take(
                _find_leaves(forest, bins, rows, exits.take(exit_idx.take(rows)))
            )
        yield votes


def _iter_chunks(
    batches: Iterable[pa.Array], n_predictors: int, chunk_multiplier: int = 1
) -> Iterator[np.ndarray]:
    """Regroup Arrow batches into (predictor, row) arrays large enough to amortize per-operation overhead."""
    parts, n_rows = [], 0
    for batch in batches:
        values = batch.flatten().to_numpy().reshape(len(batch), n_predictors)
        for start in range(0, len(values), _ROWS_AT_ONCE):
            parts.append(values[start : start + _ROWS_AT_ONCE])
            n_rows += len(parts[-1])
            if n_rows >= chunk_multiplier * _ROWS_AT_ONCE:
                yield np.concatenate(parts).T.copy()
                parts, n_rows = [], 0
    if parts:
        yield np.concatenate(parts).T.copy()


def _exact_margins(
    forest: FlatForest, values: np.ndarray, bounds: Sequence[int]
) -> np.ndarray:
    votes = islice(_votes(forest, values, forest.shares), bounds[0], None)
    totals = np.zeros((len(bounds) - 1, values.shape[1]), complex)
    for total, (start, end) in zip(totals, pairwise(bounds)):
        for shares in islice(votes, end - start):
            total += shares
    return (totals.imag - totals.real).T


def _approx_margins(
    forest: FlatForest, values: np.ndarray, bounds: Sequence[int]
) -> np.ndarray:
    """Sum quantized margins, each off by at most half a step. Rows whose sign could flip are recomputed exactly."""
    quantized = (
        np.rint((forest.shares.imag - forest.shares.real) * _QUANTIZATION_STEPS)
        + _QUANTIZATION_STEPS
    ).astype(np.uint8)
    votes = islice(_votes(forest, values, quantized), bounds[0], None)
    n_trees = np.diff(bounds)[:, None]
    totals = np.zeros((len(n_trees), values.shape[1]), np.int32)
    for total, (start, end) in zip(totals, pairwise(bounds)):
        for tree_votes in islice(votes, end - start):
            total += tree_votes
    totals -= _QUANTIZATION_STEPS * n_trees
    near_ties = np.flatnonzero(
        (abs(totals.cumsum(axis=0)) <= n_trees.cumsum(axis=0) // 2 + 1).any(axis=0)
    )
    margins = totals.T / _QUANTIZATION_STEPS
    if len(near_ties):
        margins[near_ties] = _exact_margins(
            forest, values.take(near_ties, axis=1), bounds
        )
    return margins


def vote_margins(
    forest: FlatForest,
    predictors: Column,
    bounds: Sequence[int],
    approximate: bool = False,
) -> Column:
    """Return win votes minus non-win votes for each range of trees between consecutive ``bounds``.

    ``approximate`` margins are faster. They are quantized, but every prefix sum has the same sign as the exact one.
    """
    compute_margins, chunk_multiplier = (
        (_approx_margins, _APPROX_CHUNK_MULTIPLIER)
        if approximate
        else (_exact_margins, 1)
    )

    @arrow_udf("array<double>")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _iter_chunks(batches, len(forest.thresholds), chunk_multiplier):
            margins = compute_margins(forest, values, bounds)
            yield pa.ListArray.from_arrays(
                np.arange(len(margins) + 1) * margins.shape[1], margins.ravel()
            )

    return vote(predictors)
