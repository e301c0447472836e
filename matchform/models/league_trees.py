"""Single-task version of the random forest in ``histograms``, for small leagues.

A small league's histograms are sparse, so only the non-empty cells are counted, using sort-based aggregation.
Bootstrap sampling and split selection are the same, and bin edges are computed from all training rows.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from matchform.models.histograms import (
    NUM_BINS,
    Trees,
    compute_bin_edges,
    bootstrap,
    split_gains,
    prune_redundant_splits,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate batch size, in rows summed across trees.
_ROWS_AT_ONCE = 50_000


def _left_right_totals(
    cumulative: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a cumulative sum into per-histogram totals to the left (inclusive) and right of each bin."""
    end_totals = cumulative[starts + sizes - 1]
    return (
        cumulative - np.repeat(np.append(0, end_totals[:-1]), sizes),
        np.repeat(end_totals, sizes) - cumulative,
    )


def _split_level(
    trees: Trees,
    cells: np.ndarray,
    weights: np.ndarray,
    candidates: np.ndarray,
    min_leaf_size: int,
) -> None:
    """Record the best split of each non-empty node. A cell index encodes (node, candidate predictor, bin, class)."""
    n_candidates = len(candidates)
    packed = np.sort((cells << 4 | weights).astype(np.uint32), axis=None).astype(
        np.intp
    )
    bin_ends = np.flatnonzero(np.diff(packed >> 5, append=-1) != 0)
    histogram, last_bin = np.divmod(packed[bin_ends] >> 5, NUM_BINS)
    starts = np.flatnonzero(np.diff(histogram, prepend=-1) != 0)
    sizes = np.diff(starts, append=len(bin_ends))
    n_left, n_right = _left_right_totals(
        (packed & 15).cumsum()[bin_ends], starts, sizes
    )
    left_wins, right_wins = _left_right_totals(
        ((packed & 15) * (packed >> 4 & 1)).cumsum()[bin_ends], starts, sizes
    )
    gains = split_gains(n_left, left_wins, n_right, right_wins, min_leaf_size)
    node_starts = starts[::n_candidates]
    maxima = np.flatnonzero(
        gains
        == np.repeat(
            np.maximum.reduceat(gains, node_starts),
            np.diff(node_starts, append=len(bin_ends)),
        )
    )
    best = maxima[maxima.searchsorted(node_starts)]

    node_idx, candidate_idx = np.divmod(histogram[best], n_candidates)
    (tree, node), is_split = (
        np.divmod(node_idx, trees.gain.shape[1]),
        gains[best, None] > 0,
    )
    left = np.column_stack([n_left[best] - left_wins[best], left_wins[best]])
    right = np.column_stack([n_right[best] - right_wins[best], right_wins[best]])
    trees.predictor[tree, node], trees.last_bin[tree, node] = (
        candidates[candidate_idx, tree, node],
        last_bin[best],
    )
    trees.gain[tree, node], trees.classes[tree, node] = gains[best], left + right
    trees.classes[tree, 2 * node], trees.classes[tree, 2 * node + 1] = (
        left * is_split,
        right * is_split,
    )


def fit_local_trees(
    draws: np.ndarray,
    codes: np.ndarray,
    candidates: np.ndarray,
    min_leaf_size: int,
    seed: int,
) -> Trees:
    """Fit trees on ``codes``, indexed by (row, predictor). ``candidates`` has the predictors to try per tree and node."""
    (n_candidates, n_trees, tree_size), batch_size = candidates.shape, max(
        _ROWS_AT_ONCE // len(draws), 1
    )
    trees, (poisson, factors) = Trees.empty(n_trees, tree_size), bootstrap(
        n_trees, seed
    )
    for start in range(0, n_trees, batch_size):
        sample_counts = poisson.take(
            (draws * factors[start : start + batch_size, None] >> np.uint64(48)).view(
                np.int64
            )
        )
        tree, row = sample_counts.nonzero()
        weights = sample_counts[tree, row]
        row_offsets = row * codes.shape[1]
        node_idx = (start + tree) * tree_size + 1
        while len(node_idx) and node_idx[0] % tree_size < tree_size // 2:
            candidate_codes = codes.take(
                row_offsets
                + candidates.reshape(n_candidates, -1).take(node_idx, axis=1)
            )
            cells = (node_idx * n_candidates + np.arange(n_candidates)[:, None]) * (
                2 * NUM_BINS
            ) + candidate_codes
            _split_level(trees, cells, weights, candidates, min_leaf_size)
            active = np.flatnonzero(trees.gain.take(node_idx) > 0)
            weights = weights.take(active)
            row_offsets = row_offsets.take(active)
            node_idx = node_idx.take(active)
            goes_right = codes.take(
                row_offsets + trees.predictor.take(node_idx)
            ) >> 1 > trees.last_bin.take(node_idx)
            node_idx += (node_idx & (tree_size - 1)) + goes_right
    return trees


def _leads(trees: Trees, bins: np.ndarray) -> np.ndarray:
    """Return win votes minus non-win votes for each row. ``bins`` is indexed by (row, predictor)."""
    is_split, (n_trees, tree_size) = prune_redundant_splits(trees), trees.gain.shape
    margins = np.zeros(len(bins))
    batch_size = max(_ROWS_AT_ONCE // n_trees, 1)
    for start in range(0, len(bins), batch_size):
        rows = np.arange(start, min(start + batch_size, len(bins)))
        node_idx = np.tile(np.arange(n_trees) * tree_size + 1, (len(rows), 1))
        while (active := is_split.take(node_idx)).any():
            goes_right = bins[
                rows[:, None], trees.predictor.take(node_idx)
            ] > trees.last_bin.take(node_idx)
            node_idx += active * ((node_idx & (tree_size - 1)) + goes_right)
        class_counts = trees.classes.reshape(-1, 2).take(node_idx, axis=0)
        non_wins = class_counts[..., 0]
        wins = class_counts[..., 1]
        margins[rows] = ((wins - non_wins) / np.maximum(wins + non_wins, 1)).cumsum(
            axis=1
        )[:, -1]
    return margins


def fit_predict_margins(
    draws: np.ndarray,
    train_values: np.ndarray,
    labels: np.ndarray,
    test_values: np.ndarray,
    candidates: np.ndarray,
    min_leaf_size: int,
    seed: int,
) -> np.ndarray:
    """Fit on ``train_values``, indexed by (row, predictor), and return the vote margin per row of ``test_values``."""
    if not np.isin(labels, (0, 1)).all():
        raise ValueError("Every label must be 0 or 1.")
    edges = [compute_bin_edges(column) for column in train_values.T]

    def assign_bins(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, values.T)]
        )

    codes = (2 * assign_bins(train_values) + labels[:, None]).astype(np.uint8)
    return _leads(
        fit_local_trees(draws.view(np.uint64), codes, candidates, min_leaf_size, seed),
        assign_bins(test_values),
    )
