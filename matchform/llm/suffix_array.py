"""Build a shard's suffix array by induced sorting (SA-IS), and its longest-common-prefix (LCP) array.

SA-IS follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009).
The LCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

from __future__ import annotations

import numpy as np


def _downcast_symbols(symbols: np.ndarray) -> np.ndarray:
    return symbols.astype(np.uint16 if symbols.max() < 1 << 16 else np.uint32)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Classify suffixes as S-type (True) or L-type. A run of equal symbols takes the type of its last suffix."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_type, np.diff(run_ends, prepend=-1)), True)


def _radix_argsort(symbols: np.ndarray) -> np.ndarray:
    """Compute a stable argsort in linear time, relying on NumPy's radix sort for 16-bit keys."""
    order = symbols.astype(np.uint16, copy=False).argsort(kind="stable")
    if symbols.dtype == np.uint16:
        return order
    return order[(symbols[order] >> 16).astype(np.uint16).argsort(kind="stable")]


def _induction_pass(
    suffix_array: np.ndarray,
    to_fill: np.ndarray,
    preceding: np.ndarray,
    next_free: np.ndarray,
) -> None:
    """Scan ``suffix_array``, placing each suffix's predecessor in the next free slot of its ``preceding`` bucket.

    All slots before the first unfilled one are final, so they are processed as one batch.
    """
    unfilled = bytearray(np.append(to_fill, True))
    unfilled_view = np.frombuffer(unfilled, bool)
    cursor = 0
    indices = np.arange(len(suffix_array) + 1)
    is_boundary = np.ones(len(suffix_array) + 1, bool)
    while cursor < len(suffix_array):
        suffixes = suffix_array[cursor : (cursor := unfilled.index(True, cursor))]
        buckets = preceding[suffixes]
        to_induce = _radix_argsort(buckets)[len(buckets) - np.count_nonzero(buckets) :]
        buckets, size = buckets[to_induce], len(to_induce)
        is_boundary[1:size], is_boundary[size] = buckets[1:] != buckets[:-1], True
        bounds = is_boundary[: size + 1].nonzero()[0]
        target_buckets = buckets[bounds[:-1]].astype(np.intp)
        sizes = bounds[1:] - bounds[:-1]
        slots = (next_free[target_buckets] - bounds[:-1]).repeat(sizes) + indices[:size]
        suffix_array[slots], unfilled_view[slots] = suffixes[to_induce] - 1, False
        next_free[target_buckets] += sizes


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the leftmost S-type (LMS) suffixes, sorted by first symbol, at their bucket ends and induce the rest."""
    counts = np.bincount(
        2 * symbols.astype(np.intp) + is_s_type, minlength=2 * int(symbols.max()) + 2
    )
    is_l_slot = np.repeat(np.arange(len(counts)) % 2 == 0, counts)
    bucket_ends = np.cumsum(counts)[1::2]

    # Suffix 0 has no predecessor, so it doubles as the empty-slot marker. Symbol 0 never precedes a suffix.
    suffix_array = np.zeros(len(symbols), np.intp)
    lms_buckets = symbols[sorted_lms]
    lms_offsets = bucket_ends - np.cumsum(
        np.bincount(lms_buckets, minlength=len(bucket_ends))
    )
    suffix_array[lms_offsets[lms_buckets] + np.arange(len(sorted_lms))] = sorted_lms

    _induction_pass(
        suffix_array,
        is_l_slot,
        np.roll(symbols * ~is_s_type, 1),
        np.append(0, bucket_ends[:-1]),
    )
    _induction_pass(
        suffix_array[:0:-1],
        ~is_l_slot[:0:-1],
        np.roll(symbols * is_s_type, 1),
        len(symbols) - bucket_ends,
    )
    return suffix_array


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings."""
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    sizes = lengths[same_length]
    pair = np.repeat(same_length, sizes)
    offset = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    differs[
        pair[symbols[starts[pair] + offset] != symbols[starts[pair + 1] + offset]]
    ] = True
    return np.append(0, np.cumsum(differs))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order. The last symbol must be 0 and all others positive."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    symbols = _downcast_symbols(symbols)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # One induced sort orders the LMS substrings, regardless of the initial order within each bucket.
    partial_order = _induced_sort(
        symbols, is_s_type, lms_positions[_radix_argsort(symbols[lms_positions])]
    )
    sorted_lms = partial_order.compress(is_lms[partial_order])
    lms_indices = (np.cumsum(is_lms) - 1)[sorted_lms]
    ranks = _rank_substrings(
        symbols,
        sorted_lms,
        (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_indices],
    )
    if ranks[-1] < len(ranks) - 1:
        reduced = np.empty_like(ranks)
        reduced[lms_indices] = ranks
        sorted_lms = lms_positions[build_suffix_array(reduced)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def compute_permuted_lcp(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in the suffix array and the length of their common prefix, in text order.

    If both suffixes follow the same symbol, the LCP is the previous position's minus 1. Only the remaining
    (irreducible) pairs are compared.
    """
    symbols = _downcast_symbols(symbols)
    previous = np.zeros_like(suffix_array)
    previous[suffix_array[1:]] = suffix_array[:-1]
    preceding = np.roll(symbols, 1)
    prefix_ends = np.arange(len(symbols))
    suffixes = np.flatnonzero(preceding != preceding[previous])
    neighbours, length = previous[suffixes], 0
    while len(suffixes):
        shifted = symbols[length:]
        matching = np.flatnonzero(shifted[suffixes] == shifted[neighbours])
        suffixes = suffixes[matching]
        neighbours = neighbours[matching]
        length = length + 1
        prefix_ends[suffixes] = suffixes + length
    return previous, np.maximum.accumulate(prefix_ends) - np.arange(len(symbols))
