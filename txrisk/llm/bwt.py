"""Find repeated substrings within one shard of strings using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values of adjacent suffixes are computed in increasing order by
breadth-first backward extension of suffix intervals (Beller et al., "Computing the Longest Common
Prefix Array Based on the Burrows-Wheeler Transform", 2013). The search stops at the minimum match
length: adjacent suffixes that are still unresolved share at least that many bytes.
"""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first ``depth`` symbols.

    As in prefix doubling, each pass sorts by the ranks from the previous pass, packing as many
    ranks as fit into one sort key.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size)
    ranks, sorted_depth = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = max((63 - position_bits) // rank_bits, 2)
        keys = ranks.copy()
        for shift in range(sorted_depth, ranks_per_key * sorted_depth, sorted_depth):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        if ranks_per_key * rank_bits + position_bits <= 63:
            # Sorting keys packed with their position is several times faster than an argsort.
            packed = np.sort(keys << position_bits | positions)
            order = packed & (1 << position_bits) - 1
            keys = packed >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        sorted_depth *= ranks_per_key
        is_new_key = keys[1:] != keys[:-1]
        if sorted_depth >= depth or is_new_key.all():
            return order
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(is_new_key)


class WaveletMatrix:
    """Rank structure over a BWT for vectorised backward extension of suffix intervals.

    Levels run from the least to the most significant bit, as in a radix sort, so after the last
    level an interval maps directly to the range of suffixes that start with its symbol.
    """

    def __init__(self, bwt: np.ndarray):
        self._zeros_before = []
        for bit in range(max(int(bwt.max()).bit_length(), 1)):
            is_zero = bwt & (1 << bit) == 0
            zero_counts = np.zeros(len(bwt) + 1, np.int32)
            np.cumsum(is_zero, dtype=np.int32, out=zero_counts[1:])
            self._zeros_before.append(zero_counts)
            bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])

    def extend(self, intervals: np.ndarray) -> np.ndarray:
        """Map the (start, end) intervals of strings ``w`` to those of all ``cw`` that occur."""
        for zero_counts in self._zeros_before:
            left = zero_counts.take(intervals)
            intervals = np.concatenate([left, intervals - left + zero_counts[-1]])
            intervals = intervals.compress(intervals[:, 0] < intervals[:, 1], axis=0)
        return intervals


def build_bounded_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of sorted suffixes ``i - 1`` and ``i``, capped at ``max_length``.

    Symbol 0 terminates a string and never matches. An interval is extended further only if its end
    is a new boundary, so there is at most one extension per suffix.
    """
    counts = np.bincount(bwt)
    bounds = np.union1d(np.arange(counts[0]), np.cumsum(counts)).astype(np.int32)
    lcp = np.full(len(bwt) + 1, max_length, np.int32)
    lcp[bounds] = 0
    intervals = np.column_stack([bounds[:-1], bounds[1:]])
    matrix = WaveletMatrix(bwt)
    for length in range(1, max_length):
        intervals = matrix.extend(intervals)
        intervals = intervals.compress(lcp.take(intervals[:, 1]) == max_length, axis=0)
        if not len(intervals):
            break
        lcp[intervals[:, 1]] = length
    return lcp


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions where a repeated substring of ``length`` bytes starts.

    ``data`` holds concatenated strings starting at ``offsets``. Matches never span two strings.
    """
    codes = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.int16)
    text = np.insert(codes[data], offsets[1:], 0)
    n_strings = len(offsets) - 1
    symbols = text.astype(np.int64) + n_strings - 1
    symbols[text == 0] = np.arange(n_strings)
    suffix_array = build_suffix_array(symbols, length)
    matches_previous = build_bounded_lcp_array(text[suffix_array - 1], length) == length
    is_repeated = np.empty(len(text), bool)
    is_repeated[suffix_array] = matches_previous[:-1] | matches_previous[1:]
    return is_repeated[text != 0]
