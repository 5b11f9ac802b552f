"""Suffix array construction by prefix doubling, and repeat detection using longest common prefixes (LCP)."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with its predecessor.

    The last symbol must be a unique sentinel. Each round doubles the compared prefix length and sorts
    only the suffixes that are still tied, so text without long repeats needs only a few small rounds.
    """
    size = len(symbols)
    order = np.arange(size)
    ranks = np.zeros(size, np.int32)
    tied_indices, keys = np.arange(size), symbols
    rounds = []
    while len(tied_indices):
        key_order = np.argsort(keys)
        suffixes = order[tied_indices[key_order]]
        keys = keys[key_order]
        tied_with_previous = np.concatenate([[False], keys[1:] == keys[:-1]])
        order[tied_indices] = suffixes
        ranks = ranks.copy()
        ranks[suffixes] = np.maximum.accumulate(
            np.where(tied_with_previous, 0, tied_indices)
        )
        prefix_length = 1 << len(rounds)
        rounds.append(
            (prefix_length, ranks, tied_indices[tied_with_previous].astype(np.int32))
        )
        is_tied = tied_with_previous | np.roll(tied_with_previous, -1)
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes].astype(np.int64) * size + ranks[suffixes + prefix_length]

    lcp = np.zeros(size, np.int64)
    for prefix_length, ranks, tied_indices in reversed(rounds):
        matched = lcp[tied_indices]
        lcp[tied_indices] += prefix_length * (
            ranks[order[tied_indices] + matched]
            == ranks[order[tied_indices - 1] + matched]
        )
    return order, lcp


def maximal_repeats(
    codes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat not contained in a longer one, ordered by start.

    `text_indices` maps each code to its text and must be ascending. A sequence is a repeat if it occurs
    at least twice in the same text, including overlaps. Suffixes that start with a repeat form an LCP
    interval of the suffix array, and the deepest interval containing a suffix gives its longest repeat.
    """
    if not len(codes):
        return codes, codes
    # Give each text its own alphabet and sentinel so that no prefix is shared across texts.
    alphabet_size = int(codes.max()) + 2
    positions = np.arange(len(codes)) + text_indices
    symbols = np.repeat(
        np.arange(text_indices[-1] + 1) * alphabet_size, np.bincount(text_indices) + 1
    )
    symbols[positions] += codes + 1
    order, lcp = suffix_array(symbols)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    repeat_lengths = repeat_lengths[positions]
    extends_left = np.diff(repeat_lengths, prepend=0) < 0
    starts = np.flatnonzero((repeat_lengths > 0) & ~extends_left)
    return starts, repeat_lengths[starts]


def span_coverage_mask(
    starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return a boolean mask of the positions covered by any span. `starts` must be distinct."""
    ends = np.zeros(size, np.int64)
    ends[starts] = starts + lengths
    return np.maximum.accumulate(ends) > np.arange(size)
