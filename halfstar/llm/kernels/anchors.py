"""Anchor (minimizer) filtering to prune suffixes that cannot start a repeat.

A window's anchor is its word n-gram with the smallest hash. Identical windows have the same anchor,
and adjacent windows usually share one, so a single entry covers a range of windows. If the anchor
is unique, no window in the range repeats. If every occurrence of the anchor is preceded by the same
words, any repeated window in the range only extends an earlier repeat.
"""

import numpy as np

from halfstar.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    counts_to_parent_indices,
    concat_ranges,
    runs,
)
from halfstar.llm.kernels.words import WordBatch, hash_ngrams

# A range of ``n_windows`` windows from ``start`` that share the anchor ``key``. ``context`` hashes
# the words before the anchor, extending past the start of any window that contains it.
WINDOW_RANGE_DTYPE = np.dtype(
    [("key", "<u8"), ("context", "<u8"), ("start", "<i4"), ("n_windows", "<i4")]
)

# Sentinel for a context that is treated as different from every other context.
NO_CONTEXT = 0

# About one in this many anchors always gets NO_CONTEXT, which splits up very long repeats.
_RESTART_INTERVAL = 128

_POSITION_BITS = np.uint64(32)


def find_anchored_ranges(
    words: WordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ranges covering all windows of each text, and the number of ranges per text."""
    anchor_size = max(1, window_size * 2 // 5)
    ngrams_per_window = window_size - anchor_size + 1
    hashes = words.hashes()
    keys = hash_ngrams(hashes, anchor_size)
    n_windows = np.maximum(words.counts - window_size + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], n_windows)
    anchor_pos = _sliding_argmin(keys, ngrams_per_window)[window_starts]

    run_starts, _ = runs(anchor_pos)
    text_ids, anchor_pos = (
        counts_to_parent_indices(n_windows)[run_starts],
        anchor_pos[run_starts],
    )
    # Periodic text repeats the same anchor consecutively. Two ranges are enough to detect that.
    rank = concat_ranges(0, runs(text_ids, keys[anchor_pos])[1])
    run_starts, text_ids, anchor_pos, rank = (
        column[rank < 2] for column in (run_starts, text_ids, anchor_pos, rank)
    )

    contexts = np.zeros(len(anchor_pos), np.uint64)
    for lag in range(1, ngrams_per_window + 1):
        contexts = contexts * GOLDEN_GAMMA + hashes.take(anchor_pos - lag, mode="clip")
    is_restart = keys[anchor_pos] % np.uint64(_RESTART_INTERVAL) == 0
    contexts[
        is_restart
        | (rank > 0)
        | (anchor_pos - ngrams_per_window < words.offsets[text_ids])
    ] = NO_CONTEXT

    ranges = np.empty(len(anchor_pos), WINDOW_RANGE_DTYPE)
    ranges["key"], ranges["context"] = keys[anchor_pos], contexts
    ranges["start"] = window_starts[run_starts] - words.offsets[text_ids]
    ranges["n_windows"] = np.diff(run_starts, append=len(window_starts))
    return ranges, np.bincount(text_ids, minlength=len(words.counts))


def select_suffixes_to_index(
    text_ids: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
    can_start_repeat: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given sorted ranges, return the text id and start of each suffix that can begin a repeat.

    The third array counts the windows directly after each suffix that can only extend its repeat.
    """
    n_parts = np.where(can_start_repeat, n_windows, 1)
    range_ids = counts_to_parent_indices(n_parts)
    starts = concat_ranges(starts, n_parts)
    text_ids = text_ids[range_ids]
    is_suffix = can_start_repeat[range_ids]
    lengths = np.where(is_suffix, 1, n_windows[range_ids])
    is_run_start = is_suffix.copy()
    is_run_start[:1] = True
    is_run_start[1:] |= (text_ids[1:] != text_ids[:-1]) | (
        starts[1:] != (starts + lengths)[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    n_continuations = np.add.reduceat(lengths, run_starts)[is_suffix[run_starts]] - 1
    return text_ids[is_suffix], starts[is_suffix], n_continuations


def _sliding_argmin(keys: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the smallest key in each sliding window, taking the leftmost on ties."""
    packed_min = keys >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(keys), dtype=np.uint64
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        packed_min = np.minimum(packed_min[:-step], packed_min[step:])
        span = span + step
    return packed_min.astype(np.uint32).astype(np.int64)
