"""Suffix tree traversal for one group of suffixes, limited to nodes at least one window deep.

A suffix consists of its corpus position, its ``head`` (the words of its first window) and its
``tail`` (the following words, truncated to those that can affect the result). The sorted suffixes
are the tree's leaves from left to right, and the longest common prefix (LCP) of adjacent suffixes,
in words, gives the depth of the internal node between them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.kernels.arrays import counts_to_parent_indices, runs

POSITION_KEY = ("doc_order", "variant", "start")


class Branching(NamedTuple):
    """Two branches that diverge at an internal node, each identified by its earliest suffix."""

    depth: int
    earlier: int
    later: int


def sort_in_corpus_order(suffixes: pa.RecordBatch) -> pa.RecordBatch:
    """Sort and deduplicate the suffixes by corpus position."""
    columns = [suffixes[name].to_numpy() for name in POSITION_KEY]
    order = np.lexsort(columns[::-1])
    return suffixes.take(order[runs(*(column[order] for column in columns))[0]])


def compute_repeat_lengths(suffixes: pa.RecordBatch, window: int) -> np.ndarray:
    """Return the length in words of the longest prefix each suffix shares with an earlier one.

    This is the depth of the leaf's deepest ancestor that also has an earlier leaf, or 0 if that is
    less than ``window``. The suffixes must be in corpus order.
    """
    lengths = [0] * len(suffixes)
    for depth, _, later in iter_deep_branchings(suffixes, window):
        lengths[later] = depth
    return np.array(lengths, np.int64)


def iter_deep_branchings(suffixes: pa.RecordBatch, window: int) -> Iterator[Branching]:
    """Yield the branchings of internal nodes at least ``window`` words deep, bottom-up."""
    leaves, depths = _build_suffix_and_lcp_arrays(suffixes, window)
    has_deep_parent = depths > 0
    has_deep_parent[1:] |= depths[:-1] > 0
    stack: list[tuple[int, int]] = []
    for earliest, depth in zip(
        leaves[has_deep_parent].tolist(), depths[has_deep_parent].tolist()
    ):
        while stack and stack[-1][0] >= depth:
            node_depth, other = stack.pop()
            earliest, later = (
                (earliest, other) if earliest < other else (other, earliest)
            )
            yield Branching(node_depth, earliest, later)
        if depth:
            stack.append((depth, earliest))


def merge_repeat_spans(
    suffixes: pa.RecordBatch, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Merge overlapping or adjacent repeat spans. The suffixes must be in corpus order."""
    spans = {name: suffixes[name].to_numpy()[lengths > 0] for name in POSITION_KEY}
    doc_offsets = (
        counts_to_parent_indices(runs(spans["doc_order"], spans["variant"])[1]) << 32
    )
    max_ends = np.maximum.accumulate(
        doc_offsets + spans["start"] + lengths[lengths > 0]
    )
    run_starts, sizes = runs(
        np.cumsum(doc_offsets + spans["start"] > np.append(-1, max_ends)[:-1])
    )
    ends = max_ends[run_starts + sizes - 1] - doc_offsets[run_starts]
    return {name: column[run_starts] for name, column in spans.items()} | {"end": ends}


def _build_suffix_and_lcp_arrays(
    suffixes: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with the next, or 0 if below ``window``."""
    # Append a trailing space so that tails sort word by word.
    tails = pc.binary_join_element_wise(suffixes["tail"].cast(pa.string()), "", " ")
    sort_keys = pa.record_batch({"head": suffixes["head"], "tail": tails})
    leaves = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    heads = suffixes["head"].take(leaves)
    depths = np.zeros(len(leaves), np.int64)
    depths[:-1] = window * np.asarray(pc.equal(heads[:-1], heads[1:]))
    has_tail = pc.binary_length(suffixes["tail"]).to_numpy()[leaves] > 0
    for leaf in np.flatnonzero((depths[:-1] > 0) & has_tail[:-1] & has_tail[1:]):
        depths[leaf] += _count_common_prefix_words(
            tails[leaves[leaf]], tails[leaves[leaf + 1]]
        )
    return leaves, depths


def _count_common_prefix_words(left: pa.StringScalar, right: pa.StringScalar) -> int:
    left, right = (np.frombuffer(text.as_buffer(), np.uint8) for text in (left, right))
    left, right = left[: len(right)], right[: len(left)]
    is_mismatch = np.append(left != right, True)
    return np.count_nonzero(left[: is_mismatch.argmax()] == ord(" "))
