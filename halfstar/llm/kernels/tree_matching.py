"""Simple tree matching (Yang, 1991), exact for any number of children and any depth.

Identical subtrees share an ID, so their comparisons are memoized. The dynamic programming table for
two child lists is never fully materialized: some rows are checkpointed, and the rows between them
are recomputed during backtracking.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from math import isqrt
from typing import Protocol

import numpy as np

_PAIR_CACHE_SIZE = 1 << 16

# Pairs of taller subtrees are aligned iteratively, bottom-up, to avoid Python's recursion limit.
_MAX_RECURSION_HEIGHT = 32


class Tree(Protocol):
    label: Hashable
    children: Sequence["Tree"]


def match_trees(left: Tree, right: Tree) -> list[tuple[Tree, Tree]]:
    """Return the maximum matching of same-label nodes that preserves parents and sibling order."""
    if left.label != right.label:
        return []
    index = _SubtreeIndex(left, right)
    pairs = [(left, right)]
    for left_node, right_node in pairs:
        _, child_pairs = index.align(index.of[left_node], index.of[right_node])
        pairs += [
            (left_node.children[i], right_node.children[j]) for i, j in child_pairs
        ]
    return pairs


class _SubtreeIndex:
    """An index of all subtrees of the given trees, in which identical subtrees share an ID."""

    def __init__(self, *trees: Tree):
        self.of, self._numbers = {}, {}
        self._labels = []
        self._children = []
        self._sizes = []
        self._heights = []
        self._align_short = lru_cache(_PAIR_CACHE_SIZE)(self._align)
        self._tall = {}
        nodes = list(trees)
        for node in nodes:
            nodes += node.children
        for node in reversed(nodes):
            self._add(node)

    def align(self, left_id: int, right_id: int) -> tuple[int, list[tuple[int, int]]]:
        """Return the matching size and matched child indices of two same-label subtrees."""
        if (
            min(self._heights[left_id], self._heights[right_id])
            <= _MAX_RECURSION_HEIGHT
        ):
            return self._align_short(left_id, right_id)
        stack = [(left_id, right_id)]
        while stack:
            if (pair := stack.pop()) in self._tall:
                continue
            if missing := self._missing_below(*pair):
                stack += [pair, *missing]
            else:
                self._tall[pair] = self._align(*pair)
        return self._tall[left_id, right_id]

    def _add(self, tree: Tree) -> None:
        children = tuple(self.of[child] for child in tree.children)
        self.of[tree] = subtree_id = self._numbers.setdefault(
            (tree.label, children), len(self._sizes)
        )
        if subtree_id == len(self._sizes):
            self._labels.append(tree.label)
            self._children.append(children)
            self._sizes.append(1 + sum(self._sizes[child] for child in children))
            self._heights.append(
                1 + max((self._heights[child] for child in children), default=0)
            )

    def _missing_below(self, left_id: int, right_id: int) -> list[tuple[int, int]]:
        """Return the uncached pairs of tall children that must be aligned before their parents."""
        if left_id == right_id:
            return []
        left, right = (
            {
                child
                for child in self._children[parent]
                if self._heights[child] > _MAX_RECURSION_HEIGHT
            }
            for parent in (left_id, right_id)
        )
        pairs = (
            (i, j) for i in left for j in right if self._labels[i] == self._labels[j]
        )
        return [pair for pair in pairs if pair not in self._tall]

    def _align(self, left_id: int, right_id: int) -> tuple[int, list[tuple[int, int]]]:
        left, right, prefix_len = self._children[left_id], self._children[right_id], 0
        # Match the common prefix greedily: an identical subtree is always an optimal match.
        while (
            prefix_len < min(len(left), len(right))
            and left[prefix_len] == right[prefix_len]
        ):
            prefix_len += 1
        size = 1 + sum(self._sizes[child] for child in left[:prefix_len])
        child_pairs = [(position, position) for position in range(prefix_len)]
        labels = [
            [self._labels[child] for child in side[prefix_len:]]
            for side in (left, right)
        ]
        if common_labels := set(labels[0]) & set(labels[1]):
            rows, columns = (
                [
                    position
                    for position, label in enumerate(side, prefix_len)
                    if label in common_labels
                ]
                for side in labels
            )
            weight_fn = self._weights_against([right[j] for j in columns])
            for i, j, weight in _max_weight_alignment(
                [left[i] for i in rows], len(columns), weight_fn
            ):
                child_pairs.append((rows[i], columns[j]))
                size += weight
        return size, child_pairs

    def _weights_against(self, column_ids: list[int]) -> Callable[[int], np.ndarray]:
        """Return a function that computes a subtree's matching size with each of ``column_ids``."""
        (distinct_ids, inverse), by_label = (
            np.unique(column_ids, return_inverse=True),
            {},
        )
        for position, subtree_id in enumerate(distinct_ids.tolist()):
            by_label.setdefault(self._labels[subtree_id], []).append(
                (position, subtree_id)
            )

        def compute_weights(subtree_id: int) -> np.ndarray:
            weights = np.zeros(len(distinct_ids), np.int32)
            for position, column_id in by_label[self._labels[subtree_id]]:
                weights[position] = self.align(subtree_id, column_id)[0]
            return weights[inverse]

        return compute_weights


def _max_weight_alignment(
    row_ids: list[int], n_columns: int, weight_fn: Callable[[int], np.ndarray]
) -> Iterator[tuple[int, int, int]]:
    """Yield (row, column, weight) of the best non-crossing alignment. Earlier pairs win ties."""

    def next_row(prev_row: np.ndarray, row_id: int) -> np.ndarray:
        row = np.zeros_like(prev_row)
        np.maximum.accumulate(
            np.maximum(prev_row[1:], prev_row[:-1] + weight_fn(row_id)), out=row[1:]
        )
        return row

    stride = max(isqrt(len(row_ids)), 64)
    first_row = np.zeros(n_columns + 1, np.int32)
    starts = range(0, len(row_ids), stride)
    j = n_columns
    forward_rows = accumulate(row_ids[: starts[-1]], next_row, initial=first_row)
    checkpoints = [row for i, row in enumerate(forward_rows) if i % stride == 0]
    for start in reversed(starts):
        dp = list(
            accumulate(
                row_ids[start : start + stride], next_row, initial=checkpoints.pop()
            )
        )
        for i in range(len(dp) - 1, 0, -1):
            if dp[i][j] > dp[i - 1][j]:
                j = int(np.searchsorted(dp[i], dp[i][j])) - 1
                yield start + i - 1, j, int(dp[i][j + 1] - dp[i - 1][j])
