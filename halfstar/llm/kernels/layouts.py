"""Page and wrapper trees flattened into lists that can be counted, pruned and joined.

A path is a hash of the labels from the root to a node. Nodes can only match if their paths are
equal, so dropping paths that are missing from the other tree never loses a match.
"""

from collections.abc import Iterable
from hashlib import blake2b
from typing import TypedDict

from halfstar.llm.kernels.page_trees import Node
from halfstar.llm.kernels.tree_matching import match_trees
from halfstar.llm.kernels.wrappers import Slot, merge_into_wrapper


class PathGroup(TypedDict):
    """The nodes of a tree that share a path, identified by their positions in document order."""

    path: int
    depth: int
    places: list[int]


def fingerprint(namespace: str | int, text: str) -> int:
    """Return a 64-bit hash of ``text``, salted with ``namespace``."""
    return int.from_bytes(
        blake2b(f"{namespace}/{text}".encode(), digest_size=8).digest(), signed=True
    )


def extract_layout(host: str, tree: Node) -> list[PathGroup]:
    """Flatten a page tree into a layout whose path hashes are specific to its host."""
    path_and_depth = {None: (host, -1)}
    for node in tree.walk():
        path, depth = path_and_depth[node.parent]
        path_and_depth[node] = fingerprint(path, node.label), depth + 1
    return _group_by_path(path_and_depth[node] for node in tree.walk())


def merge_layouts(layouts: Iterable[list[PathGroup]]) -> list[PathGroup]:
    """Merge layouts or wrappers from one host into a wrapper with a slot for every node."""
    trees = (_build_path_tree(layout)[0] for layout in layouts)
    wrapper = next(trees)
    for tree in trees:
        merge_into_wrapper(wrapper, tree)
    nodes, stack = [], [(wrapper, 0)]
    while stack:
        slot, depth = stack.pop()
        nodes.append((slot.label, depth))
        stack += [(child, depth + 1) for child in reversed(slot.children)]
    return _group_by_path(nodes)


def find_slots(wrapper: list[PathGroup], layout: list[PathGroup]) -> list[int | None]:
    """Return the position of each layout node's matching wrapper slot, or None if unmatched."""
    (wrapper_tree, positions), (layout_tree, nodes) = _build_path_tree(
        wrapper
    ), _build_path_tree(layout)
    slot_by_node = {
        node: positions[slot] for slot, node in match_trees(wrapper_tree, layout_tree)
    }
    return [slot_by_node.get(node) for node in nodes]


def _group_by_path(nodes: Iterable[tuple[int, int]]) -> list[PathGroup]:
    groups = {}
    for position, (path, depth) in enumerate(nodes):
        groups.setdefault(path, PathGroup(path=path, depth=depth, places=[]))[
            "places"
        ].append(position)
    return list(groups.values())


def _build_path_tree(groups: list[PathGroup]) -> tuple[Slot, dict[Slot, int]]:
    """Build a tree labelled by path. Return its root and each node's position in document order."""
    nodes = (
        (position, g["depth"], g["path"]) for g in groups for position in g["places"]
    )
    stack, positions = [], {}
    for position, depth, path in sorted(nodes):
        stack[depth:] = [node := Slot(path)]
        positions[node] = position
        if depth:
            stack[-2].children.append(node)
    return stack[0], positions
