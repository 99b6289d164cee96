"""Wrapper induction and main text extraction for pages from a single host.

The wrapper is a tree of slots. Each page is aligned with it by simple tree matching (Yang, 1991),
and unmatched nodes become new slots (Zhai and Liu, 2005). Text that is constant within a slot
across pages is template text. The subtree with the most varying text is the main content.
"""

from collections import Counter
from collections.abc import Hashable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from halfstar.llm.kernels.page_trees import Node, parse_page
from halfstar.llm.kernels.tree_matching import Tree, match_trees

# A block is template text if it appears in at least this fraction of the pages that fill its slot,
# and in at least two. Trimming it from the edge of a run whose other blocks vary requires three.
TEMPLATE_BLOCK_RATIO = 0.9

# Maximum fraction of a text that still counts as a minor part of it.
MINOR_CONTENT_RATIO = 1 / 3

# A container with a link density above this threshold is treated as a menu.
MENU_LINK_DENSITY = 0.7

# Containers that belong to the surrounding text rather than to the page layout.
_TEXT_CONTAINER_TAGS = frozenset(["blockquote", "dl", "figure", "ol", "ul"])


@dataclass(eq=False, slots=True)
class Slot:
    """A position in a host's layout, with statistics on the text distinct articles have there."""

    label: Hashable
    children: list["Slot"] = field(default_factory=list)
    n_pages: int = 0
    n_chars: int = 0
    blocks: Counter = field(default_factory=Counter)


class TextRun(NamedTuple):
    """Per-page features used to classify a run of text blocks.

    ``place`` and ``holder`` are the document-order indices of its node and its layout container.
    """

    place: int
    holder: int
    blocks: list[Hashable]
    lengths: list[int]
    link_chars: int
    is_declared: bool

    def varying(self, block_counts: Counter, n_pages: int, n_chars: int) -> slice:
        """Return the slice of non-template blocks, given the statistics of the run's slot."""

        def is_template(block: Hashable, min_pages: int) -> bool:
            return block_counts[block] >= max(min_pages, TEMPLATE_BLOCK_RATIO * n_pages)

        all_blocks = slice(0, len(self.blocks))
        if all(is_template(block, 2) for block in self.blocks):
            return all_blocks if self.is_declared else slice(0, 0)
        indices = [
            i for i, block in enumerate(self.blocks) if not is_template(block, 3)
        ]
        trimmed = slice(indices[0], indices[-1] + 1)
        # If much of a run is constant, its pages are versions of one article, so skip trimming.
        n_trimmed = sum(self.lengths) - sum(self.lengths[trimmed])
        return (
            trimmed
            if n_trimmed <= MINOR_CONTENT_RATIO * n_chars / max(n_pages, 1)
            else all_blocks
        )

    def mass(self, varying: slice) -> int:
        """Return the content score this run adds to its container: varying minus link text."""
        return max(sum(self.lengths[varying]) - self.link_chars, 0)


def extract_main_texts(pages: list[str]) -> list[str]:
    """Extract the main text of each page, one line per block. The pages must share a host."""
    trees = [parse_page(html) for html in pages]
    wrapper = Slot("body")
    slots = {}
    for tree in trees:
        slots.update(merge_into_wrapper(wrapper, tree))
    for node in (node for tree in _deduplicate_pages(trees) for node in tree.walk()):
        slots[node].n_pages += 1
        slots[node].blocks.update(set(node.blocks))
        slots[node].n_chars += sum(map(len, node.blocks))

    varying = {}
    total_scores = Counter()
    slot_counts = Counter(slots.values())
    for tree in trees:
        nodes = list(tree.walk())
        for run in iter_text_runs(tree):
            slot = slots[node := nodes[run.place]]
            varying[node] = run.varying(slot.blocks, slot.n_pages, slot.n_chars)
            total_scores[slots[nodes[run.holder]]] += run.mass(varying[node])
    scores = {
        node: total_scores[slot] / slot_counts[slot] for node, slot in slots.items()
    }
    return [extract_article_text(tree, varying, scores) for tree in trees]


def extract_article_text(
    tree: Node, varying: Mapping[Node, slice], scores: Mapping[Node, float]
) -> str:
    """Extract a page's article, given each run's varying blocks and each node's mean slot score."""
    top_node = max(
        _find_main_landmark(tree).walk(), key=lambda node: scores.get(node, 0)
    )
    runs = _select_content_runs(tree, top_node) if scores.get(top_node) else []
    return "\n".join(block for run in runs for block in run.blocks[varying[run]])


def iter_text_runs(tree: Node) -> Iterator[TextRun]:
    """Yield a page's text runs.

    A run in an ``article`` element gets ``is_declared`` if it is the headline or holds at least
    half of the element's text.
    """
    context = {None: (None, 0)}
    for index, node in enumerate(tree.walk()):
        article, container_index = context[node.parent]
        if node.blocks:
            is_declared = article and (
                node.tag == "h1" or 2 * node.n_chars >= article.n_chars
            )
            lengths = list(map(len, node.blocks))
            yield TextRun(
                index,
                container_index,
                node.blocks,
                lengths,
                node.link_chars,
                bool(is_declared),
            )
        else:
            article = node if node.tag == "article" else article
            context[node] = article, (
                container_index if node.tag in _TEXT_CONTAINER_TAGS else index
            )


def get_signature_and_blocks(tree: Node) -> tuple[str, list[str]]:
    """Return a page's deduplication signature and its non-menu blocks."""
    runs = [node for node in tree.walk() if node.blocks and not _is_menu(node)]
    blocks = [block for run in runs for block in run.blocks]
    headlines = (block for run in runs if run.tag == "h1" for block in run.blocks)
    return "\n".join([max(blocks, key=len, default=""), *headlines]), blocks


def merge_into_wrapper(wrapper: Slot, tree: Tree) -> dict[Tree, Slot]:
    """Map each node to a wrapper slot, inserting any new slot after that of its left sibling."""
    slots = {node: slot for slot, node in match_trees(wrapper, tree)}
    stack = [tree]
    while stack:
        node, new_slots, prev_slot = stack.pop(), {}, None
        stack += node.children
        for child in node.children:
            if child in slots:
                prev_slot = slots[child]
            else:
                slots[child] = Slot(child.label)
                new_slots.setdefault(prev_slot, []).append(slots[child])
        if new_slots:
            old_slots = [None, *slots[node].children]
            slots[node].children = [
                s for slot in old_slots for s in (slot, *new_slots.get(slot, ()))
            ][1:]
    return slots


def _deduplicate_pages(trees: list[Node]) -> Iterator[Node]:
    """Skip near-duplicates of earlier pages, which would make their article look like a template.

    A near-duplicate has the same headlines and longest block, and little previously unseen text.
    """
    seen_signatures, seen_blocks = set(), set()
    for tree in trees:
        signature, blocks = get_signature_and_blocks(tree)
        n_new_chars = sum(len(block) for block in blocks if block not in seen_blocks)
        if signature not in seen_signatures or n_new_chars > MINOR_CONTENT_RATIO * sum(
            map(len, blocks)
        ):
            yield tree
        seen_signatures.add(signature)
        seen_blocks.update(blocks)


def _find_enclosing_article(node: Node) -> Node | None:
    return next(
        (ancestor for ancestor in node.lineage() if ancestor.tag == "article"), None
    )


def _find_main_landmark(tree: Node) -> Node:
    """Return the ``article`` or ``main`` element that marks the content, or else the root."""
    mains = [node for node in tree.walk() if node.tag == "main"]
    scope = mains[0] if len(mains) == 1 else tree
    articles = [node for node in scope.walk() if node.tag == "article"]
    titled_articles = [article for article in articles if "h1" in article.tags]
    return (
        (titled_articles or articles)[0]
        if len(titled_articles or articles) == 1
        else scope
    )


def _select_content_runs(tree: Node, top_node: Node) -> list[Node]:
    """Return the runs of the article around the top-scoring container, in document order."""
    article, top_node = _find_enclosing_article(top_node), _find_chain_start(top_node)
    regions = [article or top_node]
    if not article and top_node.parent:
        regions = [
            node
            for node in top_node.parent.children
            if node is top_node or _is_continuation(top_node, node)
        ]
        if len(regions) > 1 or top_node.tag == "section":
            regions += [node for node in top_node.parent.children if node.tag == "p"]
    content_nodes, stack = set(), regions
    while stack:
        content_nodes.add(node := stack.pop())
        stack += [
            child for child in node.children if child.blocks or not _is_menu(child)
        ]
    runs = [node for node in tree.walk() if node.blocks]
    selected = [run for run in runs if run in content_nodes]
    if selected and not article and not any(run.tag == "h1" for run in selected):
        preceding = runs[: runs.index(selected[0])]
        selected[:0] = [
            run for run in preceding if run.tag == "h1" and not run.link_chars
        ][-1:]
    return selected


def _is_continuation(node: Node, sibling: Node) -> bool:
    """Return whether ``sibling`` is another section or paragraph of the same kind as ``node``."""
    is_named = node.label != node.tag or node.tag == "section"
    return sibling.label == node.label and (
        is_named or _get_run_labels(node) == _get_run_labels(sibling)
    )


def _find_chain_start(top_node: Node) -> Node:
    """Return the first node of the nested chain containing ``top_node``, or else ``top_node``.

    Unclosed paragraphs parse as nested nodes. Only chains of three or more count.
    """
    first = next(node for node in top_node.lineage() if not _is_chain_link(node))
    return (
        first
        if first is top_node or _is_chain_link(first.children[-1].children[-1])
        else top_node
    )


def _is_chain_link(node: Node) -> bool:
    """Return whether ``node`` is the last child of a parent with the same label and run labels."""
    parent = node.parent
    run_labels = _get_run_labels(node)
    if not parent or not run_labels or node is not parent.children[-1]:
        return False
    return node.label == parent.label and run_labels == _get_run_labels(parent)


def _get_run_labels(container: Node) -> set[str]:
    return {child.label for child in container.children if child.blocks}


def _is_menu(container: Node) -> bool:
    return container.link_chars > MENU_LINK_DENSITY * container.n_chars
