"""Parse possibly malformed HTML into a compact layout tree.

Layout elements such as ``div`` become containers. Consecutive paragraphs are merged into one run
of text blocks, so pages with the same layout produce the same tree regardless of their length.
Elements that the markup itself identifies as non-content are dropped.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# Tags grouped by role. Any other tag is treated as inline.
CONTAINER_TAGS = frozenset(
    "address article aside blockquote center details dialog div dl fieldset figure footer form "
    "header hgroup main menu nav ol section table td th tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "caption dd dt figcaption legend li p pre summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)

# Words in a class, id or role attribute that usually indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies share "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Names with these prefixes, such as "has-sidebar", describe something other than the element.
_QUALIFIED_NAME_PATTERN = re.compile(
    r"\b(?:category|has|no|tag|with|without)[-_][\w-]+"
)

# A letter after a digit indicates a generated name such as "3ad7". Sizes like "300x250" are exempt.
_GENERATED_NAME_PATTERN = re.compile(r"\d(?!x\d)[a-z]")

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_ALPHA_PATTERN = re.compile("[a-z]+")
_ALPHANUMERIC_PATTERN = re.compile("[a-z0-9]+")


@dataclass(eq=False, slots=True)
class Node:
    """A layout tree node: either a container with ``children`` or a text run with ``blocks``.

    Tree matching only aligns nodes with equal labels. ``n_chars``, ``link_chars`` and ``tags`` are
    aggregated over the node and its descendants.
    """

    tag: str
    label: str
    parent: "Node | None" = None
    is_suspect: bool = False
    children: list["Node"] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    n_chars: int = 0
    link_chars: int = 0
    tags: set[str] = field(default_factory=set)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def lineage(self) -> Iterator["Node"]:
        """Yield this node and its ancestors up to the root."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_page(html: str) -> Node:
    """Parse HTML into a layout tree, decoding character references and collapsing whitespace."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:].removesuffix("<"))
    builder.end_block()
    _compute_subtree_stats(builder.root)
    _prune_boilerplate(builder.root)
    _compute_subtree_stats(builder.root)
    return builder.root


@dataclass(slots=True)
class _OpenElement:
    """Parser state for an open element, including the container and run that receive its text."""

    tag: str
    container: Node
    run_tag: str = "text"
    run_label: str = "text"
    is_hidden: bool = False
    in_link: bool = False


class _TreeBuilder:
    def __init__(self):
        self.root = Node("body", "body")
        self._stack = [_OpenElement("", self.root)]
        # Stack indices of the open elements by tag, and of the open block elements.
        self._open, self._blocks = defaultdict(list), [0]
        self._parts, self._link_chars = [], 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_hidden:
            self._parts.append(unescape(text))
            self._link_chars += len(text.strip()) if element.in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.end_block()
            return
        is_block = tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS
        label_suffix, is_boilerplate, is_hidden = _parse_attributes(attributes)
        if is_block:
            self.end_block()
            self._close_implied(tag)
        elif attributes.endswith("/") and tag != "a":
            return
        parent = self._stack[-1]
        element = _OpenElement(
            tag,
            parent.container,
            parent.run_tag,
            parent.run_label,
            parent.is_hidden or is_hidden or tag in _NON_CONTENT_TAGS,
            parent.in_link or tag == "a",
        )
        if tag not in CONTAINER_TAGS:
            # In code blocks, class names such as "comment" are only syntax highlighting.
            in_code_block = not is_block and (self._open["pre"] or self._open["code"])
            element.is_hidden |= (
                is_boilerplate and tag not in _HEADING_TAGS and not in_code_block
            )
            if is_block:
                element.run_tag = "h1" if tag == "h1" else "p"
                element.run_label = element.run_tag + label_suffix
        elif not element.is_hidden:
            is_boilerplate |= tag in ("form", "header")
            element.container = Node(
                tag, tag + label_suffix, parent.container, is_boilerplate
            )
            element.run_tag, element.run_label = "text", "text"
            parent.container.children.append(element.container)
        self._open[tag].append(len(self._stack))
        if is_block:
            self._blocks.append(len(self._stack))
        self._stack.append(element)

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element. Inline end tags never close a block element."""
        if tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS:
            self.end_block()
        elif tag not in _NON_CONTENT_TAGS and self._innermost(tag).tag != tag:
            return
        while self._open[tag]:
            if (
                self._open[closed_tag := self._stack.pop().tag].pop()
                == self._blocks[-1]
            ):
                self._blocks.pop()
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._stack[-1]
            siblings = element.container.children
            if not siblings or siblings[-1].label != element.run_label:
                siblings.append(
                    Node(element.run_tag, element.run_label, element.container)
                )
            siblings[-1].blocks.append(text)
            siblings[-1].link_chars += min(self._link_chars, len(text))
        self._parts, self._link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        """Implicitly close an open paragraph, and an open list item or cell with the same tag."""
        if self._open["p"] and self._innermost("p").tag == "p":
            self.close("p")
        if tag in ("li", "dd", "dt", "td", "th") and self._innermost(tag).tag == tag:
            self.close(tag)

    def _innermost(self, tag: str) -> _OpenElement:
        """Return the innermost open element that has this tag or is a block element."""
        return self._stack[max(self._blocks[-1:] + self._open[tag][-1:])]


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return the label suffix from id, class and role, plus the boilerplate and hidden flags."""
    attrs = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    names = " ".join(attrs.get(name, "") for name in ("id", "class", "role"))
    tokens = _ALPHANUMERIC_PATTERN.findall(_QUALIFIED_NAME_PATTERN.sub("", names))
    label_suffix = "".join(
        f".{word}" for word in _ALPHA_PATTERN.findall(" ".join(tokens))
    )
    words = _ALPHA_PATTERN.findall(
        " ".join(token for token in tokens if not _GENERATED_NAME_PATTERN.search(token))
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return label_suffix, not _BOILERPLATE_WORDS.isdisjoint(words), is_hidden


def _prune_boilerplate(root: Node) -> None:
    """Remove nodes flagged as boilerplate, except main-content wrappers and article headlines."""
    stack = [(root, False)]
    while stack:
        (container, in_article), retained = stack.pop(), []
        for child in container.children:
            if not child.is_suspect or _is_article_wrapper(child, root.n_chars):
                stack.append((child, in_article or child.tag in ("article", "main")))
                retained.append(child)
            elif "header" in child.label and in_article:
                for headline in (node for node in child.walk() if node.tag == "h1"):
                    headline.parent = container
                    retained.append(headline)
        container.children = retained


def _is_article_wrapper(container: Node, page_chars: int) -> bool:
    tags = container.tags
    has_most_text = container.tag != "header" and 2 * container.n_chars > page_chars
    return "main" in tags or ("h1" in tags and (has_most_text or "article" in tags))


def _compute_subtree_stats(root: Node) -> None:
    """Aggregate subtree stats in one bottom-up pass, so deep trees cost no more than wide ones."""
    for node in reversed(list(root.walk())):
        node.tags, node.n_chars = {node.tag}, sum(map(len, node.blocks))
        if not node.blocks:
            node.link_chars = 0
        for child in node.children:
            node.tags |= child.tags
            node.n_chars += child.n_chars
            node.link_chars += child.link_chars
