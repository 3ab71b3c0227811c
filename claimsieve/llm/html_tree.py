"""A lenient HTML parser that builds a compact tree of block elements and their visible text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    |[!?][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PATTERN = re.compile(r"[^\W_]+")
_CAMEL_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")

# HTML tags grouped by layout behavior.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": ("li",), "tr": ("td", "th", "tr")}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), ("dd", "dt")) | dict.fromkeys(
    ("td", "th"), ("td", "th")
)


@dataclass(eq=False)
class Node:
    """A block element. A leaf holds the ``texts`` of adjacent siblings with equal tag and names."""

    tag: str
    names: frozenset[str] = frozenset()
    children: list[Node] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0

    def nodes(self) -> list[Node]:
        """Return this node and its descendants in document order."""
        visited, stack = [], [self]
        while stack:
            visited.append(stack.pop())
            stack += visited[-1].children[::-1]
        return visited


def parse_html(html: str) -> Node:
    """Parse HTML into a tree. A node's ``names`` are the tokens of its class, id and role."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    for node in reversed(builder.root.nodes()):
        if node.children:
            _simplify_node(node)
    return builder.root


def flatten(root: Node, classify: Callable[[Node], str | None]) -> None:
    """Flatten the subtree under ``root`` in place, preserving all leaves and their order.

    Each leaf keeps only its innermost ancestor of each category returned by ``classify``.
    """
    stack = [(child, ()) for child in reversed(root.children)]
    root.children, copies = [], {}
    while stack:
        node, ancestors = stack.pop()
        if node.children:
            if category := classify(node):
                ancestors = (
                    *(
                        ancestor
                        for ancestor in ancestors
                        if classify(ancestor) != category
                    ),
                    node,
                )
            stack += [(child, ancestors) for child in reversed(node.children)]
            continue
        parent = root
        for ancestor in ancestors:
            if not parent.children or parent.children[-1] is not copies.get(ancestor):
                copies[ancestor] = Node(ancestor.tag, ancestor.names)
                parent.children.append(copies[ancestor])
            parent = copies[ancestor]
        parent.children.append(node)


class _TreeBuilder:
    def __init__(self):
        self.root = Node("#root")
        # Parallel stacks for open elements: tag, block that receives the text, and visibility.
        self.tags, self.blocks, self.shown = [""], [self.root], [True]
        self.n_open = Counter()
        self.parts, self.link_chars = [], 0

    def add_text(self, text: str) -> None:
        if self.shown[-1]:
            self.parts.append(unescape(text))
            if self.n_open["a"]:
                self.link_chars += len(self.parts[-1].strip())

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            leaf = Node(
                "#text", texts=[text], link_chars=min(self.link_chars, len(text))
            )
            self.blocks[-1].children.append(leaf)
        self.parts, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        while tag in _BLOCK_TAGS and self.blocks[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close(self.blocks[-1].tag)
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and attributes.endswith("/")):
            return
        names, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        block = self.blocks[-1]
        if tag in _BLOCK_TAGS:
            block = Node(tag, names)
            self.blocks[-1].children.append(block)
        self.n_open[tag] += 1
        self.tags.append(tag)
        self.blocks.append(block)
        self.shown.append(self.shown[-1] and tag not in _IGNORED_TAGS and not is_hidden)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self.n_open[tag]:
            for depth in reversed(range(len(self.tags))):
                self.n_open[self.tags[depth]] -= 1
                if self.tags[depth] == tag:
                    break
            if self.blocks[depth - 1] is not self.blocks[-1]:
                self.end_block()
            del self.tags[depth:], self.blocks[depth:], self.shown[depth:]


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, id and role tokens, and whether it is hidden."""
    values = dict(
        _ATTRIBUTE_PATTERN.findall(_CAMEL_BOUNDARY_PATTERN.sub("-", attributes).lower())
    )
    raw_names = " ".join(
        values[name] for name in ("class", "id", "role") if name in values
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return frozenset(_NAME_PATTERN.findall(raw_names)), is_hidden


def _simplify_node(node: Node) -> None:
    """Drop empty children, merge adjacent matching leaves, and inline a sole text child."""
    children = []
    for child in node.children:
        prev_leaf = children[-1] if children and children[-1].texts else None
        if (
            child.texts
            and prev_leaf
            and (prev_leaf.tag, prev_leaf.names) == (child.tag, child.names)
        ):
            prev_leaf.texts += child.texts
            prev_leaf.link_chars += child.link_chars
        elif child.texts or child.children:
            children.append(child)
    node.children = children
    if len(children) == 1 and children[0].tag == "#text":
        node.children, node.texts, node.link_chars = (
            [],
            children[0].texts,
            children[0].link_chars,
        )
