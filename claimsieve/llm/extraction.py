"""Extract the main text of web pages using wrapper induction.

Each host's pages are partitioned into cohorts of bounded size, so large hosts do not skew tasks.
The trees in a cohort are aligned into one wrapper, and text that is constant in a slot is treated
as template text. The article is located where the variable prose is concentrated. Menus, ads and
comments also vary, but are short, link-heavy, repetitive in structure, or identifiable by markup.
"""

from __future__ import annotations

from collections import Counter
from statistics import fmean
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from claimsieve.llm.columns import sort_deterministically, null_to_empty
from claimsieve.llm.html_tree import HEADING_TAGS, Node, flatten, parse_html
from claimsieve.llm.tree_matching import Slot, align
from claimsieve.operators.skew import attach

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# Tags, and tokens in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_COMMENT_NAMES = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
_CONTENT_NAMES = frozenset("article body content entry post story".split())
_CONTAINER_TAGS = ("div", "section", "ul")
_RECORD_TAGS = ("article", "div")
_PROSE_TAGS = HEADING_TAGS | {
    "#text",
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "ul",
}
# Minimum number of pages on which text inside an <article> must repeat to count as template text.
_ARTICLE_WITNESSES = 4
# Text is constant if it appears in the same slot on at least this fraction of pages.
_CONSTANT_SHARE = 0.8
# Per-character weights of template text and repeated records in the content score.
_TEMPLATE_WEIGHT = 0.01
_RECORD_WEIGHT = 0.15
# Non-semantic wrapper elements beyond this nesting depth are flattened to bound recursion.
_MAX_DEPTH = 120


def extract_main_text(pages_df: DataFrame, cohort_pages: int = 32) -> DataFrame:
    """Return one row per page with ``page_id``, ``url``, the article ``text`` and ``n_chars``.

    Blocks are joined with newlines, with character references decoded and whitespace collapsed.
    Null, empty or boilerplate-only HTML yields empty text; malformed or very long HTML is parsed
    as far as it goes. A page with no host, or the only page of its host, is extracted by structure
    alone. Duplicate rows are preserved, and duplicated articles are not treated as template text.
    Beyond 120 nested blocks, non-semantic wrappers are flattened; all text is still parsed, and
    hidden elements and boilerplate are still removed.
    """
    host = regexp_extract(lower(trim(null_to_empty("url"))), _HOST_PATTERN, 1)
    with_host_df = pages_df.select(
        "page_id", "url", null_to_empty("html").alias("html"), host.alias("host")
    )
    schema = StructType(
        [*with_host_df.schema[:2], StructField("text", StringType())]
    ).toNullable()
    cohorts = assign_cohorts(with_host_df, cohort_pages).groupBy("host", "cohort")
    extracted_df = cohorts.applyInArrow(_extract_cohort, schema)
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def assign_cohorts(pages_df: DataFrame, cohort_pages: int) -> DataFrame:
    """Add a row hash (``lot``) and use it to assign each page a ``cohort`` within its ``host``.

    Hashing makes the assignment independent of input order. Row position is added as a salt only
    when an (id, URL) pair has more rows than fit in a cohort, to spread that hot key.
    """
    key_columns = {
        "address": xxhash64("page_id", "url"),
        "place": monotonically_increasing_id(),
    }
    keyed_df = sort_deterministically(pages_df).withColumns(key_columns)
    hot_keys_df = (
        keyed_df.groupBy("address").count().filter(col("count") > cohort_pages)
    )
    hosts_df = keyed_df.groupBy("host").agg(
        ceil(F.count("*") / cohort_pages).alias("n_cohorts")
    )
    large_hosts_df = hosts_df.filter(col("n_cohorts") > 1)
    joined_df = attach(
        attach(keyed_df, hot_keys_df, ["address"]), large_hosts_df, ["host"]
    )

    row_hash = xxhash64(
        "page_id", "url", "html", when(col("count").isNotNull(), col("place"))
    )
    cohort = pmod("lot", coalesce("n_cohorts", lit(1))).alias("cohort")
    return joined_df.withColumn("lot", row_hash).select(
        *pages_df.columns, "lot", cohort
    )


def _extract_cohort(cohort: pa.Table) -> pa.Table:
    cohort = cohort.sort_by("lot")
    html_pages = cohort["html"].to_pylist()
    trees = {html: parse_html(html) for html in dict.fromkeys(html_pages)}
    has_host = bool(cohort["host"][0].as_py())
    groups = [list(trees.values())] if has_host else [[tree] for tree in trees.values()]
    text_by_html = dict(
        zip(
            trees, (text for group in groups for text in PageTemplate(group).articles())
        )
    )
    text_column = pa.array([text_by_html[html] for html in html_pages], pa.string())
    return cohort.select(["page_id", "url"]).append_column("text", text_column)


class Block(NamedTuple):
    text: str
    tag: str
    is_constant: bool


class PageTemplate:
    """A template inferred from a group of pages and used to locate their articles."""

    def __init__(self, trees: list[Node]):
        self._trees = trees
        self._slot_of: dict[Node, Slot] = {}
        self._prose: dict[Node, float] = {}
        self._constants: set[tuple[Slot, str]] | None = None
        root = Slot("#root")
        for tree in trees:
            _limit_depth(tree)
            _drop_boilerplate(tree, _count_content_chars(tree), in_article=False)
            align(tree, root, self._slot_of)
        self._records = _records(root)
        self._count(trees, _CONSTANT_SHARE)

    def articles(self) -> list[str]:
        """Return each page's main text. Duplicate articles count once toward the template."""
        pages = [self._blocks(tree) for tree in self._trees]
        if article := self._only_article(pages):
            return [article] * len(pages)
        are_duplicates = _are_duplicates(pages)
        if not are_duplicates:
            self._count(self._distinct(pages), _CONSTANT_SHARE)
            pages = [self._blocks(tree) for tree in self._trees]
            are_duplicates = _are_duplicates(pages)
        return [
            "\n".join(
                block.text for block in page if are_duplicates or not block.is_constant
            )
            for page in pages
        ]

    def _count(self, trees: list[Node], min_fraction: float) -> None:
        """Mark slot text found in ``min_fraction`` of ``trees`` as constant; rescore on change."""
        counts = Counter(
            (self._slot_of[node], text)
            for tree in trees
            for node in tree.nodes()
            for text in set(node.texts)
        )
        min_count = max(2, min_fraction * len(trees))
        constants = {
            slot_text for slot_text, count in counts.items() if count >= min_count
        }
        if constants != self._constants:
            self._constants = constants
            for tree in self._trees:
                self._weigh(tree)

    def _only_article(self, pages: list[list[Block]]) -> str | None:
        """Return the article that structure-only extraction finds on every page, or None.

        The article must have a heading, and the pages must have little other content.
        """
        if _headline_rank(
            [block for page in pages for block in page if not block.is_constant]
        ):
            return None
        max_score = max(self._prose[tree] for tree in self._trees)
        self._count([], 1)
        first, *others = map(self._blocks, self._trees)
        is_article = _headline_rank(first) and 4 * max_score < max_score + _n_chars(
            first
        )
        if is_article and all(other == first for other in others):
            return "\n".join(block.text for block in first)
        return None

    def _distinct(self, pages: list[list[Block]]) -> list[Node]:
        """Deduplicate the trees by article, given blocks extracted with all pages counted.

        In those blocks, an article that appears on most pages is misclassified as template text.
        Raising the constant threshold to 100% of pages exposes it, and pages with no other
        article are treated as its duplicates.
        """
        self._count(self._trees, _CONSTANT_SHARE)
        constants = self._constants
        self._count(self._trees, 1)
        frequent_texts = {text for _, text in constants - self._constants}
        tree_by_article = {}
        for tree, page in zip(self._trees, pages):
            variable_blocks = [block for block in page if not block.is_constant]
            shared_blocks = (
                [b for b in self._blocks(tree) if b.text in frequent_texts]
                if frequent_texts
                else []
            )
            article = (
                shared_blocks
                if _is_article_shared(shared_blocks, variable_blocks)
                else variable_blocks
            )
            tree_by_article.setdefault(tuple(block.text for block in article), tree)
        return list(tree_by_article.values())

    def _blocks(self, tree: Node) -> list[Block]:
        """Return a page's article blocks, prepending the preceding h1 if the article has none."""
        content, headline = tree, None
        while child := self._main_child(content):
            preceding = content.children[: content.children.index(child)]
            titles = [
                node
                for sibling in preceding
                for node in sibling.nodes()
                if node.tag == "h1"
            ]
            content = child
            headline = titles[-1] if titles else headline
        nodes = self._without_boxes(content)
        if headline and not _contains_tag(content, "h1"):
            nodes = headline.nodes() + nodes
        min_pages = _ARTICLE_WITNESSES if content.tag == "article" else 2
        return [
            Block(text, node.tag, self._is_constant(text, node, min_pages))
            for node in nodes
            for text in node.texts
        ]

    def _is_constant(self, text: str, node: Node, min_pages: int = 2) -> bool:
        slot = self._slot_of[node]
        return (slot, text) in self._constants and slot.text_counts[text] >= min_pages

    def _weigh(self, node: Node) -> float:
        """Compute and store each subtree's content score: its weighted non-link character count."""
        constant_chars = sum(
            len(text) for text in node.texts if self._is_constant(text, node)
        )
        node_score = (
            sum(map(len, node.texts))
            - (1 - _TEMPLATE_WEIGHT) * constant_chars
            - node.link_chars
        )
        total = max(node_score, 0) + sum(map(self._weigh, node.children))
        self._prose[node] = total * (
            _RECORD_WEIGHT if self._slot_of[node] in self._records else 1
        )
        return self._prose[node]

    def _main_child(self, node: Node) -> Node | None:
        """Return the child containing the article, or None if ``node`` itself is the article."""
        containers = [child for child in node.children if child.tag not in _PROSE_TAGS]
        if node.tag == "article" or not containers:
            return None
        mean_scores = {
            child: fmean(
                [self._prose[slot_node] for slot_node in self._slot_of[child].fillers]
            )
            for child in node.children
        }
        total = sum(mean_scores.values())
        text_score = sum(
            mean_scores[child] for child in node.children if child.tag in ("p", "#text")
        )

        def is_semantic_candidate(child: Node) -> bool:
            has_title = any(
                n.tag == "h1" and 1 <= self._prose[n] for n in child.nodes()
            )
            if _contains_tag(child, "main") or (
                has_title and _contains_tag(child, "article")
            ):
                return True
            return (has_title or _contains_tag(child, "article")) and mean_scores[
                child
            ] >= 0.3 * total

        candidates = list(filter(is_semantic_candidate, containers))
        titled_candidates = [
            child for child in candidates if _contains_tag(child, "h1")
        ]
        best = max(titled_candidates or candidates or containers, key=mean_scores.get)
        if candidates and _contains_tag(best, "article", "main"):
            return best
        continuation_score = sum(
            mean_scores[child] for child in containers if _is_continuation(child, best)
        )
        if candidates:
            return (
                best
                if mean_scores[best] >= text_score and continuation_score < 0.1 * total
                else None
            )
        return (
            best
            if mean_scores[best] > 0.5 * total
            and text_score + continuation_score < 0.1 * total
            else None
        )

    def _without_boxes(self, node: Node) -> list[Node]:
        """Return an article's nodes in document order, excluding link-heavy containers.

        Containers of repeated records are also excluded when they have paragraph siblings.
        """
        nodes = [node]
        has_paragraphs = any(child.tag == "p" for child in node.children)
        for child in node.children:
            subtree = (
                child.nodes()
                if child.tag in _CONTAINER_TAGS and not _contains_tag(child, "h1")
                else []
            )
            content_chars = sum(
                _count_content_chars(n)
                for n in subtree
                if n.texts and n.tag not in HEADING_TAGS
            )
            records = [n for n in subtree[1:] if self._slot_of[n] in self._records]
            is_thread = (
                has_paragraphs
                and sum(map(_count_content_chars, records)) > 0.8 * content_chars
            )
            is_menu = sum(n.link_chars for n in subtree) > 4 * content_chars
            if not is_thread and not is_menu:
                nodes += self._without_boxes(child)
        return nodes


def _are_duplicates(pages: list[list[Block]]) -> bool:
    """Return whether all headings and most text are constant, implying duplicate articles."""
    blocks = [block for page in pages for block in page]
    variable_blocks = [block for block in blocks if not block.is_constant]
    return not _headline_rank(variable_blocks) and 4 * _n_chars(
        variable_blocks
    ) < _n_chars(blocks)


def _is_article_shared(
    shared_blocks: list[Block], variable_blocks: list[Block]
) -> bool:
    """Return whether the shared blocks are the article, by heading rank or, failing that, length."""
    if _headline_rank(shared_blocks + variable_blocks):
        return _headline_rank(shared_blocks) > _headline_rank(variable_blocks)
    return 4 * _n_chars(variable_blocks) < _n_chars(shared_blocks + variable_blocks)


def _headline_rank(blocks: list[Block]) -> int:
    """Return the highest heading rank: 6 for h1 down to 1 for h6, or 0 if there is no heading."""
    return max(
        (7 - int(block.tag[1]) for block in blocks if block.tag in HEADING_TAGS),
        default=0,
    )


def _n_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _records(parent: Slot) -> set[Slot]:
    """Find slots that repeat a sibling's structure, such as comments (but not article sections)."""
    signatures = {
        slot: (slot.tag, slot.names, *(field.tag for field in slot.children))
        for slot in parent.children
        if slot.tag in _RECORD_TAGS
        and len(slot.children) > 1
        and slot.children[0].tag != "h2"
    }
    counts = Counter(signatures.values())
    repeated_slots = {
        slot for slot, signature in signatures.items() if counts[signature] > 1
    }
    return repeated_slots.union(
        *(_records(slot) for slot in parent.children if slot not in repeated_slots)
    )


def _is_continuation(node: Node, other: Node) -> bool:
    """Return whether two siblings look like parts of one text: same tag and names, prose only."""
    children = node.children + other.children
    has_same_markup = node is not other and (node.tag, node.names) == (
        other.tag,
        other.names,
    )
    is_distinctive = (
        bool(node.names)
        or node.tag == "section"
        or (node.tag == "div" and not children)
    )
    return (
        has_same_markup
        and is_distinctive
        and all(child.tag in _PROSE_TAGS for child in children)
    )


def _limit_depth(tree: Node) -> None:
    level, depth = [tree], 0
    while level and depth < _MAX_DEPTH:
        level, depth = [child for node in level for child in node.children], depth + 1
    for node in level:
        flatten(node, _classify_node)


def _classify_node(node: Node) -> str | None:
    """Return the category implied by an element's markup, or None for a non-semantic wrapper."""
    if _is_boilerplate(node):
        return "comment" if node.names & _COMMENT_NAMES else "chrome"
    return node.tag if node.tag in ("article", "h1", "main") else None


def _drop_boilerplate(node: Node, content_chars: int, in_article: bool) -> None:
    """Remove boilerplate elements in place, unless they wrap the article.

    An element wraps the article if it has article markup and more text than ``content_chars``,
    the character count outside all boilerplate.
    """
    retained_children = []
    for child in node.children:
        if _is_boilerplate(child):
            content_tags = (
                ("h1", "main")
                if child.names & _COMMENT_NAMES
                else ("article", "h1", "main")
            )
            has_article_markup = _contains_tag(child, *content_tags) or (
                "article" in content_tags and child.names & _CONTENT_NAMES
            )
            if not (
                has_article_markup
                and _count_content_chars(child, content_tags) > content_chars
            ):
                retained_children += [
                    n for n in child.nodes() if n.tag == "h1" and in_article
                ]
                continue
        _drop_boilerplate(
            child, content_chars, in_article or child.tag in ("article", "main")
        )
        retained_children.append(child)
    node.children = retained_children


def _is_boilerplate(node: Node) -> bool:
    has_boilerplate_name = not node.names.isdisjoint(
        _BOILERPLATE_NAMES
    ) and node.tag not in ("body", "main")
    return has_boilerplate_name or node.tag in _BOILERPLATE_TAGS


def _count_content_chars(node: Node, marks: tuple[str, ...] = ()) -> int:
    """Count non-link characters, skipping boilerplate unless it contains a tag in ``marks``."""
    children = (
        child
        for child in node.children
        if not _is_boilerplate(child) or _contains_tag(child, *marks)
    )
    return (
        sum(map(len, node.texts))
        - node.link_chars
        + sum(_count_content_chars(c, marks) for c in children)
    )


def _contains_tag(node: Node, *tags: str) -> bool:
    return node.tag in tags or any(
        _contains_tag(child, *tags) for child in node.children
    )
