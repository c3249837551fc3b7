"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by the share of characters and tags that belong to links. Its
density sum is the total density of its children, and peaks at the parent of an article's paragraphs (the core node).
The threshold is the minimum density on the path from the body to the core. Adjacent text that continues the article
and meets the threshold is included; inner link lists and leading or trailing containers below it are dropped.

Density cannot distinguish a long comment or notice from an article, so elements that the markup identifies as
boilerplate are excluded first. A null, empty or boilerplate-only page yields an empty string.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from hazledger.llm.documents import sanitize_text
from hazledger.llm.html_tree import HEADING_TAGS, Node, parse_page

# Tags that contain prose directly, and tags that structure it within an article.
PROSE_TAGS = HEADING_TAGS | {"#text", "p", "pre", "blockquote"}
CONTENT_TAGS = PROSE_TAGS | {"dl", "figure", "header", "hgroup", "ol", "table", "ul"}
REPEATING_TAGS = frozenset({"dd", "li", "section", "tr"})


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text from each row's `html`, returning `page_id`, `url`, `text` and `n_chars`."""
    return pages.select(
        "page_id", "url", main_text_column("html").alias("text")
    ).withColumn("n_chars", length("text").cast("long"))


def main_text_column(html_col: str) -> Column:
    """Return a column with the main text extracted from the HTML in `html_col`."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py()) for page in pages), pa.string()
        )

    return arrow_udf(extract, "string")(sanitize_text(html_col))


def extract_main_text(html: str) -> str:
    """Return the article's text blocks, one per line, with character references decoded and whitespace collapsed."""
    tree = DensityTree(parse_page(html))
    core = tree.core()
    if core is None:
        return ""
    threshold = min(tree.density[node] for node in _iter_self_and_ancestors(core))
    blocks = []
    stack = tree.widen(core, threshold)[::-1]
    while stack:
        node = stack.pop()
        if node.text:
            blocks.append(node.text)
        stack += [
            child
            for child in tree.content(node)[::-1]
            if not tree.is_link_list(child, threshold)
        ]
    return "\n".join(blocks)


def compute_composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled by a log factor that grows as links get rarer. Zero counts are treated as 1."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_weight = (
        node.chars / max(node.chars - node.link_chars, 1) * link_chars
        + body.link_chars / body.chars * node.chars
    )
    # Clamp the ratio so that link-free text always has positive density, even a single character.
    text_to_link_ratio = max(
        node.chars / link_chars * tags / max(node.link_tags, 1),
        1 if node.link_chars else 2,
    )
    return (
        node.chars / tags * math.log(text_to_link_ratio, math.log(link_weight + math.e))
    )


class DensityTree:
    """A page's nodes with counts aggregated over subtrees, plus each node's `density` and content `density_sum`."""

    def __init__(self, nodes: list[Node]):
        self.nodes, body = nodes, nodes[0]
        self._titled = {node for node in nodes if node.tag in ("h1", "main")}
        for node in reversed(nodes[1:]):
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.tags += node.tags + (node.tag != "#text")
            node.parent.link_tags += node.link_tags
            if node in self._titled:
                self._titled.add(node.parent)
        self._left_out: set[Node] = set()
        for node in nodes[1:]:
            if node.parent in self._left_out or (
                node.furniture and not self._wraps_page(node)
            ):
                self._left_out.add(node)
        self.density = {node: compute_composite_density(node, body) for node in nodes}
        self.density_sum = {
            node: sum(self.density[child] for child in self.content(node))
            for node in nodes
        }

    def content(self, node: Node) -> list[Node]:
        """Return the children that contain text and are not boilerplate."""
        return [
            child
            for child in node.children
            if child.chars and child not in self._left_out
        ]

    def core(self) -> Node | None:
        """Return the node with the highest density sum, preferring regions marked up as main content."""
        priority = {self.nodes[0]: 0}
        for node in self.nodes[1:]:
            is_main = node.tag == "main" or node.attributes.get("role") == "main"
            priority[node] = (
                priority[node.parent]
                | is_main
                | 2 * (_is_article(node) and node in self._titled)
            )
        candidates = [node for node in self.nodes if self.density_sum[node] > 0]
        return max(
            candidates,
            key=lambda node: (priority[node], self.density_sum[node]),
            default=None,
        )

    def widen(self, core: Node, threshold: float) -> list[Node]:
        """Expand `core` to the article that contains it and return the article's subtrees in document order."""
        if article := next(filter(_is_article, _iter_self_and_ancestors(core)), None):
            return [article]
        # A paragraph, list or quotation is only part of an article regardless of its density, so move to its parent.
        for node in _iter_self_and_ancestors(core):
            if node.tag in PROSE_TAGS or node.tag in ("dl", "ol", "ul"):
                core = node.parent
        # The same applies to a wrapper around a single paragraph, if it has a sibling heading.
        if len(self.content(core)) == 1 and core.parent:
            core = (
                core.parent
                if any(node.tag in HEADING_TAGS for node in self.content(core.parent))
                else core
            )
        before, after = [], []
        for node in _iter_self_and_ancestors(core):
            if node.parent:
                siblings = self.content(node.parent)
                index = siblings.index(node)
                before += self._continuation(
                    node, siblings[:index][::-1], threshold, upwards=True
                )
                after += self._continuation(
                    node, siblings[index + 1 :], threshold, upwards=False
                )
        return [*reversed(before), *self._trimmed(core, threshold), *after]

    def is_link_list(self, node: Node, threshold: float) -> bool:
        is_prose = node.tag in PROSE_TAGS or node.tag in (
            "li",
            "td",
            "th",
            "tr",
            "dt",
            "dd",
        )
        return (
            not is_prose
            and 2 * node.link_chars > node.chars
            and self.density[node] < threshold
        )

    def _trimmed(self, core: Node, threshold: float) -> list[Node]:
        """Return the children of `core`, trimming low-density containers at either end unlike its densest child."""
        children = self.content(core)
        densest_kind = _get_tag_and_class(max(children, key=self.density.get))
        keep_indices = [
            index
            for index, child in enumerate(children)
            if child.tag in CONTENT_TAGS
            or child in self._titled
            or _get_tag_and_class(child) == densest_kind
            or self.density[child] >= threshold
        ]
        return [
            child
            for child in children[keep_indices[0] : keep_indices[-1] + 1]
            if not self.is_link_list(child, threshold)
        ]

    def _continuation(
        self, node: Node, siblings: list[Node], threshold: float, upwards: bool
    ) -> list[Node]:
        """Return siblings with a content tag or `node`'s tag and class, from the nearest to the last dense one."""
        is_repeatable = node.tag in REPEATING_TAGS or node.attributes.get("class")
        # If the element already contains the headline, surrounding text belongs to the page and not to the article.
        has_headline = node in self._titled
        candidates = [
            sibling
            for sibling in siblings
            if (
                is_repeatable
                and _get_tag_and_class(sibling) == _get_tag_and_class(node)
                or sibling.tag in CONTENT_TAGS
            )
            and not (has_headline or self.is_link_list(sibling, threshold))
        ]
        while (
            candidates
            and self.density[candidates[-1]] < threshold
            and not (upwards and candidates[-1].tag in HEADING_TAGS)
        ):
            candidates.pop()
        return candidates

    def _wraps_page(self, node: Node) -> bool:
        """Check whether an element contains the headline and most of the text, such as a form wrapping the page."""
        body = self.nodes[0]
        has_most_text = (
            2 * (node.chars - node.link_chars) > body.chars - body.link_chars
        )
        return (
            node in self._titled
            and has_most_text
            and node.tag not in ("aside", "footer", "header", "nav")
        )


def _get_tag_and_class(node: Node) -> tuple[str, str | None]:
    return node.tag, node.attributes.get("class")


def _is_article(node: Node) -> bool:
    return node.tag == "article" or node.attributes.get("role") == "article"


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    """Yield `node` and its ancestors, ending with the body."""
    while node:
        yield node
        node = node.parent
