"""Parse a page's visible content into a tree of block elements, tolerating malformed or truncated HTML."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag names, grouped by rendering and parsing behavior.
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | _word_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul"
)
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_CONTENT_TAGS = _word_set(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title video"
)
IMPLIED_TAGS = _word_set("html head body")
# Maps a start tag to (open tags that it implicitly closes, boundary tags that stop the search for them).
IMPLICIT_CLOSE_RULES = {
    "a": (_word_set("a"), BLOCK_TAGS),
    "li": (_word_set("li"), _word_set("ul ol menu")),
    "dt": (_word_set("dt dd"), _word_set("dl")),
    "dd": (_word_set("dt dd"), _word_set("dl")),
    "td": (_word_set("td th"), _word_set("table")),
    "th": (_word_set("td th"), _word_set("table")),
    "tr": (_word_set("tr"), _word_set("table")),
}
# Maximum number of open elements searched for an implicit close, so unclosed tags cannot make parsing quadratic.
MAX_STACK_LOOKBACK = 64

# Markers of boilerplate around an article: tags, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav search")
BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
BOILERPLATE_KEYWORDS = _word_set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies copyright foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget"
)
ARTICLE_KEYWORDS = _word_set("article entry post story")
# A class such as 'has-sidebar' or 'tag-cookies' describes the page, not the element.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits. Truncating a character reference to nine significant
# digits is safe, because anything that long is out of range anyway.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{10})0*([0-9]{1,9})[0-9]*")
MARKUP_START_PATTERN = re.compile(r"<(?:[A-Za-z/!?]|$)")


@dataclass(eq=False)
class Node:
    """A block element, or a '#text' node holding the text and inline elements between two block boundaries."""

    tag: str
    parent: Node | None = None
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Node] = field(default_factory=list)
    text: str = ""
    # Whether the markup identifies this element as boilerplate.
    furniture: bool = False
    # Character and tag counts, in total and for links only. The parser's counts exclude the node's children.
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse `html` and return its nodes in document order, starting with the body."""
    builder = _TreeBuilder()
    builder.feed(LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    return builder.finish()


def _is_boilerplate(
    tag: str, attributes: dict[str, str], open_tags: Counter[str]
) -> bool:
    # Per the HTML standard, a nested article is related content, such as a comment on the outer article.
    if attributes.get("role") in BOILERPLATE_ROLES or (
        tag == "article" and open_tags["article"]
    ):
        return True
    tokens = {tag} & BOILERPLATE_TAGS
    # Skip headings, whose ids repeat their text, and code blocks, whose classes describe the kind of code.
    if attributes and not (
        tag in HEADING_TAGS or open_tags["pre"] or open_tags["code"]
    ):
        class_and_id = MODIFIER_CLASS_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        tokens |= {token.lower() for token in NAME_TOKEN_PATTERN.findall(class_and_id)}
    if open_tags["article"] or open_tags["main"] or tokens & ARTICLE_KEYWORDS:
        # An article's own header contains the headline, so it is not boilerplate.
        tokens.discard("header")
    return tag in tokens & BOILERPLATE_TAGS or not tokens.isdisjoint(
        BOILERPLATE_KEYWORDS
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._nodes = [Node("body")]
        # Stack of open elements as (tag, block that receives its text, is_skipped, in_link).
        self._open: list[tuple[str, Node, bool, bool]] = [
            ("body", self._nodes[0], False, False)
        ]
        self._open_tags: Counter[str] = Counter()
        self._run, self._pieces, self._after_break = Node("#text"), [], False

    def finish(self) -> list[Node]:
        # Flush any unparsed input as text, unless the page is truncated inside a tag or comment.
        if not MARKUP_START_PATTERN.match(self.rawdata):
            self.close()
        self._end_run()
        return self._nodes

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat '<![' as the start of a comment, as browsers do. The base class may raise an error instead."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLIED_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._end_implied(
                HEADING_TAGS | {"p"} if tag == "p" or tag in HEADING_TAGS else {"p"},
                NON_CONTENT_TAGS,
            )
        if tag in IMPLICIT_CLOSE_RULES:
            self._end_implied(*IMPLICIT_CLOSE_RULES[tag])
        attributes = {name: value or "" for name, value in attrs}
        _, block, is_skipped, in_link = self._open[-1]
        is_boilerplate = _is_boilerplate(tag, attributes, self._open_tags)
        is_skipped = (
            is_skipped
            or tag in NON_CONTENT_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and tag not in BLOCK_TAGS)
        )
        is_link = tag == "a" and "href" in attributes

        if not is_skipped and tag in BLOCK_TAGS:
            self._end_run()
            block = self._attach(
                Node(tag, attributes=attributes, furniture=is_boilerplate)
            )
        elif not is_skipped:
            self._run.tags += 1
            self._run.link_tags += is_link
            if tag == "br":
                self._break_line()
        if tag not in VOID_TAGS:
            self._open.append((tag, block, is_skipped, in_link or is_link))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag == "p" and not self._open[-1][2]:
                self._end_run()
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self._end_run()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        _, _, is_skipped, in_link = self._open[-1]
        if not is_skipped:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if in_link:
                self._run.link_chars += len(" ".join(data.split()))

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive breaks as the end of a block."""
        if self._after_break:
            self._end_run()
        self._pieces.append(" ")
        self._after_break = True

    def _end_implied(
        self, tags_to_close: frozenset[str] | set[str], boundary_tags: frozenset[str]
    ) -> None:
        for tag, *_ in self._open[: -MAX_STACK_LOOKBACK - 1 : -1]:
            if tag in tags_to_close:
                self.handle_endtag(tag)
            if tag in tags_to_close or tag in boundary_tags:
                return

    def _end_run(self) -> None:
        text_node = self._run
        text = " ".join("".join(self._pieces).split())
        if text or text_node.tags:
            text_node.text, text_node.chars = text, len(text)
            self._attach(text_node)
            self._run = Node("#text")
        self._pieces, self._after_break = [], False

    def _attach(self, node: Node) -> Node:
        node.parent = self._open[-1][1]
        node.parent.children.append(node)
        self._nodes.append(node)
        return node
