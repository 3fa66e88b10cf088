"""Parse HTML into leaf blocks: runs of visible text uninterrupted by block-level tags.

Parsing takes a single pass and linear time, even for malformed markup. Unclosed elements are
closed where a browser would close them, and unmatched end tags are ignored.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

# Block-level elements, void elements, and elements whose content isn't rendered as text.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Page regions, mapped to the tag names and class, id or role keywords that identify them.
REGION_KEYWORDS = {
    "comments": "comment comments reply replies respond responses discussion disqus",
    "advert": "ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo banner",
    "notice": "dialog cookie cookies consent gdpr notice alert popup modal disclaimer paywall",
    "form": "form newsletter subscribe signup login search",
    "menu": "nav menu navigation navbar breadcrumb breadcrumbs pagination share social tags",
    "sidebar": "aside sidebar side widget complementary related recommended popular trending",
    "footer": "footer foot contentinfo copyright legal bottom",
    "header": "header masthead topbar top",
    "article": "article main content post entry story",
}
ARTICLE = "article"

# Start tags, mapped to the open elements they implicitly close. Any block tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_KEYWORD_TO_REGION = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
_MARKUP = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
    | <[!?/][^>]*+>?
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# These names describe an element's state, styling or taxonomy, so they don't identify a region.
_STATE_NAME = re.compile(
    r"(?<![\w-])(?:has|no|tag|category|align|border|margin|padding)-[\w-]+"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with inherited state: ``tags`` and ``regions`` include those of its ancestors.

    ``block`` is the nearest block-level ancestor, and ``region`` is the innermost region.
    """

    tag: str
    depth: int = 0
    is_block: bool = True
    block: Element | None = None
    tags: frozenset[str] = frozenset()
    regions: frozenset[str] = frozenset()
    region: str | None = None
    in_link: bool = False
    unseen: bool = False


@dataclass(slots=True)
class Block:
    """A leaf block with its whitespace-normalized text, link density and enclosing element."""

    text: str
    link_share: float
    element: Element


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return the non-empty text blocks of a page in document order."""
    parser, offset = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > offset:
            parser.add_text(page[offset : markup.start()])
        offset = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[offset:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [Element("")]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._texts: list[str] = []
        self._linked = 0

    @property
    def _block(self) -> Element:
        current = self._stack[-1]
        return current if current.is_block else current.block

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if current.unseen:
            return
        if "&" in text:
            # Truncate to eight digits (already outside Unicode) to avoid Python's int conversion limit.
            text = html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
        self._texts.append(text)
        if current.in_link:
            self._linked += len(text.strip())

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(text, min(self._linked / len(text), 1.0), self._block)
                )
            self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        region, hidden = (
            _classify_tag_cached if len(attributes) < 200 else _classify_tag
        )(tag, attributes)
        is_block = tag in BLOCK_TAGS or region == "advert"
        # Blocks inside a hidden inline element aren't rendered and don't split the surrounding text.
        if self._stack[-1].unseen and not self._block.unseen:
            is_block = False
        if is_block:
            self.end_block()
            while tag in BLOCK_TAGS and (
                self._block.tag == "p"
                or self._block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(self._block.tag)
        elif tag == "br":
            self.add_text(" ")
        if tag in VOID_TAGS or (attributes.endswith("/") and tag in NON_TEXT_TAGS):
            return
        parent = self._stack[-1]
        element = Element(
            tag,
            len(self._stack),
            is_block,
            self._block,
            parent.tags,
            parent.regions,
            parent.region,
        )
        element.in_link, element.unseen = (
            parent.in_link or tag == "a",
            parent.unseen or hidden,
        )
        if tag in BLOCK_TAGS:
            element.tags |= {tag}
        if (
            region
            and is_block
            and not (
                region == ARTICLE and tag != "main" and _is_snippet_container(parent)
            )
        ):
            element.regions, element.region = parent.regions | {region}, region
        self._stack.append(element)
        self._open[tag].append(element)

    def close(self, tag: str) -> None:
        if not self._open.get(tag):
            return
        element = self._open[tag][-1]
        # The end tag of a visible inline element never closes a block opened inside it.
        if element.depth < self._block.depth and not (
            element.is_block or element.unseen
        ):
            return
        while len(self._stack) > element.depth:
            if self._stack[-1].is_block:
                self.end_block()
            self._open[self._stack.pop().tag].pop()


def _is_snippet_container(element: Element) -> bool:
    """Return whether an article nested in this element is secondary content, such as a comment or teaser."""
    return element.region in (
        "comments",
        "advert",
        "notice",
    ) or not element.tags.isdisjoint(("aside", "footer", "nav"))


def _classify_tag(tag: str, attributes: str) -> tuple[str | None, bool]:
    """Return the region a start tag identifies, if any, and whether its content is hidden."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    hidden = (
        tag in NON_TEXT_TAGS
        or "hidden" in attrs
        or bool(_HIDING_STYLE.search(attrs.get("style", "")))
    )
    if tag in ("html", "body"):
        return None, False
    names = " ".join([tag, *(attrs.get(name, "") for name in ("class", "id", "role"))])
    matched_regions = {
        _KEYWORD_TO_REGION.get(word.lower())
        for word in _NAME_PART.findall(_STATE_NAME.sub("", names))
    }
    return (
        next((region for region in REGION_KEYWORDS if region in matched_regions), None),
        hidden,
    )


_classify_tag_cached = lru_cache(4096)(_classify_tag)
