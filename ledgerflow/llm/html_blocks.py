"""Parse an HTML page into text blocks, each linked to its element in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Inline elements, which do not start a new text block.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
# Void elements, which have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End-tag patterns for raw text elements, whose content is neither rendered nor parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Elements whose content is parsed as markup but not rendered as body text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Keywords in tags, roles, class names and ids that identify the regions of a page.
_AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """alert alertdialog aside banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot
    footer form gdpr header login masthead menu menubar modal nav navbar navigation newsletter
    notice pager pagination popup recommended related replies reply respond search share sharing
    sidebar signup social subscribe toolbar topbar widget""".split()
)
_CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Modifier classes describe an element's contents or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:tag|category|has|no|with)[-_]\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches a comment, tag or declaration. If unterminated, the match extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Region(Enum):
    """Page region type inferred from markup. ``FURNITURE`` means boilerplate."""

    UNMARKED = 0
    CONTENT = 1
    FURNITURE = 2


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element spanning blocks ``[start, end)``, with ``prose`` characters of body text."""

    tag: str
    parent: "Element | None" = None
    region: Region = Region.UNMARKED
    names: frozenset[str] = frozenset()
    unseen: bool = False
    in_link: bool = False
    holds_lead: bool = False
    prose: int = 0
    start: int = 0
    end: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with its enclosing element."""

    text: str
    link_length: int
    element: Element

    @property
    def prose(self) -> int:
        """Number of characters outside links, or 0 for a heading."""
        return (
            0 if self.element.tag in HEADING_TAGS else len(self.text) - self.link_length
        )


class _StartTag(NamedTuple):
    """Name tokens and flags parsed from a start tag."""

    names: frozenset[str]
    is_link: bool
    is_unseen: bool


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.read(
        _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    _assign_regions(parser.elements, parser.blocks)
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements like a browser, tolerating missing or unmatched end tags."""

    def __init__(self) -> None:
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self._open = [self.elements[0]]
        self._open_boxes = [self.elements[0]]
        self._n_open: Counter = Counter()
        self._parts: list[str] = []
        self._link_length = 0

    def read(self, html: str) -> None:
        """Parse a complete page and close any elements left open."""
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            (is_end, tag, attributes), pos = markup.groups(""), markup.end()
            tag = tag.lower()
            is_self_closing = attributes[-2:] in ("/", " /", '"/', "'/")
            if tag in _RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if is_end or is_self_closing
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
                )
            elif tag and not is_end:
                self._start(tag, attributes)
            if is_end or is_self_closing:
                self._close(tag)
        self._add_text(html[pos:])
        self._end_block()
        for element in self._open_boxes:
            element.end = len(self.blocks)

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        if tag in _VOID_TAGS:
            return
        is_block_level = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        in_non_text = self._open[-1].unseen and any(
            self._n_open[name] for name in _NON_TEXT_TAGS
        )
        if is_block_level and not in_non_text:
            self._close_implied(tag)
        elif tag == "a":
            self._close("a")
        enclosing = self._open[-1]
        start_tag = _parse_start_tag(tag, attributes)
        element = Element(tag, self._open_boxes[-1], names=start_tag.names)
        element.in_link = enclosing.in_link or start_tag.is_link
        element.unseen = enclosing.unseen or start_tag.is_unseen
        self._open.append(element)
        self._n_open[tag] += 1
        if is_block_level and not enclosing.unseen:
            self._end_block()
            element.start = len(self.blocks)
            self.elements.append(element)
            self._open_boxes.append(element)

    def _close(self, tag: str) -> None:
        while self._n_open[tag]:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element is self._open_boxes[-1]:
                self._end_block()
                self._open_boxes.pop().end = len(self.blocks)
            if element.tag == tag:
                return

    def _add_text(self, written: str) -> None:
        if written and not self._open[-1].unseen:
            self._parts.append(unescape(written))
            if self._open[-1].in_link:
                self._link_length += len(self._parts[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, min(self._link_length, len(text)), self._open_boxes[-1])
            )
        self._parts, self._link_length = [], 0

    def _close_implied(self, tag: str) -> None:
        if self._open_boxes[-1].tag == "p":
            self._close("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._n_open[name] for name in tags_to_close):
            for element in reversed(self._open_boxes):
                if element.tag in tags_to_close:
                    self._close(element.tag)
                if element.tag in tags_to_close or element.tag in scope_tags:
                    return


@lru_cache(maxsize=4096)
def _parse_start_tag(tag: str, written: str) -> _StartTag:
    """Parse a tag and its raw attribute string into name tokens and link and visibility flags.

    Name tokens are ignored on ``html`` and ``body``, where they describe the whole page, and on
    headings, whose id usually repeats the heading text.
    """
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(written)
    }
    hints = " ".join([tag, *(attributes.get(name, "") for name in _HINT_ATTRIBUTES)])
    if tag in ("html", "body") or tag in HEADING_TAGS:
        hints = ""
    names = frozenset(
        map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", hints)),
        )
    )
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        or (tag in _INLINE_TAGS and not names.isdisjoint(_AD_KEYWORDS))
    )
    return _StartTag(names, tag == "a" and "href" in attributes, is_hidden)


def _assign_regions(elements: list[Element], blocks: list[Block]) -> None:
    """Assign a region to each element. Descendants of boilerplate are always boilerplate.

    Boilerplate keywords are ignored on two kinds of element that contain an ``h1`` or ``main``:
    a wrapper around most of the page's body text, and a header inside a content region. If an
    article contains an ``h1`` or ``main``, content regions outside it, such as teasers for other
    articles, are reset to unmarked.
    """
    for block in blocks:
        block.element.prose += block.prose
    for element in reversed(elements[1:]):
        element.holds_lead |= element.tag in ("h1", "main")
        element.parent.holds_lead |= element.holds_lead
        element.parent.prose += element.prose
    for element in elements[1:]:
        element.region = element.parent.region
        boilerplate_hints = element.names & _BOILERPLATE_KEYWORDS
        is_wrapper = 2 * element.prose > elements[0].prose
        is_content_header = (
            boilerplate_hints == {"header"} and element.region is Region.CONTENT
        )
        if boilerplate_hints and not (
            element.holds_lead and (is_wrapper or is_content_header)
        ):
            element.region = Region.FURNITURE
        elif element.region is Region.UNMARKED and element.names & _CONTENT_KEYWORDS:
            element.region = Region.CONTENT

    content = [element for element in elements if element.region is Region.CONTENT]
    articles = [
        node
        for node in content
        if node.tag == "article" and node.holds_lead and node.prose
    ]
    main_article = max(articles, key=lambda element: element.prose, default=elements[0])
    for element in content:
        if element.start < main_article.start or element.end > main_article.end:
            element.region = Region.UNMARKED
