"""Convert standard library HTML parser events into lines, one per text block, each with its tag count."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that appear within an article and are too small to be its container.
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "address article aside body br center details dialog div fieldset footer form header hr html legend main menu "
    "nav section table tbody td tfoot th thead tr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps an open element's tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles, and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies copyright disclaimer foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
STATE_MODIFIERS = frozenset("has no with without".split())
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from `first` (inclusive) to `end` (exclusive)."""

    tag: str
    parent: "Element | None"
    furniture: bool
    unseen: bool
    linked: bool
    first: int
    end: int = 0


@dataclass(frozen=True)
class Line:
    """A text block with its link character count and the number of tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    element: Element


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into lines and elements, both in document order. Tolerates unclosed and unmatched tags."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", None, False, False, False, 0)]
        self._open = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._depth = self._link_chars = self._tags = 0

    def handle_starttag(self, tag, attrs):
        self._tags += 1
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._close_innermost()
        if (
            self._open_tags["p"]
            and tag in IMPLICITLY_CLOSED_BY["p"]
            and not self._open[-1].unseen
        ):
            self._close("p")
        if tag == "a" and self._open_tags["a"]:
            self._close("a")
        parent = self._open[-1]
        if tag in BLOCK_TAGS and not parent.unseen:
            self._end_line()
        if tag in VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = _is_boilerplate(tag, attributes)
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        # Line-level filtering cannot remove inline boilerplate later. Exempt code, as highlighters use "comment" classes.
        is_inline_boilerplate = (
            is_boilerplate
            and tag not in BLOCK_TAGS
            and not self._open_tags["pre"]
            and not self._open_tags["code"]
        )
        is_ignored = (
            parent.unseen or tag in IGNORED_TAGS or is_hidden or is_inline_boilerplate
        )
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        self._open.append(
            Element(
                tag,
                parent,
                is_boilerplate and tag in BLOCK_TAGS,
                is_ignored,
                in_link,
                len(self.lines),
            )
        )
        self._open_tags[tag] += 1
        self.elements.append(self._open[-1])

    def handle_endtag(self, tag):
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br") and not self._open[-1].unseen:
            self._end_line()

    def handle_data(self, data):
        element = self._open[-1]
        if element.unseen or not (self._texts or data.strip()):
            return
        if not self._texts:
            self._depth = len(self._open)
        self._texts.append(data)
        if element.linked:
            self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse `<![...` as a comment, as browsers do. The base class would raise on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _close(self, tag: str) -> None:
        while self._close_innermost() != tag:
            pass

    def _close_innermost(self) -> str:
        element = self._open[-1]
        if element.tag in BLOCK_TAGS and not element.unseen:
            self._end_line()
        self._open.pop()
        self._open_tags[element.tag] -= 1
        self._depth = min(self._depth, len(self._open))
        element.end = len(self.lines)
        return element.tag

    def _end_line(self) -> None:
        if self._texts:
            text = " ".join("".join(self._texts).split())
            self.lines.append(
                Line(text, self._link_chars, self._tags, self._open[self._depth - 1])
            )
            self._texts, self._link_chars, self._tags = [], 0, 0


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if (
        tag in BOILERPLATE_TAGS
        or attributes.get("role", "").lower() in BOILERPLATE_ROLES
    ):
        return True
    if not attributes or tag in ("html", "body", "main") or tag in HEADING_TAGS:
        return False
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {word.lower() for word in IDENTIFIER_WORD_PATTERN.findall(name)}
        if words & BOILERPLATE_KEYWORDS and not words & STATE_MODIFIERS:
            return True
    return False
