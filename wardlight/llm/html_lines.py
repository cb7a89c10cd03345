"""Parse HTML into lines of text with tag and link counts, using the standard library's HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level tags, split into body text elements and layout containers. Both start a new line.
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p "
    "pre summary table tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav section td".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag closes implicitly. Paragraphs are handled separately.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)

# Keywords that identify a header as part of the article.
_ARTICLE_KEYWORDS = frozenset("article content entry post story".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTMLParser raises on character references with thousands of digits and takes quadratic time on unterminated tags.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from ``first_line`` (inclusive) to ``end_line`` (exclusive)."""

    tag: str
    parent: "Element | None"
    first_line: int
    end_line: int = 0
    classes: str = ""
    furniture: bool = False
    unseen: bool = False
    # The nearest enclosing block-level element and article. Either may be this element itself.
    block: "Element | None" = None
    article: "Element | None" = None

    @property
    def size(self) -> int:
        """The number of lines the element spans."""
        return self.end_line - self.first_line

    @property
    def kind(self) -> tuple[str, str]:
        """The tag and classes, used to match elements generated by the same template."""
        return self.tag, self.classes


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, with tag and link counts since the previous line."""

    text: str
    block: Element
    tags: int
    links: int
    link_chars: int
    # Whether the text is a substring of the page title and covers at least half of it.
    is_title: bool


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its blocks in document order. Unclosed tags are handled as in a browser."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._current = Element("", None, 0)
        self._current.block = self._current
        self.lines: list[Line] = []
        self.blocks = [self._current]
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._title = ""
        self._tags = self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            if not self._current.unseen:
                self._end_line()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (open_tag := self._current.block.tag) in implied_end_tags or (
                open_tag == "p" and tag != "br"
            ):
                self._close(open_tag)
        elif tag == "a":
            self._links += 1
            if self._open["a"]:
                self._close("a")
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._text.append(data)
            if self._open["a"]:
                self._link_chars += len(" ".join(data.split()))
        elif self._current.tag == "title" and not (self._title or self._open["svg"]):
            self._title = " ".join(data.split())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as a browser does. Some Python versions would raise on an unknown keyword."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        if not _TAG_START_PATTERN.match(self.rawdata):
            super().close()
        self._close("")

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        element = Element(
            tag, parent, len(self.lines), classes=attributes.get("class") or ""
        )
        element.furniture = self._is_furniture(tag, attributes)
        element.unseen = parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        element.article = element if tag == "article" else parent.article
        if tag in _BLOCK_TAGS or "-" in tag:
            element.block = element
            self.blocks.append(element)
        else:
            element.block = parent.block
            element.unseen |= element.furniture and not (
                self._open["pre"] or self._open["code"]
            )
        self._open[tag] += 1
        self._current = element

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._current
            if not element.unseen and (
                element.tag in _BLOCK_TAGS or element.parent is None
            ):
                self._end_line()
            element.end_line, self._current = len(self.lines), element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            is_title = 2 * len(text) >= len(self._title) and text in self._title
            self.lines.append(
                Line(
                    text,
                    self._current.block,
                    self._tags,
                    self._links,
                    self._link_chars,
                    is_title,
                )
            )
            self._tags = self._links = self._link_chars = 0
        self._text.clear()

    def _is_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
            return True
        if tag in ("html", "body", "main") or not (attributes or tag == "header"):
            return False
        # Ignore heading ids: they are usually slugs of the heading text and say nothing about page layout.
        class_and_id = f"{attributes.get('class') or ''} {'' if tag[1:].isdigit() else attributes.get('id') or ''}"
        tokens = {tag, *map(str.lower, _NAME_TOKEN_PATTERN.findall(class_and_id))}
        in_article = (
            self._open["article"] or self._open["main"] or tokens & _ARTICLE_KEYWORDS
        )
        return ("header" in tokens and not in_article) or not tokens.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
