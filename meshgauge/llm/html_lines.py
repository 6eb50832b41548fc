"""Strip HTML markup from a web page and extract its text blocks as lines.

The parser is lenient because pages are often malformed or truncated: an end tag closes any
unclosed child elements, and an unmatched end tag is ignored. It runs in linear time.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    r"""(?:[^<>]*[\s"']/>|.*?(?:</(?P=raw)\s*>|\Z))"""
    r"|<(?P<slash>/?)(?P<name>[a-z][^\s/>]*)"
    r"""(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")

# Tags grouped by structural role. Layout elements divide a page into regions.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_LAYOUT_TAGS = set("article body center div main td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_OTHER_BLOCK_TAGS = set(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure "
    "footer form header hr html li menu nav ol p pre section summary table th tr ul".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _HEADING_TAGS | _OTHER_BLOCK_TAGS
_IMPLICITLY_CLOSED_TAGS = set("dd dt li option td th tr".split())

# Tags that never contain the article, and attribute and heading keywords that mark boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer menu nav object select svg template".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "dialog disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share side sidebar social sponsor sponsored "
    "subscribe widget".split()
)
_HINT_ATTRIBUTES = ("class", "role", "aria-label", "itemprop")
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments|replies)( \(\d+\))?|\d+ (comment|reply|responses?)"
    r"|leave a (comment|reply)|related( articles| posts| stories| links)?|advertisements?"
    r"|sponsored( links| content)?|share( this)?|subscribe|newsletter|menu|navigation",
    re.IGNORECASE,
)
# CSS classes on these tags describe the whole page, e.g. "has-sidebar".
_PAGE_LEVEL_TAGS = {"html", "body", "main"}
_STATE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_A-Z]\S*")
# Untitled text up to this many characters is too short to count as an article.
_STRAY_CHARS = 80


@dataclass(eq=False)
class Region:
    """A layout element and its line count, including lines in nested elements."""

    name: str = ""
    classes: str = ""
    parent: Region | None = None
    n_lines: int = 0


@dataclass(eq=False)
class Line:
    """A text block with features derived from its enclosing markup.

    Attributes:
        text: The text, with character references decoded and whitespace collapsed.
        region: The outermost enclosing article, or else the innermost layout element.
        is_link: Whether the line is mostly link text and is not a sentence in an article.
        is_title: Whether the line is inside an ``h1`` element.
        is_declared: Whether the line is inside an ``article`` or ``main`` element.
    """

    text: str
    region: Region
    is_link: bool
    is_title: bool
    is_declared: bool


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's non-empty text blocks, excluding those marked up as boilerplate."""
    return _LineParser().read(page)


@dataclass
class _Element:
    """An open element. ``heading`` is its first line if that line is a direct child heading."""

    name: str
    region: Region
    hidden: bool = False
    in_link: bool = False
    first_line: int = 0
    is_suspect: bool = False
    id: str = ""
    heading: str = ""

    def seems_furniture(self) -> bool:
        if self.is_suspect or _BOILERPLATE_HEADING.fullmatch(self.heading):
            return True
        # An id like "side-effects" that matches its heading is an anchor, not a boilerplate hint.
        words = _split_hint_words(self.id)
        is_anchor = (
            self.name in _HEADING_TAGS
            or len(words) > 1
            and words == _split_hint_words(self.heading)
        )
        return not is_anchor and not _BOILERPLATE_WORDS.isdisjoint(words)


class _LineParser:
    def __init__(self) -> None:
        self._lines: list[Line] = []
        self._suspect_ranges: list[tuple[int, int]] = []
        self._stack = [_Element("", Region())]
        self._open_names: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def read(self, page: str) -> list[Line]:
        position = 0
        for markup in _MARKUP.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            if tag := (markup["name"] or "").lower():
                if tag in _BLOCK_TAGS:
                    self._end_line()
                if markup["slash"]:
                    self._close(tag)
                else:
                    self._open(tag, markup["attributes"])
        self._add_text(page[position:])
        self._end_line()
        while self._stack:
            self._pop()
        return self._cleared_lines()

    def _cleared_lines(self) -> list[Line]:
        """Filter out suspected boilerplate ranges unless they wrap the article.

        Some sites wrap the article itself in a form, or give it a class like "comments-open".
        """
        cum_titles = [0, *accumulate(line.is_title for line in self._lines)]
        cum_content = [
            0,
            *accumulate(line.is_title or line.is_declared for line in self._lines),
        ]
        cum_chars = [0, *accumulate(len(line.text) for line in self._lines)]

        def wraps_article(start: int, end: int) -> bool:
            n_chars = cum_chars[end] - cum_chars[start]
            has_all_content = (
                0 < cum_content[end] - cum_content[start] == cum_content[-1]
            )
            covers_page = cum_chars[-1] - n_chars <= (
                _STRAY_CHARS if has_all_content else 0
            )
            is_candidate = cum_titles[end] > cum_titles[start] or covers_page
            return is_candidate and end - start > 1 and 3 * n_chars >= cum_chars[-1]

        depth_deltas = [0] * (len(self._lines) + 1)
        for start, end in self._suspect_ranges:
            if not wraps_article(start, end):
                depth_deltas[start] += 1
                depth_deltas[end] -= 1
        return [
            line
            for line, depth in zip(self._lines, accumulate(depth_deltas))
            if not depth
        ]

    def _is_in(self, *tags: str) -> bool:
        return any(self._open_names[tag] for tag in tags)

    def _add_text(self, raw: str) -> None:
        if raw and not self._stack[-1].hidden:
            self._parts.append(_decode_entities(raw))
            if self._stack[-1].in_link:
                self._link_chars += len(" ".join(self._parts[-1].split()))

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            is_title = self._is_in("h1")
            is_sentence = (
                text[-1] in ".?!" and self._is_in("p") and self._is_in("article")
            )
            is_link = (
                2 * self._link_chars > len(text) and not is_title and not is_sentence
            )
            is_declared = self._is_in("article", "main")
            self._lines.append(
                Line(text, element.region, is_link, is_title, is_declared)
            )
        self._parts, self._link_chars = [], 0

    def _open(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS or (tag == "svg" and raw_attributes.endswith("/")):
            return
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag == "main":
            for unclosed_tag in ("aside", "header", "nav"):
                self._close(unclosed_tag)
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].name == tag:
            self._pop()
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attributes)
        }
        parent = self._stack[-1]
        in_link = parent.in_link or (
            tag == "a" and attributes.keys() not in ({"name"}, {"id"})
        )
        element = _Element(tag, parent.region, parent.hidden, in_link, len(self._lines))
        if tag in _LAYOUT_TAGS and not self._is_in("article"):
            element.region = Region(tag, attributes.get("class", ""), parent.region)
        if _is_non_content(tag, attributes) or self._is_site_name(attributes):
            element.hidden = True
        elif tag not in _PAGE_LEVEL_TAGS and not self._is_in("pre", "code"):
            element.is_suspect = self._hints_at_furniture(tag, attributes)
            element.id = attributes.get("id", "")
            element.hidden |= tag not in _BLOCK_TAGS and element.seems_furniture()
        self._stack.append(element)
        self._open_names[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open_names[tag] and self._pop() != tag:
            pass

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open_names[element.name] -= 1
        start, end = element.first_line, len(self._lines)
        if start < end and element.seems_furniture():
            self._suspect_ranges.append((start, end))
        if (
            start < end
            and element.name in _HEADING_TAGS
            and start == self._stack[-1].first_line
        ):
            self._stack[-1].heading = (
                "" if element.name == "h1" else self._lines[start].text
            )
        # The element that opened a region closes last, so it sets the final line count.
        element.region.n_lines = end - start
        return element.name

    def _is_site_name(self, attributes: dict[str, str]) -> bool:
        """Check for a home page link in an ``h1``, which names the site, not the article."""
        return (
            attributes.get("href") == "/"
            and self._is_in("h1")
            and not self._is_in("article")
        )

    def _hints_at_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        hints = " ".join(
            attributes[key] for key in _HINT_ATTRIBUTES if key in attributes
        )
        if "header" in (tag, attributes.get("id", "").lower(), *hints.lower().split()):
            return not self._is_in("article", "main")
        if tag == "form" or (tag == "article" and self._follows_article_text()):
            return True
        return not _BOILERPLATE_WORDS.isdisjoint(_split_hint_words(hints))

    def _follows_article_text(self) -> bool:
        """HTML nests comments and teasers as articles after the text of the one they belong to."""
        if not self._lines or not self._is_in("article"):
            return False
        return (
            self._lines[-1].region is self._stack[-1].region
            and not self._lines[-1].is_title
        )


def _decode_entities(raw: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Python rejects integer strings with thousands of digits, and eight exceed any code point.
    """
    return html.unescape(
        _LONG_REFERENCE.sub(lambda m: f"&#0{m[1].lstrip('0')[:8]}", raw)
    )


def _split_hint_words(hints: str) -> list[str]:
    """Split names like ``ad-slot`` and ``adSlot`` into lowercase words."""
    return [word.lower() for word in _HINT_WORD.findall(_STATE_CLASS.sub("", hints))]


def _is_non_content(tag: str, attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").lower().replace(" ", "")
    return tag in _BOILERPLATE_TAGS or "hidden" in attributes or "display:none" in style
