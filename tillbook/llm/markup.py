"""Parse HTML, including malformed pages, into a flat sequence of tag and text tokens."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# HTML elements grouped by layout and parsing behaviour.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PAGE_TAGS = ("html", "body")
_CONTAINER_TAGS = ("div", "section", "td")
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Tags, roles, and class or id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright crumbs dialog discussion
    foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo recommended related replies reply respond share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_DESCRIPTIVE_PREFIXES = ("has", "with", "without", "no", "tag", "category")
# Class or id keywords that suggest an element contains the main text.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# A boilerplate element is treated as a layout wrapper if it contains a headline, most of the page,
# and at least this many words.
_MIN_WRAPPED_WORDS = 30

# Unterminated constructs match to the end of the page, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class ContentSignal(IntEnum):
    """How strongly the markup indicates that an element contains the main text."""

    NONE, HINTED, MAIN, ARTICLE = range(4)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: Element | None = None
    is_furniture: bool = False
    marking: ContentSignal = ContentSignal.NONE
    words: int = 0  # Word count, excluding links and nested boilerplate
    in_furniture: bool = False
    in_article: bool = False

    def ancestors(self) -> Iterator[Element]:
        element = self
        while element := element.parent:
            yield element


class Token(NamedTuple):
    """An opening or closing tag of `element`, or a `text` node directly inside it."""

    element: Element
    text: str | None = None
    words: int = 0
    in_link: bool = False


class Page:
    """A parsed page: its `tokens`, and its `article` element if detected from the markup.

    Scripts, styles and comments are removed. Boilerplate elements keep only their own tags.
    """

    def __init__(self, html: str):
        self._open = [Element("html")]
        self._open_tags = Counter()
        self._elements: list[Element] = []
        self._tokens: list[Token] = []
        offset = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[offset : match.start()])
            offset = match.end()
            if match["end"]:
                self._close(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(html[offset:])

        self._unwrap()
        self.article = self._find_article()
        self._inherit(self.article)
        self.tokens = [
            token
            for token in self._tokens
            if not (token.element if token.text else token.element.parent).in_furniture
        ]

    def _add_text(self, raw: str) -> None:
        if raw:
            # Truncate long numeric character references: Python rejects integers with thousands of
            # digits, and all values with more than seven digits decode to the same character.
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._tokens.append(
                Token(self._open[-1], text, len(text.split()), self._open_tags["a"] > 0)
            )

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        keywords = _attribute_words(attrs)
        is_boilerplate = _is_boilerplate(
            tag, attrs, keywords, self._open_tags["article"] > 0
        )
        element = Element(
            tag,
            self._open[-1],
            is_boilerplate,
            _detect_content_signal(tag, attrs, keywords),
        )
        self._elements.append(element)
        self._tokens.append(Token(element))
        if tag not in _VOID_TAGS and not (tag == "svg" and raw_attrs.endswith("/")):
            self._open.append(element)
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element, if any, along with its unclosed descendants."""
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            self._tokens.append(Token(element))

    def _unwrap(self) -> None:
        """Clear the boilerplate flag on elements that wrap the main content, e.g. unclosed ones."""
        total_words = self._count_words(through_furniture=True)
        wrappers = set()
        for element in reversed(self._elements):
            if (
                element in wrappers
                or element.tag == "h1"
                or element.marking is ContentSignal.MAIN
            ):
                wrappers.add(element.parent)
                element.is_furniture &= element.words < max(
                    total_words / 2, _MIN_WRAPPED_WORDS
                )

    def _find_article(self) -> Element | None:
        """Return the element with the strongest content signal and at least 25% of the words.

        If no article is explicitly marked, prefer the headline's nearest sufficiently large
        ancestor.
        """
        self._inherit(None)
        total_words = self._count_words(through_furniture=False)
        visible = [
            e for e in self._elements if not e.in_furniture and e.tag not in _PAGE_TAGS
        ]
        candidates = [e for e in visible if e.marking and 4 * e.words >= total_words]
        best = max(candidates, key=lambda e: (e.marking, e.words), default=None)
        headline = next((e for e in visible if e.tag == "h1" and e.words), None)
        ancestors = (
            [e for e in headline.ancestors() if e.tag not in _PAGE_TAGS]
            if headline
            else []
        )
        for element in [*ancestors, best]:
            if element and element.marking is ContentSignal.ARTICLE:
                return element
        if best and best.marking is ContentSignal.MAIN and best not in ancestors:
            return best
        large_ancestors = (
            e
            for e in ancestors
            if 4 * (e.words - headline.words) >= total_words - headline.words
        )
        return next(large_ancestors, best)

    def _count_words(self, through_furniture: bool) -> int:
        for element in [self._open[0], *self._elements]:
            element.words = 0
        for token in self._tokens:
            token.element.words += 0 if token.in_link else token.words
        for element in reversed(self._elements):
            if through_furniture or not element.is_furniture:
                element.parent.words += element.words
        return self._open[0].words

    def _inherit(self, article: Element | None) -> None:
        for element in self._elements:
            element.in_furniture = element.is_furniture or element.parent.in_furniture
            element.in_article = element is article or element.parent.in_article


def extract_text_blocks(tokens: list[Token]) -> list[tuple[int, int, str]]:
    """Return `(start, end, text)` for each non-empty block, with whitespace collapsed."""
    blocks, start = [], 0
    for i, token in enumerate([*tokens, Token(Element("p"))]):
        if token.text is None and token.element.tag in BLOCK_TAGS:
            if words := "".join(t.text or "" for t in tokens[start:i]).split():
                blocks.append((start, i, " ".join(words)))
            start = i + 1
    return blocks


def _attribute_words(attrs: dict[str, str]) -> set[str]:
    """Return the keywords in an element's class, id and role attributes."""
    keywords = set()
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        parts = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
        if parts and parts[0] not in _DESCRIPTIVE_PREFIXES:
            keywords.update(parts)
    return keywords


def _detect_content_signal(
    tag: str, attrs: dict[str, str], keywords: set[str]
) -> ContentSignal:
    role = attrs.get("role")
    if "article" in (tag, role) or attrs.get("itemprop") == "articleBody":
        return ContentSignal.ARTICLE
    if "main" in (tag, role):
        return ContentSignal.MAIN
    return (
        ContentSignal.HINTED
        if tag in _CONTAINER_TAGS and keywords & _CONTENT_WORDS
        else ContentSignal.NONE
    )


def _is_boilerplate(
    tag: str, attrs: dict[str, str], keywords: set[str], in_article: bool
) -> bool:
    if tag in (*_PAGE_TAGS, "main"):
        return False
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return True
    signals = {tag} & _BOILERPLATE_TAGS | keywords & _BOILERPLATE_WORDS
    # A header inside an article contains its headline, so it is not boilerplate.
    return bool(signals - {"header"} if in_article else signals)
