"""Tokenize HTML, including malformed pages, into tags and text runs with their features."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

# Token zones: inside an element marked up as content, inside a standalone comment that follows
# a complete article, or anywhere else.
MARKED = "marked"
REMARK = "remark"
UNMARKED = "unmarked"
# Token kinds other than tag names. A boilerplate subtree (menu, advert) is one FURNITURE token.
WORDS, LINK_WORDS, FURNITURE, OTHER_TAG = (
    "#words",
    "#link-words",
    "#furniture",
    "#other",
)

# Tag names grouped by browser layout behaviour.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
INLINE_TAGS = frozenset(
    "a abbr b cite code del em font i img ins kbd mark q s small span strong sub sup time u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)

# Keywords in class names, ids and roles that indicate an element's purpose.
_COMMENT_WORDS = frozenset(
    "comment comments commentlist discussion replies reply respond".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright dialog foot footer gdpr login menu modal nav navbar
    navigation newsletter notice pagination paywall popup promo recommended related share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_HEADER_WORDS = frozenset("header masthead".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Class names that describe a state or a topic, such as "has-sidebar" or "tag-cookies".
_MODIFIER_CLASS_PREFIX = re.compile(r"(?:has|with|without|no|is|tag|category)[-_]")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+
             (?:(?<=/)>|.*?(?:</(?P=raw)[^>]*+>?|\Z))
           | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_ROLE_HINT_ATTRIBUTE = re.compile(
    r"\b(?:class|id|role|itemprop|hidden|style)\b", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate to eight digits: longer references are invalid and could exceed ``int``'s digit limit.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _Role(IntEnum):
    """Element role inferred from markup, ordered from definite boilerplate to definite content."""

    FURNITURE = 0
    LOOKS_LIKE_FURNITURE = 1
    HEADER = 2
    NONE = 3
    LOOKS_LIKE_CONTENT = 4
    MAIN = 5
    ARTICLE = 6


class Token(NamedTuple):
    """A tag or text run. ``words`` is its word count and ``block`` the index of its text block."""

    zone: str
    kind: str
    block: int
    words: int = 0
    text: str = ""


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    role: _Role
    parent: _Element | None
    in_link: bool
    words: int = 0
    kept_words: int = 0
    has_title: bool = False
    has_main: bool = False
    furniture: bool = False
    in_content: bool = False
    zone: str = UNMARKED


@lru_cache(maxsize=4096)
def _classify_role(name: str, attributes: str) -> _Role:
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    hints = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    role_hints = " ".join(
        hint for hint in hints if not _MODIFIER_CLASS_PREFIX.match(hint)
    )
    words = {word.lower() for word in _NAME_WORD.findall(role_hints)}
    is_hidden = "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", ""))
    if name in ("html", "body"):
        return _Role.NONE
    if name in _BOILERPLATE_TAGS or is_hidden or words & _COMMENT_WORDS:
        return _Role.FURNITURE
    if name == "main" or attrs.get("role") == "main":
        return _Role.MAIN
    if name == "form" or words & _BOILERPLATE_WORDS:
        return _Role.LOOKS_LIKE_FURNITURE
    if name == "header" or words & _HEADER_WORDS:
        return _Role.HEADER
    if name == "article":
        return _Role.ARTICLE
    is_container = name in ("div", "section", "td")
    return (
        _Role.LOOKS_LIKE_CONTENT
        if is_container and words & _CONTENT_WORDS
        else _Role.NONE
    )


class _PageParser:
    """HTML parser that tracks a stack of open elements and records tags and text as ``events``."""

    def __init__(self, page: str):
        root = _Element("html", _Role.NONE, None, in_link=False)
        self.elements = [root]
        # Each event is (enclosing or newly opened element, kind, block, word count, text).
        self.events: list[tuple[_Element, str, int, int, str]] = []
        self._open = [root]
        self._open_blocks = [root]
        self._open_names = Counter()
        self._block = position = 0
        for match in _MARKUP.finditer(page):
            if match.start() > position:
                self._text(page[position : match.start()])
            position = match.end()
            _, closing, name, attributes = match.groups()
            if name:
                self._tag(name.lower(), None if closing else attributes)
        self._text(page[position:])

    def _text(self, text: str) -> None:
        element = self._open[-1]
        if "&" in text:
            text = html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
        words = text.split()
        # For writing systems without spaces, count one word per ten characters.
        n_words = max(len(words), sum(map(len, words)) // 10)
        if not element.in_link:
            element.words += n_words
        kind = LINK_WORDS if element.in_link else WORDS
        self.events.append((element, kind, self._block, n_words, text))

    def _tag(self, name: str, attributes: str | None) -> None:
        is_block = name in BLOCK_TAGS
        self._block += is_block
        if attributes is None:
            element = self._close(name) if self._open_names[name] else self._open[-1]
        elif (
            name in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            element = self._open[-1]
        else:
            element = self._start(name, attributes, is_block)
        kind = name if is_block or name in INLINE_TAGS else OTHER_TAG
        self.events.append((element, kind, self._block, 0, ""))

    def _start(self, name: str, attributes: str, is_block: bool) -> _Element:
        if is_block and self._open_blocks[-1].name == "p":
            self._close("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self._open_blocks[-1].name == name:
            self._close(name)
        parent = self._open[-1]
        role = _classify_role(
            name, attributes if _ROLE_HINT_ATTRIBUTE.search(attributes) else ""
        )
        is_link = name == "a" and "href" in attributes.lower()
        element = _Element(name, role, parent, parent.in_link or is_link)
        self.elements.append(element)
        self._open.append(element)
        self._open_names[name] += 1
        if is_block:
            self._open_blocks.append(element)
        return element

    def _close(self, name: str) -> _Element:
        """Close the innermost open element with this name, along with any unclosed descendants."""
        while True:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element is self._open_blocks[-1]:
                self._open_blocks.pop()
            if element.name == name:
                return element


def _mark_boilerplate(root: _Element, elements: list[_Element]) -> None:
    for element in elements:
        element.kept_words = element.words
    for element in reversed(elements):
        parent = element.parent
        parent.words += element.words
        parent.has_title |= element.has_title or element.name == "h1"
        parent.has_main |= element.has_main or element.role is _Role.MAIN
    for element in elements:
        parent, role = element.parent, element.role
        element.in_content = parent.in_content or role >= _Role.MAIN
        if role is _Role.LOOKS_LIKE_FURNITURE:
            # A form or a "sidebar-layout" container may wrap the entire page.
            is_boilerplate = not (
                element.has_main or element.has_title and 2 * element.words > root.words
            )
        else:
            is_boilerplate = (
                role is _Role.FURNITURE
                or role is _Role.HEADER
                and not element.in_content
            )
        element.furniture = parent.furniture or is_boilerplate


def _mark_content_zones(root: _Element, elements: list[_Element]) -> _Element | None:
    """Assign the ``MARKED`` zone to content elements, except ancestors of the best candidate.

    Return that candidate if it has a title and over a quarter of the page's non-boilerplate words.
    """
    titled = set()
    for element in reversed(elements):
        if not element.furniture:
            element.parent.kept_words += element.kept_words
            if element.name == "h1" or element in titled:
                titled.add(element.parent)
    hinted = [
        e for e in elements if e.role > _Role.NONE and not e.furniture and e.kept_words
    ]
    large = {element for element in hinted if 4 * element.kept_words > root.kept_words}
    candidates = [
        element for element in hinted if element in titled or element in large
    ]
    if not candidates:
        return None
    best = ancestor = max(candidates, key=lambda e: (e in titled, e.role, e.kept_words))
    marked = {
        *candidates,
        *(element for element in hinted if element.parent is best.parent),
    }
    while ancestor := ancestor.parent:
        marked.discard(ancestor)
    for element in elements:
        element.zone = MARKED if element in marked else element.parent.zone
    return best if best in titled and best in large else None


def _find_trailing_comment(parser: _PageParser, article: _Element) -> set[_Element]:
    """Return the subtree of a single-block div with no role right after a multi-block article."""
    elements = parser.elements

    def get_subtree(root: _Element) -> set[_Element]:
        subtree = {root}
        for element in elements:
            if element.parent in subtree and not element.furniture:
                subtree.add(element)
        return subtree

    def count_blocks(subtree: set[_Element]) -> int:
        return len(
            {
                block
                for e, _, block, n_words, _ in parser.events
                if n_words and e in subtree
            }
        )

    body = get_subtree(article)
    remaining = elements[elements.index(article) :]
    candidate = next(
        (e for e in remaining if e.kept_words and not e.furniture and e not in body),
        None,
    )
    if candidate is None or candidate.name != "div" or candidate.in_content:
        return set()
    comment = get_subtree(candidate)
    has_no_role = all(element.role is _Role.NONE for element in comment)
    return (
        comment
        if has_no_role and count_blocks(comment) == 1 < count_blocks(body)
        else set()
    )


def read_tokens(page: str) -> list[Token]:
    """Tokenize an entire page in linear time, skipping scripts, styles and HTML comments."""
    parser = _PageParser(page)
    root, *elements = parser.elements
    root.kept_words = root.words
    _mark_boilerplate(root, elements)
    article = _mark_content_zones(root, elements)
    comment = _find_trailing_comment(parser, article) if article else set()
    tokens, last_boilerplate = [], None
    for element, kind, block, n_words, text in parser.events:
        if not element.furniture:
            zone = REMARK if n_words and element in comment else element.zone
            tokens.append(Token(zone, kind, block, n_words, text))
        elif not element.parent.furniture and element is not last_boilerplate:
            tokens.append(Token(element.zone, FURNITURE, block))
            last_boilerplate = element
    return tokens
