"""Tokenize a web page into tags and text runs, each with a feature describing its context.

Parsing runs in linear time and accepts any input: unclosed elements are closed with their parent, and
unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Block-level HTML elements, grouped by how they structure text. All others are treated as inline.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 br pre blockquote ul ol li dl dt dd caption figure figcaption".split()
)
LAYOUT_TAGS = frozenset(
    """html head body main article section div center header footer nav aside menu form fieldset legend dialog
    details summary address hgroup hr table thead tbody tfoot tr td th option""".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a li dt dd option".split())
_TABLE_LEVELS = {"table": 0, "tr": 1, "td": 2, "th": 2}

# Tags and class, id or role keywords that identify boilerplate (the content surrounding an article).
_BOILERPLATE_TAGS = frozenset(
    "nav aside menu header footer form dialog button select svg".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright foot footer header login masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_BLOCK_LENGTH_THRESHOLDS = (4, 12, 40)
_QUOTE_WORDS = 4

# Token position relative to the marked article (INSIDE, OUTSIDE) or the container with most of the prose (NEAR, FAR).
INSIDE = "inside"
OUTSIDE = "outside"
NEAR = "near"
FAR = "far"
FURNITURE, INLINE = "furniture", "inline"


class Feature(NamedTuple):
    """The properties that determine a token's weight.

    Attributes:
        kind: 'open' or 'close' for a tag; 'words' for text, or 'links' if its block is mostly links.
        element: The tag name or the text's enclosing block; `INLINE` for inline tags, `FURNITURE` for boilerplate.
        length: For text, the word count bucket of its block, from 0 to 3.
    """

    zone: str
    kind: str
    element: str
    length: int


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    block: str
    table_part: str = "table"
    is_link: bool = False
    in_article: bool = False
    is_furniture: bool = False
    has_title: bool = False
    words: int = 0
    prose: int = 0
    is_marked: bool = False
    is_near: bool = False


@dataclass(slots=True)
class _Block:
    words: int = 0
    link_words: int = 0


class Token(NamedTuple):
    """A tag or the decoded text between two tags. A tag's `text` is a space if it separates words."""

    kind: str
    text: str
    words: int
    element: _Element
    block: _Block


class Page:
    """A tokenized page. Each boilerplate subtree keeps its text, but its tags are collapsed into one.

    Attributes:
        marks_article: Whether an `article` or `main` element identifies the main text.
    """

    def __init__(self, html: str) -> None:
        self.tokens: list[Token] = []
        self._current = _Element("", None, "body")
        self._elements = [self._current]
        self._open_names: Counter[str] = Counter()
        self._block = _Block()

        parts = _MARKUP.split(html)
        self._add_text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
        for slash, name, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._close(name.lower())
            elif name:
                self._open(name.lower(), attributes)
            self._add_text(text)
        self._find_furniture()
        self.marks_article = self._find_zones()
        self.tokens = [
            token
            for token in self.tokens
            if token.words or not _is_inside_boilerplate(token)
        ]

    def features(self, *, use_marks: bool = True) -> list[tuple]:
        """Return each token's `Feature` fields as a tuple. If `use_marks` is false, article markup is ignored."""
        use_article_zones = use_marks and self.marks_article
        features = []
        for kind, text, _, element, block in self.tokens:
            zone = (
                (INSIDE if element.is_marked else OUTSIDE)
                if use_article_zones
                else (NEAR if element.is_near else FAR)
            )
            if element.is_furniture:
                features.append((zone, kind, FURNITURE, 0))
            elif kind == "words":
                kind = "links" if 2 * block.link_words > block.words else kind
                features.append(
                    (
                        zone,
                        kind,
                        element.block,
                        bisect_right(_BLOCK_LENGTH_THRESHOLDS, block.words),
                    )
                )
            else:
                features.append((zone, kind, element.block if text else INLINE, 0))
        return features

    def marked_words(self) -> list[bool]:
        """Return a mask of the non-boilerplate text tokens in the marked article."""
        return [
            t.words > 0 and t.element.is_marked and not t.element.is_furniture
            for t in self.tokens
        ]

    def quoted_words(self, text: str) -> list[bool]:
        """Return a mask of tokens whose words are mostly covered by 4-grams from `text`. Boilerplate is skipped."""
        reference_words = text.split()
        ngram_size = min(_QUOTE_WORDS, len(reference_words))
        ngrams = {
            tuple(reference_words[start : start + ngram_size])
            for start in range(len(reference_words) - ngram_size + 1)
        }
        counts = [
            0 if token.element.is_furniture else token.words for token in self.tokens
        ]
        words = [
            word
            for token, count in zip(self.tokens, counts)
            if count
            for word in token.text.split()
        ]
        is_matched = [False] * len(words)
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                is_matched[start : start + ngram_size] = [True] * ngram_size
        return [
            2 * sum(is_matched[stop - count : stop]) > count
            for count, stop in zip(counts, accumulate(counts))
        ]

    def text(self, start: int, stop: int) -> str:
        """Return the words in a token range, joined by single spaces and excluding boilerplate."""
        fragments = (
            t.text
            for t in self.tokens[start:stop]
            if not (t.words and t.element.is_furniture)
        )
        return " ".join("".join(fragments).split())

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            text = _unescape_html(raw_text)
            element = self._current
            word_count = len(text.split())
            self._block.words += word_count
            if element.is_link:
                self._block.link_words += word_count
            else:
                element.words += word_count
            self.tokens.append(Token("words", text, word_count, element, self._block))

    def _add_tag(self, kind: str, name: str, element: _Element) -> None:
        if name in _BLOCK_TAGS:
            self._block = _Block()
        self.tokens.append(
            Token(kind, " " if name in _BLOCK_TAGS else "", 0, element, self._block)
        )

    def _open(self, name: str, attributes: str) -> None:
        if self._current.block == "p" and name in _BLOCK_TAGS and name != "br":
            self._close("p")
        if self._current.name == name and name in _IMPLICITLY_CLOSED_TAGS:
            self._close(name)
        while 0 < _TABLE_LEVELS.get(name, 0) <= _TABLE_LEVELS[self._current.table_part]:
            self._close(self._current.table_part)
        parent = self._current
        element = _Element(
            name,
            parent,
            block=name if name in _BLOCK_TAGS else parent.block,
            table_part=name if name in _TABLE_LEVELS else parent.table_part,
            is_link=parent.is_link or name == "a",
            in_article=parent.in_article or name in ("article", "main"),
            is_furniture=_looks_like_boilerplate(name, attributes, parent.in_article),
            has_title=name in ("h1", "main"),
        )
        self._elements.append(element)
        self._add_tag("open", name, element)
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self._open_names[name] += 1
            self._current = element

    def _close(self, name: str) -> None:
        element = self._current
        while self._open_names[name]:
            element, self._current = self._current, self._current.parent
            self._open_names[element.name] -= 1
            if element.name == name:
                break
        self._add_tag("close", name, element)

    def _find_furniture(self) -> None:
        """Propagate boilerplate flags to descendants and count each element's `prose` (non-link, non-boilerplate words)."""
        root, *elements = self._elements
        for element in self._elements:
            element.prose = element.words
        for element in reversed(elements):
            element.parent.words += element.words
            element.parent.has_title |= element.has_title
        for element in elements:
            # A page-level wrapper, such as a form or a "with-sidebar" class, must not flag the article as boilerplate.
            wraps_page = element.has_title and 2 * element.words > root.words
            element.is_furniture = element.parent.is_furniture or (
                element.is_furniture and not wraps_page
            )
        for element in reversed(elements):
            if element.is_furniture:
                element.prose = 0
            element.parent.prose += element.prose

    def _find_zones(self) -> bool:
        root, *elements = self._elements
        sections = [
            element
            for element in elements
            if element.prose and element.name in LAYOUT_TAGS
        ]
        candidates = [
            e
            for e in sections
            if e.name in ("article", "main")
            and (e.has_title or 2 * e.prose > root.prose)
        ]
        article = max(
            candidates,
            key=lambda e: (e.name == "article", e.has_title, e.prose),
            default=None,
        )
        main_container = next(
            (e for e in reversed(sections) if 3 * e.prose >= 2 * root.prose), root
        )
        root.is_near = main_container is root
        for element in elements:
            element.is_marked = element.parent.is_marked or element is article
            element.is_near = element.parent.is_near or element is main_container
        return article is not None


def _is_inside_boilerplate(token: Token) -> bool:
    return token.element.is_furniture and (
        token.kind != "open" or token.element.parent.is_furniture
    )


def _unescape_html(text: str) -> str:
    """Decode character references. Those with too many digits for a code point become the replacement character."""
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


@lru_cache(maxsize=1024)
def _looks_like_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in ("html", "body"):
        return False
    hints = {name} & _BOILERPLATE_TAGS
    for attribute, *values in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        value = "".join(values)
        if attribute in ("class", "id", "role"):
            hints |= _BOILERPLATE_NAMES.intersection(
                map(str.lower, _NAME_PART.findall(value))
            )
        elif attribute == "hidden" or (
            attribute == "style" and _INVISIBLE_STYLE.search(value)
        ):
            return True
    # A header inside an article contains its title, so it is not boilerplate.
    return bool(hints - {"header"} if in_article else hints)
