"""Split a web page into leaf text blocks, each with its position in the element tree.

Parsing takes a single pass over the tags and tolerates malformed markup: unmatched end tags are ignored, and end
tags that are optional in HTML are inferred.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Matches a comment, an element whose content is not page text, a start or end tag, or a declaration.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|svg|iframe)(?=[\s/>]) (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML block-level elements, common inline elements and void elements.
# As in a browser, any other element does not end a block, but it does appear in the path of the blocks it contains.
_BLOCK_TAGS = frozenset(
    "address article aside audio blockquote body button canvas caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav object "
    "ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}


class Element(NamedTuple):
    """An HTML element. ``names`` holds the tokens of its class, id, role and itemprop attributes."""

    number: int
    tag: str
    parent: Element | None
    depth: int
    names: tuple[str, ...]
    hidden: bool

    def path_below(self, depth: int) -> list[Element]:
        """Return the path down to this element, starting just below ``depth``."""
        path, element = [], self
        while element.depth > depth:
            path.append(element)
            element = element.parent
        return path[::-1]


class Block(NamedTuple):
    """A leaf text block. ``fork`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    element: Element
    fork: int
    link_chars: int
    opening: tuple[str, ...]


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser, parts = _BlockParser(), _MARKUP_PATTERN.split(html)
    parser.add_text(parts[0].lstrip("\ufeff"))
    for closing_slash, tag, attributes, text in zip(parts[2::5], parts[3::5], parts[4::5], parts[5::5]):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._at = Element(0, "", None, 0, (), False)
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._opening: list[str] = []
        self._elements = self._fork = self._link_chars = 0
        self._in_link = self._after_break = False

    def add_text(self, text: str) -> None:
        is_blank = not text or text.isspace()
        if self._at.hidden or is_blank and not self._texts:
            return
        self._texts.append(unescape(text))
        self._link_chars += len(text) * self._in_link
        self._after_break &= is_blank

    def open(self, tag: str, attributes: str) -> None:
        names, hidden = _parse_attributes(attributes)
        if tag == "br":
            self._break_line()
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a"
            if not self._texts:
                self._opening += tag, *names
            if hidden and tag not in _VOID_TAGS:
                self._push(tag, names, hidden)
        elif tag not in _BLOCK_TAGS:
            if tag not in _VOID_TAGS and not attributes.endswith("/"):
                self._push(tag, names + _tokenize_names(tag), hidden)
        else:
            self.end_block()
            while self._at.tag in ("p", "head") or self._at.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            if tag not in _VOID_TAGS:
                self._push(tag, () if tag in ("html", "body") else names, hidden and tag not in ("html", "body"))

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._in_link &= tag not in _BLOCK_TAGS and tag != "a"
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(Block(text, self._at, self._fork, self._link_chars, tuple(self._opening)))
            self._fork = self._at.depth
        self._texts, self._opening, self._link_chars = [], [], 0

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and two consecutive ones as a paragraph boundary."""
        if self._after_break:
            self.end_block()
        self.add_text(" ")
        self._after_break = True

    def _push(self, tag: str, names: tuple[str, ...], hidden: bool) -> None:
        parent = self._at
        self._elements += 1
        self._open[tag] += 1
        self._at = Element(self._elements, tag, parent, parent.depth + 1, names, hidden or parent.hidden)

    def _pop(self) -> str:
        tag, self._at = self._at.tag, self._at.parent
        self._open[tag] -= 1
        self._fork = min(self._fork, self._at.depth)
        return tag


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the dot-prefixed tokens of an element's class, id, role and itemprop, and whether it is hidden."""
    values = {name.lower(): "".join(value) for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)}
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role", "itemprop"))
    hidden = "hidden" in values or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "")))
    return _tokenize_names(identifiers), hidden


def _tokenize_names(text: str) -> tuple[str, ...]:
    return tuple(f".{part.lower()}" for part in _NAME_PART_PATTERN.findall(text))
