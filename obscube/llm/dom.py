"""Parse HTML pages into trees of block elements with their visible text and markup hints."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# Block elements by kind. "run" is text between child blocks, and "page" is the root. An "inset" is inline
# text marked as an advert or notice. It is removed from its paragraph's text and emitted after it.
KINDS = {
    "page": "",
    "run": "",
    "inset": "",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary",
    "list": "ul ol dl menu li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "quote": "blockquote pre figure figcaption",
    "box": "div section article main nav header footer aside form fieldset legend address center details dialog",
}

# Maps an element's likely purpose to the tag names, roles and class or id keywords that suggest it.
CONTENT_HINTS = {
    "article": "article",
    "main": "main",
    "body": "content post entry story text body prose articlebody",
}
BOILERPLATE_HINTS = {
    "menu": "nav navbar navigation topnav menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar skip",
    "header": "header masthead topbar logo brand",
    "footer": "footer foot contentinfo colophon copyright legal",
    "sidebar": "aside sidebar side complementary widget widgets rail",
    "notice": "cookie cookies consent gdpr notice alert alertdialog popup modal overlay dialog disclaimer paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle banner sponsor sponsored promo",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "extras": "share sharing social related recommended popular trending tags byline meta author",
}
# An id may name a topic, e.g. "related-work" or "side-effects". This is likely on a section or heading, or when it
# matches the heading text. Such an id gets these hints instead of boilerplate hints, and the model weighs them.
ANCHOR_HINTS = {"spells_heading": "", "ambiguous_id": ""}
HINTS = CONTENT_HINTS | BOILERPLATE_HINTS | ANCHOR_HINTS

# Ids that indicate boilerplate on any element.
_BOILERPLATE_IDS = frozenset(
    "ad ads advert advertisement comment comments commentlist footer nav respond sidebar".split()
)

# Elements without an end tag, and elements whose content is not visible page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
# A start tag implicitly closes an open element in the first list, unless one in the second was opened after it.
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

_TAG_TO_KIND = {
    tag: code for code, tags in enumerate(KINDS.values()) for tag in tags.split()
}
_WORD_TO_HINT_BIT = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}
_HINT_BITS = {hint: 1 << bit for bit, hint in enumerate(HINTS)}
_FURNITURE = sum(map(_HINT_BITS.get, BOILERPLATE_HINTS))
_INSET_HINTS = _HINT_BITS["advert"] | _HINT_BITS["notice"]
_PAGE, _RUN, _INSET = 0, 1, 2
_HEADINGS = (_TAG_TO_KIND["h1"], _TAG_TO_KIND["h2"])
_NON_LETTERS = re.compile(r"[\W\d_]+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches a comment, declaration or tag. An unclosed one extends to the end of the page, which avoids backtracking:
# the standard library's parser takes quadratic time on some malformed pages.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+|'[^']*+|\S*+)["']?)?""")
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Nodes(NamedTuple):
    """Block nodes for a batch of pages, in document order. Node ``i``'s subtree spans ``[i, ends[i])``.

    Only leaves have text, every subtree except an empty page contains a leaf, and a page is its own parent.
    ``aside_chars`` counts the characters inside inline elements with boilerplate hints.
    """

    texts: list[str]
    parents: np.ndarray
    kinds: np.ndarray
    hints: np.ndarray
    ends: np.ndarray
    link_chars: np.ndarray
    aside_chars: np.ndarray

    def of_kind(self, kind: str) -> np.ndarray:
        """Return a mask of the nodes of the given kind, a key of ``KINDS``."""
        return self.kinds == list(KINDS).index(kind)

    def hinting(self, *hints: str) -> np.ndarray:
        """Return a mask of the nodes with any of the given ``HINTS``, ignoring hints on ancestors."""
        return self.hints & sum(1 << list(HINTS).index(hint) for hint in hints) > 0


def parse_pages(pages: Iterable[str]) -> Nodes:
    """Parse HTML, even if malformed or deeply nested, decoding character references and collapsing whitespace."""
    rows, texts = [], []
    for html in pages:
        _BlockBuilder(rows, texts).read(html)
    return Nodes(texts, *np.array(rows, np.int64).reshape(-1, 6).T)


class _OpenElement(NamedTuple):
    """An open element, the block its text belongs to, and the text flags it sets or inherits."""

    tag: str
    block: int
    block_level: int
    unread: bool = False
    link: bool = False
    aside: bool = False
    inset: int = 0


class _BlockBuilder:
    """Appends one page's nodes to ``rows`` and ``texts``, closing elements where browsers imply an end tag."""

    def __init__(self, rows: list[list[int]], texts: list[str]) -> None:
        self.rows, self.texts = rows, texts
        self.run = []
        self.link_chars = 0
        self.aside_chars = 0
        self.inset, self.inset_hints = [], 0
        # Blocks with an id opened since the last text, as (row, normalized id, hints if the id names a topic).
        self.named: list[tuple[list[int], str, int]] = []
        self.stack = [_OpenElement("", self._add_node(len(rows), _PAGE, 0), 0)]
        self.levels = defaultdict(list, {"": [0]})

    def read(self, html: str) -> None:
        """Parse a whole page."""
        html = _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            (closing_slash, tag, attributes), position = match.groups(), match.end()
            if closing_slash:
                self._end_element(tag.lower())
            elif tag:
                self._start_element(tag := tag.lower(), attributes)
                if tag in _SKIPPED_TAGS and _is_self_closing(attributes):
                    self._end_element(tag)
                elif tag in _RAW_TEXT_END:
                    position = _RAW_TEXT_END[tag].search(html, position).start()
        self._add_text(html[position:])
        self._close_from(0)

    def _add_text(self, escaped: str) -> None:
        current = self.stack[-1]
        if not escaped or current.unread:
            return
        if current.inset:
            self.inset.append(unescape(escaped))
            self.inset_hints |= current.inset
        else:
            self.run.append(text := unescape(escaped))
            self.link_chars += current.link and len(text)
            self.aside_chars += current.aside and len(text)

    def _start_element(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._add_text(" ")
            return
        hints, element_id, is_hidden = _parse_attributes(attributes)
        kind = _TAG_TO_KIND.get(tag)
        if kind is not None:
            self._close_implied(tag)
        _, block, block_level, skip_text, in_link, in_aside, inset_hints = self.stack[
            -1
        ]
        skip_text = skip_text or is_hidden or tag in _SKIPPED_TAGS
        if kind is not None and not self.stack[-1].unread:
            self._end_run(block, is_all=False)
            block = self._add_block(block, tag, hints, element_id)
            block_level = len(self.stack)
            inset_hints = 0
        else:
            in_heading = self.rows[block][1] in _HEADINGS
            hints |= (
                _extract_topic_hints(element_id)
                if in_heading
                else _extract_hints(element_id)
            )
            in_aside = in_aside or hints & _FURNITURE > 0
            inset_hints = inset_hints | hints & _INSET_HINTS
            in_link = in_link or tag == "a" and "href" in attributes.lower()
        self.levels[tag].append(len(self.stack))
        self.stack.append(
            _OpenElement(
                tag, block, block_level, skip_text, in_link, in_aside, inset_hints
            )
        )

    def _add_block(self, parent: int, tag: str, hints: int, element_id: str) -> int:
        kind = _TAG_TO_KIND[tag]
        hints = hints | _WORD_TO_HINT_BIT.get(tag, 0)
        block = self._add_node(parent, kind, hints)
        if element_id:
            topic_hints = hints | _extract_topic_hints(element_id)
            self.rows[block][2] = (
                topic_hints
                if tag == "section" or kind in _HEADINGS
                else hints | _extract_hints(element_id)
            )
            self.named.append(
                (self.rows[block], _normalize_letters(element_id), topic_hints)
            )
        return block

    def _end_element(self, tag: str) -> None:
        if not self.levels[tag]:
            if tag in ("p", "br"):
                self._add_text(" ")
            return
        level = self.levels[tag][-1]
        is_formatting_only = (
            tag not in _TAG_TO_KIND
            and self.stack[level][1:] == self.stack[level - 1][1:]
        )
        if not (is_formatting_only and level < self.stack[-1].block_level):
            self._close_from(level)

    def _close_implied(self, tag: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            close_level, scope_level = (
                max(self._innermost(name) for name in names)
                for names in _IMPLIED_END_TAGS[tag]
            )
            if close_level > scope_level:
                self._close_from(close_level)
        current = self.stack[-1]
        block = self.stack[current.block_level]
        if block.tag == "p" and block.unread == current.unread:
            self._close_from(current.block_level)

    def _innermost(self, tag: str) -> int:
        return self.levels[tag][-1] if self.levels[tag] else 0

    def _close_from(self, level: int) -> None:
        while len(self.stack) > level:
            element = self.stack.pop()
            self.levels[element.tag].pop()
            if element.block_level == len(self.stack):
                is_leaf = (
                    element.block == len(self.rows) - 1 and element.block_level > 0
                )
                self._end_run(element.block, is_all=is_leaf)
                self.rows[element.block][3] = len(self.rows)
                if is_leaf and not self.texts[-1]:
                    del self.rows[-1], self.texts[-1]

    def _end_run(self, block: int, is_all: bool) -> None:
        """Flush buffered text to a new leaf, or to the block itself if it has no other content."""
        if not self.run and not self.inset:
            return
        text = " ".join("".join(self.run).split())
        inset_text = " ".join("".join(self.inset).split())
        if text:
            leaf = (
                block if is_all and not inset_text else self._add_node(block, _RUN, 0)
            )
            self.texts[leaf], self.rows[leaf][4:] = text, (
                self.link_chars,
                self.aside_chars,
            )
            heading = (
                _normalize_letters(text)
                if self.named and self.rows[block][1] in _HEADINGS
                else None
            )
            for row, normalized_id, topic_hints in self.named:
                if normalized_id and normalized_id == heading:
                    row[2] = topic_hints | _HINT_BITS["spells_heading"]
            self.named = []
        if inset_text:
            self.texts[self._add_node(block, _INSET, self.inset_hints)] = inset_text
        self.run, self.link_chars, self.aside_chars, self.inset, self.inset_hints = (
            [],
            0,
            0,
            [],
            0,
        )

    def _add_node(self, parent: int, kind: int, hints: int) -> int:
        self.rows.append([parent, kind, hints, len(self.rows) + 1, 0, 0])
        self.texts.append("")
        return len(self.rows) - 1


def _parse_attributes(attributes: str) -> tuple[int, str, bool]:
    """Return the hint bitmask for an element's classes and roles, its id, and whether it is hidden."""
    hints, element_id, is_hidden = 0, "", False
    for raw_name, value in _ATTRIBUTE.findall(attributes):
        name = raw_name.lower()
        if name in ("class", "role", "itemprop"):
            hints |= _extract_hints(value)
        elif name == "id":
            element_id = value
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            is_hidden = True
    return hints, element_id, is_hidden


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and all(
        match.end() < len(attributes) for match in _ATTRIBUTE.finditer(attributes)
    )


def _extract_hints(attribute_value: str) -> int:
    hints = 0
    for word in _NAME_PART.findall(attribute_value):
        hints |= _WORD_TO_HINT_BIT.get(word.lower(), 0)
    return hints


def _extract_topic_hints(element_id: str) -> int:
    """Return the hint bitmask for an id that may name a topic rather than boilerplate."""
    hints = _extract_hints(element_id)
    if not hints & _FURNITURE or _normalize_letters(element_id) in _BOILERPLATE_IDS:
        return hints
    return hints & ~_FURNITURE | _HINT_BITS["ambiguous_id"]


def _normalize_letters(text: str) -> str:
    return _NON_LETTERS.sub("", text).lower()
