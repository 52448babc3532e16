"""Lenient, browser-like HTML parsing into flattened trees of block elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce
from html import unescape
from operator import or_
from typing import NamedTuple

import numpy as np

# Keywords per role, matched against an element's tag name, class, id or role. Each role is one bit.
ROLES = {
    "landmark": "",
    # Has no keywords. Flags an element whose roles come only from a multi-word id, such as a
    # heading anchor.
    "slug": "",
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar",
    "header": "banner header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal newsletter notice popup subscribe",
    "form": "fieldset form login search signup",
    "comment": "comment comments discussion disqus replies reply respond responses",
    "social": "byline share sharing social tags",
}
ROLE_BITS = {role: 1 << index for index, role in enumerate(ROLES)}
_WORD_BITS = {
    word: ROLE_BITS[role] for role, words in ROLES.items() for word in words.split()
}

# Block-level tags grouped by purpose. All other tags are treated as inline markup.
SHAPES = {
    "text": "",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote figcaption caption",
    "item": "li dt dd td th",
    "list": "ul ol dl menu table thead tbody tfoot tr",
    "box": "address article aside center details dialog div fieldset figure footer form header "
    "hgroup main nav search summary",
    "section": "section",
}
SHAPE_IDS = {shape: index for index, shape in enumerate(SHAPES)}
_TAG_SHAPES = {
    tag: SHAPE_IDS[shape] for shape, tags in SHAPES.items() for tag in tags.split()
}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_CELL_TAGS = ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    **dict.fromkeys(("tr", "tbody", "tfoot"), ("tr", *_CELL_TAGS)),
}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MODIFIER = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Dom(NamedTuple):
    """The nodes of a batch of pages in document order. Each page's root has `parent` -1."""

    parent: np.ndarray
    depth: np.ndarray
    shape: np.ndarray
    roles: np.ndarray
    link_chars: np.ndarray
    # Text block content with HTML entities decoded and whitespace collapsed. Empty for elements.
    text: tuple[str, ...]

    @classmethod
    def of(cls, pages: Iterable[str]) -> Dom:
        """Parse one or more pages, skipping scripts, styles, controls and hidden elements."""
        nodes = []
        for html in pages:
            _PageParser(nodes).read(html)
        *numeric_fields, text = zip(*nodes, strict=True)
        return cls(*map(np.array, numeric_fields), text)

    @property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.parent < 0) - 1

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, starting at depth 1."""
        order = self.depth.argsort(kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1)[1:]


class _PageParser:
    """Parses one page and appends its nodes to a shared list."""

    def __init__(self, nodes: list[tuple]) -> None:
        self._nodes = nodes
        # Stack of open elements as (tag, node index). The index is None inside a skipped element.
        self._open: list[tuple[str, int | None]] = [("", len(nodes))]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_depth = self._link_chars = 0
        nodes.append((-1, 0, SHAPE_IDS["box"], 0, 0, ""))

    def read(self, html: str) -> None:
        parts = iter(_MARKUP.split(html))
        self._pieces.append(unescape(next(parts).removeprefix("\ufeff")))
        for _, slash, tag, attributes, text in zip(*[parts] * 5, strict=True):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and self._open[-1][1] is not None:
                self._pieces.append(unescape(text))
                self._link_chars += (
                    len(self._pieces[-1].strip()) if self._link_depth else 0
                )
        self._finish_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _SKIPPED_TAGS and attributes.endswith("/"):
            if tag == "hr":
                self._finish_block()
            elif tag == "br":
                self._pieces.append(" ")
            return
        shape = _TAG_SHAPES.get(tag) or ("-" in tag and SHAPE_IDS["box"])
        while shape and self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._close()
        roles, is_hidden = _classify_element(tag, attributes)
        parent = self._open[-1][1]
        if (
            parent is None
            or tag in _SKIPPED_TAGS
            or is_hidden
            and tag not in ("html", "body")
        ):
            self._push(tag, None)
        elif shape:
            self._finish_block()
            self._nodes.append((parent, len(self._open), shape, roles, 0, ""))
            self._push(tag, len(self._nodes) - 1)
        elif tag == "a":
            self._link_depth = len(self._open)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._finish_block()

    def _push(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        self._finish_block()
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _finish_block(self) -> None:
        parent = self._open[-1][1]
        if self._pieces and parent is not None:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self._nodes.append(
                    (parent, len(self._open), SHAPE_IDS["text"], 0, link_chars, text)
                )
            self._pieces, self._link_chars = [], 0


def _classify_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's role bitmask and whether the element is hidden."""
    roles = _WORD_BITS.get(tag, 0) | (
        ROLE_BITS["landmark"] if tag in ("article", "main") else 0
    )
    slug_roles, is_hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role", "itemprop"):
            bits = [
                _WORD_BITS.get(w.lower(), 0)
                for w in _WORD.findall(_MODIFIER.sub("", value))
            ]
            if name == "id" and not all(bits):
                slug_roles = reduce(or_, bits)
            else:
                roles = reduce(or_, bits, roles)
            roles |= (
                ROLE_BITS["landmark"]
                if name == "role" and value in ("article", "main")
                else 0
            )
        elif name == "hidden" or name == "style" and _HIDING_STYLE.search(value):
            is_hidden = True
    return (
        roles | slug_roles | (ROLE_BITS["slug"] if slug_roles and not roles else 0),
        is_hidden,
    )
