"""Synthetic training pages with varied layouts and known main text.

Crawled pages are rarely labelled, and landmark-based labels only cover layouts with landmarks.
Synthetic pages cover the remaining cases: no semantic tags, meaningless class names, table layouts,
boilerplate inside the article, comments identifiable only by structure, and boilerplate keywords in
the class names or ids of content elements.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable

from pennytrail.llm.extraction.dom import ROLES

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_LANDMARKS = ("article", "article", "main", 'div role="main"')
_BOILERPLATE_ROLES = ("menu", "sidebar", "advert", "notice", "form", "social")
_GENERIC_TAG = 'div class="c"'


class PageGenerator:
    """Generates one synthetic page with a random layout."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._style = self._pick(
            "semantic", "semantic", "named", "named", "nameless", "nameless"
        )
        self._paragraph = self._pick("p", "p", "p", "p", "div")
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        content = self._article()
        if self._maybe(0.4):
            wrapper = "main" if self._style == "semantic" else self._named("content")
            content = _wrap_in_tag(
                wrapper,
                self._some(("menu",), 0.2) + content + self._some(("comment",), 0.5),
            )
        columns = [
            self._some(("header", *_BOILERPLATE_ROLES), 0.45, outside=True),
            self._nested(content),
            self._some(("comment", *_BOILERPLATE_ROLES), 0.35, outside=True),
        ]
        body = "".join(columns)
        if self._maybe(0.15):
            body = columns[0] + _wrap_in_tag(
                f'div class="{self._misleading()}"', "".join(columns[1:])
            )
        if self._maybe(0.12):
            body = _wrap_in_tag(
                "table",
                _wrap_in_tag(
                    "tr", "".join(_wrap_in_tag("td", cell) for cell in columns)
                ),
            )
        body += self._some(("footer",), 0.85, outside=True)
        body = _wrap_in_tag("form", body) if self._maybe(0.05) else self._nested(body)
        return body, "\n\n".join(self._main)

    def _article(self) -> str:
        if self._maybe(0.03):
            return ""
        title = (
            self._kept(self._pick("h1", "h1", "h1", "h2"), 10)
            if self._maybe(0.85)
            else ""
        )
        if self._style == "semantic" and self._maybe(0.25):
            title = _wrap_in_tag("header", title + self._some(("social",), 0.5))
        body = self._kept(self._paragraph, 120)
        body += self._several(self._passage, self._pick(1, 3, 8, 16))
        body = _wrap_in_tag(self._named("content"), body) if self._maybe(0.25) else body
        body += (
            self._some(("footer", "comment"), 0.15) if self._style != "nameless" else ""
        )
        if self._style == "semantic":
            class_attr = f' class="{self._misleading()}"' if self._maybe(0.2) else ""
            return _wrap_in_tag(self._pick(*_LANDMARKS) + class_attr, title + body)
        if self._style == "named" and self._maybe(0.15):
            return _wrap_in_tag(f'div class="{self._misleading()}"', title + body)
        return _wrap_in_tag(
            _GENERIC_TAG if self._maybe(0.3) else self._named("content"), title + body
        )

    def _passage(self) -> str:
        match self._pick(
            *["text"] * 9, "heading", "list", "table", "quote", "section", "clutter"
        ):
            case "heading":
                return self._kept(self._anchored("h2"), 6)
            case "list":
                return _wrap_in_tag(
                    "ul", self._several(lambda: self._kept("li", 14), 4)
                )
            case "table":
                return _wrap_in_tag("table", self._several(self._table_row, 4))
            case "quote":
                return self._kept(
                    self._pick("blockquote", "pre", "div", "figcaption"), 40
                )
            case "section":
                inner = self._kept("h2", 6) + self._several(
                    lambda: self._kept("p", 80), 4
                )
                return _wrap_in_tag(self._anchored("section"), inner)
            case "clutter":
                return self._clutter(
                    "menu"
                    if self._style == "nameless"
                    else self._pick(*_BOILERPLATE_ROLES)
                )
        return self._kept(self._paragraph, self._pick(3, 40, 150))

    def _table_row(self) -> str:
        return _wrap_in_tag("tr", self._kept("td", 4) + self._kept("td", 8))

    def _clutter(self, role: str, outside: bool = False) -> str:
        is_generic = self._style == "nameless" or outside and self._maybe(0.25)
        if role == "comment":
            tag = (
                self._pick("div", "li")
                if is_generic
                else self._pick("article", "li", "div")
            )
            comments = (
                self._comment(tag, is_generic) for _ in range(self._pick(1, 2, 3, 5))
            )
            inner = _wrap_in_tag(self._pick("h2", "h3"), self._words(2)) + "".join(
                comments
            )
        elif role in ("menu", "social") or self._maybe(0.3):
            inner = self._links(6)
        else:
            heading = _wrap_in_tag("h1" if role == "header" else "h3", self._words(4))
            inner = self._prose(self._pick(8, 30, 20 if is_generic else 150))
            inner = heading + inner if self._maybe(0.3) else inner
        if is_generic:
            return _wrap_in_tag(_GENERIC_TAG, inner)
        if self._maybe(0.12):
            tag = self._pick("div", "section") if outside else "div"
            return _wrap_in_tag(
                f'{tag} id="{self._pick(*ROLES[role].split())}-box"', inner
            )
        is_semantic = self._style == "semantic" and role in _SEMANTIC_TAGS
        return _wrap_in_tag(
            _SEMANTIC_TAGS[role] if is_semantic else self._named(role), inner
        )

    def _comment(self, tag: str, is_generic: bool) -> str:
        author = (
            self._links(1) if self._maybe(0.5) else _wrap_in_tag("b", self._words(3))
        )
        body_tag = (
            self._named("content") if not is_generic and self._maybe(0.3) else "p"
        )
        return _wrap_in_tag(
            tag, author + _wrap_in_tag(body_tag, self._words(self._pick(20, 80)))
        )

    def _kept(self, tag: str, max_words: int) -> str:
        text = self._words(max_words)
        link_text = self._words(4) if self._maybe(0.2) else ""
        self._main.append(f"{text} {link_text}".strip())
        return _wrap_in_tag(tag, f'{text} <a href="#">{link_text}</a>')

    def _prose(self, max_words: int) -> str:
        if self._maybe(0.5):
            return self._words(max_words)
        return self._several(lambda: _wrap_in_tag("p", self._words(max_words)), 2)

    def _links(self, max_links: int) -> str:
        links = [
            _wrap_in_tag('a href="#"', self._words(5))
            for _ in range(self._random.randint(1, max_links))
        ]
        if self._maybe(0.4):
            return _wrap_in_tag("div", " | ".join(links))
        return _wrap_in_tag("ul", "".join(_wrap_in_tag("li", link) for link in links))

    def _words(self, max_words: int) -> str:
        alphabet = string.ascii_lowercase * 4 + " " * 20 + ".,"
        text = "".join(
            self._random.choices(alphabet, k=6 * self._random.randint(1, max_words))
        )
        return " ".join(f"A{text}".split())

    def _named(self, role: str) -> str:
        if self._style == "nameless":
            return _GENERIC_TAG
        return f'div class="{self._pick(*ROLES[role].split())}"'

    def _misleading(self) -> str:
        """Return a class name or id with a boilerplate keyword, for use on a content element."""
        keyword = self._pick(
            *ROLES[self._pick("comment", "footer", *_BOILERPLATE_ROLES)].split()
        )
        return self._pick(f"{keyword}-x", f"content-{keyword}-x")

    def _anchored(self, tag: str) -> str:
        return f'{tag} id="{self._misleading()}"' if self._maybe(0.5) else tag

    def _some(
        self, roles: tuple[str, ...], probability: float, outside: bool = False
    ) -> str:
        sampled_roles = (role for role in roles if self._maybe(probability))
        return "".join(
            self._nested(self._clutter(role, outside)) for role in sampled_roles
        )

    def _several(self, generate: Callable[[], str], max_count: int) -> str:
        return "".join(generate() for _ in range(self._random.randint(1, max_count)))

    def _nested(self, html: str) -> str:
        return self._nested(_wrap_in_tag("div", html)) if self._maybe(0.25) else html

    def _pick[T](self, *options: T) -> T:
        return self._random.choice(options)

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability


def _wrap_in_tag(start_tag: str, inner: str) -> str:
    return f"<{start_tag}>{inner}</{start_tag.split()[0]}>"
