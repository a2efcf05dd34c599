"""Strip HTML markup from a page and extract its text as lines.

Each text block becomes one line, regardless of how the source is wrapped. Layout elements emit
blank lines, so distance in the markup is reflected in the distance between lines. Hidden content
and elements that the page marks as boilerplate (menus, sidebars, ads, notices, forms, comments) are
dropped.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tag names, grouped by how they affect the surrounding text.
_VOID = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT = _name_set("script style title textarea noscript iframe noembed noframes")
_HEADINGS = _name_set("h1 h2 h3 h4 h5 h6 hgroup")
_TEXT_BLOCKS = _HEADINGS | _name_set(
    "p br hr li ul ol dl dt dd pre blockquote address caption figure figcaption details summary"
)
_LAYOUT = _name_set("html body div section center table tr td th header")
_ARTICLE = _name_set("article main")
_BOILERPLATE = _name_set("nav menu aside footer form dialog")
_INLINE_BOILERPLATE = _name_set(
    "button select label template svg canvas object audio video"
)
_ENDS_PARAGRAPH = (_TEXT_BLOCKS | _LAYOUT | _ARTICLE | _BOILERPLATE) - {"br"}
_ENDED_BY_SIBLING = _name_set("li dt dd td th tr")

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead"
    " footer contentinfo copyright sidebar aside complementary widget related recommended"
    " share sharing social newsletter subscribe signup login search"
    " cookie cookies consent gdpr notice popup modal dialog alert"
    " comment comments reply replies respond discussion"
)
# Words that distinguish an article header from a site header.
_ARTICLE_WORDS = _name_set("article entry post story")
# Attributes that mark an element as a main or article landmark.
_LANDMARKS = {
    ("role", "main"): "<main>",
    ("role", "article"): "<article>",
    ("itemtype", "article"): "<article>",
    ("itemtype", "newsarticle"): "<article>",
    ("itemtype", "blogposting"): "<article>",
}
# Words that indicate a modifier class such as "has-sidebar", which does not identify the element.
_MODIFIER_WORDS = _name_set("has with without no is tag category")

_TAG = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
          | [!?][^>]*+>?
          | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE) for name in _RAW_TEXT
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's integer conversion limit rejects numbers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

_BLANKS_FOR_LAYOUT = 2
_BLANKS_FOR_ARTICLE = 8


@dataclass(frozen=True, slots=True)
class Line:
    """A text block with its link character count and its depth in main and article landmarks."""

    text: str = ""
    link_chars: int = 0
    article_depth: int = 0


_BLANK = Line()


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's lines in order. Malformed or truncated markup is parsed best-effort."""
    parser = _LineParser()
    position = 0
    while tag := _TAG.search(page, position):
        if tag.start() > position:
            parser.add_text(page[position : tag.start()])
        position = tag.end()
        closing_slash, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if closing_slash:
            parser.close(name)
        elif name not in _RAW_TEXT:
            parser.open(name, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[name].search(page, position).end()
    parser.add_text(page[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    """Tracks open elements and collects non-boilerplate text."""

    def __init__(self):
        self.lines: list[Line] = []
        self._stack: list[str] = []
        self._open = Counter()
        self._roles: list[str] = []
        self._within = Counter()
        self._furniture_from: int | None = None
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if self._furniture_from is None:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._open["a"] else 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            depth = bool(self._within["main"]) + bool(self._within["article"])
            self.lines.append(Line(text, min(self._link_chars, len(text)), depth))
        self._pieces, self._link_chars = [], 0

    def open(self, name: str, attributes: str) -> None:
        if name == "a" and "href" not in attributes.lower():
            return
        if name in _ENDS_PARAGRAPH and self._open["p"]:
            self.close("p")
        if name in _ENDED_BY_SIBLING and self._stack[-1:] == [name]:
            self.close(name)
        role = _effective_tag(name, attributes)
        if role == "main" or name == "h1" and self._within["article"]:
            # Ancestors of the main content are wrappers, even if they look like boilerplate.
            self._furniture_from = None
        is_boilerplate = self._furniture_from is None and self._is_furniture(
            role, attributes
        )
        self._break_at(role, blanks=not is_boilerplate)
        if name not in _VOID and not (name == "svg" and attributes.endswith("/")):
            if is_boilerplate:
                self._furniture_from = len(self._stack)
            self._stack.append(name)
            self._open[name] += 1
            self._roles.append(role)
            self._within[role] += 1

    def close(self, name: str) -> None:
        if name in _ENDS_PARAGRAPH and self._furniture_from is None:
            self.end_line()
        if not self._open[name]:
            return
        closed_tag = None
        while closed_tag != name:
            closed_tag = self._stack.pop()
            role = self._roles.pop()
            self._open[closed_tag] -= 1
            self._within[role] -= 1
        was_boilerplate = self._furniture_from == len(self._stack)
        if self._furniture_from is not None and self._furniture_from >= len(
            self._stack
        ):
            self._furniture_from = None
        self._break_at(role, blanks=not was_boilerplate)

    def _break_at(self, name: str, blanks: bool) -> None:
        if self._furniture_from is not None or not (
            name in _ENDS_PARAGRAPH or name == "br"
        ):
            return
        self.end_line()
        if blanks and not self._within["article"]:
            if name in _ARTICLE:
                self.lines += [_BLANK] * _BLANKS_FOR_ARTICLE
            elif name in _LAYOUT:
                self.lines += [_BLANK] * _BLANKS_FOR_LAYOUT

    def _is_furniture(self, name: str, attributes: str) -> bool:
        if name in _BOILERPLATE or name in _INLINE_BOILERPLATE:
            return True
        if name in ("html", "body", "main"):
            return False
        markers = _attribute_markers(attributes) if attributes else frozenset()
        if name in _HEADINGS:
            # Skip keyword matching, since a heading's id is usually a slug of its text.
            return "hidden" in markers
        is_article_content = self._within["article"] or not markers.isdisjoint(
            _ARTICLE_WORDS
        )
        is_site_header = (
            name == "header" or "header" in markers
        ) and not is_article_content
        return (
            is_site_header
            or "hidden" in markers
            or not markers.isdisjoint(_BOILERPLATE_WORDS)
        )


def _effective_tag(name: str, attributes: str) -> str:
    """Return the landmark role of a ``div`` or ``section`` that has one, else the tag name."""
    if attributes and name in ("div", "section"):
        for role in ("main", "article"):
            if f"<{role}>" in _attribute_markers(attributes):
                return role
    return name


@lru_cache(maxsize=256)
def _attribute_markers(attributes: str) -> frozenset[str]:
    """Return an element's class, id and role words, its landmark, and "hidden" if it is hidden."""
    markers = set()
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if landmark := _LANDMARKS.get((name, value.rpartition("/")[2].lower())):
            markers.add(landmark)
        elif name in ("class", "id", "role"):
            for token in value.split():
                words = {word.lower() for word in _NAME_WORD.findall(token)}
                markers |= words if words.isdisjoint(_MODIFIER_WORDS) else set()
        elif name == "hidden" or name == "style" and _HIDING_STYLE.search(value):
            markers.add("hidden")
    return frozenset(markers)
