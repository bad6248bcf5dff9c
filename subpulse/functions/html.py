"""Tolerant HTML readers used inside Arrow UDFs (standard library only).

Two passes over a page are offered:

* :func:`schema_rows`: one row per element that a selector finds, with fields
  found inside it, as a :class:`PageSchema` says.
* :func:`page_text_and_links`: line-structured text (a line break at each
  block element, scripts, styles and comments dropped, entities decoded) and
  the ``href`` of every ``a`` element in document order.

Script and style contents are raw text to the tokenizer, so markup inside a
script is never taken for an element.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple
from urllib.parse import urlsplit

BLOCK_TAGS = frozenset({"p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "br",
                        "main", "nav", "footer"})
RAW_TEXT_TAGS = frozenset({"script", "style"})
# Start tags that close an open paragraph.
CLOSES_P = frozenset({"address", "article", "aside", "blockquote", "details", "div", "dl",
                      "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3",
                      "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol",
                      "p", "pre", "section", "table", "ul"})

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})
# Elements whose end tag, if it comes early, leaves what is open inside them open.
INLINE_TAGS = frozenset({"a", "b", "code", "em", "font", "i", "small", "strong", "u"})
# Start tags that end an open element, and the elements within which they do.
ENDS_BEFORE = {"a": ({"a"}, set()), "li": ({"li"}, {"ul", "ol"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}),
               "th": ({"td", "th"}, {"tr"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
               "option": ({"option"}, {"select"})}
_SELECTOR = re.compile(r"([A-Za-z][A-Za-z0-9-]*)((?:\.(?:\\.|[^.\\\s#>+~:\[\]])+)*)")
_CLASS = re.compile(r"\.((?:\\.|[^.\\])+)")


def normalise_text(s: str) -> str:
    """Whitespace runs collapsed to one space, ends trimmed."""
    return " ".join(s.split())


class _PageText(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.links: list[str] = []
        self.raw = 0

    def handle_starttag(self, tag, attrs):
        if tag in RAW_TEXT_TAGS:
            self.raw += 1
            return
        if tag in BLOCK_TAGS:
            self.parts.append("\n")
        if tag == "a":
            href = dict(attrs).get("href")
            if href is not None:
                self.links.append(href)

    def handle_endtag(self, tag):
        if tag in RAW_TEXT_TAGS:
            self.raw = max(0, self.raw - 1)
            return
        if tag in BLOCK_TAGS:
            self.parts.append("\n")

    def handle_data(self, data):
        if not self.raw:
            self.parts.append(data)


def page_text_and_links(html: str | None) -> tuple[str | None, list[str]]:
    """Line-structured text of a page and its link targets in order."""
    if html is None:
        return None, []
    p = _PageText()
    p.feed(html)
    p.close()
    return "".join(p.parts), p.links


def first_external_link(links: list[str], own_host: str) -> str | None:
    """First absolute http(s) link whose host differs from ``own_host``."""
    own = own_host.lower()
    for href in links:
        s = href.strip()
        try:
            parts = urlsplit(s)
            host = parts.hostname
        except ValueError:
            continue
        if parts.scheme.lower() in ("http", "https") and host and host.lower() != own:
            return s
    return None


class Selector(NamedTuple):
    """A tag and the classes that an element must have."""

    tag: str
    classes: frozenset[str]

    @classmethod
    def parse(cls, text: str) -> Selector:
        """``tag.class.class``; a backslash makes the next character part of a class."""
        match = _SELECTOR.fullmatch(text.strip())
        if not match:
            raise ValueError(f"not a tag with classes: {text!r}")
        classes = _CLASS.findall(match[2])
        return cls(match[1].lower(), frozenset(re.sub(r"\\(.)", r"\1", c) for c in classes))

    def matches(self, tag: str, classes: set[str]) -> bool:
        return tag == self.tag and self.classes <= classes


class Field(NamedTuple):
    """A column read from the first matching element: its text, or an attribute."""

    name: str
    selector: Selector
    attribute: str | None = None


class PageSchema(NamedTuple):
    """What to read from a page: one row per element that matches ``base``."""

    base: Selector
    fields: tuple[Field, ...]

    @classmethod
    def parse(cls, schema: dict) -> PageSchema:
        """From ``{"baseSelector": ..., "fields": [{"name", "selector", "type",
        "attribute"}, ...]}``, where type is ``text`` or ``attribute``."""
        fields = []
        for field in schema["fields"]:
            if field["type"] not in ("text", "attribute"):
                raise ValueError(f"unknown type of field {field['name']}: {field['type']}")
            attribute = field["attribute"].lower() if field["type"] == "attribute" else None
            fields.append(Field(field["name"], Selector.parse(field["selector"]), attribute))
        return cls(Selector.parse(schema["baseSelector"]), tuple(fields))


class _Element:
    """An open element: the row it began, and the fields that take its text."""

    __slots__ = ("tag", "row", "text", "taken_by")

    def __init__(self, tag: str):
        self.tag, self.row, self.text = tag, None, []
        self.taken_by: list[tuple[dict, str]] = []


class _SchemaReader(HTMLParser):
    """Keeps the stack of open elements, as far as rows and fields need it."""

    def __init__(self, schema: PageSchema):
        super().__init__(convert_charrefs=True)
        self.schema, self.rows = schema, []
        self.open: list[_Element] = []
        self.raw = 0

    def _close(self, at: int, alone: bool = False) -> None:
        """End an open element, and what is open inside it unless ``alone``."""
        for element in self.open[at:at + 1] if alone else self.open[at:]:
            for row, name in element.taken_by:
                row[name] = normalise_text("".join(element.text))
        del self.open[at:at + 1 if alone else None]

    def _last(self, tags, barriers=frozenset()) -> int | None:
        """The innermost open element with one of the tags, not beyond a barrier."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag in tags:
                return at
            if self.open[at].tag in barriers:
                return None
        return None

    def handle_starttag(self, tag, attrs):
        if tag in RAW_TEXT_TAGS:
            self.raw += 1
            return
        if tag in CLOSES_P and (at := self._last({"p"})) is not None:
            self._close(at)
        if tag in ENDS_BEFORE and (at := self._last(*ENDS_BEFORE[tag])) is not None:
            self._close(at, alone=tag in INLINE_TAGS)
        given = {name: value or "" for name, value in reversed(attrs)}
        classes, element = set(given.get("class", "").split()), _Element(tag)
        for name, selector, attribute in self.schema.fields:
            if selector.matches(tag, classes):
                for row in [e.row for e in self.open if e.row is not None and name not in e.row]:
                    row[name] = given.get(attribute) if attribute else ""
                    if not attribute:
                        element.taken_by.append((row, name))
        if self.schema.base.matches(tag, classes):
            element.row = {}
            self.rows.append(element.row)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag in RAW_TEXT_TAGS:
            self.raw = max(0, self.raw - 1)
        elif (at := self._last({tag})) is not None:
            self._close(at, alone=tag in INLINE_TAGS)

    def handle_data(self, data):
        if not self.raw:
            for element in self.open:
                if element.taken_by:
                    element.text.append(data)

    def close(self):
        super().close()
        self._close(0)


def schema_rows(html: str | None, schema: PageSchema) -> list[tuple]:
    """``(position, *fields)`` of every element that matches the schema's base, in
    page order; a field without a matching element inside is null."""
    if html is None:
        return []
    reader = _SchemaReader(schema)
    reader.feed(html)
    reader.close()
    return [(at, *(row.get(f.name) for f in schema.fields)) for at, row in enumerate(reader.rows)]
