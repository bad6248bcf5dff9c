"""HTML as a tree of elements and texts, for pages that need not be well formed."""

from __future__ import annotations

import re
from html import unescape

#: elements without content
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: elements that don't break a line of text
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small"
                   " span strike strong sub sup time tt u var wbr".split())
#: a start tag on the left ends an open element on the right
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
#: an open element is not ended from inside one of these
FENCES = frozenset("table ul ol dl select body html article section main div nav aside footer header".split())
#: as in browsers, elements nested deeper than this become neighbours
DEEPEST = 150
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(>|\Z)|</?[a-zA-Z][^<]*\Z|[^<]+|<",
    re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class Node:
    """An element: ``key`` is its tag and its class, id and role without digits.
    A text has the key ``#`` and its characters in ``text``."""

    __slots__ = ("key", "tag", "children", "text")

    def __init__(self, key: str, tag: str, text: str = ""):
        self.key, self.tag, self.text = key, tag, text
        self.children: list[Node] = []


def parse_html(html: str) -> Node:
    """The tree of a page.  Scripts, styles and other hidden content are left
    out; an unfinished tag at the end is dropped."""
    root = Node("", "")
    stack = [root]
    parent = lambda: stack[min(len(stack), DEEPEST) - 1].children
    for m in _TOKEN.finditer(html):
        tag = m[3]
        if tag is None:
            token = m[0]
            if token[0] != "<" or token == "<":
                parent().append(Node("#", "#", unescape(token)))
            continue
        if not m[5]:
            continue
        tag = tag.lower()
        if m[2]:
            for at in range(len(stack) - 1, 0, -1):
                if stack[at].tag == tag:
                    del stack[at:]
                    break
            continue
        ends = CLOSES.get(tag) or (() if tag in INLINE else ("p",))
        for at in range(len(stack) - 1, 0, -1):
            if stack[at].tag in ends:
                del stack[at:]
                break
            if stack[at].tag in FENCES:
                break
        names = " ".join(x[1].strip("\"'") for x in _NAMES.findall(m[4])) if "=" in m[4] else ""
        node = Node(f"{tag} {re.sub('[0-9]+', '', names).lower()}".strip(), tag)
        parent().append(node)
        if tag not in VOID and not m[4].endswith("/"):
            stack.append(node)
    return root
