"""Main text of web pages through wrappers inferred per host.

A wrapper is a union-free regular expression over a host's pages: elements in
order, some optional, some repeated, with fixed text and text slots.  It starts
as one page.  Every further page is aligned with it: elements that only one side
has become optional, neighbours of the same kind become one repeated group, and
texts that differ become a slot.  Two wrappers are merged the same way, so tasks
infer wrappers of their own pages and only those are brought together.

The finished wrapper tells which texts a host repeats and where it puts its
articles.  Each page is then read along it, from the article regions it contains.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .html_trees import INLINE, Node, parse_html

#: elements and names of parts that aren't the article
ASIDE_TAGS = frozenset("head nav header footer aside form button select menu dialog object canvas audio video".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|header|masthead|footer|sidebar|aside|ads?|advert\w*|sponsor\w*|promo\w*"
    r"|banner|cookies?|consent|notices?|comments?|replies|respond|disqus|share|sharing|social|related|breadcrumbs?"
    r"|newsletter|subscribe|popup|modal|login|search|complementary|contentinfo)(?:$|[\s_-])")
MAIN = re.compile(r"^(?:article|main)\b|^\w+ (?:.*\s)?(?:main|article|articlebody|article-body|post-content"
                  r"|entry-content|article-content)(?:\s|$)")
#: names that tell how a part is laid out or filed, and not what it is
_ABOUT = re.compile(r"(?:^|(?<=\s))(?:with|without|has|no|category|tag|format|layout)-\S+")
_TITLE = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])")
FIXED_PAGES = 3
_HOSTS_HELD = 2_000

# A wrapper node is a list: key, pages seen, optional, repeated, characters, digest of a text that is the same
# wherever it occurs, children, and for such a text the different pages that have it: their checksums, or just
# FIXED_PAGES once there are so many.
KEY, PAGES, OPTIONAL, REPEATED, CHARS, TEXT, CHILDREN, DIFFERENT = range(8)


def _fold(children: list[list]) -> list[list]:
    """Turn neighbours of the same kind into one repeated group."""
    out: list[list] = []
    for node in children:
        if out and out[-1][KEY] == node[KEY]:
            pages = max(out[-1][PAGES], node[PAGES])
            out[-1] = merge(out[-1], node)
            out[-1][PAGES], out[-1][REPEATED] = pages, True
        else:
            out.append(node)
    return out


def _checksum(node: Node, before: int = 0) -> int:
    """The same for copies of a page, whatever their side parts are."""
    for child in node.children:
        if child.key == "#":
            before = crc32(child.text.strip().encode("utf-8", "replace"), before)
        elif not _aside(child.key, False):
            before = _checksum(child, before)
    return before


def page_wrapper(node: Node, page: int | None = None) -> list:
    """The wrapper that fits one page."""
    page = _checksum(node) if page is None else page
    text = " ".join(node.text.split())
    inner = [page_wrapper(c, page) for c in node.children if c.key != "#" or c.text.strip()]
    same = sha256(text.encode("utf-8", "replace")).hexdigest()[:16] if text else None
    return [node.key, 1, False, False, len(text), same, _fold(inner), [page] if text else []]


def _different(a: list[int] | int, b: list[int] | int) -> list[int] | int:
    if a == FIXED_PAGES or b == FIXED_PAGES:
        return FIXED_PAGES
    both = sorted({*a, *b})
    return both if len(both) < FIXED_PAGES else FIXED_PAGES


def _align(a: list[list], b: list[list]) -> list[tuple[int | None, int | None]]:
    """Pair the children of two nodes by their longest common subsequence."""
    if [x[KEY] for x in a] == [x[KEY] for x in b]:
        return [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = (best[i + 1][j + 1] + 1 if a[i][KEY] == b[j][KEY] else max(best[i + 1][j], best[i][j + 1]))
    pairs, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][KEY] == b[j][KEY]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
            pairs.append((i, None))
            i += 1
        else:
            pairs.append((None, j))
            j += 1
    return pairs


def merge(a: list, b: list) -> list:
    """The wrapper that fits whatever ``a`` or ``b`` fits."""
    children = []
    for i, j in _align(a[CHILDREN], b[CHILDREN]):
        if i is not None and j is not None:
            children.append(merge(a[CHILDREN][i], b[CHILDREN][j]))
        else:
            one = list(a[CHILDREN][i] if j is None else b[CHILDREN][j])
            one[OPTIONAL] = True
            children.append(one)
    same = a[TEXT] is not None and a[TEXT] == b[TEXT]
    return [a[KEY], a[PAGES] + b[PAGES], a[OPTIONAL] or b[OPTIONAL], a[REPEATED] or b[REPEATED], a[CHARS] + b[CHARS],
            a[TEXT] if same else None, _fold(children), _different(a[DIFFERENT], b[DIFFERENT]) if same else []]


@lru_cache(maxsize=10_000)
def _aside(key: str, within: bool) -> bool:
    """Whether an element is no part of an article by its tag or names; ``within``
    one, a header holds its title."""
    tag, _, names = key.partition(" ")
    if tag in ("html", "body") or within and tag == "header":
        return False
    names = _ABOUT.sub("", names)
    if tag in ("article", "main"):  # only what a name begins with says what it is
        return any(found.start() == 0 for name in names.split() for found in [ASIDE_NAMES.search(name)] if found)
    if within:
        names = _TITLE.sub(" ", names)
    return tag in ASIDE_TAGS or bool(names and ASIDE_NAMES.search(names))


def _fixed(node: list) -> bool:
    """True for a text that the host repeats (see :func:`_mark_fixed`)."""
    return node[DIFFERENT] is True


def _mark_fixed(node: list, pages: int) -> None:
    """Mark the texts that are the same on more than half of a host's pages.  Copies
    of a page count as one; on a host with fewer than ``FIXED_PAGES`` different pages
    no text is marked."""
    node[DIFFERENT] = node[DIFFERENT] == FIXED_PAGES and 2 * node[PAGES] > pages
    for child in node[CHILDREN]:
        _mark_fixed(child, pages)


def _chars(node: list) -> int:
    """Characters in the slots below a node, without links and side parts."""
    if node[KEY] == "#":
        return 0 if _fixed(node) else node[CHARS]
    if _aside(node[KEY], False) or node[KEY].split(" ")[0] == "a":
        return 0
    return sum(map(_chars, node[CHILDREN]))


def text_path(wrapper: list) -> list[list]:
    """The way from the root to the smallest element with nine tenths of a host's text."""
    path, total = [wrapper], _chars(wrapper)
    while total:
        inner = max(path[-1][CHILDREN], key=_chars, default=None)
        if inner is None or inner[KEY] == "#" or inner[KEY].split(" ")[0] in INLINE | {"p"} or _chars(inner) < 0.9 * total:
            break
        path.append(inner)
    return path


class Host:
    """A host's wrapper, with what is derived from it once."""

    def __init__(self, wrapper: list):
        _mark_fixed(wrapper, wrapper[PAGES])
        self.wrapper, self.path = wrapper, text_path(wrapper)
        self._usual: dict[int, float] = {}

    def usual(self, place: list | None) -> float:
        """Characters that pages with this part have in it on average."""
        if place is None:
            return 0.0
        if id(place) not in self._usual:
            self._usual[id(place)] = _chars(place) / place[PAGES]
        return self._usual[id(place)]


class _Aligned:
    """A page laid along its host's wrapper: the ``place`` of every node there, and
    the ``chars`` below it, without links, side parts and texts that the host repeats."""

    def __init__(self, page: Node, wrapper: list):
        self.place: dict[int, list | None] = {}
        self.chars: dict[int, int] = {}
        self._lay(page, wrapper)

    def _lay(self, node: Node, place: list | None) -> None:
        self.place[id(node)] = place
        at = total = 0
        for child in node.children:
            slot = None
            if place is not None:  # the next group of this kind, or an earlier one that repeats
                groups = place[CHILDREN]
                slot = next((k for k in (*range(at, len(groups)), *range(at)) if groups[k][KEY] == child.key), None)
                at, slot = (at, None) if slot is None else (slot, groups[slot])
            if child.key == "#":
                self.place[id(child)] = slot
                total += 0 if self.fixed(child) else len(child.text.strip())
            else:
                self._lay(child, slot)
                total += 0 if child.tag == "a" or _aside(child.key, False) else self.chars[id(child)]
        self.chars[id(node)] = total

    def fixed(self, text: Node) -> bool:
        slot = self.place[id(text)]
        return slot is not None and _fixed(slot)

    def sum(self, nodes: list[Node]) -> int:
        return sum(self.chars[id(n)] for n in nodes)


def _marked(node: Node, page: _Aligned) -> tuple[list[Node], list[Node]]:
    """The elements of a page that say they are its article, and those that say so
    inside a part that looks like none.  Inner ones stand for an outer one if they
    hold over half of its text."""
    sure, doubtful = [], []
    for child in node.children:
        if child.key != "#" and child.tag not in ASIDE_TAGS:
            inner = _marked(child, page)
            sure += inner[0]
            doubtful += inner[1]
    if _aside(node.key, False):
        return [], [] if node.tag in ("article", "main") else sure + doubtful
    if MAIN.search(node.key) and 2 * page.sum(sure) <= page.chars[id(node)]:
        return [node], []
    return sure, doubtful


def _main_elements(root: Node, page: _Aligned, host: Host) -> tuple[list[Node], bool]:
    """The elements with the main text of a page, and whether they are marked."""
    kinds: dict[int, list[Node]] = {}
    sure, doubtful = _marked(root, page)
    for node in sure or doubtful:
        kinds.setdefault(id(page.place[id(node)]), []).append(node)
    if kinds:  # a kind with under half the text of another is a teaser
        size = {k: max(page.sum(nodes), host.usual(page.place[id(nodes[0])])) for k, nodes in kinds.items()}
        return [n for k, nodes in kinds.items() if 2 * size[k] >= max(size.values()) for n in nodes], True
    found = [root]
    for step in host.path[1:]:  # as far as this page has its text there too
        inner = [c for n in found for c in n.children if page.place[id(c)] is step]
        if not inner or 2 * page.sum(inner) < page.sum(found):
            break
        found = inner
    return found, False


def main_text(root: Node, host: Host) -> str:
    """Read a page along its host's wrapper; blocks are joined by two newlines.

    Text that all pages share is left out before and after the page's own, unless
    the page marks its article.  Between blocks of its own it belongs to the
    article, such as a subheading that every article has.
    """
    page = _Aligned(root, host.wrapper)
    elements, marked = _main_elements(root, page, host)
    regions = set(map(id, elements))
    around: set[int] = set()  # elements that hold a region

    def find(node: Node) -> bool:
        if any([find(child) for child in node.children]) or id(node) in regions:
            around.add(id(node))
        return id(node) in around

    find(root)
    blocks: list[list[str]] = [[]]
    own: set[int] = set()  # blocks with text of this page

    def walk(node: Node, inside: bool) -> None:
        inside = inside or id(node) in regions
        for child in node.children:
            if child.key == "#":
                if inside:
                    blocks[-1].append(child.text)
                    if child.text.strip() and (marked or not page.fixed(child)):
                        own.add(len(blocks) - 1)
                continue
            if id(child) not in around and _aside(child.key, inside):
                if child.tag not in INLINE:
                    blocks.append([])
                continue
            if child.tag in INLINE:
                if child.tag == "br":
                    blocks[-1].append(" ")
                walk(child, inside)
            else:
                blocks.append([])
                walk(child, inside)
                blocks.append([])

    walk(root, False)
    kept = range(min(own), max(own) + 1) if own else ()
    return "\n\n".join(t for t in (" ".join("".join(blocks[i]).split()) for i in kept) if t)


def _infer(batches):
    held: dict[str, list] = {}

    def flush():
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()),
                                           pa.array([json.dumps(w) for w in held.values()], pa.string())],
                                          names=["host", "wrapper"])

    for batch in batches:
        for host, html in zip(batch.column("host"), batch.column("html")):
            own = page_wrapper(parse_html(html.as_py()))
            host = host.as_py()
            held[host] = merge(held[host], own) if host in held else own
            if len(held) > _HOSTS_HELD:
                yield flush()
                held.clear()
    if held:
        yield flush()


def _merge_rows(batches):
    held: dict[str, list] = {}
    for batch in batches:
        for host, text in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist()):
            own = json.loads(text)
            held[host] = merge(held[host], own) if host in held else own
    yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()),
                                      pa.array([json.dumps(w) for w in held.values()], pa.string())],
                                     names=["host", "wrapper"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` of every host, from all its pages (``host``, ``html``).

    Tasks send one wrapper per host they meet.  A host met by many tasks is
    merged in two steps, so no task gets more than a share of its wrappers.
    """
    parts = pages.where("html is not null").mapInArrow(_infer, "host string, wrapper string")
    some = parts.repartition("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).mapInArrow(_merge_rows, parts.schema)
    return some.repartition("host").mapInArrow(_merge_rows, parts.schema)


def _extract(batches):
    known: dict[str, Host] = {}
    for batch in batches:
        texts = []
        for html, wrapper in zip(batch.column("html"), batch.column("wrapper")):
            html, wrapper = html.as_py(), wrapper.as_py()
            if not html or not wrapper:
                texts.append("")
                continue
            if wrapper not in known:
                if len(known) > _HOSTS_HELD:
                    known.clear()
                known[wrapper] = Host(json.loads(wrapper))
            texts.append(main_text(parse_html(html), known[wrapper]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``,
    ``url``, ``html``).

    Pages without a URL share one wrapper.  A null or empty page has an empty text.
    Repeated rows each get their row and count as one page.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"), host.alias("host"))
    wrappers = materialize(infer_wrappers(rows.select("host", "html")), "page-wrappers")
    return (rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))
