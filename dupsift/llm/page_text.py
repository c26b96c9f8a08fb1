"""Main text of web pages by tree scoring.

A page is read into a tree. Every paragraph passes points for its length and
its commas to the elements around it, the nearest most; an element's points
shrink with the share of its text that is links. The best element holds the
article. Its siblings are kept too when they score well enough themselves or
read like running text.

Scripts, styles, forms, menus, headers, footers, sidebars and elements whose
class or id names an advert, a notice, a menu or reader comments are left out
before scoring.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dupsift.llm.expressions import without

# Element names as HTML defines them.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody"
    " td tfoot th thead tr ul".split()
)
# A start tag of the first kind ends an open element of the second.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
KEEPS_ITEMS = frozenset("ul ol dl table menu".split())
DROPPED = frozenset(
    "nav header footer aside form script style noscript template head select button textarea iframe svg object"
    " dialog menu canvas audio video".split()
)
# A class or id names furniture when each of its words does, or says only where or how the furniture is.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo"
    " promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)
PLACES = frozenset(
    "area article articles bar block bottom box button buttons container content form global icons inner items left link"
    " links list main mobile page posts primary right secondary section signup site slot stories sub top wrap wrapper".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu form".split())

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)(?:>|\Z)|</?[a-zA-Z][^>]*\Z", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
MIN_PARAGRAPH = 25
# Of the best element's score: what a sibling needs to be kept, and what text further off needs to belong to the article.
SIBLING_SHARE = 0.2
RIVAL_SHARE = 0.5
RUNNING_TEXT = frozenset("p h1 h2 h3 h4 blockquote pre ul ol dl table figure".split())


@dataclass(eq=False)
class Element:
    name: str
    parent: Element | None = None
    dropped: bool = False
    linked: bool = False
    children: list[Element | str] = field(default_factory=list)
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    commas: int = 0
    # The highest score in this element or any inside it.
    peak: float = 0.0


def _tidy(text: str) -> str:
    return " ".join(text.split())


def _is_unwanted(name: str, attributes: str) -> bool:
    if name in DROPPED:
        return True
    if name in ("body", "html", "article", "main") or not attributes.strip():
        return False
    found: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(attributes):
        found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    if "hidden" in found or found.get("aria-hidden") == "true" or found.get("role", "").lower() in ROLES:
        return True
    return any(_names_furniture(n) for key in ("class", "id") for n in found.get(key, "").split())


def _names_furniture(name: str) -> bool:
    words = {w.lower() for w in _NAME_WORD.findall(name)}
    return not words.isdisjoint(FURNITURE) and words <= FURNITURE | PLACES


def parse(html: str) -> Element:
    """The page as a tree. Missing end tags are made up for as browsers do; unfinished markup ends with the page."""
    root = here = Element("html")
    at, end = 0, len(html)
    while at < end:
        tag = _TAG.search(html, at)
        stop = tag.start() if tag else end
        if stop > at and not here.dropped:
            here.children.append(unescape(text) if "&" in (text := html[at:stop]) else text)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            above = here
            while above is not root and above.name != name:
                # An inline end tag does not reach out of its block.
                above = root if above.name in BLOCKS and name not in BLOCKS else above.parent
            if above is not root:
                here = above.parent
            continue
        if name in BLOCKS:
            above = here
            while above.name not in BLOCKS:
                above = above.parent
            if above.name == "p":
                here = above.parent
        if name in CLOSES:
            above = here
            while above is not root and above.name not in KEEPS_ITEMS:
                if above.name in CLOSES[name]:
                    here = above.parent
                above = above.parent
        child = Element(name, here, here.dropped or _is_unwanted(name, tag[3]), here.linked or name == "a")
        if not child.dropped or name not in VOID:
            here.children.append(child)
        if name in RAW:
            close = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else end
        elif name not in VOID:
            here = child
    return root


def _walk(root: Element) -> Iterator[tuple[Element, bool]]:
    """Every kept element twice: before and after what it holds."""
    stack = [(root, False)]
    while stack:
        element, done = stack.pop()
        yield element, done
        if not done:
            stack.append((element, True))
            stack.extend((c, False) for c in reversed(element.children) if isinstance(c, Element) and not c.dropped)


def _score(root: Element) -> None:
    for element, done in _walk(root):
        if not done:
            continue
        own = "".join([c for c in element.children if isinstance(c, str)])
        length = len(_tidy(own))
        element.chars += length
        element.link_chars += length if element.linked else 0
        element.commas += own.count(",")
        if element.name in BLOCKS:
            text = element.chars - sum(c.chars for c in element.children if isinstance(c, Element) and c.name in BLOCKS and not c.dropped)
            if text >= MIN_PARAGRAPH and element.parent is not None:
                points, above, share = 1 + element.commas + min(text / 100, 3.0), element.parent, 1.0
                while above is not None and share > 0.1:
                    if above.name in BLOCKS:
                        above.points += points * share
                        share /= 2
                    above = above.parent
        elif element.parent is not None:
            element.parent.commas += element.commas
        if element.parent is not None:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars


def _density(element: Element) -> float:
    return element.link_chars / element.chars if element.chars else 0.0


def _blocks(top: Element) -> list[str]:
    """The text of each block in page order; white space inside a block is one space."""
    blocks: list[list[str]] = [[]]
    stack: list[Element | str | None] = [top]
    while stack:
        item = stack.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif not item.dropped:
            if item.name == "br":
                blocks[-1].append(" ")
                continue
            edge = [None] if item.name in BLOCKS else []
            stack.extend([*edge, *reversed(item.children), *edge])
    return [t for b in blocks if b and (t := _tidy("".join(b)))]


def main_text(html: str | None) -> str:
    """The article of a page as lines, one per block; empty when the page has no text outside its furniture."""
    root = parse(html or "")
    _score(root)
    best, top = root, 0.0
    for element, done in _walk(root):
        if done:
            score = element.points * (1 - _density(element))
            inside = [c.peak for c in element.children if isinstance(c, Element)]
            element.peak = max([score, *inside])
            if score > top:
                best, top = element, score
    # Markup that names the article says where it ends.
    around = best
    while around is not None and around.name != "article":
        around = around.parent
    best = around or best
    if best.parent is None or best.name == "article":
        return "\n".join(_blocks(best))
    # An article laid out in rows or columns has several such elements: go up to what holds them all.
    holder, path, below = best.parent, {best}, best
    while below.parent is not None:
        if any(c.peak >= RIVAL_SHARE * top for c in below.parent.children if isinstance(c, Element) and c is not below):
            holder = below.parent
        below = below.parent
        path.add(below)
    parts: list[str] = []
    for child in holder.children:
        if child in path:
            parts += _blocks(child)
        elif isinstance(child, Element) and not child.dropped and child.name in BLOCKS:
            reads = child.name in RUNNING_TEXT and _density(child) < 0.25
            if reads or child.peak >= SIBLING_SHARE * top:
                parts += _blocks(child)
    return "\n".join(parts)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``text`` and ``n_chars`` (its code points).

    Null, empty and text-free pages give an empty text. Input columns named
    ``text`` or ``n_chars`` are replaced. Each row is handled alone, so
    repeated rows give repeated results.
    """
    others = without(pages, html_col, "text", "n_chars").columns
    rows = pages.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{html_col}`").alias("text"))
    schema = StructType([*rows.schema, StructField("n_chars", LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(batch.num_columns - 1)]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    return rows.mapInArrow(extract, schema)
