"""Main text of web pages: the contiguous stretch of a page with the highest score.

A page is a row of words and tags.  Words score by the element that holds them and tags score
negative; the weights are log odds from pages whose authors marked their content with an ``article``
or ``main`` element.  One linear scan finds the stretch with the largest sum.  Elements that never
hold content (menus, forms, comments and the like) are cut out of the stretch.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.storage import read_table
from eventlearn.llm.words import small_batches

#: Labelled pages that the weights are fitted on, at most.
LABELLED_PAGES = 2_000

#: Quotes hold a value only right after an equals sign: elsewhere they are plain characters.
_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(script|style|template|noscript|textarea|title|svg|iframe|select)\b{_ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)
      | <(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)
      | <[!?][^>]*(?:>|\Z)""", re.X | re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without content, and names in class, id or role that say the same.
_NEVER = {"head", "nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
_HINTS = ("ads?|advert|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|nav|navigation|"
          "newsletter|notice|popup|promo|promoted|related|share|sharing|sidebar|signup|social|sponsor|sponsored|"
          "subscribe|widgets?")
#: A hint is a whole name, or has only such words around it: "has-sidebar" and "category-social" say nothing.
_HINTED = re.compile(rf"(?:(?:site|page|main|primary|secondary|top|bottom|left|right|post|entry)[_-]*)*(?:{_HINTS})"
                     rf"(?:[_-]*(?:{_HINTS}|area|articles|bar|block|body|box|buttons?|container|form|icons?|inner|items?|"
                     r"links?|lists?|posts|section|slot|thread|unit|wrap|wrapper|\d+))*")
#: Heads of pages; inside marked content such names hold its title.
_HEAD = re.compile(r"(?:(?:site|top|global)[_-]*)?header|masthead")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
           "sup", "time", "tt", "u", "var", "wbr"}
_CONTENT = {"article", "main"}
LAYOUT = pa.schema([("kind", pa.string()), ("name", pa.string()), ("content", pa.bool_()), ("n", pa.int64())])


@dataclass(slots=True)
class _Element:
    name: str
    holder: str  # the closest element that isn't inline
    parent: _Element | None
    content: bool
    cut: bool
    hinted: bool
    comments: bool
    holds_content: bool = False


def page_parts(html: str) -> Iterator[tuple[str, str, bool, bool, str]]:
    """Texts and tags in page order: kind, element or tag, in marked content, in a cut element, text.

    A hint never cuts marked content, nor an element that holds some.  Comments are often marked as articles
    too, so they stay cut if they follow other marked content.
    """
    page = _Element("", "body", None, False, False, False, False)
    open_tags, open_names, elements, parts = [page], Counter(), [], []
    at, marked = 0, False

    def close(first: int) -> None:
        open_names.subtract(x.name for x in open_tags[first:])
        del open_tags[first:]

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            parts.append(("text", open_tags[-1].holder, open_tags[-1], html[at:m.start()]))
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if m[2]:
            parts.append(("tag", name, open_tags[-1], ""))
            if open_names[name] > 0:
                close(next(i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i].name == name))
        elif name not in _VOID and not m[4].endswith("/"):
            if name in ("p", "li", "tr", "td", "dt", "dd", "option"):  # these end a sibling that was left open
                for i in range(len(open_tags) - 1, 0, -1):
                    if open_tags[i].name == name:
                        close(i)
                        break
                    if open_tags[i].name not in _INLINE:
                        break
            parent = open_tags[-1]
            hints = [w for x in _NAMES.findall(m[4]) for w in "".join(x).lower().split()
                     if _HINTED.fullmatch(w) or (not parent.content and _HEAD.fullmatch(w))]
            # page headers are menus, but an article's own header holds its title
            never = name in _NEVER and not (name == "header" and parent.content)
            element = _Element(name, parent.holder if name in _INLINE else name, parent,
                               parent.content or name in _CONTENT, never, bool(hints) and name != "body",
                               parent.comments or any("comment" in w or "disqus" in w for w in hints))
            open_tags.append(element)
            open_names[name] += 1
            elements.append(element)
            if name in _CONTENT and not (marked and element.comments):
                marked, x = True, element
                while x and not x.holds_content:
                    x.holds_content, x = True, x.parent
            parts.append(("tag", name, element, ""))
        else:
            parts.append(("tag", name, open_tags[-1], ""))
    if at < len(html):
        parts.append(("text", open_tags[-1].holder, open_tags[-1], html[at:]))
    for x in elements:  # parents come first
        x.cut = x.cut or (x.hinted and not x.holds_content) or x.parent.cut
    for kind, name, x, text in parts:
        yield kind, name, x.content, x.cut, text


def layout_counts(html: str) -> Counter:
    """Words by element and tags by name, in marked content and outside it.

    What is cut anyway doesn't count: it would make ``div`` and ``li`` look like adverts and menus.
    """
    counts = Counter()
    for kind, name, content, cut, text in page_parts(html):
        if not cut:
            counts[kind, name, content] += len(text.split()) if kind == "text" else 1
    return counts


def fit_weights(counts: dict[tuple[str, str, bool], int]) -> dict[tuple[str, str], float]:
    """Log odds that a word of an element, or a tag, is content; from ``layout_counts`` of pages with marked content.

    Words never seen in an element count as content, 1 each; tags cost at least a tenth of a word.
    """
    odds = {(kind, name): math.log((counts.get((kind, name, True), 0) + 1) / (counts.get((kind, name, False), 0) + 1))
            for kind, name, _ in counts}
    return {(kind, name): min(2.0, max(-2.0, x)) if kind == "text" else min(-0.1, max(-2.0, x))
            for (kind, name), x in odds.items()}


def extract(html: str | None, weights: dict[tuple[str, str], float]) -> str:
    """The text of the best stretch: white space in a block is one space, blocks are joined by a line feed."""
    parts = list(page_parts(html or ""))
    best = total = 0.0
    start, span = 0, (0, 0)
    for i, (kind, name, _, cut, text) in enumerate(parts):
        if kind == "tag":
            total += weights.get((kind, name), -0.1)
        elif words := len(text.split()):
            total += -1.0 if cut else words * weights.get((kind, name), 1.0)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, span = total, (start, i + 1)
    blocks, open_block = [], []
    for kind, name, _, cut, text in parts[span[0]: span[1]]:
        if kind == "text" and not cut:
            open_block.append(text)
        elif kind == "tag" and name == "br":
            open_block.append(" ")
        elif kind == "tag" and name not in _INLINE:
            blocks.append(open_block)
            open_block = []
    lines = (" ".join(unescape("".join(b)).split()) for b in [*blocks, open_block])
    return "\n".join(line for line in lines if line)


def main_texts(pages: DataFrame) -> DataFrame:
    """Add ``text`` to ``pages`` (``html``); a null or empty page has an empty text.

    Without any page that marks its content, every word counts 1 and every tag a tenth less than nothing.
    """
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select(F.xxhash64("html").alias("hash"), "html")
    # only hashes are ranked; pages follow once it is known which ones
    last = marked.select("hash").distinct().orderBy("hash").limit(LABELLED_PAGES).agg(F.max("hash")).first()[0]
    labelled = marked.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).select("html")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts = sum((layout_counts(h) for h in batch.column("html").to_pylist()), Counter())
            yield pa.RecordBatch.from_pylist([{"kind": k, "name": n, "content": c, "n": x}
                                              for (k, n, c), x in counts.items()], LAYOUT)

    totals = labelled.mapInArrow(counted, "kind string, name string, content boolean, n long").groupBy(
        "kind", "name", "content").agg(F.sum("n").alias("n"))
    weights = fit_weights({(r["kind"], r["name"], r["content"]): r["n"] for r in totals.collect()})

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [extract(h, weights) for h in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
                                  ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
