"""Main text of web pages: the stretch of a page in which words outweigh tags the most.

A page is a sequence of words and tags. Words score one; tags score down to
minus one if they mostly stand outside the main text of labelled pages. Text in
the elements of ASIDE, and under classes and ids of such a name, is left out and
counts against a stretch. Other classes that labelled pages have only outside their
main text lower the score of their words, but leave out nothing. One scan finds
the successive items with the largest total. Pages that mark their main text with
an article element serve as labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different pages the weights are learned from, at most.
LABELLED_PAGES = 2000
#: Elements, classes and ids that are never main text, whatever the labelled pages hold.
ASIDE = frozenset("head title nav menu header footer aside form button select option dialog ad ads advert advertisement banner cookie cookies notice consent sidebar comment comments respond newsletter promo popup breadcrumb breadcrumbs share social related svg template noscript object iframe".split())
#: Elements that do not end a word or a block.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that say nothing about their content once they have a class or an id.
PLAIN = frozenset(["div", "section", "span", "p"])
#: Elements without content, which are never closed.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# A quote opens a value only after an equals sign. Whatever is left open ends with the page, so no search starts twice.
_ITEM = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

Names = tuple[str, ...]


def _names(element: str, attributes: str) -> Names:
    """What tells the kind of an element: its own name, and its classes and ids after a dot."""
    if not attributes or element in ("html", "body"):  # their classes speak of the whole page
        return (element,)
    own = tuple("." + name for name in " ".join(filter(None, (x for m in _NAMES.findall(attributes) for x in m))).lower().split())
    return own if own and element in PLAIN else (element, *own)


def _items(page: str) -> Iterator[tuple[str, str, Names, list[Names]]]:
    """(text, element, opened, closed) for each tag: the text before it, and the names of the elements that it opens and closes.

    After the last tag comes the rest with an empty element, which closes all that is still open.
    """
    at, stack, depth = 0, [], Counter()
    for tag in _ITEM.finditer(page):
        element, opened, closed = (tag[3] or "").lower(), (), []
        if not element or element in VOID:
            pass
        elif not tag[2]:
            if not (element == "svg" and tag[4].endswith("/")):
                opened = _names(element, tag[4])
                stack.append((element, opened))
                depth[element] += 1
        elif depth[element]:
            last = ""
            while last != element:
                last, names = stack.pop()
                depth[last] -= 1
                closed.append(names)
        yield page[at : tag.start()], element or "wbr", opened, closed
        at = tag.end()
    yield page[at:], "", (), [names for _, names in reversed(stack)]


def _places(page: str) -> set[tuple[str, bool]]:
    """(name, whether inside an article) of the page's elements; those that hold an article are neither inside nor outside."""
    found, stack, depth, articles = set(), [], 0, 0
    for _, _, opened, closed in _items(page):
        for names in closed:
            before, inside = stack.pop()
            depth -= names[0] == "article"
            if inside or before == articles:
                found.update((name, inside) for name in names)
        if opened:
            depth += opened[0] == "article"
            articles += opened[0] == "article"
            stack.append((articles, depth > 0))
    return found


def _learn(pages: DataFrame) -> dict[str, float]:
    """For each name on how many more labelled pages it stands inside the article than outside, as log odds.

    The labelled pages are those with the smallest hashes; copies of one page all count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Counter(place for batch in batches for page in batch.column(0).to_pylist() for place in _places(page))
        names = sorted({name for name, _ in places})
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([places[name, inside] for name in names], pa.int64()) for inside in (True, False))], ["name", "inside", "outside"])

    labelled = pages.where(F.lower("html").contains("<article")).select("html", F.xxhash64("html").alias("key"))
    last = labelled.select("key").distinct().orderBy("key").limit(LABELLED_PAGES).agg(F.max("key")).first()[0]
    if last is None:
        return {}
    totals = labelled.where(F.col("key") <= last).select("html").mapInArrow(count, "name string, inside long, outside long").groupBy("name").agg(F.sum("inside"), F.sum("outside"))
    return {name: log((inside + 1) / (outside + 1)) for name, inside, outside in totals.collect()}


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """(low, high) of the successive scores with the largest total; empty if none is above zero."""
    best, low, high, total, start = 0.0, 0, 0, 0.0, 0
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best or (total == best and best and start == low):
            best, low, high = total, start, at + 1
    return low, high


def main_text(page: str, weights: dict[str, float]) -> str:
    """The words of the best stretch, with references decoded and one space between words and blocks."""
    pieces, scores = [], []
    aside = doubtful = article = 0  # how many of the open elements are so

    def kinds(names: Names) -> tuple[bool, bool, bool]:
        return any(n.removeprefix(".") in ASIDE for n in names), any(n[0] == "." and weights.get(n, 0.0) < 0 for n in names), names[0] == "article"

    for text, element, opened, closed in _items(page):
        pieces += [("" if aside else text), ("" if element in INLINE else " ")]
        words = len(text.split())
        free = element in ("html", "body", "") or article
        scores += [-words if aside or (doubtful and not article) else words, 0.0 if free else max(-1.0, min(0.0, weights.get(element, 0.0)))]
        for names, change in [(opened, 1)] * bool(opened) + [(names, -1) for names in closed]:
            a, b, c = kinds(names)
            aside, doubtful, article = aside + change * a, doubtful + change * b, article + change * c
    low, high = best_stretch(scores)
    # A block is taken whole: links in it may have cost its first or last words.
    in_block = lambda at: 0 < at < len(pieces) and not pieces[at if at % 2 else at - 1]
    while in_block(low):
        low -= 1
    while in_block(high):
        high += 1
    return " ".join(html.unescape("".join(pieces[low:high])).split())


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of pages (page_id, url, html).

    Null and wordless pages have an empty text. Tags left open, pages cut off
    and repeated rows are fine. Without labelled pages, ASIDE alone tells what is no
    main text.
    """
    weights = pages.sparkSession.sparkContext.broadcast(_learn(pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, weights.value) if page else "" for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {page_id}, url string, text string, n_chars long")
