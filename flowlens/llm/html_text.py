"""The main text of web pages, as the best-scoring run of their blocks.

A page is a row of tokens: words and tags. A word counts for the article when
words in its kind of element usually do, and so does a tag; weights are the
log-odds measured on labelled pages, where words in running text come out
positive and the tags and words of menus and notices negative. The article is
the contiguous run of blocks with the highest sum, found in one pass. Elements
that never belong to an article are dropped wherever they stand.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.texts import map_batches, whole_text

#: Labelled pages that weights are measured on at most: those with the smallest hash of their address.
LABELLED_PAGES = 2_000

#: Elements whose text is never read as markup.
RAW = "script style textarea title noscript iframe template".split()
#: Elements that are never part of an article.
DROPPED = {*RAW, *"head nav footer aside form button select svg canvas audio video object menu dialog".split()}
_MARK = (
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|disqus|footer|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promoted|related"
    r"|replies|search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)"
)
_PART = (
    r"(?:area|articles|bar|bottom|box|buttons?|container|form|global|header|icons?|inner|left|links|list|main|overlay"
    r"|page|posts|primary|right|secondary|signup|site|slot|thread|top|unit|wrap|wrapper)"
)
#: Whole names (a class, id or role) of notices, adverts, menus and comments. One word of a name says
#: little: "share-buttons" is no text, "share-price" is.
MARKS = re.compile(rf"(?:{_PART}[_-]+)*{_MARK}(?:[_-]+(?:{_MARK}|{_PART}))*", re.I)
#: Ids are also targets of links to parts of a text, so they count on these elements only, and not in an article.
BOXES = {"div", "ul", "ol", "table"}
#: Ids of the comments of readers, which often stand in the article.
COMMENTS = re.compile(r"(?:comments|disqus)(?:[_-](?:area|container|list|thread|wrapper))?", re.I)
#: Elements that stand within a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)"
    rf"|<(?P<raw>{'|'.join(RAW)})\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|$)""",
    re.I | re.S,
)
_MARKED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:$|[\s=/])|display\s*:\s*none""", re.I)


def _marked(name: str, rest: str, around: list[tuple[str, bool]]) -> bool:
    """Whether an element's class, role or id says that it is a notice, advert, menu or comment."""
    names = {kind.lower(): value.strip("\"'").split() for kind, value in _MARKED.findall(rest)}
    if any(MARKS.fullmatch(n) for kind in ("class", "role") for n in names.get(kind, ())):
        return True
    found = " ".join(names.get("id", ()))
    if COMMENTS.fullmatch(found):
        return name == "section" or name in BOXES
    if name not in BOXES or not MARKS.fullmatch(found):
        return False
    return "section" not in names.get("class", ()) and not any(n in ("article", "main") for n, _ in around)


def blocks(page: str) -> Iterator[tuple[str, str, bool]]:
    """(text, element, in an article element) of each block outside the dropped elements, in page order.

    Text is decoded, and white space is one space. An element that is never
    closed ends with the one around it, and a paragraph with the next one.
    """
    stack: list[tuple[str, bool]] = []
    text: list[str] = []
    at = 0

    def finished() -> Iterator[tuple[str, str, bool]]:
        if words := " ".join(html.unescape("".join(text)).split()):
            around = [name for name, _ in stack]
            element = next((n for n in reversed(around) if n not in INLINE), "body")
            yield words, element, "article" in around or "main" in around
        text.clear()

    for token in _TOKEN.finditer(page):
        dropped = bool(stack) and stack[-1][1]
        if not dropped:
            text.append(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            yield from finished()
        if token["close"]:
            if any(name == n for n, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in VOID and not token["rest"].endswith("/"):
            if name not in INLINE:
                while stack and (stack[-1][0] in INLINE or stack[-1][0] == "p"):
                    stack.pop()
                if name in ("li", "tr", "td", "th", "dt", "dd", "option") and stack and stack[-1][0] == name:
                    stack.pop()
                dropped = bool(stack) and stack[-1][1]
            drop = dropped or name in DROPPED or _marked(name, token["rest"], stack) or bool(_HIDDEN.search(token["rest"]))
            # A page's own body or article may carry such a mark for its layout.
            stack.append((name, drop and (dropped or name not in ("html", "body", "article", "main"))))
    if not (stack and stack[-1][1]):
        text.append(page[at:])
    yield from finished()


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the run with the highest sum of word and tag weights, joined by one space."""
    found = list(blocks(page))
    best, best_run, total, first = 0.0, (0, 0), 0.0, 0
    for k, (text, element, _) in enumerate(found):
        if total <= 0:
            total, first = 0.0, k
        total += (text.count(" ") + 1) * weights.get(element, weights["word"]) + weights.get(f"<{element}>", 0.0)
        if total > best:
            best, best_run = total, (first, k + 1)
    return " ".join(text for text, _, _ in found[slice(*best_run)])


def fit_weights(pages: DataFrame, rows: int = LABELLED_PAGES) -> dict[str, float]:
    """Weights of words by their element, from at most ``rows`` different labelled pages.

    Pages that mark their article with an ``article`` or ``main`` element are
    the labelled ones: what stands in it is article, all else is not. A weight
    is the log-odds of a word in such an element to be article, between -4 and
    4; ``<element>`` is that of the tag itself, never above 0. There is one
    weight for each name of an element in the sample, whose size is fixed.
    """

    def count(batch: pa.RecordBatch) -> pa.Table | None:
        out = []
        for key, page in zip(batch["key"].to_pylist(), batch["html"].to_pylist(), strict=True):
            found = list(blocks(page.decode("utf-8", "replace")))
            if not any(inside for _, _, inside in found):
                continue
            sums: dict[str, list[int]] = {}
            for text, element, inside in found:
                row = sums.setdefault(element, [0, 0, 0, 0])
                row[not inside] += text.count(" ") + 1
                row[2 + (not inside)] += 1
            out += [dict(zip(names, (key, element, *row), strict=True)) for element, row in sums.items()]
        return pa.Table.from_pylist(out, schema) if out else None

    totals = ["good", "bad", "good_tags", "bad_tags"]
    names = ["key", "element", *totals]
    schema = pa.schema([(n, pa.string() if n == "element" else pa.int64()) for n in names])
    columns = "key long, element string, good long, bad long, good_tags long, bad_tags long"
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    labelled = labelled.select(F.xxhash64("url", "html").alias("key"), whole_text("html").alias("html"))
    # Only hashes are put in order; the pages are read where they are, and copies of a page count once.
    chosen = F.broadcast(labelled.select("key").distinct().orderBy("key").limit(rows))
    counts = map_batches(labelled.join(chosen, "key", "left_semi"), count, columns)
    counts = counts.distinct().groupBy("element").agg(*(F.sum(n).alias(n) for n in totals))
    weights = {"word": 1.0}
    for row in counts.collect():
        weights[row.element] = max(-4.0, min(4.0, math.log((row.good + 1) / (row.bad + 1))))
        weights[f"<{row.element}>"] = max(-4.0, min(0.0, math.log((row.good_tags + 1) / (row.bad_tags + 1))))
    return weights


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text`` for each page: its article without menus, notices, forms and comments.

    A null or empty page, or one without words, has an empty text. Pages may be
    cut off or badly nested. Repeated rows and null ids are kept, and other
    columns are ignored.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [main_text(page.decode("utf-8", "replace"), weights) for page in batch["html"].to_pylist()]
        return pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), whole_text("html").alias("html"))
    return map_batches(rows, run, "page_id long, url string, text string")
