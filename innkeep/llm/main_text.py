"""Extract the main text of web pages as a maximum-scoring stretch of the page.

Words score positive and tags negative.  Pages whose own markup names the
article teach how much: a tag costs little where it stands in an article and
most where it only occurs around one, and words in named elements that never
hold article text lose their score.  A linear scan then finds the best
contiguous stretch.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.tables import read

#: Pages that the scores are learned from, at most.
SAMPLE = 2000
TAG_LEAST, TAG_MOST = 0.02, 12.0
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
                   r"""|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[^<]+|<""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
             "sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never belong to an article, and those that don't unless they are part of one.
ASIDE = set("nav footer aside form button dialog menu".split())
HEAD = set("header banner masthead".split())
#: Words that name such elements, and words that say nothing about an element's content.
ASIDE_WORDS = set("ad ads advert adverts advertisement advertising sponsor sponsors sponsored promo promos promotion nav navbar navigation menu "
                  "breadcrumb breadcrumbs sidebar footer cookie cookies consent notice popup modal newsletter signup subscribe share sharing social "
                  "comment comments replies disqus related login".split())
PLAIN_WORDS = set("list lists box wrapper wrap slot block bar area section container widget item items inner outer top bottom left right "
                  "reader readers user site page global main primary secondary unit zone link links buttons icons text thread posts articles "
                  "stories banner header panel group row col column dialog form".split())
#: Costs of a tag on pages without an article or main element, at most: a short block has to survive.
UNMARKED_MOST = 0.25


class Element:
    """An open element: what is around it, its tag, and its class, id and role."""

    __slots__ = ("around", "name", "names", "outside", "holder", "region")

    def __init__(self, around: Element | None, name: str, names: str) -> None:
        self.around, self.name, self.names = around, name, names
        self.outside = self.holder = self.region = False


ROOT = Element(None, "", "")


def tokens(html: str) -> Iterator[tuple[str, str, Element]]:
    """Parts of a page: a kind, its text or tag, and the innermost open element around it.

    Kinds are ``text``, ``open`` and ``close``; of an opening tag comes the element itself.
    """
    here, opened = ROOT, Counter()

    def leave(name: str) -> Element:
        inner = here
        while inner.name != name:
            opened[inner.name] -= 1
            inner = inner.around
        opened[name] -= 1
        return inner.around

    for part in TOKEN.finditer(html):
        closing, name = part[2], part[3]
        if name is None:
            if part[1] is None and not part[0].startswith(("<!", "<?")):
                yield "text", part[0], here
            continue
        name = name.lower()
        if closing:
            yield "close", name, here
            if opened[name]:
                here = leave(name)
            continue
        if name == "p" and opened["p"]:
            here = leave("p")
        inner = Element(here, name, " ".join(a or b or c for a, b, c in NAMES.findall(part[4])) if part[4] else "")
        yield "open", name, inner
        if name not in VOID and not part[4].endswith("/"):
            here = inner
            opened[name] += 1


def _aside(element: Element, in_article: bool) -> bool:
    """Whether its tag or one of its names says that ``element`` is no part of an article."""
    if element.name in ("html", "body"):
        return False
    if element.name in ASIDE or element.name in HEAD and not in_article:
        return True
    for name in element.names.lower().split():
        words = set(filter(None, re.split("[^a-z]+", name)))
        if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLAIN_WORDS or words & HEAD and words <= HEAD | PLAIN_WORDS and not in_article:
            return True
    return False


def read_page(html: str, known: frozenset[tuple[str, str]] = frozenset()) -> tuple[list[tuple[str, str, Element]], bool]:
    """The parts of a page, and whether its markup names the article.

    Each element then knows whether it lies in the ``region`` of the article
    and whether it is ``outside`` of any text that counts: an aside, or one of
    the ``known`` elements, that doesn't hold the article.  The region is all
    article elements, or the main element without any.  Articles within asides
    are comments or teasers, unless there are no others.
    """
    parts = list(tokens(html))
    elements = [element for kind, _, element in parts if kind == "open"]
    # Elements come after those around them.
    for element in elements:
        element.region = element.around.region or element.name in ("article", "main")
        element.outside = element.around.outside or _aside(element, element.around.region)
    articles = [x for x in elements if x.name == "article"]
    region = [x for x in articles if not x.outside] or articles or [x for x in elements if x.name == "main"]
    for element in region:
        while element.around and not element.holder:
            element.holder, element = True, element.around
    chosen = set(map(id, region))
    for element in elements:
        in_article = element.around.region
        element.region = in_article or id(element) in chosen
        element.outside = not element.holder and (
            element.around.outside or _aside(element, in_article) or (element.name, element.names) in known)
    return parts, bool(region)


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the largest sum, found in one pass."""
    best, best_sum, start, total = (0, 0), 0.0, 0, 0.0
    for k, score in enumerate(scores):
        total += score
        if total > best_sum:
            best, best_sum = (start, k + 1), total
        if total <= 0:
            start, total = k + 1, 0.0
    return best


class Scores:
    """Costs of tags by where they stand, and named elements that never hold article text.

    ``counts`` maps (``tag`` or ``words``, tag, names, within an article) to a number.
    """

    def __init__(self, counts: dict[tuple[str, str, str, bool], int]) -> None:
        tags = {(x, kind): (counts.get(("tag", x, kind, False), 0), counts.get(("tag", x, kind, True), 0))
                for what, x, kind, _ in counts if what == "tag"}
        self.costs = {tag: min(TAG_MOST, max(TAG_LEAST, math.log((out + 1) / (within + 1)))) for tag, (out, within) in tags.items()}
        self.outside = frozenset((name, names) for (what, name, names, within), n in counts.items()
                                 if what == "words" and not within and names and n >= 20 and not counts.get((what, name, names, True)))

    def main_text(self, html: str) -> str:
        """Blocks of the best stretch, one per line, with white space made even."""
        parts, marked = read_page(html, self.outside)
        scores, kept = [], []
        for kind, x, element in parts:
            if kind == "text":
                if element.outside or marked and not element.region:
                    continue
                kept.append((unescape(x), False))
                scores.append(float(len(x.split())))
            else:
                kept.append((" " if x == "br" else "" if x in INLINE else "\n", True))
                cost = self.costs.get((x, kind), TAG_LEAST)
                scores.append(-TAG_LEAST if marked and element.region else -cost if marked else -min(cost, UNMARKED_MOST))
        start, end = best_stretch(scores)
        blocks, block = [], []
        for text, is_tag in [*kept[start:end], ("\n", True)]:
            if is_tag and text == "\n":
                blocks.append(" ".join("".join(block).split()))
                block = []
            else:
                block.append(text)
        return "\n".join(filter(None, blocks))


def page_counts(html: str) -> Counter:
    """What ``Scores`` learns from one page, if its markup names exactly one article."""
    found: Counter = Counter()
    parts, _ = read_page(html)
    if sum(kind == "open" and x == "article" for kind, x, _ in parts) == 1:
        for kind, x, element in parts:
            if kind != "text":
                if not element.outside:
                    found["tag", x, kind, element.region] += 1
            elif n := len(x.split()):
                inner = element
                while inner.around:
                    found["words", inner.name, inner.names, element.region] += n
                    inner = inner.around
    return found


def learn_scores(pages: DataFrame) -> Scores:
    """Scores from up to SAMPLE of ``pages`` (``html``) with an article element, taken by hash."""
    marked = (pages.select(F.col("html").cast("string")).filter(F.contains(F.lower("html"), F.lit("<article")))
              .withColumn("hash", F.xxhash64("html")))
    # Hashes alone are sorted, so that no task sends pages that are not taken.
    hashes = [x["hash"] for x in marked.select("hash").distinct().orderBy("hash").limit(SAMPLE).collect()]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for html in batch.column("html"):
                found.update(page_counts(html.as_py()))
            what, tag, names, within = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.string()) for x in (what, tag, names)), pa.array(within, pa.bool_()),
                                              pa.array(list(found.values()), pa.int64())], ["what", "tag", "names", "within", "n"])

    taken = marked.filter(F.col("hash") <= max(hashes, default=0)).select("html")
    counts = (taken.mapInArrow(counted, "what string, tag string, names string, within boolean, n long")
              .groupBy("what", "tag", "names", "within").agg(F.sum("n").alias("n")).filter("what = 'tag' or n >= 20 or within"))
    return Scores({(x["what"], x["tag"], x["names"], x["within"]): x["n"] for x in counts.collect()})


def extract_main_text(pages: DataFrame, scores: Scores) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``.

    Null, empty and text-free pages have an empty text.  All rows and other
    columns stay; a column named ``text`` is replaced.
    """
    columns = [c for c in pages.columns if c.lower() != "text"]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [scores.main_text(html.as_py() or "") for html in batch.column(columns.index("html"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, "text"])

    return pages.select(*columns).mapInArrow(extracted, pages.select(*columns).schema.add("text", "string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, data_dir, "pages", "page_id", "url", "html")
    return extract_main_text(pages, learn_scores(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
