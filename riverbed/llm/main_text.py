"""Extracting the main text of web pages as a maximum-scoring subsequence.

A page is read as a sequence of tags and words.  Words score positive where words usually
belong to the article and negative where they do not, tags score negative, and a linear
scan finds the contiguous region with the highest sum.  Its words, without those of parts
that are never article text (menus, forms, comments of readers and the like), are the main
text, one line for each block element.  Such a part costs no more than a tag where it
interrupts an article, however long it is, so text on both sides of it is kept.

The weights are log odds learned from labelled pages: pages that mark their article with an
``article`` or ``main`` element.  A word is known by the kind of part that it lies in and by
the last block element before it.  Prior counts stand for conventions of page markup and
give unseen parts sensible weights.  Unmarked pages are read by these conventions alone: what
lies beside a marked article says nothing about the same elements of a page without one.

Defined results: a NULL or empty page, and one without positive words, has an empty text;
unclosed elements end with the element around them; repeated rows are extracted each; pages
of any length are read whole.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.arrow_rows import map_slices
from riverbed.sources.tables import read_table

PAGE_SCHEMA = "page_id bigint, url string, text string, n_chars bigint"

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b"
    r"(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that begin a new line of text.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre
    section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that hold parts of a page, whose end tags matter.
_PARTS = frozenset("""article aside blockquote button details dialog div dl fieldset figure footer form header
    main menu nav ol section table ul""".split())
#: Parts that are never article text, by element.
_OUTSIDE = frozenset("aside button dialog footer form header menu nav".split())
#: The same by words of their class, id or role.  A banner is one by its full name; names
#: that only end so, like names of headers, count as the header element does.
_NAME_START = r"(?:^|\s)(?!(?:has|no|with|without)[_-])(?:[^\s_-]+[_-])*"
_HEADER_NAMES = re.compile(_NAME_START + r"(?:banner|header|masthead)(?=$|[\s_-])", re.IGNORECASE)
_READER_NAMES = re.compile(_NAME_START + r"(?:comments?|disqus|replies|respond)(?=$|[\s_-])", re.IGNORECASE)
_NOTICE_NAMES = re.compile(
    _NAME_START + r"(?:ads?|advert\w*|(?<![_-])banner|breadcrumbs?|captcha|complementary|consent|contentinfo|"
    r"cookies?|copyright|disclaimer|footer|gdpr|login|modal|newsletter|notices?|notification|pager|pagination|popup|"
    r"promo\w*|recommend\w*|related|share|sharing|signup|skip|social|sponsor\w*|subscribe|subscription)"
    r"(?=$|[\s_-])", re.IGNORECASE)
#: Names that also describe how a part is laid out, and elements that may hold a whole page.
_LAYOUT_NAMES = re.compile(_NAME_START + r"(?:menu|nav|navbar|navigation|sidebar|toolbar)(?=$|[\s_-])", re.IGNORECASE)
_WRAPPERS = frozenset("form header".split())

_OUT, _INSET, _ARTICLE, _OTHER = "outside", "inset", "article", "other"
#: Elements whose direct text and paragraphs belong together.
_CONTAINERS = frozenset("article div main section".split())


def page_items(page: str) -> list[tuple[str, str, str, str]]:
    """``(kind, part, block, text)`` in page order: ``tag`` items with the tag's name as
    text, and ``text`` items with decoded text.  ``part`` is ``article`` or ``outside``
    inside such an element, else ``other``, and ``inset`` in an outside part that interrupts
    an article or the text of one container; ``block`` names the last block element."""
    items, containers = [], []
    for *item, container in _placed_items(page):
        items.append(tuple(item))
        containers.append(container)
    last = {c: i for i, (item, c) in enumerate(zip(items, containers)) if _is_running_text(item)}
    begun = set()
    for i, (item, container) in enumerate(zip(items, containers)):
        if _is_running_text(item):
            begun.add(container)
        elif item[1] == _OUT and container in begun and i < last[container]:
            items[i] = (item[0], _INSET, *item[2:])
    return items


def _is_running_text(item: tuple[str, str, str, str]) -> bool:
    """Whether these are words that count for an article on a page without marks."""
    kind, part, block, text = item
    if kind != "text" or part != _OTHER or text.isspace():
        return False
    inside, outside = _PRIOR.get((part, block)) or _PRIOR[part, None]
    return inside > outside


def _is_outside(name: str, names: str, in_article: bool, wraps: str) -> bool:
    """Whether an element is never article text.  ``wraps`` tells whether it holds an article
    (``article``) or most of the text around it (``most``): what is named after a sidebar or
    an advert may only have room for one."""
    if _READER_NAMES.search(names) or name in _OUTSIDE - _WRAPPERS:
        return True
    if wraps == _ARTICLE:
        return False
    if _NOTICE_NAMES.search(names):
        return True
    header = name == "header" or _HEADER_NAMES.search(names)
    return not wraps and bool(_LAYOUT_NAMES.search(names) or name == "form" or header and not in_article)


def _wrapping_parts(tokens: list[re.Match]) -> dict[int, str]:
    """The parts, by the number of their start tag, that hold an article or main element, or
    else more than half of the words of the article around them, or of a page without one."""
    words = articles = 0
    open_parts: list[tuple[str, int, int, int, int | None]] = []
    size, wraps, around = {}, {}, {}

    def close(depth: int) -> None:
        for _, at, words_before, articles_before, article in open_parts[depth:]:
            size[at], around[at] = words - words_before, article
            if article is None and articles > articles_before:
                wraps[at] = _ARTICLE
        del open_parts[depth:]

    for at, token in enumerate(tokens):
        if token["text"] is not None:
            words += len(token["text"].split())
        elif token["name"] and (name := token["name"].lower()) in _PARTS:
            if token["close"]:
                close(next((d for d in range(len(open_parts) - 1, -1, -1) if open_parts[d][0] == name), len(open_parts)))
            elif not token["more"].endswith("/"):
                article = open_parts[-1][4] if open_parts else None
                marks = name in ("article", "main")
                open_parts.append((name, at, words, articles + marks, at if marks and article is None else article))
                articles += marks
    close(0)
    for at, article in around.items():
        if article != at and at not in wraps and (article is not None or not articles):
            if 2 * size[at] > (words if article is None else size[article]):
                wraps[at] = "most"
    return wraps


def _placed_items(page: str) -> Iterator[tuple[str, str, str, str, int]]:
    """Items with the number of the container that they, or the outside part around them,
    lie in."""
    stack: list[tuple[str, str, int]] = []
    container = opened = 0
    part, block = _OTHER, "body"
    tokens = list(_TOKENS.finditer(page))
    wraps = _wrapping_parts(tokens)
    for at, token in enumerate(tokens):
        text, name = token["text"], token["name"]
        if text is not None:
            yield "text", part, block, html.unescape(text), container
            continue
        if not name:
            continue
        name = name.lower()
        if name in _PARTS:
            if token["close"]:
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] == name:
                        _, part, container = stack[depth]
                        del stack[depth:]
                        break
            elif not token["more"].endswith("/"):
                stack.append((name, part, container))
                names = " ".join("".join(m) for m in _NAMES.findall(token["more"]))
                if name in ("article", "main"):
                    part = _ARTICLE if part == _OTHER else part
                elif _is_outside(name, names, part == _ARTICLE, wraps.get(at, "")):
                    part = _INSET if part in (_ARTICLE, _INSET) else _OUT
                if name in _CONTAINERS and part not in (_OUT, _INSET):
                    opened += 1
                    container = opened
        if name in _BLOCKS:
            block = "" if token["close"] else name
        yield "tag", part, block, name, container


#: Pages' conventions as counts of words (inside, outside) of the article.
_PRIOR = {(_ARTICLE, None): (200, 2), (_OUT, None): (1, 20), (_OTHER, None): (3, 2),
          (_OTHER, "p"): (30, 3), (_OTHER, "h1"): (10, 4), (_OTHER, "blockquote"): (10, 1),
          (_OTHER, "pre"): (10, 1), (_OTHER, "li"): (2, 5), (_OTHER, "body"): (2, 5), (_OTHER, ""): (2, 3)}


class RegionWeights:
    """Scores of words by part and block, and the cost of a tag."""

    def __init__(self, inside: Counter | None = None, outside: Counter | None = None, tags_per_word: float = 0.1):
        self.inside, self.outside = inside or Counter(), outside or Counter()
        self.tag = -max(0.05, min(1.0, tags_per_word))

    def word(self, part: str, block: str, marked: bool = True) -> float:
        """The score of a word on a page that marks its article, or on one that does not."""
        inside, outside = _PRIOR.get((part, block)) or _PRIOR[part, None]
        if marked:
            inside += self.inside[part, block]
            outside += self.outside[part, block]
        return math.log(inside / outside)


def learn_weights(pages: Iterable[str]) -> RegionWeights:
    """Weights from pages with an ``article`` or ``main`` element; others are passed over."""
    inside, outside, tags, words = Counter(), Counter(), 0, 0
    for page in pages:
        items = page_items(page)
        marked = [i for i, item in enumerate(items) if item[1] == _ARTICLE]
        for i, (kind, part, block, text) in enumerate(items if marked else ()):
            if part == _INSET:
                continue
            within = marked[0] <= i <= marked[-1]
            if kind == "tag":
                tags += within
                continue
            n = len(text.split())
            words += n * within
            (inside if within and part != _OUT else outside)[part, block] += n
    return RegionWeights(inside, outside, tags / words if words else 0.1)


def main_text(page: str, weights: RegionWeights) -> str:
    """The text of the page's highest-scoring region, one line for each block."""
    items = page_items(page)
    marked = any(item[1] == _ARTICLE for item in items)
    cache: dict[tuple[str, str], float] = {}
    best = total = 0.0
    first, region = 0, (0, 0)
    for i, (kind, part, block, text) in enumerate(items):
        if part == _INSET:
            # The part's end tag has the part around it and so bears the cost.
            continue
        if kind == "tag":
            total += weights.tag
        elif n := len(text.split()):
            if (part, block) not in cache:
                cache[part, block] = weights.word(part, block, marked)
            total += n * cache[part, block]
        if total <= 0:
            total, first = 0.0, i + 1
        elif total > best:
            best, region = total, (first, i + 1)
    lines, line = [], []
    for kind, part, _, text in items[region[0]:region[1]]:
        if kind == "text":
            if part not in (_OUT, _INSET):
                line.append(text)
        elif text in _BLOCKS:
            lines.append(line)
            line = []
        elif text == "br":
            line.append(" ")
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in (*lines, line))))


def extract_main_text(pages: DataFrame, weights: RegionWeights) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page, one row per input row."""
    def start():
        def extract(batch):
            texts = [main_text(p or "", weights) for p in batch.column("html").to_pylist()]
            return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts,
                    "n_chars": list(map(len, texts))}
        return extract

    return map_slices(pages.select(F.col("page_id").cast("long"), "url", "html"), start, PAGE_SCHEMA)


def train_weights(pages: DataFrame, rows: int = 500) -> RegionWeights:
    """Weights from at most ``rows`` pages, the first by a hash of their ids.  Only pages
    whose hash is small enough to be among them are sorted, a few times ``rows`` in all."""
    filled = pages.where(F.col("html").isNotNull()).withColumn("_hash", F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 30)))
    few = (1 << 30) * 4 * rows // max(1, filled.count())
    sample = (filled.where(F.col("_hash") < few).select("page_id", "html", "_hash")
              .orderBy("_hash", "page_id", F.xxhash64("html")).limit(rows).collect())
    return learn_weights(r["html"] for r in sample)


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main texts of all pages of a folder."""
    pages = read_table(spark, root, "pages")
    return extract_main_text(pages, train_weights(pages))
