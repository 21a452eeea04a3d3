"""Main text of web pages, with what a site repeats on its pages taken out.

Every page is parsed once into text blocks and boxes (``div``, ``ul``, ``table``,
``p`` and all other block elements).  A box is known by a hash of its whole
subtree.  Spark counts, per host, on how many pages and beside how many
different texts each box stands; a box that returns beside several of them, on
a fair share of the site's pages, is part of the site's template and is deleted
with all its text.  Counting surroundings as well keeps an article that a site
serves many times over.  A single paragraph or heading in the article's own box
is a line of the article, however often it returns.

Templates can't be seen on a site with few pages, so regions whose element,
class, id or role says that they aren't the article are left out as well, and
a page that marks its article has its text taken from there only.  Names can
mislead: a region that holds the article or most of the page's text stays.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.common import saved, with_text_columns

RECURRING = 3  # different surroundings from which on a box belongs to the template

SHARE = 0.1  # of a site's pages that have such a box

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = frozenset("head title script style noscript template iframe object svg math canvas audio video select option button textarea".split())
NOT_ARTICLE = NEVER_TEXT | frozenset("nav footer aside dialog menu".split())
DOUBTFUL = frozenset(("header", "form"))  # some sites put the whole page into one
# No boxes of their own: whole pages, and parts of lists and tables, whose labels return in changing lists.
UNBOXED = NEVER_TEXT | frozenset("html body li dt dd thead tbody tfoot tr td th caption colgroup".split())
LINES = frozenset("p h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(("article", "main"))
# Whole names in a class, id or role that say so: words for such regions, with words for their place and form at most.
_REGION = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|widget|complementary"
    r"|contentinfo|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|share|sharing|social|related)")
_PLACE = r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|area|bar|block|box|buttons?|container|form|icons?|links?|list|posts|section|slot|unit|\d+)"
NAMED = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_REGION}(?:[_-]+(?:{_REGION}|{_PLACE}))*(?!\S)")
COMMENTS = re.compile(rf"(?<!\S)(?:comments?|respond|disqus)(?:[_-]+(?:{_PLACE}|thread))*(?!\S)")


DEPTH = 50  # boxes inside of each other; what is nested deeper counts to the last of them

_COMMENT_OR_RAW = re.compile(r"<!--|<(script|style|textarea|title)(?=[\s/>])", re.I)
_RAW_ENDS = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "textarea", "title")}


def _without_comments(html: str) -> str:
    """The page without comments, each read once; one that is never closed goes on to the end.

    What looks like a comment in a script or another element of raw text isn't one.
    """
    kept, at, until = [], 0, 0
    for found in _COMMENT_OR_RAW.finditer(html):
        if found.start() < until:
            continue
        if found[1]:
            end = _RAW_ENDS[found[1].lower()].search(html, found.end())
            until = end.start() if end else len(html)
            continue
        kept.append(html[at:found.start()])
        end = html.find("-->", found.end() - 2)
        at = until = len(html) if end < 0 else end + 3
    return "".join([*kept, html[at:]])


class _Page(HTMLParser):
    """Text blocks and boxes of one page, collected while it is read."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Per open element: tag, whether it is left out, whether it is in an article, hash so far, the boxes and the doubtful regions around its text.
        self.open = [("", False, False, blake2b(digest_size=8), (), ())]
        self.blocks: list[tuple[str, bool, tuple[int, ...], tuple[int, ...]]] = []
        self.digests: dict[int, bytes] = {}  # of the boxes, by their number in the page
        self.lines: dict[int, int] = {}  # the boxes around those that are one paragraph or heading
        self.articles: list[tuple[int, ...]] = []  # the doubtful regions around each article
        self.text: list[str] = []
        self.numbers = 0
        self.boxed: list[bool] = []  # whether each open element but the first is a box
        self.tags = Counter()  # open elements by their tag

    def read(self, html: str) -> None:
        """Read a whole page.  No tag can end after the last ``>``: an unfinished one there is dropped, as browsers do."""
        html = _without_comments(html)
        end = html.rfind(">") + 1
        self.feed(html[:end])
        self.close()
        self.handle_data(unescape(re.split(r"<(?=[A-Za-z/!?])", html[end:], maxsplit=1)[0]))
        self.end_block()
        while len(self.open) > 1:
            self.close_element()

    def end_block(self) -> None:
        words = " ".join("".join(self.text).split())
        if words:
            _, _, article, _, boxes, regions = self.open[-1]
            self.blocks.append((words, article, boxes, regions))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag == "p" and self.open[-1][0] == "p":
            self.close_element()
        if tag in EMPTY:
            return
        _, out, article, _, boxes, regions = self.open[-1]
        named = " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)
        page = tag in ("html", "body")
        out = out or tag in NOT_ARTICLE or bool(named and not page and COMMENTS.search(named))
        self.numbers += 1
        if (tag in DOUBTFUL or named and not page and NAMED.search(named)) and len(regions) < DEPTH:
            regions = (*regions, self.numbers)
        if tag in ARTICLE and not article and not out:
            self.articles.append(regions)
        boxed = tag not in UNBOXED and len(boxes) < DEPTH
        if boxed:
            if tag in LINES and boxes:
                self.lines[self.numbers] = boxes[-1]
            boxes = (*boxes, self.numbers)
        self.open.append((tag, out, (article or tag in ARTICLE) and not out, blake2b(f"<{tag} {named}>".encode("utf-8", "replace"), digest_size=8), boxes, regions))
        self.boxed.append(boxed)
        self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self.end_block()
        if self.tags[tag]:
            while self.close_element() != tag:
                pass

    def close_element(self) -> str:
        tag, _, _, found, boxes, _ = self.open.pop()
        self.tags[tag] -= 1
        digest = found.digest()
        self.open[-1][3].update(digest)
        if self.boxed.pop():
            self.digests[boxes[-1]] = digest
        return tag

    def handle_data(self, data: str) -> None:
        _, out, _, found, _, _ = self.open[-1]
        found.update(data.encode("utf-8", "replace"))
        if not out:
            self.text.append(data)


def _number(digest: bytes) -> int:
    return int.from_bytes(digest, "big", signed=True)


def _article_blocks(page: _Page) -> list[tuple[str, bool, tuple[int, ...], tuple[int, ...]]]:
    """The blocks outside of regions that are named as something else and hold neither the page's one article nor most of its text."""
    held, total = Counter(), 0
    for text, _, _, regions in page.blocks:
        total += len(text)
        held.update(dict.fromkeys(regions, len(text)))
    stay = {r for r, n in held.items() if 2 * n > total}
    if len(page.articles) == 1:
        stay.update(page.articles[0])
    blocks = [b for b in page.blocks if stay.issuperset(b[3])]
    return [b for b in blocks if b[1]] or blocks


def parse(html: str | None) -> tuple[list[dict], list[dict]]:
    """Blocks of a page (text and the boxes they stand in) and its boxes that text is taken from, equal ones once.

    A box comes with its hash, a hash of the text taken from outside of it, and
    whether it is ``used``: not most of the page's text is taken from it, which
    is content wherever else it turns up.
    """
    page = _Page()
    page.read(html or "")
    blocks = _article_blocks(page)
    inside, size = Counter(), Counter()
    whole = total = 0
    held: dict[int, list] = {}  # by innermost box: those around it, marks and length of the text in it
    for text, _, boxes, _ in blocks:
        mark = _number(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest())
        whole, total = whole + mark, total + len(text)
        if boxes:
            sums = held.setdefault(boxes[-1], [boxes, 0, 0])
            sums[1] += mark
            sums[2] += len(text)
    for boxes, mark, length in held.values():
        for box in boxes:
            inside[box] += mark
            size[box] += length
    own = max((b for b, n in size.items() if 2 * n >= total and b not in page.lines), default=None)
    boxes = {b: _number(page.digests[b]) for b in size if own is None or page.lines.get(b) != own}
    known = {inner: [boxes[b] for b in around if b in boxes] for inner, (around, _, _) in held.items()}
    return (
        [{"text": text, "boxes": known[around[-1]] if around else []} for text, _, around, _ in blocks],
        list({digest: {"box": digest, "around": (whole - inside[b]) % (1 << 63), "used": 2 * size[b] < total} for b, digest in boxes.items()}.values()),
    )


def main_text(pages: DataFrame, recurring: int = RECURRING, share: float = SHARE) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the article's blocks in page order, one per line.

    Character references are decoded and white space inside a block is one
    blank.  A page without an article has an empty text, as has a null one.
    Pages without a url share one host.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    parsed = saved(with_text_columns(
        pages.select("page_id", "url", "html"), "html", "blocks array<struct<text string, boxes array<long>>>, seen array<struct<box long, around long, used boolean>>",
        lambda: parse).drop("html"), "pages")
    boxes = parsed.select("page_id", host.alias("host"), F.inline("seen"))
    sites = parsed.groupBy(host.alias("host")).agg(F.count("*").alias("site_pages"))
    template = boxes.groupBy("host", "box", "around").count().groupBy("host", "box").agg(F.count("*").alias("surroundings"), F.sum("count").alias("on_pages"))
    template = template.where(F.col("surroundings") >= recurring).join(sites, "host").where(F.col("on_pages") >= share * F.col("site_pages")).select("host", "box")
    deleted = saved(boxes.where("used").join(template, ["host", "box"]).groupBy("page_id").agg(F.collect_set("box").alias("deleted")), "page-templates")
    return parsed.join(deleted.withColumnRenamed("page_id", "_page"), F.expr("page_id <=> _page"), "left").select("page_id", "url", F.expr(
        "array_join(transform(filter(blocks, b -> deleted IS NULL OR NOT arrays_overlap(b.boxes, deleted)), b -> b.text), '\n')").alias("text"))
