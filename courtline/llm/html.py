"""The main text of web pages, found by scoring the tree of their elements.

Every block of text gives points for its length and its commas to the element
around it, and half of them to the next one up.  An element's points are
discounted by its share of linked text.  The best element is the article; next
to it, siblings that score well or read like prose are kept as well.  If several
containers are about as good, the article is what holds them all.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import table, without

COMMENT, NAME = r"<!--.*?(?:-->|\Z)", r"<(/?)([a-zA-Z][^\s/>]*+)"
#: A tag ends at the first > outside quotes or, if a quote is never closed, at the first > of all.
TOKEN = re.compile(rf"""{COMMENT}|{NAME}(?:((?:"[^"]*"|'[^']*'|[^>"']++)*+)>|([^>]*+)>)|<[!?/][^>]*>""", re.DOTALL)
LOOSE = re.compile(rf"{COMMENT}|{NAME}([^>]*+)()>|<[!?/][^>]*>", re.DOTALL)
LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}  # no tags inside
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
BESIDE = set("head nav footer aside button select option datalist menu dialog noscript template svg math canvas object audio video map".split()) | RAW
HOLDERS = {"html", "body", "article", "main"}
#: Words in class, id and role that mark what stands beside an article.
ASIDE = set(
    "ad ads adv advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies "
    "disqus disclaimer footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted promotion "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: With one of these, a class only says how the page is laid out ("with-sidebar", "comments-open").
STATES = set("has no with without open closed".split())
COMMENTS = set("comment comments commentlist disqus replies reply respond".split())
TITLED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}  # their ids are often made from the title
LONG = 200  # characters that a mere label does not throw out
#: Why an element may stand beside the article.
BY_TAG, BY_COMMENTS, BY_FORM, BY_LABEL = 1, 2, 3, 4
#: An open element that ends where one of these starts.
ENDS = {t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()} | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"},
}
SCOPES = {"table", "ul", "ol", "dl", "body", "article", "div", "section", "blockquote"}  # where the search for it stops


class _Tree:
    """Elements in page order, and the blocks of text between their tags.

    Every step takes constant time, however deep the elements are nested.
    """

    def __init__(self, page: str) -> None:
        self.tags, self.parents, self.beside = ["html"], [0], [0]
        self.blocks: list[list] = []  # element, pieces of text, linked characters
        self.open, self.around = [0], [0]  # open elements, and the place of the block around each
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements of each tag
        self.fresh, at, tokens, last = True, 0, TOKEN, page.rfind(">") + 1
        while found := tokens.search(page, at, last):
            self._text(page[at : found.start()])
            at = found.end()
            close, tag, rest = found[1], (found[2] or "").lower(), found[3]
            if rest is None and tag:
                tokens, rest = LOOSE, found[4]
            if close:
                self._close(tag)
            elif tag:
                self._open(tag, rest)
                if tag in RAW:
                    end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
                    at = page.find(">", end.end()) + 1 or len(page) if end else len(page)
                    self._close(tag)
            elif found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(page)
        self._text(page[at:].partition("<!--")[0])

    def _text(self, text: str) -> None:
        if not text or self.fresh and text.isspace():
            return
        if self.fresh:
            self.blocks.append([self.open[self.around[-1]], [], 0])
            self.fresh = False
        self.blocks[-1][1].append(text)
        self.blocks[-1][2] += len(text.strip()) * bool(self.places["a"])

    def _last(self, tags: set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _open(self, tag: str, rest: str) -> None:
        if tag == "br":
            self._text(" ")
        if tag in VOID:
            self.fresh |= tag == "hr"
            return
        ends = ENDS.get(tag, set())
        while (back := self._last(ends)) and back > self._last(SCOPES - ends):
            self._cut(back)
        within = self.places["article"] or self.places["main"]
        self.parents.append(self.open[-1])
        self.beside.append(BY_TAG if tag in BESIDE or tag == "header" and not within else BY_FORM if tag == "form" else self._label(tag, rest))
        self.places[tag].append(len(self.open))
        self.around.append(self.around[-1] if tag in INLINE else len(self.open))
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.fresh |= tag not in INLINE

    def _label(self, tag: str, rest: str) -> int:
        if "=" not in rest or tag in HOLDERS and tag != "article":
            return 0
        found = set()
        for m in LABEL.finditer(rest):
            for name in (m[2] or m[3] or m[4] or "").lower().split():
                words = set(WORD.findall(name))
                if not words & STATES:
                    found |= words & (COMMENTS if tag == "article" or tag in TITLED and m[1].lower() == "id" else ASIDE)
        return BY_COMMENTS if found & COMMENTS else BY_LABEL if found else 0

    def _close(self, tag: str) -> None:
        back = self._last({tag})
        if back and (tag not in INLINE or back > self.around[-1]):
            self._cut(back)
        self.fresh |= tag not in INLINE

    def _cut(self, back: int) -> None:
        for e in self.open[back:]:
            self.places[self.tags[e]].pop()
            self.fresh |= self.tags[e] not in INLINE
        del self.open[back:], self.around[back:]


def _sums(values: list, parents: list[int]) -> list:
    """Each element's value and those of all that it holds."""
    for e in range(len(values) - 1, 0, -1):
        values[parents[e]] += values[e]
    return values


def _marks(tree: _Tree, blocks: list[tuple[int, str, int]]) -> tuple[list[bool], list[bool], list[bool]]:
    """Which elements are the page's article, which are left out, and which stay within the article only."""
    parents, beside, n = tree.parents, tree.beside, len(tree.tags)
    holder = [t in ("article", "main") for t in tree.tags]
    tagged, said, talk, within, marked = ([False] * n for _ in range(5))
    for e in range(1, n):
        tagged[e] = tagged[parents[e]] or beside[e] == BY_TAG
        said[e] = said[parents[e]] or beside[e] == BY_COMMENTS
    prose = [0] * n
    for e, text, link in blocks:
        prose[e] += (len(text) - link) * (not tagged[e])
    _sums(prose, parents)
    # comments are often longer than the article: a wrapper named after them is spared if it holds nearly all of a page without an article beside it
    led = any(holder[e] and not said[e] and prose[e] for e in range(n))
    for e in range(1, n):
        up = parents[e]
        talk[e] = talk[up] or beside[e] == BY_COMMENTS and (led or prose[e] <= 0.9 * prose[0])
        within[e] = within[up] or holder[e] and not talk[e]
        marked[e] = marked[up] or beside[e] > 0

    # an article element is the article if it holds most of the prose, and a teaser if not
    prose, whole = [0] * n, 0
    for e, text, link in blocks:
        if not talk[e] and (within[e] or not marked[e]):
            prose[e] += len(text) - link
            whole += len(text) - link
    _sums(prose, parents)
    article = [holder[e] and not talk[e] and 2 * prose[e] >= whole for e in range(n)]
    holds = _sums([int(a) for a in article], parents)  # a wrapper of the article stays, whatever it is called
    out, side = [False] * n, [False] * n
    for e in range(1, n):
        out[e] = out[parents[e]] or talk[e] or beside[e] == BY_TAG and not holds[e]
    prose, linked = [0] * n, [0] * n
    for e, text, link in blocks:
        if not out[e]:
            prose[e] += len(text) - link
            linked[e] += link
    _sums(prose, parents), _sums(linked, parents)
    for e in range(1, n):
        doubt = beside[e] in (BY_FORM, BY_LABEL) and not holds[e] and prose[e] <= 0.5 * prose[0]
        long = beside[e] == BY_LABEL and prose[e] > max(LONG, 3 * linked[e])
        out[e] = out[e] or out[parents[e]] or doubt and not long
        side[e] = side[parents[e]] or doubt
    return article, out, side


def main_text(page: str) -> str:
    """The blocks of the article in page order, one a line; empty if the page has no text."""
    tree = _Tree(page)
    n, parents, tags = len(tree.tags), tree.parents, tree.tags
    blocks = [(e, text, min(linked, len(text))) for e, pieces, linked in tree.blocks if (text := " ".join(unescape("".join(pieces)).split()))]
    article, out, side = _marks(tree, blocks)
    blocks = [b for b in blocks if not out[b[0]]]

    points, length, links, reads = [0.0] * n, [0] * n, [0] * n, [0] * n
    for e, text, linked in blocks:
        length[e] += len(text)
        links[e] += linked
        reads[e] += tags[e] in ("p", "h1", "h2", "h3", "h4", "h5", "h6")
        if side[e]:
            continue
        worth = 1 + text.count(",") + min(len(text) / 100, 3)
        around = e if tags[e] in HOLDERS or tags[e] in ("div", "section") else parents[e]
        points[around] += worth
        if around:
            points[parents[around]] += worth / 2
    _sums(length, parents), _sums(links, parents), _sums(reads, parents)
    density = [links[e] / length[e] if length[e] else 0.0 for e in range(n)]
    score = [(points[e] + 25 * (article[e] and length[e] > 0)) * (1 - density[e]) for e in range(n)]
    best = max(range(n), key=lambda e: score[e])

    # containers about as good as the best one belong to the same article: what holds them all is judged part by part
    good = _sums([int(score[e] > 0 and score[e] >= score[best] / 2 and not side[e]) for e in range(n)], parents)
    top = best
    while top and not article[best] and good[top] < good[0]:
        top = parents[top]
    level = -1 if not best or article[best] or top == best and tags[best] == "body" else parents[best] if top == best else top
    kept = [False] * n
    for e in range(n):
        near = e and not side[e] and parents[e] == level
        prose = (reads[e] or tags[e] in ("blockquote", "pre", "ul", "ol", "table")) and density[e] < 0.25
        kept[e] = e == best or bool(e) and kept[parents[e]] or bool(near and (top != best and good[e] or score[e] > max(3, score[best] / 5) or prose))
    return "\n".join(text for e, text, linked in blocks if kept[e] or e == top and linked < len(text) / 4)


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of the whole ``html``, to ``pages`` in place of ``html``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out.  An element that only its class, id
    or role marks as such stays if it is long prose within the article, and so
    does any that holds most of the page's prose.  An ``article`` element counts as
    the article only if it holds most of the prose: it may be a teaser or a comment.  Character references are decoded,
    and white space within a block becomes one space.  A null or empty page has
    an empty text.  An input column ``text`` is replaced.
    """
    pages = without(pages, "text")
    rest = without(pages, "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*batch.schema.names[:-1], "text"])

    return pages.select(*[F.col(f"`{c}`") for c in rest.columns], "html").mapInArrow(run, rest.withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    return extract(table(spark, folder, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
