"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates, told apart by how their containers
follow each other.  Every page's element tree is aligned with that of one
reference page of its template by simple tree matching.  Places whose text stays
the same on most of the template's pages belong to it; places whose text varies
are content.  Names, classes and roles only decide on what varies without being
article, such as comments and adverts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import materialize
from orderflow.llm.line_dedup import host_of

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open paragraph, and those inside which a new one starts afresh.
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
            "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
CONTAINERS = {"article", "aside", "body", "div", "footer", "form", "header", "html", "main", "nav", "section", "table", "td", "th"}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Never part of an article: by element, by role, and by a word of the class or id.
ELSEWHERE = {"aside", "button", "canvas", "dialog", "footer", "head", "iframe", "input", "menu", "nav", "noscript", "object", "script", "select", "style", "svg",
             "template", "textarea", "title"}
ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar", "navigation", "search"}
LABELS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr",
          "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted", "related", "replies", "reply", "respond", "share", "sharing",
          "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
#: These hold a search box or a login on one page and the whole article on another; the varying text in them decides.
UNSURE_ELEMENTS = {"form"}
UNSURE_LABELS = {"modal", "widget"}
SHOWN, UNSURE, HIDDEN = range(3)
#: Elements nested deeper than this have no place in a template.
DEEPEST = 150
#: Tags that tell templates apart, with the first word of their class.
CONTAINER_TAGS = r"(?i)</?(?:div|section|article|main|table|header|footer|nav|aside|form)\b(?:[^>]*?\bclass\s*=\s*[\"']?\s*[a-z]+)?"


class Element:
    """A block element or, with text, a run of text between block boundaries."""

    __slots__ = ("tag", "children", "text", "state", "slot", "shape", "size")

    def __init__(self, tag: str, text: str | None = None, state: int = SHOWN):
        self.tag, self.children, self.text, self.state, self.slot = tag, [], text, state, None
        self.shape, self.size = hash(tag), 1  # elements of one shape have the same tags below them, in the same order

    def finish(self) -> None:
        """Set shape and size once all children are known."""
        self.shape = hash((self.tag, *(child.shape for child in self.children)))
        self.size = 1 + sum(child.size for child in self.children)


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root")
        self.open, self.run = [self.root], []
        self.names = [("#root", True)]  # all open elements; whether they're blocks
        self.count = Counter()  # of open elements by name

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        self.run = []
        if text and self.open[-1].state != HIDDEN:
            self.open[-1].children.append(Element("#text", text, self.open[-1].state))

    def close_from(self, k: int) -> None:
        """Close open elements down to number ``k``."""
        while len(self.names) > k:
            name, block = self.names.pop()
            self.count[name] -= 1
            if block:
                self.end_run()
                self.open.pop().finish()

    def close_nearest(self, names: set[str], stop: set[str]) -> None:
        if not any(self.count[name] for name in names):
            return None
        for k in range(len(self.names) - 1, 0, -1):
            if self.names[k][0] in names:
                return self.close_from(k)
            if self.names[k][0] in stop:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES_P:
            self.close_nearest({"p"}, CONTAINERS)
        if tag in SIBLINGS:
            self.close_nearest(SIBLINGS[tag], {"ul", "ol", "dl", "table", "select"})
        found = {name: (value or "").lower() for name, value in attrs}
        names = [name for name in f"{found.get('class', '')} {found.get('id', '')}".split() if not re.match("has|with|no[-_]", name)]
        words = set(re.split(r"[^a-z]+", " ".join(names)))
        above = self.open[-1].state
        if (tag in ELSEWHERE or found.get("role") in ROLES or words & LABELS or "hidden" in found
                or tag == "header" and not self.count["article"] and not self.count["main"]):
            state = above if tag in ("html", "body", "article", "main") else HIDDEN
        else:
            state = max(above, UNSURE) if tag in UNSURE_ELEMENTS or words & UNSURE_LABELS else above
        if tag in ("article", "main") and state == UNSURE:
            state = SHOWN
        if tag in VOID:
            if tag not in INLINE:
                self.run.append(" ") if tag == "br" else self.end_run()
            return
        block = tag not in INLINE or state != above
        if block:
            self.end_run()
            element = Element(tag, state=state)
            if above != HIDDEN:
                self.open[-1].children.append(element)
            self.open.append(element)
        self.names.append((tag, block))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self.close_nearest({tag}, set() if tag in CONTAINERS else {"article", "body", "td"})

    def handle_data(self, data: str) -> None:
        self.run.append(data)


def parse(html: str | None) -> Element:
    """Element tree of a page; broken markup is repaired as browsers do in the common cases."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree.close_from(1)
    tree.end_run()
    tree.root.finish()
    return tree.root


def align(one: Element, other: Element) -> list[tuple[Element, Element]]:
    """Simple tree matching: pairs of like elements, in order and with like parents, as many as possible."""
    pairs, todo, known = [], [(one, other, 0)] if one.tag == other.tag else [], {}
    while todo:
        x, y, depth = todo.pop()
        pairs.append((x, y))
        if depth < DEEPEST:
            todo += [(a, b, depth + 1) for a, b in _match_children(x, y, depth, known)[1]]
    return pairs


def _match_size(one: Element, other: Element, depth: int, known: dict) -> int:
    """How many pairs the best alignment of two elements has; it depends on their shapes alone."""
    if one.tag != other.tag:
        return 0
    if one.shape == other.shape:
        return one.size
    if depth >= DEEPEST or not one.children or not other.children:
        return 1
    key = (one.shape, other.shape)
    if key not in known:
        known[key] = 1 + _match_children(one, other, depth, known)[0]
    return known[key]


def _match_children(one: Element, other: Element, depth: int, known: dict) -> tuple[int, list[tuple[Element, Element]]]:
    """Size of the best alignment of two elements' children, and the children that it pairs."""
    a, b, low = one.children, other.children, 0
    while low < min(len(a), len(b)) and a[low].shape == b[low].shape:  # equal ends match each other in a best alignment
        low += 1
    high = 0
    while high < min(len(a), len(b)) - low and a[-1 - high].shape == b[-1 - high].shape:
        high += 1
    pairs = [*zip(a[:low], b[:low]), *zip(a[len(a) - high:], b[len(b) - high:])]
    size = sum(x.size for x, _ in pairs)
    a, b = a[low:len(a) - high], b[low:len(b) - high]
    if not a or not b:
        return size, pairs

    shapes = {y.shape: y for y in b}
    at = {shape: k for k, shape in enumerate(shapes)}
    kinds, rows, steps = np.array([at[y.shape] for y in b]), {}, []
    best = np.zeros(len(b) + 1, np.int64)
    for x in a:
        if x.shape not in rows:
            rows[x.shape] = np.array([_match_size(x, y, depth + 1, known) for y in shapes.values()])[kinds]
        new = best.copy()
        np.maximum(new[1:], best[:-1] + rows[x.shape], out=new[1:])
        np.maximum.accumulate(new, out=new)
        steps.append((np.packbits(new == best), np.packbits(new[1:] == new[:-1])))  # x, or the element of b, stays alone
        best = new
    i, j = len(a), len(b)
    while i and j:
        alone, skipped = steps[i - 1]
        if alone[j >> 3] >> (7 - (j & 7)) & 1:
            i -= 1
        elif skipped[j - 1 >> 3] >> (7 - (j - 1 & 7)) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((a[i], b[j]))
    return size + int(best[-1]), pairs


def texts(root: Element) -> Iterator[Element]:
    """All runs of text in page order."""
    todo = [root]
    while todo:
        element = todo.pop()
        if element.text is not None:
            yield element
        todo += reversed(element.children)


def _articles(root: Element) -> list[Element]:
    """The outermost visible elements that mark the main text; the whole page if none does."""
    for tag in ("article", "main"):
        found, todo = [], [root]
        while todo:
            element = todo.pop()
            if element.tag == tag and element.state != HIDDEN:
                found.append(element)
            else:
                todo += reversed(element.children)
        if found:
            return found
    return [root]


@lru_cache(maxsize=64)
def _reference(html: str) -> Element:
    root = parse(html)
    for number, element in enumerate(texts(root)):
        element.slot = number
    return root


def blocks(html: str | None, reference: str | None) -> list[tuple[int | None, str, bool]]:
    """Candidate blocks of the page's article: the matching place of the reference page, the text, and whether it's unsure."""
    root = parse(html)
    if reference:
        for element, place in align(root, _reference(reference)):
            element.slot = place.slot
    return [(element.slot, element.text, element.state == UNSURE) for article in _articles(root) for element in texts(article)]


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.string()), ("unsure", pa.bool_())]))
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            found = [[dict(zip(("slot", "text", "unsure"), block)) for block in blocks(html.as_py(), reference.as_py())] for html, reference in zip(part["html"], part["reference"])]
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], part["template"], pa.array(found, kind)], ["page_id", "url", "template", "blocks"])


def layout_of(html: F.Column) -> F.Column:
    """Hash of the ways in which a page's containers follow each other, however often they do."""
    tags = F.transform(F.regexp_extract_all(html, F.lit(CONTAINER_TAGS), F.lit(0)), lambda tag: F.lower(F.regexp_replace(tag, r"(?s)\s.*[\s\"'=]", " ")))
    steps = F.zip_with(tags, F.slice(tags, 2, F.greatest(F.size(tags), F.lit(1))), lambda one, next_: F.concat_ws(">", one, next_))
    return F.xxhash64(F.array_sort(F.array_distinct(steps)))


def _templates(named: DataFrame, min_pages: int) -> DataFrame:
    """The template of every host and layout, with its smallest page as reference.

    A layout of fewer than ``min_pages`` pages goes with the host's most frequent one.
    """
    page = F.struct(F.length("html").alias("length"), "page_id")
    layouts = named.where("host is not null and length(html) > 0").groupBy("host", "layout").agg(F.count("*").alias("n"), F.min(page).alias("smallest"))
    main = layouts.groupBy("host").agg(F.max(F.struct("n", "layout", "smallest")).alias("main"))
    own = F.col("n") >= min_pages
    chosen = layouts.join(main, "host").select("host", "layout", F.when(own, F.col("layout")).otherwise(F.col("main.layout")).alias("to"),
                                               F.when(own, F.col("smallest")).otherwise(F.col("main.smallest")).alias("smallest"))
    return materialize(chosen.select("host", "layout", F.xxhash64("host", "to").alias("template"), F.col("to"), F.col("smallest.page_id").alias("page_id")), "page-layouts")


def extract_main_text(pages: DataFrame, template_share: float = 0.8, min_pages: int = 8, min_articles: int = 3) -> DataFrame:
    """Extract the article of every page.

    ``pages`` needs page_id, url and html; other columns are ignored.  White
    space inside a block becomes one space, and blocks are joined by one space.
    Layouts of at least ``min_pages`` pages of a host have a template of their own;
    rarer ones share that of the host's most frequent layout.  A place belongs to
    the template if the same text stands there on ``template_share`` of its pages,
    and on ``min_articles`` of them at least: fewer pages can't tell a template from
    a coincidence.  Pages with the same longest block count as one, so copies of an
    article don't turn it into template; blocks that ``template_share`` of the pages
    hold, such as a long legal notice, don't count for this.
    Text in a form or widget counts if there is more of it, the template's aside,
    than other text.  Pages without a usable URL are taken by their markup alone.
    Returns one row per input row: page_id, url, text (empty if there is none) and n_chars.
    """
    url, html = F.col("url").cast("string"), F.col("html").cast("string")
    named = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url"), host_of(url).alias("host"), html.alias("html"), layout_of(html).alias("layout"))
    # Tables per template are written first: Spark splits a large one's pages over tasks only in a join of plain shuffles.
    layouts = _templates(named, min_pages)
    first = layouts.where("layout = to").select("host", "page_id", "template")
    references = named.join(first, ["host", "page_id"]).groupBy("template").agg(F.min("html").alias("reference"))
    references = materialize(layouts.select("host", "layout", "template").join(references, "template"), "reference-pages")
    aligned = materialize(named.join(references, ["host", "layout"], "left").select("page_id", "url", "template", "html", "reference").mapInArrow(
        _align, "page_id long, url string, template long, blocks array<struct<slot int, text string, unsure boolean>>"), "page-blocks")

    hashes = F.array_distinct(F.transform("blocks", lambda block: F.xxhash64(block["text"])))
    filled = aligned.where("template is not null and size(blocks) > 0")
    sizes = filled.groupBy("template").agg(F.count("*").alias("pages"))
    widespread = materialize(filled.select("template", F.explode(hashes).alias("hash")).groupBy("template", "hash").agg(F.count("*").alias("n")).where(F.col("n") >= min_articles)
                  .join(sizes, "template").where(F.col("n") >= template_share * F.col("pages"))
                  .groupBy("template").agg(F.collect_list("hash").alias("widespread")), "widespread-blocks")
    telling = F.filter(F.transform("blocks", lambda block: F.struct(F.length(block["text"]), F.xxhash64(block["text"]).alias("hash"))),
                       lambda block: ~F.array_contains(F.coalesce("widespread", F.array().cast("array<bigint>")), block["hash"]))
    article = F.coalesce(F.array_max(telling)["hash"], F.xxhash64(hashes))
    articles = filled.join(widespread, "template", "left").select("template", article.alias("article"), "blocks")
    totals = articles.groupBy("template").agg(F.countDistinct("article").alias("pages"))
    seen = articles.select("template", "article", F.explode("blocks").alias("block")).where("block.slot is not null").select(
        "template", "article", F.xxhash64("block.slot", "block.text").alias("place")).distinct()
    constant = materialize(seen.groupBy("template", "place").agg(F.count("*").alias("n")).where(F.col("n") >= min_articles)
                .join(totals, "template").where(F.col("n") >= template_share * F.col("pages"))
                .groupBy("template").agg(F.collect_list("place").alias("constant")), "page-templates")  # at most the places of one page, by the share
    varying = F.when(F.col("constant").isNull(), F.col("blocks")).otherwise(
        F.filter("blocks", lambda block: ~F.array_contains("constant", F.xxhash64(block["slot"], block["text"]))))
    weight = F.aggregate("varying", F.lit(0), lambda total, block: total + F.when(block["unsure"], F.length(block["text"])).otherwise(-F.length(block["text"])))
    text = F.array_join(F.transform(F.filter("varying", lambda block: ~block["unsure"] | (F.col("weight") > 0)), lambda block: block["text"]), " ")
    content = aligned.join(constant, "template", "left").select("page_id", "url", varying.alias("varying")).withColumn("weight", weight)
    return content.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
