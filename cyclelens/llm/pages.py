"""Extract the main text of web pages.

A site's templates show in its own pages: an element whose content recurs on many of them is not
part of any one article. Elements are hashed with all they contain, counted per host in Spark, and
the recurring ones deleted, also boxes that a site puts into its articles. Markup that names a part
(menus, footers, forms) settles the parts that differ from page to page.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.session import materialize

TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
# Content that is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "select", "title", "object", "canvas", "math", "audio", "video"}
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that a page lays out around its article.
FURNITURE = {"nav", "aside", "footer", "form", "dialog", "menu", "button", "head"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar", "toolbar"}
# "no-sidebar" and "has-sidebar" speak of a page's layout, and "related-work" of its content.
NAMES = re.compile(
    r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|side-?bar|menu\w*|nav|nav-?bar|breadcrumbs?|cookies?\w*|consent|gdpr|notice|notification|banner"
    r"|newsletter|subscri\w+|comments?|comment-?list|disqus|respon[ds]\w*|footer|masthead|share|sharing|social|related(?=$|\s|[_-](?:posts?|articles?|links?|stor\w+|news|content))|popup|modal|pagination|skip-?link)(?:$|[\s_-])",
    re.I,
)
HEADER = re.compile(r"(?:^|\s)(?:(?:site|page|top|main|global)[_-]?)?header(?:$|\s)", re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
# Elements that start a block of their own.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Elements that only group others, as sites do with what they add to an article.
BOXES = {"div", "section"}
# An open element that the start of another one ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value.lower() in ROLES):
            return True
        if name in ("class", "id") and (NAMES.search(value) or not in_article and HEADER.search(value)):
            return True
    return False


class _Open:
    """An element whose end has not come yet."""

    __slots__ = ("tag", "first", "hidden", "named", "article", "holds")

    def __init__(self, tag: str, first: int, hidden: bool, named: bool, article: bool):
        self.tag, self.first, self.hidden, self.named, self.article = tag, first, hidden, named, article
        self.holds: list[str] = []  # its blocks of text and the hashes of its elements, in order


def page_blocks(source: str | None) -> tuple[list[str], list[list[int]], list[bool], list[int]]:
    """The blocks of text of a page, in order: texts, hashes of the elements around each, and whether in an article.

    An element's hash covers its tag and all that it contains, nested elements included. Named
    furniture gives no blocks; the hashes of its elements come last, since the same menu or notice
    may stand without a name on another page. Inside an article, only boxes of several blocks count
    as elements around a block: sentences, list items and table cells that many articles share are
    the author's, and so is an article published again beside other content.
    """
    source = source or ""
    texts: list[str] = []
    around: list[list[int]] = []
    inside: list[bool] = []
    furniture: list[int] = []
    stack: list[_Open] = [_Open("", 0, False, False, False)]
    held: dict[bool, list[str]] = {False: [], True: []}  # text of the current block, outside and inside named furniture

    def end_block() -> None:
        top = stack[-1]
        if held[top.named]:
            text = " ".join("".join(held[top.named]).split())
            held[top.named].clear()
            if text:
                top.holds.append(text)
                if not top.named:
                    texts.append(text)
                    around.append([])
                    inside.append(top.article)

    def close(depth: int) -> None:
        while len(stack) > depth:
            top = stack[-1]
            if top.tag in BLOCKS or top.named and not stack[-2].named:
                end_block()
            stack.pop()
            if top.tag not in BLOCKS:
                if top.named == stack[-1].named:
                    stack[-1].holds += top.holds
                continue
            if not top.holds or top.tag in ("html", "body"):
                continue
            mark = xxhash.xxh64_intdigest("\n".join([top.tag, *top.holds]).encode("utf-8", "replace")) - (1 << 63)
            if top.named:
                furniture.append(mark)
            elif not top.article or top.tag in BOXES and len(texts) - top.first > 1:
                for hashes, in_article in zip(around[top.first :], inside[top.first :]):
                    if in_article == top.article:
                        hashes.append(mark)
            if top.named == stack[-1].named:
                stack[-1].holds.append(f"\t{mark}")  # no block of text holds a tab

    at = 0
    size = len(source)
    while at < size:
        found = TAG.search(source, at)
        if (found.start() if found else size) > at and not stack[-1].hidden:
            text = source[at : found.start()] if found else source[at:]
            held[stack[-1].named].append(html.unescape(text) if "&" in text else text)
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag in BLOCKS and not stack[-1].hidden:
                end_block()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    close(depth)
                    break
            continue
        if tag in BLOCKS:
            if not stack[-1].hidden:
                end_block()
            ending = ENDS.get(tag) or {"p"}
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ending:
                    close(depth)
                    break
                if stack[depth].tag in BLOCKS:
                    break
        elif tag == "br":
            held[stack[-1].named].append(" ")
        if tag in RAW:
            ending = re.compile(f"</{tag}\\s*>", re.I).search(source, at)
            at = ending.end() if ending else size
            continue
        if tag in VOID or found[3].endswith("/"):
            continue
        top = stack[-1]
        article = top.article or tag in ("article", "main")
        named = top.named or _is_furniture(tag, found[3], top.article)
        stack.append(_Open(tag, len(texts), top.hidden or tag in HIDDEN, named, article))
    close(1)
    end_block()
    return texts, around, inside, furniture


def host_of(url: Column) -> Column:
    """The host part of a URL in lower case; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]*)", 1))


def _blocks(pages: pd.Series) -> pd.Series:
    parsed = map(page_blocks, pages)
    return pd.Series([[{"text": t, "around": a, "article": i} for t, a, i in zip(*p[:3])] for p in parsed])


def _elements(pages: pd.Series) -> pd.DataFrame:
    """A hash of each page's own text, its article if it marks one up, and the elements that may be the site's.

    A box that makes up most of an article is the article, not a part that the site adds to it.
    """
    rows = []
    for source in pages:
        texts, around, inside, furniture = page_blocks(source)
        article = [t for t, i in zip(texts, inside) if i]
        whole = xxhash.xxh64_intdigest("\n".join(article or texts).encode("utf-8", "replace")) - (1 << 63)
        found = {*furniture, *(mark for marks, i in zip(around, inside) if not i for mark in marks)}
        boxes: Counter[int] = Counter()
        for text, marks, i in zip(texts, around, inside):
            if i:
                boxes.update(dict.fromkeys(marks, len(text)))
        most = sum(map(len, article)) / 2
        found.update(mark for mark, size in boxes.items() if size <= most)
        # The null stands for the page itself.
        rows.append((whole, [None, *found]))
    return pd.DataFrame(rows, columns=["page", "elements"])


def site_templates(pages: DataFrame, url: str = "url", source: str = "html", min_pages: int = 10, min_share: float = 0.3) -> DataFrame:
    """(host, templates): hashes of the elements that recur on many different pages of a host.

    Many are ``min_pages`` at least, and ``min_share`` of the host's pages: on a large host, some
    pages have a heading or a sentence in common by chance. Pages with the same article count once,
    so an article that a site publishes many times is no template.
    """
    elements = F.pandas_udf(_elements, "page bigint, elements array<bigint>")
    counts = materialize(
        pages.select(host_of(F.col(url)).alias("host"), elements(source).alias("found"))
        .select("host", "found.page", F.explode("found.elements").alias("element"))
        .distinct()
        .groupBy("host", "element")
        .count()
        .where(F.col("element").isNull() | (F.col("count") >= min_pages)),
        "element-counts",
    )
    hosts = counts.where(F.col("element").isNull()).select("host", F.col("count").alias("pages"))
    return (
        counts.where(F.col("element").isNotNull())
        .join(hosts, "host")
        .where(F.col("count") >= F.col("pages") * min_share)
        .groupBy("host")
        .agg(F.collect_list("element").alias("templates"))
    )


def main_text(pages: DataFrame, templates: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Add ``text``: the page's article, its blocks joined by empty lines.

    Blocks inside a template of the host go, also from articles. Where the page marks up an
    article, only blocks inside it count. Character references are decoded and white space in a block becomes one
    space. A page that is null, empty or all furniture has an empty text. Repeated rows stay.
    An existing column ``text`` is replaced; other columns are kept.
    """
    kept = [c for c in pages.columns if c not in ("text", source)]
    blocks = F.pandas_udf(_blocks, "array<struct<text:string,around:array<bigint>,article:boolean>>")
    parsed = pages.select(*kept, host_of(F.col(url)).alias("_host"), blocks(source).alias("_blocks"))
    own = F.filter("_blocks", lambda b: ~F.arrays_overlap(b["around"], F.coalesce("_templates", F.array().cast("array<bigint>"))))
    has_article = F.exists("_blocks", lambda b: b["article"])
    return (
        parsed.join(templates.select(F.col("host").alias("_host"), F.col("templates").alias("_templates")), "_host", "left")
        .withColumn("_own", own)
        .withColumn("text", F.array_join(F.transform(F.filter("_own", lambda b: b["article"] | ~has_article), lambda b: b["text"]), "\n\n"))
        .select(*kept, "text")
    )
