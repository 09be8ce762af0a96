"""The main text of web pages.

A page's text is cut into lines, one for each block. Menus, headers, footers, sidebars, notices, adverts, forms,
scripts, styles and reader comments are left out by their markup. Each page is then compared with the two
pages of the same host that have the nearest URLs, one before and one after it where there are: a longest common
subsequence aligns their lines, and lines that all have belong to the site, not to the page. One neighbour
alone may be an edited copy. Where the page marks articles, only their lines are compared, and an article stays
whole if any of its lines is the page's own: two articles may share a line, but a notice or teaser that the site
marks as an article on every page goes.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html import unescape
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.text import stored
from tallyfold.llm.urls import host, path

#: Elements that never belong to the main text, and words that mark such elements in class, id or role.
LEFT_OUT = frozenset(
    "aside button datalist dialog footer form header iframe menu nav noscript object select svg template".split()
)
LEFT_OUT_MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "popup promo promoted related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words before such a word that make it tell of a page's layout, as in ``with-sidebar``.
LAYOUT_WORDS = frozenset("has hide is no show with without".split())
#: Elements left out that can hold a page's article all the same.
HOLDERS = frozenset(["form"])
#: Elements whose end tag is often omitted, with those that end them; a paragraph ends at any block.
ENDED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
}
LISTS = frozenset("dl menu ol table ul".split())
#: Elements that do not interrupt a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _is_left_out(name: str, attributes: str) -> bool:
    if name in LEFT_OUT:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    for mark in " ".join(chain.from_iterable(_MARKS.findall(attributes))).lower().split():
        words = re.split("[_-]+", mark) if name != "article" else [mark]
        if any(word in LEFT_OUT_MARKS and before not in LAYOUT_WORDS for before, word in zip(["", *words], words)):
            return True
    return False


def _ends(skipped: str, depth: int, name: str, is_end: bool) -> bool:
    """Whether a tag ends an element whose own end tag is omitted; ``depth`` counts the lists in it from 1."""
    if skipped == "p":
        return name not in INLINE and not (is_end and name == "p")
    return skipped in ENDED_BY and depth == 1 and (name in LISTS if is_end else name in ENDED_BY[skipped])


def lines_by_article(html: str) -> tuple[list[str], list[int]]:
    """The lines of a page that can be main text, and for each the number of its article, 0 if the page marks none."""
    lines: list[str] = []  # of the whole page, until an article begins
    articles: list[int] = []
    parts: list[str] = []
    marked, inside, skipped, depth, at = 0, 0, "", 0, 0  # marked counts the articles so far

    def end_line():
        if line := " ".join(unescape("".join(parts)).split()):
            lines.append(line)
            articles.append(marked)
        parts.clear()

    for tag in _MARKUP.finditer(html):
        if not skipped and (inside or not marked):
            parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name in INLINE and not skipped and not tag["rest"].strip():
            continue
        if name not in INLINE:
            end_line()
        main = name in ("article", "main")
        if skipped and _ends(skipped, depth, name, bool(tag["end"])):
            skipped = ""
        if skipped and not (main and not marked and (skipped in HOLDERS or skipped not in LEFT_OUT)):
            if name == skipped and (skipped not in ENDED_BY or depth == 1) or skipped in ENDED_BY and name in LISTS:
                depth += -1 if tag["end"] else 1
                skipped = skipped if depth else ""
        elif tag["end"]:
            inside -= main and inside > 0
        elif name not in VOID and _is_left_out(name, tag["rest"]):
            skipped, depth = name, 1
        elif main:
            if not marked:
                lines.clear()
                articles.clear()
            marked, inside, skipped = marked + (not inside), inside + 1, ""
    if not skipped and (inside or not marked):
        parts.append(html[at:])
    end_line()
    return lines, articles


def lines_of(html: str) -> tuple[list[str], bool]:
    """The lines of a page that can be main text, and whether the page marks its article."""
    lines, articles = lines_by_article(html)
    return lines, any(articles)


def common_lines(a: list, b: list) -> list[int]:
    """Places in ``a`` of a longest common subsequence of both."""
    places = defaultdict(list)
    for j in range(len(b) - 1, -1, -1):
        places[b[j]].append(j)
    # For each length, the common subsequence that ends earliest in b, as a chain of places in a.
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            elif j < ends[k]:
                ends[k], chains[k] = j, link
    found, link = [], chains[-1] if chains else None
    while link:
        found.append(link[0])
        link = link[1]
    return found[::-1]


def own_lines(lines: list, articles: list[int], others: list[list]) -> list[bool]:
    """For each line whether it is the page's own: not every other page has it, or not all of its article.

    All are, if there are no others. A page keeps its articles if the others have all of them.
    """
    shared = set.intersection(*(set(common_lines(lines, other)) for other in others)) if others else ()
    own = [i not in shared for i in range(len(lines))]
    if not any(articles):
        return own
    found = {article for article, is_own in zip(articles, own) if is_own}
    return [article in found or not found for article in articles]


def _split(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([lines_by_article(page or "") for page in html], columns=["lines", "articles"])


def _own(lines: pd.Series, articles: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
    others = ([page.tolist() for page in pair if page is not None] for pair in zip(before, after))
    return pd.Series([own_lines(page.tolist(), marks.tolist(), pages) for page, marks, pages in zip(lines, articles, others)], dtype=object)


def _compared(pages: DataFrame) -> DataFrame:
    """For each host and digest of lines that has lines of its site: which lines are its own.

    Pages are compared with the host's neighbouring pages, those that mark articles and the others apart.
    Equal pages count as one, at the place of the first, so neighbours always differ. Numbers that run
    on over all tasks tell who they are, however the pages are dealt out. Hashes stand for the lines.
    """
    hashes = F.transform("lines", lambda line: F.xxhash64(line)).alias("lines")
    marked = (F.element_at("articles", 1) > 0).alias("marked")
    pages = pages.where(F.size("lines") > 0).select("host", "path", "id", "digest", marked, hashes, "articles")
    first = pages.groupBy("host", "marked", "digest").agg(F.min(F.struct("path", "id", "lines", "articles")).alias("first"))
    order = ("host", "marked", "path", "id", "digest")
    dealt = first.select("host", "marked", "digest", "first.*").repartitionByRange(*order).sortWithinPartitions(*order)
    at = F.monotonically_increasing_id().alias("at")
    dealt = stored(dealt.select("host", "marked", "digest", "lines", "articles", at), "pages-in-order")
    task = F.shiftright("at", 33).alias("task")
    sizes = dealt.groupBy(task).count()
    ahead = sizes.select("task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("ahead"))
    number = (F.col("ahead") + F.col("at").bitwiseAND(F.lit(2**33 - 1))).alias("number")
    numbered = dealt.withColumn("task", task).join(F.broadcast(ahead), "task").select("host", "marked", "digest", "lines", "articles", number)
    beside = lambda step, name: numbered.select("host", "marked", (F.col("number") + step).alias("number"), F.col("lines").alias(name))
    both = numbered
    for step, name in ((1, "before"), (-1, "after"), (2, "further_before"), (-2, "further_after")):
        both = both.join(beside(step, name), ["host", "marked", "number"], "left")
    # The first and the last page of a host have two neighbours on one side.
    pair = F.coalesce("before", "further_after"), F.coalesce("after", "further_before")
    own = both.select("host", "digest", F.pandas_udf(_own, "array<boolean>")("lines", "articles", *pair).alias("own"))
    return stored(own.where(F.array_contains("own", False)), "own-lines")


def main_texts(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """For each row its id, url, text and n_chars, the length of the text.

    White space within a line is one space, and so is what joins the lines. The text is empty if the
    page is null or has none, or only lines of its site. Equal pages of a host have equal texts.
    """
    split = F.pandas_udf(_split, "lines array<string>, articles array<int>")
    rows = pages.select(
        F.col(id).alias("id"), F.col(url).alias("url"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"),
        split(html).alias("page"),
    )
    rows = rows.select("id", "url", "host", "path", "page.*", F.xxhash64("page.lines", "page.articles").alias("digest"))
    # Pages are split twice: reading them again takes less disk than keeping the lines of all.
    found = rows.join(_compared(rows), ["host", "digest"], "left")
    is_own = lambda line, i: F.coalesce(F.get("own", i), F.lit(True))
    texts = found.select("id", "url", F.array_join(F.filter("lines", is_own), " ").alias("text"))
    return texts.select(F.col("id").alias(id), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
