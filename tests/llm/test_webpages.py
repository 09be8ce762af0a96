import random
from functools import lru_cache

import pytest

from tallyfold.llm.webpages import common_lines, lines_of, main_texts

# Pages made up for the test.
ARTICLE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>no";</script></head>
<body class="has-sidebar"><nav><ul><li>No</li></ul></nav><!-- <article>no --><div class="top ad"><div>no</div>no</div>
<article class=post><h1>A &amp; <b>b</b>&eacute;</h1><p><b>One
 two<br>three<p title="a>b">x&nbsp;&#x41;<span id='comment-count'>no</span> y<form>no</form></p>
<section id="comments"><article>no</article></section></article><footer>&copy; no</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert lines_of(ARTICLE) == (["A & bé", "One two", "three", "x A y"], True)


def test_broken_pages():
    assert lines_of("") == ([], False)
    assert lines_of("just text &am") == (["just text &am"], False)
    assert lines_of("<div class='ad'>no<article>yes<p>and this <foot") == (["yes", "and this"], True)
    assert lines_of("<article>a < b, c<d e") == (["a < b, c"], True)
    assert lines_of("<p>a<script>no") == (["a"], False)


@pytest.mark.parametrize("html", [
    "<main class='layout with-sidebar'><p>yes</main>",
    "<div class='page no-sidebar'><article>yes</article></div>",
    "<div class='page no-sidebar'><p>yes</div>",
    "<article><p class=share>no<p>yes</article>",
    "<article><p class=share>no <b>no</b><div>yes</div></article>",
    "<article><ul><li class=ad>no<ul><li>no</ul>no<li>yes</ul></article>",
    "<article><ul><li class=ad>no</ul>yes</article>",
    "<article><table><tr><td class=ad>no<table><tr><td>no</table><td>yes</table></article>",
    "<aside><article>no</article></aside><article>yes</article>",
    "<nav><article>no</nav><div class=site-header>no</div><main id=main-content>yes</main>",
    "<form id=page><nav>no</nav><article>yes</article></form>",
    "<article>yes</article><article class=comment>no</article>",
])
def test_layouts_keep_their_article(html):
    assert lines_of(f"<body>{html}</body>")[0] == ["yes"]


def test_common_lines_are_a_longest_common_subsequence():
    def longest(a, b):
        @lru_cache(None)
        def at(i, j):
            if i == len(a) or j == len(b):
                return 0
            return 1 + at(i + 1, j + 1) if a[i] == b[j] else max(at(i + 1, j), at(i, j + 1))

        return at(0, 0)

    rng = random.Random(4)
    for _ in range(300):
        a, b = (rng.choices("abcde", k=rng.randint(0, 12)) for _ in "ab")
        found = common_lines(a, b)
        rest = iter(b)
        assert found == sorted(set(found)) and all(a[i] in rest for i in found) and len(found) == longest(a, b)


def test_pages_without_article_are_compared_with_their_neighbour(spark):
    page = lambda *lines: "".join(f"<p>{line}</p>" for line in ("Site name", *lines, "All rights reserved"))
    rows = [
        (1, "http://a.org/x/1", page("first page with text of its own"), "old"),
        (2, "http://a.org/x/2", page("second page with text of its own"), "old"),
        (3, "http://b.org/x", page("the only page of its host"), "old"),
        (4, "http://c.org/1", page("equal pages tell nothing about one another"), "old"),
        (5, "http://c.org/1?again", page("equal pages tell nothing about one another"), "old"),
        (6, "http://a.org/x/3", ARTICLE, "old"), (7, None, None, None), (None, "", "", None), (None, "", "", None),
    ]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string").coalesce(1)
    got = sorted((r.page_id or 0, r.text, r.n_chars) for r in main_texts(table).collect())
    whole = "Site name {} All rights reserved".format
    texts = [
        "", "", "first page with text of its own", "second page with text of its own", whole("the only page of its host"),
        whole("equal pages tell nothing about one another"), whole("equal pages tell nothing about one another"),
        "A & bé One two three x A y", "",
    ]
    assert got == [(i, t, len(t)) for i, t in zip([0, 0, 1, 2, 3, 4, 5, 6, 7], texts)]
    assert main_texts(table.limit(0)).count() == 0


def test_long_menus_go_from_short_pages_and_copies_however_pages_are_dealt_out(spark):
    menu = "".join(f"<p>Menu entry number {i} of the site</p>" for i in range(30))
    page = lambda i: (i, f"http://a.org/{i:02}", f"{menu}<p>text {i // 3}</p>")  # three copies of each
    table = spark.createDataFrame([page(i) for i in range(24)], "page_id long, url string, html string")
    for tasks in (1, 7):
        got = {r.page_id: r.text for r in main_texts(table.repartition(tasks)).collect()}
        assert got == {i: f"text {i // 3}" for i in range(24)}


def test_an_edited_copy_does_not_empty_a_page(spark):
    texts = ["Site<p>long story<p>more of it<p>old end", "Site<p>long story<p>more of it<p>new end", "Site<p>other"]
    rows = [(i, f"http://a.org/{i}", html) for i, html in enumerate(texts)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "long story more of it old end", 1: "long story more of it new end", 2: "other"}


def test_marked_articles_are_compared_with_those_of_neighbours(spark):
    notice, again = "<article>Offices closed on Monday</article>", "<p>As told before.</p>"
    page = lambda text: f"{notice}<article><h1>{text}</h1>{again}</article>"
    rows = [(i, f"http://a.org/{i}", page(f"story {i}")) for i in range(4)]
    # Pages that differ only in an article of others keep what they have.
    rows += [(4 + i, f"http://b.org/{i}", notice + more) for i, more in enumerate(["", "<article>x</article>", "<article>y</article>"])]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story {i} As told before." for i in range(4)} | {4: "Offices closed on Monday", 5: "x", 6: "y"}
