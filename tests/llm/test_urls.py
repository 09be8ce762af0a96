from tallyfold.llm import urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/es/ok"), ("block", "com/de/")]


def test_rules_then_the_list(spark):
    rows = [
        ("https://A.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/es/ok/2", "example.org", "/es/ok/2", "example.org/es/ok", "block"),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://b.org", "b.org", "", None, "allow"),
        ("http://x.com/de/", "x.com", "/de/", "com/de/", "block"),
        ("http://www.bad.net/a.html?x=1", "www.bad.net", "/a.html", None, "block"),
        ("HTTP://BAD.net/a/", "bad.net", "/a/", None, "block"),
        ("http://bad.net/A", "bad.net", "/A", None, "allow"),
        ("x://y.net?u=http://bad.net/a", "y.net", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = spark.createDataFrame([(i, r[0], "old") for i, r in enumerate(rows)], "id int, url string, rule string")
    listed = spark.createDataFrame([("bad.net/a",), ("bad.net/a",), (None,)], "url string")
    got = {r.id: (r.url, r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, listed, RULES).collect()}
    assert got == dict(enumerate(rows))


def test_filter_passes_all_listed_and_few_others(spark):
    listed = spark.range(6000).selectExpr("concat('h.net/', id) AS url")
    others = spark.range(6000, 26000).selectExpr("concat('h.net/', id) AS url")
    blocks = 6000 // urls.PER_BLOCK
    bits = urls.bloom_filter(listed, blocks)
    for rows, low, high in ((listed, 6000, 6000), (others, 0, 1200)):
        block, chosen = urls._block_and_bits(urls.F.xxhash64("url"), blocks)
        keyed = rows.select(block.alias("block"), chosen.alias("chosen")).join(bits, "block")
        assert low <= keyed.where("bits & chosen = chosen").count() <= high


def test_empty_tables(spark):
    none = spark.createDataFrame([], "url string")
    assert urls.judge(none, none, RULES).count() == 0
    some = spark.createDataFrame([("http://a.net/x",)], "url string")
    assert urls.judge(some, none, RULES).head().verdict == "allow"
