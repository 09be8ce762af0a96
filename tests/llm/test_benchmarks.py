import random

import numpy as np
from tallyfold.llm import benchmarks
from tallyfold.llm.benchmarks import find_items, marked_words, without_items


def _tiled(text, item, least):
    """Greedy string tiling as first described: find the longest free match, mark it, start again."""
    free_text, free_item = [True] * len(text), [True] * len(item)
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and free_text[i + n] and free_item[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return free_item.count(False)
        free_text[i : i + n] = free_item[j : j + n] = [False] * n


def test_tiling_equals_marking_one_match_at_a_time():
    rng = random.Random(11)
    for _ in range(300):
        text, item = rng.choices("ab", k=rng.randint(5, 25)), rng.choices("abc", k=rng.randint(5, 25))
        shared = [(i, j) for i in range(len(text) - 4) for j in range(len(item) - 4) if text[i : i + 5] == item[j : j + 5]]
        if shared:
            assert marked_words(len(text), len(item), np.array(shared)) == _tiled(text, item, 5)


def _tables(spark):
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    first, second, padding = words(30), words(24), words(200)
    documents = {
        1: padding[:90] + first + padding[90:],  # whole
        2: first[15:] + padding + first[:15],  # in two parts, out of order
        3: [w.upper() + "!!" for w in second[:14]],  # a little more than half, shouted
        4: second[:9] + padding,  # less than half
        5: padding,
        6: first + second,
    }
    rows = [(i, " ".join(t), "old") for i, t in documents.items()] + [(7, None, None), (8, "", None), (None, " ".join(first), "x")]
    rows += [rows[0]]
    items = [(10, " ".join(first)), (11, " ".join(second)), (12, None), (13, "only four words here"), (14, ""), (10, " ".join(first))]
    return (
        spark.createDataFrame(rows, "doc_id long, text string, item_id string"),
        spark.createDataFrame(items, "item_id int, text string"),
    )


def test_finds_items_whole_reordered_and_in_part(spark, monkeypatch):
    documents, items = _tables(spark)
    expected = [(None, 10), (1, 10), (1, 10), (2, 10), (3, 11), (6, 10), (6, 11)]
    for block in (benchmarks.BLOCK, 100):  # in one block, and in several
        monkeypatch.setattr(benchmarks, "BLOCK", block)
        got = [(r.doc_id, r.item_id) for r in find_items(documents, items).collect()]
        assert sorted(got, key=lambda p: (p[0] or 0, p[1])) == expected
        kept = without_items(documents, items)
        assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [4, 5, 7, 8]


def test_empty_tables(spark):
    documents, items = _tables(spark)
    assert find_items(documents, items.limit(0)).count() == 0
    assert find_items(documents.limit(0), items).count() == 0
    assert without_items(documents, items.limit(0)).count() == documents.count()


def test_short_items_and_items_without_spaces(spark):
    chinese = "这是为测试而写的一个句子没有空格也没有意思"  # made up for the test
    items = spark.createDataFrame([(1, "Yes, of course!"), (2, chinese), (3, "yes"), (4, "?")], "item_id long, text string")
    texts = ["yes of course", "yes of course not", f"前面的话{chinese}后面的话", "YES", "", "?", "one yes among others"]
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in find_items(documents, items).collect())
    assert got == [(0, 1), (2, 2), (3, 3)]
    assert sorted(r.doc_id for r in without_items(documents, items).collect()) == [1, 4, 5, 6]
