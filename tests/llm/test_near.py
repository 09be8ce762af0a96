import random

from tallyfold.llm.near import components, near_duplicate_classes, one_of_each, shingles


def _classes(texts):
    """Connected groups by comparing every pair."""
    sets = [set(shingles(t or "").tolist()) or {("text", t or "")} for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def _texts():
    rng = random.Random(21)
    fresh = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    texts = [" ".join(fresh(rng.randint(1, 80))) for _ in range(20)] + [None, "", "", " ", "one two", "one two", "one  two", "one"]
    for size in (40, 150, 400):  # copies with one to a few words changed, also copies of copies
        family = [fresh(size)]
        for _ in range(25):
            copy = list(rng.choice(family))
            for _ in range(rng.randint(0, size // 45 + 1)):
                copy[rng.randrange(size)] = fresh(1)[0]
            family.append(copy)
        texts += [" ".join(t) for t in family]
    return texts + ["same word " * 4000] * 3


def test_classes_equal_comparing_all_pairs(spark):
    texts = _texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    expected = _classes(texts)
    got = {r.doc_id: (r.class_id, r.n_in_class) for r in near_duplicate_classes(table).collect()}
    assert got == {i: (r, expected.count(r)) for i, r in enumerate(expected)}
    kept = one_of_each(table)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_rows_without_id_and_equal_rows(spark):
    table = spark.createDataFrame([(None, "a b c d e f")] * 3 + [(5, "a b c d e f"), (None, "other")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in one_of_each(table).collect()) == [(0, "other"), (5, "a b c d e f")]
    assert one_of_each(table.limit(0)).count() == near_duplicate_classes(table.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(300, 300)]
    random.Random(2).shuffle(links)
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}


def test_copies_of_texts_without_spaces(spark):
    rng = random.Random(8)
    fresh = lambda n: "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(n))  # made up, without a meaning
    texts = []
    for _ in range(3):
        text = fresh(300)
        texts += [text, text[:90] + fresh(1) + text[91:], text[:200] + "。" + text[200:]]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(table).collect()} == {i: i - i % 3 for i in range(9)}
