import random

import pytest
from tallyfold.llm import secrets

# All secrets here are made up for the test.
WORDS = ["harbour", "lantern", "meadow", "silver", "winter"]


def _finding(rng):
    """A random candidate with its surroundings, and whether it is a secret."""
    kind = rng.randrange(5)
    some = lambda signs, n: "".join(rng.choice(signs) for _ in range(n))
    before, after = (" ".join(rng.choices(WORDS, k=3)) for _ in range(2))
    if kind == 0:
        return f'{before} token = "', some("0123456789abcdef", 40), f'" {after}', 1
    if kind == 1:
        return f"{before} password=", some("abcdefgHIJKLMN0123456789", rng.randint(16, 24)), f" {after}", 1
    if kind == 2:
        return f"{before} ", some("0123456789", 16), f" {after}", 0
    if kind == 3:
        return f"{before} commit ", some("0123456789abcdef", 40), f" {after}", 0
    return f"{before} ", "".join(rng.choices(WORDS, k=4)), f" {after}", 0


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(f"src/app{i % 7}.py", *_finding(rng)) for i in range(600)] + [("x", "a", "b", "c", None)]
    return secrets.train(spark.createDataFrame(rows, "path string, before string, candidate string, after string, is_secret int"), WORDS)


def test_accuracy_on_findings_not_learned_from(spark, model):
    rng = random.Random(2)
    rows = [(i, "".join(found[:3]), "src/other.py", found[3], 0.5) for i, found in enumerate(_finding(rng) for _ in range(300))]
    documents = spark.createDataFrame(rows, "doc_id int, text string, source string, label int, score double")
    found = secrets.candidates(documents)
    assert found.count() == 300
    kept = {r.doc_id for r in secrets.secrets(found, model, WORDS).collect()}
    assert sum((i in kept) == bool(label) for i, _, _, label, _ in rows) >= 294


def test_candidates_and_their_surroundings(spark):
    a, b = "a1" * 8, "Z" * 5000
    rows = [(1, f"key={a} and\n{b}", None), (2, None, "p"), (3, "", "p"), (4, "short words only", "p"), (None, a, "p"), (5, f"{a} {a}", "p")]
    found = secrets.candidates(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: (r[0] or 0, r[2])) == [
        (None, "p", 0, "", a, ""), (1, "", 0, "key=", a, " and\n"), (1, "", 1, " and\n", b, ""),
        (5, "p", 0, "", a, " "), (5, "p", 1, " ", a, ""),
    ]


def test_short_passwords_and_those_with_other_signs_are_candidates(spark):
    text = """password=Tr0ub4.x, then "API_KEY": "a.b@c$d!", secret : 'it"s-me' pwd=brief monkey business; Token: x!{}""".format("y" * 20)
    found = secrets.candidates(spark.createDataFrame([(1, text, "p")], "doc_id int, text string, source string"))
    assert [r.candidate for r in found.orderBy("place").collect()] == ["Tr0ub4.x", "a.b@c$d!", 'it"s-me', "x!" + "y" * 20]


def test_dictionary_has_the_words_of_most_texts(spark):
    texts = spark.createDataFrame([("Meadow meadow MEADOW",), ("silver été seen",), ("Silver, seen été",), (None,)], "text string")
    assert secrets.dictionary(texts, size=2) == ["seen", "silver"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id int, text string, source string")
    found = secrets.candidates(none)
    model = secrets.train(found.selectExpr("*", "1 as is_secret"), secrets.dictionary(none))
    assert secrets.secrets(found, model, []).count() == 0
