import hashlib
import random

from tallyfold.llm.infill import CharIndex, fill_in_middle, restored

# Texts made up for the test.
TEXTS = [None, "", "a", "é", "日本語 and ASCII", "😀", "holds <P> already", "<S", ">S><", "\x00\n ", "x" * 50_000, "né " * 20_000]


def _expected(doc_id, text):
    """The same by slicing characters."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return len(text), "plain", None, None, text
    start, end = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if four % 100 < 20:
        return len(text), "spm", start, end - start, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", start, end - start, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_offsets_equal_those_of_encoded_prefixes():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice("ab é日😀") for _ in range(rng.randint(0, 30)))
        index = CharIndex(text.encode())
        assert index.n_chars == len(text)
        assert [index.offset(i) for i in range(len(text) + 1)] == [len(text[:i].encode()) for i in range(len(text) + 1)]


def test_rows_equal_slicing_and_come_back(spark):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice("ab<PSM> é日😀") for _ in range(rng.randint(1, 60))) for _ in range(400)]
    rows = [(i, text, "kept", 7) for i, text in enumerate(texts)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, form int")
    got = fill_in_middle(table).withColumn("back", restored("output", "form")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, text)
        assert r.back == text and r.source == "kept"
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_are_parameters(spark):
    table = spark.range(200).selectExpr("id", "'some text' text")
    forms = lambda **shares: {r.form for r in fill_in_middle(table, "id", **shares).collect()}
    assert forms(plain=0, suffix_first=0) == {"psm"}
    assert forms(plain=0, suffix_first=100) == {"spm"}
    assert forms(plain=100) == {"plain"}


def test_null_id_and_empty_table(spark):
    table = spark.createDataFrame([(None, "abc")], "doc_id long, text string")
    assert fill_in_middle(table).select(restored("output", "form")).first()[0] == "abc"
    assert fill_in_middle(table.where("false")).count() == 0
