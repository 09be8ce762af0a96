import hashlib
import random

import pytest

from tallyfold.llm.pieces import PieceEncoder, encode_texts, read_model

MADE_UP = [
    None, "", " ", "  ", "\n", "a  b", "\tend ", "<s> </s> <0x41>", "▁ ▁▁", "\x00", "日本語 text", "😀é",
    "word " * 3000, " " * 40 + "x", "x" * 5000,
]


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(read_model())


def _check(encoder, text):
    ids = encoder._library.encode(text)
    assert encoder.encode(text) == (ids, ",".join(map(str, ids))), repr(text)


def test_ids_equal_the_library_on_random_text(encoder):
    rng = random.Random(7)
    letters = "abcdethinog  \n\t.,▁😀ß中0129-'<>\x00"
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 40)))
        _check(encoder, text)


def test_runs_of_spaces(encoder):
    for n in range(70):
        for text in (" " * n, " " * n + "the", "a" + " " * n + "é"):
            _check(encoder, text)


def test_table_of_odd_rows(spark, encoder):
    rows = [(i, t, "kept", -1) for i, t in enumerate(MADE_UP)] + [(None, "twice", None, 0)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, row string, n_tokens int")
    got = encode_texts(table, read_model(), keep_ids=True).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "twice" if r.doc_id is None else MADE_UP[r.doc_id] or ""
        ids = encoder._library.encode(text)
        assert r.piece_ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded == (encoder._library.decode(ids) if ids else "")
        assert r.row == (None if r.doc_id is None else "kept")


def test_empty_table(spark):
    table = spark.createDataFrame([], "text string")
    assert encode_texts(table, read_model()).count() == 0
