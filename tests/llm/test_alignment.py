import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyfold.llm import alignment
from tallyfold.llm.pieces import MODEL_FILE, read_model

# Texts made up for the test.
TEXTS = [None, "", " ", "a", "the end of the line", "the end of the line", "▁", "a ▁ b", "<|endoftext|> <s>", "日本語のテキスト 😀é", "\n\n  x\t", "naïve " * 800]


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTES_FILE))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, MODEL_FILE))


def _tokens(libraries, text):
    """Ids with their spans in bytes, as the libraries give them."""
    a, b = libraries
    if not text or "▁" in text:
        return [], []
    sizes = alignment.aligner(alignment.read_vocabulary(), read_model())
    out = []
    for ids, size in ((a.encode(" " + text, add_special_tokens=False).ids, sizes._a_sizes), (b.encode(text), sizes._b_sizes)):
        ends = np.cumsum(size[ids]).tolist()
        assert ends[-1] == len((" " + text).encode())
        out.append([*zip(ids, [0, *ends[:-1]], ends)])
    return out


def _expected(libraries, texts):
    tokens = [_tokens(libraries, text) for text in texts]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in tokens]
    counts = Counter(link for own in links for link in own)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    for (a, b), own in zip(tokens, links):
        groups, common = [], {e for *_, e in a} & {e for *_, e in b}
        start = 0
        for end in sorted(common):
            side = lambda tokens: ",".join(str(i) for i, s, _ in tokens if start <= s < end)
            groups.append(f"{side(a)}|{side(b)}")
            start = end
        written = ";".join(groups)
        yield (len(a), len(b), len(groups), len(own), hashlib.sha256(written.encode()).hexdigest() if written else "", written,
               sum(counts[link] == highest[link[1]] for link in own), sum(counts[link] for link in own))


def test_galloping_equals_binary_search():
    rng = np.random.default_rng(1)
    for _ in range(500):
        a, b = (np.unique(rng.integers(1, 200, rng.integers(0, 90))) for _ in range(2))
        assert (alignment.overtaken(a, b) == np.searchsorted(b, a)).all()


def test_equals_comparing_all_tokens(spark, libraries, monkeypatch):
    rng = random.Random(6)
    words = ["the", "nation", "é", "日本", "-", "12", "\n", " ", "antidis", "ment", "😀"]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 30))) + rng.choice(["", "\n", "  "]) for _ in range(150)]
    monkeypatch.setattr(alignment, "BLOCK", 1000)  # so that pairs are counted over many blocks
    table = spark.createDataFrame([(i, text, "kept", -1) for i, text in enumerate(texts)], "doc_id long, text string, block string, n_a int")
    got = alignment.align_texts(table.repartition(3), alignment.read_vocabulary(), read_model(), keep_groups=True).collect()
    expected = [*_expected(libraries, texts)]
    assert sorted(r.doc_id for r in got) == [*range(len(texts))]
    for r in got:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.groups, r.n_best, r.count_sum) == expected[r.doc_id], texts[r.doc_id]
        assert r.block == "kept"


def test_empty_table(spark):
    table = spark.createDataFrame([], "text string")
    assert alignment.align_texts(table, alignment.read_vocabulary(), read_model()).count() == 0
