import hashlib
import random
import re
from collections import Counter

from tallyfold.llm.hashing import word_hashes
from tallyfold.llm.passages import remove_repeated_passages


def _expected(texts, window):
    words = [re.findall("[^\x20\x09-\x0d]+", text or "") for text in texts]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if count[tuple(w[i : i + window])] > 1 for k in range(window)}
        kept = " ".join(word for i, word in enumerate(w) if i not in gone)
        yield len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()


def test_equals_counting_all_windows(spark):
    rng = random.Random(5)
    fresh = lambda n: " ".join(rng.choice("abcdefgéß") * rng.randint(1, 4) for _ in range(n))
    passage, long = fresh(35), fresh(90)
    texts = [fresh(rng.randint(0, 120)) for _ in range(40)]
    texts += [f"{fresh(20)}\n{passage.replace(' ', '  ')} {fresh(9)}", f"x {passage}", f"{fresh(50)} {long} y", long, long[3:]]
    texts += [" ".join(passage.split()[:34]), f"{passage} z {passage}", "a " * 20000, "a " * 34, "b " * 36]
    texts += [None, None, "", " \n", "one", "same row " * 30, "same row " * 30, "\x00    "]
    rows = [(i // 2, text, "extra") for i, text in enumerate(texts)] + [(None, passage, None)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = Counter((r.doc_id, r.n_words, r.n_removed, r.kept, r.kept_sha256) for r in remove_repeated_passages(table).collect())
    expected = _expected([r[1] for r in rows], 35)
    assert got == Counter((r[0], *e) for r, e in zip(rows, expected))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_word_hashes_depend_on_the_word_alone():
    words = ["a", "ab", "ba", "a\x00", "\x00a", "é", "aa", "aaa", "x" * 3000]
    hashes = word_hashes(" ".join(words).encode()).tolist()
    assert len(set(hashes)) == len(words)
    assert word_hashes("\n\t ".join(reversed(words)).encode()).tolist() == hashes[::-1]
