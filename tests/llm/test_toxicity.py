import math
import random

import pytest
from tallyfold.llm.toxicity import sample_of_label, score_texts, subwords, train

INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def _texts(n, seed):
    """Made-up texts of random syllables, every other one with a few insults."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "ne", "tor", "li", "mu", "ske"]) for _ in range(rng.randint(1, 4)))
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 200))]
        for _ in range(i % 2 * (2 + len(words) // 40)):
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        yield " ".join(words), i % 2


@pytest.fixture(scope="module")
def model():
    return train(*zip(*_texts(400, 1)))


def test_accuracy_on_texts_not_learned_from(spark, model):
    rows = [(i, text, label, "old") for i, (text, label) in enumerate(_texts(200, 2))]
    scored = score_texts(spark.createDataFrame(rows, "doc_id int, text string, label int, score string"), model).collect()
    assert sum((r.score >= 0.5) == r.label for r in scored) >= 196


def test_misspelt_insults_lean_to_their_right_spelling(model):
    wrong, right, clean = model.of_words(["blokhead", "blockhead", "batorne"])
    assert clean < wrong < right


def test_few_labelled_texts_are_enough():
    model = train(*zip(*_texts(40, 1)))
    insults, clean = model.of_words(INSULTS), model.of_words(["batorne", "limuske", "nelitor"])
    assert min(insults) > max(clean)


def test_rare_insults_have_a_weight():
    texts, labels = map(list, zip(*_texts(400, 1)))
    for i in range(1, 11, 2):  # few toxic texts have this one, and no other
        texts[i] = " ".join("rapscallion" if word in INSULTS else word for word in texts[i].split())
    rare, clean = train(texts, labels).of_words(["rapscallion", "batorne"])
    assert rare > max(clean, 0)


def test_subwords_of_each_word_in_order():
    buckets, word = subwords(["ab", "é"])
    assert word.tolist() == [0] * 4 + [1] * 2  # the word and its n-grams: <ab ab> <ab>, and <é>
    assert subwords(["é", "ab"])[0][:2].tolist() == buckets[4:].tolist()


def test_odd_rows(spark, model):
    rows = [(None, None), (1, ""), (1, " \n"), (2, "blockhead " * 5000)]
    scored = [r.score for r in score_texts(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()]
    assert scored[0] == scored[1] == scored[2] < 0.5 < scored[3] and all(map(math.isfinite, scored))
    assert score_texts(spark.createDataFrame([], "text string"), model).count() == 0


def test_sample_and_labels_that_tell_nothing(spark):
    documents = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1), (9, 0), (3, None)], "doc_id int, toxic int")
    texts, found = sample_of_label(documents, labels)
    assert sorted(zip(texts, found)) == [("", 0), ("a", 1), ("b", 1)]
    assert train([], []).of_words(["a"]).tolist() == [0] and train(["a"], [0]).bias < 0 < train(["a"], [1]).bias
