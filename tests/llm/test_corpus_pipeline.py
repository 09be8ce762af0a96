import random

import corpus_pipeline
import pytest


def _prose(rng, n=80):
    return " ".join(f"{rng.choice(['ba', 'ne', 'tor'])}{rng.randint(0, 10**5)}" for _ in range(n))


@pytest.fixture()
def made_up(spark, scratch):
    """A folder of tables made up for the test, and the ids that should be left."""
    rng = random.Random(4)
    clean = [_prose(rng) for _ in range(6)]
    item = _prose(rng, 30)
    footer = "\n".join(_prose(rng, 6) for _ in range(3))
    texts = [*clean[:4], f"{clean[4]}\n{footer}", f"{clean[5]}\n{footer}"]
    rows = [(i, text, "kept") for i, text in enumerate(texts)]
    rows += [(10, clean[0], "copy"), (11, clean[1] + " more", "near copy"), (12, f"{_prose(rng)} {item}", "item")]
    rows += [(13, None, "null"), (14, "", "empty"), (15, "too short", None), (16, "again and " * 4000, "repeats")]
    documents = spark.createDataFrame([(*row, len(row[1] or ""), 7) for row in rows], "doc_id long, text string, source string, n_chars int, row int")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_takes_effect(spark, made_up):
    docs = spark.read.parquet(f"{made_up}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, made_up)
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    good = [*range(6)]
    assert left == [good + [10, 11, 12], good + [11, 12], good + [12], good]
    chars = {r.doc_id: (r.n_chars, len(r.text), "\n" in r.text) for r in docs.collect()}
    assert all(n == m for n, m, _ in chars.values())
    assert chars[4][2] and not chars[5][2]  # the later document has lost the lines that both had


def test_run_returns_ids_of_what_is_left(spark, made_up):
    rows = corpus_pipeline.run(spark, made_up).collect()
    assert sorted(r.doc_id for r in rows) == [*range(6)]
    assert all(r.n_tokens == len(r.piece_ids) > 80 and r.row == 7 for r in rows)


def test_empty_table(spark, made_up):
    docs = spark.read.parquet(f"{made_up}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, made_up)
    assert docs.count() == 0
