import re
from collections import Counter

from tallyfold.llm import quality

# Texts made up for the test.
MADE_UP = [
    None, "", " \n\t ", "one", "a b", "a b c", "a b c a b c", "a a a a a a", "x\ny\n\nx\n \nx", "# * $ % & | < > é",
    "a b c d " * 30, "WORDS IN CAPITALS " + "AND MORE " * 40, "\x0b\x0cword\u00a0word\r", "the same " * 5000,
    " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i % 41}" for i in range(80)),
]


def _expected(text):
    text = text or ""
    words = re.findall("[^\\x20\\x09-\\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\\x20\\x09-\\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if count[window] > 1 for k in range(3)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(spark):
    rows = [(i, text, "kept", "old") for i, text in enumerate(MADE_UP)]
    table = spark.createDataFrame(rows, "doc_id int, text string, row string, n_words string")
    got = quality.ledger(table).collect()
    assert len(got) == len(MADE_UP)
    for r in got:
        found = r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words
        assert found == _expected(MADE_UP[r.doc_id]), MADE_UP[r.doc_id]
        assert r.row == "kept"


def test_policies_and_what_each_rule_costs(spark):
    texts = [" ".join(f"word{i}" for i in range(60)), "short", "$ " * 60, None]
    judged = quality.ledger(spark.createDataFrame([(t,) for t in texts], "text string"))
    kept = [r[0] for r in judged.select(~quality.fails()).collect()]
    assert kept == [True, False, False, False]
    costs = {r.rule: (r.fail, r.fail_only_this) for r in quality.rejected_by_rule(judged, version=1).collect()}
    assert costs == {"too_short": (2, 2), "repeats_itself": (1, 1)}


def test_empty_table(spark):
    assert quality.ledger(spark.createDataFrame([], "text string")).count() == 0
