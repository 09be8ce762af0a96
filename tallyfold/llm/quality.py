"""Quality rules kept as a ledger: each rule is judged once, policies are applied afterwards.

``ledger`` measures every text and stores one bit for each rule that it fails. A policy is a named
version of which rules count. Applying one, or asking what each of its rules costs, reads only the
bits, never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.text import HAS_WORD, words

#: Words in a window whose repetition within a text counts.
WINDOW = 3

#: Rules in bit order: name and the SQL condition, over the measures, under which a text fails.
#: New rules go at the end, so that bits stored earlier keep their meaning.
RULES = (
    ("too_short", "n_words < 50"),
    ("repeats_itself", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("mostly_capitals", "2 * n_capitals > word_chars"),
)

#: The rules that reject a text, by policy version. repeated_lines is only recorded: what it alone
#: would reject are short good texts with a refrain.
POLICIES = {
    1: ("too_short", "repeats_itself"),
    2: ("too_short", "repeats_itself", "many_symbols", "odd_word_length", "mostly_capitals"),
}
CURRENT = 2

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def rule_bits(version: int) -> int:
    """The bits of the rules that count under a policy."""
    order = [name for name, _ in RULES]
    return sum(1 << order.index(name) for name in POLICIES[version])


def measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the text replaced by its measures, all long.

    n_words; word_chars, the characters in words; n_symbols; n_capitals; n_lines, the lines that hold
    a word; n_dup_lines, those equal to an earlier one; n_repeat_words, the words in windows of three
    that occur twice or more in the text. All are 0 for a null or empty text. Columns of
    ``documents`` that already have one of these names are replaced.
    """
    others = [c for c in documents.columns if c != text and c not in MEASURES]
    full = F.coalesce(F.col(text), F.lit(""))
    w, s, p, bits = F.col("w"), F.col("s"), F.col("p"), F.col("bits")
    number = lambda column: column.cast("long")
    shift = lambda direction, value: F.call_function(f"shift{direction}", value, bits)
    split = documents.select(
        (F.struct(*others) if others else F.lit(None)).alias("row"),
        words(text).alias("w"),
        F.filter(F.split(full, "\n"), lambda line: line.rlike(HAS_WORD)).alias("lines"),
        F.regexp_count(full, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(full, F.lit("\\p{Lu}")).alias("n_capitals"),
    ).withColumn("bits", F.length(F.bin(F.size(w))))  # enough for any place in the text
    # A number for each window: the upper bits of its hash, then its place. Sorted, equal windows are
    # neighbours; only their places are kept.
    window = lambda word, i: shift("left", shift("rightunsigned", F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2))))
    windows = F.transform(w, lambda word, i: window(word, i).bitwiseOR(i.cast("long")))
    same = lambda x, y: shift("rightunsigned", x) == shift("rightunsigned", y)
    repeated = F.filter(
        s, lambda x, i: F.coalesce(same(x, F.get(s, i + 1)), F.lit(False)) | F.coalesce(same(x, F.get(s, i - 1)), F.lit(False))
    )
    place = lambda x: x - shift("left", shift("rightunsigned", x))
    # Each repeated window covers as many words as lie before the next one, at most its own.
    new_words = F.transform(p, lambda x, i: F.least(F.get(p, i + 1) - x, F.lit(WINDOW)))
    return (
        split.withColumn("s", F.sort_array(F.slice(windows, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))))
        .withColumn("p", F.sort_array(F.transform(repeated, place)))
        .select(
            *([F.col("row")[c].alias(c) for c in others]),
            # Through inline, filters on measures read them; otherwise each one would compute them anew.
            F.inline(F.array(F.struct(
                number(F.size(w)).alias("n_words"),
                number(F.length(F.array_join(w, ""))).alias("word_chars"),
                number(F.col("n_symbols")).alias("n_symbols"),
                number(F.col("n_capitals")).alias("n_capitals"),
                number(F.size("lines")).alias("n_lines"),
                number(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                F.aggregate(new_words, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
            ))),
        )
    )


def ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """``measures`` and failed_rules, the bits of the rules that each text fails."""
    failed = sum((F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, (_, rule) in enumerate(RULES)), F.lit(0))
    return measures(documents, text).withColumn("failed_rules", failed)


def fails(version: int = CURRENT) -> Column:
    """Whether a ledger's text fails a rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_bits(version))) != 0


def rejected_by_rule(judged: DataFrame, version: int = CURRENT) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only this rule rejects.

    The second is what leaving the rule out would let through. Texts are first counted by their
    bits, so that only one row for each combination of rules is looked at.
    """
    counted = judged.groupBy(F.col("failed_rules").bitwiseAND(F.lit(rule_bits(version))).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit"))
                      for i, (name, _) in enumerate(RULES) if name in POLICIES[version]))
    of_rule = counted.select("bits", "count", F.inline(rules))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return of_rule.groupBy("rule").agg(
        total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("fail"),
        total(F.col("bits") == F.col("bit")).alias("fail_only_this"),
    )
