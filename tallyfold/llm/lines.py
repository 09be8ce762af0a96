"""Removing runs of lines that an earlier document, or the same one further up, already has.

A window is a few lines in a row, or fewer that hold many words. Lines are hashed, and the least hash
in each window is selected as a fingerprint, so equal windows always select equal fingerprints. Only
around fingerprints that occur more than once are matches extended, up and down, to whole windows. Of
equal windows the first stays, and the others go. A text too short for a window is one as a whole, and
equals only other whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.text import HAS_WORD, stored, words

#: Lines in the shortest run that is removed whatever its words, and words that make a shorter one count.
RUN = 3
RUN_WORDS = 50
#: What fills up texts of fewer lines: a number that no line has, and a hash that is never the least.
_NO_LINE = -1
_LAST_HASH = 2**63 - 1


def _windows(lines: Column, run: int) -> Column:
    """All windows of ``run`` lines, and those of fewer lines with enough words."""
    of_size = lambda size: F.filter(
        F.transform(lines, lambda _, i: F.slice(lines, i + 1, F.lit(size))), lambda w: F.size(w) == size
    )
    n_words = lambda w: F.aggregate(w, F.lit(0), lambda n, line: n + line["words"])
    return F.concat(of_size(run), *(F.filter(of_size(n), lambda w: n_words(w) >= RUN_WORDS) for n in range(1, run)))


def _fingerprints(documents: DataFrame, run: int) -> DataFrame:
    """One row for each fingerprint: document, hash, and the hashes and numbers of the lines around it."""
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(line.alias("text"), i.alias("number"))),
        lambda line: line["text"].rlike(HAS_WORD),
    )
    line = lambda hash, at, number, words: F.struct(hash.alias("hash"), at.alias("at"), number.alias("number"), words.alias("words"))
    hashed = F.transform(lines, lambda l, i: line(F.xxhash64(l["text"]), i, l["number"], F.size(words(l["text"]))))
    held = documents.select("id", "copy", hashed.alias("lines")).where(F.size("lines") > 0)
    filler = F.array_repeat(line(F.lit(_LAST_HASH), F.lit(run), F.lit(_NO_LINE), F.lit(0)), F.greatest(run - F.size("lines"), F.lit(0)))
    held = held.select("id", "copy", F.concat("lines", filler).alias("lines"))
    least = F.array_distinct(F.transform(_windows(F.col("lines"), run), F.array_min))
    around = lambda f: F.slice("lines", F.greatest(f["at"] - (run - 2), F.lit(1)), F.least(f["at"], F.lit(run - 1)) + run)
    return held.select("id", "copy", F.explode(least).alias("f"), "lines").select(
        "id", "copy", F.col("f.hash").alias("hash"), F.col("f.at").alias("at"), around(F.col("f")).alias("around")
    )


def remove_repeated_runs(documents: DataFrame, order: str = "doc_id", text: str = "text", run: int = RUN) -> DataFrame:
    """``documents`` without the runs of lines that also stand further ahead.

    A run has ``run`` or more lines, or fewer with 50 words or more in all, or is a whole text of fewer
    lines that an earlier text equals. What stands ahead is decided by ``order`` (nulls first), then by place in the text. Lines are
    compared as they are; those without a word are passed over, and stay unless nothing else does.
    Rows with equal order and text count as one document and have the same result. A null text stays
    null. n_lines_removed (long) is added, or replaced; all other columns stay as they are.
    """
    made = "n_lines_removed"
    columns = [c for c in documents.columns if c != made]
    rows = documents.select(
        F.struct(*columns).alias("row"), F.col(order).alias("id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text")
    )
    marks = stored(_fingerprints(rows, run), "line-fingerprints")
    repeated = marks.groupBy("hash").count().where("count > 1").select("hash")
    selecting = F.filter(_windows(F.col("around"), run), lambda w: F.array_min(w)["at"] == F.col("at"))
    windows = marks.join(repeated, "hash").select("id", "copy", F.explode(selecting).alias("w"))
    place = F.struct("id", "copy", F.col("w")[0]["number"].alias("line"))
    windows = windows.select(
        F.xxhash64(F.transform("w", lambda line: line["hash"])).alias("window"), place.alias("place"),
        F.transform("w", lambda line: line["number"]).alias("numbers"),
    )
    first = windows.groupBy("window").agg(F.min("place").alias("first"))
    later = windows.join(first, "window").where(~F.col("place").eqNullSafe(F.col("first")))
    gone = later.groupBy(F.col("place.id").alias("gone_id"), F.col("place.copy").alias("gone_copy")).agg(
        F.array_remove(F.array_distinct(F.flatten(F.collect_set("numbers"))), _NO_LINE).alias("gone")
    )
    joined = rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("copy") == F.col("gone_copy")), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    kept = F.when(F.col("gone").isNull(), F.col("text")).when(left.rlike(HAS_WORD), left).otherwise("")
    return joined.select(
        *((kept if c == text else F.col("row")[c]).alias(c) for c in columns),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias(made),
    )
