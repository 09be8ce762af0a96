"""Column expressions shared by the text operators: words, and intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.workspace import new_folder

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
_BLANKS = "\\x20\\x09-\\x0D"
#: Matches a text that holds a word.
HAS_WORD = f"[^{_BLANKS}]"


def words(text: Column | str) -> Column:
    """The words of a text in order; none for an empty or null text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(text, f"[{_BLANKS}]+"), "")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read again, so nothing computes them twice."""
    folder = new_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
