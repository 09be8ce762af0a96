"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and the middle is moved to the end.
The cuts are places between characters, while texts are stored as UTF-8 bytes. Only characters of several
bytes make the two differ, so those alone are indexed: where they stand, and how many bytes more than
one all up to there take. A binary search in that index turns any cut into a byte offset, and stretches
of plain ASCII cost nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: What stands before each part.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many stay as they are; of 100 others, how many have their suffix first.
PLAIN = 10
SUFFIX_FIRST = 20
#: Bytes of text after which a worker hands on what it has made.
WRITTEN = 16_000_000

MADE = {"n": LongType(), "form": StringType(), "prefix_chars": LongType(), "middle_chars": LongType(), "output": StringType()}


class CharIndex:
    """The characters of several bytes in a UTF-8 text: their numbers, and the excess bytes up to each."""

    def __init__(self, text: bytes):
        held = np.frombuffer(text, np.uint8)
        places = np.flatnonzero(held >= 0xC0)  # first bytes of such characters
        first = held[places]
        self._excess = np.zeros(len(places) + 1, np.int64)
        np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0), out=self._excess[1:])
        self._chars = places - self._excess[:-1]
        self.n_chars = len(text) - int(self._excess[-1])

    def offset(self, char: int) -> int:
        """The byte at which character number ``char`` begins; for the number of characters, the end."""
        return char + int(self._excess[np.searchsorted(self._chars, char)])


def draws(key: str, seed: int) -> list[int]:
    """Four 32-bit numbers that only a text's key and the seed decide."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def rearranged(text: bytes, key: str, seed: int, plain: int, suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Characters, form, characters of prefix and middle, and the new text; see ``fill_in_middle``."""
    index = CharIndex(text)
    one, two, three, four = draws(key, seed)
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or three % 100 >= 100 - plain or any(mark in text for mark in (p, s, m)):
        return index.n_chars, "plain", None, None, text
    start, end = sorted(draw % (index.n_chars + 1) for draw in (one, two))
    a, b = index.offset(start), index.offset(end)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if four % 100 < suffix_first:
        return index.n_chars, "spm", start, end - start, b"".join((s, suffix, p, prefix, m, middle))
    return index.n_chars, "psm", start, end - start, b"".join((p, prefix, s, suffix, m, middle))


def fill_in_middle(
    documents: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 1, plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """``documents`` with each text replaced by n, form, prefix_chars, middle_chars and output.

    n is the text's characters. form is psm (prefix, suffix, middle), spm (suffix first) or plain: the
    text as it is, if it is empty, already holds one of the marks, or is one of the ``plain`` in 100 that
    stay. The cuts depend only on ``seed`` and the row's ``id``, so equal rows have equal results, as
    have all runs. A null text is empty, a null id counts as an empty one. Other columns stay as they
    are; those that have the name of a new one are replaced, but for ``id``.
    """
    others = [c for c in documents.columns if c != text and (c == id or c not in MADE)]
    made = [c for c in MADE if c != id]
    schema = StructType([*(documents.schema[c] for c in others), *(StructField(c, MADE[c]) for c in made)])
    kinds = [pa.string() if isinstance(MADE[c], StringType) else pa.int64() for c in made]
    chosen = [[*MADE].index(c) for c in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, rows = 0, 0, []
            keys, texts = batch.columns[-2:]
            for i, (key, value) in enumerate(zip(keys, texts.cast(pa.large_binary())), 1):
                value = value.as_py() or b""
                rows.append(rearranged(value, key.as_py() or "", seed, plain, suffix_first))
                size += len(value)
                if size >= WRITTEN or i == len(batch):
                    columns = [*zip(*rows)]
                    new = [pa.array(columns[c], pa.binary() if c == 4 else kind).cast(kind) for c, kind in zip(chosen, kinds)]
                    kept = batch.slice(first, i - first).columns[: len(others)]
                    yield pa.RecordBatch.from_arrays([*kept, *new], [*others, *made])
                    first, size, rows = i, 0, []

    kept = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(others)]
    return documents.select(*kept, F.col(id).cast("string").alias("key"), F.col(text).alias("value")).mapInArrow(run, schema)


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` rearranged; null if either is."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # the first one is empty
    order = lambda *places: F.concat(*(F.get(parts, F.lit(i)) for i in places))
    return F.when(form == "psm", order(1, 3, 2)).when(form == "spm", order(2, 3, 1)).when(form == "plain", output)
