"""Finding documents that hold test items of a benchmark, also when their parts are out of order.

A document and an item that share a seed, a few consecutive words, are compared by greedy string
tiling: the longest stretches that both have are marked, longest first, so that no word on either
side is marked twice. The share of the item's words that end up marked is its coverage. Words are
compared without case and punctuation; in scripts written without spaces, each character is one. An item
shorter than a seed is too common a phrase to look for in texts, and is found where it is the whole text.

Items are looked up in blocks of bounded size, each one pass over all documents, so the benchmark may
be of any size and no task ever holds more than one block.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.hashing import PUNCTUATION, spaced, window_hashes, word_hashes

#: Words in a seed, and so in the shortest stretch that is marked.
SEED = 5
#: Share of an item's words that must be found in a document.
COVERAGE = 0.5
#: Characters in a block of items, and so what each task holds of the benchmark.
BLOCK = 5_000_000


def marked_words(n_text: int, n_item: int, shared: np.ndarray) -> int:
    """How many words greedy string tiling marks, given the places (text, item) of all shared seeds."""
    # Seeds one word apart on both sides belong to one match.
    shared = shared[np.lexsort((shared[:, 0], shared[:, 0] - shared[:, 1]))]
    breaks = np.flatnonzero((np.diff(shared, axis=0) != 1).any(1)) + 1
    firsts, lasts = np.r_[0, breaks], np.r_[breaks, len(shared)] - 1
    lengths = shared[lasts, 0] - shared[firsts, 0] + SEED
    matches = [(-n, i, j) for n, (i, j) in zip(lengths.tolist(), shared[firsts].tolist())]
    heapq.heapify(matches)
    free_text, free_item = np.ones(n_text, bool), np.ones(n_item, bool)
    while matches:
        n, i, j = heapq.heappop(matches)
        free = free_text[i : i - n] & free_item[j : j - n]
        if free.all():
            free_text[i : i - n] = free_item[j : j - n] = False
            continue
        # What longer tiles have left of this match waits for its turn.
        edges = np.flatnonzero(np.diff(np.r_[False, free, False]))
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a >= SEED:
                heapq.heappush(matches, (a - b, i + a, j + a))
    return n_item - int(free_item.sum())


def _words(text: str) -> np.ndarray:
    return word_hashes(spaced(text.lower()).encode(), PUNCTUATION)


class _Items:
    """A block of items, and where each of their seeds stands."""

    def __init__(self, texts: list[str]):
        words = [_words(text) for text in texts]
        self._sizes = [len(w) for w in words]
        self._places, self._short = defaultdict(list), defaultdict(list)
        for k, item in enumerate(words):
            if 0 < len(item) < SEED:
                self._short[item.tobytes()].append(k)
            for j, seed in enumerate(window_hashes(item, SEED).tolist()):
                self._places[seed].append((k, j))
        self._seeds = np.fromiter(self._places, np.uint64, len(self._places))
        # A table of the first bits of all seeds turns away nearly every other window at once.
        self._first = np.zeros(1 << 24, bool)
        self._first[self._seeds >> np.uint64(40)] = True

    def found(self, text: str | None) -> Iterator[tuple[int, float]]:
        """Each item of which enough stands in the text, and its coverage."""
        document = _words(text or "")
        for k in self._short.get(document.tobytes(), ()):
            yield k, 1.0
        seeds = window_hashes(document, SEED)
        at = np.flatnonzero(self._first[seeds >> np.uint64(40)])
        shared = defaultdict(list)
        for i, seed in zip(at.tolist(), seeds[at].tolist()):
            for k, j in self._places.get(seed, ()):
                shared[k].append((i, j))
        for k, places in shared.items():
            coverage = marked_words(len(document), self._sizes[k], np.array(places)) / self._sizes[k]
            if coverage >= COVERAGE:
                yield k, coverage


def _blocks(items: DataFrame, id: str, text: str) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the items, in blocks of about ``BLOCK`` characters."""
    rows = items.where(F.col(text).isNotNull()).select(F.col(id).alias("id"), F.col(text).alias("text")).distinct()
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    count = size // BLOCK + 1
    for k in range(count):
        block = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k).orderBy("id", "text").collect()
        if block:
            yield [r["id"] for r in block], [r["text"] for r in block]


def find_items(
    documents: DataFrame, items: DataFrame, id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """Pairs of a document and an item that it holds: their ids and coverage, from 0.5 to 1.

    Items without a word are never found, nor are null texts. Rows with equal ids are
    looked at on their own; items that are equal in id and text count once.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    id_kind, item_kind = (frame.schema[c].dataType.simpleString() for frame, c in ((rows, "id"), (items, item_id)))
    pairs = spark.createDataFrame([], f"id {id_kind}, item_id {item_kind}, coverage double")
    for ids, texts in _blocks(items, item_id, text):
        shared = spark.sparkContext.broadcast(texts)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = _Items(shared.value)
            for batch in batches:
                hits = [(i, k, c) for i, t in enumerate(batch.column("text")) for k, c in block.found(t.as_py())]
                row, item, coverage = zip(*hits) if hits else ((), (), ())
                columns = [batch.column("id").take(pa.array(row, pa.int64())), pa.array(item, pa.int32()), pa.array(coverage, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "item", "coverage"])

        found = rows.mapInArrow(run, f"id {id_kind}, item int, coverage double")
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {item_kind}")
        pairs = pairs.union(found.join(F.broadcast(names), "item").select("id", "item_id", "coverage"))
    return pairs.toDF(id, item_id, "coverage")


def without_items(documents: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``documents`` without the rows that hold an item; see ``find_items``. All columns stay as they are."""
    for _, texts in _blocks(items, item_id, text):
        shared = documents.sparkSession.sparkContext.broadcast(texts)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = _Items(shared.value)
            for batch in batches:
                clean = [not any(block.found(t.as_py())) for t in batch.column(text)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
