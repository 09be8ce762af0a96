"""Removing passages that occur more than once, wherever they stand, all occurrences included.

A passage is a window of consecutive words, known by its Rabin-Karp hash. Windows that occur twice or
more are counted out in Spark, and overlapping ones merge into the longest stretches to remove.

Most windows occur once, and need not be counted to know that: of the short spans in a window, the
one with the least hash is its seed, equal windows have equal seeds, and so a window whose seed
occurs once occurs once. A first pass counts seeds, about one for fifteen words; a second one counts
the windows whose seeds recur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.hashing import window_hashes, word_hashes, word_spans
from tallyfold.llm.text import stored

#: Words in the shortest passage that is removed, and in a seed.
WINDOW = 35
SEED = 8


def _seed_places(seeds: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, where its seed starts."""
    inside = window - SEED + 1
    if len(seeds) < inside:
        return np.zeros(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(seeds, inside).argmin(1) + np.arange(len(seeds) - inside + 1)


def _seeds_of_texts(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for text in batch.pop("text"):
            seeds = window_hashes(word_hashes(text.encode()), SEED)
            found.append(seeds[np.unique(_seed_places(seeds, window))].view(np.int64))
        yield batch.assign(seeds=found)


RESULT = "n_words long, n_removed long, kept_sha256 string, kept string"


def _result(text: str, places: np.ndarray, window: int, keep_text: bool) -> tuple[int, int, str, str | None]:
    """What is left of a text without the words that the windows at ``places`` cover."""
    raw = text.encode()
    starts, ends = word_spans(raw)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, places + window, -1)
    keep = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    kept = b" ".join([raw[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())])
    return len(starts), len(starts) - len(keep), hashlib.sha256(kept).hexdigest(), kept.decode() if keep_text else None


def _windows_to_count(batches: Iterator[pd.DataFrame], window: int, keep_text: bool) -> Iterator[pd.DataFrame]:
    """Start and hash of each window whose seed recurs, and the text; the result for texts without any."""
    none = np.zeros(0, np.int64)
    for batch in batches:
        made = []
        for text, recurring in zip(batch.pop("text"), batch.pop("seeds")):
            if recurring is None:
                made.append((None, none, none, *_result(text or "", none, window, keep_text)))
                continue
            words = word_hashes(text.encode())
            seeds = window_hashes(words, SEED)
            at = np.flatnonzero(np.isin(seeds[_seed_places(seeds, window)], np.asarray(recurring).view(np.uint64)))
            made.append((text, at, window_hashes(words, window)[at].view(np.int64), None, None, None, None))
        names = ["text", "starts", "hashes", "n_words", "n_removed", "kept_sha256", "kept"]
        yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(made, columns=names)], axis=1)


def _without_windows(batches: Iterator[pd.DataFrame], window: int, keep_text: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        made = [
            _result(text, np.zeros(0, np.int64) if places is None else np.asarray(places), window, keep_text)
            for text, places in zip(batch.pop("text"), batch.pop("places"))
        ]
        new = pd.DataFrame(made, columns=["n_words", "n_removed", "kept_sha256", "kept"])
        yield pd.concat([batch.reset_index(drop=True), new], axis=1)


def remove_repeated_passages(
    documents: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW, keep_text: bool = True
) -> DataFrame:
    """For each row its ``id``, n_words, n_removed, kept_sha256, and kept unless ``keep_text`` is false.

    A word is removed if a window of ``window`` words covers it whose words also start at any other
    place of any row, the same one included; rows that are equal count as two places. kept is what
    stays, joined by one space, and kept_sha256 its digest. A null text has no words. Other columns
    are not returned.
    """
    rows = documents.select(F.col(id).alias("id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    # Numbers, given as the rows are stored, take less room than ids and hashes where a text has many rows.
    numbered = lambda frame: frame.withColumn("n", F.monotonically_increasing_id())

    texts = rows.where("text is not null").mapInPandas(
        lambda batches: _seeds_of_texts(batches, window), f"id {kind}, copy long, seeds array<long>"
    )
    texts = stored(numbered(texts), "passage-seeds")
    seeds = texts.select("n", F.explode("seeds").alias("seed"))
    twice = seeds.groupBy("seed").count().where("count > 1").select("seed")
    recurring = seeds.join(twice, "seed").groupBy("n").agg(F.collect_set("seed").alias("seeds"))
    of_text = texts.select("n", F.col("id").alias("of"), F.col("copy").alias("of_copy")).join(recurring, "n")
    of_text = of_text.select("of", "of_copy", "seeds").dropDuplicates(["of", "of_copy"])  # equal rows have equal seeds

    texts = (
        rows.join(of_text, F.col("id").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("of_copy")), "left")
        .select("id", "text", "seeds")
        .mapInPandas(
            lambda batches: _windows_to_count(batches, window, keep_text),
            f"id {kind}, text string, starts array<int>, hashes array<long>, {RESULT}",
        )
    )
    texts = stored(numbered(texts), "passage-windows")
    windows = texts.select("n", F.explode(F.arrays_zip("starts", "hashes")).alias("w"))
    windows = windows.select("n", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash"))
    repeated = windows.groupBy("hash").count().where("count > 1").select("hash")
    places = windows.join(repeated, "hash").groupBy("n").agg(F.collect_list("start").alias("places"))
    cut = (
        texts.where("text is not null").select("n", "id", "text").join(places, "n", "left").select("id", "text", "places")
        .mapInPandas(lambda batches: _without_windows(batches, window, keep_text), f"id {kind}, {RESULT}")
    )
    whole = texts.where("text is null").select(cut.columns)
    result = whole.union(cut).withColumnRenamed("id", id)
    return result if keep_text else result.drop("kept")
