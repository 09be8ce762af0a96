"""Grouping near copies: texts that share at least 0.8 of their five-word shingles.

Texts whose signatures agree in a whole band are candidates. In each band's bucket all texts are
compared with one centre, not with one another, so a bucket's work grows with its size. What that
could miss is made up for exactly: where some text of a bucket is no near copy of the centre, all its
texts are joined on their rarest shingles, of which near copies always share one. Texts that only
have a common passage do not meet there. Pairs that are not in one group yet are compared as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.darts import band_keys, signature
from tallyfold.llm.hashing import spaced, window_hashes, word_hashes
from tallyfold.llm.text import stored

SHINGLE = 5
SIMILARITY = 0.8
#: Bands and values in each: 5 in 100,000 pairs of just the least similarity share no band.
BANDS = 25
ROWS = 5


def shingles(text: str) -> np.ndarray:
    """Distinct hashes of five consecutive words; of all words if there are fewer; none without words.

    In scripts written without spaces, each character counts as a word.
    """
    words = word_hashes(spaced(text).encode())
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def _keys_of_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = []
        for text in batch.pop("text"):
            found = shingles(text)
            keys.append(band_keys(signature(found, BANDS * ROWS), BANDS).view(np.int64) if len(found) else [])
        yield batch.assign(keys=keys)


def _similarities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last, held = None, None
    for batch in batches:
        similar = []
        for a, text_a, text_b in zip(batch["a"], batch.pop("text_a"), batch.pop("text_b")):
            if a != last:  # pairs come sorted by the first text
                last, held = a, shingles(text_a)
            other = shingles(text_b)
            both = len(np.intersect1d(held, other, assume_unique=True))
            similar.append(both / (len(held) + len(other) - both))
        yield batch.assign(similarity=similar)


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs a and b of text hashes with the exact similarity of their texts."""
    side = lambda name: texts.select(F.col("copy").alias(name), F.col("text").alias(f"text_{name}"))
    return stored(
        pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
        .mapInPandas(_similarities, "a long, b long, similarity double"),
        "compared-texts",
    )


def components(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b), the least node that it is connected with: node and root.

    Large-star and small-star steps in turn hang every node on the least one that it can see, until
    nothing changes. No step gathers a component in one place.
    """
    directed = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(directed.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
        edges = stored(small.union(least).distinct(), "links")


def _shingles_of_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(shingles=[shingles(text).view(np.int64) for text in batch.pop("text")])


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """For each text (copy, root, text) its size and, with their places, its rarest shingles: one more than a near copy may lack.

    So two near copies always have one of these in common, as both order their shingles alike. Of the
    smaller text, even fewer are enough, as it shares most of its own: those are marked as first.
    Shingles that no other text has are left out at the end.
    """
    held = stored(texts.select("copy", "root", "text").mapInPandas(_shingles_of_texts, "copy long, root long, shingles array<long>"), "shingles")
    each = held.select("copy", "root", F.explode("shingles").alias("shingle"))
    counted = each.join(each.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    ordered = counted.groupBy("copy", "root").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ordered"))
    size = F.size("ordered")
    enough = lambda shared: size - F.ceil(size * shared - 1e-9).cast("int") + 1
    rare = ordered.select(
        "copy", "root", size.alias("size"), enough(2 * SIMILARITY / (1 + SIMILARITY)).alias("firsts"),
        F.posexplode(F.slice("ordered", F.lit(1), enough(SIMILARITY))).alias("at", "s"),
    )
    return stored(rare.where("s.n > 1").select("copy", "root", "size", "s.shingle", "at", F.expr("at < firsts").alias("first")), "rare-shingles")


def _groups(texts: DataFrame) -> DataFrame:
    """For each text hash (copy) that has a near copy, the least text hash of its group: node and root."""
    keys = stored(texts.mapInPandas(_keys_of_texts, "copy long, keys array<long>"), "band-keys")
    members = keys.select("copy", F.explode("keys").alias("key")).distinct()
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(sizes, "key"), "shared-bands")
    # A bucket's centre is its text with the most company over all bands. In a group of copies that is
    # the text they were made from, or the one most like it, so nearly all are near copies of the centre.
    company = shared.groupBy("copy").agg(F.sum("n").alias("company"))
    centres = shared.join(company, "copy").groupBy("key").agg(F.max(F.struct("company", "copy"))["copy"].alias("centre"))
    buckets = stored(shared.drop("n").join(centres, "key"), "buckets")
    pairs = buckets.where("copy <> centre").select(F.col("centre").alias("a"), F.col("copy").alias("b")).distinct()
    involved = buckets.select("copy").distinct()
    texts = stored(texts.dropDuplicates(["copy"]).join(involved, "copy", "left_semi"), "candidate-texts")
    compared = _compared(pairs, texts)
    links = compared.where(F.col("similarity") >= SIMILARITY)
    found = components(links)

    # Texts in a bucket with one that is in another group than the centre may have links that no centre shows.
    of = lambda column: found.select(F.col("node").alias(column), F.col("root").alias(f"{column}_root"))
    placed = buckets.join(of("copy"), "copy", "left").join(of("centre"), "centre", "left").select(
        "key", "copy", F.coalesce("copy_root", "copy").alias("root"), F.coalesce("centre_root", "centre").alias("centre_root")
    )
    unsettled = placed.where("root <> centre_root").select("key").distinct()
    rare = _rare_shingles(texts.join(placed.join(unsettled, "key", "left_semi").select("copy", "root").distinct(), "copy"))
    smaller = rare.where("first").select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("copy", "root", "size", "at")))
    larger = (F.col("root") != F.col("root_b")) & (F.struct("size", "copy") > F.struct("size_b", "copy_b"))
    # From the first shingle that two texts share, both must have as many left as near copies share.
    left = F.least(F.col("size") - F.col("at"), F.col("size_b") - F.col("at_b"))
    enough = left >= (F.col("size") + F.col("size_b")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    missed = rare.join(smaller, "shingle").where(larger & enough).select(F.col("copy").alias("a"), F.col("copy_b").alias("b")).distinct()
    more = _compared(missed, texts).where(F.col("similarity") >= SIMILARITY).select("a", "b")
    if more.isEmpty():
        return found
    return components(more.union(found.select("node", "root")))


def _grouped(documents: DataFrame, id: str, text: str) -> DataFrame:
    """Each row's id, text hash (copy) and group, the least text hash of its near copies."""
    texts = documents.select(F.xxhash64(F.coalesce(text, F.lit(""))).alias("copy"), F.coalesce(text, F.lit("")).alias("text"))
    groups = _groups(texts).select(F.col("node").alias("copy"), "root")
    rows = documents.select(F.col(id).alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("copy"))
    return rows.join(groups, "copy", "left").select("id", "copy", F.coalesce("root", "copy").alias("group"))


def near_duplicate_classes(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its id, class_id, the least id of its class, and n_in_class, the rows in it.

    Rows are in one class if a chain of near copies connects them. Texts without words are copies of
    equal texts only, and null counts as empty. Nulls are passed over in choosing the least id.
    """
    rows = stored(_grouped(documents, id, text).select("id", "group"), "near-copies")
    classes = rows.groupBy("group").agg(F.min("id").alias("class_id"), F.count("*").alias("n_in_class"))
    return rows.join(classes, "group").select(F.col("id").alias(id), "class_id", "n_in_class")


def one_of_each(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each class of near copies, the one with the least id (nulls last).

    All columns stay as they are. Of rows equal in id and text, any one stays.
    """
    order = F.struct(F.col("id").isNull().alias("last"), "id", "copy")
    chosen = _grouped(documents, id, text).groupBy("group").agg(F.min(order).alias("first"))
    chosen = chosen.select(F.col("first.id").alias("id"), F.col("first.copy").alias("copy"))
    rows = documents.select(
        F.struct(*documents.columns).alias("row"), F.col(id).alias("own"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("own_copy")
    )
    kept = rows.join(chosen, (F.col("own_copy") == F.col("copy")) & F.col("own").eqNullSafe(F.col("id")), "left_semi")
    return kept.dropDuplicates(["own", "own_copy"]).select("row.*")
