"""Aligning two tokenizers: which tokens of one overlap which of the other, in every text.

Both cut a text into tokens that end at certain bytes. Where a token of each ends at the same byte, a group
of tokens ends, and inside a group every token overlaps some of the other side. The counts of linked tokens
over all texts tell which token of one vocabulary stands for which of the other.

Counts of all pairs may be more than a task can hold. So texts are aligned in blocks: each block lists its
own pairs, Spark adds the lists up, and each block gets back the totals of just the pairs that it lists.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfold.llm.pieces import SPACE, encoder, portions
from tallyfold.llm.text import stored

BYTES_FILE = "byte_bpe_50k.json"
#: How the byte-level vocabulary cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text in a block.
BLOCK = 3_000_000

MADE = {name: T.LongType() for name in ("n_a", "n_b", "n_groups", "n_links")} | {"groups_sha256": T.StringType(), "groups": T.StringType()}


def overtaken(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each of ``ends``, how many of ``others`` are less. Both ascend.

    Every fourth is looked up first, and the ones behind it go on from there: they gallop in steps that
    double until one leads too far, and then halve the last step.
    """
    stride, size = 4, len(others)
    start = overtaken(ends[::stride], others) if len(ends) > 1 else np.zeros(1, np.int64)
    passed = np.repeat(start, stride)[: len(ends)]
    fenced = np.append(others, np.iinfo(np.int64).max)
    is_less = lambda which, step: fenced[np.minimum(passed[which] + (step - 1), size)] < ends[which]
    going, step, last_steps = np.arange(len(ends)), 1, []
    while len(going):
        less = is_less(going, step)
        last_steps.append(going[~less])
        going = going[less]
        passed[going] += step
        step *= 2
    within = np.zeros(0, np.int64)
    for which in last_steps[:0:-1]:
        step //= 2
        within = np.concatenate([within, which])
        passed[within[is_less(within, step // 2)]] += step // 2
    return passed


def linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where two lists of token ends meet, and which tokens overlap, all as numbers of tokens in a and b.

    Both lists ascend and have the same last end. The shorter one is looked up in the longer.
    """
    if len(a) > len(b):
        common_b, common_a, links_b, links_a = linked(b, a)
        return common_a, common_b, links_a, links_b
    last = overtaken(a, b)  # the token of b that holds the end of each of a
    common = b[last] == a
    first = np.concatenate([[0], (last + common)[:-1]])
    count = last - first + 1
    links_a = np.repeat(np.arange(len(a)), count)
    links_b = np.arange(len(links_a)) - np.repeat(np.cumsum(count) - count - first, count)
    return np.flatnonzero(common), last[common], links_a, links_b


class Aligner:
    """The tokenizers of one byte-level vocabulary (a) and one SentencePiece model (b), with their links."""

    def __init__(self, vocabulary: str, model: bytes):
        import tiktoken

        own = json.loads(vocabulary)
        special = {token["content"] for token in own["added_tokens"]}
        # Byte-level tokens write printable bytes as themselves and the others as the characters from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ids = {token: i for token, i in own["model"]["vocab"].items() if token not in special}
        merged = [ids["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in own["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the vocabulary do not follow the order of its merges")
        ranks = {bytes(byte_of[c] for c in token): i for token, i in ids.items()}
        self._bytes = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = encoder(model)
        self._a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._a_sizes[[*ranks.values()]] = [len(token) for token in ranks]
        self._b_sizes = self._pieces.byte_sizes()
        # By id, each token of a group in decimal with what follows it: more of its side, b's side, or the next group.
        self._room = max(len(self._a_sizes), len(self._b_sizes))
        self._written = [f"{i}{sign}" for sign in ",|;" for i in range(self._room)]

    def pair_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a * len(self._b_sizes) + b

    def align(self, texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
        """For each text n_a, n_b, n_groups, n_links and the groups; then text, pair and count of all its pairs.

        A text that is empty or holds the mark that pieces have for a space has no tokens.
        """
        texts = [text if SPACE not in text else "" for text in texts]
        own = [self._bytes.encode_ordinary(" " + text) if text else [] for text in texts]
        a = np.fromiter(chain.from_iterable(own), np.int64)
        b, b_upto = self._pieces.ids_of(texts)
        a_upto = np.cumsum([len(ids) for ids in own])
        if not len(a):
            return [(0, 0, 0, 0, "")] * len(texts), *(np.zeros(0, np.int64) for _ in range(3))
        common_a, common_b, links_a, links_b = linked(np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b]))
        text_of = np.repeat(np.arange(len(texts)), np.diff(a_upto, prepend=0))[links_a]
        pairs = len(self._a_sizes) * len(self._b_sizes)
        keys, counts = np.unique(text_of * pairs + self.pair_of(a[links_a], b[links_b]), return_counts=True)
        # In writing, a's tokens of a group stand before b's.
        written = np.zeros(len(a) + len(b), np.int64)
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[common_a] = ends_b[common_b] = 1
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        written[np.arange(len(a)) + np.concatenate([[0], common_b + 1])[group_a]] = a + ends_a * self._room
        written[np.arange(len(b)) + (common_a + 1)[group_b]] = b + ends_b * 2 * self._room
        n_groups = np.diff(np.searchsorted(common_a, a_upto), prepend=0)
        n_links = np.bincount(text_of, minlength=len(texts))
        written, upto, signs = written.tolist(), (a_upto + b_upto).tolist(), self._written.__getitem__
        groups = ["".join(map(signs, written[first:end]))[:-1] for first, end in zip([0, *upto], upto)]
        rows = zip(*(n.tolist() for n in (np.diff(a_upto, prepend=0), np.diff(b_upto, prepend=0), n_groups, n_links)), groups)
        return [*rows], keys // pairs, keys % pairs, counts


_aligners: dict[bytes, Aligner] = {}


def aligner(vocabulary: str, model: bytes) -> Aligner:
    """The aligner of two vocabularies, made once in each worker process."""
    key = hashlib.sha256(vocabulary.encode() + model).digest()
    if key not in _aligners:
        _aligners[key] = Aligner(vocabulary, model)
    return _aligners[key]


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTES_FILE), encoding="utf-8") as file:
        return file.read()


def _packed(values: np.ndarray, upto: np.ndarray) -> pa.Array:
    """A row of bytes for each text, of its numbers of 32 bits; much faster to pass on than lists."""
    ends = pa.array(np.concatenate([[0], 4 * upto]), pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(upto), [None, ends.buffers()[1], pa.py_buffer(values.astype(np.int32))])


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).astype(np.int64)


def _aligned_blocks(documents: DataFrame, vocabulary: str, model: bytes, keep_groups: bool) -> DataFrame:
    """A row for each document, with its pairs as places in the list of its block; and one with that list."""
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model))  # two files of fixed size
    made = {name: kind for name, kind in MADE.items() if keep_groups or name != "groups"}
    schema = T.StructType([
        T.StructField("row", documents.schema["row"].dataType), *(T.StructField(c, k) for c, k in made.items()),
        T.StructField("block", T.LongType()), T.StructField("places", T.BinaryType()), T.StructField("times", T.BinaryType()),
        T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("counts", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block = aligner(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, held in portions(batch.column(1), BLOCK):
                rows, found = [], []
                for first, texts in portions(pa.array(held, pa.large_string())):
                    aligned, text_of, pairs, counts = own.align(texts)
                    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    rows += [(*numbers, digest(groups), *([groups] if keep_groups else [])) for *numbers, groups in aligned]
                    found.append((text_of + first, pairs, counts))
                text_of, pairs, counts = (np.concatenate(part) for part in zip(*found))
                listed, places = np.unique(pairs, return_inverse=True)
                totals = np.zeros(len(listed), np.int64)
                np.add.at(totals, places, counts)
                columns = [pa.array(column) for column in zip(*rows)]
                upto = np.searchsorted(text_of, np.arange(len(rows)), side="right")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(rows)), *columns, pa.array([block] * len(rows)),
                    _packed(places, upto), _packed(counts, upto), *(pa.nulls(len(rows), pa.list_(pa.int64())) for _ in range(2)),
                ], schema.names)
                yield pa.RecordBatch.from_arrays([
                    pa.nulls(1, batch.column(0).type), *(pa.nulls(1, column.type) for column in columns), pa.array([block]),
                    *(pa.nulls(1, pa.binary()) for _ in range(2)), pa.array([listed], pa.list_(pa.int64())), pa.array([totals], pa.list_(pa.int64())),
                ], schema.names)
                block += 1

    return documents.mapInArrow(run, schema)


def align_texts(documents: DataFrame, vocabulary: str, model: bytes, text: str = "text", keep_groups: bool = False) -> DataFrame:
    """``documents`` with each text replaced by how its tokens in two vocabularies align.

    n_a and n_b are its tokens, n_groups the groups of tokens between common ends, and n_links the pairs
    of tokens that overlap. groups_sha256 digests the groups, written ``a1,a2|b1;a3|b2,b3``; ``keep_groups``
    adds them as groups. A pair of ids counts as often as it is linked in all texts: count_sum adds up the
    counts of a text's links, and n_best counts those links whose count is the highest of their b id. A
    text that is null, empty, or holds the mark for a space has no tokens: zeros and empty strings. Other
    columns stay as they are; those that have the name of a new one are replaced.
    """
    made = [*(name for name in MADE if keep_groups or name != "groups"), "n_best", "count_sum"]
    others = [c for c in documents.columns if c != text and c not in made]
    row = F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)), F.lit(0).alias("none"))
    blocks = stored(_aligned_blocks(documents.select(row.alias("row"), F.col(text).alias("text")), vocabulary, model, keep_groups), "aligned")
    listed = blocks.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair"))
    listed = listed.select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("count"))
    n_pieces = aligner(vocabulary, model).pair_of(1, 0)
    total = listed.groupBy("pair").agg(F.sum("count").alias("total")).withColumn("piece", F.col("pair") % n_pieces)
    highest = total.groupBy("piece").agg(F.max("total").alias("highest"))  # one row for each piece of the model at most
    rated = total.join(F.broadcast(highest), "piece").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    looked_up = listed.join(rated, "pair").select(F.col("block").alias("of_block"), "place", "total", "best")
    texts = blocks.where("pairs is null").drop("pairs", "counts")
    kept = [c for c in texts.columns if c not in ("block", "places", "times")]
    schema = T.StructType([*(texts.schema[c] for c in kept), T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def summed(own: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["place"].to_numpy())
        total, best = (pairs[c].to_numpy()[order].astype(np.int64) for c in ("total", "best"))
        at, times = _unpacked(own["places"]), _unpacked(own["times"])
        ends = np.cumsum([len(packed) // 4 for packed in own["places"].to_pylist()])
        added = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)
        return own.select(kept).append_column("n_best", pa.array(added(times * best[at]))).append_column("count_sum", pa.array(added(times * total[at])))

    result = texts.groupBy("block").cogroup(looked_up.groupBy("of_block")).applyInArrow(summed, schema)
    return result.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(others)), *made)
