"""Scoring texts for toxicity with averaged subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams and of the word itself, a text's
vector the mean over its words. Vectors and softmax are trained together. A misspelt word that was
never seen still shares most n-grams with the right spelling, and so most of its vector.

All n-grams that several labelled texts have get a vector; those of a single text would only learn it
by heart. Most n-grams differ between the labels by chance. Decay holds their weights back, and holds
them back less the more clearly an n-gram's share of the texts differs, with no bar that it must pass.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyfold.llm.hashing import span_hashes

GRAMS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
#: Texts of each label that are learned from, at most.
SAMPLE = 2500
#: Power of the evidence for an n-gram, in standard errors, by which its input to the training grows.
TRUST = 3
STEPS = 300
RATE = 0.05
DECAY = 0.1
#: Words whose share in the sum a worker keeps.
CACHED = 1_000_000


def subwords(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all words, and the place in ``words`` that each belongs to, in order."""
    letters = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(word) + 2 for word in words], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    word = np.repeat(np.arange(len(words)), sizes)
    spans = [(starts, ends, np.arange(len(words)))]
    for n in GRAMS:
        at = np.flatnonzero(np.arange(len(letters)) + n <= ends[word])
        spans.append((at, at + n, word[at]))
    first, last, of = (np.concatenate(part) for part in zip(*spans))
    order = np.argsort(of, kind="stable")
    buckets = span_hashes(letters.astype(np.uint64), first, last) >> np.uint64(64 - BUCKET_BITS)
    return buckets[order].astype(np.int64), of[order]


@dataclass
class Model:
    """What each bucket adds to the difference of the two logits, and the difference without words."""

    weights: np.ndarray
    bias: float

    def of_words(self, words: Sequence[str]) -> np.ndarray:
        buckets, word = subwords(words)
        return np.bincount(word, self.weights[buckets], len(words)) / np.bincount(word, minlength=len(words))


class _Features:
    """The share of each n-gram in each text's mean, kept as words of texts and n-grams of words."""

    def __init__(self, texts: Sequence[str]):
        number: dict[str, int] = {}  # of each word; texts keep numbers, as the same string in many texts is long
        words, shares = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
        for text in texts:
            count = Counter(text.lower().split())
            words.append(np.fromiter((number.setdefault(word, len(number)) for word in count), np.int32, len(count)))
            shares.append(np.fromiter(count.values(), np.float32, len(count)) / max(1, count.total()))
        parts = [subwords(some) for some in batched(number, 10_000)]
        self.buckets = np.concatenate([np.zeros(0, np.int32), *(buckets.astype(np.int32) for buckets, _ in parts)])
        self.sizes = np.concatenate([np.zeros(0, np.int64), *(np.bincount(word) for _, word in parts)])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.words, self.shares = np.concatenate(words), np.concatenate(shares)
        self.text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(some) for some in words[1:]])
        self.by_text = words[1:]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """For each text the sum of its n-grams' weights, each times its share."""
        if not len(self.sizes):
            return np.zeros(len(self.by_text))
        of_word = np.add.reduceat(weights[self.buckets], self.firsts) / self.sizes
        return np.bincount(self.text, self.shares * of_word[self.words], len(self.by_text))

    def slopes(self, errors: np.ndarray) -> np.ndarray:
        """For each bucket the sum of the texts' errors, each times the bucket's share."""
        of_word = np.bincount(self.words, self.shares * errors[self.text], len(self.sizes)) / self.sizes
        return np.bincount(self.buckets, np.repeat(of_word, self.sizes), 1 << BUCKET_BITS)

    def scales(self, labels: np.ndarray) -> np.ndarray:
        """What each bucket's shares are multiplied by in training; 0 for those that fewer than two texts have."""
        texts_with = np.zeros((2, 1 << BUCKET_BITS))
        for words, label in zip(self.by_text, labels):
            sizes = self.sizes[words]
            seen = np.zeros(1 << BUCKET_BITS, bool)
            seen[self.buckets[np.arange(sizes.sum()) + np.repeat(self.firsts[words] - np.cumsum(sizes) + sizes, sizes)]] = True
            texts_with[label] += seen
        of_label = np.bincount(labels, minlength=2)[:, None]
        shares, mean = texts_with / of_label, texts_with.sum(0) / len(labels)
        error = np.sqrt(mean * (1 - mean) * (1 / of_label).sum()) + 1e-9
        trust = (np.abs(shares[1] - shares[0]) / error) ** TRUST
        usual = self.slopes(np.full(len(labels), 1 / len(labels))) / np.sqrt(np.maximum(mean, 1e-9))
        return np.where(texts_with.sum(0) > 1, trust / max(trust.max(), 1e-9) / np.maximum(usual, 1e-12), 0)


def train(texts: Sequence[str], labels: Sequence[int], seed: int = 0) -> Model:
    """Fits vectors and softmax together, by gradient descent with Adam's step sizes.

    Of two labels only the difference between their columns of the softmax matters, so that is kept.
    """
    labels = np.asarray(labels, np.int64)
    weights = np.zeros(1 << BUCKET_BITS)
    if len(np.unique(labels)) < 2:  # nothing to tell apart
        return Model(weights, 5.0 if labels.any() else -5.0)
    features = _Features(texts)
    scales = features.scales(labels)
    chosen = np.flatnonzero(scales)
    scales = scales[chosen]
    rng = np.random.default_rng(seed)
    start = [rng.normal(0, 0.01, (len(chosen), DIMENSIONS)), rng.normal(size=DIMENSIONS), np.zeros(1)]
    vectors, softmax, bias = values = [v.astype(np.float32) for v in start]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, STEPS + 1):
        weights[chosen] = np.einsum("gd,d->g", vectors, softmax) * scales
        logits = np.clip(features.sums(weights) + bias, -500, 500)
        errors = (1 / (1 + np.exp(-logits)) - labels) / len(labels)
        slope = (features.slopes(errors)[chosen] * scales).astype(np.float32)
        for value, (first, second), slope in zip(values, moments, (np.outer(slope, softmax), np.einsum("g,gd->d", slope, vectors), errors.sum())):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            value -= RATE * DECAY * value * (value is vectors) + RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights[chosen] = np.einsum("gd,d->g", vectors, softmax) * scales
    return Model(weights, float(bias[0]))


def sample_of_label(documents: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "toxic", text: str = "text") -> tuple[list[str], list[int]]:
    """Texts and labels to learn from: up to ``SAMPLE`` of each label, chosen by a hash of their id."""
    texts, found = [], []
    for value in (0, 1):
        chosen = labels.where(F.col(label) == value).select(F.col(id).alias("chosen")).distinct()
        chosen = chosen.orderBy(F.xxhash64("chosen"), "chosen").limit(SAMPLE)
        rows = documents.join(F.broadcast(chosen), F.col(id) == F.col("chosen"), "left_semi").select(text).limit(SAMPLE)
        texts += [row[0] or "" for row in rows.collect()]
        found += [value] * (len(texts) - len(found))
    return texts, found


def score_texts(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``documents`` with the text replaced by score, from 0 to 1, higher where toxicity is likelier.

    Whole texts are scored; null counts as empty, and all texts without words have the same score.
    Other columns stay as they are, but for one named score, which is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size
    others = [c for c in documents.columns if c not in (text, "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_words, bias, known = shared.value.of_words, shared.value.bias, {}
        for batch in batches:
            logits = []
            for value in batch.column("text"):
                words = (value.as_py() or "").lower().split()
                if len(known) > CACHED:
                    known.clear()
                if new := [word for word in set(words) if word not in known]:
                    known.update(zip(new, of_words(new).tolist()))
                logits.append(bias + sum(map(known.__getitem__, words)) / max(1, len(words)))
            scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            columns = [batch.column(i) for i in range(batch.num_columns - 1)] + [pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*others, "score"])

    schema = StructType([*(documents.schema[c] for c in others), StructField("score", DoubleType())])
    return documents.select(*others, F.col(text).alias("text")).mapInArrow(run, schema)
