"""Toxicity scores from a linear model over hashed word runs.

A text's features are its distinct words, word pairs and pairs that skip one
word, each hashed to one of ``2**BUCKET_BITS`` buckets. The model is a logistic
regression trained online with FTRL-proximal: every bucket has its own learning
rate, and the L1 term keeps the weights of uninformative buckets at exactly
zero, so what is sent to the executors is a few thousand numbers whatever the
size of the corpus.

The model is fitted on at most ``train_rows`` labelled texts, chosen by a hash of
their ids; every text is scored whole. A fifth of the training texts picks the
L1 strength and sets the scale of the scores, so 0.5 is the even point.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.hashing import blocks, runs

BUCKET_BITS = 22
PATTERNS = ((0,), (0, 1), (0, 2))
EPOCHS = 3
ALPHA, BETA, L2 = 0.3, 1.0, 1.0
L1_CHOICES = (1.0, 3.0, 6.0)
TRAIN_ROWS = 16_000


class Model(NamedTuple):
    """Weights of the non-zero buckets, in bucket order, and the scale of the score."""

    buckets: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of toxicity of each text."""
        total = np.zeros(len(column))
        for words in blocks(column, lower=True) if len(self.buckets) else ():
            found = [np.zeros((0, 2), np.int64)]
            for pattern in PATTERNS:
                value, first = runs(words, len(pattern), pattern)
                bucket = (value >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
                at = np.minimum(np.searchsorted(self.buckets, bucket), len(self.buckets) - 1)
                hit = np.flatnonzero(self.buckets[at] == bucket)
                found.append(np.stack([np.searchsorted(first, hit, "right") - 1, at[hit]], axis=1))
            text, at = np.unique(np.concatenate(found), axis=0).T
            np.add.at(total, words.texts.start + text, self.weights[at])
        return _sigmoid(self.slope * total + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in blocks(batch.column(2), lower=True):
            parts = [runs(words, len(p), p) for p in PATTERNS]
            rows = [
                np.unique(np.concatenate([value[first[i] : first[i + 1]] >> np.uint64(64 - BUCKET_BITS) for value, first in parts]))
                for i in range(len(words.first) - 1)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[words.texts], batch.column(1)[words.texts],
                 pa.array([r.astype("<i4").tobytes() for r in rows], pa.binary())],
                ["place", "label", "features"])


def _ftrl(rows: list[np.ndarray], labels: np.ndarray, l1: float) -> np.ndarray:
    """Weights of all buckets after ``EPOCHS`` passes over the rows."""
    z, n = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    weigh = lambda z, n: np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))
    bias = -2.0
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at = rows[i]
            w = weigh(z[at], n[at])
            slope = float(_sigmoid(w.sum() + bias)) - labels[i]
            more = n[at] + slope * slope
            z[at] += slope - (np.sqrt(more) - np.sqrt(n[at])) / ALPHA * w
            n[at] = more
            bias -= 0.02 * slope
    return weigh(z, n)


def _scale(x: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Slope and offset that turn sums of weights into probabilities, and the loss that is left."""
    design, prior = np.stack([x, np.ones(len(x))], axis=1), np.array([1.0, 0.0])
    k = prior
    for _ in range(50):
        p = _sigmoid(design @ k)
        curve = (design.T * (p * (1 - p) + 1e-6)) @ design + 0.01 * np.eye(2)
        k = k - np.linalg.solve(curve, design.T @ (p - labels) + 0.01 * (k - prior))
    p = np.clip(_sigmoid(design @ k), 1e-9, 1 - 1e-9)
    return float(k[0]), float(k[1]), float(-np.mean(np.where(labels == 1, np.log(p), np.log(1 - p))))


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """The model of the given feature rows; without both labels it is the share of toxic rows alone."""
    best = (np.inf,)
    check = np.arange(len(rows)) % 5 == 0
    if len(set(labels[check])) == len(set(labels[~check])) == 2:
        fitted = [r for r, c in zip(rows, check, strict=True) if not c]
        for l1 in L1_CHOICES:
            weights = _ftrl(fitted, labels[~check], l1)
            slope, offset, loss = _scale(np.array([weights[r].sum() for r, c in zip(rows, check, strict=True) if c]), labels[check])
            best = min(best, (loss, l1, slope, offset))
        _, l1, slope, offset = best
        weights = _ftrl(rows, labels, l1)
        kept = np.flatnonzero(weights)
        return Model(kept, weights[kept], slope, offset)
    none = np.zeros(0)
    share = (labels.sum() + 0.5) / (len(labels) + 2)
    return Model(none.astype(np.int64), none, 0.0, float(np.log(share / (1 - share))))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, labels = [], []
    for batch in batches:
        labels += batch.column(1).to_pylist()
        rows += [np.frombuffer(x, "<i4") for x in batch.column(2).to_pylist()]
    model = fit(rows, np.array(labels, float))
    yield pa.RecordBatch.from_pylist(
        [{"buckets": model.buckets.astype("<i8").tobytes(), "weights": model.weights.astype("<f8").tobytes(),
          "slope": model.slope, "offset": model.offset}])


def train(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Model:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    At most ``train_rows`` labelled ids take part. Null labels and ids are left
    out, and an id labelled twice counts as toxic if one of its labels does.
    """
    place = F.xxhash64("doc_id")
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("label"))
        .orderBy(place, "doc_id").limit(train_rows)
    )
    # The sample's size is bounded by train_rows, so it can be sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(place.alias("place"), "label", "text")
    rows = texts.mapInArrow(_features, "place long, label int, features binary")
    fitted = rows.repartition(1).sortWithinPartitions("place", "features").mapInArrow(
        _fit, "buckets binary, weights binary, slope double, offset double"
    )
    found = fitted.first()
    if found is None:  # no labelled text at all
        return fit([], np.zeros(0))
    return Model(np.frombuffer(found.buckets, "<i8"), np.frombuffer(found.weights, "<f8"), found.slope, found.offset)


def toxicity(model: Model, text: Column) -> Column:
    """The toxicity score (0 to 1) of a text column. A null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by its id alone; about every fifth is."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, by a model that learns from the labels that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id")))
    score = toxicity(train(docs, labels), F.col("text"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
