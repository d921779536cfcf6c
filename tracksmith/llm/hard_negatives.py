"""Hard negatives: for an anchor and each of its positives, the best rows of other labels that score well below the positive.

Rows are vectors with a label, and a score is an inner product. Exact searches
run over a multiway hyperplane tree:

1. A node holds ``WAYS`` split points, and each row belongs to the nearest one.
   The tree is fitted on ``SAMPLE`` rows; then every row is placed in a leaf.
2. Each split point knows the least and greatest distance from it to the rows
   under every sibling, taken over all rows.
3. A search asks for scores within a window. With one more component that makes
   all rows equally long, a window of scores is an annulus of distances around
   the query. A subtree is left out if, from any split point's view, its range of
   distances does not meet the annulus.
4. Queries go to the leaves that remain, where every row is compared. Large
   leaves are dealt into parts of ``PART_ROWS`` rows, so no leaf is too large for
   a task, and queries pass by a part in batches.

Scores of the sample narrow the annulus first: no row below a query's k-th best
score in the sample can be among its k best. On vectors without clusters nearly all leaves
remain, and a search compares each query with each row.

Rows with a null label, a null vector, or a null or non-finite component take no
part. Vectors of different lengths count as ending in zeros. Ids should be
unique; rows that share an id are separate candidates, except for a query of that
id, and the least of them speaks for an anchor. Scores are exact while they and
the products they add up stay whole numbers below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.llm.scratch import Scratch

WAYS = 8
LEVELS = 2
SAMPLE = 4096
PART_ROWS = 1 << 16
ROUNDING = 1e-6  # distances are widened by this share against rounding

ROW = "id long, label int, vector array<double>"
FOUND = "query_id long, asked int, id long, score long"


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    width = max(lengths.max(initial=0), width or 0)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def fitted(vectors: np.ndarray, width: int) -> np.ndarray:
    """``vectors`` with ``width`` components: zeros added, or further ones cut off."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


@dataclass
class Tree:
    """Split points by level and node, and what they know of the rows under their siblings."""

    length: float  # that the added component gives to each row
    points: list[np.ndarray]  # per level: node, split point, component
    near: list[np.ndarray]  # per level: node, split point, sibling
    far: list[np.ndarray]
    sample: pa.Table

    def distances(self, level: int, vectors: np.ndarray, added: np.ndarray) -> np.ndarray:
        """From each vector to all split points of a level: vector, node, split point."""
        points = self.points[level]
        own = points[:, :, :-1]
        products = np.tensordot(fitted(vectors, own.shape[2]), own, (1, 2)) + added[:, None, None] * points[None, :, :, -1]
        squares = (vectors**2).sum(axis=1) + added**2
        return np.sqrt(np.maximum(squares[:, None, None] + self.length**2 - 2 * products, 0))

    def added(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's leaf, and its distances to the split points passed on the way: vector, level, split point."""
        node, every, seen = np.zeros(len(vectors), np.int64), np.arange(len(vectors)), []
        for level in range(LEVELS):
            seen.append(self.distances(level, vectors, self.added(vectors))[every, node])
            node = node * WAYS + seen[-1].argmin(axis=1)
        return node, np.stack(seen, axis=1)

    def remaining(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves can hold rows whose score is from ``low`` to ``high``: query, leaf."""
        square = (queries**2).sum(axis=1) + self.length**2
        inner = np.sqrt(np.maximum(square - 2 * high, 0)) * (1 - ROUNDING) - ROUNDING
        outer = np.sqrt(np.maximum(square - 2 * low, 0)) * (1 + ROUNDING) + ROUNDING
        inner, outer = inner[:, None, None, None], outer[:, None, None, None]
        open_ = np.ones((len(queries), 1), bool)
        for level in range(LEVELS):
            own = self.distances(level, queries, np.zeros(len(queries)))[..., None]
            near, far = self.near[level][None], self.far[level][None]
            beyond = (own - far > outer) | (near - own > outer) | (own + far < inner)
            open_ = (open_[:, :, None] & ~beyond.any(axis=2)).reshape(len(queries), -1)
        return open_


def split_points(vectors: np.ndarray) -> np.ndarray:
    """``WAYS`` rows far from each other: each next one is the farthest from those chosen. Fewer rows repeat."""
    chosen = [0]
    apart = np.full(len(vectors), np.inf)
    while len(chosen) < WAYS:
        apart = np.minimum(apart, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(apart.argmax()))
    return vectors[chosen]


def fit(rows: DataFrame) -> Tree:
    """A tree on the ``SAMPLE`` rows whose ids have the smallest hashes; it knows no distances yet."""
    sample = rows.orderBy(F.xxhash64("id"), *rows.columns).limit(SAMPLE).toArrow()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    length = float(np.sqrt(rows.agg(F.coalesce(F.max(square), F.lit(0.0))).first()[0])) * (1 + ROUNDING)
    tree = Tree(length, [], [], [], sample)
    vectors = matrix(sample["vector"], 1) if len(sample) else np.zeros((1, 1))
    vectors = np.column_stack([vectors, tree.added(vectors)])
    node = np.zeros(len(vectors), np.int64)
    for level in range(LEVELS):
        members = [vectors[node == n] for n in range(WAYS**level)]
        tree.points.append(np.stack([split_points(own if len(own) else vectors[:1]) for own in members]))
        node = node * WAYS + tree.distances(level, vectors[:, :-1], vectors[:, -1])[np.arange(len(node)), node].argmin(axis=1)
    return tree


def placed(rows: DataFrame, tree: Tree) -> DataFrame:
    """``rows`` with their leaf, and the distances to the split points passed on the way to it."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, seen = tree.place(matrix(batch["vector"]))
            flat = pa.FixedSizeListArray.from_arrays(pa.array(seen.reshape(-1)), LEVELS * WAYS).cast(pa.list_(pa.float64()))
            yield pa.record_batch([*batch.columns, pa.array(leaf, pa.int32()), flat], [*batch.schema.names, "leaf", "seen"])

    return rows.mapInArrow(place, f"{ROW}, leaf int, seen array<double>")


def learn_distances(tree: Tree, index: DataFrame) -> np.ndarray:
    """Give the tree the ranges of distances over all placed rows; the number of rows in each leaf."""
    at = [F.col("seen")[i] for i in range(LEVELS * WAYS)]
    leaves = index.groupBy("leaf").agg(F.count("*").alias("n"), F.array(*map(F.min, at)).alias("near"), F.array(*map(F.max, at)).alias("far")).collect()
    sizes = np.zeros(WAYS**LEVELS, np.int64)
    for level in range(LEVELS):
        shape = (WAYS**level, WAYS, WAYS)
        tree.near.append(np.full(shape, np.inf))
        tree.far.append(np.full(shape, -np.inf))
        for leaf in leaves:
            node, child = divmod(leaf["leaf"] // WAYS ** (LEVELS - 1 - level), WAYS)
            own = slice(level * WAYS, (level + 1) * WAYS)
            tree.near[level][node, :, child] = np.minimum(tree.near[level][node, :, child], leaf["near"][own])
            tree.far[level][node, :, child] = np.maximum(tree.far[level][node, :, child], leaf["far"][own])
            sizes[leaf["leaf"]] = leaf["n"]
    return sizes


@dataclass
class Queries:
    """Queries of a batch, each with the same number of windows of scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # query, window
    high: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Queries:
        low, high = matrix(batch["low"]), matrix(batch["high"])
        asked = np.arange(low.shape[1]) < np.diff(batch["low"].offsets.to_numpy())[:, None]
        return cls(batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"]), np.where(asked, low, np.inf), np.where(asked, high, -np.inf))

    def best(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int, same: bool) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """Per window: the places of queries, the window, and ids and scores of their ``k`` best rows among the given ones."""
        width = min(vectors.shape[1], self.vectors.shape[1])
        step = max(1, (1 << 22) // max(1, len(ids)))
        for a in range(0, len(self.ids), step):
            part = slice(a, a + step)
            scores = self.vectors[part, :width] @ vectors[:, :width].T
            counts = (self.labels[part, None] == labels) == same
            counts &= self.ids[part, None] != ids
            for window in range(self.low.shape[1]):
                fits = counts & (scores >= self.low[part, window, None]) & (scores <= self.high[part, window, None])
                query, row = np.nonzero(fits)
                score = scores[query, row]
                order = np.lexsort((ids[row], -score, query))
                query, row, score = query[order], row[order], score[order]
                first = np.searchsorted(query, query)
                top = np.arange(len(query)) - first < k
                yield query[top] + a, window, ids[row[top]], score[top]


def search(queries: DataFrame, index: DataFrame, tree: Tree, sizes: np.ndarray, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows for every window of every query, of the query's label or of all others: query_id, asked, rank, id and score.

    ``queries`` has id, label, vector, and the windows' bounds as arrays ``low`` and ``high``. Ties go to the smaller id.
    """
    parts = -(-sizes // max(1, min(PART_ROWS, int(sizes.sum()) // WAYS**LEVELS)))
    first = np.concatenate([[0], np.cumsum(parts)])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = tree.sample
        ids, labels, vectors = sample["id"].to_numpy(), sample["label"].to_numpy(), matrix(sample["vector"])
        for batch in batches:
            asked = Queries.read(batch)
            for query, window, _, score in asked.best(ids, labels, vectors, k, same):
                full = np.flatnonzero(np.bincount(query, minlength=len(asked.ids)) == k)
                last = np.searchsorted(query, full, "right") - 1
                asked.low[full, window] = np.maximum(asked.low[full, window], score[last])
            some = asked.low <= asked.high
            low, high = np.where(some, asked.low, np.inf).min(axis=1, initial=np.inf), np.where(some, asked.high, -np.inf).max(axis=1, initial=-np.inf)
            query, leaf = np.nonzero(tree.remaining(asked.vectors, low, high) & (parts > 0) & (low <= high)[:, None])
            times = parts[leaf]
            query = np.repeat(query, times)
            part = np.arange(len(query)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first[leaf], times)
            windows = pa.FixedSizeListArray.from_arrays(pa.array(asked.low.reshape(-1)), max(1, asked.low.shape[1])).cast(pa.list_(pa.float64()))
            for a in range(0, len(query), 1 << 14):
                own = pa.array(query[a : a + (1 << 14)])
                columns = [pa.array(part[a : a + (1 << 14)], pa.int32()), *batch.select(["id", "label", "vector"]).take(own).columns, windows.take(own), batch["high"].take(own)]
                yield pa.record_batch(columns, ["part", "id", "label", "vector", "low", "high"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # the rows of the part at hand, which come before its queries
        current = None
        for batch in batches:
            part, rows = batch["part"].to_numpy(), batch["low"].is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((part[1:] != part[:-1]) | (rows[1:] != rows[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(part)], strict=True):
                own = batch.slice(a, b - a)
                if part[a] != current:
                    held, current = [], part[a]
                if rows[a]:
                    held.append((own["id"].to_numpy(), own["label"].to_numpy(), matrix(own["vector"])))
                elif held:
                    if len(held) > 1:
                        width = max(vectors.shape[1] for _, _, vectors in held)
                        ids, labels, vectors = zip(*held, strict=True)
                        held = [(np.concatenate(ids), np.concatenate(labels), np.concatenate([fitted(v, width) for v in vectors]))]
                    asked = Queries.read(own)
                    for query, window, ids, score in asked.best(*held[0], k, same):
                        columns = [asked.ids[query], np.full(len(query), window, np.int32), ids, score.astype(np.int64)]
                        yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "asked", "id", "score"])

    part = F.get(F.lit([int(n) for n in first]), F.col("leaf")) + F.pmod(F.xxhash64("id", "vector"), F.get(F.lit([int(n) for n in parts]), F.col("leaf")))
    windows = "array<double>"
    rows = index.select(part.cast("int").alias("part"), "id", "label", "vector", F.lit(None).cast(windows).alias("low"), F.lit(None).cast(windows).alias("high"))
    sent = queries.select("id", "label", "vector", "low", "high").mapInArrow(send, f"part int, {ROW}, low {windows}, high {windows}")
    together = rows.unionByName(sent).repartition("part").sortWithinPartitions("part", F.col("low").isNotNull())
    order = Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "id")
    return together.mapInArrow(compare, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For every anchor and each of its best rows of the same label, the best rows of other labels.

    ``rows`` has id, label and vector, and ``anchors`` tells by them which rows are anchors. A negative scores from
    ``low`` to ``high`` percent of the positive. Ties go to smaller ids.
    """
    usable = F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(usable).select(F.col("id").cast("long").alias("id"), F.col("label").cast("int").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    tree = fit(whole)
    index = Scratch(rows.sparkSession, "hard-negatives").keep(placed(whole, tree), "rows")
    sizes = learn_distances(tree, index)
    asked = index.where(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    everything = asked.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    positive = search(everything, index, tree, sizes, positives, same=True)
    ranked = positive.groupBy(F.col("query_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("positives"))
    bounds = {
        "low": F.transform("positives", lambda p: F.ceil(p.positive_score * low / 100).cast("double")),
        "high": F.transform("positives", lambda p: F.floor(p.positive_score * high / 100).cast("double")),
    }
    windows = asked.join(ranked, "id").withColumns(bounds)
    negative = search(windows, index, tree, sizes, negatives, same=False).select(F.col("query_id").alias("anchor_id"), "asked", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return negative.join(ranked.withColumnRenamed("id", "anchor_id"), "anchor_id").select(
        "anchor_id", F.get("positives", F.col("asked")).positive_id.alias("positive_id"), "rank", "negative_id",
        F.get("positives", F.col("asked")).positive_score.alias("positive_score"), "negative_score",
    )
