"""Hard negatives against comparing every anchor with every row, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tracksmith.llm import hard_negatives as mining

SCHEMA = "id long, label int, vector array<double>, score string, rank int"


def compared(rows: list[tuple]) -> set[tuple]:
    """The expected rows, by ranking all rows for every anchor."""
    width = max(len(v) for _, _, v in rows)
    ids, labels = np.array([i for i, _, _ in rows]), np.array([label for _, label, _ in rows])
    vectors = np.array([v + [0.0] * (width - len(v)) for _, _, v in rows])
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = (vectors @ vectors[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            out |= {(int(ids[a]), int(ids[p]), k, int(ids[i]), int(scores[p]), int(scores[i])) for k, i in enumerate(fits, 1)}
    return out


def clustered(n: int, spread: float) -> list[tuple]:
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 60, (12, 8))
    vectors = np.round(centres[draw.integers(0, 12, n)] + draw.normal(0, spread, (n, 8)))
    rows = [(i, int(draw.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(n + i, i % 3, rows[4][2]) for i in range(60)]  # many rows with one vector, so many ties
    return [*rows, (n + 70, 0, [50.0, 20.0]), (n + 71, 1, []), (n + 72, 2, [0.0] * 11)]


def test_negatives_equal_those_of_all_comparisons(spark):
    rows = clustered(700, 8)
    odd = [(10**6, None, [1.0] * 8), (10**6 + 10, 1, None), (10**6 + 20, 1, [1.0, None]), (10**6 + 30, 1, [float("nan")]), (10**6 + 40, 1, [float("inf")])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(5)
    got = [tuple(r) for r in mining.hard_negatives(table, F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == compared(rows)
    assert mining.hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_the_tree_leaves_out_leaves_and_loses_no_row(spark):
    rows = clustered(3000, 2)
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    tree = mining.fit(table)
    index = mining.placed(table, tree)
    mining.learn_distances(tree, index)
    stored = index.toArrow()
    vectors, leaf = mining.matrix(stored["vector"]), stored["leaf"].to_numpy()
    scores = vectors[::50] @ vectors.T
    low, high = np.sort(scores, axis=1)[:, -40], np.sort(scores, axis=1)[:, -3]
    remaining = tree.remaining(vectors[::50], low, high)
    query, row = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    assert remaining[query, leaf[row]].all()
    held = np.isin(np.arange(remaining.shape[1]), leaf)
    assert remaining[:, held].mean() < 0.7
