"""Parts of long benchmark items, and items with inserted words."""

from __future__ import annotations

import random

from tracksmith.llm import decontamination


def words(seed: int, n: int) -> list[str]:
    return [f"w{random.Random(seed * 10_000 + i).randrange(10**6)}" for i in range(n)]


def test_parts_of_items_count(spark):
    items = {1: words(1, 59), 2: words(2, 400), 3: words(3, 39), 4: words(4, 60)}
    loose = [w for i in range(0, 39, 6) for w in [*items[3][i : i + 6], f"new{i}"]]
    texts = {
        1: words(11, 40) + items[1][20:45] + words(12, 40),
        2: words(13, 40) + items[2][100:290],
        3: items[3][:13] + ["new"] + items[3][13:26] + ["new"] + items[3][26:],
        4: words(14, 30) + loose + words(15, 30),
        5: words(16, 30) + items[4][10:20] + words(17, 30),  # ten words are no passage
    }
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id int, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.matched for r in decontamination.overlaps(docs, bench).collect()}
    assert found.keys() == {(1, 1), (2, 2), (3, 3), (4, 3)}
    assert (found[1, 1], found[2, 2], found[3, 3]) == (25, 190, 39) and found[4, 3] >= 36


def test_short_items_count_as_whole_lines(spark):
    texts = [(1, "One two three. What is it? Yes"), (2, "so what is it? yes"), (3, "a b\nWHAT  is it?\n"), (None, "What is it?"), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    bench = spark.createDataFrame([(1, "what is it?"), (2, ""), (3, None)], "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.matched, r.start) for r in decontamination.overlaps(docs, bench).collect()}
    assert found == {(1, 1, 3, 3), (3, 1, 3, 2), (None, 1, 3, 0)}


def test_many_seeds_find_the_same(spark, monkeypatch):
    rows = [(i % 40 or None, " ".join(words(i, 30) + words(i % 7, 50)[i % 20 :] + words(i + 1, 9))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    bench = spark.createDataFrame([(i, " ".join(words(i, 50))) for i in range(7)] + [(1, " ".join(words(3, 20)))], "item_id int, text string")
    sent = {tuple(r) for r in decontamination.overlaps(docs, bench).collect()}
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", 0)
    assert len(sent) >= 40 and {tuple(r) for r in decontamination.overlaps(docs, bench).collect()} == sent
