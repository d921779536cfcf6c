"""The stages of the corpus pipeline on made-up rows with nulls, repeats and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, _id int, id int, doc string, mark int, _group int, copies int, slot int"


def prose(seed: int, n: int) -> str:
    return " ".join(f"w{random.Random(seed * 1000 + i).randrange(10**5)}" for i in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with labels and benchmark, and documents whose other columns are named like those that stages make."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rude = "you vile rotten idiot "  # made up for the test
    texts = [(i, prose(i, 40) + (" " + rude * 5 if i % 4 == 0 else "")) for i in range(200)]
    texts += [(300, prose(1, 40)), (301, prose(2, 39)), (5, prose(5, 40)), (302, "so " + prose(900, 30)), (303, None), (304, ""), (None, prose(3, 40)), (None, None)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 30)), (2, None)], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    rows = [(i, t, f"s{(i or 0) % 3}", 1, 2, "d", 3, 4, 5, 6) for i, t in texts]
    return root, spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_toxic_documents_go(spark, corpus):
    root, docs = corpus
    kept = corpus_pipeline.drop_toxic(spark, docs, root)
    left = ids(kept)
    assert kept.columns == docs.columns and sum(left[i] > 0 for i in range(0, 200, 4)) <= 2 and sum(left[i] == 0 for i in range(200) if i % 4) <= 3


def test_one_document_of_each_group_stays(spark, corpus):
    root, docs = corpus
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, root)
    assert kept.columns == docs.columns
    assert ids(kept) == ids(docs) - Counter([300, 301, 5])


def test_documents_with_benchmark_items_go(spark, corpus):
    root, docs = corpus
    kept = corpus_pipeline.drop_contaminated(spark, docs, root)
    assert kept.columns == docs.columns and ids(kept) == ids(docs) - Counter([302])


def test_mixture_repeats_whole_rows(spark, corpus):
    root, docs = corpus
    mix = corpus_pipeline.mix_sources(spark, docs, root)
    assert mix.columns == docs.columns and set(mix.drop("doc_id", "text", "source").distinct().collect()) == {(1, 2, "d", 3, 4, 5, 6)}
    words = lambda df: sum(len((r.text or "").split()) for r in df.select("text").collect())
    assert abs(words(mix) - 1.5 * words(docs)) < 0.05 * words(docs)


def test_shards_hold_every_row_once(spark, corpus):
    root, docs = corpus
    rows = corpus_pipeline.place_in_shards(spark, docs, root)
    assert rows.columns == [*docs.columns[:-1], "shard", "slot"] and ids(rows) == ids(docs)
    assert {r["count"] for r in rows.groupBy("shard").count().collect()} == {13}


def test_empty_tables(spark, corpus):
    root, docs = corpus
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0, name
