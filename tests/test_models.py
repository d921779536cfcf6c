"""Learned and combinatorial jobs checked against brute force and held-out data."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracksmith.operators import graph, labels, lookups, model
from tracksmith.operators.names import one_edit_pairs
from tracksmith.plans import models
from tracksmith.sources.tables import read_table


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="abé", min_size=2, max_size=6), min_size=1, max_size=25, unique=True))
def test_one_edit_pairs_match_brute_force(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {(r.name_a, r.name_b) for r in one_edit_pairs(df, "name", min_length=3).collect()}
    long = [n for n in names if len(n) >= 3]
    want = {tuple(sorted(p)) for p in itertools.combinations(long, 2) if _levenshtein(*p) == 1}
    assert got == want


def test_components_match_brute_force(spark):
    # Made-up ids and external ids: a chain, a star, a loner, empty and NULL links.
    rows = [("a", "m1"), ("b", "m1"), ("b", "m2"), ("c", "m2"), ("d", "m3"), ("e", "m3"), ("f", "m3"),
            ("g", ""), ("h", None), ("c", "m4"), ("i", "m4"), ("j", "m5")]
    df = spark.createDataFrame(rows, "artistid string, artistmbid string")
    got = {r.artistid: (r.cluster_id, r.size) for r in graph.components(df, "artistid", "artistmbid").collect()}
    assert got == {
        "a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "i": ("a", 4), "d": ("d", 3), "e": ("d", 3),
        "f": ("d", 3), "g": ("g", 1), "h": ("h", 1), "j": ("j", 1),
    }


def test_components_of_a_long_chain_with_adverse_order(spark):
    # A made-up chain of 1,000 links whose ids alternate between low and high ends.
    order = [i // 2 if i % 2 == 0 else 1001 - i // 2 for i in range(1001)]
    rows = [(f"n{order[i + d]:05d}", f"link{i:05d}") for i in range(1000) for d in (0, 1)]
    df = spark.createDataFrame(rows, "id string, via string")
    got = {(r.cluster_id, r["size"]) for r in graph.components(df, "id", "via").collect()}
    assert got == {("n00000", 1001)}


def test_components_without_links(spark):
    df = spark.createDataFrame([("a", None), ("b", "")], "id string, via string")
    assert sorted(tuple(r) for r in graph.components(df, "id", "via").collect()) == [("a", "a", 1), ("b", "b", 1)]
    assert graph.components(df.limit(0), "id", "via").count() == 0


def test_name_model_beats_majority_on_held_out_names(spark):
    root = data_dir("sf0.1")
    artists = read_table(spark, root, "unique_artists")
    names = artists.select("artistname").where(F.col("artistname").isNotNull()).distinct()
    resolved = lookups.resolve_names(
        names, read_table(spark, root, "search_responses"), read_table(spark, root, "entity_docs"),
        read_table(spark, root, "value_labels"),
    )
    targets = labels.classify_names(artists, read_table(spark, root, "name_lexicon")).where(
        "label = 'unknown' AND artistname IS NOT NULL"
    )
    preds, metrics = model.train_and_predict(resolved.select("artistname", "label"), targets)
    m = metrics.first()
    assert m.held_out >= 300
    assert m.accuracy >= m.majority_baseline + 0.05
    rows = preds.collect()
    assert len(rows) == targets.count()
    assert all(r.predicted == ("female" if r.p_female > 0.5 else "male") for r in rows)
    assert all(0.0 <= r.p_female <= 1.0 for r in rows)


def test_name_model_job_is_reproducible(spark):
    root = data_dir("sf0.01")
    a = sorted(tuple(r) for r in models.name_gender_model(spark, root).collect())
    b = sorted(tuple(r) for r in models.name_gender_model(spark, root).collect())
    assert a == b and len(a) > 0
