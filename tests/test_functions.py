"""Scalar building blocks: line splitting, keyed draws, name forms, URLs, JSON paths."""

from __future__ import annotations

import hashlib
import urllib.parse

from pyspark.sql import functions as F

from tracksmith.functions.draws import keyed_draw
from tracksmith.functions.json_paths import first_claim, first_search_hit
from tracksmith.functions.names import first_token, guest_split, main_credit, normal_form
from tracksmith.functions.text import field_count, split_fields
from tracksmith.functions.urls import form_encode

COLS = ["a", "b", "c", "d"]


def test_split_rule_edge_cases(spark):
    lines = [
        ("a<SEP>b<SEP>c<SEP>d", ("a", "b", "c", "d"), 4),
        ("a<SEP><SEP>c<SEP>", ("a", "", "c", ""), 4),
        ("a<SEP>b", ("a", "b", None, None), 2),
        ("a<SEP>b<SEP>c<SEP>d<SEP>e", ("a", "b", "c", "d"), 5),
        ("", ("", None, None, None), 1),
        ('a<SEP>b<SEP>"open<SEP>d', ("a", "b", '"open', "d"), 4),
        (" a <SEP>b<SEP>Björn<SEP>d\r", (" a ", "b", "Björn", "d"), 4),
        ("x<SEP>y<SEP>z<SEP>w\r\r", ("x", "y", "z", "w\r"), 4),
        ("﻿AR1<sep>x<SEP>b<SEP>c<SEP>d", ("﻿AR1<sep>x", "b", "c", "d"), 4),
    ]
    df = spark.createDataFrame([(v,) for v, _, _ in lines], "value string")
    got = df.select(*split_fields(F.col("value"), COLS), field_count(F.col("value")).alias("n")).collect()
    for row, (_, want, n) in zip(got, lines):
        assert tuple(row[c] for c in COLS) == want
        assert row["n"] == n


def test_keyed_draw_matches_md5_rule(spark):
    keys = ["AR0001", "ARFFFF", "", "Ünïcode"]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k string")
    got = [r.d for r in df.select(keyed_draw(F.col("k"), 42).alias("d")).collect()]
    for k, d in zip(keys, got):
        want = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert abs(d - want) < 1e-15
    assert got[-1] is None


def test_keyed_draw_independent_of_partitioning(spark):
    df = spark.range(2000).select(F.concat(F.lit("AR"), F.col("id").cast("string")).alias("k"))
    a = {r.k: r.d for r in df.repartition(1).select("k", keyed_draw(F.col("k")).alias("d")).collect()}
    b = {r.k: r.d for r in df.repartition(7, "k").select("k", keyed_draw(F.col("k")).alias("d")).collect()}
    assert a == b


def test_name_forms(spark):
    # Made-up names covering padding, case, decomposed accents and blanks.
    names = ["  Björn Smith ", "BJÖRN x", "ΣΟΦΊΑΣ Band", "   ", "", None, "Pat"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(normal_form(F.col("n")).alias("f"), first_token(F.col("n")).alias("t")).collect()
    assert got[0].f == "björn smith" and got[0].t == "björn"
    assert got[1].t == "björn"
    assert got[2].t == "σοφίας"
    assert got[3].t is None and got[4].t is None and got[5].t is None
    assert got[3].f == "" and got[5].f is None
    assert got[6].t == "pat"


def test_guest_credit_split(spark):
    names = ["X feat. Y", "A ft. B feat. C", "Solo & Band", "M Featuring N", "p feat.q", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select(guest_split(F.col("n")).alias("g"), main_credit(F.col("n")).alias("m")).collect()
    assert (rows[0].g.main, rows[0].g.guest) == ("X", "Y")
    assert (rows[1].g.main, rows[1].g.guest) == ("A", "B feat. C")
    assert rows[2].g is None and rows[2].m == "Solo & Band"
    assert (rows[3].g.main, rows[3].g.guest) == ("M", "N")
    assert rows[4].g is None
    assert rows[5].g is None and rows[5].m is None


def test_form_encoding_matches_python(spark):
    texts = ["Sigur Rós", "AC/DC", "a*b~c-d.e_f", "100% + 1", "東京事変", "quote\"'"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.u for r in df.select(form_encode(F.col("t")).alias("u")).collect()]
    assert got == [urllib.parse.quote_plus(t, safe="-._~") for t in texts]


def test_search_hits_and_claims(spark):
    # Made-up response bodies for each outcome.
    bodies = [
        '{"search":[{"id":"Q1"},{"id":"Q2"}]}',
        '{"search":[]}',
        '{"error":{"code":"x"}}',
        "<html>503</html>",
        '{"search":[{"id":',
        '{"search":[{"id":7}]}',
        None,
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = df.select(first_search_hit(F.col("body")).alias("h")).collect()
    assert [(r.h.hits, r.h.first_id, r.h.status) for r in rows] == [
        (2, "Q1", "ok"), (0, None, "empty"), (None, None, "failed"), (None, None, "failed"),
        (None, None, "failed"), (1, None, "failed"), (None, None, "failed"),
    ]
    doc = '{"entities":{"Q1":{"claims":%s}}}'
    cases = [
        (doc % '{"P21":[{"mainsnak":{"datavalue":{"value":{"id":"V0"}}}},{"x":1}]}', "Q1", ("V0", "ok", 2)),
        (doc % '{}', "Q1", (None, "missing_key", None)),
        (doc % '{"P21":[{"mainsnak":{}}]}', "Q1", (None, "missing_key", 1)),
        (doc % '{"P21":[]}', "Q1", (None, "failed", 0)),
        (doc % "[]", "Q1", (None, "failed", None)),
        (doc % '{"P21":[{"mainsnak":{"datavalue":{"value":"text"}}}]}', "Q1", (None, "failed", 1)),
        (doc % '{}', "Q9", (None, "missing_key", None)),
        ("<broken", "Q1", (None, "failed", None)),
    ]
    df = spark.createDataFrame([(b, e) for b, e, _ in cases], "body string, entity_id string")
    rows = df.select(first_claim(F.col("body"), F.col("entity_id")).alias("c")).collect()
    assert [(r.c.value_id, r.c.status, r.c.claims) for r in rows] == [w for _, _, w in cases]
