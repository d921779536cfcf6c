"""Hot keys: one name or id holding a third of all rows gives exact results."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracksmith.operators import merges, quality, reports


def _skewed(spark, n: int = 3000):
    # Made-up catalogue: "Hot Band" credits a third of the tracks and has three artist rows.
    tracks = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("Hot Band")).otherwise(F.concat(F.lit("Artist "), (F.col("id") % 97).cast("string"))).alias("artistname"),
        (F.lit(1950) + F.col("id") % 60).cast("string").alias("songyear"),
    )
    artists = spark.createDataFrame(
        [("Hot Band", "male"), ("Hot Band", "female"), ("Hot Band", "male")]
        + [(f"Artist {i}", "female" if i % 2 else "male") for i in range(97)]
        + [(None, "male")],
        "artistname string, gender string",
    )
    return artists, tracks


def test_pair_counts_with_a_hot_name_equal_the_plain_join(spark):
    artists, tracks = _skewed(spark)
    got = {(r.gender, r.songyear): r["count"] for r in reports.gender_yearly_count(artists, tracks).collect()}
    plain = artists.join(tracks, "artistname").groupBy("gender", "songyear").count()
    want = {(r.gender, r.songyear): r["count"] for r in plain.collect()}
    assert got == want
    assert sum(got.values()) == 3 * 1000 + 2000


def test_newest_delivery_wins_for_a_hot_key(spark):
    # Made-up deliveries: one track id delivered 1,000 times, the newest must win.
    good = spark.range(1000).select(
        F.lit("TRHOT").alias("trackid"), F.concat(F.lit("SO"), F.col("id").cast("string")).alias("songid"),
        F.lit("x").alias("artistname"), F.lit("t").alias("songtitle"),
        F.col("id").alias("line_id"), F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 10).alias("received_at"),
    )
    won = merges.winners(good, "unique_tracks").collect()
    assert len(won) == 1 and won[0].line_id == 999 and won[0].songid == "SO999"


def test_canonical_rows_with_a_hot_id(spark):
    rows = [("AR1", "m", "TR1", "Same")] * 2000 + [("AR2", None, "TR2", "A"), ("AR2", None, "TR2", "B")]
    df = spark.createDataFrame(rows, "artistid string, artistmbid string, trackid string, artistname string")
    out = {r.artistid: r for r in quality.canonical_rows(df, "artistid").collect()}
    assert out["AR1"].rows == 2000 and not out["AR1"].conflict and out["AR1"].artistname == "Same"
    assert out["AR2"].conflict and out["AR2"].artistname is None and out["AR2"].trackid is None


def test_song_versions_with_a_hot_song_and_odd_rows(spark):
    # Made-up tracks: one song on a third of them, repeated rows, and missing ids and texts.
    rows = [("S0", f"T{i}", f"title {i % 5}", None) for i in range(1000)] + [(f"S{i}", f"U{i}", "t", "a") for i in range(1, 2000)]
    rows += [("twice", "T", "t", "a")] * 2 + [("half", "T", "t", "a"), ("half", None, "t", "b")] + [(None, "A", "t", "a"), (None, "B", "t", "a")]
    rows += [("pair", "A", None, "a"), ("pair", "B", None, "b"), ("pair", None, "t", "c"), ("", "A", "t", ""), ("", "B", "t", "")]
    df = spark.createDataFrame(rows, "songid string, trackid string, songtitle string, artistname string")
    assert {tuple(r) for r in quality.versions(df).collect()} == {("S0", 1000, 5, 0), ("pair", 2, 1, 3), ("", 2, 1, 1)}
    assert quality.versions(df.limit(0)).count() == 0


def test_upsert_drift_matches_counts_over_the_merged_table(spark):
    from collections import Counter

    cols = "artistid string, gender string"
    # One id holds a third of the stored rows; a NULL id is never replaced.
    stored_rows = [("hot", "male")] * 30 + [(f"a{i}", "female" if i % 3 else "male") for i in range(58)] + [(None, "female")] * 2
    delivered_rows = [("hot", "female"), ("a1", "male"), ("new", "andy")]
    stored = spark.createDataFrame(stored_rows, cols)
    delivered = spark.createDataFrame(delivered_rows, cols)
    got = {r.gender: (r.before, r.after, r.change) for r in merges.upsert_drift(stored, delivered, "artistid", ["gender"]).collect()}
    replaced = {k for k, _ in delivered_rows}
    before = Counter(g for _, g in stored_rows)
    after = Counter(g for k, g in stored_rows if k not in replaced) + Counter(g for _, g in delivered_rows)
    want = {g: (before[g], after[g], after[g] - before[g]) for g in set(before) | set(after)}
    assert got == want
