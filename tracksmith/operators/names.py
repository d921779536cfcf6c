"""Name analyses: spelling variants, near-duplicates, guest credits, loose joins.

Normal forms come from a Python (pandas) UDF, so every analysis first reduces
a table to its distinct names with their row counts, normalizes those, and
aggregates the counts by normal form. Python work and shuffles then scale with
the vocabulary rather than the rows, and a name crediting a large share of all
tracks is a single pre-counted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.functions.names import guest_split, has_guest_marker, main_credit, normal_form
from tracksmith.operators.labels import UNKNOWN, classify


def name_counts(df: DataFrame, name: str = "artistname", out: str = "rows") -> DataFrame:
    """Row count per distinct non-NULL name."""
    return df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias(out))


def spelling_variants(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Normal forms with two or more distinct raw spellings over both tables."""
    a = name_counts(artists, out="artist_rows")
    t = name_counts(tracks, out="track_rows")
    names = a.join(t, "artistname", "full_outer").fillna(0, ["artist_rows", "track_rows"])
    normed = names.withColumn("normal_form", normal_form(F.col("artistname")))
    grouped = normed.groupBy("normal_form").agg(
        F.array_sort(F.collect_list("artistname")).alias("variants"),
        F.sum("artist_rows").alias("artist_rows"),
        F.sum("track_rows").alias("track_rows"),
    )
    return grouped.where(F.size("variants") >= 2)


def one_edit_pairs(names: DataFrame, name: str = "name", min_length: int = 6) -> DataFrame:
    """Unordered pairs of distinct names at Levenshtein distance exactly one.

    Uses deletion neighbourhoods instead of comparing all pairs: two strings
    one substitution apart are equal once the same position is deleted from
    both, and of two strings one insertion apart the shorter equals the longer
    with one position deleted. Each name emits the hashes of itself and of its
    deletions (one per code point), one equi-join on those finds every pair,
    and the distance is checked on the few names that meet there.

    The deletions are many times larger than the names, which Spark's size
    estimates do not see, so the join is always a merge join: a broadcast
    would collect them on the driver.
    """
    base = names.select(F.col(name).alias("s")).where(F.char_length("s") >= min_length).distinct()
    pos = F.col("pos")
    # Position 0 deletes nothing. Deleting any of several equal neighbours gives
    # the same string, so only the last of them is deleted.
    last_of_run = F.substring("s", pos, F.lit(1)) != F.substring("s", pos + 1, F.lit(1))
    deletions = (
        base.select("s", F.explode(F.sequence(F.lit(0), F.char_length("s"))).alias("pos"))
        .where((pos == 0) | last_of_run)
        .select(
            "s",
            F.xxhash64(
                F.concat(F.substring("s", F.lit(1), pos - 1), F.substring("s", pos + 1, F.lit(1 << 30)))
            ).alias("key"),
        )
    )
    a, b = deletions.alias("a"), deletions.alias("b")
    # Every name also meets itself; comparing the names first spares those the distance.
    one_edit = (F.col("a.s") < F.col("b.s")) & (F.levenshtein("a.s", "b.s") == 1)
    pairs = a.join(b.hint("merge"), (F.col("a.key") == F.col("b.key")) & one_edit)
    return pairs.select(F.col("a.s").alias("name_a"), F.col("b.s").alias("name_b")).distinct()


def guest_pairs(tracks: DataFrame) -> DataFrame:
    """Track rows per (main artist, guest) for credits with a guest marker."""
    split = tracks.select(guest_split(F.col("artistname")).alias("g")).where(F.col("g").isNotNull())
    return split.groupBy(F.col("g.main").alias("main"), F.col("g.guest").alias("guest")).agg(
        F.count(F.lit(1)).alias("tracks")
    )


def loose_key(name_col: str = "artistname"):
    """Match key: main credit (guest removed), trimmed, lower-cased, NFC."""
    return normal_form(main_credit(F.col(name_col)))


def loose_pair_counts(labelled: DataFrame, dated: DataFrame) -> DataFrame:
    """Pairs per (gender, songyear) joining on the loose name key.

    Both sides are counted per exact name first; keys are computed on distinct
    names only; NULL and empty keys never match.
    """
    a = labelled.where(F.col("artistname").isNotNull()).groupBy("artistname", "gender").agg(
        F.count(F.lit(1)).alias("a")
    )
    t = dated.where(F.col("artistname").isNotNull()).groupBy("artistname", "songyear").agg(
        F.count(F.lit(1)).alias("t")
    )

    def keyed(df: DataFrame) -> DataFrame:
        keys = df.select("artistname").distinct().withColumn("key", loose_key())
        return df.join(keys, "artistname").where(F.col("key").isNotNull() & (F.col("key") != ""))

    ak = keyed(a).groupBy("key", "gender").agg(F.sum("a").alias("a"))
    tk = keyed(t).groupBy("key", "songyear").agg(F.sum("t").alias("t"))
    return ak.join(tk, "key").groupBy("gender", "songyear").agg(F.sum(F.col("a") * F.col("t")).alias("count"))


def unmatched_names(artists: DataFrame, dated: DataFrame) -> DataFrame:
    """Dated-track names equal to no artist name, with loose-match and guest flags."""
    per_name = dated.groupBy("artistname").agg(F.count(F.lit(1)).alias("tracks"))
    artist_names = artists.select(F.col("artistname").alias("a")).where(F.col("a").isNotNull()).distinct()
    unmatched = per_name.join(artist_names, per_name["artistname"] == artist_names["a"], "left_anti")
    artist_forms = artist_names.select(normal_form(F.col("a")).alias("form")).distinct()
    with_form = unmatched.withColumn("form", normal_form(F.col("artistname")))
    flagged = with_form.join(
        artist_forms.withColumn("hit", F.lit(True)), "form", "left"
    )
    return flagged.select(
        "artistname",
        "tracks",
        F.coalesce(F.col("hit"), F.lit(False)).alias("normalized_match"),
        has_guest_marker(F.col("artistname")).alias("guest_credit"),
    )


def lexicon_collisions(lexicon: DataFrame) -> DataFrame:
    """Normal forms of lexicon tokens held by two or more rows."""
    normed = lexicon.withColumn("normal_form", normal_form(F.col("token")))
    grouped = normed.groupBy("normal_form").agg(
        F.array_sort(F.collect_set("token")).alias("spellings"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "normal_form", "spellings", "labels", (F.size("labels") > 1).alias("conflict"), "rows"
    )


def unknown_tokens(artists: DataFrame, lexicon: DataFrame, top: int = 100) -> DataFrame:
    """Most frequent first tokens the lexicon misses, ranked by artist rows."""
    classified = classify(artists, lexicon, "artistname", "label")
    missed = classified.where((F.col("label") == UNKNOWN) & F.col("token").isNotNull())
    per_token = missed.groupBy("token").agg(
        F.count(F.lit(1)).alias("artist_rows"), F.countDistinct("artistname").alias("names")
    )
    # Top-k keeps a bounded heap per partition and merges them; the ranking
    # window then runs over at most ``top`` rows.
    best = per_token.orderBy(F.col("artist_rows").desc(), F.col("token")).limit(top)
    w = Window.orderBy(F.col("artist_rows").desc(), F.col("token"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "token", "artist_rows", "names")


def coverage(artists: DataFrame, lexicon: DataFrame, tracks: DataFrame) -> DataFrame:
    """Artist rows, distinct names and credited tracks per raw lexicon label."""
    classified = classify(artists, lexicon, "artistname", "label")
    per_label = classified.groupBy("label").agg(
        F.count(F.lit(1)).alias("artist_rows"), F.countDistinct("artistname").alias("names")
    )
    name_label = classified.where(F.col("artistname").isNotNull()).select("artistname", "label").distinct()
    track_counts = name_counts(tracks, out="t")
    per_label_tracks = name_label.join(track_counts, "artistname").groupBy("label").agg(F.sum("t").alias("tracks"))
    return per_label.join(per_label_tracks, "label", "left").select(
        "label", "artist_rows", "names", F.coalesce(F.col("tracks"), F.lit(0)).alias("tracks")
    )
