"""The fact table behind the dashboard: every dated track once, with its artist.

Joining tracks to artists by name loses tracks whose name is spelt otherwise and
doubles those whose name several artists share. Here each credited *name* gets
one artist first: by the exact name, else by the loose name key. Joining tracks
to these names then keeps every track once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.text import is_plain_year
from tracksmith.operators.labels import normalized_artists
from tracksmith.operators.names import loose_key


def _best(artists: DataFrame, by: str) -> DataFrame:
    """Number of artist ids per value of ``by``, and the artist with the smallest id, then name."""
    return artists.groupBy(by).agg(F.count_distinct("artistid").alias("candidates"), F.min(F.struct("artistid", "artistname")).alias("artist"))


def match_names(credited: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per distinct non-NULL name of ``credited`` that some artist row matches.

    Columns: ``credited``, ``match`` (``exact`` or ``normalized``), ``candidates``, ``artistid`` and ``artistname``.
    """
    named = artists.where(F.col("artistname").isNotNull()).select("artistid", "artistname").distinct()
    exact = _best(named.withColumn("credited", F.col("artistname")), "credited")
    keyed = _best(named.withColumn("key", loose_key()).where(F.col("key") != ""), "key")
    names = credited.where(F.col("artistname").isNotNull()).select("artistname").distinct()
    unmatched = names.withColumnRenamed("artistname", "credited").join(exact, "credited", "left_anti")
    loose = unmatched.withColumn("key", loose_key("credited")).join(keyed, "key").drop("key")
    found = exact.withColumn("match", F.lit("exact")).unionByName(loose.withColumn("match", F.lit("normalized")))
    return found.select("credited", "match", "candidates", "artist.artistid", "artist.artistname")


def song_facts(dated: DataFrame, artists: DataFrame, lexicon: DataFrame, countries: DataFrame) -> DataFrame:
    """Every row of ``dated`` with ``year, match, candidates, artistid, gender, country``.

    ``countries`` has one country per artist name. A gender is that of the matched artist's row, normalized with the
    keyed draw. Where no artist matches, artist, gender and country are NULL.
    """
    matched = normalized_artists(match_names(dated, artists), lexicon).join(countries, "artistname", "left")
    by_name = matched.select(F.col("credited").alias("artistname"), "match", "candidates", "artistid", "gender", "country")
    year = F.when(is_plain_year(F.col("songyear")), F.col("songyear")).cast("int")
    return dated.join(by_name, "artistname", "left").select(
        "songyear", "uniqueID", "artistname", "Songname", year.alias("year"), F.coalesce("match", F.lit("none")).alias("match"),
        F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"), "artistid", "gender", "country",
    )
